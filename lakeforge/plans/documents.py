"""Document jobs: store search, listing sync and batch commands against the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text_leaves import normalise
from lakeforge.operators import forms, search, store
from lakeforge.plans import inputs as inp
from lakeforge.session import new_run_dir
from lakeforge.sources import tables
from lakeforge.sources.documents import export_matches, scan_documents, write_dump

SEARCH_TERM = "F_10016.pdf"
BATCH_TERMS = ["F_10016.pdf", "F_10040.pdf", "list=PL1", "café", "REPLACED"]
LISTING_CAP = 600
LISTING_TYPES = ["note", "report"]
LISTING_PARENT = 1000


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return inp.table(spark, folder, inp.FORM_STORE).select("code", "doc")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return inp.table(spark, folder, inp.FORM_REQUESTS)


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    return forms.unwrap(inp.table(spark, folder, inp.FORM_LISTING))


def _details(spark: SparkSession, folder: str) -> DataFrame:
    return inp.table(spark, folder, inp.FORM_DETAILS)


def search_store_one_level(spark: SparkSession, folder: str) -> DataFrame:
    """Store items whose template fields contain the search term."""
    return search.search_documents(_store(spark, folder), SEARCH_TERM)


def search_listing_two_level(spark: SparkSession, folder: str) -> DataFrame:
    """Listed forms with the term inside a field of a template section."""
    listed = _listed(spark, folder)
    hits = listed.where(search.contains_term(search.section_values(F.col("form_v")), SEARCH_TERM))
    return forms.as_text(hits)


def search_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Store items scanned and matched by the store search."""
    return search.search_stats(_store(spark, folder), SEARCH_TERM)


def top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The first matches of the store search in code order, capped like the listing size."""
    return search.top_matches(search.search_documents(_store(spark, folder), SEARCH_TERM), LISTING_CAP)


def export_store_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matching documents written as JSON Lines (nothing written when none match), read back."""
    out = f"{new_run_dir(spark, 'matches')}/matches"
    matches = search.search_documents(_store(spark, folder), SEARCH_TERM)
    if not export_matches(matches, out):
        return spark.createDataFrame([], "doc string")
    return spark.read.text(out).select(F.col("value").alias("doc"))


def template_field_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every text field value of stored templates at both depths."""
    return search.template_field_index(_store(spark, folder))


def batch_term_search(spark: SparkSession, folder: str) -> DataFrame:
    """(term, code) pairs for several search terms in one pass over the store."""
    return search.batch_terms(_store(spark, folder), BATCH_TERMS)


def store_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level attributes of store items with their JSON kinds and item counts."""
    return search.attribute_profile(_store(spark, folder))


def listing_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed form; responses with an unknown envelope are written to a quarantine table."""
    listing = inp.table(spark, folder, inp.FORM_LISTING)
    quarantine = f"{new_run_dir(spark, 'listing')}/rejected_responses"
    tables.write_snapshot(forms.envelope_errors(listing), quarantine)
    return forms.as_text(forms.unwrap(listing))


def valid_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Listed forms the sync accepts, with their id and code."""
    return forms.valid_forms(_listed(spark, folder)).select("response_id", "position", "form_id", "code")


def rejected_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Listed forms the sync skips, with the reason."""
    return forms.rejected_forms(_listed(spark, folder))


def attach_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid forms with the template of their latest saved detail (or an empty one)."""
    valid = forms.valid_forms(_listed(spark, folder))
    out = forms.attach_templates(valid, _details(spark, folder))
    return out.select("response_id", "position", "form_id", "code", "template")


def normalise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store items rewritten to text-leaf form."""
    s = _store(spark, folder)
    return s.select("code", normalise(F.col("doc")).alias("doc"))


def sync_store(spark: SparkSession, listing: DataFrame, details: DataFrame, current: DataFrame, out: str) -> DataFrame:
    """The whole sync: unwrap, validate (rejects quarantined), attach templates, rewrite and upsert.

    The new store is written as a new snapshot; the current one is untouched.
    """
    listed = forms.unwrap(listing)
    tables.write_snapshot(forms.envelope_errors(listing), f"{out}/rejected_responses")
    tables.write_snapshot(forms.rejected_forms(listed), f"{out}/rejected_forms")
    attached = forms.attach_templates(forms.valid_forms(listed), details)
    new = forms.upsert(current, forms.sync_items(attached))
    tables.write_snapshot(new, f"{out}/form_store")
    return tables.read_table(spark, f"{out}/form_store")


def form_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The document store after syncing the saved listing into it."""
    out = new_run_dir(spark, "form-sync")
    listing = inp.table(spark, folder, inp.FORM_LISTING)
    return sync_store(spark, listing, _details(spark, folder), _store(spark, folder), out)


def sync_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store items that a sync of the saved listing would add, change or leave, and those no longer listed."""
    items = forms.sync_items(forms.attach_templates(forms.valid_forms(_listed(spark, folder)), _details(spark, folder)))
    return store.drift(_store(spark, folder), items)


def scan_document_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed documents of a raw text dump: the store's documents and the payloads of put requests, written and scanned."""
    out = new_run_dir(spark, "dump")
    write_dump(F.col("doc"), _store(spark, folder).where("doc is not null"), f"{out}/dump/store")
    puts = _requests(spark, folder).where("action = 'put' and payload is not null")
    write_dump(F.col("payload"), puts, f"{out}/dump/puts")
    return scan_documents(spark, f"{out}/dump/*", f"{out}/quarantine")


def forms_without_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Valid listed form ids with no saved detail response."""
    return forms.forms_without_detail(forms.valid_forms(_listed(spark, folder)), _details(spark, folder))


def duplicate_form_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sync codes shared by several forms."""
    return forms.duplicate_codes(forms.valid_forms(_listed(spark, folder)))


def filter_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Notes and reports listed under one parent form."""
    return forms.filter_listing(_listed(spark, folder), LISTING_TYPES, LISTING_PARENT)


def get_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store items asked for by get requests."""
    return store.get_documents(_store(spark, folder), store.requests_of(_requests(spark, folder), "get"))


def get_documents_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Store items by their numeric form id, for the ids of saved details."""
    return store.get_documents_by_id(_store(spark, folder), _details(spark, folder))


def put_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The store after applying put requests."""
    return store.put_documents(_store(spark, folder), store.requests_of(_requests(spark, folder), "put"))


def patch_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The store after applying patch requests."""
    return store.patch_documents(_store(spark, folder), store.requests_of(_requests(spark, folder), "patch"))


def delete_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The store after applying delete requests."""
    return store.delete_documents(_store(spark, folder), store.requests_of(_requests(spark, folder), "delete"))


def apply_form_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The store after a whole request batch in order, written as a new snapshot and read back."""
    out = f"{new_run_dir(spark, 'requests')}/form_store"
    tables.write_snapshot(store.apply_requests(_store(spark, folder), _requests(spark, folder)), out)
    return tables.read_table(spark, out)


def request_outcome_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each request: existence of its item before and after, and whether it applied."""
    return store.request_outcomes(_store(spark, folder), _requests(spark, folder))


def store_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Codes added, removed or changed by the request batch."""
    before = _store(spark, folder)
    return store.snapshot_diff(before, store.apply_requests(before, _requests(spark, folder)))
