"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

A document's set is its distinct five-word shingles.  Documents with equal
sets are one class from the start, so large groups of copies cost no more than
one document.  Each class gets a one-permutation sketch with optimal
densification.  Classes that share a band of the sketch meet in a bucket, and
each is compared with the bucket's centre only, so a bucket of n classes makes
n - 1 pairs.  Where a bucket's classes stay apart after that, as pages of one
template do, they meet again by their rarest shingles, which no two alike sets
can fail to share.  Every pair is confirmed on the full sets before it links.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import keyed, small_side, written

# Ship this module's helpers with its functions, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
BAND_BINS = 6
#: Share of the pairs at exactly the threshold that may have no band in common.
MISSED = 1 / 20_000
MIX = np.uint64(0x9E3779B97F4A7C15)
TRIES = 1024

SKETCHES = "doc_id string, text_key long, n_shingles long, set_a long, set_b long, bands array<long>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mix)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text of fewer than five words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.full(n, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        out = mixed(out * MIX + hashes[i : i + n])
    return np.unique(out)


def bands_for(percent: int) -> int:
    """How many bands bring together all but ``MISSED`` of the pairs that are ``percent`` percent alike."""
    apart = 1 - min(percent / 100, 0.99) ** BAND_BINS
    return math.ceil(math.log(MISSED) / math.log(apart))


def bin_plan(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """The lower edges of the sketch's bins, and for each bin the order in which others fill in for it."""
    bins = bands * BAND_BINS
    edges = np.array([(i << 64) // bins for i in range(bins)], np.uint64)
    return edges, np.random.default_rng(7).integers(0, bins, (TRIES, bins))


def band_keys(hashes: np.ndarray, edges: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """One key per band of the one-permutation sketch of a non-empty sorted set.

    The value range is cut into equal bins and each bin keeps its smallest
    hash.  An empty bin takes the value of the first filled bin in a random
    order of its own (optimal densification).
    """
    at = np.searchsorted(hashes, edges)
    ends = np.append(at[1:], len(hashes))
    filled = at < ends
    source = np.arange(len(edges))
    if not filled.all():
        for tries in (16, TRIES):
            found = filled[donors[:tries]]
            if found.any(axis=0)[~filled].all():
                break
        donor = donors[found.argmax(axis=0), source]
        donor = np.where(found.any(axis=0), donor, np.flatnonzero(filled)[0])
        source = np.where(filled, source, donor)
    least = hashes[at[source]].reshape(-1, BAND_BINS)
    key = np.zeros(len(least), np.uint64)
    for i in range(BAND_BINS):
        key = mixed(key * MIX + least[:, i])
    return key


def sketcher(bands: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that gives the set size, a 128-bit key of the whole set and the band keys of each text."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan = bin_plan(bands)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingles(text)
                keys = band_keys(s, *plan).view(np.int64) if len(s) else np.empty(0, np.int64)
                a, b = (int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (mixed(s), mixed(s * MIX)))
                rows.append((len(s), a, b, keys))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands"])
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), out], axis=1)

    return sketched


def as_sets(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([shingles(t).tobytes() for t in batch])


def as_numbers(sets: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in sets:
        yield pd.Series([np.frombuffer(s, np.int64) for s in batch], dtype=object)


def shared(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Sizes of the intersections of two columns of sets."""
    for left, right in pairs:
        yield pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), True)) for a, b in zip(left, right)], dtype="int64")


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Distinct (centre, node) pairs of classes that share a bucket.

    Buckets are the bands, and also two neighbouring bands taken together:
    where a common passage fills a band's bucket with unrelated documents, the
    finer bucket still brings alike ones together.  The centre is drawn anew
    in each bucket, so a wide group is seen from many sides.
    """
    following = F.transform("bands", lambda x, i: F.xxhash64(x, F.get("bands", F.pmod(i + 1, F.size("bands")))))
    members = classes.where("n_shingles > 0").select("node", F.posexplode_outer(F.concat("bands", following)).alias("band", "key"))
    drawn = F.struct(F.xxhash64("node", "band").alias("draw"), "node")
    centres = members.groupBy("band", "key").agg(F.min(drawn)["node"].alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return members.join(centres, ["band", "key"]).where("node <> centre").select("centre", "node").distinct()


def still_apart(met: DataFrame, parts: DataFrame) -> DataFrame:
    """(node, component) of the classes whose centre has several others around it, not all in one component.

    Two of them may be alike though neither was compared with the other.
    """
    around = met.join(parts, "node").join(parts.select(F.col("node").alias("centre"), F.col("component").alias("of_centre")), "centre")
    mixed = around.groupBy("centre").agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.col("component") != F.col("of_centre")).alias("apart")).where("n > 1 and apart")
    members = met.join(small_side(written(mixed.select("centre"), "mixed-centres")), "centre")
    return parts.join(members.select(F.explode(F.array("centre", "node")).alias("node")).distinct(), "node")


def pairs_by_rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of different components that may share ``percent`` percent, from (node, component, set).

    All shingles are put in one order: first those held by a single component,
    then from rare to common.  Two sets share nothing before the first shingle
    they have in common, so what each holds from there on bounds their overlap,
    and pairs that cannot reach the threshold are never made.  The bound is
    strictest for the smaller set, which therefore leads.  In each shingle's
    list the component with most sets is not joined with itself.  A pair is made at the
    first of several shingles in a row that both sets hold, not at each.
    """
    listed = sets.select("node", "component", (F.octet_length("set") / 8).cast("long").alias("size"), F.explode(F.pandas_udf(as_numbers, "array<long>")("set")).alias("shingle"))
    several = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    several = small_side(written(several.select("shingle", "n"), "common-shingles"))
    held = listed.join(several, "shingle").groupBy("node", "component", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    in_row = F.transform("common", lambda x, i: F.struct(x["shingle"].alias("shingle"), F.get("common", i - 1)["shingle"].alias("previous")))
    placed = held.select("node", "component", "size", F.size("common").alias("n_common"), F.posexplode(in_row).alias("at", "key"))
    placed = placed.select("node", "component", "size", F.col("key.shingle").alias("shingle"), F.col("key.previous").alias("previous"), (F.col("n_common") - F.col("at")).alias("rest"))
    placed = written(placed.where(100 * F.col("rest") >= percent * F.col("size")), "rarest-shingles")
    main = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
    main = small_side(written(main.where("parts > 1").drop("parts"), "main-components"))
    placed = written(placed.join(main, "shingle").withColumn("in_main", F.col("component") == F.col("main")).drop("main"), "rarest-shingles")
    leading = placed.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size"))
    other = placed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "rest", "previous", "in_main")])
    reach = (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("size") + F.col("other_size"))
    begins = ~F.coalesce(F.col("previous") == F.col("other_previous"), F.lit(False))
    fits = (F.col("component") != F.col("other_component")) & (F.col("size") <= F.col("other_size")) & reach & begins
    met = lambda x, y: x.join(y.withColumnRenamed("shingle", "_shingle"), (F.col("shingle") == F.col("_shingle")) & fits).select("node", "other_node")
    found = met(leading.where("not in_main"), other).union(met(leading.where("in_main"), other.where("not other_in_main")))
    return found.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share ``percent`` percent of their union."""
    overlap = F.pandas_udf(shared, "long")
    size = (F.octet_length("set_of_a") + F.octet_length("set_of_b")) / 8
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_of_b")), "b")
        .select("a", "b", size.cast("long").alias("both"), overlap("set_of_a", "set_of_b").alias("shared"))
        .where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared")))
        .select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node reachable.

    Each step takes the smallest label among neighbours and then the label of
    that label, which halves long chains; each is written before the next.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = written(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node"), "components")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = written(step.join(jump, "label").select("node", "was", F.least("label", "further").alias("label")), "components")
        labels = moved.select("node", "label")
        if moved.where("label <> was").isEmpty():
            return labels.withColumnRenamed("label", "component")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Each document's group of near-duplicates.

    Documents link when they share at least ``percent`` percent of the union
    of their shingle sets.  Returns doc_id, text_key, n_shingles, component_id
    (the smallest doc_id reachable over links), kept (whether that is the
    document's own id) and first (whether it is the one document that stands for
    its group, also where ids repeat or are null).  A null or empty text has no shingles and links with
    nothing, a null id is never chosen while the group has another, repeated
    rows fall in one group, and other columns are ignored.
    """
    texts = keyed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    by_name = texts.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas would round large ids beside null ones
    sketches = written(by_name.mapInPandas(sketcher(bands_for(percent)), SKETCHES).withColumn("doc_id", F.col("doc_id").cast("long")), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    classes = written(
        sketches.where("n_shingles > 0")
        .groupBy(*sets)
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("sample"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )
    met = written(candidate_pairs(classes), "pairs")
    nodes = met.select(F.explode(F.array("centre", "node")).alias("node")).distinct()
    wanted = written(classes.join(nodes, "node").select("node", F.col("sample.doc_id").alias("_doc"), F.col("sample.text_key").alias("_key")), "wanted")
    to_set = F.pandas_udf(as_sets, "binary")
    found = texts.join(small_side(wanted), (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    full = written(found.select("node", to_set("text").alias("set")), "sets").dropDuplicates(["node"])
    pairs = met.select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct()
    grouped = components(written(alike(pairs, full, percent), "links"))
    parts = written(wanted.select("node").join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node")), "parts")
    apart = written(full.join(small_side(written(still_apart(met, parts), "apart")), "node"), "sets-apart")
    links = alike(written(pairs_by_rarest(apart, percent), "rarest-pairs"), apart, percent)
    of = lambda name: parts.select(F.col("node").alias(name), F.col("component").alias(f"part_{name}"))
    joined = components(written(links.join(of("a"), "a").join(of("b"), "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct(), "links"))
    grouped = parts.join(joined.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
    labelled = classes.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min("sample").alias("stands"))
    of_class = labelled.join(smallest, "component").select(*sets, "component_id", "stands")
    out = sketches.join(of_class, sets, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    first = F.col("stands").isNull() | (F.col("doc_id").eqNullSafe(F.col("stands.doc_id")) & (F.col("text_key") == F.col("stands.text_key")))
    return out.select("doc_id", "text_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), first.alias("first"))
