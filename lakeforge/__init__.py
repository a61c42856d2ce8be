"""lakeforge: Spark jobs for vehicle telemetry and keyed form documents.

Telemetry lands raw from a message topic (Bronze), is parsed and repaired
(Silver), optionally de-duplicated as a watermarked stream, and is modelled as
a star schema with a type-2 driver history (Gold) that is published as Parquet
for SQL readers.  Form documents are listed from saved API responses, checked,
enriched, rewritten and upserted into a keyed document table that batch
commands read, patch and delete, and that full scans search.

Every operator is a function from DataFrames to a DataFrame built from Spark's
public API; only the jobs in ``plans`` and ``streaming`` touch storage.
"""

__all__ = ["session", "schemas"]
