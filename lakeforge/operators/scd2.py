"""Type-2 slowly changing driver dimension.

Members are matched null-safely on driver_id (a NULL id is one member) and
compared by the SHA-256 of the tracked name.  Every transition is a join of
the dimension with one row per incoming member; nothing is collected to the
driver, and the next dimension is a new DataFrame written as a new snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.keys import change_hash, instant, next_keys
from lakeforge.operators.dedupe import dedupe_by_key
from lakeforge.schemas import DRIVER_DIM_COLUMNS

KEY = "driver_id"
TRACKED = "driver_name"


def incoming_members(silver: DataFrame, key: str = KEY, tracked: str = TRACKED) -> DataFrame:
    """One row per member: the tracked value of its latest row (NULL times last, ties to the greatest)."""
    latest = dedupe_by_key(silver.select(key, "timestamp", tracked), [key], ["timestamp", tracked])
    return latest.select(key, tracked).withColumn("_hash", change_hash(tracked))


def rehash(dim: DataFrame, tracked: str = TRACKED) -> DataFrame:
    """The dimension with _hash recomputed from the tracked value on every version."""
    return dim.withColumn("_hash", change_hash(tracked)).select(*DRIVER_DIM_COLUMNS)


def current_rows(dim: DataFrame) -> DataFrame:
    """Current versions projected to the (driver_id, driver_sk) pairs used by fact lookups."""
    return dim.where(F.col("is_current")).select(KEY, F.col("surrogate_key").alias("driver_sk"))


def _same_member(left: DataFrame, right: DataFrame, key: str = KEY):
    return left[key].eqNullSafe(right[key])


def changed_members(dim: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Current versions whose member arrives with a different hash: the versions a load expires."""
    cur = rehash(dim).where(F.col("is_current")).alias("d")
    inc = incoming.alias("i")
    joined = cur.join(inc, F.col(f"d.{key}").eqNullSafe(F.col(f"i.{key}")) & (F.col("d._hash") != F.col("i._hash")))
    return joined.select(
        F.col(f"d.{key}").alias(key),
        F.col("d.surrogate_key").alias("surrogate_key"),
        F.col(f"d.{TRACKED}").alias("old_name"),
        F.col(f"i.{TRACKED}").alias("new_name"),
    )


def new_or_changed(dim: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Incoming members with no current version of equal hash; is_new when none is current at all.

    One null-safe left join of the members with the current versions and one
    aggregation per member decide both.
    """
    cur = rehash(dim).where(F.col("is_current")).select(F.col(key).alias("_ck"), F.col("_hash").alias("_ch"), F.lit(1).alias("_m"))
    joined = incoming.join(cur, F.col(key).eqNullSafe(F.col("_ck")), "left")
    per_member = joined.groupBy(key, TRACKED, "_hash").agg(
        F.coalesce(F.max(F.col("_ch") == F.col("_hash")), F.lit(False)).alias("_same"),
        F.count("_m").alias("_versions"),
    )
    return per_member.where(~F.col("_same")).select(key, TRACKED, "_hash", (F.col("_versions") == 0).alias("is_new"))


def last_key(dim: DataFrame) -> Column:
    """The greatest surrogate key of a dimension."""
    return dim.agg(F.max("surrogate_key")).scalar()


def _open_versions(members: DataFrame, as_of: str | datetime, last: Column) -> DataFrame:
    start = instant(as_of)
    return members.select(
        KEY,
        TRACKED,
        start.alias("effective_from"),
        "_hash",
        next_keys(last).alias("surrogate_key"),
        F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def scd2_init(incoming: DataFrame, as_of: str | datetime) -> DataFrame:
    """First load into an empty dimension: every member current and open-ended from as_of."""
    return _open_versions(incoming, as_of, F.lit(0))


def scd2_expire(dim: DataFrame, incoming: DataFrame, as_of: str | datetime) -> DataFrame:
    """Every version, with changed current ones closed at as_of (is_current false)."""
    d = rehash(dim).alias("d")
    inc = incoming.select(F.col(KEY).alias("_ik"), F.col("_hash").alias("_ih"))
    joined = d.join(inc, F.col(f"d.{KEY}").eqNullSafe(F.col("_ik")), "left")
    expire = F.col("is_current") & F.col("_ih").isNotNull() & (F.col("_ih") != F.col("_hash"))
    return joined.select(
        KEY,
        TRACKED,
        "effective_from",
        "_hash",
        "surrogate_key",
        F.when(expire, instant(as_of)).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(expire, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )


def scd2_apply(dim: DataFrame, incoming: DataFrame, as_of: str | datetime) -> DataFrame:
    """Incremental load: expire changed versions, then add one open version per new or changed member.

    Absent members stay as they are; closed versions are never reopened.
    """
    expired = scd2_expire(dim, incoming, as_of)
    added = _open_versions(new_or_changed(dim, incoming).drop("is_new"), as_of, last_key(dim))
    return expired.unionByName(added)


def daily_members(silver: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One member per (driver, UTC event day) in [first_day, last_day]: the day's latest name."""
    day = F.to_date("timestamp")
    rows = silver.where(F.col("timestamp").isNotNull() & day.between(F.lit(first_day), F.lit(last_day)))
    rows = rows.select(KEY, day.alias("day"), "timestamp", TRACKED)
    latest = dedupe_by_key(rows, [KEY, "day"], ["timestamp", TRACKED])
    return latest.select(KEY, "day", TRACKED).withColumn("_hash", change_hash(TRACKED))


def replay_closed_form(dim: DataFrame, members: DataFrame) -> DataFrame:
    """The result of applying one load per day in date order, computed in one pass.

    After a day's load all current versions of a driver carry that day's
    hash, so a day adds a version exactly when its hash differs from the
    driver's previous loaded day (or, on the first day, from every current
    version).  Windows run per driver over at most one row per day.
    """
    base = rehash(dim)
    c0 = base.where("is_current").groupBy(KEY).agg(F.collect_set("_hash").alias("_c0"))
    w = Window.partitionBy(KEY).orderBy("day")
    m = members.alias("m").join(c0.alias("c"), F.col(f"m.{KEY}").eqNullSafe(F.col(f"c.{KEY}")), "left").select(
        "m.*", "c._c0"
    )
    m = m.withColumns({"_prev": F.lag("_hash").over(w), "_rn": F.row_number().over(w)})
    m = m.withColumn(
        "_change",
        F.when(F.col("_rn") == 1, ~F.coalesce(F.array_contains("_c0", F.col("_hash")), F.lit(False))).otherwise(
            F.col("_hash") != F.col("_prev")
        ),
    )
    as_of = F.to_timestamp(F.date_add("day", 1))
    changes = m.where("_change").withColumn("_next", F.lead("day").over(w))
    added = changes.select(
        KEY,
        TRACKED,
        as_of.alias("effective_from"),
        "_hash",
        next_keys(last_key(dim)).alias("surrogate_key"),
        F.to_timestamp(F.date_add("_next", 1)).alias("effective_to"),
        F.col("_next").isNull().alias("is_current"),
    )
    summary = m.groupBy(KEY).agg(
        F.min_by("_hash", "day").alias("_h1"),
        F.min("day").alias("_d1"),
        F.min(F.when(F.col("_change"), F.col("day"))).alias("_dc"),
    )
    b = base.alias("b").join(summary.alias("s"), F.col(f"b.{KEY}").eqNullSafe(F.col(f"s.{KEY}")), "left")
    end = (
        F.when(~F.col("b.is_current") | F.col("s._d1").isNull(), None)
        .when(F.col("b._hash") != F.col("s._h1"), F.to_timestamp(F.date_add("s._d1", 1)))
        .when(F.col("s._dc").isNotNull(), F.to_timestamp(F.date_add("s._dc", 1)))
    )
    kept = b.select(
        F.col(f"b.{KEY}").alias(KEY),
        F.col(f"b.{TRACKED}").alias(TRACKED),
        F.col("b.effective_from").alias("effective_from"),
        F.col("b._hash").alias("_hash"),
        F.col("b.surrogate_key").alias("surrogate_key"),
        F.coalesce(end, F.col("b.effective_to")).alias("effective_to"),
        (F.col("b.is_current") & end.isNull()).alias("is_current"),
    )
    return kept.unionByName(added).select(*DRIVER_DIM_COLUMNS)


def repaired(dim: DataFrame) -> DataFrame:
    """The history with one current version per driver and periods without gap or overlap.

    Of versions that start at the same time one stays (current before closed, then the greatest name).
    Neighbouring versions of equal name become one, each version ends where the next starts,
    and the last is current, as loads never delete drivers.  Keys are numbered anew.
    """
    once = dedupe_by_key(dim.select(KEY, "effective_from", "is_current", TRACKED), [KEY, "effective_from"], ["is_current", TRACKED])
    per_driver = Window.partitionBy(KEY).orderBy("effective_from")
    versions = once.withColumn("_hash", change_hash(TRACKED)).withColumn("_before", F.lag("_hash").over(per_driver))
    begun = versions.where(F.col("_before").isNull() | (F.col("_before") != F.col("_hash")))
    following = F.lead(F.struct("effective_from")).over(per_driver)
    begun = begun.withColumn("_next", following)
    return begun.select(
        KEY, TRACKED, "effective_from", "_hash", next_keys(F.lit(0)).alias("surrogate_key"),
        F.col("_next.effective_from").alias("effective_to"), F.col("_next").isNull().alias("is_current"),
    )


def version_histories(dim: DataFrame) -> DataFrame:
    """One row per driver with all its versions as a sorted array (for as-of lookups)."""
    v = F.struct("effective_from", TRACKED, "effective_to")
    return dim.groupBy(KEY).agg(F.array_sort(F.collect_list(v)).alias("_versions"))


def name_as_of(readings: DataFrame, histories: DataFrame) -> DataFrame:
    """Adds the driver_name valid at each reading's time.

    The version valid at the time is taken when exactly one is; otherwise the
    one with the latest effective_from at or before the time (ties to the
    greatest name); NULL when no version starts by then.  Each driver's
    versions travel as one array, so the lookup is a 1:1 join followed by
    array functions, not a join that multiplies readings by versions.
    """
    r = readings.alias("r").join(histories.alias("h"), F.col(f"r.{KEY}") == F.col(f"h.{KEY}"), "left")
    r = r.select("r.*", "h._versions")
    started = F.filter("_versions", lambda v: v["effective_from"] <= F.col("timestamp"))
    valid = F.filter(started, lambda v: v["effective_to"].isNull() | (v["effective_to"] > F.col("timestamp")))
    latest = F.array_max(F.transform(started, lambda v: F.struct(v["effective_from"].alias("f"), v[TRACKED].alias("n"))))
    name = F.when(F.size(valid) == 1, F.element_at(valid, 1)[TRACKED]).otherwise(latest["n"])
    return r.withColumn(TRACKED, name).drop("_versions")
