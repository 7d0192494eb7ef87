"""As-of lookup: the state that held at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_at(events: DataFrame, versions: DataFrame, key: str, at: str, version: tuple[str, ...], state: str,
             bucket: int) -> DataFrame:
    """Add `state` of the newest version of the event's key whose time is up to and including the event's.

    Both sides have `key` and the whole-number time `at`; versions are ordered by `at`,
    then by `version`. Events without a key, a time or an earlier version get null.
    Nothing is paired: events and versions are put in one order per key and time range
    of `bucket`, so a busy key is split over many tasks, and what held when a range
    began comes from a summary with one row per key and range. Both inputs are read
    twice, so write them first if they are costly.
    """
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    held = F.struct(at, *version, F.col(state).alias("state"))
    seen = versions.where(timed).select(key, at, F.floor(F.col(at) / bucket).alias("_range"), held.alias("_held"))
    # Events that can't have a state are spread over tasks of their own.
    asked = events.withColumn("_range", F.when(timed, F.floor(F.col(at) / bucket))).withColumn(
        "_spread", F.when(~timed, F.pmod(F.xxhash64(*events.columns), F.lit(1000))))
    # Rows of equal time and kind are peers, so a version counts for all events of its moment.
    upto = Window.partitionBy(key, "_range", "_spread").orderBy(at, F.col("_held").isNull())
    own = asked.unionByName(seen, allowMissingColumns=True).withColumn("_own", F.max("_held").over(upto)).where("_held is null")
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = asked.where(timed).select(key, "_range", F.lit(None).cast(seen.schema["_held"].dataType).alias("_held")).union(
        seen.select(key, "_range", "_held")).groupBy(key, "_range").agg(F.max("_held").alias("_last"))
    starts = ranges.select(key, "_range", F.max("_last").over(before).alias("_start"))
    return own.join(starts, [key, "_range"], "left").select(*events.columns, F.coalesce("_own", "_start")["state"].alias(state))
