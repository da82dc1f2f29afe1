"""Timelines: what was in force at a time, and gaps without any event.

An as-of join lays both tables on one timeline per key and carries the last
event forward, so rows are sorted and never compared with each other.  A key
may hold a large share of all rows; its timeline is therefore cut into slices.
Only each slice's last event is carried on to later slices, which is one small
row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def as_of(rows: DataFrame, events: DataFrame, keys: list[str], time: str, ties: list[str], slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every row with the event in force at its time, as the struct column ``event``.

    That is the latest event of the same keys whose time is not after the
    row's; of equal times, the one with the largest ``ties``.  ``event`` is
    NULL where there is none, where a key is NULL or where the row has no time.
    All rows stay, repeated ones too.
    """
    slice_ = F.floor(F.unix_micros(time) / (slice_seconds * 1_000_000)).cast("long").alias("slice")
    known = F.lit(True)
    for k in [*keys, time]:
        known = known & F.col(k).isNotNull()
    place = F.struct(time, *ties)
    event = F.struct(*events.columns).alias("event")
    events = events.where(known).select(*keys, slice_, F.col(time).alias("at"), place.alias("place"), event)
    asked = rows.select(*keys, slice_, F.col(time).alias("at"), F.struct(*rows.columns).alias("row"))

    own = [*keys, "slice"]
    line = asked.unionByName(events, allowMissingColumns=True)
    # Events come before the rows of the same time, in the order of their ties.
    within = Window.partitionBy(*own).orderBy("at", F.col("row").isNotNull(), "place")
    found = line.withColumn("event", F.last("event", ignorenulls=True).over(within)).where("row is not null").select(*own, "row", "event")

    last = events.groupBy(*own).agg(F.max_by("event", "place").alias("last"))
    slices = asked.select(*own).distinct().join(last, own, "full")
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*own, F.last("last", ignorenulls=True).over(before).alias("carried")).where("carried is not null")
    return found.join(carried, own, "left").select("row.*", F.coalesce("event", "carried").alias("event"))


def silent_periods(days: DataFrame, key: str, least: int) -> DataFrame:
    """Runs of at least ``least`` days without an event that follow a day with one.

    ``days`` has the key and ``day``, repeated or not.  Returns the key,
    silent_from, silent_to, n_days and resumed; a run that nothing ends lasts
    until the last day of any key.
    """
    days = days.select(key, "day").distinct()
    end = days.agg(F.date_add(F.max("day"), 1).alias("end"))
    after = days.withColumn("next", F.lead("day").over(Window.partitionBy(key).orderBy("day")))
    until = F.coalesce("next", "end")
    gaps = after.crossJoin(F.broadcast(end)).withColumn("n_days", F.date_diff(until, "day") - 1).where(F.col("n_days") >= least)
    return gaps.select(key, F.date_add("day", 1).alias("silent_from"), F.date_sub(until, 1).alias("silent_to"), "n_days", F.col("next").isNotNull().alias("resumed"))
