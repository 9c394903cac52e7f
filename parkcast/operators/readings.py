"""Readings: flatten, classify against the capacity list, derive features.

The chain is narrow until the capacity lookup, an equi-join on the exact
name.  The capacity list is a dimension; Catalyst broadcasts it while its
size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffle join (with adaptive skew splitting) beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkcast.functions import (
    day_of_month, free_ratio, half_hour, occupancy_class, occupancy_decile, parse_int, parse_stamp, weekday,
)

UNAVAILABLE_SENTINEL = -1

REJECT_UNAVAILABLE = "unavailable"
REJECT_UNKNOWN_NAME = "unknown_name"
REJECT_OUT_OF_RANGE = "out_of_range"


def flatten_readings(log: DataFrame, ts_from: str = "fetched_at") -> DataFrame:
    """Typed readings ``(name, free, ts)`` from reading-log rows.

    ``free`` is the count text read as a number and truncated; bad text is
    NULL.  ``ts`` is the ingest minute, taken from ``fetched_at`` or parsed
    back from the ``stamp`` text when ``ts_from="stamp"``."""
    ts = parse_stamp("stamp") if ts_from == "stamp" else F.col(ts_from)
    return log.select("name", parse_int("free_text").alias("free"), ts.alias("ts"))


def flatten_entities(feed: DataFrame, *keep: str) -> DataFrame:
    """Typed readings straight from landed feed entities (nested columns);
    ``keep`` names feed columns to carry along."""
    return feed.select(
        F.col("name").getField("value").alias("name"),
        parse_int(F.col("availableSpotNumber").getField("value")).alias("free"),
        F.col("fetched_at").alias("ts"),
        *keep,
    )


def with_capacity(readings: DataFrame, car_parks: DataFrame, *extra: str) -> DataFrame:
    """Attach ``capacity`` (and ``extra`` car-park columns) by exact name;
    unknown names get NULL.  Car-park names are unique, so rows are kept 1:1."""
    lots = car_parks.select("name", "capacity", *extra)
    return readings.join(lots, "name", "left")


def classify(df: DataFrame) -> DataFrame:
    """Add ``ratio``, ``occupation`` and ``reject_reason`` to rows with
    ``free`` and ``capacity``.  The first reason that applies wins."""
    ratio = free_ratio("free", "capacity")
    df = df.withColumn("ratio", ratio).withColumn("occupation", occupancy_class(occupancy_decile("ratio")))
    reason = (
        F.when(F.col("free").isNull() | (F.col("free") == UNAVAILABLE_SENTINEL), F.lit(REJECT_UNAVAILABLE))
        .when(F.col("capacity").isNull(), F.lit(REJECT_UNKNOWN_NAME))
        .when(F.coalesce(~F.col("occupation").between(1, 10), F.lit(True)), F.lit(REJECT_OUT_OF_RANGE))
    )
    return df.withColumn("reject_reason", reason)


def clean_readings(readings: DataFrame, car_parks: DataFrame, *extra: str) -> DataFrame:
    """Every reading with capacity, ratio, class and a reject reason (NULL
    when accepted).  Rejected rows stay, so the result doubles as quarantine."""
    return classify(with_capacity(readings, car_parks, *extra))


def accepted(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("reject_reason").isNull())


def rejected(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("reject_reason").isNotNull())


def add_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Wall-clock calendar parts of ``ts`` (no zone conversion) and the
    half-hour bucket."""
    t = F.col(ts)
    return (df.withColumn("weekday", weekday(t)).withColumn("day", day_of_month(t))
            .withColumn("month", F.month(t)).withColumn("hour", F.hour(t))
            .withColumn("minute", F.minute(t)).withColumn("hour_interval", half_hour("minute")))


FEATURE_COLUMNS = ("name", "free", "ts", "weekday", "day", "month", "hour", "minute", "ratio",
                   "occupation", "hour_interval")


def occupancy_features(clean: DataFrame, *keep: str) -> DataFrame:
    """The training feature table: accepted readings with calendar parts."""
    return add_calendar(accepted(clean)).select(*FEATURE_COLUMNS, *keep)
