"""Hours of each car park: a table kept up to date day by day, and hours unlike the usual."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkcast.functions import from_wall_micros, wall_micros
from parkcast.operators.readings import clean_readings, flatten_entities
from parkcast.plans.occupancy import CLEAN_READINGS_SQL, OCCUPANCY_FEATURES_SQL, load_features
from parkcast.session import fresh_path
from parkcast.tables import read_table

BUILD_HOURLY_HISTORY_SQL = f"""
WITH landed_once AS (
  SELECT id, fetched_at, struct_pack(value := name.value) AS name,
         struct_pack(value := availableSpotNumber.value) AS availableSpotNumber, MIN(landed_at) AS landed_at
  FROM feed_snapshots GROUP BY ALL),
clean AS ({CLEAN_READINGS_SQL.replace("FROM feed_snapshots", "FROM landed_once")})
SELECT name, date_trunc('hour', ts) AS hour_start, COUNT(*) AS readings, MIN(free) AS min_free, MAX(free) AS max_free,
       AVG(free) AS mean_free, AVG(ratio) AS mean_ratio, MAX(landed_at) AS changed_at
FROM clean WHERE reject_reason IS NULL GROUP BY 1, 2
"""

# What tells one reading from another; a retried or repeated landing has them all alike.
READING = ("id", "ts", "name", "free_text")
_HOUR = 3_600_000_000


def _hour_start(ts: str) -> Column:
    return from_wall_micros(F.floor(wall_micros(ts) / _HOUR) * _HOUR)


def first_landings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading, as it landed first, with ``accepted`` for its missing reject reason.

    Only numbers, times and flags are kept beside the key, so rows are summed up by
    hash and needn't be sorted."""
    rows = readings.withColumn("accepted", F.col("reject_reason").isNull())
    return rows.groupBy(*READING).agg(*[F.min_by(c, "landed_at").alias(c) for c in ("free", "ratio", "accepted")],
                                      F.min("landed_at").alias("landed_at"))


def summarize_hours(readings: DataFrame) -> DataFrame:
    """Free spaces per car park and wall-clock hour, from the accepted ones of distinct readings."""
    return readings.where("accepted").groupBy("name", _hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("free").alias("min_free"), F.max("free").alias("max_free"),
        F.avg("free").alias("mean_free"), F.avg("ratio").alias("mean_ratio"), F.max("landed_at").alias("changed_at"))


def load_landings(feed: DataFrame, car_parks: DataFrame, table: str) -> None:
    """Add landed feed rows to the hourly table at ``table`` and correct the hours they touch.

    ``readings`` below it keeps every reading, rejected ones with their reason.  The
    dates that the new rows belong to are summed up again from all their readings
    and written as a newer load to ``hours``; other dates are neither read nor
    written.  Files are only added, so rows may come late, in any order or again,
    and a load that broke off is mended by repeating it.  One load runs at a time."""
    text = F.col("availableSpotNumber").getField("value").alias("free_text")
    readings = clean_readings(flatten_entities(feed, "id", text, "landed_at"), car_parks)
    dates = [r[0] for r in feed.select(F.to_date("fetched_at")).distinct().collect()]  # calendar dates of one load
    if not dates:
        return
    (readings.withColumn("reading_date", F.to_date("ts")).hint("rebalance", "reading_date")
     .write.mode("append").partitionBy("reading_date").parquet(f"{table}/readings"))
    touched = feed.sparkSession.read.schema(readings.schema).parquet(*[f"{table}/readings/reading_date={d}" for d in dates])
    hours = summarize_hours(first_landings(touched))
    (hours.withColumn("reading_date", F.to_date("hour_start")).hint("rebalance", "reading_date")
     .write.partitionBy("reading_date").parquet(f"{table}/hours/load={time.time_ns() // 1_000_000}"))


def read_hours(spark: SparkSession, table: str) -> DataFrame:
    """The hourly table: each date as its newest load left it."""
    hours = spark.read.parquet(f"{table}/hours")
    newest = hours.groupBy("reading_date").agg(F.max("load").alias("load"))
    return hours.join(newest, ["reading_date", "load"], "left_semi").drop("reading_date", "load")


def by_landing_day(feed: DataFrame) -> DataFrame:
    """``feed`` laid out by ``landing_day``, so that reading a day reads no other day's rows."""
    path = fresh_path(feed.sparkSession, "landings")
    (feed.select("id", "fetched_at", "landed_at", "name", "availableSpotNumber", F.to_date("landed_at").alias("landing_day"))
     .hint("rebalance", "landing_day").write.partitionBy("landing_day").parquet(path))
    return feed.sparkSession.read.parquet(path)


def build_hourly_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load the feed into an hourly table, one landing day after the other, as a daily job would."""
    table = table or fresh_path(spark, "hourly-history")
    feed, car_parks = by_landing_day(read_table(spark, root, "feed_snapshots")), read_table(spark, root, "car_parks")
    for (day,) in feed.select("landing_day").distinct().orderBy("landing_day").collect():
        load_landings(feed.where(F.col("landing_day") == day).drop("landing_day"), car_parks, table)
    return read_hours(spark, table)


UNUSUAL_HOURS_SQL = f"""
WITH h AS (SELECT name, CAST(ts AS DATE) AS day, hour, weekday, COUNT(*) AS readings, AVG(occupation) AS mean_class
           FROM ({OCCUPANCY_FEATURES_SQL}) GROUP BY ALL)
SELECT a.name, a.day, a.hour, a.readings, a.mean_class, AVG(b.mean_class) AS usual_class,
       a.mean_class / AVG(b.mean_class) AS times_usual
FROM h a LEFT JOIN h b ON a.name = b.name AND a.weekday = b.weekday AND a.hour = b.hour AND a.day <> b.day
GROUP BY a.name, a.day, a.hour, a.readings, a.mean_class
"""


def unusual_hours(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of every car park beside the mean of the same weekday and hour on all other days."""
    return compare_with_usual(load_features(spark, root))


def compare_with_usual(features: DataFrame) -> DataFrame:
    """Mean class per ``name``, day and hour, and how many times the usual it is.

    Readings are summed up by hour first, so a window holds one row a week.  A day
    counts once in the usual class, and never in its own."""
    hours = features.groupBy("name", F.to_date("ts").alias("day"), "weekday", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("occupation").alias("mean_class"))
    alike = Window.partitionBy("name", "weekday", "hour")
    others = F.sum("mean_class").over(alike) - F.col("mean_class")
    return (hours.withColumn("usual_class", F.try_divide(others, F.count(F.lit(1)).over(alike) - 1))
            .select("name", "day", "hour", "readings", "mean_class", "usual_class",
                    (F.col("mean_class") / F.col("usual_class")).alias("times_usual")))
