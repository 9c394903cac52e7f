"""Occupancy jobs: readings, features and the summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkcast.operators.current import accepted_latest_rows, merge_latest
from parkcast.operators.ranking import top_k_per_group
from parkcast.operators.readings import accepted, clean_readings, flatten_entities, occupancy_features
from parkcast.operators.series import even_series
from parkcast.session import fresh_path
from parkcast.sources.versions import merge_into
from parkcast.tables import read_table

# ---------------------------------------------------------------- inputs


def load_clean(spark: SparkSession, root: str, keep: tuple[str, ...] = (), lot_cols: tuple[str, ...] = ()) -> DataFrame:
    """Classified readings from the landed feed and the capacity list;
    ``keep`` carries feed columns along, ``lot_cols`` adds car-park columns."""
    feed = read_table(spark, root, "feed_snapshots")
    return clean_readings(flatten_entities(feed, *keep), read_table(spark, root, "car_parks"), *lot_cols)


def load_features(spark: SparkSession, root: str, keep: tuple[str, ...] = (), lot_cols: tuple[str, ...] = ()) -> DataFrame:
    return occupancy_features(load_clean(spark, root, keep, lot_cols), *keep, *lot_cols)


# SQL of the classified readings, shared by the reference queries below.
CLEAN_READINGS_SQL = """
WITH flat AS (
  SELECT name.value AS name,
         TRY_CAST(trunc(TRY_CAST(trim(availableSpotNumber.value) AS DOUBLE)) AS INTEGER) AS free,
         fetched_at AS ts, id, fetched_at, landed_at
  FROM feed_snapshots),
joined AS (
  SELECT f.*, c.capacity, c.city, CAST(f.free AS DOUBLE) / c.capacity AS ratio
  FROM flat f LEFT JOIN car_parks c ON f.name = c.name),
classed AS (
  SELECT *, CASE WHEN 10 - CAST(round(ratio * 10) AS INTEGER) = 0 THEN 1
                 ELSE 10 - CAST(round(ratio * 10) AS INTEGER) END AS occupation
  FROM joined)
SELECT *, CASE WHEN free IS NULL OR free = -1 THEN 'unavailable'
               WHEN capacity IS NULL THEN 'unknown_name'
               WHEN occupation NOT BETWEEN 1 AND 10 THEN 'out_of_range' END AS reject_reason
FROM classed
"""

OCCUPANCY_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT name, free, ts, CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, CAST(day(ts) AS INTEGER) AS day,
       CAST(month(ts) AS INTEGER) AS month, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) AS INTEGER) AS minute, ratio, occupation,
       CAST(round(minute(ts) / 30.0) * 30 AS INTEGER) AS hour_interval, capacity, city, id, fetched_at
FROM clean WHERE reject_reason IS NULL
"""

# ---------------------------------------------------------------- readings

FLATTEN_READINGS_SQL = """
SELECT name.value AS name,
       TRY_CAST(trunc(TRY_CAST(trim(availableSpotNumber.value) AS DOUBLE)) AS INTEGER) AS free,
       fetched_at AS ts
FROM feed_snapshots
"""


def flatten_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings: name, free spaces as an integer, ingest minute."""
    return flatten_entities(read_table(spark, root, "feed_snapshots"))


CLEAN_READINGS_JOB_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT name, free, ts, capacity, ratio, occupation, reject_reason FROM clean
"""


def clean_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every reading accepted or rejected, with capacity, ratio and class."""
    return load_clean(spark, root).select("name", "free", "ts", "capacity", "ratio", "occupation", "reject_reason")


OCCUPANCY_FEATURES_JOB_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL})
SELECT name, free, ts, weekday, day, month, hour, minute, ratio, occupation, hour_interval FROM f
"""


def occupancy_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The training feature table."""
    return load_features(spark, root)


# ---------------------------------------------------------------- summaries

OCCUPANCY_BY_WEEKDAY_HOUR_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL})
SELECT name, weekday, hour, COUNT(*) AS readings, SUM(occupation) AS class_sum,
       SUM(occupation) / COUNT(*) AS mean_class, AVG(ratio) AS mean_ratio
FROM f GROUP BY name, weekday, hour
"""


def occupancy_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """How full each car park is by weekday and hour: accepted readings,
    class sum, mean class and mean free ratio."""
    return summarize_weekday_hour(load_features(spark, root))


def summarize_weekday_hour(features: DataFrame) -> DataFrame:
    return (features.groupBy("name", "weekday", "hour")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("occupation").alias("class_sum"),
                 F.avg("ratio").alias("mean_ratio"))
            .select("name", "weekday", "hour", "readings", "class_sum",
                    (F.col("class_sum") / F.col("readings")).alias("mean_class"), "mean_ratio"))


HOURLY_OCCUPANCY_PROFILE_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL})
SELECT name, hour, COUNT(*) AS readings, MIN(free) AS min_free, MAX(free) AS max_free,
       AVG(free) AS mean_free, AVG(ratio) AS mean_ratio,
       AVG(CASE WHEN occupation = 10 THEN 1.0 ELSE 0.0 END) AS full_share
FROM f GROUP BY name, hour
"""


def hourly_occupancy_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical day per car park: free-space statistics by hour of day."""
    return (load_features(spark, root).groupBy("name", "hour")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("free").alias("min_free"),
                 F.max("free").alias("max_free"), F.avg("free").alias("mean_free"),
                 F.avg("ratio").alias("mean_ratio"),
                 F.avg((F.col("occupation") == 10).cast("double")).alias("full_share")))


HALF_HOUR_PROFILE_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL})
SELECT name, weekday, hour, hour_interval, COUNT(*) AS readings, AVG(ratio) AS mean_ratio
FROM f GROUP BY name, weekday, hour, hour_interval
"""


def half_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean free ratio per car park, weekday, hour and half-hour bucket."""
    return (load_features(spark, root).groupBy("name", "weekday", "hour", "hour_interval")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("ratio").alias("mean_ratio")))


DAILY_PEAK_OCCUPANCY_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL}),
d AS (SELECT name, CAST(ts AS DATE) AS day, COUNT(*) AS readings, MAX(occupation) AS peak_class,
             MIN(free) AS min_free FROM f GROUP BY 1, 2)
SELECT d.name, d.day, d.readings, d.peak_class,
       (SELECT MIN(ts) FROM f WHERE f.name = d.name AND CAST(f.ts AS DATE) = d.day
                                AND f.occupation = d.peak_class) AS first_peak_at, d.min_free
FROM d
"""


def daily_peak_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per car park and day: the highest class reached and when first."""
    f = load_features(spark, root)
    return (f.groupBy("name", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.max("occupation").alias("peak_class"),
                 F.min_by("ts", F.struct(-F.col("occupation"), F.col("ts"))).alias("first_peak_at"),
                 F.min("free").alias("min_free")))


BUSIEST_CAR_PARKS_TOP_K_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL}),
d AS (SELECT CAST(ts AS DATE) AS day, name, AVG(occupation) AS mean_class, COUNT(*) AS readings
      FROM f GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY mean_class DESC, readings DESC,
                                         name COLLATE "binary" ASC) AS INTEGER) AS rank FROM d)
SELECT day, rank, name, mean_class, readings FROM r WHERE rank <= 10
"""


def busiest_car_parks_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k car parks with the highest mean class on each day."""
    daily = (load_features(spark, root).groupBy(F.to_date("ts").alias("day"), "name")
             .agg(F.avg("occupation").alias("mean_class"), F.count(F.lit(1)).alias("readings")))
    order = [F.col("mean_class").desc(), F.col("readings").desc(), F.col("name").asc()]
    ranked = top_k_per_group(daily, ["day"], order, k, spread=["name"])
    return ranked.select("day", F.col("rank").cast("int"), "name", "mean_class", "readings")


FEED_QUALITY_REPORT_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL})
SELECT id AS entity_id, CAST(fetched_at AS DATE) AS day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE reject_reason = 'unavailable') AS unavailable,
       COUNT(*) FILTER (WHERE reject_reason = 'unknown_name') AS unknown_name,
       COUNT(*) FILTER (WHERE reject_reason = 'out_of_range') AS out_of_range,
       COUNT(*) FILTER (WHERE reject_reason IS NULL) AS accepted
FROM c GROUP BY 1, 2
"""


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed entity and day: accepted rows and rejects by reason."""
    c = load_clean(spark, root, keep=("id",))
    reason = F.col("reject_reason")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return (c.groupBy(F.col("id").alias("entity_id"), F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), n(reason == "unavailable")("unavailable"),
                 n(reason == "unknown_name")("unknown_name"), n(reason == "out_of_range")("out_of_range"),
                 n(reason.isNull())("accepted")))


WEEKLY_CLASS_DISTRIBUTION_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL}),
w AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, occupation, COUNT(*) AS readings
      FROM f GROUP BY 1, 2)
SELECT week_start, occupation, readings, readings / SUM(readings) OVER (PARTITION BY week_start) AS share
FROM w
"""


def weekly_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of each occupancy class per Monday-based week."""
    w = (load_features(spark, root)
         .groupBy(F.to_date(F.date_trunc("week", "ts")).alias("week_start"), "occupation")
         .agg(F.count(F.lit(1)).alias("readings")))
    total = F.sum("readings").over(Window.partitionBy("week_start"))
    return w.withColumn("share", F.col("readings") / total)


CITY_OCCUPANCY_WINDOWS_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL})
SELECT city, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, COUNT(*) AS readings,
       SUM(free) AS free_sum, SUM(capacity) AS capacity_sum,
       1 - CAST(SUM(free) AS DOUBLE) / SUM(capacity) AS occupied_share
FROM f GROUP BY 1, 2
"""


def city_occupancy_windows(spark: SparkSession, root: str) -> DataFrame:
    """City-wide free spaces and capacity in 15-minute tumbling windows."""
    f = load_features(spark, root, lot_cols=("capacity", "city"))
    return (f.groupBy("city", F.window("ts", "15 minutes").getField("start").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("free").alias("free_sum"),
                 F.sum("capacity").alias("capacity_sum"))
            .withColumn("occupied_share", 1 - F.col("free_sum") / F.col("capacity_sum")))


def approx_ratio_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the free ratio per car park.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost is
    one partial aggregation however long the history; the rank error is at
    most ``1 / accuracy`` of each group's rows."""
    q = F.percentile_approx("ratio", [0.5, 0.9], accuracy)
    return (load_features(spark, root).groupBy("name")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("name", "readings", F.col("q")[0].alias("p50_ratio"), F.col("q")[1].alias("p90_ratio")))


LATEST_OCCUPANCY_UPSERT_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
a AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts DESC, landed_at DESC, free ASC) AS rn
      FROM c WHERE reject_reason IS NULL)
SELECT name, ts, landed_at, free, ratio, occupation FROM a WHERE rn = 1
"""


def latest_occupancy_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The newest accepted reading per car park, merged into the
    current-occupancy table at ``table`` (a new one by default)."""
    rows = accepted_latest_rows(read_table(spark, root, "feed_snapshots"), read_table(spark, root, "car_parks"))
    return merge_into(spark, table or fresh_path(spark, "current-occupancy"), lambda current: merge_latest(current, rows))


# ---------------------------------------------------------------- even series

REGULAR_OCCUPANCY_SERIES_SQL = f"""
WITH c AS (SELECT name, ts, arg_max(struct_pack(free, ratio, occupation), struct_pack(a := landed_at, b := -free)) AS r
           FROM ({CLEAN_READINGS_SQL}) WHERE reject_reason IS NULL GROUP BY ALL),
g AS (SELECT name, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, MIN(ts) + INTERVAL 899999999 MICROSECOND), MAX(ts),
                                          INTERVAL 15 MINUTE)) AS slot FROM c GROUP BY name)
SELECT g.name, slot, c.ts AS read_at, r.free AS free, r.ratio AS ratio, r.occupation AS occupation,
       CAST((epoch_us(slot) - epoch_us(c.ts)) // 60000000 AS BIGINT) AS age_minutes
FROM g ASOF JOIN c ON g.name = c.name AND g.slot >= c.ts
"""


def regular_occupancy_series(spark: SparkSession, root: str) -> DataFrame:
    """Each car park's occupancy every 15 minutes, carrying the last known reading forward."""
    clean = accepted(load_clean(spark, root, ("landed_at",)))
    newest = F.max_by(F.struct("free", "ratio", "occupation"), F.struct("landed_at", -F.col("free")))
    readings = clean.groupBy("name", "ts").agg(newest.alias("_r")).select("name", "ts", "_r.*")
    return even_series(readings, "name", ["free", "ratio", "occupation"])
