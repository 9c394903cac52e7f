"""Feed health: ingest, duplicates, lateness, gaps, stuck counters, naming.

These jobs read the landed feed directly and keep every row; they are the
evidence for fixing the feed, the capacity list, or partition completeness.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkcast.functions import format_stamp, micros_between, minutes_between, parse_int, seconds_between
from parkcast.functions.text import loose_key
from parkcast.operators.sequences import runs, with_previous
from parkcast.plans.occupancy import OCCUPANCY_FEATURES_SQL, load_features
from parkcast.session import fresh_path, ship_package
from parkcast.sources.feed import LOG_COLUMNS, append_readings, ingest_entities, scan_readings
from parkcast.sources.versions import merge_into
from parkcast.tables import read_table

# ---------------------------------------------------------------- ingest

INGEST_FEED_SNAPSHOTS_SQL = """
SELECT CAST(fetched_at AS DATE) AS reading_date, fetched_at, id AS entity_id, name.value AS name,
       availableSpotNumber.value AS free_text, strftime(fetched_at, '%Y-%m-%dT%H%M') AS stamp, source_file
FROM feed_snapshots
"""


def ingest_feed_snapshots(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Stamp every landed entity with its ingest minute and append it to the
    date-partitioned reading log; returns the log as read back.

    Without ``log_path`` a fresh log folder under the work root is used."""
    log_path = log_path or fresh_path(spark, "reading-log")
    append_readings(ingest_entities(read_table(spark, root, "feed_snapshots")), log_path)
    return scan_readings(spark, log_path).select(*LOG_COLUMNS)


# ---------------------------------------------------------------- duplicates

DUPLICATE_LANDINGS_REPORT_SQL = """
SELECT id AS entity_id, fetched_at, name.value AS name, availableSpotNumber.value AS free_text,
       COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files, MIN(landed_at) AS first_landed_at
FROM feed_snapshots
GROUP BY id, fetched_at, name.value, availableSpotNumber.value HAVING COUNT(*) > 1
"""

READING_KEY = ("entity_id", "fetched_at", "name", "free_text")
#: Readings that one task sorts, about.
TASK_ROWS = 500_000


def _reading_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_snapshots").select(
        F.col("id").alias("entity_id"), "fetched_at", F.col("name").getField("value").alias("name"),
        F.col("availableSpotNumber").getField("value").alias("free_text"), "source_file", "landed_at")


def duplicate_landings_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings that landed more than once (NULLs group together)."""
    return (_reading_rows(spark, root).groupBy(*READING_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"),
                 F.min("landed_at").alias("first_landed_at"))
            .where(F.col("copies") > 1))


DEDUPE_READING_LOG_SQL = """
SELECT entity_id, fetched_at, name, free_text, strftime(fetched_at, '%Y-%m-%dT%H%M') AS stamp,
       source_file, landed_at
FROM (SELECT id AS entity_id, fetched_at, name.value AS name, availableSpotNumber.value AS free_text,
             source_file, landed_at,
             row_number() OVER (PARTITION BY id, fetched_at, name.value, availableSpotNumber.value
                                ORDER BY landed_at, source_file) AS rn
      FROM feed_snapshots) WHERE rn = 1
"""


def dedupe_readings(rows: DataFrame) -> DataFrame:
    """One row per distinct reading, keeping its earliest landing (least
    ``landed_at``, then least ``source_file``).

    Such a choice sorts the rows of a task by reading.  They are therefore dealt out
    first, to as many tasks as keep each one's share about the same for any log."""
    first = F.min_by(F.struct("source_file", "landed_at"), F.struct("landed_at", "source_file"))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS))
    return (rows.repartition(tasks, *READING_KEY).groupBy(*READING_KEY).agg(first.alias("_first"))
            .select(*READING_KEY, format_stamp("fetched_at").alias("stamp"),
                    F.col("_first").getField("source_file").alias("source_file"),
                    F.col("_first").getField("landed_at").alias("landed_at")))


def dedupe_reading_log(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Add the landed feed to the de-duplicated reading log at ``log`` (a new one
    by default) and return the log."""
    landed = ingest_entities(read_table(spark, root, "feed_snapshots"))
    return merge_deduplicated(landed, log or fresh_path(spark, "reading-log")).drop("reading_date")


def merge_deduplicated(landed: DataFrame, log: str) -> DataFrame:
    """Merge reading-log rows into the log at ``log``, one row per distinct reading.

    The date partitions are rewritten as the log's next version, so readers never
    see repeats or a half-written log, and merging rows again changes nothing."""
    def merge(held: DataFrame | None) -> DataFrame:
        rows = landed if held is None else held.unionByName(landed)
        return dedupe_readings(rows).withColumn("reading_date", F.to_date("fetched_at")).hint("rebalance", "reading_date")

    return merge_into(landed.sparkSession, log, merge, "reading_date")


# ---------------------------------------------------------------- lateness

LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (SELECT *, CAST(trunc((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS lag_s
           FROM feed_snapshots)
SELECT CAST(fetched_at AS DATE) AS day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag_s >= 3600) AS late_rows,
       COUNT(*) FILTER (WHERE CAST(landed_at AS DATE) > CAST(fetched_at AS DATE)) AS next_day_rows,
       MAX(lag_s) AS max_lag_seconds
FROM l GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, root: str, late_seconds: int = 3600) -> DataFrame:
    """Per reading date: rows, late rows, rows landing on a later date, worst lag."""
    feed = read_table(spark, root, "feed_snapshots", "fetched_at", "landed_at")
    lag = seconds_between("fetched_at", "landed_at")
    return (feed.withColumn("lag", lag)
            .groupBy(F.to_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("lag") >= late_seconds, 1)).alias("late_rows"),
                 F.count(F.when(F.to_date("landed_at") > F.to_date("fetched_at"), 1)).alias("next_day_rows"),
                 F.max("lag").alias("max_lag_seconds")))


# ---------------------------------------------------------------- gaps and runs

FEED_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id, fetched_at FROM feed_snapshots),
l AS (SELECT id, lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS prev, fetched_at FROM d)
SELECT id AS entity_id, prev AS gap_start, fetched_at AS gap_end,
       (epoch_us(fetched_at) - epoch_us(prev)) // 60000000 AS gap_minutes
FROM l WHERE fetched_at > prev + INTERVAL 60 MINUTE
"""


def feed_gaps(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Stretches longer than ``minutes`` in which a feed entity sent nothing."""
    return find_gaps(read_table(spark, root, "feed_snapshots", "id", "fetched_at"), minutes)


def find_gaps(feed: DataFrame, minutes: int) -> DataFrame:
    """Gaps longer than ``minutes`` between the ``fetched_at`` of each ``id``.

    No gap fits into a window of that length, so each window is reduced to its first and
    last time.  What is left of an entity depends on the length of its history only,
    however often it sends."""
    window = F.window("fetched_at", f"{minutes} minutes").getField("start").alias("_window")
    ends = feed.groupBy("id", window).agg(F.min("fetched_at").alias("gap_end"), F.max("fetched_at").alias("_last"))
    follow = ends.withColumn("gap_start", F.lag("_last").over(Window.partitionBy("id").orderBy("_window")))
    return follow.where(micros_between("gap_start", "gap_end") > minutes * 60_000_000).select(
        F.col("id").alias("entity_id"), "gap_start", "gap_end", minutes_between("gap_start", "gap_end").alias("gap_minutes"))


STUCK_SENSOR_RUNS_SQL = """
WITH k AS (SELECT DISTINCT id, fetched_at, free FROM (
             SELECT id, fetched_at,
                    TRY_CAST(trunc(TRY_CAST(trim(availableSpotNumber.value) AS DOUBLE)) AS INTEGER) AS free
             FROM feed_snapshots) WHERE free IS NOT NULL AND free <> -1),
l AS (SELECT *, CASE WHEN lag(free) OVER w IS NULL OR lag(free) OVER w <> free THEN 1 ELSE 0 END AS s
      FROM k WINDOW w AS (PARTITION BY id ORDER BY fetched_at, free)),
g AS (SELECT *, SUM(s) OVER (PARTITION BY id ORDER BY fetched_at, free ROWS UNBOUNDED PRECEDING) AS run FROM l)
SELECT id AS entity_id, MIN(fetched_at) AS run_start, free, MAX(fetched_at) AS run_end, COUNT(*) AS readings
FROM g GROUP BY id, run, free HAVING COUNT(*) >= 6
"""


def stuck_sensor_runs(spark: SparkSession, root: str, min_readings: int = 6) -> DataFrame:
    """Runs of at least ``min_readings`` equal consecutive free counts per entity."""
    feed = read_table(spark, root, "feed_snapshots", "id", "fetched_at", "availableSpotNumber")
    r = (feed.select("id", "fetched_at", parse_int(F.col("availableSpotNumber").getField("value")).alias("free"))
         .where(F.col("free").isNotNull() & (F.col("free") != -1)).distinct())
    labelled = runs(r, ["id"], ["fetched_at", "free"], "free", F.to_date("fetched_at"))
    return (labelled.groupBy("id", "run_id", "free")
            .agg(F.min("fetched_at").alias("run_start"), F.max("fetched_at").alias("run_end"),
                 F.count(F.lit(1)).alias("readings"))
            .where(F.col("readings") >= min_readings)
            .select(F.col("id").alias("entity_id"), "run_start", "free", "run_end", "readings"))


OCCUPANCY_CLASS_CHANGES_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL}),
t AS (SELECT DISTINCT name, ts, occupation FROM f),
l AS (SELECT name, ts, occupation, lag(occupation) OVER (PARTITION BY name ORDER BY ts, occupation) AS prev FROM t)
SELECT name, ts, occupation AS to_class, prev AS from_class FROM l WHERE prev IS NOT NULL AND prev <> occupation
"""


def _class_triples(spark: SparkSession, root: str) -> DataFrame:
    return load_features(spark, root).select("name", "ts", "occupation").distinct()


def occupancy_class_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of occupancy class per car park between consecutive readings."""
    p = with_previous(_class_triples(spark, root), ["name"], ["ts", "occupation"], ["occupation"], F.to_date("ts"))
    return (p.where(F.col("prev_occupation").isNotNull() & (F.col("prev_occupation") != F.col("occupation")))
            .select("name", "ts", F.col("occupation").alias("to_class"), F.col("prev_occupation").alias("from_class")))


FULL_EPISODES_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL}),
t AS (SELECT DISTINCT name, ts, occupation, occupation = 10 AS is_full FROM f),
l AS (SELECT *, CASE WHEN lag(is_full) OVER w IS NULL OR lag(is_full) OVER w <> is_full THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY name ORDER BY ts, occupation)),
g AS (SELECT *, SUM(s) OVER (PARTITION BY name ORDER BY ts, occupation ROWS UNBOUNDED PRECEDING) AS run FROM l)
SELECT name, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS readings,
       (epoch_us(MAX(ts)) - epoch_us(MIN(ts))) // 60000000 AS minutes
FROM g WHERE is_full GROUP BY name, run
"""


def full_episodes(spark: SparkSession, root: str, fullest: int = 10) -> DataFrame:
    """Episodes in which a car park stayed in the fullest class."""
    t = _class_triples(spark, root).withColumn("is_full", F.col("occupation") == fullest)
    labelled = runs(t, ["name"], ["ts", "occupation"], "is_full", F.to_date("ts"))
    return (labelled.where("is_full").groupBy("name", "run_id")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"))
            .select("name", "start_ts", "end_ts", "readings",
                    minutes_between("start_ts", "end_ts").alias("minutes")))


# ---------------------------------------------------------------- naming

NAME_MISMATCH_REPORT_SQL = """
WITH n AS (SELECT name.value AS name, COUNT(*) AS rows FROM feed_snapshots
           WHERE name.value IS NOT NULL GROUP BY 1),
u AS (SELECT * FROM n WHERE name NOT IN (SELECT name FROM car_parks)),
c AS (SELECT name AS cp, lower(trim(nfc_normalize(name))) AS k FROM car_parks)
SELECT u.name, u.rows,
       (SELECT MIN(cp) FROM c WHERE c.k = lower(trim(nfc_normalize(u.name)))) AS normalized_match
FROM u
"""


def name_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed names matching no car park exactly, with their loose match."""
    ship_package(spark)
    names = (read_table(spark, root, "feed_snapshots", "name")
             .select(F.col("name").getField("value").alias("name")).where(F.col("name").isNotNull())
             .groupBy("name").agg(F.count(F.lit(1)).alias("rows")))
    lots = read_table(spark, root, "car_parks", "name")
    unknown = names.join(lots, "name", "left_anti")
    keyed = lots.select(F.col("name").alias("cp"), loose_key(F.col("name")).alias("k"))
    matches = (unknown.withColumn("k", loose_key(F.col("name"))).join(keyed, "k", "left")
               .groupBy("name", "rows").agg(F.min("cp").alias("normalized_match")))
    return matches


# ---------------------------------------------------------------- coverage

def approx_distinct_per_day(spark: SparkSession, root: str, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct feed entities and names per day, from one scan.

    A theta sketch is exact up to about ``2**sketch_bits`` values, and off by
    less than one percent mostly beyond."""
    feed = read_table(spark, root, "feed_snapshots", "fetched_at", "id", "name").select(
        F.to_date("fetched_at").alias("day"), "id", F.col("name").getField("value").alias("name"))
    distinct = lambda c: F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(c, sketch_bits)), F.lit(0)).cast("long")
    return feed.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), distinct("id").alias("approx_entities"),
                                   distinct("name").alias("approx_names"))
