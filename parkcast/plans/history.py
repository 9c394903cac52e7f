"""History jobs: persist responses as attribute rows, pivot and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.operators.history import history_report, pivot_history, record_quality, to_attribute_rows
from parkcast.plans.occupancy import OCCUPANCY_FEATURES_SQL, load_features
from parkcast.plans.requests import RESPONSE_ENTITIES_SQL
from parkcast.session import fresh_path
from parkcast.sources.history import append_history, scan_history
from parkcast.tables import read_table

PERSIST_RESPONSE_HISTORY_SQL = f"""
WITH e AS ({RESPONSE_ENTITIES_SQL}),
a AS (SELECT received_at, ent,
             unnest(['predictionId', 'socketId', 'predictionValue', 'name', 'weekday', 'time']) AS attr_name FROM e)
SELECT strftime(received_at, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS recv_time, json_extract_string(ent, '$.id') AS entity_id,
       json_extract_string(ent, '$.type') AS entity_type, attr_name,
       json_extract_string(ent, '$.' || attr_name || '.type') AS attr_type,
       json_extract_string(ent, '$.' || attr_name || '.value') AS attr_value
FROM a WHERE json_type(ent, '$.' || attr_name) = 'OBJECT'
"""


def persist_response_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append response notifications to the history table at ``table`` (a new
    one by default), one row per attribute; returns the table's values."""
    table = table or fresh_path(spark, "history")
    append_history(to_attribute_rows(read_table(spark, root, "response_notifications")), table)
    return scan_history(spark, table).drop("doc_id", "attr_metadata")


PIVOT_HISTORY_SQL = """
SELECT recv_time,
       arg_min_null(attr_value, doc_id) FILTER (WHERE attr_name = 'predictionId') AS prediction_id,
       arg_min_null(attr_value, doc_id) FILTER (WHERE attr_name = 'socketId') AS socket_id,
       arg_min_null(attr_value, doc_id) FILTER (WHERE attr_name = 'predictionValue') AS prediction_value,
       arg_min_null(attr_value, doc_id) FILTER (WHERE attr_name = 'name') AS name,
       arg_min_null(attr_value, doc_id) FILTER (WHERE attr_name = 'weekday') AS weekday,
       arg_min_null(attr_value, doc_id) FILTER (WHERE attr_name = 'time') AS time,
       MAX(doc_id) AS last_doc
FROM history_rows GROUP BY recv_time
"""


def _records(spark: SparkSession, root: str) -> DataFrame:
    return pivot_history(read_table(spark, root, "history_rows", "doc_id", "recv_time", "attr_name", "attr_value"))


def pivot_history_job(spark: SparkSession, root: str) -> DataFrame:
    """One record per receive time, oldest value winning."""
    return _records(spark, root)


PREDICTION_HISTORY_REPORT_SQL = f"""
WITH p AS ({PIVOT_HISTORY_SQL})
SELECT CAST(row_number() OVER (ORDER BY last_doc DESC) AS INTEGER) AS rank, recv_time, name,
       CASE TRY_CAST(weekday AS INTEGER) + 1 WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
            WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END
         AS weekday_name,
       CASE WHEN time IS NOT NULL THEN time || ':00-' || time || ':59' END AS hour_label, prediction_value
FROM p WHERE name IS DISTINCT FROM ''
"""


def prediction_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Past predictions newest first, blank names hidden, with a rank."""
    return history_report(_records(spark, root))


RECENT_PREDICTIONS_TOP_K_SQL = f"""
SELECT * FROM ({PREDICTION_HISTORY_REPORT_SQL}) WHERE rank <= 100
"""


def recent_predictions_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most recent rows of the prediction history report."""
    return history_report(_records(spark, root), limit=k)


HISTORY_RECORD_QUALITY_SQL = """
WITH a AS (SELECT recv_time, attr_name, COUNT(*) AS n FROM history_rows GROUP BY 1, 2),
r AS (SELECT recv_time, SUM(n) AS attrs, list(attr_name) AS present,
             list_sort(COALESCE(list(attr_name) FILTER (WHERE n > 1), [])) AS repeated FROM a GROUP BY 1),
m AS (SELECT *, list_sort(list_filter(['predictionId', 'socketId', 'predictionValue', 'name', 'weekday', 'time'],
                                      lambda x: NOT list_contains(present, x))) AS missing FROM r)
SELECT recv_time, CAST(attrs AS BIGINT) AS attrs, missing, repeated FROM m WHERE len(missing) > 0 OR len(repeated) > 0
"""


def history_record_quality(spark: SparkSession, root: str) -> DataFrame:
    """History records lacking response attributes or repeating one."""
    return record_quality(read_table(spark, root, "history_rows", "recv_time", "attr_name"))


PREDICTION_VS_ACTUAL_SQL = f"""
WITH p AS ({PIVOT_HISTORY_SQL}),
c AS (SELECT name, TRY_CAST(weekday AS INTEGER) + 1 AS weekday, TRY_CAST(time AS INTEGER) AS hour,
             TRY_CAST(prediction_value AS INTEGER) AS pv FROM p
      WHERE name IS NOT NULL AND name <> '' AND TRY_CAST(prediction_value AS INTEGER) IS NOT NULL
            AND TRY_CAST(weekday AS INTEGER) IS NOT NULL AND TRY_CAST(time AS INTEGER) IS NOT NULL),
pr AS (SELECT name, weekday, hour, COUNT(*) AS predictions, AVG(pv) AS mean_predicted FROM c GROUP BY 1, 2, 3),
f AS ({OCCUPANCY_FEATURES_SQL}),
ac AS (SELECT name, weekday, hour, COUNT(*) AS readings, AVG(occupation) AS mean_actual FROM f GROUP BY 1, 2, 3)
SELECT pr.name, pr.weekday, pr.hour, predictions, mean_predicted, readings, mean_actual,
       abs(mean_predicted - mean_actual) AS abs_gap
FROM pr JOIN ac ON pr.name = ac.name AND pr.weekday = ac.weekday AND pr.hour = ac.hour
"""


def prediction_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted class beside mean observed class per car park, weekday, hour."""
    rec = _records(spark, root)
    pv, wd, hr = (F.col(c).try_cast("int") for c in ("prediction_value", "weekday", "time"))
    counted = (rec.where(F.col("name").isNotNull() & (F.col("name") != "") & pv.isNotNull() & wd.isNotNull()
                         & hr.isNotNull())
               .select("name", F.try_add(wd, F.lit(1)).alias("weekday"), hr.alias("hour"), pv.alias("pv")))
    predicted = counted.groupBy("name", "weekday", "hour").agg(F.count(F.lit(1)).alias("predictions"),
                                                               F.avg("pv").alias("mean_predicted"))
    actual = (load_features(spark, root).groupBy("name", "weekday", "hour")
              .agg(F.count(F.lit(1)).alias("readings"), F.avg("occupation").alias("mean_actual")))
    return (predicted.join(actual, ["name", "weekday", "hour"])
            .withColumn("abs_gap", F.abs(F.col("mean_predicted") - F.col("mean_actual"))))
