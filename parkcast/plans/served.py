"""Predictions after the fact: where they got lost, and whether they came true."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.operators.entities import decode_requests, decode_responses, valid
from parkcast.operators.history import pivot_history
from parkcast.plans.history import PIVOT_HISTORY_SQL
from parkcast.plans.occupancy import OCCUPANCY_FEATURES_SQL, load_features
from parkcast.plans.requests import DECODED_REQUESTS_SQL, DECODED_RESPONSES_SQL, SUBMITTED_SQL, submitted_requests
from parkcast.tables import read_table

TRACE_PREDICTIONS_SQL = f"""
WITH seen AS (
  SELECT socket_id, prediction_id, status = 'CONFIRMATION' AS confirmed, sent_at AS submitted_at,
         NULL::TIMESTAMP AS requested_at, NULL::TIMESTAMP AS answered_at, NULL::VARCHAR AS stored_at FROM ({SUBMITTED_SQL})
  UNION ALL SELECT socket_id, prediction_id, NULL, NULL, received_at, NULL, NULL FROM ({DECODED_REQUESTS_SQL})
  UNION ALL SELECT socket_id, prediction_id, NULL, NULL, NULL, received_at, NULL FROM ({DECODED_RESPONSES_SQL})
  UNION ALL SELECT socket_id, prediction_id, NULL, NULL, NULL, NULL, recv_time FROM ({PIVOT_HISTORY_SQL}))
SELECT socket_id, prediction_id, bool_or(confirmed) AS confirmed, MIN(submitted_at) AS submitted_at,
       MIN(requested_at) AS requested_at, MIN(answered_at) AS answered_at, MIN(stored_at) AS stored_at
FROM seen WHERE socket_id IS NOT NULL AND prediction_id IS NOT NULL GROUP BY 1, 2
"""


def trace_predictions(spark: SparkSession, root: str) -> DataFrame:
    """When each prediction was submitted, requested, answered and stored; NULL where it never got.

    The four logs are stacked and aggregated once, so a prediction that only one
    of them knows appears as well, and no log is joined to another."""
    def seen(rows: DataFrame, column: str, time: str, confirmed=F.lit(None)) -> DataFrame:
        return rows.select("socket_id", "prediction_id", confirmed.cast("boolean").alias("confirmed"), F.col(time).alias(column))

    logs = [seen(submitted_requests(spark, root), "submitted_at", "sent_at", F.col("status") == "CONFIRMATION"),
            seen(decode_requests(read_table(spark, root, "request_notifications")), "requested_at", "received_at"),
            seen(decode_responses(read_table(spark, root, "response_notifications")), "answered_at", "received_at"),
            seen(pivot_history(read_table(spark, root, "history_rows")), "stored_at", "recv_time")]
    stacked = logs[0]
    for log in logs[1:]:
        stacked = stacked.unionByName(log, allowMissingColumns=True)
    return (stacked.where("socket_id IS NOT NULL AND prediction_id IS NOT NULL").groupBy("socket_id", "prediction_id")
            .agg(F.max("confirmed").alias("confirmed"),
                 *[F.min(c).alias(c) for c in ("submitted_at", "requested_at", "answered_at", "stored_at")]))


VERIFY_SERVED_PREDICTIONS_SQL = f"""
WITH q AS (SELECT socket_id, prediction_id, name, target_date, hour, MIN(received_at) AS asked_at
           FROM ({DECODED_REQUESTS_SQL}) WHERE reject_reason IS NULL GROUP BY ALL),
a AS (SELECT DISTINCT socket_id, prediction_id, name, hour, prediction_value
      FROM ({DECODED_RESPONSES_SQL}) WHERE reject_reason IS NULL),
f AS ({OCCUPANCY_FEATURES_SQL}),
m AS (SELECT name, CAST(ts AS DATE) AS target_date, hour, AVG(occupation) AS actual FROM f GROUP BY ALL),
p AS (SELECT CAST(date_diff('day', CAST(asked_at AS DATE), target_date) AS INTEGER) AS lead_days, prediction_value, actual
      FROM q JOIN a USING (socket_id, prediction_id, name, hour) LEFT JOIN m USING (name, target_date, hour))
SELECT lead_days, COUNT(*) AS forecasts, COUNT(actual) AS verified,
       AVG(prediction_value) FILTER (WHERE actual IS NOT NULL) AS mean_predicted, AVG(actual) AS mean_actual,
       AVG(ABS(prediction_value - actual)) AS mean_abs_error
FROM p GROUP BY 1
"""


def judge_forecasts(requests: DataFrame, answers: DataFrame, features: DataFrame) -> DataFrame:
    """Predicted against measured classes by days ahead.

    Requests and answers are valid decoded entities, repeats allowed.  A forecast
    whose car park has no reading in the requested hour counts as unverified."""
    asked = requests.groupBy("socket_id", "prediction_id", "name", "target_date", "hour").agg(F.min("received_at").alias("asked_at"))
    given = answers.select("socket_id", "prediction_id", "name", "hour", "prediction_value").distinct()
    measured = features.groupBy("name", F.to_date("ts").alias("target_date"), "hour").agg(F.avg("occupation").alias("actual"))
    forecasts = (asked.join(given, ["socket_id", "prediction_id", "name", "hour"]).join(measured, ["name", "target_date", "hour"], "left")
                 .withColumn("lead_days", F.datediff("target_date", F.to_date("asked_at"))))
    checked = F.when(F.col("actual").isNotNull(), F.col("prediction_value"))
    return forecasts.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("actual").alias("verified"), F.avg(checked).alias("mean_predicted"),
        F.avg("actual").alias("mean_actual"), F.avg(F.abs(F.col("prediction_value") - F.col("actual"))).alias("mean_abs_error"))


def verify_served_predictions(spark: SparkSession, root: str) -> DataFrame:
    """How good the answers were that users got, by how many days ahead they asked."""
    return judge_forecasts(valid(decode_requests(read_table(spark, root, "request_notifications"))),
                           valid(decode_responses(read_table(spark, root, "response_notifications"))), load_features(spark, root))
