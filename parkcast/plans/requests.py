"""Prediction traffic: notification decoding, the web form, sessions, delivery.

Responses reach a browser only if their session exists and they answer the
session's latest request.  The joins against sessions and latest requests
are semi-joins on small, per-session tables; Catalyst broadcasts them while
they are under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.functions import millis_between, seconds_between
from parkcast.operators.entities import (
    decode_requests, decode_responses, encode_responses, quarantine_requests, request_patches, submit_requests,
    valid,
)
from parkcast.plans.occupancy import OCCUPANCY_BY_WEEKDAY_HOUR_SQL, load_features, summarize_weekday_hour
from parkcast.session import fresh_path
from parkcast.sources.versions import read_if_present
from parkcast.tables import read_table

# Integers on the wire: text or JSON numbers, truncated toward zero.
_INT = "TRY_CAST(trunc(TRY_CAST(trim({}) AS DOUBLE)) AS INTEGER)"


def _entities_sql(table: str) -> str:
    return f"""
    WITH b AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
                              THEN json_array_length(body, '$.data') ELSE 0 END AS n
               FROM {table}),
    i AS (SELECT received_at, subscription_id, body, unnest(range(CAST(n AS BIGINT))) AS entity_index FROM b)
    SELECT *, json_extract(body, '$.data[' || entity_index || ']') AS ent FROM i"""


REQUEST_ENTITIES_SQL = _entities_sql("request_notifications")
RESPONSE_ENTITIES_SQL = _entities_sql("response_notifications")

DECODED_REQUESTS_SQL = f"""
WITH e AS ({REQUEST_ENTITIES_SQL}),
v AS (SELECT received_at, subscription_id, body, entity_index,
             json_extract_string(ent, '$.id') AS entity_id,
             json_extract_string(ent, '$.socketId.value') AS socket_id,
             json_extract_string(ent, '$.predictionId.value') AS prediction_id,
             json_extract_string(ent, '$.name.value') AS name,
             {_INT.format("json_extract_string(ent, '$.year.value')")} AS y,
             {_INT.format("json_extract_string(ent, '$.month.value')")} AS month,
             {_INT.format("json_extract_string(ent, '$.day.value')")} AS d,
             {_INT.format("json_extract_string(ent, '$.weekday.value')")} + 1 AS weekday,
             {_INT.format("json_extract_string(ent, '$.time.value')")} AS hour
      FROM e),
t AS (SELECT *, CASE WHEN y BETWEEN 1 AND 9999 AND month IS NOT NULL AND d IS NOT NULL
                     THEN TRY_CAST(printf('%04d-%02d-%02d', y, month, d) AS DATE) END AS target_date FROM v)
SELECT received_at, subscription_id, body, entity_index, entity_id, socket_id, prediction_id, name, target_date,
       month, weekday, hour,
       CASE WHEN name IS NULL OR socket_id IS NULL OR prediction_id IS NULL OR target_date IS NULL
                 OR weekday IS NULL OR weekday NOT BETWEEN 1 AND 7 OR hour IS NULL OR hour NOT BETWEEN 0 AND 23
            THEN 'malformed' END AS reject_reason
FROM t
"""

DECODE_REQUEST_NOTIFICATIONS_SQL = f"""
WITH d AS ({DECODED_REQUESTS_SQL})
SELECT received_at, entity_id, socket_id, prediction_id, name, target_date, month, weekday, hour, reject_reason FROM d
"""


def decode_request_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per request entity, malformed ones marked."""
    return decode_requests(read_table(spark, root, "request_notifications"))


DECODED_RESPONSES_SQL = f"""
WITH e AS ({RESPONSE_ENTITIES_SQL}),
v AS (SELECT received_at, json_extract_string(ent, '$.id') AS entity_id,
             json_extract_string(ent, '$.socketId.value') AS socket_id,
             json_extract_string(ent, '$.predictionId.value') AS prediction_id,
             {_INT.format("json_extract_string(ent, '$.predictionValue.value')")} AS prediction_value,
             json_extract_string(ent, '$.name.value') AS name,
             {_INT.format("json_extract_string(ent, '$.weekday.value')")} + 1 AS weekday,
             {_INT.format("json_extract_string(ent, '$.time.value')")} AS hour
      FROM e)
SELECT *, CASE WHEN socket_id IS NULL OR prediction_id IS NULL OR name IS NULL OR prediction_value IS NULL
                    OR weekday IS NULL OR weekday NOT BETWEEN 1 AND 7 OR hour IS NULL OR hour NOT BETWEEN 0 AND 23
               THEN 'malformed' END AS reject_reason
FROM v
"""

DECODE_RESPONSE_NOTIFICATIONS_SQL = DECODED_RESPONSES_SQL


def decode_response_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One prediction message per response entity, malformed ones marked."""
    return decode_responses(read_table(spark, root, "response_notifications"))


def _valid_responses(spark: SparkSession, root: str) -> DataFrame:
    return valid(decode_responses(read_table(spark, root, "response_notifications")))


VALID_RESPONSES_SQL = f"""
SELECT received_at, socket_id, prediction_id, prediction_value, name, weekday, hour
FROM ({DECODED_RESPONSES_SQL}) WHERE reject_reason IS NULL
"""

ENCODE_RESPONSES_SQL = f"""
SELECT socket_id, prediction_id,
       json_object('socketId', json_object('value', socket_id, 'type', 'String'),
                   'predictionId', json_object('value', prediction_id, 'type', 'String'),
                   'predictionValue', json_object('value', prediction_value, 'type', 'Integer'),
                   'name', json_object('value', name, 'type', 'String'),
                   'weekday', json_object('value', weekday - 1, 'type', 'Integer'),
                   'time', json_object('value', hour, 'type', 'Integer'))::VARCHAR AS entity_json
FROM ({VALID_RESPONSES_SQL})
"""


def encode_responses_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid decoded responses rendered back as response entity JSON."""
    return encode_responses(_valid_responses(spark, root))


REQUEST_QUARANTINE_SQL = f"""
WITH b AS (SELECT *, json_valid(body) AS ok,
                  CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
                       THEN json_array_length(body, '$.data') ELSE 0 END AS n
           FROM request_notifications)
SELECT received_at, subscription_id, body, CAST(NULL AS INTEGER) AS entity_index,
       CASE WHEN NOT ok THEN 'unparseable' ELSE 'empty' END AS reason
FROM b WHERE NOT ok OR n = 0
UNION ALL
SELECT received_at, subscription_id, body, CAST(entity_index AS INTEGER), 'malformed'
FROM ({DECODED_REQUESTS_SQL}) WHERE reject_reason IS NOT NULL
"""


def request_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bad request bodies and entities with their reason.

    They are appended to ``quarantined`` below ``out`` (a new folder by
    default), accepted requests to ``accepted`` beside it; returns the former."""
    out = out or fresh_path(spark, "requests")
    notifications = read_table(spark, root, "request_notifications")
    valid(decode_requests(notifications)).write.mode("append").parquet(f"{out}/accepted")
    quarantine_requests(notifications).write.mode("append").parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined")


NOTIFICATION_REDELIVERY_REPORT_SQL = """
SELECT 'request' AS stream, subscription_id, body, COUNT(*) AS copies,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM request_notifications GROUP BY subscription_id, body HAVING COUNT(*) > 1
UNION ALL
SELECT 'response', subscription_id, body, COUNT(*), MIN(received_at), MAX(received_at)
FROM response_notifications GROUP BY subscription_id, body HAVING COUNT(*) > 1
"""


def notification_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Notifications delivered more than once, per stream."""
    def dupes(table: str, stream: str) -> DataFrame:
        return (read_table(spark, root, table).groupBy("subscription_id", "body")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received_at"),
                     F.max("received_at").alias("last_received_at"))
                .where(F.col("copies") > 1).select(F.lit(stream).alias("stream"), "*"))
    return dupes("request_notifications", "request").unionByName(dupes("response_notifications", "response"))


# ---------------------------------------------------------------- web form

def _submitted_sql(source: str) -> str:
    return f"""
    WITH s AS (SELECT *, CASE WHEN picked_date IS NULL THEN CAST(sent_at AS DATE)
                              ELSE CAST(try_strptime(picked_date, '%m/%d/%Y') AS DATE) END AS target_date,
                         TRY_CAST(hour AS INTEGER) AS h
               FROM {source})
    SELECT sent_at, socket_id, prediction_id, name, CAST(year(target_date) AS INTEGER) AS year,
           CAST(month(target_date) AS INTEGER) AS month, CAST(day(target_date) AS INTEGER) AS day,
           CAST(dayofweek(target_date) AS INTEGER) AS weekday, h AS hour,
           CASE WHEN name IS NOT NULL AND name <> '' AND target_date IS NOT NULL AND h BETWEEN 0 AND 23
                THEN 'CONFIRMATION' ELSE 'ERROR' END AS status
    FROM s"""


SUBMITTED_SQL = _submitted_sql("form_submissions")
SUBMITTED_DISTINCT_SQL = _submitted_sql("(SELECT DISTINCT * FROM form_submissions)")

SUBMIT_PREDICTION_REQUESTS_SQL = f"""
SELECT socket_id, prediction_id, name, year, month, day, weekday, hour, status FROM ({SUBMITTED_SQL})
"""


def submitted_requests(spark: SparkSession, root: str, distinct: bool = False) -> DataFrame:
    """Form submissions with their dated request fields, status and send
    time; ``distinct`` counts exact repeated submissions once."""
    form = read_table(spark, root, "form_submissions")
    return submit_requests(form.distinct() if distinct else form)


def submit_prediction_requests(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Per form submission: dated request fields and CONFIRMATION or ERROR.

    Each confirmed request is appended to the entity update log at ``log`` (a
    new one by default) as one PATCH, numbered after those it holds."""
    log = log or fresh_path(spark, "entity-updates")
    requests, held = submitted_requests(spark, root), read_if_present(spark, log)
    last = held.agg(F.max("patch_seq")).first()[0] if held is not None else None
    request_patches(requests, seq_base=last or 0).write.mode("append").parquet(log)
    return requests.drop("sent_at")


LATEST_REQUESTS_SQL = """
SELECT socket_id, sent_at, prediction_id, name, picked_date, hour FROM (
  SELECT *, row_number() OVER (PARTITION BY socket_id ORDER BY sent_at DESC, prediction_id DESC,
                               name ASC NULLS LAST, picked_date ASC NULLS LAST, hour ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM form_submissions)) WHERE rn = 1
"""


def latest_requests_of(form: DataFrame) -> DataFrame:
    """Each session's latest submission.

    Two aggregations instead of one window per session: the newest
    ``(sent_at, prediction_id)`` per session is found with partial
    aggregation, so a session sending a third of all requests is still
    spread over many tasks; only exact ties reach the tie-break."""
    cols = ["socket_id", "sent_at", "prediction_id", "name", "picked_date", "hour"]
    newest = (form.groupBy("socket_id")
              .agg(F.max(F.struct("sent_at", "prediction_id")).alias("_top"))
              .select("socket_id", F.col("_top.sent_at").alias("sent_at"),
                      F.col("_top.prediction_id").alias("prediction_id")))
    tied = form.join(newest, ["socket_id", "sent_at", "prediction_id"], "left_semi")
    tie_key = F.struct(*[x for c in ("name", "picked_date", "hour") for x in (F.col(c).isNull(), F.col(c))])
    best = tied.groupBy("socket_id").agg(F.min_by(F.struct(*cols), tie_key).alias("_r"))
    return best.select(*[F.col("_r").getField(c).alias(c) for c in cols])


def latest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each session's latest form submission."""
    return latest_requests_of(read_table(spark, root, "form_submissions"))


ROUTE_TO_SESSIONS_SQL = f"""
SELECT * FROM ({VALID_RESPONSES_SQL}) r WHERE socket_id IN (SELECT socket_id FROM sessions)
"""


def route_to_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Valid responses addressed to an existing session."""
    sessions = read_table(spark, root, "sessions", "socket_id")
    return _valid_responses(spark, root).join(sessions, "socket_id", "left_semi").select(*_RESPONSE_COLS)


_RESPONSE_COLS = ("received_at", "socket_id", "prediction_id", "prediction_value", "name", "weekday", "hour")

CURRENT_RESPONSES_SQL = f"""
WITH l AS ({LATEST_REQUESTS_SQL})
SELECT r.* FROM ({VALID_RESPONSES_SQL}) r
WHERE EXISTS (SELECT 1 FROM l WHERE l.socket_id = r.socket_id AND l.prediction_id = r.prediction_id)
"""


def _current(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_requests(spark, root).select("socket_id", "prediction_id")
    return _valid_responses(spark, root).join(latest, ["socket_id", "prediction_id"], "left_semi")


def current_responses(spark: SparkSession, root: str) -> DataFrame:
    """Valid responses answering their session's latest request."""
    return _current(spark, root).select(*_RESPONSE_COLS)


DELIVER_RESPONSES_SQL = f"""
SELECT socket_id, prediction_id, name, weekday, hour, prediction_value, 'PREDICTION' AS message_type
FROM ({CURRENT_RESPONSES_SQL}) c WHERE socket_id IN (SELECT socket_id FROM sessions)
"""


def deliver_responses(spark: SparkSession, root: str) -> DataFrame:
    """Prediction messages delivered to browser sessions."""
    sessions = read_table(spark, root, "sessions", "socket_id")
    return (_current(spark, root).join(sessions, "socket_id", "left_semi")
            .select("socket_id", "prediction_id", "name", "weekday", "hour", "prediction_value",
                    F.lit("PREDICTION").alias("message_type")))


REQUEST_RESPONSE_LATENCY_SQL = f"""
WITH s AS (SELECT socket_id, prediction_id, MIN(sent_at) AS sent_at FROM form_submissions GROUP BY 1, 2),
r AS (SELECT socket_id, prediction_id, MIN(received_at) AS first_response_at, COUNT(*) AS responses
      FROM ({VALID_RESPONSES_SQL}) GROUP BY 1, 2)
SELECT s.socket_id, s.prediction_id, sent_at, first_response_at, responses,
       CAST(trunc((epoch_us(first_response_at) - epoch_us(sent_at)) / 1000.0) AS BIGINT) AS latency_ms
FROM s JOIN r ON s.socket_id = r.socket_id AND s.prediction_id = r.prediction_id
"""


def request_response_latency(spark: SparkSession, root: str) -> DataFrame:
    """Milliseconds from a submission to its first answer."""
    sent = (read_table(spark, root, "form_submissions", "socket_id", "prediction_id", "sent_at")
            .groupBy("socket_id", "prediction_id").agg(F.min("sent_at").alias("sent_at")))
    answered = (_valid_responses(spark, root).groupBy("socket_id", "prediction_id")
                .agg(F.min("received_at").alias("first_response_at"), F.count(F.lit(1)).alias("responses")))
    return (sent.join(answered, ["socket_id", "prediction_id"])
            .withColumn("latency_ms", millis_between("sent_at", "first_response_at")))


UNANSWERED_REQUESTS_SQL = f"""
WITH c AS (SELECT * FROM ({SUBMITTED_SQL}) WHERE status = 'CONFIRMATION'),
g AS (SELECT socket_id, prediction_id, MIN(sent_at) AS sent_at FROM c GROUP BY 1, 2)
SELECT g.socket_id, g.prediction_id, g.sent_at,
       (SELECT MIN(name) FROM c WHERE c.socket_id = g.socket_id AND c.prediction_id = g.prediction_id
                                  AND c.sent_at = g.sent_at) AS name
FROM g WHERE NOT EXISTS (SELECT 1 FROM ({VALID_RESPONSES_SQL}) r
                         WHERE r.socket_id = g.socket_id AND r.prediction_id = g.prediction_id)
"""


def unanswered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed requests that never received a valid answer."""
    confirmed = submitted_requests(spark, root).where(F.col("status") == "CONFIRMATION")
    firsts = (confirmed.groupBy("socket_id", "prediction_id")
              .agg(F.min(F.struct("sent_at", "name")).alias("_f"))
              .select("socket_id", "prediction_id", F.col("_f.sent_at").alias("sent_at"), F.col("_f.name").alias("name")))
    answered = _valid_responses(spark, root).select("socket_id", "prediction_id")
    return firsts.join(answered, ["socket_id", "prediction_id"], "left_anti")


COLLIDING_PREDICTION_IDS_SQL = """
SELECT prediction_id, COUNT(DISTINCT socket_id) AS sessions, COUNT(*) AS submissions
FROM form_submissions GROUP BY 1 HAVING COUNT(DISTINCT socket_id) >= 2
"""


def colliding_prediction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Prediction ids sent by more than one session."""
    return (read_table(spark, root, "form_submissions", "prediction_id", "socket_id")
            .groupBy("prediction_id")
            .agg(F.count_distinct("socket_id").alias("sessions"), F.count(F.lit(1)).alias("submissions"))
            .where(F.col("sessions") >= 2))


SESSION_ACTIVITY_SQL = """
WITH f AS (SELECT DISTINCT * FROM form_submissions),
a AS (SELECT socket_id, COUNT(*) AS submissions, COUNT(DISTINCT CASE WHEN name <> '' THEN name END) AS car_parks,
             MIN(sent_at) AS first_sent_at, MAX(sent_at) AS last_sent_at FROM f GROUP BY 1)
SELECT s.socket_id, COALESCE(a.submissions, 0) AS submissions, COALESCE(a.car_parks, 0) AS car_parks,
       a.first_sent_at, a.last_sent_at,
       CAST(trunc((epoch_us(disconnected_at) - epoch_us(connected_at)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM sessions s LEFT JOIN a ON s.socket_id = a.socket_id
"""


def session_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per session: submissions, car parks asked about, connection time."""
    form = read_table(spark, root, "form_submissions").distinct()
    per = (form.groupBy("socket_id")
           .agg(F.count(F.lit(1)).alias("submissions"),
                F.count_distinct(F.when(F.col("name") != "", F.col("name"))).alias("car_parks"),
                F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at")))
    sessions = read_table(spark, root, "sessions", "socket_id", "connected_at", "disconnected_at")
    return (sessions.join(per, "socket_id", "left")
            .select("socket_id", F.coalesce("submissions", F.lit(0)).alias("submissions"),
                    F.coalesce("car_parks", F.lit(0)).alias("car_parks"), "first_sent_at", "last_sent_at",
                    seconds_between("connected_at", "disconnected_at").alias("duration_seconds")))


PREDICTION_DEMAND_SQL = f"""
SELECT name, weekday + 1 AS weekday, hour, COUNT(*) AS requests, COUNT(DISTINCT socket_id) AS sessions
FROM ({SUBMITTED_DISTINCT_SQL}) WHERE status = 'CONFIRMATION' GROUP BY 1, 2, 3
"""


def _demand(spark: SparkSession, root: str) -> DataFrame:
    return (submitted_requests(spark, root, distinct=True).where(F.col("status") == "CONFIRMATION")
            .groupBy("name", (F.col("weekday") + 1).alias("weekday"), "hour")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("socket_id").alias("sessions")))


def prediction_demand(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed requests per car park, weekday and hour."""
    return _demand(spark, root)


DEMAND_VS_OCCUPANCY_SQL = f"""
WITH d AS ({PREDICTION_DEMAND_SQL}), o AS ({OCCUPANCY_BY_WEEKDAY_HOUR_SQL})
SELECT d.name, d.weekday, d.hour, d.requests, COALESCE(o.readings, 0) AS readings, o.mean_class
FROM d LEFT JOIN o ON d.name = o.name AND d.weekday = o.weekday AND d.hour = o.hour
"""


def demand_vs_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Prediction demand beside observed occupancy for the same slot."""
    occ = summarize_weekday_hour(load_features(spark, root)).select("name", "weekday", "hour", "readings", "mean_class")
    return (_demand(spark, root).join(occ, ["name", "weekday", "hour"], "left")
            .select("name", "weekday", "hour", "requests", F.coalesce("readings", F.lit(0)).alias("readings"),
                    "mean_class"))


SESSION_FUNNEL_SQL = f"""
WITH s AS (SELECT DISTINCT socket_id, status FROM ({SUBMITTED_SQL})),
d AS (SELECT DISTINCT socket_id FROM ({DELIVER_RESPONSES_SQL}))
SELECT CAST(connected_at AS DATE) AS day, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE socket_id IN (SELECT socket_id FROM s)) AS submitted,
       COUNT(*) FILTER (WHERE socket_id IN (SELECT socket_id FROM s WHERE status = 'CONFIRMATION')) AS confirmed,
       COUNT(*) FILTER (WHERE socket_id IN (SELECT socket_id FROM d)) AS answered
FROM sessions GROUP BY 1
"""


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day of connection: sessions, and how many of them submitted a
    request, had one confirmed, and received a delivered answer."""
    per_socket = (submitted_requests(spark, root).groupBy("socket_id")
                  .agg(F.max((F.col("status") == "CONFIRMATION").cast("int")).alias("_confirmed"))
                  .withColumn("_submitted", F.lit(1)))
    answered = deliver_responses(spark, root).select("socket_id").distinct().withColumn("_answered", F.lit(1))
    sessions = read_table(spark, root, "sessions", "socket_id", "connected_at")
    joined = sessions.join(per_socket, "socket_id", "left").join(answered, "socket_id", "left")
    return (joined.groupBy(F.to_date("connected_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("_submitted").alias("submitted"),
                 F.sum(F.coalesce("_confirmed", F.lit(0))).cast("long").alias("confirmed"),
                 F.count("_answered").alias("answered")))
