"""Streams over broker notifications: history append, throttle, load, scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkcast.functions import event_time, micros_between, wall_clock
from parkcast.operators.entities import decode_requests, encode_responses
from parkcast.operators.history import to_attribute_rows
from parkcast.operators.model import score_requests
from parkcast.operators.throttle import throttle
from parkcast.sources.history import with_doc_ids
from parkcast.sources.notifications import elements, read_notification_stream
from parkcast.sources.versions import read_if_present
from parkcast.streaming.common import batch_path, finish, with_trigger, write_batch

# ---------------------------------------------------------------- history


def history_stream_append(spark: SparkSession, landing: str, history: str, checkpoint: str,
                          trigger: str | None = "availableNow", files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every response notification to the history table as attribute
    rows.  Each batch writes its own folder, which a replay overwrites."""
    rows = to_attribute_rows(read_notification_stream(spark, landing, max_files_per_trigger=files_per_trigger))

    def append(df: DataFrame, batch_id: int) -> None:
        write_batch(with_doc_ids(df), history, batch_id)

    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, trigger).start(), trigger)


# ---------------------------------------------------------------- throttle

def read_last_kept(spark: SparkSession, out: str, before: int) -> DataFrame | None:
    """``subscription_id`` and ``last_kept`` when batch ``before`` began; None before the first one."""
    return read_if_present(spark, batch_path(f"{out}/last", before - 1))


def throttle_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, seconds: int = 5,
                    trigger: str | None = "availableNow", files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a request notification only if it comes ``seconds`` after the
    last kept one of its subscription, over all batches.

    What carries over is one time per subscription, saved with each batch.  Rows
    within the limit of that time, or before it, are dropped; the others go through
    the batch throttle, which splits a busy subscription over tasks.  Kept rows are
    in ``out/kept``, a folder per batch, which a repeated batch overwrites."""
    rows = read_notification_stream(spark, landing, max_files_per_trigger=files_per_trigger)

    def step(df: DataFrame, batch_id: int) -> None:
        last = read_last_kept(spark, out, batch_id)
        if last is None:
            last = df.sparkSession.createDataFrame([], "subscription_id string, last_kept timestamp_ntz")
        known = last.withColumnRenamed("subscription_id", "_subscription")
        due = F.col("last_kept").isNull() | (micros_between("last_kept", "received_at") >= seconds * 1_000_000)
        open_rows = (df.select("subscription_id", "received_at", "body")
                     .join(known, F.col("subscription_id").eqNullSafe(F.col("_subscription")), "left").where(due).drop("_subscription", "last_kept"))
        write_batch(throttle(open_rows, ["subscription_id"], "received_at", ["body"], seconds), f"{out}/kept", batch_id)
        kept = df.sparkSession.read.parquet(batch_path(f"{out}/kept", batch_id)).select("subscription_id", F.col("received_at").alias("last_kept"))
        newest = last.unionByName(kept).groupBy("subscription_id").agg(F.max("last_kept").alias("last_kept"))
        write_batch(newest, f"{out}/last", batch_id)

    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, trigger).start(), trigger)


# ---------------------------------------------------------------- load


def entity_count(body) -> F.Column:
    """Elements of the body's data array; 0 for invalid JSON or no array."""
    return F.coalesce(F.size(elements(body)), F.lit(0))


def request_rate(notifications: DataFrame) -> DataFrame:
    """Notifications and entities per one-minute window of ``received_at``."""
    return (notifications.groupBy(F.window("received_at", "1 minute").getField("start").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("notifications"), F.sum(entity_count(F.col("body"))).alias("entities")))


def request_rate_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, lateness: str = "10 minutes",
                        trigger: str | None = "availableNow", files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-minute load on the scorer, updated continuously.  The watermark
    bounds window state; each batch writes its updated windows to its own
    folder, and the newest row per window is the result."""
    rows = (read_notification_stream(spark, landing, max_files_per_trigger=files_per_trigger)
            .withColumn("_event", event_time("received_at")).withWatermark("_event", lateness))
    windows = (rows.groupBy(F.window("_event", "1 minute"))
               .agg(F.count(F.lit(1)).alias("notifications"), F.sum(entity_count(F.col("body"))).alias("entities"))
               .select(wall_clock(F.col("window.start")).alias("window_start"), "notifications", "entities"))
    writer = (windows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)))
    return finish(with_trigger(writer, trigger).start(), trigger)


# ---------------------------------------------------------------- scoring

SCORED_COLUMNS = ("socket_id", "prediction_id", "name", "weekday", "hour", "prediction_value", "reject_reason")


def score_decoded(spark: SparkSession, model: PipelineModel, decoded: DataFrame) -> DataFrame:
    """Score valid decoded requests with a known name; keep every other row
    with its reason.  Weekday goes back to the wire scale (0 Sunday)."""
    ok = decoded.where(F.col("reject_reason").isNull()).select("socket_id", "prediction_id", "name", "weekday",
                                                               "hour", "month")
    scored = score_requests(spark, model, ok)
    bad = decoded.where(F.col("reject_reason").isNotNull()).select(
        "socket_id", "prediction_id", "name", "weekday", "hour", F.lit(None).cast("int").alias("prediction_value"),
        "reject_reason")
    return (scored.select(*SCORED_COLUMNS).unionByName(bad)
            .withColumn("weekday", F.col("weekday") - 1))


def score_request_stream(spark: SparkSession, model: PipelineModel, landing: str, out: str, checkpoint: str,
                         trigger: str | None = "availableNow", files_per_trigger: int | None = None,
                         response_entity: str = "res-shared-0001") -> StreamingQuery:
    """Score request notifications as they arrive with a model loaded once.

    Per batch: every decoded entity with its prediction or reject reason
    goes to ``out/responses``, and for each scored one the JSON update of the
    response entity, with the entity's id, to ``out/updates``; both in folders of
    the batch id."""
    rows = read_notification_stream(spark, landing, max_files_per_trigger=files_per_trigger)

    def score(df: DataFrame, batch_id: int) -> None:
        # Bodies are slow to parse, and good and bad requests go different ways.
        decoded = decode_requests(df).persist()
        result = score_decoded(spark, model, decoded).persist()
        try:
            write_batch(result, f"{out}/responses", batch_id)
            updates = encode_responses(result.where(F.col("reject_reason").isNull())
                                       .withColumn("weekday", F.col("weekday") + 1)).withColumn("entity_id", F.lit(response_entity))
            write_batch(updates, f"{out}/updates", batch_id)
        finally:
            result.unpersist()
            decoded.unpersist()

    writer = rows.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, trigger).start(), trigger)


def responses_path(out: str, batch_id: int) -> str:
    return batch_path(f"{out}/responses", batch_id)
