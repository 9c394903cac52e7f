"""The prediction service as one stream, from the web form to the answer and its history.

Each micro-batch of submissions writes four tables, one folder per batch each:

- ``outcomes``: every submission with its status, prediction and what became of it;
- ``updates``: the PATCHes of the request and the response entity;
- ``history``: the answers as attribute rows;
- ``messages``: what open browser sessions get.

The outcomes are written first and the others derived from them.  If a run stops
between two writes, the batch is repeated and overwrites all its folders, so every
table holds each submission's part exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parkcast.operators.entities import REQUEST_COLUMNS, RESPONSE_COLUMNS, RESPONSE_TAGS, patch_rows, submit_requests
from parkcast.operators.history import iso_millis
from parkcast.operators.model import score_requests
from parkcast.operators.routing import seed_entities
from parkcast.sources.history import with_doc_ids
from parkcast.sources.versions import read_if_present
from parkcast.streaming.common import batch_path, finish, with_trigger, write_batch

SUBMISSION = T.StructType([
    T.StructField("sent_at", T.TimestampNTZType()), T.StructField("socket_id", T.StringType()),
    T.StructField("prediction_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("picked_date", T.StringType()), T.StructField("hour", T.StringType()),
])
REQUEST_ENTITY, REQUEST_TYPE = "req-shared-0001", "ReqTicketPrediction"
RESPONSE_ENTITY, RESPONSE_TYPE = "res-shared-0001", "ResTicketPrediction"
#: The folder before the first batch: both entities with zero values.
SEED_BATCH, SEED_TIME = -1, "1970-01-01 00:00:00"


def new_entities(spark: SparkSession) -> DataFrame:
    """Change-log rows that create the request and the response entity."""
    created = []
    for seq, entity, kind, columns in ((-1, REQUEST_ENTITY, REQUEST_TYPE, REQUEST_COLUMNS), (0, RESPONSE_ENTITY, RESPONSE_TYPE, RESPONSE_COLUMNS)):
        zero = [(attr, RESPONSE_TAGS.get(attr, "Integer"), "0") for attr in columns]
        created.append(seed_entities(spark.createDataFrame([(entity, kind)], "entity_id string, entity_type string"), zero, SEED_TIME, seq))
    return created[0].unionByName(created[1])


def decide(spark: SparkSession, model: PipelineModel, submissions: DataFrame, sessions: DataFrame, last_seq: int = 0) -> DataFrame:
    """What becomes of each submission: ``outcome``, and ``prediction_value`` if the model knows the car park.

    ``patch_seq`` numbers the request's PATCH after ``last_seq``; the number
    behind it is kept free for the answer's."""
    requests = submit_requests(submissions)
    confirmed = requests.where("status = 'CONFIRMATION'").withColumn("weekday", F.col("weekday") + 1)
    scored = score_requests(spark, model, confirmed).withColumn("weekday", F.col("weekday") - 1)
    refused = requests.where("status = 'ERROR'")
    live = sessions.select("socket_id", F.lit(True).alias("_live")).distinct()
    outcome = (F.when(F.col("status") == "ERROR", "error").when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
               .when(F.col("_live").isNull(), "no_session").otherwise("delivered"))
    return (scored.unionByName(refused, allowMissingColumns=True).join(live, "socket_id", "left").withColumn("outcome", outcome)
            .withColumn("patch_seq", F.monotonically_increasing_id() * 2 + F.lit(last_seq + 1)).drop("_live", "reject_reason"))


def serve_predictions(spark: SparkSession, model: PipelineModel, sessions: DataFrame, landing: str, out: str, checkpoint: str,
                      trigger: str | None = "availableNow", files_per_trigger: int | None = None) -> StreamingQuery:
    """Answer form submissions as their files arrive in ``landing``; the tables are below ``out``."""
    reader = spark.readStream.schema(SUBMISSION)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    write_batch(new_entities(spark), f"{out}/updates", SEED_BATCH)

    def serve(submissions: DataFrame, batch_id: int) -> None:
        before = read_if_present(spark, batch_path(f"{out}/outcomes", batch_id - 1))
        last = before.agg(F.max("patch_seq")).first()[0] if before is not None else None
        write_batch(decide(spark, model, submissions, sessions, (last or -1) + 1), f"{out}/outcomes", batch_id)
        done = spark.read.parquet(batch_path(f"{out}/outcomes", batch_id)).withColumn("ts", F.col("sent_at"))
        asked = patch_rows(done.where("status = 'CONFIRMATION'"), REQUEST_COLUMNS, F.lit(REQUEST_ENTITY), REQUEST_TYPE)
        answers = done.where("prediction_value IS NOT NULL").withColumn("patch_seq", F.col("patch_seq") + 1)
        answered = patch_rows(answers, RESPONSE_COLUMNS, F.lit(RESPONSE_ENTITY), RESPONSE_TYPE, RESPONSE_TAGS)
        write_batch(asked.unionByName(answered), f"{out}/updates", batch_id)
        write_batch(with_doc_ids(answered.withColumn("recv_time", iso_millis("ts"))), f"{out}/history", batch_id)
        messages = answers.where("outcome = 'delivered'").select(
            "socket_id", "prediction_id", "name", (F.col("weekday") + 1).alias("weekday"), "hour", "prediction_value",
            F.lit("PREDICTION").alias("message_type"))
        write_batch(messages, f"{out}/messages", batch_id)

    writer = reader.parquet(landing).writeStream.foreachBatch(serve).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, trigger).start(), trigger)
