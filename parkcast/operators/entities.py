"""Request and response entities: decoding, validation, encoding, quarantine.

Requests carry the wire weekday 0 (Sunday) to 6; inside, weekdays are 1 to 7
as in the training features, so decoding adds one and encoding subtracts it.
A bad entity is marked with a reason instead of failing its batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkcast.functions import parse_int, type_tag
from parkcast.sources.notifications import REQUEST_BODY, RESPONSE_BODY, elements, entities, is_json

MALFORMED = "malformed"


def _value(attr: str) -> Column:
    return F.col("entity").getField(attr).getField("value")


def _outside(c: Column, lo: int, hi: int) -> Column:
    return F.coalesce(~c.between(lo, hi), F.lit(True))


def decode_request_entities(ents: DataFrame, keep=("received_at",)) -> DataFrame:
    """Typed request rows from exploded request entities."""
    year, month, day = parse_int(_value("year")), parse_int(_value("month")), parse_int(_value("day"))
    target = F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))
    out = ents.select(
        *keep,
        F.col("entity").getField("id").alias("entity_id"),
        _value("socketId").alias("socket_id"),
        _value("predictionId").alias("prediction_id"),
        _value("name").alias("name"),
        target.alias("target_date"),
        month.alias("month"),
        F.try_add(parse_int(_value("weekday")), F.lit(1)).alias("weekday"),
        parse_int(_value("time")).alias("hour"),
    )
    bad = (F.col("name").isNull() | F.col("socket_id").isNull() | F.col("prediction_id").isNull()
           | F.col("target_date").isNull() | _outside(F.col("weekday"), 1, 7) | _outside(F.col("hour"), 0, 23))
    return out.withColumn("reject_reason", F.when(bad, F.lit(MALFORMED)))


def decode_requests(notifications: DataFrame) -> DataFrame:
    """One typed row per request entity of each notification."""
    return decode_request_entities(entities(notifications, REQUEST_BODY))


def decode_response_entities(ents: DataFrame, keep=("received_at",)) -> DataFrame:
    out = ents.select(
        *keep,
        F.col("entity").getField("id").alias("entity_id"),
        _value("socketId").alias("socket_id"),
        _value("predictionId").alias("prediction_id"),
        parse_int(_value("predictionValue")).alias("prediction_value"),
        _value("name").alias("name"),
        F.try_add(parse_int(_value("weekday")), F.lit(1)).alias("weekday"),
        parse_int(_value("time")).alias("hour"),
    )
    bad = (F.col("socket_id").isNull() | F.col("prediction_id").isNull() | F.col("name").isNull()
           | F.col("prediction_value").isNull() | _outside(F.col("weekday"), 1, 7) | _outside(F.col("hour"), 0, 23))
    return out.withColumn("reject_reason", F.when(bad, F.lit(MALFORMED)))


def decode_responses(notifications: DataFrame) -> DataFrame:
    """One prediction message per response entity of each notification."""
    return decode_response_entities(entities(notifications, RESPONSE_BODY))


def valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("reject_reason").isNull()).drop("reject_reason")


def _attr(value: Column, tag: str | Column) -> Column:
    tag = F.lit(tag) if isinstance(tag, str) else tag
    return F.struct(value.alias("value"), tag.alias("type"))


def encode_responses(responses: DataFrame) -> DataFrame:
    """Response entity JSON with fixed tags; weekday back on the wire scale
    and the hour as ``time``.  ``to_json`` escapes any name safely."""
    body = F.struct(
        _attr(F.col("socket_id"), "String").alias("socketId"),
        _attr(F.col("prediction_id"), "String").alias("predictionId"),
        _attr(F.col("prediction_value"), "Integer").alias("predictionValue"),
        _attr(F.col("name"), "String").alias("name"),
        _attr(F.col("weekday") - 1, "Integer").alias("weekday"),
        _attr(F.col("hour"), "Integer").alias("time"),
    )
    return responses.select("socket_id", "prediction_id", F.to_json(body).alias("entity_json"))


def quarantine_requests(notifications: DataFrame) -> DataFrame:
    """Request notifications that cannot be scored, one row per bad body
    ('unparseable', 'empty') or bad entity ('malformed', with its index)."""
    keep = ("received_at", "subscription_id", "body")
    parsed = notifications.withColumn("_ok", is_json(F.col("body")))
    bodies = (parsed.withColumn("_n", F.when(F.col("_ok"), F.coalesce(F.size(elements(F.col("body"))), F.lit(-1))))
              .where(~F.col("_ok") | (F.col("_n") <= 0))
              .select(*keep, F.lit(None).cast("int").alias("entity_index"),
                      F.when(~F.col("_ok"), F.lit("unparseable")).otherwise(F.lit("empty")).alias("reason")))
    ents = entities(notifications, REQUEST_BODY, keep=keep, with_index=True)
    bad = (decode_request_entities(ents, keep=(*keep, "entity_index"))
           .where(F.col("reject_reason").isNotNull())
           .select(*keep, F.col("entity_index").cast("int"), F.lit(MALFORMED).alias("reason")))
    return bodies.unionByName(bad)


# ---------------------------------------------------------------- web form

FORM_DATE_PATTERN = "M/d/yyyy"


def submit_requests(form: DataFrame) -> DataFrame:
    """Form submissions to dated request rows with a CONFIRMATION or ERROR
    status.  Weekday is on the wire scale (0 Sunday to 6)."""
    picked = F.col("picked_date")
    target = F.when(picked.isNull(), F.to_date("sent_at")).otherwise(F.try_to_date(picked, FORM_DATE_PATTERN))
    hour = F.col("hour").try_cast("int")
    ok = (F.col("name").isNotNull() & (F.col("name") != "") & F.col("target_date").isNotNull()
          & F.coalesce(F.col("hour").between(0, 23), F.lit(False)))
    return (form.withColumn("target_date", target).withColumn("hour", hour)
            .select("sent_at", "socket_id", "prediction_id", "name",
                    F.year("target_date").alias("year"), F.month("target_date").alias("month"),
                    F.dayofmonth("target_date").alias("day"), (F.dayofweek("target_date") - 1).alias("weekday"),
                    "hour", F.when(ok, F.lit("CONFIRMATION")).otherwise(F.lit("ERROR")).alias("status")))


def request_patches(requests: DataFrame, entity_id: Column | None = None,
                    entity_type: str = "ReqTicketPrediction", seq_base: int = 0) -> DataFrame:
    """Confirmed requests as entity-update rows: one PATCH per request, all
    eight attributes tagged by :func:`parkcast.functions.type_tag`.

    ``patch_seq`` rises with the input order of partitions and rows, above
    ``seq_base`` (the log's current maximum)."""
    entity_id = entity_id if entity_id is not None else F.concat(F.lit("req-"), F.col("socket_id"))
    confirmed = requests.where(F.col("status") == "CONFIRMATION")
    numbered = confirmed.withColumn("patch_seq", F.monotonically_increasing_id() + F.lit(seq_base + 1))
    return patch_rows(numbered.withColumn("ts", F.col("sent_at")), REQUEST_COLUMNS, entity_id, entity_type)


#: Wire attributes of both entities and the columns that hold them.
REQUEST_COLUMNS = {"predictionId": "prediction_id", "socketId": "socket_id", "name": "name", "year": "year",
                   "month": "month", "day": "day", "weekday": "weekday", "time": "hour"}
RESPONSE_COLUMNS = {"predictionId": "prediction_id", "socketId": "socket_id", "predictionValue": "prediction_value",
                    "name": "name", "weekday": "weekday", "time": "hour"}
#: Tags of the response entity, whatever its values look like.
RESPONSE_TAGS = {"predictionId": "String", "socketId": "String", "predictionValue": "Integer", "name": "String",
                 "weekday": "Integer", "time": "Integer"}


def patch_rows(rows: DataFrame, columns: dict[str, str], entity_id: Column, entity_type: str,
               tags: dict[str, str] | None = None) -> DataFrame:
    """Change-log rows of one PATCH per row of ``rows`` (``patch_seq``, ``ts`` and the ``columns`` of its attributes).

    ``tags`` gives fixed type tags; without it each value has the tag it looks like."""
    attrs = F.array(*[F.struct(F.lit(k).alias("attr_name"), F.lit((tags or {}).get(k)).cast("string").alias("tag"),
                               F.col(c).cast("string").alias("attr_value")) for k, c in columns.items()])
    patched = rows.select("patch_seq", "ts", entity_id.alias("entity_id"), F.lit(entity_type).alias("entity_type"), F.explode(attrs).alias("a"))
    return patched.select("patch_seq", "ts", "entity_id", "entity_type", F.col("a.attr_name").alias("attr_name"),
                          F.coalesce("a.tag", type_tag(F.col("a.attr_value"))).alias("attr_type"), F.col("a.attr_value").alias("attr_value"))
