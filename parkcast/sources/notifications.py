"""Broker notifications: fixed schemas and parsing of raw bodies.

A notification body is ``{"subscriptionId": ..., "data": [entity, ...]}``;
each entity has ``id``, ``type`` and attributes ``{"type": t, "value": v}``.
Values are read as text whatever their JSON type or tag (a JSON ``7`` reads
as ``"7"``), and typed later with ``try_*`` casts.  A body is read as the only
element of an array, so text after it shows, and its data array as an array of
texts, so that one element that is no entity doesn't spoil the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTR = T.StructType([T.StructField("type", T.StringType()), T.StructField("value", T.StringType())])

REQUEST_ATTRS = ("predictionId", "socketId", "name", "year", "month", "day", "weekday", "time")
RESPONSE_ATTRS = ("predictionId", "socketId", "predictionValue", "name", "weekday", "time")


def entity_schema(attrs) -> T.StructType:
    return T.StructType([T.StructField("id", T.StringType()), T.StructField("type", T.StringType())]
                        + [T.StructField(a, ATTR) for a in attrs])


def body_schema(attrs) -> T.StructType:
    return T.StructType([T.StructField("subscriptionId", T.StringType()),
                         T.StructField("data", T.ArrayType(entity_schema(attrs)))])


REQUEST_BODY = body_schema(REQUEST_ATTRS)
RESPONSE_BODY = body_schema(RESPONSE_ATTRS)

NOTIFICATION = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("body", T.StringType()),
])


STRICT = {"allowSingleQuotes": "false"}


def _values(body: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT)


def is_json(body: Column) -> Column:
    """True when the body is exactly one JSON value."""
    return F.coalesce(F.size(_values(body)) == 1, F.lit(False)) & (F.trim(body) != "")


def elements(body: Column) -> Column:
    """The texts of the elements of the body's data array; NULL for invalid JSON or no array."""
    return F.when(is_json(body), F.from_json(F.get(_values(body), 0), "data array<string>", STRICT).getField("data"))


def entities(df: DataFrame, schema: T.StructType, keep=("received_at",), with_index: bool = False) -> DataFrame:
    """One row per element of each body's data array (``entity`` struct, without
    attributes where the element is no entity); invalid bodies and missing,
    null or empty arrays give no rows.

    Entities are parsed within the array that is exploded, and an outer explode
    is filtered: otherwise Spark copies the parsing into later filters, once for
    each attribute they look at."""
    one = schema["data"].dataType.elementType
    parsed = F.transform(elements(F.col("body")), lambda text: F.from_json(text, one, STRICT))
    rows = df.select(*keep, F.posexplode_outer(parsed).alias("entity_index", "entity")).where("entity_index IS NOT NULL")
    return rows if with_index else rows.drop("entity_index")


def read_notifications(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of stored notifications with the fixed schema."""
    return spark.read.schema(NOTIFICATION).format(fmt).load(path)


def read_notification_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Notifications arriving as files in ``path``, as a stream."""
    reader = spark.readStream.schema(NOTIFICATION).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
