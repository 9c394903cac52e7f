"""The prediction history store: one row per attribute of each response.

Rows carry a 24-hex-digit ``doc_id`` whose text order is insertion order: the
append's time in milliseconds (11 digits), the partition (5) and the row in it
(8).  Appends of one process never share a time.  Batch jobs and streams append to
the same table; streams do so in a folder per batch, so it is read with all folders.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_ROW = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("recv_time", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("attr_name", T.StringType()),
    T.StructField("attr_type", T.StringType()),
    T.StructField("attr_value", T.StringType()),
    T.StructField("attr_metadata", T.ArrayType(T.StringType())),
])


_last = 0


def with_doc_ids(rows: DataFrame, append_millis: int | None = None) -> DataFrame:
    """Add insertion-ordered ``doc_id`` and an empty ``attr_metadata``."""
    global _last
    _last = stamp = max(int(time.time() * 1000), _last + 1) if append_millis is None else append_millis
    row = F.monotonically_increasing_id()  # partition, then 33 bits for the row
    digits = lambda value, n: F.lpad(F.hex(value), n, "0")
    doc = F.concat(digits(F.lit(stamp), 11), digits(F.shiftright(row, 33), 5), digits(row.bitwiseAND((1 << 32) - 1), 8))
    return rows.select(F.lower(doc).alias("doc_id"), "recv_time", "entity_id", "entity_type", "attr_name",
                       "attr_type", "attr_value", F.array().cast("array<string>").alias("attr_metadata"))


def append_history(rows: DataFrame, path: str, append_millis: int | None = None) -> None:
    """Append attribute rows to the history table at ``path``."""
    with_doc_ids(rows, append_millis).write.mode("append").parquet(path)


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """All history rows with the fixed schema."""
    return spark.read.schema(HISTORY_ROW).option("recursiveFileLookup", True).parquet(path)
