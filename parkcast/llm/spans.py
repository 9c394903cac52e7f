"""Marked places in texts, as the scanners for secrets and personal data return them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

#: ``start`` and ``end`` (exclusive) count code points; ``score`` is the scanner's confidence from 0 to 1.
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType()), StructField("score", DoubleType())]))
FOUND = StructType([StructField("doc_id", LongType()), StructField("spans", SPANS)])


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans of some kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
