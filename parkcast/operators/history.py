"""History: responses to attribute rows and back, reports over the records.

A record is all rows sharing one ``recv_time``.  When an attribute repeats
inside a record, the oldest stored row (smallest ``doc_id``) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkcast.functions import hour_label, wall_micros, weekday_name
from parkcast.operators.ranking import global_rank
from parkcast.sources.notifications import RESPONSE_ATTRS, RESPONSE_BODY, entities

# Pivoted column for each stored response attribute, in wire order.
RECORD_COLUMNS = {"predictionId": "prediction_id", "socketId": "socket_id", "predictionValue": "prediction_value",
                  "name": "name", "weekday": "weekday", "time": "time"}


def iso_millis(ts) -> F.Column:
    """Wall-clock ISO text with milliseconds and a Z suffix, built from the
    parts so no session zone applies."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    millis = F.floor(F.pmod(wall_micros(ts), F.lit(1_000_000)) / 1000).cast("int")
    return F.format_string("%04d-%02d-%02dT%02d:%02d:%02d.%03dZ", F.year(ts), F.month(ts), F.dayofmonth(ts),
                           F.hour(ts), F.minute(ts), F.second(ts), millis)


def to_attribute_rows(notifications: DataFrame) -> DataFrame:
    """One row per stored attribute of each response entity, value as text."""
    ents = entities(notifications, RESPONSE_BODY)
    attrs = F.array(*[F.struct(F.lit(a).alias("attr_name"), F.col("entity").getField(a).alias("attr"))
                      for a in RESPONSE_ATTRS])
    rows = ents.select(iso_millis("received_at").alias("recv_time"),
                       F.col("entity.id").alias("entity_id"), F.col("entity.type").alias("entity_type"),
                       F.explode(attrs).alias("a"))
    return (rows.where(F.col("a.attr").isNotNull())
            .select("recv_time", "entity_id", "entity_type", F.col("a.attr_name").alias("attr_name"),
                    F.col("a.attr.type").alias("attr_type"), F.col("a.attr.value").alias("attr_value")))


def pivot_history(rows: DataFrame, keys=("recv_time",)) -> DataFrame:
    """One record per key: each response attribute from its oldest row, and
    ``last_doc``, the newest row of the record.  One aggregation with
    conditional ``min_by``, so no pivot-value discovery job runs."""
    aggs = [F.min_by("attr_value", F.when(F.col("attr_name") == a, F.col("doc_id"))).alias(c)
            for a, c in RECORD_COLUMNS.items()]
    return rows.groupBy(*keys).agg(*aggs, F.max("doc_id").alias("last_doc"))


def report_rows(records: DataFrame) -> DataFrame:
    """Records with a non-blank name, labelled for display."""
    wd = F.try_add(F.col("weekday").try_cast("int"), F.lit(1))
    return (records.where(~F.col("name").eqNullSafe(F.lit("")))
            .select("last_doc", "recv_time", "name", weekday_name(wd).alias("weekday_name"),
                    hour_label("time").alias("hour_label"), "prediction_value"))


REPORT_COLUMNS = ("rank", "recv_time", "name", "weekday_name", "hour_label", "prediction_value")


def history_report(records: DataFrame, limit: int | None = None) -> DataFrame:
    """Records newest first with a 1-based ``rank``; ``limit`` keeps the top
    rows only (a distributed top-k; ranks are those of the full report)."""
    rows = report_rows(records)
    newest = [F.col("last_doc").desc()]
    if limit is not None:
        top = rows.orderBy(*newest).limit(limit)
        from pyspark.sql import Window
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest))).select(*REPORT_COLUMNS)
    return global_rank(rows, newest).select(*REPORT_COLUMNS)


def record_quality(rows: DataFrame, expected=tuple(RECORD_COLUMNS)) -> DataFrame:
    """Records missing a response attribute or storing one more than once."""
    per_attr = rows.groupBy("recv_time", "attr_name").agg(F.count(F.lit(1)).alias("n"))
    per_rec = per_attr.groupBy("recv_time").agg(
        F.sum("n").alias("attrs"), F.collect_list("attr_name").alias("_present"),
        F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("attr_name")))).alias("repeated"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(a) for a in expected]), F.col("_present")))
    return (per_rec.withColumn("missing", missing)
            .where((F.size("missing") > 0) | (F.size("repeated") > 0))
            .select("recv_time", "attrs", "missing", "repeated"))
