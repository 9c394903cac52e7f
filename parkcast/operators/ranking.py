"""Ranking within groups.

A top-k per group first keeps the best k rows inside (group, hash bucket)
slices, then ranks the survivors per group.  The final window therefore sees
at most ``k * buckets`` rows per group however large a group grows, and the
first pass spreads a hot group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkcast.session import materialize


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", buckets: int = 64, spread: Sequence[str] | None = None) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (a total order), with ``rank_col``.

    ``spread`` are columns hashed into ``buckets`` slices for the first pass
    (default: all columns outside ``group``)."""
    group = list(group)
    spread = list(spread) if spread else [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*spread), F.lit(buckets))
    pre = (df.withColumn("_bucket", bucket)
           .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
           .where(F.col("_r") <= k).drop("_r", "_bucket"))
    ranked = pre.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` (a total order) without a
    single-partition window.

    Rows are range-partitioned on the order; each range is numbered on its
    own and shifted by the row count of the ranges before it.  The offset
    table has one row per range, so broadcasting it is bounded by the
    partition count, not the data.  The partitioned rows are materialised
    once, so the numbering and the counts see the same ranges."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_i", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_off") + F.col("_i")).cast("int")).drop("_pid", "_i", "_off"))
