"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, up to a number of
repetitions of what it has; what a source can't use goes to the others by their
weights.  A source's target over its size is its rate.  Each document comes
floor(rate) times, and once more with the rest of the rate as probability,
which a hash of its id decides, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkcast.llm.batches import WORD
from parkcast.llm.columns import put_back, set_aside
from parkcast.session import materialize


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` for each row of ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn.  They
    divide ``share`` times all sizes, none above ``most`` times its own.

    A source is full if the level (words for each unit of weight) reaches its
    limit.  With sources ordered by that limit, the level that remains for a
    source and all after it is highest where the first one is not full."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sizes = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    limit = most * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("_weight"), F.asc_nulls_last("source"))
    every = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(every) - before) / after
    return (sizes.withColumn("_level", level).withColumn("_level", F.max("_level").over(every))
            .withColumn("target", F.least(limit, F.col("_weight") * F.col("_level"))).drop("_weight", "_level"))


def _plan(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """``docs`` with ``_size``, ``_source_size``, ``_target`` and ``_copies``."""
    sized = docs.withColumn("_size", word_count(F.col("text")))
    totals = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = materialize(source_targets(totals, weights, share, most).toDF("_source", "_source_size", "_target"))
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("_copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")))


def mix_plan(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    A null or empty text has size 0.  Null is a source of its own.  Rows that
    share a ``doc_id`` get the same draw.  Columns of ``docs`` with one of the
    new names are replaced; an empty table stays empty."""
    new = ("size", "source_size", "target", "copies")
    return _plan(docs.drop(*new), weights, share, most, seed).withColumnsRenamed({f"_{name}": name for name in new})


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_plan` says, with its columns as they are."""
    repeats = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    used = ["doc_id", "text", "source"]
    copies = _plan(set_aside(docs, used), weights, share, most, seed).where("_copies > 0").withColumn("_copy", repeats)
    return put_back(copies, docs.columns, used)
