"""A Merkle manifest of a data set: one digest for all of it, and a proof for each row.

Rows are leaves, ordered within trees (one for each language, say).  Every eight
consecutive digests are hashed to one, until one is left for each tree; the trees'
digests are hashed in the same way to the root.  The manifest stores a record for
each digest that was made: the digest and its children.  Equal subtrees share one.

A proof is found from the root down.  The digits of a leaf's rank in base 8 say
which child to follow at each level; the children not followed are kept.  Read
from the leaf up, they are all that is needed to compute the root again.  Requests
that share a way share its rows, so a proof for every row costs little more than
one for each eighth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkcast.session import materialize

FAN_OUT = 8
MADE = ("rank", "size", "at", "height", "children", "reached", "passed", "siblings", "subroot", "root")


def field_text(value: Column) -> Column:
    """A value for hashing: its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(values: Sequence[Column]) -> Column:
    return F.sha2(F.concat(*[field_text(value) for value in values]), 256)


def _ranked(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` with ``rank`` (from 0) and ``size`` within their ``tree``.

    Rows are sorted in ranges and written.  A row's place in its range, less that
    of the range's first row of the tree, plus the tree's rows in earlier ranges
    is its rank, so no tree is numbered in one task."""
    ranges = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    placed = ranges.withColumn("_place", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_place", 33))
    parts = placed.groupBy("tree", "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_rows")
    parts = parts.select(F.col("tree").alias("_tree"), F.col("_range").alias("_part"), (F.col("_first") - before).alias("_shift"),
                         F.sum("_rows").over(tree).alias("size"))
    return (placed.join(parts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_part")))
            .withColumn("rank", F.col("_place") - F.col("_shift")).drop("_place", "_range", "_tree", "_part", "_shift"))


def _grow(leaves: DataFrame, path: str) -> DataFrame:
    """Write the records of all trees over ``leaves`` (``tree``, ``rank``, ``size``, ``digest``), one folder a level.

    Returns each tree's last digest (``tree``, ``height``, ``digest``)."""
    spark, height = leaves.sparkSession, 0
    nodes = leaves.select("tree", "rank", "size", "digest")
    tops = [nodes.where("size = 1").select("tree", F.lit(0).alias("height"), "digest")]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        height, most = height + 1, -(-most // FAN_OUT)
        run = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        parents = (nodes.where("size > 1").groupBy("tree", F.expr(f"rank DIV {FAN_OUT}").alias("rank"), F.ceil(F.col("size") / FAN_OUT).alias("size"))
                   .agg(run.alias("children")).withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        parents.write.parquet(f"{path}/height={height}")
        nodes = spark.read.parquet(f"{path}/height={height}")
        tops.append(nodes.where("size = 1").select("tree", F.lit(height).alias("height"), "digest"))
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


def write_manifest(rows: DataFrame, path: str) -> None:
    """Write the manifest of ``rows`` (``tree``, ``key``, ``digest``) to the new folder ``path``.

    Leaves ascend by ``key``, null first; rows that share a key, by digest.  Trees
    ascend by ``tree``, null first.  Other columns are kept with the leaves, but for
    those named like one that is made here (``MADE``).  An empty table gives an
    empty manifest, which has no root."""
    spark, rows = rows.sparkSession, rows.drop(*MADE)
    _ranked(rows, [F.col("key"), F.col("digest")]).write.parquet(f"{path}/leaves")
    trees = _grow(spark.read.parquet(f"{path}/leaves"), f"{path}/records")
    tops = trees.select(F.lit(0).alias("tree"), F.struct("tree").alias("name"), "height", "digest")
    _ranked(tops, [F.col("name")]).write.parquet(f"{path}/trees")
    _grow(spark.read.parquet(f"{path}/trees"), f"{path}/tree-records").write.parquet(f"{path}/root")


def _descend(spark: SparkSession, path: str, start: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow ``requests`` (``tree``, ``rank``, further columns) from the digests of ``start`` down to the leaves.

    ``start`` has ``tree``, ``height``, ``digest`` and ``passed``: the siblings met
    so far.  Returns the requests with ``reached`` (the leaf's digest) and the
    columns of ``start``."""
    own = [c for c in start.columns if c not in ("tree", "height", "digest", "passed")]
    highest = start.agg(F.max("height")).first()[0] or 0
    wanted = [requests]
    for height in range(1, highest):  # the ways down, shared by all requests below them
        ways = wanted[-1].select("tree", F.expr(f"rank DIV {FAN_OUT}").alias("rank")).distinct()
        wanted.append(materialize(ways) if height == 1 else ways)

    def arrived(height: int) -> DataFrame:
        return start.where(F.col("height") == height).select("tree", (F.col("height") - height).cast("long").alias("at"), "digest", "passed", *own)

    front = arrived(highest)
    for height in range(highest, 0, -1):
        records = spark.read.parquet(f"{path}/height={height}").select("digest", "children").dropDuplicates(["digest"])
        opened = front.join(records, "digest").withColumnRenamed("tree", "_tree").drop("digest")
        ways = wanted[height - 1]
        digit = F.pmod("rank", F.lit(FAN_OUT)).cast("int")
        siblings = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                            F.array_join(F.slice("children", digit + 2, F.lit(FAN_OUT)), "").alias("after"))
        met = F.concat("passed", F.array(siblings))
        followed = ways.join(opened, F.col("tree").eqNullSafe(F.col("_tree")) & (F.expr(f"rank DIV {FAN_OUT}") == F.col("at")))
        front = followed.select(*ways.columns, F.get("children", digit).alias("reached"), met.alias("passed"), *own)
        if height > 1:
            front = front.select("tree", F.col("rank").alias("at"), F.col("reached").alias("digest"), "passed", *own).unionByName(arrived(height - 1))
    alone = arrived(0).withColumnsRenamed({"tree": "_tree", "digest": "reached"})
    alone = requests.join(alone, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("rank") == F.col("at"))).select(*requests.columns, "reached", "passed", *own)
    return front.unionByName(alone) if highest else alone


def read_leaves(spark: SparkSession, path: str) -> DataFrame:
    """The leaves of a manifest with their ``tree`` and ``rank``: what :func:`prove` takes, whole or filtered."""
    return spark.read.parquet(f"{path}/leaves").drop("size")


def prove(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """``requests``, some rows of :func:`read_leaves`, with ``subroot``, ``root`` and ``siblings``.

    ``siblings`` lists, from the leaf up, the digests ``before`` and ``after`` the
    followed one among its run; both are empty where it is alone."""
    none = F.array().cast("array<struct<before:string,after:string>>")
    root = spark.read.parquet(f"{path}/root").select("tree", "height", "digest", none.alias("passed"), F.col("digest").alias("root"))
    trees = spark.read.parquet(f"{path}/trees").select("tree", "rank", "name", "height")
    starts = _descend(spark, f"{path}/tree-records", root, trees).select(
        F.col("name.tree").alias("tree"), "height", F.col("reached").alias("digest"), "passed", "root", F.col("reached").alias("subroot"))
    return _descend(spark, f"{path}/records", starts, requests).withColumn("siblings", F.reverse("passed")).drop("reached", "passed")


def fold(digest: Column, siblings: Column) -> Column:
    """The root that a leaf's digest and its siblings give."""
    return F.aggregate(siblings, digest, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def siblings_digest(siblings: Column) -> Column:
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
