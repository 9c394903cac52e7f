"""Removing exact copies of texts with a two-pass Bloom filter.

The first pass counts 8-byte hashes of the texts and puts those found twice or
more into a Bloom filter.  The second pass looks each text up: if one of its cells
is empty, its text is unique, and the row passes straight through.  Only the other
rows, the copies and a few false alarms, are shuffled and grouped by the digest of
their text.

The filter grows with the repeated texts, not with all, up to a fixed size, so it
can be sent to every executor.  With more repeated texts than it is made for, more
rows are shuffled; the result is the same.  All of it runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkcast.llm.columns import put_back, set_aside
from parkcast.session import materialize

#: Bits of one bitmap that ``bitmap_construct_agg`` makes.
BLOCK_BITS = 32_768
#: Filter bits for each repeated text, and the most bitmaps (4 kB each, 128 MB together).
BITS_PER_TEXT, MOST_BLOCKS = 16, 32_768


def _cells(hashed: Column) -> tuple[Column, Column]:
    """The two cells of a hash within its block; never the same."""
    one = hashed.bitwiseAND(BLOCK_BITS - 1)
    step = F.shiftrightunsigned(hashed, 15).bitwiseAND(BLOCK_BITS // 2 - 1)
    return one, (one + step + 1).bitwiseAND(BLOCK_BITS - 1)


def _is_set(bitmap: Column, cell: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.shiftright(cell, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.pmod(F.floor(byte / F.pow(F.lit(2), cell.bitwiseAND(7))), F.lit(2)) == 1


def _hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _block(hashed: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(hashed, 30), F.lit(blocks))


def repeated_hashes(docs: DataFrame) -> DataFrame:
    """``_hash`` of the texts that ``docs`` holds twice or more."""
    return docs.groupBy(_hash().alias("_hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")


def bloom_filter(hashes: DataFrame, blocks: int) -> DataFrame:
    """``_block`` and ``_bitmap``, with the two cells of each hash set."""
    cells = F.explode(F.array(*_cells(F.col("_hash")))).alias("_cell")
    return hashes.select(_block(F.col("_hash"), blocks).alias("_block"), cells).groupBy("_block").agg(
        F.bitmap_construct_agg("_cell").alias("_bitmap"))


def _split(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose text is unique for sure, and the others; all with ``_sha256``."""
    repeated = materialize(repeated_hashes(docs))
    blocks = min(MOST_BLOCKS, max(1, -(-repeated.count() * BITS_PER_TEXT // BLOCK_BITS)))
    seen = F.broadcast(materialize(bloom_filter(repeated, blocks)))
    one, two = _cells(F.col("_hash"))
    marked = (docs.withColumn("_hash", _hash()).withColumn("_block", _block(F.col("_hash"), blocks)).join(seen, "_block", "left")
              .withColumn("_maybe", F.col("_bitmap").isNotNull() & _is_set(F.col("_bitmap"), one) & _is_set(F.col("_bitmap"), two))
              .drop("_block", "_hash", "_bitmap")
              .withColumn("_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)))
    return marked.where("NOT _maybe").drop("_maybe"), marked.where("_maybe").drop("_maybe")


def _groups(maybe: DataFrame) -> DataFrame:
    """The row that stays of each text, and how many there are."""
    return maybe.groupBy("_sha256").agg(F.max("doc_id").alias("_keep_id"), F.count(F.lit(1)).alias("_group_size"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with identical texts the one with the largest ``doc_id`` stays
    (``kept``).  A null text counts as empty.  Rows that repeat both text and
    ``doc_id`` have the same answer; :func:`drop_copies` leaves one of them.
    Columns of ``docs`` with one of the new names are replaced."""
    unique, maybe = _split(docs.drop("keep_id", "group_size", "kept", "text_sha256"))
    alone = unique.withColumn("_keep_id", F.col("doc_id")).withColumn("_group_size", F.lit(1).cast("long"))
    return (alone.unionByName(maybe.join(_groups(maybe), "_sha256")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("_keep_id")))
            .withColumnsRenamed({"_keep_id": "keep_id", "_group_size": "group_size", "_sha256": "text_sha256"}))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row for each distinct text of ``docs``: the one with the largest ``doc_id``, with its columns as they are."""
    used = ["doc_id", "text"]
    unique, maybe = _split(set_aside(docs, used))
    stay = _groups(maybe).select(F.col("_sha256").alias("_digest"), "_keep_id")
    # Joined by document too, so that the copies of one text are spread over tasks.
    own = (F.col("_sha256") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_keep_id"))
    first = maybe.join(stay, own, "left_semi").dropDuplicates(["_sha256"])
    return put_back(unique.unionByName(first), docs.columns, used)
