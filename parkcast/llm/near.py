"""Groups of near-duplicate texts by SuperMinHash signatures.

A text's set holds its distinct five-word shingles.  Each shingle ranks all
slots of the signature by a permutation of its own, and a slot keeps the lowest
rank (with a random fraction) that any shingle gave it.  Ranks of one shingle
are never equal, which makes the estimate steadier than independent hashes do,
and once every slot has a low rank, higher ones need not be drawn.

Texts with equal sets are one class.  Classes that agree on a band of slots
share a bucket.  A bucket's pairs are compared on the full sets, but not all of
them: its first member is compared with the others, and only while members
belong to different groups do further ones take their turn.  So a bucket of
thousands of copies costs one comparison each.  Members that stay apart mostly
have words of their own.  Two texts with too few frequent shingles to be alike by
these alone must share rare ones, and are found through them; only the others are
compared within buckets.  No link is lost that could join two groups.  Confirmed
links are merged by repeated star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from parkcast.llm.batches import map_texts
from parkcast.llm.columns import put_back, set_aside
from parkcast.llm.words import LOWER, SPACED, mix, ngram_hashes, word_hashes
from parkcast.operators.ranking import top_k_per_group
from parkcast.session import materialize

SHINGLE_WORDS = 5
#: Slots of a signature (a prime), and how they form bands: a pair with similarity 0.85 shares one with probability 0.9999.
SLOTS, BANDS, ROWS = 227, 28, 8
#: Members of a bucket that are compared with the others in one round; four times as many in each one after it.
TURNS = 512
#: A shingle is rare if so many texts have it at most.
RARE = 16
#: Rows of ids or links that are worth a task of their own.
TASK_ROWS = 250_000


def stored(ids: DataFrame) -> DataFrame:
    """``ids`` materialized, and read in as many tasks as they are worth, yet one for each core.

    The rounds below shuffle small tables many times; with hundreds of tasks
    each they would leave more files than data."""
    done = materialize(ids)
    cores = done.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-done.coalesce(cores).count() // TASK_ROWS))
    return done.coalesce(tasks) if tasks < done.rdd.getNumPartitions() else done


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a text with fewer words has its whole sequence as one."""
    words, first = word_hashes(texts, SPACED, LOWER)
    hashes, begins = ngram_hashes(words, first, SHINGLE_WORDS)
    for i, count in enumerate(np.diff(first).tolist()):
        if count >= SHINGLE_WORDS:
            yield np.unique(hashes[begins[i]:begins[i + 1]])
        else:
            yield ngram_hashes(words[first[i]:first[i + 1]], np.array([0, count]), count)[0] if count else np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """A row of ``slots`` values for each set.

    The permutation of a shingle steps through the slots by a stride of its own;
    any two slots get any two ranks equally often, as with a shuffle."""
    out = np.full(len(sets) * slots, np.iinfo(np.uint64).max, np.uint64)
    if not sets:
        return out.reshape(0, slots)
    items = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    one, two = mix(items + np.uint64(1)), mix(items + np.uint64(2))
    at, stride = (one % np.uint64(slots)).astype(np.int64), (two % np.uint64(slots - 1)).astype(np.int64) + 1
    for rank in range(slots):
        value = (mix(items + np.uint64(rank + 3)) >> np.uint64(16)) | (np.uint64(rank) << np.uint64(48))
        np.minimum.at(out, row * slots + at, value)
        done = out.reshape(-1, slots).max(axis=1) < np.uint64(rank + 1) << np.uint64(48)
        left = ~done[row]
        if not left.any():
            break
        items, row, stride = items[left], row[left], stride[left]
        at = (at[left] + stride) % slots
    return out.reshape(-1, slots)


def band_keys(signs: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One key for each band of each signature; keys of different bands never mean the same."""
    keys = np.repeat(mix(np.arange(1, bands + 1, dtype=np.uint64))[None, :], len(signs), axis=0)
    for i in range(rows):
        keys = mix(keys * np.uint64(31) + signs[:, i:bands * rows:rows])
    return keys.view(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_hash`` of each row; ids may repeat, so only both together tell texts apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))


def signed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``set_id`` (128 bits that name the set) and ``bands`` of each text."""
    def sign(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in parts:
            sets = list(shingle_sets(part.column("text")))
            names = [[int(mix(s + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (11, 12)] for s in sets]
            yield {"doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"), "n_shingles": [len(s) for s in sets],
                   "set_id": names, "bands": list(band_keys(signatures(sets)))}

    return map_texts(_keyed(docs), sign, StructType([
        StructField("doc_id", LongType()), StructField("text_hash", LongType()), StructField("n_shingles", LongType()),
        StructField("set_id", ArrayType(LongType())), StructField("bands", ArrayType(LongType()))]))


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets have ``percent`` or more of their union in common."""
    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in parts:
            same = []
            for one, two in zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))):
                common = len(np.intersect1d(one, two, assume_unique=True))
                same.append(100 * common >= percent * (len(one) + len(two) - common))
            yield {"a": part.column("a"), "b": part.column("b"), "same": same}

    both = (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"))
    found = map_texts(both, compare, StructType([StructField("a", LongType()), StructField("b", LongType()),
                                                 StructField("same", BooleanType())]), "text_b")
    return found.where("same").select("a", "b")


def _enough(common: Column, n_a: str, n_b: str, percent: int) -> Column:
    """Whether sets of two sizes with ``common`` shingles in common are alike."""
    return common * (100 + percent) >= (F.col(n_a) + F.col(n_b)) * percent


def rare_links(texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sizes of the sets of ``texts``, and the pairs that can be alike and share a rare shingle.

    The first has ``node``, its number ``n`` of shingles and how many of them
    are ``frequent``, the second ``a`` and ``b``.  Each rare shingle takes part
    in a bounded number of pairs."""
    def split(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in parts:
            yield {"node": part.column("node"), "shingles": [s.view(np.int64) for s in shingle_sets(part.column("text"))]}

    sets = map_texts(texts.select("node", "text"), split, StructType([
        StructField("node", LongType()), StructField("shingles", ArrayType(LongType()))]))
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    owners = each.groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("texts"))
    held = stored(each.join(owners.where(F.col("texts").between(2, RARE)).select("shingle"), "shingle"))
    seldom = owners.where("texts = 1").select("node").unionByName(held.select("node")).groupBy("node").agg(F.count(F.lit(1)).alias("seldom"))
    sizes = stored(sets.select("node", F.size("shingles").alias("n")).join(seldom, "node", "left")
                        .select("node", "n", (F.col("n") - F.coalesce("seldom", F.lit(0))).alias("frequent")))
    one, two = (held.select("shingle", F.col("node").alias(name)) for name in "ab")
    size_a, size_b = (sizes.toDF(name, f"n_{name}", f"frequent_{name}") for name in "ab")
    pairs = (one.join(two, "shingle").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("rare"))
             .join(size_a, "a").join(size_b, "b")
             .where(_enough(F.col("rare") + F.least("frequent_a", "frequent_b"), "n_a", "n_b", percent)))
    return sizes, pairs.select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of each node in ``links`` (``a``, ``b``).

    In turn, each node's larger neighbours and its smaller ones are linked to
    its smallest, until every node hangs from the smallest of its component.
    Rounds grow with the logarithm of the longest chain."""
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` has a > b."""
        ends = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            ends = ends.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = ends.join(least, "u").where("v > u" if larger else "v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not larger:
            moved = moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return moved.where("a <> b").coalesce(tasks).distinct().coalesce(tasks)

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks, state = edges.rdd.getNumPartitions(), None
    while True:
        sums = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == state or not sums[0]:
            break
        state = sums
        edges = materialize(star(star(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def in_turn(buckets: DataFrame, turns: int) -> DataFrame:
    """The first ``turns`` members of each bucket; no task sorts all members of a large one."""
    return top_k_per_group(buckets, ["band"], [F.col("node")], turns, "turn", spread=["node"])


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """:func:`near_groups` with the ``text_hash`` of each row."""
    signed = materialize(signed_documents(docs))
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Each class has a number of its own, as several may have the same smallest doc_id.
    classes = materialize(full.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("head"), F.min_by("bands", "doc_id").alias("bands"))
                          .withColumn("node", F.monotonically_increasing_id()))
    slots = classes.select("node", F.explode("bands").alias("band"))
    shared = slots.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).where("n > 1")
    buckets = stored(slots.join(shared.drop("n"), "band").where("node <> first"))
    wanted = classes.select("node", "head.*").join(
        buckets.select("node").unionByName(buckets.select(F.col("first").alias("node"))).distinct(), "node", "left_semi")
    texts = materialize(_keyed(docs).join(wanted, ["doc_id", "text_hash"]).select("node", "text").dropDuplicates(["node"]))
    tested = stored(buckets.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct())
    links, turns, sizes = stored(confirm(tested, texts, percent)), TURNS, None
    groups = stored(components(links))
    while True:
        placed = (buckets.drop("component").join(groups, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")))
        apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        buckets = stored(placed.join(apart.select("band"), "band"))
        if buckets.isEmpty():
            break
        if sizes is None:
            sizes, pairs = rare_links(texts.join(buckets.select("node").distinct(), "node", "left_semi"), percent)
            sized = buckets.drop("first").join(sizes, "node")
            least = sized.groupBy("band").agg(F.min("n").alias("least"))
            buckets = stored(sized.join(least, "band").where(_enough(F.col("frequent"), "n", "least", percent)).drop("least"))
        else:
            first = stored(in_turn(buckets, turns))
            bands_of = lambda rows, name: rows.groupBy("node").agg(F.collect_list("band").alias(name))
            ahead = first.join(bands_of(first, "_ahead"), "node").select(
                "band", F.col("node").alias("a"), F.col("component").alias("_component"), F.col("n").alias("_n"), F.col("frequent").alias("_frequent"), "_ahead")
            # A pair that shares several buckets is formed in one of them.
            pairs = buckets.join(bands_of(buckets, "_bands"), "node").join(ahead, "band").where(
                (F.col("a") < F.col("node")) & (F.col("component") != F.col("_component"))
                & _enough(F.least("frequent", "_frequent"), "n", "_n", percent)
                & (F.col("band") == F.array_min(F.array_intersect("_ahead", "_bands")))).select("a", F.col("node").alias("b"))
            buckets = buckets.join(first.select("band", "node"), ["band", "node"], "left_anti")
            turns *= 4
        pairs = stored(pairs.join(tested, ["a", "b"], "left_anti"))
        tested = tested.unionByName(pairs)
        more = stored(confirm(pairs, texts, percent))
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = stored(components(links))
    heads = groups.join(classes.select("node", "head"), "node").groupBy("component").agg(F.min("head").alias("component_head"))
    by_set = classes.join(groups.join(heads, "component").select("node", "component_head"), "node", "left").select(
        "set_id", F.coalesce("component_head", "head").alias("head"))
    grouped = full.join(by_set, "set_id").select("doc_id", "text_hash", "n_shingles", F.col("head.doc_id").alias("component_id"),
                                                 (F.struct("doc_id", "text_hash") == F.col("head")).alias("kept"))
    alone = signed.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return grouped.unionByName(alone)


def near_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each row of ``docs`` (``doc_id``, ``text``).

    Texts are linked if their sets have ``percent`` or more of their union in
    common; a component's id is the smallest ``doc_id`` in it, and that document
    is ``kept``.  A text without words has no shingles and is linked to
    nothing.  Rows that repeat a ``doc_id`` are compared each: they belong to the
    same component only where their texts are linked, and then one text of them
    is kept.  Rows that repeat both have the same answer;
    :func:`drop_near_copies` leaves one of them.  A row without ``doc_id`` stays
    alone.  Further columns are ignored."""
    return _grouped(docs, percent).drop("text_hash")


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component of :func:`near_groups`, with its columns as they are; rows without words all stay."""
    groups = materialize(_grouped(docs, percent).where("doc_id IS NOT NULL AND n_shingles > 0"))
    row, used = ["_doc_id", "_text_hash"], ["doc_id", "text"]
    keys = groups.select(F.col("doc_id").alias(row[0]), F.col("text_hash").alias(row[1]), "kept")
    keyed = set_aside(docs, used).withColumns({row[0]: F.col("doc_id").cast("long"), row[1]: F.xxhash64("text")})
    left = keyed.join(keys.where("NOT kept").select(row).distinct(), row, "left_anti")
    again = stored(keys.where("kept").groupBy(row).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(row))
    if not again.isEmpty():
        left = left.join(again, row, "left_anti").unionByName(left.join(again, row, "left_semi").dropDuplicates(row))
    return put_back(left, docs.columns, used)
