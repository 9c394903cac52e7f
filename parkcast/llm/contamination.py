"""Finding benchmark items in training documents by a prefix-filtered set join.

An item is cut into windows of ten words.  A document contains a window only if
it contains all of the window's shingles, so looking for one of them is enough to
find every candidate.  Shingles are ordered by how often all documents together
have them, and the rarest one is taken: it leaves the fewest candidates, and none
if no document has it.  A candidate is kept if the window fits between the start
and the end of the document around the shingle, and then if all its words agree.

Documents are never shuffled as texts.  Their words are looked up in a table of
windows that is sent to all executors; a large benchmark is split by its measured
size, and each part is looked up in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkcast.llm.letters import plain_words
from parkcast.session import materialize

WINDOW_WORDS, SHINGLE_WORDS = 10, 3
#: Bytes of windows that are sent to executors at once.
PART_BYTES = 64_000_000


def item_windows(items: DataFrame) -> DataFrame:
    """``item`` (the id as text) and ``window`` (its words) for each distinct window of ``items`` (``item_id``, ``text``)."""
    words = items.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    return (words.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), F.lit(WINDOW_WORDS)).alias("window")).distinct())


def _shingle(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(size)])


def _positions(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """A row for each word position and shingle size of each document, and one behind its last word.

    ``outer`` keeps Spark from splitting each text a second time to see whether it has words."""
    columns = [c for c in docs.columns if c != "text"]
    words = docs.select(*columns, plain_words(F.col("text")).alias("words"))
    at = words.select(*columns, "words", F.posexplode_outer(F.concat("words", F.array(F.lit("")))).alias("at", "word")).drop("word")
    if len(sizes) == 1:
        return at.withColumn("size", F.lit(sizes[0])).withColumn("shingle", _shingle(F.col("words"), F.col("at"), sizes[0]))
    each = F.array(*[F.struct(F.lit(size).alias("size"), _shingle(F.col("words"), F.col("at"), size).alias("shingle")) for size in sizes])
    return at.select("*", F.inline_outer(each))


def _rarest(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """``windows`` that documents may contain, with their rarest ``shingle`` and the words ``before`` it."""
    size = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    each = F.coalesce(*[F.when(size == n, _shingle(F.col("window"), F.col("before"), n)) for n in sizes])
    shingles = (windows.select("item", "window", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("before"))
                .withColumn("shingle", each))
    known = shingles.select(F.col("shingle").alias("_shingle")).distinct()
    found = _positions(docs.select("text"), sizes).join(F.broadcast(known), F.col("shingle") == F.col("_shingle"))
    counts = found.groupBy("_shingle").agg(F.count(F.lit(1)).alias("often"))
    ranked = shingles.join(counts, F.col("shingle") == F.col("_shingle"), "left").withColumn("often", F.coalesce("often", F.lit(0)))
    return (ranked.groupBy("item", "window").agg(F.min(F.struct("often", "before", "shingle")).alias("rarest"))
            .where("rarest.often > 0").select("item", "window", "rarest.before", F.col("rarest.shingle").alias("_shingle")))


def _covered(spans: Column) -> Column:
    """How many positions the spans (``start``, ``end``), ordered by start, cover together."""
    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct((seen["words"] + new).alias("words"), F.greatest(seen["end"], span["end"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), add)["words"].cast("long")


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each document (``doc_id``, ``text``) contains of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words within an item's window),
    ``spans`` (``start`` and ``end`` of each window found, in words) and ``items``
    (ids as text, sorted).  An item of fewer than ten words is one window; one
    without words matches nothing, and one without an id counts for the words
    hit, but isn't listed.  A null or empty text has no words.  There is one row
    for each row of ``docs``, repeated ones included; further columns are ignored."""
    windows = materialize(item_windows(items))
    about = windows.agg(F.sum(F.octet_length(F.array_join("window", " ")) + 100).alias("bytes"),
                        F.sort_array(F.collect_set(F.least(F.size("window"), F.lit(SHINGLE_WORDS)))).alias("sizes")).first()
    sizes, parts = about.sizes or [SHINGLE_WORDS], -(-(about.bytes or 1) // PART_BYTES)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("_text"), "text")
    last = F.col("at") == F.size("words")
    start, size = F.col("at") - F.col("before"), F.size("window")
    found = None
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("item", "window"), F.lit(parts)) == part)
        rarest = materialize(_rarest(docs, own, sizes))
        same = (start >= 0) & (start + size <= F.size("words")) & (F.slice("words", start + 1, size) == F.col("window"))
        ends = last & (F.col("size") == sizes[0]) if part == 0 else F.lit(False)
        rows = (_positions(keyed, sizes).join(F.broadcast(rarest), F.col("shingle") == F.col("_shingle"), "left").where(ends | same)
                .select("doc_id", "_text", F.when(last, F.col("at")).alias("words"), "item",
                        F.when(~last, F.struct(start.alias("start"), (start + size).alias("end"))).alias("span")))
        found = rows if found is None else found.unionByName(rows)
    whole = found.groupBy("doc_id", "_text").agg(
        F.max("words").cast("long").alias("n_words"), F.count("words").cast("int").alias("_rows"),
        F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    return (whole.withColumn("_row", F.explode_outer(F.sequence(F.lit(1), F.col("_rows"))))
            .select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items"))
