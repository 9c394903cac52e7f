"""Quality rules as a ledger: measured once, judged as often as one likes.

Every rule is evaluated for every text.  The ledger keeps the measurements and
one bit for each rule that failed.  A policy is a version of which rules count;
applying another one, or asking what each rule removes, reads the ledger only.
All of it runs as built-in SQL functions, within each row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkcast.llm.batches import SPACES, WORD

SYMBOLS = "#*$%&|<>"

#: Rules by name; a rule's place is its bit.  New ones go to the end, so that old ledgers stay readable.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 4 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    "exclamations": lambda: 2 * F.col("n_exclamations") > F.col("n_words"),
}

#: Versions of the policy: the rules that reject a text.
POLICIES: dict[int, Sequence[str]] = {1: ("few_words", "repeated_words"), 2: tuple(RULES)}


def bits(names: Sequence[str]) -> int:
    """The bits of some rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count_of(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def repeated_words(words: Column) -> Column:
    """The words within three-word windows that occur twice or more, the first time included.

    Sorting the hashes of the windows with their places brings equal ones
    together; the places found are then swept once in order."""
    zero, three = F.lit(0).cast("long"), F.lit(3).cast("long")

    def covered(windows: Column) -> Column:
        def twice(ordered: Column) -> Column:
            same = lambda i, j: ordered[i]["h"] == ordered[j]["h"]
            return F.filter(ordered, lambda w, i: F.when((i > 0) & same(F.greatest(i - 1, F.lit(0)), i), True)
                            .otherwise(same(i, F.least(i + 1, F.size(ordered) - 1)) & (i < F.size(ordered) - 1)))

        places = F.array_sort(F.transform(_let(F.array_sort(F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))), twice), lambda w: w["i"]))
        return F.aggregate(places, F.struct(zero.alias("n"), zero.alias("end")), lambda a, i: F.struct(
            (a["n"] + i + three - F.greatest(i, a["end"])).alias("n"), (i + three).alias("end")), lambda a: a["n"])

    def count(words: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
        return F.when(F.size(words) < 4, zero).otherwise(
            _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), zero).otherwise(covered(w))))

    return _let(words, count)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed`` bits of every text.

    A null text has no words, and fails the rule on few words.  Rows with a null
    or repeated ``doc_id`` are measured each; further columns are ignored."""
    text, words = F.col("_text"), F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    measured = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
                .withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).withColumn("_lines", lines)
                .select("doc_id", F.size(words).cast("long").alias("n_words"),
                        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
                        _count_of(text, SYMBOLS).alias("n_symbols"),
                        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                        repeated_words(words).alias("n_repeat_words"),
                        F.size("_lines").cast("long").alias("n_lines"), _count_of(text, "!").alias("n_exclamations")))
    failed = F.lit(0)
    for i, rule in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(rule(), 1 << i).otherwise(0))
    return measured.withColumn("failed", failed)


def passes(failed: Column, rules: Sequence[str]) -> Column:
    """Whether none of ``rules`` failed."""
    return failed.bitwiseAND(bits(rules)) == 0


def ablation(ledger: DataFrame, rules: Sequence[str]) -> DataFrame:
    """For each of ``rules``: how many texts it rejects, and how many would pass without it.

    The ledger is reduced to one count for each combination of bits first."""
    counts = ledger.groupBy(F.col("failed").bitwiseAND(bits(rules)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bits([name])).alias("bit")) for name in rules]))
    return counts.withColumn("_r", each).groupBy(F.col("_r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("_r.bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("_r.bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"))
