"""Jobs over the tables in a folder, one for each operator of this package.

Each takes the session and the folder of ``<table>.parquet`` files.  They reduce
an operator's output to compact columns: digests instead of ids, counts and
joined spans instead of arrays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.llm import (contamination, exact, hosts, manifest, mixing, near, packing, personal, quality, rules,
                          secrets, token_files, whitening)
from parkcast.llm.letters import lower_ascii
from parkcast.llm.spans import as_text, of_kinds
from parkcast.llm.tokens import tokenizer_file
from parkcast.session import materialize, work_path
from parkcast.tables import table_path

#: Which parts of the crawl are wanted whatever their hosts' reputation.
URL_RULES = [
    hosts.UrlRule("com", "/", "allow"), hosts.UrlRule("example.com", "/en/", "block"), hosts.UrlRule("www.example.com", "/en/", "allow"),
    hosts.UrlRule("net", "/es/", "block"), hosts.UrlRule("net", "/fr/", "block"),
]
#: How sources take turns in weight, how large the mix is, and how often it may repeat a document.
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = (3, 1, 2), 1.5, 2.0


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document in sequences of 2,048 tokens: one row per piece."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by their url.  The labels of the document with a page's id are its outcome."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    outcomes = table(spark, root, "labels").select(F.col("doc_id").alias("page_id"), good.cast("int").alias("good"))
    return hosts.judge_urls(table(spark, root, "pages"), outcomes, URL_RULES)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, quality.learn_quality(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def _with_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    spans = F.col("spans")
    counts = [F.size(of_kinds(spans, (kind,))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(as_text(of_kinds(spans, kinds)), 256).alias("base_sha256"), as_text(spans).alias("spans"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return _with_digest(secrets.find_secrets(table(spark, root, "documents")), tuple(r.kind for r in secrets.BASE_RULES))


def mark_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of identical documents stays."""
    return exact.mark_copies(table(spark, root, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_plan(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose shingle sets agree by 85 percent or more."""
    return near.near_groups(table(spark, root, "documents"), 85)


def judge_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule ledger of every document, judged by the current policy."""
    failed = F.col("failed")
    return rules.rule_ledger(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rules.passes(failed, rules.POLICIES[1])).alias("base_failed"), rules.passes(failed, rules.POLICIES[2]).alias("kept"), "failed")


def round_trip_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids as they come back from compact token files."""
    path = work_path(spark, f"token-files-{uuid.uuid4().hex}")
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def scan_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return _with_digest(personal.find_personal_data(table(spark, root, "documents")), tuple(k.name for k in personal.KINDS if k.always))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the eight components with the largest variance: one row per vector and component."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    whitened = materialize(whitening.whiten(vectors, model))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(whitening.identity_error(whitened, model)).alias("identity_error"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents by language, and each document's proof tried on a copy.

    Every third copy lost its capital letters, which the proof has to notice if there were any."""
    docs, path = table(spark, root, "documents"), work_path(spark, f"manifest-{uuid.uuid4().hex}")
    head = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    spoiled = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf, received = manifest.leaf_digest([*head, F.col("text")]), manifest.leaf_digest([*head, lower_ascii(F.col("text"))])
    manifest.write_manifest(docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), leaf.alias("digest"),
                                        F.when(spoiled, received).alias("received")), path)
    proofs = manifest.prove(spark, path, manifest.read_leaves(spark, path))
    folded = manifest.fold(F.coalesce("received", "digest"), F.col("siblings"))
    return proofs.select(F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                         manifest.siblings_digest(F.col("siblings")).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many of their words."""
    return contamination.find_items(table(spark, root, "documents"), table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
