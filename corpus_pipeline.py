"""From raw documents to training sequences: the stages in order.

Each stage takes (spark, docs, root) and works on all that the one before it
kept.  ``run`` writes every stage's result as Parquet in the shared work folder
and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.llm import exact, mixing, near, packing, quality
from parkcast.llm.queries import MIX_SHARE, MOST_REPEATS, SOURCE_WEIGHTS, table
from parkcast.llm.tokens import tokenizer_file
from parkcast.session import work_path


def quality_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, learned from all labels, doesn't reject."""
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, quality.learn_quality(docs, labels)).where("predicted = 1").select(docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text."""
    return exact.drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each group of near copies."""
    return near.drop_near_copies(docs, 80)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out, so that sources have their weights."""
    return mixing.mix(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed corpus made from the table ``documents`` below ``root``."""
    docs, folder = table(spark, root, "documents"), work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
