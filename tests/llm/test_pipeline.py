"""The whole pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import SF001


def test_stages_follow_each_other(spark):
    docs, counts = spark.read.parquet(f"{SF001}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, SF001).collect(), docs.schema)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert 1000 > counts[0] > counts[1] > counts[2] > 500
    packed = corpus_pipeline.run(spark, SF001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
