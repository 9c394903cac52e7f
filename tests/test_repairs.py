"""Odd input that must not lose data: split patches, strange bodies and numbers, mixed appends, unseen names."""

import pytest
from pyspark.sql import functions as F

from parkcast.functions import parse_int, type_tag
from parkcast.operators import model as m
from parkcast.sources.notifications import REQUEST_BODY, entities, is_json


def test_only_decimal_numbers_count(spark):
    texts = {"12d": None, "0x1p3": None, "NaN": None, " 12.7 ": 12, "1e2": 100, "-1": -1, ".5": 0, "": None, "Infinity": None, "9e99": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_int("t").alias("n"), type_tag("t").alias("tag"))
    rows = {r.t: r for r in df.collect()}
    assert {t: r.n for t, r in rows.items()} == texts
    assert [rows[t].tag for t in ("12d", "NaN", "1e2", "")] == ["String", "String", "Integer", "Integer"]


# Bodies made up for this test: how many entities each has, or None where it is no JSON.
BODIES = {
    '{"data": ["x", {"id": "a"}, 5, null]}': 4, '{"data": [{"id": "a"}]} garbage': None, '{"data": [{"id": "a", "id": "b"}]}': 1, "{'data': []}": None,
    '{"data": []}': 0, '{"data": null}': 0, "{}": 0, "": None, '{"data": [{"id": "a"}': None, '{"data": {"id": "a"}}': 0, "{}, {}": None,
    '{"data": [{"id": "' + "x" * 20_000_000 + '"}]}': 1,
}


def test_bodies(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "i int, body string")
    counts = {r.i: r.n for r in entities(df, REQUEST_BODY, keep=("i",)).groupBy("i").agg(F.count("*").alias("n")).collect()}
    valid = {r.i: r.ok for r in df.select("i", is_json(F.col("body")).alias("ok")).collect()}
    for i, expected in enumerate(BODIES.values()):
        assert (valid[i], counts.get(i, 0)) == (expected is not None, expected or 0), list(BODIES)[i][:60]


def test_model_layout_and_versions(spark, tmp_path):
    import datetime as dt

    rows = spark.range(210).select(F.format_string("p%d", F.col("id") % 3).alias("name"), (F.col("id") % 7 + 1).cast("int").alias("weekday"),
                                   (F.col("id") % 24).cast("int").alias("hour"), F.lit(3).alias("month"), (F.col("id") % 2 + 1).cast("int").alias("occupation"))
    model = m.train_forest(rows, trees=3)
    assert m.feature_model(model).transform(rows).first().features.size == 2 + 6 + 2
    unseen = m.predict_class(model, rows.limit(2).withColumn("name", F.lit("new")))
    assert [r.name for r in unseen.collect()] == ["new", "new"]
    at = dt.datetime(2024, 3, 1, 10, 0)
    assert m.save_model(model, str(tmp_path), at=at) == "rf-1-20240301_1000"
    with pytest.raises(Exception, match="(?i)exist"):
        m.save_model(model, str(tmp_path), at=at)
