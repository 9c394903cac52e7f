from pyspark.sql import functions as F

from parkcast.operators import model as m
from parkcast.plans.occupancy import load_features

from .conftest import SF0001, SF001


def test_split_is_disjoint_complete_and_repeatable(spark):
    f = load_features(spark, SF0001)
    train, test = m.split(f, seed=5)
    a, b, n = train.count(), test.count(), f.count()
    assert a + b == n and abs(a / n - 0.8) < 0.05
    again, _ = m.split(f.repartition(7), seed=5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, train.collect()))


def test_vocabulary_orders_by_count_then_value(spark):
    df = spark.createDataFrame([("b", 1), ("b", 1), ("c", 2), ("a", 2)], "name string, weekday int")
    got = {(r.feature, r.value): r.idx for r in m.category_vocabulary(df).collect()}
    assert got == {("name", "b"): 0, ("name", "a"): 1, ("name", "c"): 2, ("weekday", "1"): 0, ("weekday", "2"): 1}


def test_forest_learns_a_learnable_label_and_reloads(spark, tmp_path):
    rule = (F.when(F.col("hour").between(8, 19), 8).otherwise(3)
            - F.when(F.col("weekday").isin(1, 7), 1).otherwise(0))
    f = load_features(spark, SF001).withColumn("occupation", rule)
    train, test = m.split(f, seed=1)
    model = m.train_forest(train, trees=30, seed=1)
    rows = test.select("name", "weekday", "hour", "month", "occupation")
    report = m.accuracy_report(m.predict_class(model, rows)).first()
    assert report.accuracy >= 0.65 and report.accuracy >= report.majority_share
    store = str(tmp_path / "models")
    version = m.save_model(model, store)
    assert version.startswith("rf-1-")
    again = m.load_model(store)
    a = m.predict_class(model, rows.limit(200)).collect()
    b = m.predict_class(again, rows.limit(200)).collect()
    assert a == b
    assert m.feature_model(again).transform(rows.limit(1)).select("features").first()[0].size > 4


def test_regressor_beats_the_mean(spark):
    f = load_features(spark, SF001)
    train, test = m.split(f, seed=2)
    model = m.train_regressor(train)
    mean_free = train.agg(F.avg("free")).first()[0]
    scored = m.predict_free(model, test.select("name", "weekday", "hour", "month", "free"))
    err = scored.agg(F.avg(F.abs(F.col("predicted_free") - F.col("free"))),
                     F.avg(F.abs(F.lit(mean_free) - F.col("free")))).first()
    assert err[0] <= err[1]


def test_scoring_plan_does_not_list_the_names(spark, capsys):
    f = load_features(spark, SF0001)
    model = m.train_forest(f, trees=3)
    m.score_requests(spark, model, f.select("name", "weekday", "hour", "month")).explain(True)
    plan = capsys.readouterr().out
    assert "prediction_value" in plan and not [n for n in m.categories(model)[0] if n in plan]


def test_scoring_reads_requests_once(spark):
    read = spark.sparkContext.accumulator(0)

    def pass_on(hour):
        read.add(1)
        return hour

    f = load_features(spark, SF0001).select("name", "weekday", "hour", "month")
    model = m.train_forest(load_features(spark, SF0001), trees=3)
    asked = f.limit(50).unionByName(f.limit(5).withColumn("name", F.lit("unseen"))).localCheckpoint()
    rows = m.score_requests(spark, model, asked.withColumn("hour", F.udf(pass_on, "int")("hour"))).collect()
    assert read.value == len(rows) == 55
    assert {(r.name == "unseen", r.prediction_value is None, r.reject_reason) for r in rows} == {(False, False, None), (True, True, "unknown_name")}
