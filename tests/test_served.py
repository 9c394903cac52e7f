"""Even series, forecasts judged by later readings, and the model reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parkcast.operators import model as m
from parkcast.plans import model as model_jobs
from parkcast.plans import model_reports, served
from parkcast.plans.occupancy import load_features

from .conftest import SF0001

DAY = dt.datetime(2024, 3, 5)


def at(hour, minute=0, days=0, second=0):
    return DAY + dt.timedelta(days=days, hours=hour, minutes=minute, seconds=second)


def test_forecasts_by_days_ahead(spark):
    ask = [("s", "p1", "x", DAY.date(), 7, at(1)), ("s", "p1", "x", DAY.date(), 7, at(2, days=-1)), ("s", "p2", "x", at(0, days=2).date(), 7, at(3)),
           ("s", "p3", "y", DAY.date(), 7, at(9))]
    give = [("s", "p1", "x", 7, 4), ("s", "p1", "x", 7, 4), ("s", "p1", "x", 7, 8), ("s", "p2", "x", 7, 5), ("s", "p3", "y", 8, 5)]
    seen = [("x", at(7, 5), 7, 3), ("x", at(7, 30), 7, 6), ("x", at(8), 8, 1)]
    rows = served.judge_forecasts(
        spark.createDataFrame(ask, "socket_id string, prediction_id string, name string, target_date date, hour int, received_at timestamp_ntz"),
        spark.createDataFrame(give, "socket_id string, prediction_id string, name string, hour int, prediction_value int"),
        spark.createDataFrame(seen, "name string, ts timestamp_ntz, hour int, occupation int")).collect()
    assert {tuple(r) for r in rows} == {(1, 2, 2, 6.0, 4.5, 2.0), (2, 1, 0, None, None, None)}


def test_class_shift_of_weeks(spark):
    week, other = DAY.date(), at(0, days=7).date()
    rows = [(week, 1)] * 5 + [(week, 2)] * 5 + [(other, 1)] * 9 + [(other, 2)]
    got = {r.week_start: (r.readings, r.class_shift) for r in model_reports.class_shift(spark.createDataFrame(rows, "week_start date, occupation int")).collect()}
    assert got[week] == (10, pytest.approx(0.2)) and got[other] == (10, pytest.approx(0.2))


@pytest.fixture
def small_forests(monkeypatch):
    whole = m.forest
    monkeypatch.setattr(m, "forest", lambda trees=200, seed=42: whole(15, seed))


def test_drift_report_covers_all_held_out_rows(spark, small_forests, monkeypatch):
    train, test = m.split(load_features(spark, SF0001), model_jobs.SEED)
    forest = m.train_forest(train)
    monkeypatch.setattr(model_reports, "current_model", lambda *_: forest)
    rows = model_reports.model_drift_report(spark, SF0001).collect()
    sides = {r.side: r.rows for r in model_jobs.split_training_rows(spark, SF0001).collect()}
    assert sum(r.rows_test for r in rows) == sides["test"] and sum(r.readings for r in rows) == sum(sides.values())
    whole = m.accuracy_report(m.predict_class(forest, test)).first()
    assert sum(r.rows_test * (r.accuracy or 0) for r in rows) / sides["test"] == pytest.approx(whole.accuracy)
    assert all(r.week_start.weekday() == 0 and 0 <= r.class_shift <= 1 for r in rows)


def test_backtest_ignores_later_rows(spark, small_forests):
    features = load_features(spark, SF0001)
    border = features.agg(F.date_add(F.trunc(F.to_date(F.min("ts")), "week"), 28)).first()[0]
    later = F.to_date("ts") >= F.lit(border)
    spoiled = features.withColumn("occupation", F.when(later, 11 - F.col("occupation")).otherwise(F.col("occupation")))
    a, b = ({r.week_start: r for r in model_reports.backtest(f, 4).collect()} for f in (features, spoiled.withColumn("name", F.when(later & (F.col("hour") == 3), "new").otherwise(F.col("name")))))
    assert a.keys() == b.keys() and min(a) == border
    assert sum(r.readings for r in a.values()) == features.where(later).count()
    assert sum(r.unseen for r in b.values()) - sum(r.unseen for r in a.values()) == features.where(later & (F.col("hour") == 3)).count()


def test_choice_judges_both_models_on_the_same_rows(spark, small_forests, tmp_path):
    rows = {r.target: r for r in model_reports.choose_serving_model(spark, SF0001, str(tmp_path)).collect()}
    assert rows.keys() == {"occupation", "free"} and sum(r.chosen for r in rows.values()) == 1
    best = max(rows.values(), key=lambda r: (r.accuracy, r.target))
    assert best.chosen and len({r.rows_test for r in rows.values()}) == 1
    assert {p.name.split("-")[0] for p in tmp_path.iterdir()} == {"occupation", "free"}


@pytest.fixture
def watched(spark):
    """Feature rows, and a counter of how often one of them is read."""
    read = spark.sparkContext.accumulator(0)

    def pass_on(occupation):
        read.add(1)
        return occupation

    features = load_features(spark, SF0001)
    return features.withColumn("occupation", F.udf(pass_on, "int")("occupation")), read, features.count()


def test_backtest_reads_the_feed_once(watched, small_forests):
    features, read, rows = watched
    model_reports.backtest(features, 4).collect()
    assert read.value == rows


def test_choice_reads_the_feed_once(spark, watched, small_forests, monkeypatch, tmp_path):
    features, read, rows = watched
    monkeypatch.setattr(model_reports, "load_features", lambda *_: features)
    model_reports.choose_serving_model(spark, SF0001, str(tmp_path)).collect()
    assert read.value == rows


def test_evaluation_predicts_equal_readings_once(spark, small_forests, monkeypatch):
    features, predict, given = load_features(spark, SF0001), m.predict_class, []
    forest = m.train_forest(features)
    monkeypatch.setattr(model_jobs, "_sides", lambda *_: (features, features.unionByName(features)))
    monkeypatch.setattr(model_jobs, "current_model", lambda *_: forest)
    monkeypatch.setattr(m, "predict_class", lambda model, rows: given.append(rows.count()) or predict(model, rows))
    report = model_jobs.evaluate_occupancy_model(spark, SF0001).first()
    plain = m.accuracy_report(predict(forest, features)).first()
    assert (report.rows_test, report.accuracy, report.majority_share) == (2 * plain.rows_test, plain.accuracy, plain.majority_share)
    assert given == [features.select("name", "weekday", "hour", "month", "occupation").distinct().count()]


def test_drift_report_reads_the_feed_once(spark, watched, small_forests, monkeypatch):
    features, read, rows = watched
    forest = m.train_forest(load_features(spark, SF0001))
    monkeypatch.setattr(model_reports, "load_features", lambda *_: features)
    monkeypatch.setattr(model_reports, "current_model", lambda *_: forest)
    model_reports.model_drift_report(spark, SF0001).collect()
    assert read.value == rows
