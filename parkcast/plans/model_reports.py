"""Reports on how well occupancy models do, and when to train or change them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkcast.functions import free_ratio, occupancy_class, occupancy_decile
from parkcast.operators import model as m
from parkcast.plans.model import SEED, current_model
from parkcast.plans.occupancy import load_features
from parkcast.session import fresh_path, materialize
from parkcast.tables import read_table

CLASSES = range(1, 11)
INPUTS = ("name", "weekday", "hour", "month")


def _week(ts: str = "ts") -> Column:
    """The Monday of the week."""
    return F.trunc(F.to_date(ts), "week")


def _count(rows: DataFrame, *by: str | Column) -> DataFrame:
    """``rows``, how many readings have each combination of ``by``, the model's inputs and the class."""
    return rows.groupBy(*by, *INPUTS, "occupation").agg(F.count(F.lit(1)).alias("rows"))


def class_shift(rows: DataFrame, count: Column | None = None) -> DataFrame:
    """How far each week's occupancy classes are from those of all weeks.

    ``rows`` has ``week_start`` and ``occupation``; ``count`` tells how many readings a
    row stands for, one by default.  Returns ``week_start``,
    ``readings`` and ``class_shift``: half the summed differences of the class
    shares, 0 if they are alike and 1 if no class is in both."""
    count = F.lit(1) if count is None else count
    weeks = rows.groupBy("week_start").agg(
        F.sum(count).alias("readings"), *[F.sum(F.when(F.col("occupation") == c, count).otherwise(0)).alias(f"_{c}") for c in CLASSES])
    every = Window.partitionBy()  # one row per week
    total = F.sum("readings").over(every)
    apart = [F.abs(F.col(f"_{c}") / F.col("readings") - F.sum(f"_{c}").over(every) / total) for c in CLASSES]
    return weeks.select("week_start", "readings", (sum(apart[1:], apart[0]) / 2).alias("class_shift"))


def _share(hit: Column, among: Column | None = None) -> Column:
    """Share of the counted readings with ``hit``, of those ``among`` which it is asked."""
    rows = F.col("rows") if among is None else F.when(among, F.col("rows"))
    return F.sum(hit.cast("int") * rows) / F.sum(rows)


def model_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per week, the current model's held-out accuracy beside the shift of the classes.

    The feed is read once, to count equal readings of a week."""
    features = load_features(spark, root)
    side = m.split_side(features.columns, SEED).alias("side")
    counted = materialize(_count(features, _week().alias("week_start"), side))
    scored = m.predict_class(current_model(spark, root), counted.where("side = 'test'"))
    hits = scored.groupBy("week_start").agg(
        F.sum("rows").alias("rows_test"), _share(F.col("prediction") == F.col("occupation")).alias("accuracy"))
    return (class_shift(counted, F.col("rows")).join(hits, "week_start", "left")
            .select("week_start", "readings", "class_shift", F.coalesce("rows_test", F.lit(0)).alias("rows_test"), "accuracy"))


def backtest(features: DataFrame, weeks: int, trees: int = 200) -> DataFrame:
    """Train on the first ``weeks`` calendar weeks of ``features`` and score each later one.

    Rows with a car park or weekday that the training weeks lack are counted as
    ``unseen`` and not judged.  ``baseline_share`` is what guessing the training
    weeks' most frequent class would reach.  ``features`` is read once, to count equal
    readings of a week."""
    dated = materialize(_count(features, _week().alias("week_start")))
    first = dated.agg(F.min("week_start")).first()[0]
    if first is None:
        raise ValueError("no feature rows to train on")
    border = F.lit(first + dt.timedelta(weeks=weeks))
    past, later = dated.where(F.col("week_start") < border), dated.where(F.col("week_start") >= border)
    learned = past.groupBy(*INPUTS, F.col("occupation").cast("double").alias("label")).agg(F.sum("rows").alias("rows"))
    model = m.fit_forest(learned, trees, SEED)
    usual = past.groupBy("occupation").agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), "occupation").first()[0]
    known = m.known_names(features.sparkSession, model).withColumn("_known", F.lit(True))
    seen = F.col("_known").isNotNull() & F.col("weekday").cast("string").isin(*m.categories(model)[1])
    scored = m.predict_class(model, later.join(known, "name", "left"))
    return scored.groupBy("week_start").agg(
        F.sum("rows").alias("readings"), F.sum(F.when(seen, 0).otherwise(F.col("rows"))).alias("unseen"),
        _share(F.col("prediction") == F.col("occupation"), seen).alias("accuracy"),
        _share(F.col("occupation") == usual, seen).alias("baseline_share"))


def backtest_model_aging(spark: SparkSession, root: str) -> DataFrame:
    """How well a model of the first four weeks predicts each later one; no model is saved."""
    return backtest(load_features(spark, root), 4)


def choose_serving_model(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Compare the class forest with the regression of free spaces on the same held-out readings.

    Free spaces become a class by the car park's capacity, so both are judged on one
    scale.  Each model is saved as a version named for its target in ``store``, a
    new one by default; which of them serves is left to the caller.  The feed is read
    once, to count equal readings."""
    store = store or fresh_path(spark, "model-choice")
    features = load_features(spark, root)
    counted = materialize(features.groupBy(m.split_side(features.columns, SEED).alias("side"), *INPUTS, "occupation")
                          .agg(F.count(F.lit(1)).alias("rows"), F.sum("free").alias("free")))
    train, test = counted.where("side = 'train'"), counted.where("side = 'test'")
    by_class = m.fit_forest(train.select(*INPUTS, F.col("occupation").cast("double").alias("label"), "rows"), seed=SEED)
    by_free = m.fit_regressor(train.groupBy(*INPUTS).agg(
        (F.sum("free") / F.sum("rows")).alias("label"), F.sum("rows").cast("double").alias("rows")))
    for target, model in (("occupation", by_class), ("free", by_free)):
        m.save_version(model, store, f"{target}-1-")
    rows = test.select(*INPUTS, "occupation", "rows").join(read_table(spark, root, "car_parks", "name", "capacity"), "name")
    both = m.predict_free(by_free, m.predict_class(by_class, rows, "by_class"))
    held = F.least(F.greatest(occupancy_class(occupancy_decile(free_ratio("predicted_free", "capacity"))), F.lit(1)), F.lit(10))
    guesses = F.array(F.struct(F.lit("occupation").alias("target"), F.col("by_class").alias("guess")),
                      F.struct(F.lit("free").alias("target"), held.alias("guess")))
    report = both.select("occupation", "rows", F.inline(guesses)).groupBy("target").agg(
        F.sum("rows").alias("rows_test"), _share(F.col("guess") == F.col("occupation")).alias("accuracy"),
        _share(F.abs(F.col("guess") - F.col("occupation"))).alias("mean_class_error"))
    best = Window.orderBy(F.desc("accuracy"), F.desc("target"))  # two rows; 'occupation' wins a tie
    return report.withColumn("chosen", F.row_number().over(best) == 1)
