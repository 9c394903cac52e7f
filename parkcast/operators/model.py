"""Occupancy models: repeatable split, feature pipeline, forest, regression.

Features follow the training table: ``name`` and ``weekday`` are indexed by
frequency (ties by value) and one-hot encoded with the last category
dropped; ``hour`` and ``month`` are numbers.  Feature stages and the model
are fitted once and saved together as one ``PipelineModel`` so that training
and scoring can never disagree on the layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.functions import round_prediction
from parkcast.operators.forest import Forest
from parkcast.operators.ranking import global_rank

CATEGORICAL = ("name", "weekday")
NUMERIC = ("hour", "month")
FOREST_PREFIX = "rf-1-"
REGRESSOR_PREFIX = "lr-free-1-"


def split_side(cols, seed: int, train_share: float = 0.8) -> F.Column:
    """'train' or 'test' from a hash of the row's values and the seed: the
    same row gets the same side on any partitioning or cluster."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 30)) / float(1 << 30)
    return F.when(h < train_share, F.lit("train")).otherwise(F.lit("test"))


def split(df: DataFrame, seed: int = 42, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete, repeatable train and test sets."""
    marked = df.withColumn("_side", split_side(df.columns, seed, train_share))
    return (marked.where(F.col("_side") == "train").drop("_side"),
            marked.where(F.col("_side") == "test").drop("_side"))


def category_vocabulary(features: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Per categorical feature, each value's row count and its index:
    0-based rank by count descending, then value ascending, as the fitted
    ``StringIndexer`` numbers them.

    One scan counts every feature's values; all features are then ranked in
    one global pass ordered by feature first, and each feature's index is its
    rank minus the feature's first rank."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                                for c in cols])).alias("p")
    counts = (features.select(pairs).select("p.feature", "p.value").where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")))
    ranked = global_rank(counts, [F.col("feature").asc(), F.col("rows").desc(), F.col("value").asc()], "_g")
    # One row per feature.
    first = ranked.groupBy("feature").agg(F.min("_g").alias("_first"))
    return (ranked.join(F.broadcast(first), "feature")
            .select("feature", "value", "rows", (F.col("_g") - F.col("_first")).cast("int").alias("idx")))


def count_rows(features: DataFrame, label: str) -> DataFrame:
    """How many rows have each combination of inputs and ``label``."""
    return (features.select(*CATEGORICAL, *NUMERIC, F.col(label).cast("double").alias("label"))
            .groupBy(*CATEGORICAL, *NUMERIC, "label").agg(F.count(F.lit(1)).alias("rows")))


def feature_stages(counted: DataFrame) -> list:
    """Stages that number the categories by their ``rows`` and build the feature vector."""
    numbered = [f"{c}_idx" for c in CATEGORICAL]
    indexers = []
    for c, number in zip(CATEGORICAL, numbered):
        values = (counted.groupBy(F.col(c).cast("string").alias("value")).agg(F.sum("rows").alias("rows"))
                  .where(F.col("value").isNotNull()))
        ranked = sorted(values.collect(), key=lambda r: (-r.rows, r.value))
        indexers.append(StringIndexerModel.from_labels([r.value for r in ranked], c, number, "error"))
    encoder = OneHotEncoder(inputCols=numbered, outputCols=[f"{c}_vec" for c in CATEGORICAL], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    return [*indexers, encoder, assembler]


def categories(model: PipelineModel) -> list[list[str]]:
    """Car-park names and weekdays that the model saw in training, by their number."""
    return [labels for stage in model.stages if isinstance(stage, StringIndexerModel) for labels in stage.labelsArray]


def forest(trees: int = 200, seed: int = 42) -> Forest:
    return Forest(trees=trees, seed=seed)


def train_forest(train: DataFrame, trees: int = 200, seed: int = 42) -> PipelineModel:
    """Fit feature stages and the occupancy-class forest as one artefact."""
    return fit_forest(count_rows(train, "occupation"), trees, seed)


def fit_forest(counted: DataFrame, trees: int = 200, seed: int = 42) -> PipelineModel:
    """:func:`train_forest` for readings that :func:`count_rows` has counted."""
    counted = counted.persist()
    try:
        return Pipeline(stages=[*feature_stages(counted), forest(trees, seed)]).fit(counted)
    finally:
        counted.unpersist()


def train_regressor(train: DataFrame) -> PipelineModel:
    """Fit the same features to a linear regression of free spaces.

    Rows with equal inputs have one prediction, so the least squares are those of
    their mean, weighted by their number."""
    return fit_regressor(train.groupBy(*CATEGORICAL, *NUMERIC)
                         .agg(F.avg("free").alias("label"), F.count(F.lit(1)).cast("double").alias("rows")))


def fit_regressor(rows: DataFrame) -> PipelineModel:
    """:func:`train_regressor` for one row per distinct input: ``label``, the mean of its ``rows`` readings."""
    rows = rows.persist()
    try:
        regression = LinearRegression(featuresCol="features", labelCol="label", weightCol="rows")
        return Pipeline(stages=[*feature_stages(rows), regression]).fit(rows)
    finally:
        rows.unpersist()


def feature_model(model: PipelineModel) -> PipelineModel:
    """The fitted feature stages alone (no second fit)."""
    return PipelineModel(model.stages[:-1])


def known_names(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Car-park names the model saw in training, as a one-column table."""
    return spark.createDataFrame([(n,) for n in categories(model)[0]], "name string")


def _transform(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's columns.  A category that training never saw
    counts as the last one, which the one-hot vector leaves out."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            # The indexer looks names up in a table; an expression that lists thousands of them is slow to plan.
            last, number = len(stage.labels) - 1, stage.getOutputCol()
            rows = stage.copy({stage.handleInvalid: "keep"}).transform(rows)
            rows = rows.withColumn(number, F.least(number, F.lit(float(last))))
        else:
            rows = stage.transform(rows)
    return rows


def predict_class(model: PipelineModel, rows: DataFrame, out: str = "prediction") -> DataFrame:
    """Apply the pipeline; ``out`` is the predicted class as INT."""
    scored = _transform(model, rows)
    keep = [c for c in rows.columns] + [F.col("prediction").cast("int").alias(out)]
    return scored.select(*keep)


def predict_free(model: PipelineModel, rows: DataFrame, out: str = "predicted_free") -> DataFrame:
    scored = _transform(model, rows)
    return scored.select(*rows.columns, round_prediction("prediction").alias(out))


def score_requests(spark: SparkSession, model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Predict a class for requests (name, weekday 1-7, hour, month) whose
    name the model knows; others get ``reject_reason`` 'unknown_name'."""
    # Bounded by the model's vocabulary, which the driver already holds.
    known = known_names(spark, model).withColumn("_known", F.lit(True))
    # All are predicted, so that the requests are read once; guesses for unknown names are dropped.
    scored = predict_class(model, requests.join(known, "name", "left"), "prediction_value")
    return (scored.withColumn("prediction_value", F.when(F.col("_known"), F.col("prediction_value")))
            .withColumn("reject_reason", F.when(F.col("_known").isNull(), "unknown_name")).drop("_known"))


def accuracy_report(predictions: DataFrame, label: str = "occupation", prediction: str = "prediction",
                    rows: Column | None = None) -> DataFrame:
    """One row: held-out rows, accuracy and the most frequent class's share.

    ``rows`` tells how many readings a row stands for, one by default."""
    rows = F.lit(1) if rows is None else rows
    per_class = predictions.groupBy(label).agg(F.sum(rows).alias("n"),
                                               F.sum((F.col(prediction) == F.col(label)).cast("long") * rows).alias("hits"))
    return per_class.agg(F.sum("n").alias("rows_test"), (F.sum("hits") / F.sum("n")).alias("accuracy"),
                         (F.max("n") / F.sum("n")).alias("majority_share"))


def version_name(prefix: str, at: dt.datetime | None = None) -> str:
    """``<prefix>yyyyMMdd_HHmm`` with the calendar year."""
    at = at or dt.datetime.now()
    return f"{prefix}{at:%Y%m%d_%H%M}"


def save_version(model: PipelineModel, store: str, prefix: str, at: dt.datetime | None = None) -> str:
    """Save a new version, failing if it exists, and leave ``current`` as it is."""
    version = version_name(prefix, at)
    model.write().save(f"{store}/{version}")
    return version


def save_current(model: PipelineModel, store: str) -> None:
    """Make ``model`` the one that scoring jobs load."""
    model.write().overwrite().save(f"{store}/current")


def save_model(model: PipelineModel, store: str, prefix: str = FOREST_PREFIX,
               at: dt.datetime | None = None) -> str:
    """Save a new version (failing if it exists) and overwrite ``current``;
    returns the version name."""
    version = save_version(model, store, prefix, at)
    save_current(model, store)
    return version


def load_model(store: str, version: str | None = None) -> PipelineModel:
    return PipelineModel.load(f"{store}/{version or 'current'}")
