"""Model jobs: split, vocabulary, training, evaluation and scoring.

The scoring jobs use the current model of a model store kept under the work
root, one store per data folder; the first job that needs it trains and
saves it, later jobs load it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.operators import model as m
from parkcast.plans.occupancy import OCCUPANCY_FEATURES_SQL, load_features
from parkcast.plans.requests import submitted_requests
from parkcast.session import work_path
from parkcast.tables import read_table

SEED = 42


def _feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return load_features(spark, root)


def _sides(spark: SparkSession, root: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    return m.split(_feature_rows(spark, root), seed)


def split_training_rows(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Row counts of the repeatable 80/20 split of the feature table."""
    f = _feature_rows(spark, root)
    return (f.withColumn("side", m.split_side(f.columns, seed)).groupBy("side")
            .agg(F.count(F.lit(1)).alias("rows")))


CATEGORY_VOCABULARY_SQL = f"""
WITH f AS ({OCCUPANCY_FEATURES_SQL}),
c AS (SELECT 'name' AS feature, name AS value, COUNT(*) AS rows FROM f GROUP BY 2
      UNION ALL SELECT 'weekday', CAST(weekday AS VARCHAR), COUNT(*) FROM f GROUP BY 2)
SELECT feature, value, rows,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS idx
FROM c
"""


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ranked indexes of the model's categorical features."""
    return m.category_vocabulary(_feature_rows(spark, root))


def model_store(spark: SparkSession, root: str) -> str:
    """The model store for the data under ``root``."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "models", key)


def current_model(spark: SparkSession, root: str) -> PipelineModel:
    """The store's current forest as :func:`train_occupancy_forest` saved it last; trained now if there is none."""
    store = model_store(spark, root)
    try:
        spark.read.text(f"{store}/current/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        m.save_current(m.train_forest(_sides(spark, root)[0], seed=SEED), store)
    return m.load_model(store)


def train_occupancy_forest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fit the forest on the training side, save it as a new version and as
    the current model that the scoring jobs load, and return held-out rows with
    their prediction.  Their accuracy, beside the share of the most frequent
    class, is saved as ``reports/<version>`` in the store."""
    store = store or model_store(spark, root)
    train, test = _sides(spark, root)
    model = m.train_forest(train, seed=SEED)
    version = m.save_model(model, store)
    predicted = m.predict_class(model, test.select("name", "weekday", "hour", "month", "occupation"))
    m.accuracy_report(predicted).write.parquet(f"{store}/reports/{version}")
    return predicted


def evaluate_occupancy_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the current model beside the majority share.

    Equal readings are counted first, so each input is predicted once."""
    _, test = _sides(spark, root)
    counted = m.count_rows(test, "occupation")
    return m.accuracy_report(m.predict_class(current_model(spark, root), counted), "label", rows=F.col("rows"))


def train_free_space_regressor(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Linear regression of free spaces; held-out rows with rounded predictions."""
    store = store or work_path(spark, "models", "runs", uuid.uuid4().hex)
    train, test = _sides(spark, root)
    model = m.train_regressor(train)
    m.save_model(model, store, prefix=m.REGRESSOR_PREFIX)
    rows = test.select("name", "weekday", "hour", "month", "free")
    return m.predict_free(model, rows)


def score_batch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Score every confirmed form submission with the current model."""
    confirmed = (submitted_requests(spark, root).where(F.col("status") == "CONFIRMATION")
                 .select("socket_id", "prediction_id", "name", "month", (F.col("weekday") + 1).alias("weekday"),
                         "hour"))
    return m.score_requests(spark, current_model(spark, root), confirmed).select(
        "socket_id", "prediction_id", "name", "month", "weekday", "hour", "prediction_value", "reject_reason")


def occupancy_prediction_grid(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class for every known car park, weekday, hour and month."""
    model = current_model(spark, root)
    names = read_table(spark, root, "car_parks", "name").join(m.known_names(spark, model), "name", "left_semi")
    # The list of car parks is one small file, the grid 2,016 rows for each of them.
    spread = names.repartition(4 * spark.sparkContext.defaultParallelism, "name")
    grid = (spread.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    return m.predict_class(model, grid, "prediction_value")
