"""Tables that are replaced as a whole by each merge.

Every merge writes a new ``version=`` folder below the table's path, and readers
take the newest, so a failed merge leaves the table as it was.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")


def merge_into(spark: SparkSession, path: str, merge: Callable[[DataFrame | None], DataFrame], *partition_by: str) -> DataFrame:
    """Write ``merge`` of the current table (None at first) as its next version, and read that back.

    ``partition_by`` names columns to lay the version out by."""
    current = None if read_if_present(spark, path) is None else read_current(spark, path)
    merge(current).write.partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/version={int(time.time() * 1000)}")
    return read_current(spark, path)
