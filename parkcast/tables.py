"""Access to the Parquet tables a deployment keeps in one folder.

Each table is ``<root>/<name>.parquet``.  Reads select only the columns a job
needs so that Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "car_parks", "feed_snapshots", "sessions", "form_submissions",
    "request_notifications", "response_notifications", "history_rows",
    "entity_updates", "subscriptions",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read one table; with ``columns``, only those columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
