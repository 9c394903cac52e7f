"""The current-occupancy table: the newest accepted reading per car park.

"Newest" orders by ``ts`` (the fetch minute), then ``landed_at``, then the
smaller free count.  The merge is an aggregation with that order, so merging
batches in any split gives the same table, and a late reading never
replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkcast.operators.readings import accepted, clean_readings, flatten_entities

CURRENT_COLUMNS = ("name", "ts", "landed_at", "free", "ratio", "occupation")


def merge_latest(current: DataFrame | None, readings: DataFrame) -> DataFrame:
    """Merge accepted readings ``(name, ts, landed_at, free, ratio,
    occupation)`` into ``current`` (or start a table when it is None)."""
    rows = readings.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    newest = F.max_by(F.struct(*CURRENT_COLUMNS[1:]), F.struct("ts", "landed_at", -F.col("free")))
    return rows.groupBy("name").agg(newest.alias("_n")).select(
        "name", *[F.col("_n").getField(c).alias(c) for c in CURRENT_COLUMNS[1:]])


def accepted_latest_rows(feed: DataFrame, car_parks: DataFrame) -> DataFrame:
    """Accepted readings with their landing time, in current-table columns."""
    return accepted(clean_readings(flatten_entities(feed, "landed_at"), car_parks)).select(*CURRENT_COLUMNS)
