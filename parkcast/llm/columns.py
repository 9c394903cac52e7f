"""Keeping a caller's columns out of the way of an operator's own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: Sequence[str]) -> DataFrame:
    """The columns ``used``, and all others as one struct ``_aside``, where no name can clash."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in used]
    return docs.select(*used, F.struct(*others).alias("_aside") if others else F.lit(None).alias("_aside"))


def put_back(rows: DataFrame, columns: Sequence[str], used: Sequence[str]) -> DataFrame:
    """The original ``columns`` in their order."""
    return rows.select([F.col(f"`{name}`" if name in used else f"_aside.`{name}`") for name in columns])
