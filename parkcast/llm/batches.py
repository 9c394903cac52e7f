"""Helpers for operators that work on whole texts inside Spark tasks.

``map_texts`` hands a function small slices of Arrow data, so that a task holds
a few megabytes of text at a time however many rows an Arrow batch has.  One
text is never cut: a slice holds one text at least.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parkcast.session import ship_package

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1_000_000


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``most`` bytes of ``column`` each."""
    values = batch.column(column)
    if not len(values):
        return
    offsets = np.frombuffer(values.buffers()[1], np.int32 if values.type in (pa.string(), pa.binary()) else np.int64)
    offsets = offsets[values.offset:values.offset + len(values) + 1].astype(np.int64)
    start = 0
    while start < len(values):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: StructType,
              text: str = "text") -> DataFrame:
    """Run ``fn`` over the slices of each partition of ``df``.

    ``fn`` yields dictionaries of column values (lists or Arrow arrays), which
    become rows of ``schema``.  A null text reaches it as an empty one."""
    ship_package(df.sparkSession)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in fn(part for batch in batches for part in slices(batch, text)):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], pa.Array)
                                              else columns[f.name].cast(f.type) for f in arrow], schema=arrow)

    return df.withColumn(text, F.coalesce(F.col(text), F.lit(""))).mapInArrow(run, schema)
