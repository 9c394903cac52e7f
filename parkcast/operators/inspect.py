"""Looking at rows while developing a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows, in no particular order (no sort is paid for)."""
    return df.limit(n)


def stream_preview(stream: DataFrame, n: int = 20, trigger: str = "10 seconds") -> StreamingQuery:
    """Print up to ``n`` rows of each micro-batch to the console."""
    return (stream.writeStream.format("console").option("numRows", n).option("truncate", False)
            .outputMode("append").trigger(processingTime=trigger).start())
