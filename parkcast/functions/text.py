"""Text normalisation that Spark has no built-in for.

Unicode normal forms are not among Spark's string functions, so NFC runs as
a vectorised pandas UDF.  Jobs apply it after aggregating to distinct texts,
which keeps the Python work proportional to the vocabulary, not the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def match_key(texts: pd.Series) -> pd.Series:
    """Loose matching key: NFC form, outer white space removed, lower case."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().lower())


def loose_key(c: Column) -> Column:
    return match_key(c)
