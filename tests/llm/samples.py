"""Rows made up for these tests, and the odd ones that every operator has to take."""

from __future__ import annotations

#: Nulls, blanks, repeated rows and ids, one very long text, non-ASCII spaces and letters.
ODD = [
    (1, None, "a"), (2, "", None), (3, "   \n\t ", "b"), (4, "one", "a"), (4, "one", "a"), (4, "two words", "b"),
    (None, "no id here at all", "a"), (5, "long " * 40_000, "a"), (6, "Ünï códe space \U0001f600 end", "b"), (7, "a\x00b \x1c c", None),
]
SCHEMA = "doc_id long, text string, source string"


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)
