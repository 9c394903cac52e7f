"""Letter case and words as Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of ASCII characters that are neither letters nor digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is.

    A text of single bytes has no other letters, and Spark lowers it much faster."""
    single = F.octet_length(text) == F.char_length(text)
    return F.when(single, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def plain_words(text: Column) -> Column:
    """The lower-cased words of a text, without punctuation; none for null."""
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), ""), lower_ascii)
