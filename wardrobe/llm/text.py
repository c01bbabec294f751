"""Word splitting shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters. The Spark
expressions and the Python helper split alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardrobe.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a text without words."""
    return F.array_remove(F.split(text, SPACES), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null or blank text."""
    return F.size(words(F.coalesce(text, F.lit("")))).cast("long")


def numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): the rows of ``docs`` as structs, each with a number of its own. They are stored,
    so that every later step sees the same numbers; ids may repeat or be missing."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                       "numbered", compression="zstd")


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ``text`` with A-Z lower-cased; no other letter changes.

    ``bytes`` splits and lower-cases by ASCII rules alone, which is the definition above.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []
