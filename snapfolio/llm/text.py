"""Text rules that several document operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The blank characters of ASCII: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def present(text: str = "text") -> Column:
    """The text, an empty one where it is missing."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of stretches of characters between ASCII blanks."""
    return F.regexp_count(text, F.lit(WORDS)).cast("long")
