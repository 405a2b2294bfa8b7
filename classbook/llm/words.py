"""Words of texts as Spark expressions: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column) -> Column:
    """The words of a text in order; none for NULL.

    Splitting at one plain character is much faster than at a pattern, so the other gaps become blanks first.
    """
    text = F.coalesce(text, F.lit(""))
    for gap in "\t\n\v\f\r":
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")
