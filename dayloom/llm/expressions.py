"""Column expressions on words, shared by the operators without Python workers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def word_list(text: Column) -> Column:
    """The words of a text (runs of characters other than ASCII white space); none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
