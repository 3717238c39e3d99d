"""Column expressions on text that several operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]"  # space, tab, newline, vertical tab, form feed, carriage return


def words(text: Column) -> Column:
    """The words of a text, between runs of ASCII white space; none if it is NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other letter as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
