"""Column expressions on text shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: the blank and the control characters from tab to carriage return.
SPACES = " \t\n\v\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    blanks = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:  # plain replacements and a one-character separator need no regular expression
        blanks = F.replace(blanks, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(blanks, " ", -1), "")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
