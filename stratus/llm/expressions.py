"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space as the corpus tables define it: space, tab, line feed, vertical tab, form feed, return.
SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it.

    A plain reference inside a lambda may be inlined by the optimiser and then
    evaluated for every element; a lambda variable never is.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def without_space(text: Column) -> Column:
    """``text`` with all white space deleted."""
    return F.translate(text, SPACE, "")


def words(text: Column) -> Column:
    """The maximal runs of characters other than white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
