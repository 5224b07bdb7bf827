"""Column helpers shared by the operators that run on Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    ``body`` uses it; Spark would otherwise repeat the expression."""
    return F.transform(F.array(value), body)[0]
