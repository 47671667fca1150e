"""Column expressions: relevance grades, gains, discounts and null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relevance(booking: str | Column = "booking_bool", click: str | Column = "click_bool",
              booked: int = 5, clicked: int = 1) -> Column:
    """Graded relevance: ``booked`` if booked, else ``clicked`` if clicked, else 0.

    A booking wins even without a click; a NULL flag counts as not set.
    """
    return (F.when(col(booking) == 1, F.lit(booked))
            .when(col(click) == 1, F.lit(clicked))
            .otherwise(F.lit(0))).cast("int")


def exp_gain(label: str | Column) -> Column:
    """Exponential gain 2^label - 1 (a click gains 1, a booking 31)."""
    return F.pow(F.lit(2.0), col(label).cast("double")) - F.lit(1.0)


def discount(rank: str | Column, k: int | None = None) -> Column:
    """1 / log2(rank + 1) for 1-based ranks, 0 beyond the cut ``k`` when given."""
    d = F.lit(1.0) / F.log2(col(rank).cast("double") + F.lit(1.0))
    if k is None:
        return d
    return F.when(col(rank) <= k, d).otherwise(F.lit(0.0))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(a, b)


def count_where(cond: Column) -> Column:
    return F.count_if(cond)
