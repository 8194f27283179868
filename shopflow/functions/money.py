"""Money totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c: str | Column) -> Column:
    """The sum of the non-null amounts as a double; null when there are none.

    Doubles of any size add up; the last digits may depend on the order of rows.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("double"))
