"""Evaluate an expensive expression once per row.

The optimizer pushes filters below projections by substituting column
aliases, so a filter on fields of a parsed JSON struct would parse the text
again for every reference.  Producing the value through a one-element
generator stops that: a filter on a generator's output stays above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, name: str, value: Column, keep: list[str] | None = None) -> DataFrame:
    """``df``'s columns (or ``keep``) and ``name`` = ``value``, evaluated once per row."""
    cols = df.columns if keep is None else keep
    return df.select(*cols, F.explode(F.array(value)).alias(name))
