"""Text generalisations used to coarsen identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_prefix(c: Column, keep: int = 3, mask: str = "***") -> Column:
    """The first ``keep`` characters (not bytes) followed by ``mask``; null stays null."""
    return F.concat(F.substring(c, 1, keep), F.lit(mask))


def prefixed_head(prefix: str, c: Column, keep: int = 2) -> Column:
    """``prefix`` followed by the first ``keep`` characters of ``c`` as text; null stays null."""
    return F.concat(F.lit(prefix), F.substring(c.cast("string"), 1, keep))

