"""Event times written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WRITTEN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?$"


def event_time(text: Column) -> Column:
    """The UTC time of ``2025-10-01T08:30:00.5`` (or with a space, or with ``+00:00``) without a zone; else null."""
    return F.when(text.rlike(_WRITTEN), F.regexp_replace(text, r"\+00:00$", "").try_cast("timestamp_ntz"))


def event_instant(text: Column) -> Column:
    """The same time as a timestamp, whatever the session's time zone."""
    return F.when(text.rlike(_WRITTEN), F.concat(F.regexp_replace(text, r"\+00:00$", ""), F.lit("+00:00")).try_cast("timestamp"))
