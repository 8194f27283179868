"""Numeric codes of the payment features.

The codes count from 0 in the order listed; matching is exact (case and
spaces matter) and any other value, or null, is -1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment methods with a code, in code order (credit_card is 0).
PAYMENT_METHODS = ["credit_card", "debit_card", "paypal"]

# Country codes with a code, in code order (US is 0).
LOCATIONS = ["US", "UK", "CA", "DE", "AU", "FR", "CN", "BR", "RU"]

UNKNOWN = -1


def code_of(values: list[str], c: Column) -> Column:
    """The position of ``c`` in ``values``, as a double; -1 when absent or null."""
    lookup = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(float(i)))])
    return F.coalesce(F.try_element_at(lookup, c), F.lit(float(UNKNOWN)))
