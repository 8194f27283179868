"""Small inputs made up for the tests."""

from __future__ import annotations

from shopflow import schemas

# (transaction_id, location, payment_method, customer_id, amount, is_fraud), one case per class of
# location and payment method: three rows of mixed labels, two equal rows, a short name alone, a
# name with an accent alone.
PRIVACY_SAMPLE = [
    (1, "Lisbon", "paypal", 2101, 10.0, 0),
    (2, "Lisbon", "paypal", 2102, 40.0, 1),
    (3, "Lisbon", "paypal", 2103, 40.0, 0),
    (4, "Porto", "crypto", 2204, 25.0, 0),
    (5, "Porto", "crypto", 2204, 25.0, 0),
    (6, "Fa", "paypal", 2305, 90.0, 1),
    (7, "Évora", "crypto", 2306, 60.0, 0),
]


def privacy_sample(spark, extra=()):
    return spark.createDataFrame(PRIVACY_SAMPLE + list(extra), schemas.PRIVACY)
