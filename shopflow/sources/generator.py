"""A distributed source of synthetic transactions, for load tests and demos.

Every field is an independent uniform draw, generated on the executors from
``spark.range``, so any number of rows can be made without the driver
holding them.  Transaction ids come from 90,000 values and are not unique.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import draws

# The five product categories the generator draws from, in draw order.
CATEGORIES = ["Electronics", "Clothing", "Books", "Home", "Food"]


def _pick(low: int, high: int, seed: int, name: str) -> F.Column:
    """A uniform integer in [low, high], inclusive."""
    return (F.lit(low) + F.floor(draws.uniform(seed, "generate", name) * (high - low + 1))).cast("long")


def generate_transactions(spark: SparkSession, rows: int, seed: int | None = None,
                          as_of: dt.datetime | None = None, partitions: int | None = None) -> DataFrame:
    """``rows`` synthetic transactions in the generator's column order.

    Columns: ``transaction_id`` (TX10000 to TX99999), ``user_id`` (USER1 to
    USER1000), ``timestamp`` (``as_of`` minus 0 to 30 whole days, ISO text
    without zone), ``amount`` (10 to 1000, 2 decimals), ``product_id``
    (PROD1 to PROD100) and ``category``.  The same seed, size and
    partitioning give the same rows.
    """
    seed = draws.fresh_seed() if seed is None else seed
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    days = _pick(0, 30, seed, "days").cast("int")
    moment = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(days)
    category = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), _pick(1, len(CATEGORIES), seed, "category").cast("int"))
    return base.select(
        F.concat(F.lit("TX"), _pick(10000, 99999, seed, "transaction_id").cast("string")).alias("transaction_id"),
        F.concat(F.lit("USER"), _pick(1, 1000, seed, "user_id").cast("string")).alias("user_id"),
        F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        F.round(F.lit(10.0) + draws.uniform(seed, "generate", "amount") * F.lit(990.0), 2).alias("amount"),
        F.concat(F.lit("PROD"), _pick(1, 100, seed, "product_id").cast("string")).alias("product_id"),
        category.alias("category"),
    )
