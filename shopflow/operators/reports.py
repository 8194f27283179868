"""Sales and dashboard reports.

All reports are single aggregations: Spark combines partial aggregates on the
map side, so a hot key (one customer or category holding a large share of
rows) costs one partial row per task, not a skewed shuffle.  Null is a group
of its own in every dimension and text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.money import money_sum

PAYMENT_DIMS = ["payment_method", "customer_id", "location", "transaction_id"]
DETAIL_DIMS = ["extra_6", "payment_method", "customer_id", "location", "product_id", "transaction_id"]
STATUS_DIMS = ["status", "customer_id", "location", "payment_method", "product_id"]


def sales_by_category(transactions: DataFrame, category: str = "category", amount: str = "amount") -> DataFrame:
    """Total amount per category value as stored; null if a category has no amount."""
    return transactions.groupBy(category).agg(money_sum(amount).alias("total_sales"))


def sales_and_rows_by_category(transactions: DataFrame, rows_name: str = "rows") -> DataFrame:
    """Total amount and row count per category."""
    return transactions.groupBy("category").agg(
        money_sum("amount").alias("total_sales"), F.count(F.lit(1)).alias(rows_name)
    )


def year_start(ts: str) -> F.Column:
    """A timestamp without zone truncated to January 1, 00:00:00 of its year."""
    return F.make_timestamp_ntz(F.year(ts), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def status_counts_by_year(export: DataFrame) -> DataFrame:
    """Rows per status, customer, location, payment method, product and year of transaction time."""
    return export.groupBy(*STATUS_DIMS, year_start("transaction_time").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def payment_breakdown(export: DataFrame) -> DataFrame:
    """Row count and amount total per payment method, customer, location and transaction."""
    return export.groupBy(*PAYMENT_DIMS).agg(
        F.count(F.lit(1)).alias("row_count"), money_sum("amount").alias("total_amount")
    )


def payment_measures_long(export: DataFrame) -> DataFrame:
    """The payment view in long form: one row per group and measure, in nested dimension order."""
    wide = payment_breakdown(export).select(
        *PAYMENT_DIMS,
        F.col("row_count").cast("double").alias("row_count"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )
    long = wide.unpivot(PAYMENT_DIMS, ["row_count", "total_amount"], "measure_name", "measure_value")
    order = F.when(F.col("measure_name") == "row_count", 0).otherwise(1)
    return long.orderBy(*[F.col(c).asc_nulls_first() for c in PAYMENT_DIMS], order)


def transaction_detail(export: DataFrame) -> DataFrame:
    """Row count and amount total nested by extra_6, payment, customer, location, product, transaction."""
    return (
        export.groupBy(*DETAIL_DIMS)
        .agg(F.count(F.lit(1)).alias("row_count"), money_sum("amount").alias("total_amount"))
        .orderBy(*[F.col(c).asc_nulls_first() for c in DETAIL_DIMS])
    )


def single_value_amount(export: DataFrame, dims: tuple[str, ...] = ("customer_id",), value: str = "amount") -> DataFrame:
    """Per group: the value if all non-null values agree, else null with ``is_multiple`` true."""
    lo, hi = F.min(value), F.max(value)
    return export.groupBy(*dims).agg(
        F.when(lo == hi, lo).alias(value),
        F.coalesce(lo != hi, F.lit(False)).alias("is_multiple"),
    )


def repeated_transaction_ids(transactions: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Ids on two or more rows, with their row count and number of distinct rows.

    Rows are first collapsed to distinct rows with a count (null equals null),
    which shrinks the data before the second grouping by id.
    """
    distinct_rows = transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy(key)
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def dashboard_views(export: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's four views over one typed export."""
    return {
        "status_counts_by_year": status_counts_by_year(export),
        "payment_measures_long": payment_measures_long(export),
        "payment_breakdown": payment_breakdown(export),
        "transaction_detail": transaction_detail(export),
    }
