"""Refund messages against the purchases that they refund."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.json_objects import json_number, json_text, one_object, variants
from shopflow.functions.once import with_once

#: Smallest difference of two sums of money that counts.
HALF_CENT = 0.005


def decode_refunds(messages: DataFrame) -> DataFrame:
    """refund_id, transaction_id and amount of each message whose value is one JSON object with a transaction_id."""
    text = F.when(F.is_valid_utf8("value"), F.col("value").cast("string"))
    parsed = with_once(messages, "_j", one_object(text, variants(["refund_id", "transaction_id", "amount"])), [])
    refunds = parsed.select(json_text(F.col("_j.refund_id")).alias("refund_id"), json_text(F.col("_j.transaction_id")).alias("transaction_id"), json_number(F.col("_j.amount")).alias("amount"))
    return refunds.where("transaction_id IS NOT NULL")


def audit_refunds(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per refunded transaction_id: refunds and purchases, their sums, and whether more was refunded than paid.

    Both sides are first cleared of repeated rows, then added up per id, and only
    then joined, so neither multiplies the other.  Purchases without a refund
    give no row; a refund without a purchase is marked.
    """
    refunded = refunds.distinct().groupBy("transaction_id").agg(F.count(F.lit(1)).alias("refunds"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("refunded"))
    # Only purchases that were refunded are compared with each other.
    bought = purchases.join(refunded.select("transaction_id"), "transaction_id", "left_semi").distinct()
    bought = bought.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("purchased"))
    none = {"purchases": 0, "purchased": 0.0}
    found = refunded.join(bought, "transaction_id", "left").fillna(none)
    return found.select("transaction_id", "refunds", "refunded", "purchases", "purchased", (F.col("refunded") - F.col("purchased") >= HALF_CENT).alias("over_refunded"))
