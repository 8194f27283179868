"""What a user bought before each purchase, as input for fraud checks.

A window over all purchases of a user would put a very active user into one
task.  Here purchases are dealt by user and hour of the day.  Running totals
are kept within an hour, and a second, smaller window adds up the user's hours.

The last 24 hours are the purchase's own hour so far, the 23 hours before it,
and the end of the hour a day earlier, for which a marker row stands there.
That hour is the same one of the day, so markers need no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TOTALS = ("purchases", "amounts", "total")


def purchase_history(purchases: DataFrame) -> DataFrame:
    """Per purchase: how many earlier ones its user made, how much was spent, and when the last was.

    ``purchases`` has transaction_id, user_id, event_time (without a zone),
    amount and any columns that tell purchases apart; equal rows are one
    purchase, and rows without user or time give none.  Earlier means a strictly
    smaller event_time, so purchases of one instant do not see each other.
    """
    at = F.col("event_time")
    rows = purchases.where("user_id IS NOT NULL AND event_time IS NOT NULL")
    rows = rows.withColumns({"_of_day": F.hour(at), "_hour": F.unix_date(F.to_date(at)) * 24 + F.hour(at)})
    rows = rows.repartition("user_id", "_of_day").distinct()
    rows = rows.select("transaction_id", "user_id", "event_time", "amount", "_of_day", "_hour")

    hours = rows.groupBy("user_id", "_of_day", "_hour").agg(
        F.count(F.lit(1)).alias("purchases"), F.count("amount").alias("amounts"), F.sum("amount").alias("total"), F.max("event_time").alias("last")
    )
    by_hour = Window.partitionBy("user_id").orderBy("_hour")
    before, day = by_hour.rowsBetween(Window.unboundedPreceding, -1), by_hour.rangeBetween(-23, -1)
    hours = hours.select(
        "user_id", "_hour", F.max("last").over(before).alias("last_before"),
        *[F.coalesce(F.sum(name).over(frame), F.lit(0)).alias(f"{name}_{kind}") for name in _TOTALS for kind, frame in (("before", before), ("day", day))],
    )

    points = rows.withColumn("_marker", F.explode(F.array(F.lit(False), F.lit(True))))
    bought = ~F.col("_marker")
    points = points.withColumns({
        "_at": F.when(bought, at).otherwise(at - F.expr("INTERVAL 24 HOURS")),
        "_at_hour": F.when(bought, F.col("_hour")).otherwise(F.col("_hour") - 24),
        "purchases": F.when(bought, 1).otherwise(0),
        "amounts": F.when(bought & F.col("amount").isNotNull(), 1).otherwise(0),
        "total": F.when(bought, F.col("amount")),
        "last": F.when(bought, at),
    })
    # Purchases of one instant do not see each other; a marker sees those of its instant.
    so_far = "OVER (PARTITION BY user_id, _of_day, _at_hour ORDER BY _at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    onwards = Window.partitionBy("user_id", "_of_day", "_at_hour").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.select(
        "transaction_id", "user_id", "event_time", "amount", "_of_day", "_hour", "_marker", F.expr(f"max(last) {so_far}").alias("last"),
        *[F.coalesce(F.expr(f"sum({name}) {so_far}"), F.lit(0)).alias(name) for name in _TOTALS],
        *[F.when(F.col("_marker"), F.coalesce(F.sum(name).over(onwards), F.lit(0))).alias(f"{name}_rest") for name in _TOTALS],
    )
    instant = Window.partitionBy("user_id", "_of_day", "event_time")
    found = points.withColumns({f"{name}_rest": F.max(f"{name}_rest").over(instant) for name in _TOTALS}).where(bought)
    found = found.drop("_marker", "_of_day").join(hours, ["user_id", "_hour"])

    def earlier(name: str):
        return F.col(name) + F.col(f"{name}_before")

    def last_day(name: str):
        return F.col(name) + F.col(f"{name}_day") + F.col(f"{name}_rest")

    last = F.coalesce("last", "last_before")
    return found.withColumn("last", last).select(
        "transaction_id",
        "user_id",
        "event_time",
        "amount",
        last_day("purchases").alias("day_purchases"),
        F.when(last_day("amounts") > 0, last_day("total")).otherwise(0.0).alias("day_amount"),
        earlier("purchases").alias("earlier_purchases"),
        F.when(earlier("amounts") > 0, earlier("total") / earlier("amounts")).alias("earlier_mean"),
        (F.expr("timestampdiff(MICROSECOND, last, event_time)") / 1e6).alias("seconds_since_last"),
    )
