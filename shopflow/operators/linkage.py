"""An attack on a release: which source row does each released row come from?

The attacker guesses the row of the same class with the nearest amount.  Classes
are never paired with themselves and never sorted in one task: amounts are cut
into steps, the nearest value is looked up within a step, and only the ends
of the steps are passed on to their neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nearest_id(side: str, ascending: bool) -> tuple[Column, Column, Column]:
    """Windows' parts for one direction: the running value within a step, over steps, and the step's own end."""
    pick = F.max if ascending else F.min
    order = F.col("value").asc() if ascending else F.col("value").desc()
    # At equal values, known ones come first, so that they are seen by the released one.
    within = Window.partitionBy("class", "step").orderBy(order, F.col("released")).rowsBetween(Window.unboundedPreceding, 0)
    step_order = F.col("step").asc() if ascending else F.col("step").desc()
    over = Window.partitionBy("class").orderBy(step_order).rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(~F.col("released"), F.col("value"))
    return pick(known).over(within).alias(side), pick("end").over(over).alias(f"{side}_outside"), pick(known).alias("end")


def link_by_amount(released: DataFrame, source: DataFrame, classes: Sequence[str], amount: str, key: str, step: float = 1.0) -> DataFrame:
    """``released`` rows with an amount, and candidate: the ``key`` of the nearest ``source`` row of the same class.

    Classes compare exactly; rows with a null class column match nothing and have
    a null candidate.  Among equally near rows the smallest key wins.
    ``step`` is the width of the amounts that are sorted in one task.
    """
    name = F.struct(*classes)
    whole = " AND ".join(f"`{c}` IS NOT NULL" for c in classes)
    known = source.where(f"`{amount}` IS NOT NULL AND {whole}").groupBy(name.alias("class"), F.col(amount).cast("double").alias("value")).agg(F.min(key).alias("key"))
    asked = released.where(F.col(amount).isNotNull())
    values = asked.where(whole).select(name.alias("class"), F.col(amount).cast("double").alias("value")).distinct()
    points = known.select("class", "value", F.lit(False).alias("released")).union(values.withColumn("released", F.lit(True)))
    points = points.withColumn("step", F.floor(F.col("value") / step))
    low, low_outside, low_end = _nearest_id("low", True)
    high, high_outside, high_end = _nearest_id("high", False)
    ends = [points.groupBy("class", "step").agg(end).select("class", "step", outside) for outside, end in ((low_outside, low_end), (high_outside, high_end))]
    found = points.select("class", "step", "value", "released", low, high).where("released")
    for end in ends:
        found = found.join(end, ["class", "step"])
    found = found.select("class", "value", F.explode(F.array(F.coalesce("low", "low_outside"), F.coalesce("high", "high_outside"))).alias("near")).where("near IS NOT NULL")
    found = found.join(known.select("class", F.col("value").alias("near"), "key"), ["class", "near"])
    guess = found.groupBy("class", "value").agg(F.min(F.struct(F.abs(F.col("near") - F.col("value")).alias("distance"), "key")).alias("guess"))
    guess = guess.select(F.col("class").alias("_class"), F.col("value").alias("_value"), F.col("guess.key").alias("candidate"))
    return asked.join(guess, (name == F.col("_class")) & (F.col(amount) == F.col("_value")), "left").drop("_class", "_value")
