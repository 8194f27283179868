"""k-anonymity and l-diversity over quasi-identifier classes.

A class is the set of rows with equal, non-null quasi-identifiers (QIs),
compared exactly (case, spaces and Unicode as stored).  Rows with a null QI
belong to no class.

Class statistics are computed with ``groupBy`` (partial aggregation on the
map side, so a class holding a third of all rows costs one partial row per
task) and joined back to the rows by the QIs.  The statistics table has one
row per class; adaptive execution broadcasts it when it measures small and
splits skewed partitions of the row side otherwise.  A window partitioned by
the QIs would instead put a whole class into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.strings import mask_prefix, prefixed_head


def has_class(qi: Sequence[str]) -> Column:
    """True when every quasi-identifier is present."""
    cond = F.lit(True)
    for c in qi:
        cond = cond & F.col(c).isNotNull()
    return cond


def class_stats(df: DataFrame, qi: Sequence[str], distinct_of: Sequence[str] = ()) -> DataFrame:
    """One row per class: ``row_count`` and ``distinct_<col>`` (distinct non-null values)."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_distinct(c).alias(f"distinct_{c}") for c in distinct_of]
    return df.where(has_class(qi)).groupBy(*qi).agg(*aggs)


def suppress_classes(df: DataFrame, qi: Sequence[str], k: int | None = None,
                     l: int | None = None, sensitive: str | None = None) -> DataFrame:
    """Keep the rows of classes with at least ``k`` rows and ``l`` distinct ``sensitive`` values.

    Both thresholds are checked on one class aggregate.  Values are unchanged;
    rows with a null QI are dropped.
    """
    if l is not None and sensitive is None:
        raise ValueError("l-diversity needs a sensitive column")
    distinct = [sensitive] if l is not None else []
    stats = class_stats(df, qi, distinct)
    cond = F.lit(True)
    if k is not None:
        cond = cond & (F.col("row_count") >= k)
    if l is not None:
        cond = cond & (F.col(f"distinct_{sensitive}") >= l)
    keep = stats.where(cond).select(*qi)
    return df.where(has_class(qi)).join(keep, list(qi), "left_semi").select(*df.columns)


def k_anonymity_filter(df: DataFrame, k: int, qi: Sequence[str]) -> DataFrame:
    """Keep only the rows whose class has at least ``k`` rows (repeats count)."""
    return suppress_classes(df, qi, k=k)


def l_diversity_filter(df: DataFrame, l: int, sensitive: str, qi: Sequence[str]) -> DataFrame:
    """Keep only the rows whose class holds at least ``l`` distinct non-null ``sensitive`` values."""
    return suppress_classes(df, qi, l=l, sensitive=sensitive)


def equivalence_class_profile(df: DataFrame, qi: Sequence[str], k: int, l: int,
                              sensitive: str, value: str) -> DataFrame:
    """Per class: size, distinct sensitive and value counts, and whether k and l are met."""
    stats = class_stats(df, qi, [sensitive, value])
    return stats.select(
        *qi,
        "row_count",
        F.col(f"distinct_{sensitive}").alias("distinct_fraud"),
        F.col(f"distinct_{value}").alias("distinct_amounts"),
        (F.col("row_count") >= k).alias("meets_k"),
        (F.col(f"distinct_{sensitive}") >= l).alias("meets_l"),
    )


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def _with_small_flag(df: DataFrame, qi: Sequence[str], k: int, extra: Sequence[Column] = ()) -> DataFrame:
    """``df`` with ``_small`` (class of fewer than k rows) and any class aggregates in ``extra``."""
    stats = df.where(has_class(qi)).groupBy(*qi).agg(F.count(F.lit(1)).alias("_size"), *extra)
    small = stats.where(F.col("_size") < k).drop("_size").withColumn("_small", F.lit(True))
    return df.join(small, list(qi), "left").withColumn("_small", F.coalesce("_small", F.lit(False)))


def mask_small_classes(df: DataFrame, qi: Sequence[str], k: int) -> DataFrame:
    """In classes of fewer than ``k`` rows, each QI becomes its first three characters and ``***``.

    Classes are sized once, on the original values, and never recounted, so
    the result need not be k-anonymous; follow with :func:`mask_then_suppress`
    for that guarantee.  Numeric QIs are cast to text before masking.
    """
    flagged = _with_small_flag(df, qi, k)
    out = [
        F.when(F.col("_small"), mask_prefix(F.col(c).cast("string"))).otherwise(F.col(c)).alias(c)
        if c in qi else F.col(c)
        for c in df.columns
    ]
    return flagged.select(*out)


def range_small_classes(df: DataFrame, qi: Sequence[str], k: int) -> DataFrame:
    """Like :func:`mask_small_classes`, but numeric QIs become the text ``[min-max]`` of their class.

    The branch is chosen from the input schema, and a numeric QI is text in
    the whole output (its plain decimal text outside small classes).  Because
    a numeric QI is itself part of the class key, its range is always ``[v-v]``.
    """
    numeric = [c for c in qi if _is_numeric(df, c)]
    extra = []
    for c in numeric:
        extra += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    flagged = _with_small_flag(df, qi, k, extra)
    out = []
    for c in df.columns:
        if c in numeric:
            rng = F.concat(F.lit("["), F.col(f"_lo_{c}").cast("string"), F.lit("-"),
                           F.col(f"_hi_{c}").cast("string"), F.lit("]"))
            out.append(F.when(F.col("_small"), rng).otherwise(F.col(c).cast("string")).alias(c))
        elif c in qi:
            out.append(F.when(F.col("_small"), mask_prefix(F.col(c))).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return flagged.select(*out)


def mask_then_suppress(df: DataFrame, qi: Sequence[str], k: int) -> DataFrame:
    """Mask the QIs of small classes, then keep only rows whose masked class has at least ``k`` rows.

    Everything is decided per original class: the masked key of a class
    follows from its values and size, and the masked class sizes are sums of
    original sizes.  Only the final decision table is joined to the rows.
    """
    sizes = df.where(has_class(qi)).groupBy(*qi).agg(F.count(F.lit(1)).alias("_size"))
    masked = [
        F.when(F.col("_size") < k, mask_prefix(F.col(c).cast("string"))).otherwise(F.col(c).cast("string")).alias(f"_m_{c}")
        for c in qi
    ]
    classes = sizes.select(*qi, "_size", *masked)
    mkeys = [f"_m_{c}" for c in qi]
    masked_sizes = classes.groupBy(*mkeys).agg(F.sum("_size").alias("_msize"))
    keep = classes.join(masked_sizes, mkeys).where(F.col("_msize") >= k).select(*qi, *mkeys)
    kept = df.where(has_class(qi)).join(keep, list(qi), "inner")
    return kept.select(*[F.col(f"_m_{c}").alias(c) if c in qi else F.col(c) for c in df.columns])


def generalize_identifiers(df: DataFrame, qi: Sequence[str]) -> DataFrame:
    """Coarsen each row's identifiers, row by row.

    ``location`` becomes ``Region_`` and its first two characters,
    ``payment_method`` becomes ``Payment``, and ``customer_id`` becomes
    ``Group_`` and the first two characters of its decimal text.  Nulls stay
    null; other names in ``qi`` and absent columns are skipped.
    """
    rules = {
        "location": lambda c: prefixed_head("Region_", c),
        "payment_method": lambda c: F.when(c.isNotNull(), F.lit("Payment")),
        "customer_id": lambda c: prefixed_head("Group_", c),
    }
    changes = {c: rules[c](F.col(c)) for c in qi if c in rules and c in df.columns}
    return df.withColumns(changes)
