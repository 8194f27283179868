"""Noise and randomized response.

Every draw is independent per row, column and stage (see
:mod:`shopflow.functions.draws`).  No noisy value is clamped, so amounts may
turn negative.  These transforms perturb data; they do not by themselves give
a formal differential-privacy guarantee: a fixed scale assumes a sensitivity
of one, a range-scaled noise takes its scale from the private data, and after
a shared-value randomized response every other value is certainly true.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import draws
from shopflow.operators.anonymity import has_class


def _numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def _boolean(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.BooleanType)


def laplace_fixed(df: DataFrame, columns: Sequence[str], epsilon: float, seed: int | None = None,
                  stage: str = "laplace") -> DataFrame:
    """Add Laplace(0, 1/epsilon) noise, unrounded, to every listed numeric column.

    Non-numeric columns are skipped; a listed column that does not exist is an
    error.  Noisy columns become doubles; nulls stay null.
    """
    seed = draws.fresh_seed() if seed is None else seed
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    scale = 1.0 / epsilon
    changes = {
        c: F.col(c).cast("double") + draws.laplace(scale, seed, stage, c)
        for c in columns
        if _numeric(df, c)
    }
    return df.withColumns(changes)


def laplace_rounded(df: DataFrame, columns: Sequence[str], epsilon: float, seed: int | None = None,
                    stage: str = "laplace_rounded", digits: int = 2) -> DataFrame:
    """Add Laplace(0, 1/epsilon) noise to listed numeric columns and round half away from zero.

    Text columns, nulls and absent columns are skipped unchanged.
    """
    seed = draws.fresh_seed() if seed is None else seed
    scale = 1.0 / epsilon
    changes = {
        c: F.round(F.col(c).cast("double") + draws.laplace(scale, seed, stage, c), digits)
        for c in columns
        if c in df.columns and _numeric(df, c)
    }
    return df.withColumns(changes)


def laplace_range_scaled(df: DataFrame, columns: Sequence[str], epsilon: float,
                         seed: int | None = None, stage: str = "laplace_range") -> DataFrame:
    """Add Laplace noise with scale ``(max - min) / epsilon`` of each listed column's own values.

    Absent and text columns are skipped, and a constant column gets no noise.  The
    ranges come from one aggregate over the input, attached as scalar
    subqueries (a single row each, merged into one job by the optimizer).
    """
    present = [c for c in columns if c in df.columns and _numeric(df, c)]
    if not present:
        return df
    ranges = df.agg(*[(F.max(c) - F.min(c)).cast("double").alias(c) for c in present])
    return add_scaled_laplace(df, {c: ranges.select(c).scalar() for c in present}, epsilon, seed, stage)


def add_scaled_laplace(df: DataFrame, ranges: dict[str, Column], epsilon: float, seed: int | None = None,
                       stage: str = "laplace_range") -> DataFrame:
    """Add Laplace noise with scale ``range / epsilon`` to each column of ``ranges``.

    ``ranges`` maps a column to a scalar Column holding its range; a zero or
    null range adds no noise.  Noisy columns become doubles; nulls stay null.
    """
    seed = draws.fresh_seed() if seed is None else seed
    changes = {}
    for c, spread in ranges.items():
        scale = spread / F.lit(float(epsilon))
        noise = F.when(scale > 0, draws.laplace(scale, seed, stage, c)).otherwise(F.lit(0.0))
        changes[c] = F.col(c).cast("double") + noise
    return df.withColumns(changes)


def randomized_response_bool(df: DataFrame, column: str, epsilon: float, seed: int | None = None,
                             stage: str = "rr_bool") -> DataFrame:
    """Negate a boolean column per row with probability ``1 / (1 + e^epsilon)``; null stays null."""
    seed = draws.fresh_seed() if seed is None else seed
    flip = draws.chance(draws.flip_probability(epsilon), seed, stage, column)
    return df.withColumn(column, F.when(flip, ~F.col(column)).otherwise(F.col(column)))


def _shared_pick(df: DataFrame, column: str, seed: int, stage: str) -> F.Column:
    """One value drawn uniformly from the column's distinct values, null included, as a scalar.

    Each distinct value gets a seeded hash and the smallest wins, which is a
    uniform choice; only the distinct values are shuffled.
    """
    salt = draws.derive_seed(seed, stage, column, "pick")
    value = F.col(column)
    rank = F.xxhash64(F.lit(salt), value.isNull(), F.coalesce(value.cast("string"), F.lit("")))
    distinct = df.select(column).distinct()
    return distinct.agg(F.min_by(F.struct(value.alias("v")), rank).alias("pick")).select("pick.v").scalar()


def randomized_response_category(df: DataFrame, column: str, epsilon: float, seed: int | None = None,
                                 stage: str = "rr_category") -> DataFrame:
    """Give rows picked with probability ``1 / (1 + e^epsilon)`` one shared replacement value.

    The replacement is drawn once, uniformly from the column's distinct
    values (null is one of them), and may equal a row's own value.
    """
    seed = draws.fresh_seed() if seed is None else seed
    pick = _shared_pick(df, column, seed, stage)
    chosen = draws.chance(draws.flip_probability(epsilon), seed, stage, column)
    return df.withColumn(column, F.when(chosen, pick).otherwise(F.col(column)))


def privatize_columns(df: DataFrame, columns: Sequence[str], epsilon: float, seed: int | None = None,
                      stage: str = "privatize") -> DataFrame:
    """Choose by type: Laplace noise for numeric columns (0/1 labels included),
    randomized response for booleans, shared-value randomized response for the rest."""
    seed = draws.fresh_seed() if seed is None else seed
    numeric = [c for c in columns if _numeric(df, c)]
    out = laplace_fixed(df, numeric, epsilon, seed, stage)
    for c in columns:
        if c in numeric:
            continue
        if _boolean(df, c):
            out = randomized_response_bool(out, c, epsilon, seed, stage)
        else:
            out = randomized_response_category(out, c, epsilon, seed, stage)
    return out


def perturb_sensitive(df: DataFrame, columns: Sequence[str], epsilon: float, seed: int | None = None,
                      stage: str = "perturb", flip_probability: float = 0.1) -> DataFrame:
    """Per row: ``amount`` gets rounded Laplace(0, 1/epsilon) noise; ``is_fraud`` flips with probability 0.1.

    A 0/1 label flips to ``1 - x`` and keeps its type; a boolean is negated.
    Other names and absent columns are skipped; nulls stay null.
    """
    seed = draws.fresh_seed() if seed is None else seed
    changes = {}
    if "amount" in columns and "amount" in df.columns:
        noise = draws.laplace(1.0 / epsilon, seed, stage, "amount")
        changes["amount"] = F.round(F.col("amount").cast("double") + noise, 2)
    if "is_fraud" in columns and "is_fraud" in df.columns:
        flip = draws.chance(flip_probability, seed, stage, "is_fraud")
        label = F.col("is_fraud")
        flipped = ~label if _boolean(df, "is_fraud") else (F.lit(1) - label).cast(df.schema["is_fraud"].dataType)
        changes["is_fraud"] = F.when(flip, flipped).otherwise(label)
    return df.withColumns(changes)


def noise_low_diversity(df: DataFrame, qi: Sequence[str], sensitive: Sequence[str], l: int, epsilon: float,
                        seed: int | None = None, stage: str = "low_diversity") -> DataFrame:
    """Add Laplace(0, 1/epsilon) noise to each sensitive column in classes with fewer than ``l`` distinct values.

    Each sensitive column is judged on its own distinct count.  Rows of other
    classes and rows with a null QI are unchanged.  Non-numeric sensitive
    columns are rejected before any work.
    """
    bad = [c for c in sensitive if not _numeric(df, c)]
    if bad:
        raise TypeError(f"sensitive columns must be numeric: {bad}")
    seed = draws.fresh_seed() if seed is None else seed
    stats = df.where(has_class(qi)).groupBy(*qi).agg(
        *[(F.count_distinct(c) < l).alias(f"_low_{c}") for c in sensitive]
    )
    low = stats.where(" OR ".join(f"`_low_{c}`" for c in sensitive))
    joined = df.join(low, list(qi), "left")
    out = []
    for c in df.columns:
        if c in sensitive:
            base = F.col(c).cast("double")
            noisy = base + draws.laplace(1.0 / epsilon, seed, stage, c)
            out.append(F.when(F.coalesce(F.col(f"_low_{c}"), F.lit(False)), noisy).otherwise(base).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
