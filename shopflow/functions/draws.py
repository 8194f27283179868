"""Random draws as Column expressions.

Each draw is a ``rand`` stream whose seed is derived from a base seed and a
salt naming the stage and column, so columns and stages draw independently
and a retried task redraws only its own rows.  Nothing leaves the JVM.

These transforms add noise; they give no formal differential-privacy
guarantee.  Anyone who knows the seed can recompute the draws, so the default
seed is a fresh secret one per call.
"""

from __future__ import annotations

import hashlib
import math
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_ULP = 2.0**-53


def fresh_seed() -> int:
    """A new secret seed."""
    return secrets.randbits(62)


def derive_seed(seed: int, *salt: str) -> int:
    """A 62-bit seed for one stage and column, derived from ``seed`` and ``salt``."""
    digest = hashlib.sha256("|".join([str(seed), *salt]).encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 2


def uniform(seed: int, *salt: str) -> Column:
    """A uniform draw strictly between 0 and 1, one per row."""
    return F.rand(derive_seed(seed, *salt)) * (1.0 - 2 * _HALF_ULP) + _HALF_ULP


def laplace(scale: Column | float, seed: int, *salt: str) -> Column:
    """A Laplace(0, scale) draw per row, by inverting the distribution function."""
    centred = uniform(seed, *salt) - F.lit(0.5)
    scale_col = scale if isinstance(scale, Column) else F.lit(float(scale))
    return -scale_col * F.signum(centred) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(centred))


def chance(probability: float, seed: int, *salt: str) -> Column:
    """True with the given probability, independently per row."""
    return uniform(seed, *salt) < F.lit(float(probability))


def flip_probability(epsilon: float) -> float:
    """Randomized-response probability 1 / (1 + e^epsilon)."""
    return 1.0 / (1.0 + math.exp(epsilon))
