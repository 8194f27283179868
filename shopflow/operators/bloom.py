"""Bloom filters as DataFrames.

A filter is a table ``(block BIGINT, bits ARRAY<BIGINT>)`` of 512-bit blocks
(Putze, Sanders and Singler, 2007).  One hash of a key names its block, another
one bit in each of the block's eight words, so building shuffles one row per
key at most and a probe is one equi-join on the block.  Absent blocks are all
zero.  The filter grows with the key count, so it is never broadcast
unconditionally: adaptive execution broadcasts it only when it measures small.

Filters kept in stream state are plain bit arrays, described by ``BloomSpec``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ERROR_RATE = 0.01
# 64-bit words in a block; a key sets one bit in each.
WORDS = 8


@dataclass(frozen=True)
class BloomSpec:
    """Geometry of a partitioned Bloom filter."""

    slices: int
    slice_bits: int

    @property
    def bits(self) -> int:
        return self.slices * self.slice_bits

    @classmethod
    def for_capacity(cls, capacity: int, error_rate: float = DEFAULT_ERROR_RATE) -> BloomSpec:
        if not 0 < error_rate < 1:
            raise ValueError("error_rate must lie between 0 and 1")
        capacity = max(int(capacity), 1)
        slices = math.ceil(math.log2(1.0 / error_rate))
        slice_bits = math.ceil(capacity * abs(math.log(error_rate)) / (slices * math.log(2) ** 2))
        return cls(slices=slices, slice_bits=max(slice_bits, 1))


def bit_positions(spec: BloomSpec, key: Column) -> Column:
    """The key's ``slices`` bit positions in the whole array, one per slice."""
    m = F.lit(spec.slice_bits).cast("long")
    h1 = F.pmod(F.xxhash64(key), m)
    h2 = F.pmod(F.xxhash64(F.lit("second"), key), F.greatest(m - 1, F.lit(1))) + 1
    return F.transform(
        F.sequence(F.lit(0), F.lit(spec.slices - 1)),
        lambda i: i.cast("long") * m + F.pmod(h1 + i.cast("long") * h2, m),
    )


@dataclass(frozen=True)
class BlockSpec:
    """Geometry of a blocked Bloom filter."""

    blocks: int

    @classmethod
    def for_capacity(cls, capacity: int, error_rate: float = DEFAULT_ERROR_RATE) -> BlockSpec:
        """The fewest blocks that keep to ``error_rate``, though hashes fill blocks unevenly."""
        if not 0 < error_rate < 1:
            raise ValueError("error_rate must lie between 0 and 1")
        low, high = 0.0, float(WORDS * 64)
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if expected_error(middle) <= error_rate else (low, middle)
        return cls(blocks=max(1, math.ceil(capacity / low)))


def expected_error(load: float) -> float:
    """False-positive rate of blocks that hold ``load`` keys on average, their numbers following Poisson's law."""
    return sum(
        (-1) ** j * math.comb(WORDS, j) * math.exp(-load * (1 - (63 / 64) ** j)) for j in range(WORDS + 1)
    )


def block_of(spec: BlockSpec, key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(spec.blocks).cast("long"))


def bits_of(key: Column) -> list[Column]:
    """The key's bit (0 to 63) in each word of its block."""
    h = F.xxhash64(F.lit("bits"), key)
    return [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]


def _masks(key: Column) -> list[Column]:
    return [F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits_of(key)]


def bloom_build(keys: DataFrame, key: str, spec: BlockSpec) -> DataFrame:
    """A filter ``(block, bits)`` holding every non-null ``key``."""
    held = keys.where(F.col(key).isNotNull()).groupBy(block_of(spec, F.col(key)).alias("block"))
    return held.agg(F.array(*[F.bit_or(mask) for mask in _masks(F.col(key))]).alias("bits"))


def bloom_probe(probes: DataFrame, key: str, bloom: DataFrame, spec: BlockSpec, ids: list[str],
                out: str = "possibly_present") -> DataFrame:
    """``ids, key, out`` per probe row: true when the filter possibly holds ``key``, never false for a held key.

    Every row meets one block.  A key repeated on many rows makes a large
    partition on the probing side only, which adaptive execution splits.
    Rows with a null key are dropped.
    """
    rows = probes.where(F.col(key).isNotNull()).select(*ids, key, block_of(spec, F.col(key)).alias("_block"))
    found = rows.join(bloom.select(F.col("block").alias("_block"), F.col("bits").alias("_bits")), "_block", "left")
    held = [F.col("_bits")[i].bitwiseAND(mask) != 0 for i, mask in enumerate(_masks(F.col(key)))]
    return found.select(*ids, key, F.coalesce(reduce(Column.__and__, held), F.lit(False)).alias(out))


def duplicate_flags(keyed: DataFrame, key: str, order: str, spec: BlockSpec | None = None,
                    error_rate: float = DEFAULT_ERROR_RATE) -> DataFrame:
    """Rows whose key a sequential Bloom filter would report as possibly seen before.

    Walking rows by ``order`` (which must be unique), a key the filter
    possibly holds is flagged and not added; any other key is added.  A
    flagged key adds no new bit, so each bit is first set by the earliest row
    holding it, and a row is flagged exactly when every one of its bits was
    first set by an earlier row.  That gives the sequential answer whatever
    the partitioning:

    * every later occurrence of a key is flagged (its first occurrence set all its bits);
    * a first occurrence is flagged falsely when other keys set all its bits earlier.

    Distinct keys meet in their blocks, which hold about fifty each at an error
    rate of 1%.  Without ``spec`` the filter is sized for the number of keyed
    rows at ``error_rate``.
    """
    present = keyed.where(F.col(key).isNotNull())
    if spec is None:
        spec = BlockSpec.for_capacity(present.count(), error_rate)
    firsts = present.groupBy(key).agg(F.min(order).alias("_first"))
    entry = F.struct(F.col("_first").alias("first"), F.array(*bits_of(F.col(key))).alias("bits"), F.col(key).alias("key"))
    blocks = firsts.groupBy(block_of(spec, F.col(key))).agg(F.collect_list(entry).alias("_held"))

    def hit(me: Column) -> Column:
        earlier = F.filter("_held", lambda other: other["first"] < me["first"])

        def is_set(word: int) -> Column:
            return F.exists(earlier, lambda other: other["bits"][word] == me["bits"][word])

        return reduce(Column.__and__, [is_set(word) for word in range(WORDS)])

    false_hits = blocks.select(F.explode(F.filter("_held", hit)).alias("_hit")).select(F.col("_hit.first").alias(order))
    repeats = present.join(firsts, key).where(F.col(order) > F.col("_first")).select(*keyed.columns)
    return repeats.unionByName(present.join(false_hits, order, "left_semi").select(*keyed.columns))


def error_audit(probed: DataFrame, truth: DataFrame, key: str, out: str = "possibly_present") -> DataFrame:
    """False-positive rate of probe answers against exact membership in ``truth``.

    ``probed`` holds the probe answers; ``truth`` the exact key set.  The
    exact membership is a semi-join on the distinct truth keys.
    """
    exact = truth.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_true", F.lit(True))
    marked = probed.join(exact, key, "left")
    truly = F.coalesce(F.col("_true"), F.lit(False))
    counts = marked.agg(
        F.count(F.lit(1)).alias("probed"),
        F.count_if(truly).alias("truly_present"),
        F.count_if(F.col(out)).alias("flagged"),
    )
    denominator = F.col("probed") - F.col("truly_present")
    return counts.select(
        "probed", "truly_present", "flagged",
        F.when(denominator > 0, (F.col("flagged") - F.col("truly_present")) / denominator).alias("false_positive_rate"),
    )
