"""Privacy releases: stage order matters, so each release is its own chain.

Settings come as a mapping in the shape of a privacy policy file::

    {"k_anonymity": {"k": 10, "quasi_identifiers": ["location", "payment_method"]},
     "l_diversity": {"l": 2, "sensitive_attribute": "is_fraud"},
     "differential_privacy": {"epsilon": 1.0, "numeric_columns": ["amount"]}}

Section names may also be spelled with hyphens (``k-anonymity``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import draws
from shopflow.operators import anonymity, noise


@dataclass(frozen=True)
class PrivacyPolicy:
    """The settings of a suppress-then-noise release."""

    k: int
    quasi_identifiers: tuple[str, ...]
    l: int
    sensitive_attribute: str
    epsilon: float
    numeric_columns: tuple[str, ...]

    @classmethod
    def from_mapping(cls, config: Mapping) -> PrivacyPolicy:
        def section(name: str) -> Mapping:
            for key in (name, name.replace("_", "-")):
                if key in config:
                    return config[key]
            raise KeyError(f"missing section {name!r}")

        k_sec, l_sec, dp = section("k_anonymity"), section("l_diversity"), section("differential_privacy")
        return cls(
            k=int(k_sec["k"]),
            quasi_identifiers=tuple(k_sec["quasi_identifiers"]),
            l=int(l_sec["l"]),
            sensitive_attribute=str(l_sec["sensitive_attribute"]),
            epsilon=float(dp["epsilon"]),
            numeric_columns=tuple(dp["numeric_columns"]),
        )


def suppress(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Drop rows of classes smaller than k or with fewer than l distinct sensitive values.

    Both filters run on one class aggregate; this equals applying them in
    turn because the k filter drops whole classes.
    """
    return anonymity.suppress_classes(df, policy.quasi_identifiers, k=policy.k, l=policy.l,
                                      sensitive=policy.sensitive_attribute)


def release_suppress_range(df: DataFrame, policy: PrivacyPolicy, seed: int | None = None) -> DataFrame:
    """Suppress, then add Laplace noise scaled by each column's range over the surviving rows.

    The class aggregate that decides which classes survive also records each
    class's minimum and maximum, so the surviving range comes from the small
    class table instead of a second pass over the rows.  Absent columns are
    skipped, and a column constant over the surviving rows gets no noise.
    """
    qi, sensitive = list(policy.quasi_identifiers), policy.sensitive_attribute
    columns = [c for c in policy.numeric_columns if c in df.columns]
    base = df.where(anonymity.has_class(qi))
    extremes = []
    for c in columns:
        extremes += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    stats = base.groupBy(*qi).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(sensitive).alias("_distinct"), *extremes
    )
    survivors = stats.where((F.col("_rows") >= policy.k) & (F.col("_distinct") >= policy.l))
    spreads = survivors.agg(
        *[(F.max(f"_hi_{c}") - F.min(f"_lo_{c}")).cast("double").alias(c) for c in columns]
    ) if columns else None
    kept = base.join(survivors.select(*qi), qi, "left_semi").select(*df.columns)
    ranges = {c: spreads.select(c).scalar() for c in columns}
    return noise.add_scaled_laplace(kept, ranges, policy.epsilon, seed, "release_range")


def release_suppress_fixed(df: DataFrame, policy: PrivacyPolicy, seed: int | None = None) -> DataFrame:
    """Suppress, then add fixed-scale Laplace(0, 1/epsilon) noise to the numeric columns."""
    kept = suppress(df, policy)
    return noise.laplace_fixed(kept, policy.numeric_columns, policy.epsilon, seed, "release_fixed")


def stage_counts(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Row and column counts of the input and after each stage of the suppress-then-noise release.

    One aggregate over all rows yields all four counts: rows are grouped by
    their QIs (rows with a null QI form groups that count only towards the
    input), and the noise stage keeps every row, so its count equals the
    l-diversity stage.
    """
    qi, sensitive = list(policy.quasi_identifiers), policy.sensitive_attribute
    groups = df.groupBy(*qi).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(sensitive).alias("distinct"),
        F.min(anonymity.has_class(qi).cast("int")).alias("valid"),
    )
    meets_k = (F.col("valid") == 1) & (F.col("row_count") >= policy.k)
    meets_l = F.col("distinct") >= policy.l
    counts = groups.agg(
        F.sum("row_count").alias("input"),
        F.sum(F.when(meets_k, F.col("row_count")).otherwise(0)).alias("k_anonymity"),
        F.sum(F.when(meets_k & meets_l, F.col("row_count")).otherwise(0)).alias("l_diversity"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("input", "k_anonymity", "l_diversity")],
        F.coalesce(F.col("l_diversity"), F.lit(0)).cast("long").alias("released"),
    )
    stages = ["input", "k_anonymity", "l_diversity", "released"]
    long = counts.unpivot([], stages, "stage", "row_count")
    order = F.create_map(*[x for i, name in enumerate(stages, 1) for x in (F.lit(name), F.lit(i))])
    return long.select(
        "stage",
        order[F.col("stage")].cast("int").alias("stage_order"),
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def release_generalize(df: DataFrame, qi: Sequence[str], sensitive: Sequence[str], k: int, l: int,
                       epsilon: float, seed: int | None = None,
                       diversity_columns: Sequence[str] | None = None) -> DataFrame:
    """Mask small classes, noise low-diversity classes on the masked QIs, then noise every sensitive column.

    Stage 1 masks the QIs of classes of fewer than k rows.  Stage 2 forms
    classes again on the masked QIs and adds Laplace noise to each column of
    ``diversity_columns`` (by default every numeric sensitive one) in classes
    with fewer than l distinct values of that column.
    Stage 3 privatizes every sensitive column by type.  All rows are kept;
    rows with a null QI skip stages 1 and 2.  Each stage draws with its own
    salt, so rows noised in stage 2 carry two independent draws.
    """
    seed = draws.fresh_seed() if seed is None else seed
    masked = anonymity.mask_small_classes(df, qi, k)
    if diversity_columns is None:
        diversity_columns = [c for c in sensitive if isinstance(df.schema[c].dataType, T.NumericType)]
    diverse = noise.noise_low_diversity(masked, qi, list(diversity_columns), l, epsilon, seed, "generalize_stage2")
    return noise.privatize_columns(diverse, list(sensitive), epsilon, seed, "generalize_stage3")


def release_rowwise(df: DataFrame, qi: Sequence[str], sensitive: Sequence[str], epsilon: float,
                    seed: int | None = None) -> DataFrame:
    """Release each record alone: generalise identifiers, perturb, then add rounded Laplace noise.

    Projections only, so it runs on tables and streams alike and gives the
    same non-noised columns whatever the partitioning or micro-batches.
    """
    seed = draws.fresh_seed() if seed is None else seed
    general = anonymity.generalize_identifiers(df, qi)
    perturbed = noise.perturb_sensitive(general, sensitive, epsilon, seed, "rowwise_perturb")
    private = noise.laplace_rounded(perturbed, sensitive, epsilon, seed, "rowwise_private")
    booleans = [c for c in sensitive if c in df.columns and df.schema[c].dataType.typeName() == "boolean"]
    for c in booleans:
        private = noise.randomized_response_bool(private, c, epsilon, seed, "rowwise_private")
    return private
