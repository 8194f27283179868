"""Distributions of the noise and randomized-response operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.operators import noise
from shopflow.plans import releases
from tests.conftest import data_root
from tests.samples import privacy_sample

SEED = 7


@pytest.fixture(scope="module")
def records(spark):
    return jobs.table(spark, str(data_root() / "sf0.1"), "privacy_records")


def replicate(df, times: int):
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(times))))


def noise_stats(df, column: str, original: str):
    d = F.col(column) - F.col(original)
    return df.agg(F.avg(d).alias("mean"), F.var_pop(d).alias("var"), F.count(d).alias("n")).first()


def test_laplace_fixed_mean_variance_and_independence(records):
    base = records.withColumn("a0", F.col("amount")).withColumn("f0", F.col("is_fraud").cast("double"))
    out = noise.laplace_fixed(base, ["amount", "is_fraud", "location"], 1.0, SEED)
    assert out.schema["is_fraud"].dataType.typeName() == "double"
    assert out.schema["location"].dataType.typeName() == "string"
    for col, orig in [("amount", "a0"), ("is_fraud", "f0")]:
        s = noise_stats(out, col, orig)
        assert abs(s["mean"]) < 0.05 and abs(s["var"] - 2.0) < 0.15, s
    corr = out.agg(F.corr(F.col("amount") - F.col("a0"), F.col("is_fraud") - F.col("f0"))).first()[0]
    assert abs(corr) < 0.02


def test_laplace_fixed_rejects_absent_column(records):
    with pytest.raises(ValueError):
        noise.laplace_fixed(records, ["discount"], 1.0, SEED)


def test_nulls_stay_null(spark):
    # Made-up row with a null amount.
    df = privacy_sample(spark, [(99, "Oslo", "paypal", 1099, None, None)])
    out = noise.laplace_fixed(df, ["amount", "is_fraud"], 1.0, SEED).where("transaction_id = 99").first()
    assert out["amount"] is None and out["is_fraud"] is None


def test_laplace_rounded_rounds_and_skips_text(records):
    base = records.withColumn("a0", F.col("amount"))
    out = noise.laplace_rounded(base, ["amount", "location", "discount"], 1.0, SEED)
    assert out.where(F.round("amount", 2) != F.col("amount")).count() == 0
    s = noise_stats(out, "amount", "a0")
    assert abs(s["mean"]) < 0.05 and abs(s["var"] - 2.0) < 0.15


def test_range_scaled_noise_on_sample_uses_its_range(spark):
    sample = privacy_sample(spark)
    big = replicate(sample, 3000).withColumn("a0", F.col("amount"))
    out = noise.laplace_range_scaled(big, ["amount", "discount"], 1.0, SEED)
    b = 90.0 - 10.0
    s = noise_stats(out, "amount", "a0")
    assert abs(s["var"] / (2 * b * b) - 1) < 0.06


def test_range_scaled_constant_column_unchanged(spark):
    df = privacy_sample(spark).withColumn("flat", F.lit(5.0))
    out = noise.laplace_range_scaled(df, ["flat"], 1.0, SEED)
    assert {r["flat"] for r in out.collect()} == {5.0}


def test_release_range_scale_comes_from_surviving_rows(spark):
    sample = privacy_sample(spark)
    big = replicate(sample, 5000)
    policy = releases.PrivacyPolicy(k=2, quasi_identifiers=("location", "payment_method"), l=2,
                                    sensitive_attribute="amount", epsilon=1.0, numeric_columns=("amount",))
    kept = releases.suppress(big, policy)
    assert kept.select("transaction_id").distinct().count() == 3
    out = releases.release_suppress_range(big.withColumn("a0", F.col("amount")), policy, SEED)
    b = 40.0 - 10.0
    s = noise_stats(out, "amount", "a0")
    assert s["n"] == 15000 and abs(s["var"] / (2 * b * b) - 1) < 0.07


def test_perturb_flips_one_tenth(records):
    base = records.withColumn("f0", F.col("is_fraud")).withColumn("a0", F.col("amount"))
    out = noise.perturb_sensitive(base, ["amount", "is_fraud"], 1.0, SEED)
    assert out.schema["is_fraud"].dataType == records.schema["is_fraud"].dataType
    share = out.where("is_fraud IS NOT NULL").agg(F.avg((F.col("is_fraud") != F.col("f0")).cast("double"))).first()[0]
    assert abs(share - 0.1) < 0.01
    s = noise_stats(out, "amount", "a0")
    assert abs(s["mean"]) < 0.05 and abs(s["var"] - 2.0) < 0.15


def test_randomized_response_bool_rate_and_independence(records):
    base = records.withColumn("is_fraud", F.col("is_fraud") == 1).withColumn("f0", F.col("is_fraud"))
    out = noise.randomized_response_bool(base, "is_fraud", 1.0, SEED).where("f0 IS NOT NULL")
    p = 1 / (1 + math.e)
    changed = (F.col("is_fraud") != F.col("f0")).cast("double")
    assert abs(out.agg(F.avg(changed)).first()[0] - p) < 0.01
    by_label = {r["f0"]: r["rate"] for r in out.groupBy("f0").agg(F.avg(changed).alias("rate")).collect()}
    assert abs(by_label[False] - p) < 0.02 and abs(by_label[True] - p) < 0.06


def test_randomized_response_category_uses_one_shared_value(records):
    base = records.withColumn("m0", F.col("payment_method"))
    out = noise.randomized_response_category(base, "payment_method", 1.0, SEED)
    changed = out.where(~F.col("payment_method").eqNullSafe(F.col("m0")))
    values = [r[0] for r in changed.select("payment_method").distinct().collect()]
    assert len(values) == 1
    assert records.where(F.col("payment_method").eqNullSafe(F.lit(values[0]))).count() > 0
    p = 1 / (1 + math.e)
    share_v = records.where(F.col("payment_method").eqNullSafe(F.lit(values[0]))).count() / records.count()
    assert abs(changed.count() / records.count() - p * (1 - share_v)) < 0.01


def test_noise_low_diversity_touches_only_low_classes(spark):
    sample = privacy_sample(spark).withColumn("a0", F.col("amount"))
    out = noise.noise_low_diversity(sample, ["location", "payment_method"], ["amount"], 2, 1.0, SEED)
    changed = sorted(r["transaction_id"] for r in out.where(F.col("amount") != F.col("a0")).collect())
    assert changed == [4, 5, 6, 7]
    with pytest.raises(TypeError):
        noise.noise_low_diversity(sample, ["location"], ["payment_method"], 2, 1.0, SEED)


def test_release_generalize_keeps_rows_and_ids(records):
    out = releases.release_generalize(records, ["location", "payment_method"], ["amount", "is_fraud"], 10, 2, 1.0, SEED)
    assert out.count() == records.count()
    assert out.schema["is_fraud"].dataType.typeName() == "double"
    same = out.select("transaction_id", "customer_id").exceptAll(records.select("transaction_id", "customer_id"))
    assert same.count() == 0


def test_release_generalize_noises_each_column_of_low_diversity_classes_twice(spark):
    # Made-up records: one class with a single label and many amounts, and one without identifiers.
    rows = spark.range(20_000).select(F.col("id").alias("transaction_id"), F.when(F.col("id") % 2 == 0, "Northhaven").alias("location"), F.lit("paypal").alias("payment_method"),
                                      F.lit(1).alias("customer_id"), F.col("id").cast("double").alias("amount"), F.lit(0).cast("long").alias("is_fraud"))
    out = releases.release_generalize(rows, ["location", "payment_method"], ["amount", "is_fraud"], 10, 2, 1.0, SEED)
    spread = out.groupBy(F.col("location").isNull().alias("no_class")).agg(F.variance("is_fraud").alias("label"), F.variance(F.col("amount") - F.col("transaction_id")).alias("amount"))
    found = {r.no_class: (r.label, r.amount) for r in spread.collect()}
    assert found[False] == (pytest.approx(4, rel=0.15), pytest.approx(2, rel=0.15)) and found[True] == (pytest.approx(2, rel=0.15), pytest.approx(2, rel=0.15))


def test_release_rowwise_fixed_columns_do_not_depend_on_partitioning(records):
    qi = ("location", "payment_method", "customer_id")
    a = releases.release_rowwise(records, qi, ["amount", "is_fraud"], 1.0, SEED)
    b = releases.release_rowwise(records.repartition(7), qi, ["amount", "is_fraud"], 1.0, SEED + 1)
    cols = ["transaction_id", "location", "payment_method", "customer_id"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert a.where(F.round("amount", 2) != F.col("amount")).count() == 0


def test_privatize_columns_chooses_by_type(records):
    base = records.withColumn("a0", F.col("amount")).withColumn("m0", F.col("payment_method"))
    out = noise.privatize_columns(base, ["amount", "is_fraud", "payment_method"], 1.0, SEED)
    assert out.schema["is_fraud"].dataType.typeName() == "double"
    s = noise_stats(out, "amount", "a0")
    assert abs(s["mean"]) < 0.05 and abs(s["var"] - 2.0) < 0.15
    changed = out.where(~F.col("payment_method").eqNullSafe(F.col("m0")))
    assert changed.select("payment_method").distinct().count() == 1
    assert out.select("transaction_id", "customer_id", "location").exceptAll(
        records.select("transaction_id", "customer_id", "location")).count() == 0


def test_release_suppress_fixed_keeps_rows_and_adds_unit_noise(spark, medium_dir):
    records = jobs.table(spark, medium_dir, "privacy_records")
    out = jobs.release_suppress_fixed(spark, medium_dir)
    kept = releases.suppress(records, jobs.POLICY)
    assert out.drop("amount").exceptAll(kept.drop("amount")).count() == 0 and out.count() == kept.count()
    added = releases.release_suppress_fixed(records.withColumn("a0", F.col("amount")), jobs.POLICY, SEED)
    s = noise_stats(added, "amount", "a0")
    assert abs(s["mean"]) < 0.15 and abs(s["var"] - 2.0) < 0.5
