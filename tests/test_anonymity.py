"""k-anonymity, l-diversity and masking on the sample and on the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.operators import anonymity
from shopflow.plans import releases
from tests.samples import privacy_sample

QI = ["location", "payment_method"]


def ids(df):
    return sorted(r["transaction_id"] for r in df.collect())


def test_k_anonymity_on_sample(spark):
    df = privacy_sample(spark)
    assert ids(anonymity.k_anonymity_filter(df, 2, QI)) == [1, 2, 3, 4, 5]
    assert ids(anonymity.k_anonymity_filter(df, 3, QI)) == [1, 2, 3]
    assert ids(anonymity.k_anonymity_filter(df, 4, ["payment_method"])) == [1, 2, 3, 6]


def test_l_diversity_on_sample(spark):
    df = privacy_sample(spark)
    assert ids(anonymity.l_diversity_filter(df, 2, "amount", QI)) == [1, 2, 3]
    assert ids(anonymity.l_diversity_filter(df, 2, "is_fraud", QI)) == [1, 2, 3]


def test_null_quasi_identifiers_have_no_class(spark):
    # Made-up rows: a null location and a null payment method in an otherwise large class.
    extra = [(11, None, "paypal", 1011, 10.0, 0), (12, "Lisbon", None, 1012, 11.0, 1)]
    df = privacy_sample(spark, extra)
    assert 11 not in ids(anonymity.k_anonymity_filter(df, 1, QI))
    masked = {r["transaction_id"]: r for r in anonymity.mask_small_classes(df, QI, 100).collect()}
    assert masked[11]["location"] is None and masked[11]["payment_method"] == "paypal"
    assert masked[12]["location"] == "Lisbon"


def test_filters_are_idempotent_and_meet_thresholds(spark, medium_dir):
    records = jobs.table(spark, medium_dir, "privacy_records")
    once = anonymity.k_anonymity_filter(records, 10, QI)
    twice = anonymity.k_anonymity_filter(once, 10, QI)
    assert once.count() == twice.count()
    assert once.groupBy(*QI).count().agg(F.min("count")).first()[0] >= 10
    diverse = anonymity.l_diversity_filter(records, 2, "is_fraud", QI)
    assert diverse.groupBy(*QI).agg(F.count_distinct("is_fraud").alias("d")).agg(F.min("d")).first()[0] >= 2


def test_mask_small_classes_on_sample(spark):
    rows = {r["transaction_id"]: r for r in anonymity.mask_small_classes(privacy_sample(spark), QI, 2).collect()}
    assert (rows[6]["location"], rows[6]["payment_method"]) == ("Fa***", "pay***")
    assert (rows[7]["location"], rows[7]["payment_method"]) == ("Évo***", "cry***")
    assert rows[1]["location"] == "Lisbon"


def test_range_small_classes_on_sample(spark):
    out = anonymity.range_small_classes(privacy_sample(spark), ["customer_id"], 2)
    assert out.schema["customer_id"].dataType.typeName() == "string"
    assert sorted(r["customer_id"] for r in out.collect()) == sorted(["2204", "2204"] + [f"[{v}-{v}]" for v in (2101, 2102, 2103, 2305, 2306)])


def test_mask_uses_characters_not_bytes(spark):
    # Made-up rows with non-ASCII city names.
    extra = [(20, "Zürich", "paypal", 2000, 5.0, 0), (21, "東京都", "paypal", 2001, 6.0, 0)]
    out = {r["transaction_id"]: r["location"] for r in anonymity.mask_small_classes(privacy_sample(spark, extra), QI, 2).collect()}
    assert out[20] == "Zür***" and out[21] == "東京都***"


def test_generalize_identifiers_on_first_row(spark):
    row = anonymity.generalize_identifiers(privacy_sample(spark), QI + ["customer_id"]).where("transaction_id = 1").first()
    assert (row["location"], row["payment_method"], row["customer_id"]) == ("Region_Li", "Payment", "Group_21")


def test_mask_then_suppress_is_k_anonymous(spark, medium_dir):
    out = anonymity.mask_then_suppress(jobs.table(spark, medium_dir, "privacy_records"), QI, 10)
    assert out.groupBy(*QI).count().agg(F.min("count")).first()[0] >= 10


def test_policy_accepts_both_spellings():
    a = releases.PrivacyPolicy.from_mapping({
        "k_anonymity": {"k": 2, "quasi_identifiers": QI},
        "l_diversity": {"l": 2, "sensitive_attribute": "amount"},
        "differential_privacy": {"epsilon": 1.0, "numeric_columns": ["amount"]},
    })
    b = releases.PrivacyPolicy.from_mapping({
        "k-anonymity": {"k": 2, "quasi_identifiers": QI},
        "l-diversity": {"l": 2, "sensitive_attribute": "amount"},
        "differential_privacy": {"epsilon": 1.0, "numeric_columns": ["amount"]},
    })
    assert a == b


def test_stage_counts_never_increase(spark, medium_dir):
    rows = jobs.privacy_stage_counts(spark, medium_dir).orderBy("stage_order").collect()
    counts = [r["row_count"] for r in rows]
    assert [r["stage"] for r in rows] == ["input", "k_anonymity", "l_diversity", "released"]
    assert counts == sorted(counts, reverse=True) and all(r["column_count"] == 6 for r in rows)
