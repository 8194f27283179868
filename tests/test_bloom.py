"""Bloom filters: sizing, no false negatives, error rate, and the sequential duplicate walk."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.operators import bloom
from shopflow.sources.jsonl import parse_payment_lines


def test_default_geometry():
    spec = bloom.BloomSpec.for_capacity(1000, 0.01)
    assert (spec.slices, spec.slice_bits) == (7, 1370)


def sequential_flags(keyed, key, order, spec):
    """The check-then-add loop over the same bits, one key at a time."""
    k = F.col(key)
    rows = keyed.select(order, bloom.block_of(spec, k).alias("block"), F.array(*bloom.bits_of(k)).alias("bits")).orderBy(order).collect()
    seen = set()
    flagged = []
    for row in rows:
        bits = {(row["block"], word, bit) for word, bit in enumerate(row["bits"])}
        if bits <= seen:
            flagged.append(row[order])
        else:
            seen |= bits
    return flagged


def test_duplicate_flags_on_four_keys(spark):
    keyed = spark.createDataFrame([(1, "tx001"), (2, "tx002"), (3, "tx003"), (4, "tx001")], "seq long, transaction_id string")
    out = bloom.duplicate_flags(keyed, "transaction_id", "seq", bloom.BlockSpec.for_capacity(1000))
    assert [r["seq"] for r in out.collect()] == [4]


def test_duplicate_flags_equal_sequential_walk(spark, medium_dir):
    rows, _ = parse_payment_lines(jobs.table(spark, medium_dir, "payment_lines"))
    keyed = rows.select("line_no", "transaction_id").where("transaction_id IS NOT NULL")
    # A deliberately small filter, so that false positives occur and are checked too.
    spec = bloom.BlockSpec.for_capacity(300, 0.05)
    expected = sequential_flags(keyed, "transaction_id", "line_no", spec)
    got = sorted(r["line_no"] for r in bloom.duplicate_flags(keyed, "transaction_id", "line_no", spec).collect())
    assert got == sorted(expected)
    assert len(got) > keyed.count() - keyed.select("transaction_id").distinct().count()
    repartitioned = bloom.duplicate_flags(keyed.repartition(5), "transaction_id", "line_no", spec)
    assert sorted(r["line_no"] for r in repartitioned.collect()) == got


def test_duplicate_flags_job_has_no_false_negatives(spark, medium_dir):
    flagged = jobs.bloom_duplicate_flags(spark, medium_dir)
    rows, _ = parse_payment_lines(jobs.table(spark, medium_dir, "payment_lines"))
    keyed = rows.where("transaction_id IS NOT NULL")
    firsts = keyed.groupBy("transaction_id").agg(F.min("line_no").alias("first"))
    repeats = keyed.join(firsts, "transaction_id").where(F.col("line_no") > F.col("first")).select("line_no")
    assert repeats.exceptAll(flagged.select("line_no")).count() == 0
    false_flags = flagged.join(firsts, "transaction_id").where(F.col("line_no") == F.col("first")).count()
    assert false_flags <= 0.02 * firsts.count()


def test_probe_and_error_rate(spark, medium_dir):
    probed = jobs.bloom_probe(spark, medium_dir)
    audit = jobs.bloom_error_audit(spark, medium_dir).first()
    assert audit["probed"] == probed.count()
    assert audit["flagged"] >= audit["truly_present"]
    assert audit["false_positive_rate"] is None or audit["false_positive_rate"] <= 0.02
    purchases = jobs.table(spark, medium_dir, "purchases").select("transaction_id").distinct()
    present = probed.join(purchases, "transaction_id", "left_semi")
    assert present.where(~F.col("possibly_present")).count() == 0


def test_error_rate_at_capacity(spark):
    spec = bloom.BlockSpec.for_capacity(20000, 0.01)
    members = spark.range(20000).select(F.concat(F.lit("in"), F.col("id").cast("string")).alias("k"))
    others = spark.range(50000).select(F.concat(F.lit("out"), F.col("id").cast("string")).alias("k"), F.col("id"))
    blocks = bloom.bloom_build(members, "k", spec)
    answers = bloom.bloom_probe(others, "k", blocks, spec, ["id"])
    rate = answers.agg(F.avg(F.col("possibly_present").cast("double"))).first()[0]
    assert rate <= 0.015
    assert 9 < spec.blocks * 512 / 20000 < 12
