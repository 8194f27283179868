"""Purchase history, refunds, alerts, fraud scores and release attacks against plain Python, on rows made up here."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shopflow import jobs, schemas
from shopflow.operators import fraud, history, linkage, refunds, similarity
from shopflow.session import work_path
from shopflow.streaming import velocity

START = datetime(2025, 12, 30, 22, 0)


def made_up_purchases(n: int) -> list[tuple]:
    """Purchases of which one user makes a third, some at the same instant, a day apart, repeated, or without amount."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        user = rng.choice(["USER1", "USER1", None, " user2", *[f"USER{k}" for k in range(2, 6)]])
        at = START + timedelta(seconds=rng.choice([0, 86_400, rng.randrange(400_000), rng.randrange(40) * 10_800]), microseconds=rng.choice([0, 1]))
        rows.append((f"TX{i}", user, rng.choice([None, at, at, at]), rng.choice([None, 0.0, -5.25, round(rng.uniform(1, 900), 2)])))
    return rows + rows[:20]


def test_history_equals_brute_force(spark):
    rows = made_up_purchases(400)
    found = history.purchase_history(spark.createDataFrame(rows, "transaction_id string, user_id string, event_time timestamp_ntz, amount double").repartition(5))
    expected = {}
    for key in {row for row in rows if row[1] is not None and row[2] is not None}:
        earlier = [row for row in set(rows) if row[1] == key[1] and row[2] is not None and row[2] < key[2]]
        day = [row for row in earlier if row[2] >= key[2] - timedelta(hours=24)]
        amounts = [row[3] for row in earlier if row[3] is not None]
        last = max((row[2] for row in earlier), default=None)
        expected[key] = (
            len(day),
            pytest.approx(sum(row[3] for row in day if row[3] is not None), abs=1e-6),
            len(earlier),
            pytest.approx(sum(amounts) / len(amounts)) if amounts else None,
            (key[2] - last).total_seconds() if last else None,
        )
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()} == expected and found.count() == len(expected)


def test_history_shuffles_purchases_twice_at_most(spark):
    rows = spark.createDataFrame(made_up_purchases(50), "transaction_id string, user_id string, event_time timestamp_ntz, amount double")
    plan = history.purchase_history(rows)._jdf.queryExecution().executedPlan().toString()
    # One for the purchases (used twice), one for each user's hours, and two for the join of both.
    assert 0 < plan.count("Exchange hashpartitioning") <= 5


def test_history_does_not_change_with_later_purchases(spark):
    rows = sorted((row for row in made_up_purchases(150) if row[2]), key=lambda row: row[2])
    schema = "transaction_id string, user_id string, event_time timestamp_ntz, amount double"
    cut = [row for row in rows if row[2] <= rows[len(rows) // 2][2]]
    before, after = (Counter(map(tuple, history.purchase_history(spark.createDataFrame(part, schema)).collect())) for part in (cut, rows))
    assert before and {key[:3] + key[4:5] + key[6:7] for key in before} <= {key[:3] + key[4:5] + key[6:7] for key in after}


def test_refunds_count_once_and_never_multiply_purchases(spark):
    values = [
        {"refund_id": "R1", "transaction_id": "A", "amount": 10.0},
        {"refund_id": "R1", "transaction_id": "A", "amount": 10.0, "reason": "delivered twice"},
        {"refund_id": "R2", "transaction_id": "A", "amount": 5.5},
        {"refund_id": 7, "transaction_id": "B", "amount": "3"},
        {"refund_id": "R3", "transaction_id": "C", "amount": 1},
        {"refund_id": "R4", "transaction_id": None, "amount": 1},
    ]
    texts = [json.dumps(value) for value in values] + ["", None, '{"transaction_id": "A"', '{"transaction_id": "A"}]', "[1]"]
    messages = spark.createDataFrame([(None if text is None else text.encode(),) for text in texts], "value binary")
    purchases = spark.createDataFrame([("A", "u", 7.75), ("A", "u", 7.75), ("A", "v", 7.75), ("B", "u", None), ("D", "u", 1.0)], "transaction_id string, user_id string, amount double")
    found = {tuple(r) for r in refunds.audit_refunds(refunds.decode_refunds(messages), purchases).collect()}
    assert found == {("A", 2, 15.5, 2, 15.5, False), ("B", 1, 0.0, 1, 0.0, False), ("C", 1, 1.0, 0, 0.0, True)}


def _messages(rows: list[tuple]) -> list[tuple]:
    named = ["transaction_id", "user_id", "product_id", "category", "amount", "timestamp"]
    return [(None, json.dumps(dict(zip(named, row, strict=True))).encode(), "transactions", 0, at, START, 0) for at, row in enumerate(rows)]


def test_alerts_do_not_depend_on_batches_and_restarts(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        at = START + timedelta(seconds=rng.choice([0, 3600, rng.randrange(20_000)]))
        rows.append((f"TX{i}", rng.choice(["USER1", "USER1", "USER2", "USER3", None]), "P", "Books", rng.choice([None, 2.5, 4.0]), rng.choice([at.isoformat(), at.isoformat(" "), at.isoformat() + "+00:00", "n/a"])))
    rows += rows[:60]
    rng.shuffle(rows)
    archive, path, checkpoint = str(tmp_path / "archive"), str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    # Three runs over the same checkpoint, each with new files, of which many are late.
    for part in range(3):
        spark.createDataFrame(_messages(rows[part * 100 : part * 100 + 100]), schemas.MESSAGE).repartition(3).write.mode("append").parquet(archive)
        stream = spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", "2").parquet(archive)
        velocity.start_velocity_alerts(stream, path, checkpoint, trigger_once=True).awaitTermination()
    windows = defaultdict(list)
    for row in set(rows):
        if row[1] is None or row[5] == "n/a":
            continue
        at = datetime.fromisoformat(row[5]).replace(tzinfo=UTC)
        first = at.replace(minute=at.minute // 10 * 10, second=0)
        for back in range(6):
            windows[row[1], first - timedelta(minutes=10 * back)].append(row[4])
    expected = {(user, start.timestamp()): (len(amounts), pytest.approx(sum(a for a in amounts if a)) if any(amounts) else None) for (user, start), amounts in windows.items() if len(amounts) >= 3}
    found = velocity.read_velocity_alerts(spark, path).withColumn("window_start", F.unix_micros("window_start") / 1e6)
    assert {(r.user_id, r.window_start): (r.purchases, r.total_amount) for r in found.collect()} == expected and len(expected) > 20


def test_clusters_equal_union_find(spark, small_dir):
    features = similarity.feature_vector(jobs.jsonl_scan(spark, small_dir)).cache()
    parent = {r.line_no: r.line_no for r in features.collect()}

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    linked = set()
    for r in similarity.knn_self_join(features).where("distance < 1.0 AND line_no <> neighbor_line_no").collect():
        low, high = sorted((root(r.line_no), root(r.neighbor_line_no)))
        parent[high] = low
        linked |= {r.line_no, r.neighbor_line_no}
    sizes = Counter(root(node) for node in linked)
    found = {r.line_no: (r.cluster_id, r.cluster_size) for r in similarity.similar_clusters(features).collect()}
    assert found == {node: (root(node), sizes[root(node)]) for node in linked} and len(sizes) > 1


@pytest.mark.parametrize("step", [1.0, 50.0])
def test_guesses_equal_brute_force(spark, step):
    rng = random.Random(9)
    schema = "id long, place string, method string, amount double"
    source = [(i, rng.choice(["A", "A", "B", None]), rng.choice(["x", "y"]), rng.choice([None, 10.0, 20.0, -3.5, round(rng.uniform(-50, 400), 1)])) for i in range(300)]
    released = [(i, place, method, None if amount is None else rng.choice([amount, amount + rng.uniform(-30, 30), 15.0])) for i, place, method, amount in source[:150]]
    released += [*released[:5], (900, "C", "x", 1.0)]
    found = linkage.link_by_amount(spark.createDataFrame(released, schema).repartition(3), spark.createDataFrame(source, schema), ["place", "method"], "amount", "id", step)

    def guess(place, method, amount):
        near = [(abs(a - amount), i) for i, p, m, a in source if a is not None and p is not None and (p, m) == (place, method)]
        return min(near)[1] if near else None

    assert Counter(map(tuple, found.collect())) == Counter((*row, guess(*row[1:])) for row in released if row[3] is not None)


def test_fraud_scores_on_unseen_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        bad = rng.random() < 0.1
        amount = None if rng.random() < 0.02 else round(rng.lognormvariate(6 if bad else 4, 0.7), 2)
        rows.append((f"tx{i}", amount, rng.choice([None, "Fraudulent" if bad else "NORMAL", "fraudulent" if bad else "normal"]), rng.choice(["paypal", None])))
    schema = "transaction_id string, amount double, status string, payment_method string"
    export = spark.createDataFrame(rows + rows[:50] + [(None, None, None, None)], schema)
    export = export.select("*", *[F.lit(None).cast("string").alias(c) for c in schemas.EXPORT_COLUMNS if c not in export.columns])
    scores, model, area = fraud.cross_scores(export)
    found = scores.collect()
    assert len(found) == export.count() and all(0 <= r.score <= 1 for r in found) and area > 0.9 and not isinstance(model, float)
    by_id = defaultdict(set)
    for r in found:
        by_id[r.transaction_id].add(r.score)
    assert all(len(values) == 1 for values in by_id.values())
    one = fraud.cross_scores(export.where("lower(status) = 'normal' OR status IS NULL"))
    assert {r.score for r in one[0].collect()} == {0.0} and one[2] is None


def test_saved_fraud_model_scores_new_rows(spark, small_dir):
    from pyspark.ml import PipelineModel

    rows = fraud.with_features(jobs.typed_export(spark, small_dir))
    model, path = fraud.fit(rows.where("label IS NOT NULL")), work_path(spark, "model")
    model.write().overwrite().save(path)
    assert fraud.score(rows, PipelineModel.load(path)).where("score IS NULL").count() == 0
