"""Streams over several micro-batches with a restart from the checkpoint in between."""

from __future__ import annotations

import tempfile
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shopflow import jobs, schemas
from shopflow.plans import releases
from shopflow.streaming import duplicates, micro_batches
from tests.compare import norm


def split_table(source: str, target: Path, parts: int, order: list[str]) -> list[Path]:
    """Write the rows of one Parquet file as ``parts`` files in ``order`` (not yet visible)."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, [(c, "ascending") for c in order]))
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = target / f"staged-{i:02d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return files


class Feed:
    """A source folder that receives files one group at a time."""

    def __init__(self, source: str, parts: int, order: list[str]):
        self.root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        (self.root / "in").mkdir()
        (self.root / "staged").mkdir()
        self.files = split_table(source, self.root / "staged", parts, order)
        self.next = 0

    @property
    def source(self) -> str:
        return str(self.root / "in")

    def release(self, count: int) -> None:
        for path in self.files[self.next:self.next + count]:
            path.rename(self.root / "in" / path.name.replace("staged", "part"))
        self.next += count

    def path(self, name: str) -> str:
        return str(self.root / name)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture()
def messages_feed(medium_dir):
    return Feed(f"{medium_dir}/topic_messages.parquet", 4, ["timestamp", "partition", "offset"])


def test_flag_in_order_matches_a_loop():
    rng = np.random.default_rng(3)
    positions = rng.integers(0, 64, size=(200, 3))
    state = np.zeros(64, dtype=bool)
    state[:5] = True
    flags, updated = duplicates.flag_in_order(positions, state)
    seen = state.copy()
    expected = []
    for row in positions:
        hit = bool(seen[row].all())
        expected.append(hit)
        if not hit:
            seen[row] = True
    assert flags.tolist() == expected and (updated == seen).all()


def test_rowwise_release_stream_keeps_fixed_columns(spark, medium_dir):
    feed = Feed(f"{medium_dir}/privacy_records.parquet", 3, ["transaction_id"])
    out, ckpt = feed.path("out"), feed.path("ckpt")
    qi, sensitive = ("location", "payment_method", "customer_id"), ["amount", "is_fraud"]
    for step in (1, 2):
        feed.release(step)
        records = spark.readStream.schema(schemas.PRIVACY).parquet(feed.source)
        drain(micro_batches.start_rowwise_release(records, out, ckpt, qi, sensitive, 1.0, 5, trigger_once=True))
    got = spark.read.parquet(out)
    want = releases.release_rowwise(jobs.table(spark, medium_dir, "privacy_records"), qi, sensitive, 1.0, 9)
    cols = ["transaction_id", "location", "payment_method", "customer_id"]
    assert rows(got.select(cols)) == rows(want.select(cols))


def test_streams_read_tables_stored_as_folders(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("privacy_records", "topic_messages"):
        jobs.table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    fixed = ["transaction_id", "location", "payment_method", "customer_id"]
    assert rows(jobs.stream_rowwise_release(spark, folder).select(fixed)) == rows(jobs.release_rowwise(spark, small_dir).select(fixed))
    assert rows(jobs.stream_ingest_parquet(spark, folder)) == rows(jobs.stream_ingest_parquet(spark, small_dir)) != []


def test_similar_groups_per_batch_equal_batch_search_on_one_batch(spark, medium_dir):
    got = jobs.stream_similar_groups(spark, medium_dir)
    want = jobs.similar_transactions_report(spark, medium_dir)
    assert rows(got) == rows(want)
