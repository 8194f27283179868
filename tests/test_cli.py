"""The command-line runner."""

from __future__ import annotations

import tempfile

from shopflow.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "sales_by_category:" in listed and "knn_self_join:" in listed
    assert "table" not in available_jobs()


def test_runs_a_job_to_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sales"
    assert main(["sales_by_category", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
