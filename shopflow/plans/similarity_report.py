"""The similarity job: JSON Lines payments in, groups of similar transactions out as JSON."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopflow.operators import similarity
from shopflow.sources.jsonl import parse_payment_lines

GROUP_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("similar_transactions", T.ArrayType(T.StringType())),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("distances", T.ArrayType(T.DoubleType())),
    ]
)


def write_groups_json(groups: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per group (JSON Lines)."""
    groups.select(*GROUP_SCHEMA.fieldNames()).write.mode("overwrite").json(path)


def read_groups_json(spark: SparkSession, path: str) -> DataFrame:
    """The groups written by :func:`write_groups_json`."""
    return spark.read.schema(GROUP_SCHEMA).json(path)


@dataclass
class SimilarityReport:
    groups: DataFrame
    rejects: DataFrame
    summary: DataFrame
    head: DataFrame


def similar_transactions_report(spark: SparkSession, lines: DataFrame, output_path: str,
                                rejects_path: str, k: int = similarity.N_NEIGHBORS,
                                radius: float = similarity.RADIUS, show: bool = False) -> SimilarityReport:
    """Parse the lines, find groups, write them as JSON and report on them.

    Malformed lines are written to ``rejects_path`` with their ``line_no``.
    Each line is parsed once.  The groups are computed once, written together
    with the place of each group in input order, and every report reads the
    written files.
    """
    rows, rejects = parse_payment_lines(lines, materialize=True)
    rejects.write.mode("overwrite").parquet(rejects_path)
    features = similarity.feature_vector(rows)
    groups = similarity.similar_groups(features, k, radius, with_place=True)
    placed_path = output_path.rstrip("/") + "-placed"
    groups.write.mode("overwrite").parquet(placed_path)
    placed = spark.read.parquet(placed_path)
    write_groups_json(placed, output_path)
    written = read_groups_json(spark, output_path)
    report = SimilarityReport(
        groups=written,
        rejects=spark.read.parquet(rejects_path),
        summary=similarity.similarity_summary(features, written),
        head=similarity.similar_groups_head(placed),
    )
    if show:
        report.summary.show()
        report.head.show(truncate=False)
    return report
