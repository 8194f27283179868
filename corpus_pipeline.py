"""From raw documents to packed training sequences, one filter after the other.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
``labels`` and ``benchmark``, and works on all documents that the stage before
it kept.  ``run`` writes the result of every stage as Parquet to the session's
shared work folder, so a lost executor repeats tasks, never a stage.

Stages before the last return the columns of ``docs``.  Null texts pass every
filter.  Rows without doc_id are never duplicates.  Empty tables stay empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import toxicity
from shopflow.llm.line_dedup import remove_repeated_lines
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.packing import pack, token_pieces
from shopflow.llm.phrase_index import contamination, row_key
from shopflow.llm.queries import tokenizer_file
from shopflow.llm.tables import set_text_batches, text_table
from shopflow.storage import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is among ``ids``."""
    ids = ids.select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(ids, docs["doc_id"] == ids["_dropped_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not find toxic."""
    return toxicity.clean_documents(docs, toxicity.train(docs, text_table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines that stood earlier in the corpus; documents with nothing of their own go."""
    set_text_batches(spark)
    found = remove_repeated_lines(docs, removed="_removed", emptied="_emptied").where("not _emptied")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is linked by near-equal texts (5-word shingles, similarity 0.8)."""
    set_text_batches(spark)
    groups = stored(near_duplicates(docs, shingle_size=5), "near-groups")
    kept = _without(docs, groups.where("not kept"))
    if groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    found = contamination(docs, text_table(spark, folder, "benchmark")).where("contaminated").select(F.col("row").alias("_dropped"))
    return docs.join(found, row_key() == F.col("_dropped"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1024 ids."""
    set_text_batches(spark)
    return pack(stored(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")), "token-pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``sf_dir``/documents.parquet; returns the packed pieces."""
    docs = text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
