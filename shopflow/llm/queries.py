"""One ready-to-run job per operator over a folder of Parquet tables (documents, pages, benchmark, labels)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import languages, toxicity
from shopflow.llm.filter_audit import audit_filters
from shopflow.llm.fingerprints import edited_likeness
from shopflow.llm.line_dedup import remove_repeated_lines
from shopflow.llm.main_text import extract_main_text
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.packing import pack, token_pieces
from shopflow.llm.phrase_index import contamination
from shopflow.llm.repeated_spans import remove_repeated_spans
from shopflow.llm.secret_scan import find_secrets, scan_secrets
from shopflow.llm.tables import text_table
from shopflow.llm.token_files import read_token_files, write_token_files
from shopflow.llm.vector_codes import codebook_digest, compress_vectors
from shopflow.session import work_path
from shopflow.storage import stored


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with four fifths of their 4-word shingles in common."""
    return near_duplicates(text_table(spark, folder, "documents"), shingle_size=4)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 1024 ids."""
    return pack(stored(token_pieces(text_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")), "token-pieces"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    files = work_path(spark, "token-files")
    write_token_files(text_table(spark, folder, "documents"), files, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, files, with_ids=False)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats passages of the benchmark."""
    found = contamination(text_table(spark, folder, "documents"), text_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all spans."""
    found = scan_secrets(stored(find_secrets(text_table(spark, folder, "documents")), "secrets"))
    counts = [F.expr(f"cast(size(filter(certain, e -> e.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2("certain_text", 256).alias("base_sha256"), F.col("all_text").alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return edited_likeness(text_table(spark, folder, "documents"))


def _fold(folds: int):
    """A stable fold number of a document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the fifth of them in fold 0 is never learned from."""
    docs, labels = text_table(spark, folder, "documents"), text_table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(_fold(5) != 0))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the quarter of them in fold 2 is never learned from."""
    docs = text_table(spark, folder, "documents")
    found = languages.predict(docs, languages.train(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(text_table(spark, folder, "pages"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of any document."""
    return remove_repeated_lines(text_table(spark, folder, "documents").select("doc_id", "text"))


def texts_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when all passages of 400 bytes that stand more than once are taken out."""
    found = remove_repeated_spans(text_table(spark, folder, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors and a digest of the codebooks."""
    codes, books = compress_vectors(text_table(spark, folder, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order of filters."""
    return audit_filters(text_table(spark, folder, "documents"), text_table(spark, folder, "labels"))
