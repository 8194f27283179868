"""Near-duplicate documents by bottom-k sketches, each link confirmed on the full shingle sets.

1. Every text becomes the set of its word shingles, hashed with one function.
   Texts with equal sets form a class; only its first document goes on.
2. The ``SKETCH`` smallest hashes of a set are its sketch.  Two sets with a
   similarity of 0.8 share four fifths of their joint sketch on average, and
   fewer than ``SHARED`` of it with a probability of about 1e-8.  So only the
   rarest values of a sketch, all but ``SHARED`` - 1 of them, get inverted
   lists: a passage that very many documents share fills no list unless it
   makes up a large part of them.
3. Within a list, documents are first compared with two members, the one with
   the smallest id and one drawn by hash.  Those found similar form components,
   and only pairs from different components remain to be compared.  A large
   group of copies thus costs its size, not its square, and loses no link that
   matters.  Of the remaining pairs, those go at once whose shingles' parities
   in 64 * ``MARKS`` groups differ in more places than the sets may differ in
   shingles: documents around one long common passage are alike, but not enough.
4. A pair is dropped if the joint sketch estimates a similarity far below the
   threshold; the others are confirmed by the exact Jaccard similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.row_filter import filter_of, possible_rows
from shopflow.llm.text_arrays import pieces, shingle_sets
from shopflow.operators.components import connected_components
from shopflow.storage import stored

SKETCH = 48
SHARED = 20
MARKS = 16


def _marks(shingles: np.ndarray) -> np.ndarray:
    """Whether each group of hashes holds an odd number of them, as bits."""
    return np.packbits(np.bincount((shingles & np.uint64(64 * MARKS - 1)).astype(np.int64), minlength=64 * MARKS).astype(np.uint8) & 1).view(np.int64)


def _signatures(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in pieces(batch.column(1)):
            sets = shingle_sets(data, offsets, size)
            sketches = [(s[:SKETCH] >> np.uint64(1)).astype(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[rows],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, sketches)], dtype=np.int32), np.concatenate(sketches)),
                    pa.ListArray.from_arrays(np.arange(0, MARKS * len(sets) + 1, MARKS, dtype=np.int32), np.concatenate([_marks(s) for s in sets])),
                ],
                ["doc_id", "n_shingles", "set_id", "sketch", "marks"],
            )


def similar_texts(batches: Iterable[pa.RecordBatch], size: int, part: int, whole: int) -> Iterator[pa.RecordBatch]:
    """Of pairs (a, b, text_a, text_b), those whose sets of ``size``-word runs have whole * shared >= part * union."""
    for batch in batches:
        left, right, keep = batch.column("a").to_numpy(), batch.column("b").to_numpy(), []
        last, base = None, np.empty(0, np.uint64)
        for rows, data, offsets in pieces(batch.column("text_b")):
            for at, other in zip(range(rows.start, rows.stop), shingle_sets(data, offsets, size), strict=True):
                if left[at] != last:
                    last = left[at]
                    (_, text, spans), = pieces(batch.column("text_a")[at : at + 1])
                    base = shingle_sets(text, spans, size)[0]
                shared = len(np.intersect1d(base, other, assume_unique=True))
                if whole * shared >= part * (len(base) + len(other) - shared):
                    keep.append(at)
        yield pa.RecordBatch.from_arrays([pa.array(left[keep]), pa.array(right[keep])], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_size: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked by similar texts.

    Returns per row of ``docs``: doc_id, n_shingles (size of its shingle set),
    component_id (smallest doc_id reachable over links, itself included) and
    kept (whether it is that one).  Words are runs without ASCII white space,
    A-Z in lower case; a text with fewer words than a shingle is one shingle.
    Null and wordless texts have no shingles and no links.  Rows with the same
    id are one document; a row without id links with nothing, has no
    component, and is kept.  Other columns are ignored.
    """
    ratio = Fraction(similarity).limit_denominator(10_000)
    least_shared = SHARED / SKETCH * min(1, similarity / 0.8)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signatures = stored(
        docs.mapInArrow(lambda batches: _signatures(batches, shingle_size), "doc_id long, n_shingles long, set_id binary, sketch array<long>, marks array<long>"), "signatures"
    )
    classes = stored(signatures.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = signatures.select("doc_id", "sketch").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    lists = stored(_rare_lists(firsts, least_shared), "lists")
    listed = lists.select("doc_id").distinct()
    sketches = stored(signatures.drop("set_id").join(listed, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "sketches")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left, right = (sketches.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
        close = stored(pairs.distinct().join(right, "b").join(left, "a").where(_estimate() >= least_shared).select("a", "b"), "close")
        # Texts are large: only those to compare are sent on from where they are read.
        wanted = close.select(F.explode(F.array("a", "b")).alias("doc_id"))
        texts = possible_rows(docs, F.xxhash64("doc_id"), filter_of(wanted.select(F.xxhash64("doc_id").alias("hash"))))
        texts = stored(texts.join(wanted.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
        left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        return stored(
            close.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(
                lambda batches: similar_texts(batches, shingle_size, ratio.numerator, ratio.denominator), "a long, b long"
            ),
            "similar",
        )

    centres = lists.groupBy("value").agg(F.min("doc_id").alias("low"), F.min(F.struct(F.xxhash64("doc_id").alias("rank"), "doc_id")).alias("drawn"))
    near = lists.join(centres, "value").select(F.explode(F.array("low", "drawn.doc_id")).alias("a"), F.col("doc_id").alias("b"))
    found = confirmed(near.where("a <> b"))
    components = stored(connected_components(found), "components")
    members = _open_lists(lists, components)
    if not members.isEmpty():
        members = members.join(sketches.drop("sketch"), "doc_id").withColumnRenamed("component_id", "of")
        left, right = (members.select("value", F.col("doc_id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("of", "n_shingles", "marks")]) for x in "ab")
        pairs = left.join(right, "value").where("a < b and of_a <> of_b").where(_may_match(ratio))
        found = found.union(confirmed(pairs.select("a", "b")))
        components = connected_components(found)

    groups = classes.join(components, F.col("first_id") == F.col("node"), "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signatures.select("doc_id", "n_shingles", "set_id")
        .join(groups, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def _rare_lists(firsts: DataFrame, least_shared: float) -> DataFrame:
    """(value, doc_id): inverted lists of the rarest sketch values of each document.

    Documents whose sketch has too few values in common with any other are left out.
    """
    values = firsts.select("doc_id", F.size("sketch").alias("n"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    needed = F.greatest(F.lit(1), F.floor(F.col("n") * least_shared)).cast("int")
    per_doc = values.join(common, "value").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("held"))
    rarest = per_doc.withColumn("needed", needed).where("size(held) >= needed").select("doc_id", F.explode(F.expr("slice(held, 1, size(held) - needed + 1)")).alias("entry"))
    return rarest.select("entry.value", "doc_id")


def _open_lists(lists: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the lists that still hold documents of different components."""
    members = lists.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    open_values = members.groupBy("value").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high").select("value")
    return stored(members.join(open_values, "value", "left_semi"), "members")


def _may_match(ratio: Fraction) -> Column:
    """Whether sets of these sizes and parities can reach the similarity."""
    differing = sum((F.bit_count(F.get("marks_a", F.lit(k)).bitwiseXOR(F.get("marks_b", F.lit(k)))) for k in range(MARKS)), F.lit(0))
    part, whole = ratio.numerator, ratio.denominator
    return (F.least("n_shingles_a", "n_shingles_b") * whole >= F.greatest("n_shingles_a", "n_shingles_b") * part) & (
        differing * (whole + part) <= (F.col("n_shingles_a") + F.col("n_shingles_b")) * (whole - part)
    )


def _estimate() -> Column:
    """Similarity as the share of the joint sketch that both sketches hold."""
    return F.expr(
        f"size(array_intersect(slice(array_sort(array_union(sketch_a, sketch_b)), 1, {SKETCH}), array_intersect(sketch_a, sketch_b)))"
        f" / least({SKETCH}, size(array_union(sketch_a, sketch_b)))"
    )
