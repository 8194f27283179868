"""Document fingerprints by winnowing, with built-in functions only.

The hashes of all runs of ``GRAM`` words are looked at through a sliding
window of ``WINDOW`` runs; the smallest hash of each window is kept, the
rightmost one on ties, with its position.  Two texts that share a passage of
at least GRAM + WINDOW - 1 words therefore share a kept hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 8
_POSITIONS = (1 << 31) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _marks(words: Column) -> Column:
    """The winnowed runs of a word array as numbers: 32 bits of hash, then the distance from the last position.

    With the position counted backwards, the smallest number of a window is
    the rightmost of its smallest hashes.
    """

    def run(at: Column) -> Column:
        return F.shiftleft(F.xxhash64(F.slice(words, at + 1, GRAM)).bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR(F.lit(_POSITIONS) - at)

    def smallest(runs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(runs) - WINDOW + 1))
        return F.array_distinct(F.transform(starts, lambda at: F.array_min(F.slice(runs, at, WINDOW))))

    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - GRAM)), run)
    return F.when(F.size(words) == 0, F.array().cast("array<long>")).otherwise(let(runs, smallest))


def winnow(text: Column) -> Column:
    """Fingerprint of a text: numbers that hold a hash and its word position (see ``mark_hash``, ``mark_position``).

    A null or blank text has none; a text of fewer words than a run has one.
    """
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     "), " "), "")
    return let(words, _marks)


def mark_hash(mark: Column) -> Column:
    return F.shiftright(mark, 31)


def mark_position(mark: Column) -> Column:
    """Index of the first word of the run."""
    return F.lit(_POSITIONS) - mark.bitwiseAND(F.lit(_POSITIONS))


def hashes(marks: Column) -> Column:
    """The distinct hashes of a fingerprint, in text order."""
    return F.array_distinct(F.transform(marks, mark_hash))


def as_text(held: Column) -> Column:
    return F.array_join(F.transform(held, F.hex), "")


def likeness(left: Column, right: Column) -> Column:
    """Shared part of two hash sets, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(left, right))
    total = F.size(left) + F.size(right) - shared
    return F.when(total == 0, 1.0).otherwise(shared / total)


def with_next(rows: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Add next_<column>: the values of the row with the next smaller key; the smallest is followed by the largest.

    Rows are dealt by key ranges.  The first row of each range also goes, as a
    copy, to the range that needs it as its last neighbour, so no task sees
    more than a range.  Rows without key come after the others of their own.
    """
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    own = F.size(F.filter(F.lit(sorted(set(bounds))), lambda bound: bound < F.col(key))) if bounds else F.lit(0)
    tops = [tuple(r) for r in rows.where(F.col(key).isNotNull()).groupBy(own.alias("range")).agg(F.max(key)).orderBy("range").collect()]
    targets = [r for r, _ in tops[1:] + tops[:1]]
    copies = [F.when(F.col(key) == top, F.lit(target)) for (_, top), target in zip(tops, targets, strict=True)]
    places = F.struct(own.alias("range"), F.lit(False).alias("copy"))
    copied = F.struct(F.coalesce(*copies, F.lit(-1)).alias("range"), F.lit(True).alias("copy"))
    dealt = rows.withColumn("_place", F.explode(F.filter(F.array(places, copied), lambda p: ~p["copy"] | (p["range"] >= 0))))
    order = Window.partitionBy("_place.range").orderBy("_place.copy", F.desc(key))
    ahead = dealt.select(*rows.columns, "_place", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return ahead.where("not _place.copy").drop("_place")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: each text with its last third replaced by the start of the next document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = with_next(texts.withColumn("held", hashes(winnow(F.col("text")))), ["text", "held"])
    size = F.length("text")
    swapped = F.floor(size / 3).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), swapped))
    found = found.select("doc_id", size.cast("long").alias("n_chars"), "held", "next_held", F.explode(F.array(edited)).alias("edited"))
    found = found.select("*", F.explode(F.array(hashes(winnow(F.col("edited"))))).alias("edited_held"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("held")).alias("fingerprint"),
        as_text(F.col("edited_held")).alias("edited_fingerprint"),
        likeness(F.col("held"), F.col("edited_held")).alias("near_edited"),
        likeness(F.col("held"), F.coalesce("next_held", F.array().cast("array<long>"))).alias("near_next"),
    )
