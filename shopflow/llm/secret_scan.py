"""Finding credentials in texts, also those that only count together, with built-in functions only.

Some patterns are proof enough alone: an assignment with a long value, a cloud
access identifier, a long hexadecimal run.  Others are weak: a short assigned
value, an unlabelled key-like run, a user name, a server address.  These are
reported only where complementary parts meet: a secret with an identifier or
an address within ``SCOPE`` characters, and those with a secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 200
_KEYWORDS = r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
#: Certain kinds: pattern with the value as its one group, and the least length of that value.
CERTAIN = {
    "assign": (_KEYWORDS + r"([A-Za-z0-9+/_.=-]+)", 12),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"((?<![0-9a-f])[0-9a-f]{16,})", 16),
}
#: A digit, a small and a capital letter, anywhere in a key or close behind its start.
_MIXED = "".join(rf"(?=[A-Za-z0-9+/]*[{kind}]|[^\s]{{0,80}}[{kind}])" for kind in ("0-9", "a-z", "A-Z"))
#: Weak kinds: pattern, least length of the value, and the part it plays.
WEAK = {
    "bare_key": (rf"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/]{{32}}){_MIXED}([A-Za-z0-9+/]{{32,}}+)(?![_.-])", 32, "secret"),
    "user": (r"""\b(?i:(?:user(?:name)?|login|client_?id|account_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 3, "identifier"),
    "endpoint": (r"\b((?i:https?|jdbc:[a-z]+|s3|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+)", 8, "endpoint"),
}
#: Shorter values of the assign kind, from this length on, are weak secrets.
SHORT_SECRET = 6
#: Matches whose positions are added up in one list.
BLOCK = 256
_SPAN = "array<struct<start:int,end:int,size:int>>"


def spans(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches: start, end (code points, end exclusive) and the length of the pattern's group."""
    # Each step is the gap and the match after it.  The last one takes the rest of the text, else
    # the search would start anew at each of its characters.
    gapped = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    parts = F.arrays_zip(*[F.transform(F.regexp_extract_all(text, gapped, F.lit(group)), F.length).alias(name) for group, name in ((0, "step"), (2, "whole"), (3, "value"))])

    none = F.array().cast(_SPAN)

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + part["step"]
        span = F.struct((end - part["whole"]).alias("start"), end.alias("end"), part["value"].alias("size"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["size"].alias("size")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    def located(steps: Column) -> Column:
        # Adding to a list copies it, so long lists are made in blocks.
        numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda n: F.aggregate(F.slice(steps, n * BLOCK + 1, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), none.alias("found")), add))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))
        return F.aggregate(blocks, start, join, lambda state: F.filter(F.flatten(state["found"]), lambda s: s["end"] > s["start"]))

    # As the one element of an array, the matches are searched once, however often they are used.
    return F.when(text.rlike(pattern), F.transform(F.array(parts), located)[0]).otherwise(none)


def _listed(entries: Column) -> Column:
    """kind:start:end by start, then kind, comma-joined."""
    return F.array_join(F.transform(F.array_sort(entries), lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in each whole text.

    Returns per row: doc_id, key (hash of the text), and certain and weak,
    arrays of start, order, kind, end and part.  Null counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), text.alias("text"))
    matched = docs.select("doc_id", "key", *[spans(F.col("text"), p[0]).alias(kind) for kind, p in (CERTAIN | WEAK).items()])
    least = {kind: p[1] for kind, p in (CERTAIN | WEAK).items()}
    parts = {"assign": "secret", "access": "identifier", "hex": "secret"} | {kind: p[2] for kind, p in WEAK.items()}

    def entries(kind: str, order: int, low: int, high: int | None = None, name: str | None = None) -> Column:
        kept = F.filter(F.col(kind), lambda s: (s["size"] >= low) & (F.lit(True) if high is None else s["size"] < high))
        return F.transform(
            kept, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(name or kind).alias("kind"), s["end"].alias("end"), F.lit(parts[kind]).alias("part"))
        )

    certain = F.concat(*[entries(kind, i, least[kind]) for i, kind in enumerate(CERTAIN)])
    weak = F.concat(entries("assign", 3, SHORT_SECRET, least["assign"], "short_secret"), *[entries(kind, 4 + i, least[kind]) for i, kind in enumerate(WEAK)])
    return matched.select("doc_id", "key", certain.alias("certain"), weak.alias("weak"))


def link_parts(found: DataFrame) -> DataFrame:
    """The weak candidates that have a complementary part in scope: doc_id, key, linked.

    An interval join as one sweep in text order: each part looks at the
    nearest secret, and the nearest identifier or address, before and after
    it, so its cost does not grow with the number of parts that are close.
    """
    parts = found.where("size(weak) > 0 and size(weak) + size(certain) > 1").select(
        "doc_id", "key", F.explode(F.concat(F.transform("certain", lambda e: e.withField("weak", F.lit(False))), F.transform("weak", lambda e: e.withField("weak", F.lit(True))))).alias("e")
    )
    by_text = Window.partitionBy("doc_id", "key").orderBy("e.start", "e.end", "e.kind")
    before, after = by_text.rowsBetween(Window.unboundedPreceding, -1), by_text.rowsBetween(1, Window.unboundedFollowing)
    secret = F.col("e.part") == "secret"

    def near(wanted: Column) -> Column:
        # A part may lie inside an earlier one, as a user name in an address, so the last to end counts.
        last = F.max(F.when(wanted, F.col("e.end"))).over(before)
        following = F.first(F.when(wanted, F.col("e.start")), ignorenulls=True).over(after)
        return F.coalesce(F.col("e.start") - last <= SCOPE, F.lit(False)) | F.coalesce(following - F.col("e.end") <= SCOPE, F.lit(False))

    linked = parts.withColumn("linked", F.when(secret, near(~secret)).otherwise(near(secret))).where("e.weak and linked").distinct()
    return linked.groupBy("doc_id", "key").agg(F.collect_list(F.col("e").dropFields("weak")).alias("linked"))


def scan_secrets(found: DataFrame) -> DataFrame:
    """Certain spans and linked weak ones of texts that ``find_secrets`` searched; ``found`` is read twice.

    Returns per row: doc_id, certain, linked, and both as text (certain_text,
    all_text).  Rows are told apart by doc_id and text, so repeated rows each
    keep their result; a null doc_id is allowed.
    """
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,part:string>>")
    links = link_parts(found).select(F.col("doc_id").alias("_doc_id"), F.col("key").alias("_key"), "linked")
    joined = found.join(links, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("key") == F.col("_key")), "left")
    linked = F.coalesce("linked", none)
    return joined.select("doc_id", "certain", linked.alias("linked"), _listed(F.col("certain")).alias("certain_text"), _listed(F.concat("certain", linked)).alias("all_text"))
