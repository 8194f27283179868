"""Removing lines that repeat an earlier line, word for word or nearly so.

An exact set-similarity join over the tokens of all lines:

* The tokens of a line are its distinct words.  Lines of few words, such as all
  lines of a script without spaces, have runs of characters instead.
* Lines with equal tokens are one entry, so a line that stands in every document
  costs no more than one that stands in two.
* The tokens of a line are ordered by rarity, counted over all texts.  Two
  lines with a similarity of 0.8 must share one of their rarest tokens, about
  the first fifth (prefix filter), so lines only meet through those.
* Tokens that more than a few lines hold do not serve alone.  Lines that share none
  but such tokens differ in all their rare ones, so they may differ in few common
  ones.  Those are dealt into more groups than that, and some groups must hold the
  same tokens in both lines.  Lines meet through their most telling groups, again
  by the prefix filter.  So lists stay short however large the corpus is, except
  for lines that are alike.
* Most keys stand in one line only.  They go before lines are compared.
* A meeting counts if the sizes allow the similarity (length filter), and if the
  parities of the lines' tokens in some groups differ in no more places than the
  lines may differ in tokens, which tells most near misses apart.
* What remains is confirmed on the full token sets, and the later line goes.

Only hashes are stored; texts are read again for lines that need confirming.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.row_filter import filter_of, passes
from shopflow.llm.text_arrays import SpanHashes, Words, find_words, mix, pieces, ranges, span_hashes
from shopflow.storage import discard, stored

#: A line of fewer words is compared by its runs of ``RUN`` characters.
FEW_WORDS = 5
RUN = 5
#: Counters for the rarity of tokens.  Tokens that share one count as equally rare, which costs time, not results.
SLOTS = 1 << 21
#: Slots are counted in blocks of this many.
BLOCK = 1 << 10
#: A token that stands at least 2 to this power times is common.
COMMON = 3
#: Lists of at least 2 to this power lines are first compared with their earliest line only.
CROWDED = 7
#: Common tokens are dealt into groups of about this many, by one rule for all lines between two of these sizes.
GROUP = 3
SIZES = np.unique((4 * 1.6 ** np.arange(44)).astype(np.int64))
_HASH_BITS = 36
#: Bits of a number that holds a line's size, up to ``_MOST``, and the parities of its tokens in as many groups.  64 more are its mark.
_PARITIES, _MOST = 48, (1 << 15) - 1
_KEY, _KEY_TYPE = ["doc_id", "text_key"], "doc_id long, text_key long"
_ENTRY = f"{_KEY_TYPE}, line_no int, set_id long, size int, form long, mark long, keys array<long>"


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words by line, and each line's row and number in its row."""
    breaks = np.flatnonzero(data == 0x0A)
    row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((np.concatenate([np.full(len(offsets) - 1, -1), breaks]), row))
    row = row[order]
    starts = np.append(np.concatenate([offsets[:-1], breaks + 1])[order], len(data))
    return find_words(data, starts), row, np.arange(len(row)) - np.searchsorted(row, np.arange(len(offsets) - 1))[row]


def _character_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``RUN`` characters in some spans (a shorter span is one run), and the span of each."""
    # Only their own bytes are looked at; most lines have enough words.
    at, _ = ranges(starts, ends - 1)
    data, sizes = data[at], ends - starts
    ends = np.cumsum(sizes)
    starts = ends - sizes
    begins = (data & 0xC0) != 0x80
    before = np.concatenate([[0], np.cumsum(begins)])
    places = np.append(np.flatnonzero(begins), np.full(RUN, len(data)))
    first = before[starts]
    at, span = ranges(first, np.maximum(first, before[ends] - RUN))
    return SpanHashes(data)(places[at], np.minimum(places[at + RUN], ends[span])), span


def _tokens(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all lines, and the line of each."""
    counts, line = np.diff(words.first), words.rows()
    hashes = span_hashes(data, words.starts, words.ends)
    few = np.flatnonzero((counts > 0) & (counts < FEW_WORDS))
    if not len(few):
        return hashes, line
    runs, span = _character_runs(data, words.starts[words.first[few]], words.ends[words.first[few + 1] - 1])
    many = counts[line] >= FEW_WORDS
    return np.concatenate([hashes[many], runs]), np.concatenate([line[many], few[span]])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _slot_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for _, data, offsets in pieces(batch.column("text")):
            counts += np.bincount(_slots(_tokens(data, _lines(data, offsets)[0])[0]), minlength=SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _count_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slot counts of a task, one row for each block of slots."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in _slot_counts(batches):
        counts[batch.column("slot").to_numpy()] = batch.column("n").to_numpy()
    used = np.flatnonzero(counts.reshape(-1, BLOCK).any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([counts[at * BLOCK : (at + 1) * BLOCK].tobytes() for at in used], pa.binary())], ["block", "counts"])


def _block_levels(table: pa.Table) -> pa.Table:
    """The rarity of the slots of one block: the power of two in their count."""
    counts = sum(np.frombuffer(row.as_buffer(), np.int64) for row in table.column("counts"))
    levels = np.log2(np.maximum(counts, 1)).astype(np.uint8)
    return pa.table([table.column("block")[:1], pa.array([levels.tobytes()], pa.binary())], ["block", "levels"])


def _token_sets(data: np.ndarray, words: Words, n_lines: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of all lines, rarest first, and the number of each line."""
    hashes, line = _tokens(data, words)
    tokens = levels[_slots(hashes)].astype(np.uint64) << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS)
    shift = np.uint64(_HASH_BITS + 6)
    if n_lines < 1 << (58 - _HASH_BITS):
        # Line and token in one number sort several times faster than two columns.
        both = np.sort(line.astype(np.uint64) << shift | tokens)
        tokens, line = both & ((np.uint64(1) << shift) - np.uint64(1)), (both >> shift).astype(np.int64)
    else:
        order = np.lexsort((tokens, line))
        tokens, line = tokens[order], line[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
    return tokens[new], np.bincount(line[new], minlength=n_lines)


def _set_ids(tokens: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return mix(np.add.reduceat(mix(tokens), firsts) + sizes.astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values.view(np.int64))


def _group_keys(tokens: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, rare: np.ndarray, part: int, whole: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the most telling groups of common tokens, and the line of each.

    Lines whose sizes and rare tokens leave room for no difference have none.
    Of two lines, the larger one's size decides on the groups, so a line also
    has keys for the sizes that a larger similar line may have.
    """
    keys, lines = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    largest = sizes * whole // part
    own = np.searchsorted(SIZES, sizes, "right") - 1
    for above in range(int((np.searchsorted(SIZES, largest, "right") - 1 - own).max(initial=-1)) + 1):
        level = own + above
        top = SIZES[level + 1] - 1
        kept = (sizes + np.minimum(top, largest)) * (whole - part) // (whole + part) - rare + 1
        held = np.flatnonzero((kept > 0) & (largest >= SIZES[level]))
        # Line, rank and hash share one number, which sorts fast.
        for some in np.array_split(held, (len(held) >> 22) + 1):
            most = 2 * top[some] * (whole - part) // (whole + part)
            n_groups = np.maximum(-(-top[some] // GROUP), most + 1)
            begins = np.cumsum(n_groups) - n_groups
            at, source = ranges(firsts[some] + rare[some], firsts[some] + sizes[some] - 1)
            hashes = mix(tokens[at])
            group = begins[source] + (hashes >> np.uint64(40)).astype(np.int64) % n_groups[source]
            total = int(n_groups.sum())
            content = np.bincount(group, (hashes & np.uint64(0xFFFFFFFF)).astype(float), total).astype(np.uint64)
            # Many tokens and rare ones tell most.
            telling = np.bincount(group, 32 - np.minimum(tokens[at] >> np.uint64(_HASH_BITS), 31).astype(float), total)
            line = np.repeat(np.arange(len(some)), n_groups)
            number = (np.arange(total) - begins[line] + (level[some][line] << 20)).astype(np.uint64)
            rank = 255 - np.minimum(telling, 255).astype(np.uint64)
            ranked = np.sort(line.astype(np.uint64) << np.uint64(42) | rank << np.uint64(34) | mix(content + mix(number)) >> np.uint64(30))
            at, source = ranges(begins, begins + kept[some] - 1)
            keys.append(ranked[at] & np.uint64((1 << 42) - 1) | np.uint64(1 << 62))
            lines.append(some[source])
    return np.concatenate(keys), np.concatenate(lines)


def _entries(batches: Iterable[pa.RecordBatch], levels: np.ndarray, part: int, whole: int, crowded: int) -> Iterator[pa.RecordBatch]:
    """One row per line that has words: its hashes, and the keys through which it meets others.

    These are the rare ones among its rarest tokens, but for those that stand only
    here, and then groups of common tokens.
    """
    for batch in batches:
        for rows, data, offsets in pieces(batch.column("text")):
            words, row, line_no = _lines(data, offsets)
            tokens, sizes = _token_sets(data, words, len(row), levels)
            held = np.flatnonzero(sizes)
            if not len(held):
                continue
            sizes = sizes[held]
            firsts = np.cumsum(sizes) - sizes
            group = (tokens & np.uint64(0xFFFFFFFF)) % np.uint64(_PARITIES + 64)
            inner = group < np.uint64(_PARITIES)
            bits = np.uint64(1) << np.where(inner, group, group - np.uint64(_PARITIES))
            parity, mark = (np.bitwise_xor.reduceat(np.where(held_in, bits, np.uint64(0)), firsts) for held_in in (inner, ~inner))
            form = np.minimum(sizes, _MOST).astype(np.uint64) << np.uint64(_PARITIES) | parity
            alone = np.add.reduceat((tokens >> np.uint64(_HASH_BITS) == 0).astype(np.int64), firsts)
            # A different set is similar enough only if one more token may be.
            prefix = np.where(sizes * whole >= (sizes + 1) * part, sizes - -(-sizes * part // whole) + 1, 0)
            rare = np.add.reduceat((tokens >> np.uint64(_HASH_BITS) < crowded).astype(np.int64), firsts)
            at, line = ranges(firsts + alone, firsts + np.maximum(np.minimum(prefix, rare), alone) - 1)
            few = np.flatnonzero(rare < prefix)
            groups, of = _group_keys(tokens, firsts[few], sizes[few], rare[few], part, whole)
            line = np.concatenate([line, few[of]])
            order = np.argsort(line, kind="stable")
            meet = np.concatenate([tokens[at], groups])[order]
            keys = [batch.column(name)[rows].take(pa.array(row[held])) for name in _KEY]
            yield pa.RecordBatch.from_arrays(
                [
                    *keys,
                    pa.array(line_no[held].astype(np.int32)),
                    pa.array(_set_ids(tokens, firsts, sizes)),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(form.view(np.int64)),
                    pa.array(mark.view(np.int64)),
                    _lists(meet, np.bincount(line, minlength=len(held))),
                ],
                [*_KEY, "line_no", "set_id", "size", "form", "mark", "keys"],
            )


def _wanted_sets(batches: Iterable[pa.RecordBatch], levels: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """set_id and all tokens of the lines that the filter lets through."""
    for batch in batches:
        text = batch.column("text_key").to_numpy() ^ batch.column("doc_id").fill_null(0).to_numpy()
        passed = passes(bits, text)
        text = text[passed]
        for rows, data, offsets in pieces(batch.column("text").filter(pa.array(passed))):
            words, row, _ = _lines(data, offsets)
            tokens, sizes = _token_sets(data, words, len(row), levels)
            held = np.flatnonzero(sizes)
            sizes = sizes[held]
            firsts = np.cumsum(sizes) - sizes
            ids = _set_ids(tokens, firsts, sizes) if len(held) else np.empty(0, np.int64)
            asked = np.flatnonzero(passes(bits, ids ^ text[rows][row[held]]))
            at, _ = ranges(firsts[asked], firsts[asked] + sizes[asked] - 1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[asked]), _lists(tokens[at], sizes[asked])], ["set_id", "tokens"])


def _least_shared(ratio: Fraction) -> Column:
    """Tokens that sets of size_a and size_b must share for the similarity."""
    part, whole = ratio.numerator, ratio.numerator + ratio.denominator
    return F.floor(((F.col("size_a") + F.col("size_b")) * part + whole - 1) / whole)


def _met(pairs: DataFrame, ratio: Fraction) -> DataFrame:
    """Of pairs (a, b) with the forms and marks of both, those whose sizes and parities allow the similarity."""
    for x in "ab":
        pairs = pairs.withColumn(f"size_{x}", F.shiftright(f"form_{x}", _PARITIES))
    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    parities = F.col("form_a").bitwiseXOR(F.col("form_b")).bitwiseAND(F.lit((1 << _PARITIES) - 1))
    unlike = F.bit_count(parities) + F.bit_count(F.col("mark_a").bitwiseXOR(F.col("mark_b")))
    # Sizes that do not fit are larger than they seem, and so are the differences that they allow.
    alike = (unlike <= F.col("size_a") + F.col("size_b") - 2 * _least_shared(ratio)) | (larger >= _MOST)
    return pairs.where("a < b").where((smaller * ratio.denominator >= larger * ratio.numerator) & alike).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, levels: np.ndarray, ratio: Fraction) -> DataFrame:
    """place of each b among the pairs (a, b) of sets that are similar as a whole."""
    text = F.col("text_key").bitwiseXOR(F.coalesce("doc_id", F.lit(0)))
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("place").alias(x), F.col("set_id").alias(f"set_id_{x}"), F.col("size").alias(f"size_{x}"), text.alias(f"text_{x}")), x)
    pairs = stored(pairs.drop("a"), "line-pairs")
    # Texts are large: those without a line to confirm are left out where they are read, and no text is sent on.
    hashes = [h for x in "ab" for h in (F.col(f"text_{x}"), F.col(f"text_{x}").bitwiseXOR(F.col(f"set_id_{x}")))]
    bits = filter_of(pairs.select(F.explode(F.array(*hashes)).alias("hash")))
    tokens = stored(texts.mapInArrow(lambda batches: _wanted_sets(batches, levels, bits), "set_id long, tokens array<long>"), "line-tokens")
    distinct = tokens.dropDuplicates(["set_id"])
    for x in "ab":
        pairs = pairs.join(distinct.select(F.col("set_id").alias(f"set_id_{x}"), F.col("tokens").alias(f"tokens_{x}")), f"set_id_{x}")
    similar = F.size(F.array_intersect("tokens_a", "tokens_b")) >= _least_shared(ratio)
    near = stored(pairs.where(similar).select(F.col("b").alias("place")).distinct(), "near-lines")
    discard(tokens)
    return near


def _near_repeats(sets: DataFrame, texts: DataFrame, levels: np.ndarray, ratio: Fraction) -> DataFrame:
    """place of the sets that are similar to one with a smaller place.

    A large group of near copies would pair each with each.  So in long lists,
    every set first meets the earliest one only.  Sets that find a match there
    are not compared with other earlier ones.
    """
    columns = ["place", "form", "mark"]
    # One half of the keys after the other, which halves the space that their shuffle takes.
    halves = []
    for half in range(2):
        keys = sets.select(F.explode("keys").alias("token"), *columns).where(F.col("token").bitwiseAND(F.lit(1)) == half)
        halves.append(stored(keys.withColumn("n", F.count("*").over(Window.partitionBy("token"))).where("n > 1"), "shared-keys"))

    def pairs(earlier: DataFrame, later: DataFrame) -> DataFrame:
        a, b = (side.select("token", *[F.col(name).alias(new) for name, new in zip(columns, (x, f"form_{x}", f"mark_{x}"), strict=True)]) for side, x in ((earlier, "a"), (later, "b")))
        return _met(a.join(b, "token"), ratio)

    long = stored(halves[0].union(halves[1]).where(F.col("n") >= 1 << CROWDED).drop("n"), "long-lists")
    met, near = [pairs(half, half) for half in (half.where(F.col("n") < 1 << CROWDED).drop("n") for half in halves)], None
    if not long.isEmpty():
        first = long.groupBy("token").agg(F.min(F.struct(*columns)).alias("first")).select("token", "first.*")
        near = _confirmed(stored(pairs(first, long).distinct(), "met-first"), sets, texts, levels, ratio)
        met.append(pairs(long, long.join(near, "place", "left_anti")))
    met = reduce(DataFrame.union, met).distinct()
    met = stored(met if near is None else met.join(near.withColumnRenamed("place", "b"), "b", "left_anti"), "met-lines")
    discard(*halves)
    found = _confirmed(met, sets, texts, levels, ratio)
    return found if near is None else near.union(found)


def _compared(texts: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The lines that repeat an earlier one (text key, line_no), and the keys of texts with a line that is new and stays."""
    ratio = Fraction(similarity).limit_denominator(10_000)
    blocks = texts.select("text").mapInArrow(_count_blocks, "block long, counts binary").groupBy("block").applyInArrow(_block_levels, "block long, levels binary").toArrow()
    levels = np.zeros((SLOTS // BLOCK, BLOCK), np.uint8)
    for block, of_block in zip(blocks.column("block").to_pylist(), blocks.column("levels").to_pylist(), strict=True):
        levels[block] = np.frombuffer(of_block, np.uint8)
    levels = levels.reshape(-1)

    lines = texts.mapInArrow(lambda batches: _entries(batches, levels, ratio.numerator, ratio.denominator, COMMON), _ENTRY)
    lines = stored(lines.withColumn("entry", F.monotonically_increasing_id()), "lines")
    order = [F.col("doc_id").isNull().alias("no_id"), *_KEY, "line_no"]
    # Numbered in the order in which they first stand in the corpus, without their keys, which are large.
    firsts = lines.groupBy("set_id").agg(F.min(F.struct(*order, "entry")).alias("first")).select("first.*")
    firsts = stored(stored(firsts, "first-lines").orderBy("no_id", *_KEY, "line_no").select("entry", F.monotonically_increasing_id().alias("place")), "line-order")
    sets = stored(lines.join(firsts, "entry").drop("entry"), "line-sets")
    # The hashes of all lines would fill the disks while their sets are compared.
    places = stored(lines.select(*_KEY, "line_no", "set_id"), "line-places")
    discard(lines)
    near = _near_repeats(sets, texts, levels, ratio).withColumn("near", F.lit(True))
    known = sets.select("place", "set_id", F.struct(*_KEY, "line_no").alias("first")).join(near, "place", "left").drop("place")
    known = stored(known, "known-lines")
    repeats = places.join(known, "set_id")
    repeats = stored(repeats.where(F.coalesce("near", F.lit(False)) | ~F.struct(*_KEY, "line_no").eqNullSafe(F.col("first"))).select(*_KEY, "line_no"), "repeated-lines")
    discard(places, sets)
    return repeats, known.where("near is null").select("first.doc_id", "first.text_key").distinct()


def _without_lines(batches: Iterable[pa.RecordBatch], text_at: int) -> Iterator[pa.RecordBatch]:
    """The batches with their last column's lines taken out of the text, and the column turned into their number."""
    for batch in batches:
        gone = batch.column(batch.num_columns - 1)
        texts = batch.column(text_at).to_pylist()
        for row in np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False)):
            left, removed = texts[row].split("\n"), set(gone[int(row)].as_py())
            texts[row] = "\n".join(line for at, line in enumerate(left) if at not in removed)
        columns = batch.columns
        columns[text_at] = pa.array(texts, pa.string())
        columns[-1] = gone.value_lengths().fill_null(0)
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _with_keys(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_key"), F.col("text").cast("string").alias("text"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id and lines: the numbers (from 0) of the lines that repeat an earlier one."""
    return _compared(_with_keys(docs.where("text is not null")), similarity)[0].groupBy(*_KEY).agg(F.array_sort(F.collect_set("line_no")).alias("lines")).drop("text_key")


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, removed: str = "n_removed", emptied: str = "emptied") -> DataFrame:
    """``docs`` with the repeating lines taken out of text, and two more columns, named by ``removed`` and ``emptied``.

    A line goes if its tokens have the similarity with those of an earlier line
    anywhere.  Earlier means a smaller doc_id (texts without one come last), or
    the same text and a smaller line number.  Tokens are the distinct words (runs
    without ASCII white space, A-Z in lower case), or in lines of fewer than
    ``FEW_WORDS`` words the runs of ``RUN`` characters.  Blank lines stay.

    ``removed`` counts a row's lost lines.  ``emptied`` marks a text that lost lines
    and has no line left that is new to the corpus, however short: nothing in
    it is its own.  Null texts stay as they are.  Rows with the same doc_id and
    text count as one text: their lines do not repeat each other.  An input
    column with the name of a new one raises an error; choose other names.
    """
    clash = {removed, emptied} & set(docs.columns)
    if clash:
        raise ValueError(f"columns already there: {sorted(clash)}")
    repeats, new = _compared(_with_keys(docs.where("text is not null")), similarity)
    gone = repeats.groupBy(*_KEY).agg(F.collect_set("line_no").alias("_lines"))
    own = new.withColumn("_own", F.lit(True))
    same = F.col("r.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("r.text_key") == F.col("o.text_key"))
    gone = gone.alias("r").join(own.alias("o"), same, "left").select(F.col("r.doc_id").alias("_id"), F.col("r.text_key").alias("_key"), "_own", "_lines")
    where = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("_key"))
    found = docs.join(gone, where, "left").select(*docs.columns, (F.col("_key").isNotNull() & F.col("_own").isNull()).alias(emptied), F.col("_lines").alias(removed))
    schema = found.drop(removed).withColumn("text", F.col("text").cast("string")).withColumn(removed, F.lit(0)).schema
    text_at = docs.columns.index("text")
    return found.mapInArrow(lambda batches: _without_lines(batches, text_at), schema).select(*docs.columns, removed, emptied)
