"""Byte strings of MATCH bytes that occur more than once in a corpus, found by sorting suffixes column by column.

Every window of MATCH bytes belongs to the smallest hash of its GRAM-byte strings. Equal windows have the same smallest
hash, so the stretches of text with one hash ("pieces") only need to be compared with each other. A hash whose pieces
are all equal repeats whole; one with a single piece repeats only where the piece repeats itself. The others are collected, each different piece once
with its number, and `repeated_windows` sorts all their suffixes at once: each round puts one more symbol of every piece
in front and inserts it into the collection's Burrows-Wheeler transform and its array of common prefixes, in one pass
over both. Neighbours with a common prefix of MATCH bytes are repeats.

Matches never cross documents. Null texts are empty. Rows that repeat a document count as further occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from lendflow.llm.textarrays import TextBlock, joined, owners, ragged, text_blocks
from lendflow.session import stored

MATCH, GRAM = 200, 40
_SPAN = MATCH - GRAM + 1
#: Pieces that are sorted together, about, and pieces of one task.
COLLECTION, TASK_PIECES = 400, 4000
#: Different pieces of one hash; where there are more, their windows are counted one by one, by hash, all over the cluster.
SORTED_TOGETHER = 20_000


def _pieces(block: TextBlock) -> pa.Array:
    last = np.diff(block.starts) - MATCH  # last start of a window in each row
    grams = len(block.data) - GRAM + 1
    kind = ["key", "digest", "begin", "end", "again"]
    if grams < _SPAN or last.max() < 0:
        empty = pa.StructArray.from_arrays([pa.array([], pa.int64())] * 2 + [pa.array([], pa.int32())] * 2 + [pa.array([], pa.bool_())], kind)
        return pa.ListArray.from_arrays(pa.array(np.zeros(block.rows + 1), pa.int32()), empty)
    at = np.arange(grams)
    hashes = least = block.hashes(at, at + GRAM)
    width = 1
    while 2 * width <= _SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (_SPAN - width)], least[_SPAN - width :])

    rows = np.flatnonzero(last >= 0)
    starts = ragged(block.starts[rows], last[rows] + 1)
    keys = least[starts]
    first = np.zeros(len(starts), bool)
    first[np.cumsum(last[rows] + 1) - last[rows] - 1] = True
    first[1:] |= keys[1:] != keys[:-1]
    begin = np.flatnonzero(first)
    length = np.diff(np.append(begin, len(starts)))
    cuts = -(-length // _SPAN)  # text that repeats itself can keep one hash for long
    begin = np.repeat(begin, cuts) + ragged(np.zeros(len(cuts), np.int64), cuts) * _SPAN
    end = np.append(begin[1:], len(starts))
    left, right = starts[begin], starts[end - 1] + 1
    row = np.searchsorted(block.starts, left, "right") - 1
    digest = block.hashes(left, right + MATCH - 1)
    base = block.starts[row]

    # Equal windows within one piece make its hash appear twice: where one window begins and where another ends.
    lowest = np.zeros(grams, bool)
    lowest[: len(least)] = hashes[: len(least)] == least
    lowest[_SPAN - 1 :] |= hashes[_SPAN - 1 :] == least
    spots = np.flatnonzero(lowest)
    near = np.searchsorted(spots, left), np.searchsorted(spots, right + _SPAN - 1)
    piece = np.repeat(np.arange(len(left)), near[1] - near[0])
    same = hashes[spots[ragged(near[0], near[1] - near[0])]] == keys[begin][piece]
    again = np.bincount(piece[same], minlength=len(left)) > 1
    columns = [pa.array(keys[begin].view(np.int64)), pa.array(digest.view(np.int64)), pa.array(left - base, pa.int32()), pa.array(right - base, pa.int32()), pa.array(again)]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(block.rows + 1)), pa.int32()), pa.StructArray.from_arrays(columns, kind))


_RANGE = T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())])
_PIECE = T.StructType([T.StructField("key", T.LongType()), T.StructField("digest", T.LongType()), *_RANGE.fields, T.StructField("again", T.BooleanType())])
_PIECES = pa.list_(pa.struct([("key", pa.int64()), ("digest", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("again", pa.bool_())]))


@F.arrow_udf(T.ArrayType(_PIECE))
def _find_pieces(texts: pa.Array) -> pa.Array:
    return joined([_pieces(b) for b in text_blocks(texts)], _PIECES)


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _cut_pieces(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    made = []
    for text, spans in zip(texts, ranges, strict=True):
        data = text.as_py().encode()
        made.append([data[s["begin"] : s["end"] + MATCH - 1] for s in spans.as_py()])
    return pa.array(made, pa.list_(pa.binary()))


_find_pieces, _cut_pieces = _find_pieces.asNondeterministic(), _cut_pieces.asNondeterministic()


def _widened(values: np.ndarray, old: np.ndarray) -> np.ndarray:
    """`values` in the marked places of a longer array; the other places are still to be filled."""
    wide = np.empty(len(old), values.dtype)
    wide[old] = values
    return wide


def repeated_windows(data: np.ndarray, starts: np.ndarray, times: np.ndarray, match: int = MATCH) -> np.ndarray:
    """Marks each byte of the strings data[starts[i]:starts[i + 1]] where a string of `match` bytes begins that occurs
    more than once; string i counts times[i] times. `match` is below 255, and there are fewer than 2^24 bytes and strings."""
    if not len(data):
        return np.zeros(0, bool)
    size = np.diff(starts)
    count = len(size)
    low = np.uint32((1 << 24) - 1)
    active = np.flatnonzero(size)
    suffix = starts[1:].astype(np.int32)  # where each suffix begins, in the suffixes' order; the empty ones come first
    common = np.zeros(count + 1, np.uint8)  # the prefix that each suffix shares with the one before it, up to 255
    # The transform: the symbol before each suffix and the suffix's place, in order. A suffix's successor, the one that
    # is longer by this symbol, has the same order among all successors.
    keys = data[suffix[active] - 1].astype(np.uint32) << 24 | active.astype(np.uint32)
    order = np.argsort(keys)
    before, own = keys[order], np.empty(len(active), np.int64)
    own[order] = np.arange(len(active))
    at = active
    while len(active):
        order = np.argsort(at)
        active, at, own = active[order], at[order], own[order]

        # What a new suffix shares with its neighbours is one more than what lies between their tails.
        left, right = before[np.maximum(own - 1, 0)], before[np.minimum(own + 1, len(before) - 1)]
        has_left = (own > 0) & (left >> 24 == before[own] >> 24)
        has_right = (own + 1 < len(before)) & (right >> 24 == before[own] >> 24)
        tail = at + 1
        first, last = np.where(has_left, (left & low).astype(np.int64) + 1, tail), np.where(has_right, (right & low).astype(np.int64) + 1, tail)
        bounds = np.stack([first, tail, tail, last], 1).reshape(-1)
        shared = np.minimum.reduceat(common, np.minimum(bounds, len(common) - 1))  # in order of place, so the gaps between cost one pass
        with_left = np.where(has_left, np.minimum(shared[0::4], 254) + 1, 0)
        with_right = np.where(has_right, np.minimum(shared[2::4], 254) + 1, 0)

        new = count + own
        old = np.ones(len(suffix) + len(active), bool)
        old[new] = False
        fresh = suffix[at] - 1
        moved = np.flatnonzero(old).astype(np.uint32)
        suffix, common = _widened(suffix, old), np.append(_widened(common[:-1], old), np.uint8(0))
        common[new[has_right] + 1] = with_right[has_right]
        suffix[new], common[new] = fresh, with_left

        places = before & low
        before -= places
        before += moved[places]
        more = fresh > starts[active]
        active, at = active[more], new[more]
        keys = data[fresh[more] - 1].astype(np.uint32) << 24 | at.astype(np.uint32)
        order = np.argsort(keys)
        active, at, keys = active[order], at[order], keys[order]
        own = np.searchsorted(before, keys) + np.arange(len(keys))
        old = np.ones(len(before) + len(keys), bool)
        old[own] = False
        before = _widened(before, old)
        before[own] = keys

    string = np.searchsorted(starts, suffix, "right") - 1
    string = np.minimum(string, count - 1)
    run = np.cumsum(common[:-1] < match)
    long = starts[string + 1] - suffix >= match
    often = np.bincount(run[long], times[string[long]], minlength=int(run[-1]) + 1 if len(run) else 1) > 1
    marks = np.zeros(len(data), bool)
    marks[suffix[long][often[run[long]]]] = True
    return marks


def _trimmed(block: TextBlock, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces that may repeat, and where the part of each begins and ends that holds all windows whose hash occurs more
    than once. Equal windows have equal hashes, so nothing that repeats is cut off."""
    count = np.diff(block.starts) - MATCH + 1
    at = ragged(block.starts[:-1], count)
    piece = np.repeat(np.arange(block.rows), count)
    _, same = np.unique(block.hashes(at, at + MATCH), return_inverse=True)
    often = np.flatnonzero(np.bincount(same, times[piece])[same] > 1)
    left = np.flatnonzero(np.diff(piece[often], prepend=-1))
    right = np.append(left[1:], len(often)) - 1
    return piece[often[left]], at[often[left]], at[often[right[: len(left)]]] + MATCH


def _sort_collection(rows: pa.Table) -> pa.Table:
    """Repeated windows of pieces (key, digest, times, content), as ranges from, to in each piece. Pieces with different
    keys have no window in common, so they are sorted some keys at a time."""
    rows = rows.sort_by("key").combine_chunks()
    keys = rows["key"].to_numpy()
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    cuts = np.append(heads[np.append(True, heads[1:] // COLLECTION != heads[:-1] // COLLECTION)], len(keys))
    made = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = rows.slice(a, b - a)
        (block,) = text_blocks(part["content"], most=1 << 62)
        piece, left, right = _trimmed(block, part["times"].to_numpy())
        skipped = left - block.starts[piece]
        block = TextBlock(block.data[ragged(left, right - left)], np.concatenate([[0], np.cumsum(right - left)]))
        marks = repeated_windows(block.data, block.starts, part["times"].to_numpy()[piece])
        edge = np.zeros(len(marks) + 1, np.int8)
        edge[:-1] += marks
        edge[1:] -= marks
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)  # a piece's last bytes begin no window, so runs end within it
        row = np.searchsorted(block.starts, begin, "right") - 1
        base = block.starts[row] - skipped[row]
        row = piece[row]
        made.append(pa.table({"key": part["key"].take(row), "digest": part["digest"].take(row), "from": pa.array(begin - base, pa.int32()), "to": pa.array(end - base, pa.int32())}))
    return pa.concat_tables(made)


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
def _window_hashes(contents: pa.Array) -> pa.Array:
    made = []
    for block in text_blocks(contents):
        count = np.diff(block.starts) - MATCH + 1
        at = ragged(block.starts[:-1], count)
        both = block.hashes(at, at + MATCH // 2), block.hashes(at + MATCH // 2, at + MATCH)
        items = pa.StructArray.from_arrays([pa.array(h.view(np.int64)) for h in both], ["a", "b"])
        made.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), items))
    return joined(made, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def _count_windows(pieces: DataFrame) -> DataFrame:
    """As `_sort_collection`, for hashes with very many different pieces: equal windows are counted by their hashes."""
    windows = pieces.select("key", "digest", "times", F.posexplode(_window_hashes.asNondeterministic()("content")).alias("from", "w"))
    often = windows.groupBy("w").agg(F.sum("times").alias("n")).where("n > 1").select("w")
    return windows.join(often, "w").select("key", "digest", "from", (F.col("from") + 1).alias("to"))


def repeats(docs: DataFrame) -> DataFrame:
    """Where repeated windows begin in `docs` (row_key, text), for each row_key: ranges array<struct<begin, end>>. A
    row_key stands for one text; texts without repeats are left out."""
    pieces = docs.where(F.octet_length("text") >= MATCH).select("row_key", F.explode(_find_pieces("text")).alias("p")).select("row_key", "p.*")
    groups = pieces.groupBy("key").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.max("again").alias("again")).where("n > 1 OR again")
    found = stored(pieces.drop("again").join(groups.select("key", F.expr("low != high OR n = 1").alias("mixed")), "key"), "repeated-pieces")

    mixed = found.where("mixed")
    different = mixed.groupBy("key", "digest").agg(F.min(F.struct("row_key", "begin", "end")).alias("at"), F.count("*").alias("times"))
    different = stored(different.select("key", "digest", "times", "at.*"), "different-pieces")
    wanted = different.groupBy("row_key").agg(F.collect_list(F.struct("key", "digest", "times", "begin", "end")).alias("pieces"))
    texts = wanted.join(docs, "row_key")
    texts = texts.select("pieces", _cut_pieces("text", F.transform("pieces", lambda p: F.struct(p["begin"].alias("begin"), p["end"].alias("end")))).alias("contents"))
    texts = texts.select(F.explode(F.arrays_zip("pieces", "contents")).alias("p")).select("p.pieces.key", "p.pieces.digest", "p.pieces.times", F.col("p.contents").alias("content"))
    crowded = different.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > SORTED_TOGETHER).select("key", F.lit(True).alias("crowded"))
    texts = stored(texts.dropDuplicates(["key", "digest"]).join(crowded, "key", "left"), "piece-texts")
    bins = texts.count() // TASK_PIECES + 1
    dealt = texts.where("crowded IS NULL").withColumn("bin", F.pmod(F.hash("key"), F.lit(bins))).repartition(bins, "bin")  # small but costly, so not to be merged
    sorted_ = dealt.groupBy("bin").applyInArrow(_sort_collection, "key bigint, digest bigint, from int, to int")
    marks = sorted_.unionByName(_count_windows(texts.where("crowded")))

    some = mixed.join(marks, ["key", "digest"]).select("row_key", (F.col("begin") + F.col("from")).alias("begin"), (F.col("begin") + F.col("to")).alias("end"))
    ranges = found.where("NOT mixed").select("row_key", "begin", "end").unionByName(some)
    return ranges.groupBy("row_key").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))


_RESULT = [("kept", T.BinaryType(), pa.binary()), ("n_bytes", T.LongType(), pa.int64()), ("n_removed", T.LongType(), pa.int64()), ("n_spans", T.LongType(), pa.int64())]


@F.arrow_udf(T.StructType([T.StructField(name, kind) for name, kind, _ in _RESULT]))
def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    made, row = [], 0
    spots = ranges.flatten()
    firsts = np.concatenate([[0], np.cumsum(ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    begins, ends = (spots.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    for block in text_blocks(texts):
        mine = slice(firsts[row], firsts[row + block.rows])
        base = np.repeat(block.starts[:-1], np.diff(firsts[row : row + block.rows + 1]))
        depth = np.zeros(len(block.data) + 1, np.int64)
        np.add.at(depth, begins[mine] + base, 1)
        np.add.at(depth, ends[mine] + base + MATCH - 1, -1)
        gone = np.cumsum(depth[:-1]) > 0
        spans = block.runs(gone)[2]
        removed = block.counts(gone)
        sizes = np.diff(block.starts)
        kept = pa.Array.from_buffers(pa.binary(), block.rows, [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes - removed)]).astype(np.int32)), pa.py_buffer(block.data[~gone])])
        made.append(pa.StructArray.from_arrays([kept, pa.array(sizes), pa.array(removed), pa.array(np.diff(spans), pa.int64())], [r[0] for r in _RESULT]))
        row += block.rows
    return joined(made, pa.struct([(name, kind) for name, _, kind in _RESULT]))


def cut_repeats(docs: DataFrame, result: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one more column `result`: struct<kept: the remaining bytes, n_bytes, n_removed, n_spans>.

    All bytes covered by a string of MATCH bytes that also begins elsewhere in the corpus are removed, the first
    occurrence too. `result` must not be a column of `docs`.
    """
    row_key = F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    found = repeats(docs.select(row_key.alias("row_key"), F.col(f"`{text}`").alias("text")))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row_key.alias("row_key"))
    both = rows.join(found, "row_key", "left")
    return both.select("doc.*", _cut.asNondeterministic()(F.col(f"doc.`{text}`"), F.coalesce("ranges", F.array().cast("array<struct<begin: int, end: int>>"))).alias(result))
