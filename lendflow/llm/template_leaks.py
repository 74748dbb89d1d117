"""Benchmark questions found in documents, also where their numbers, names or units were changed.

Numbers, names and units become typed placeholders. Windows of WORDS words of these templates are joined by hash
between benchmark and documents. Where the windows of a document line up with an item, the changed values must also
agree: wherever the item repeats a value, the document repeats the one that stands for it. Windows of the words
themselves, without regard to case, are joined too: they find copies in capitals, whose names don't look like names, and
text that is mostly placeholders. A template window with fewer than LITERALS other words grows until it has them, if the
text does; it stands for all windows inside it. A document leaks an item if at least SHARE of the item's windows are found either way.

Items shorter than a window count as one window of their own length. Null texts have no windows. Rows with the same
doc_id, or none, count as one document. A fixed-size bit filter of the benchmark's windows spares most document windows
the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from lendflow.llm.textarrays import TextBlock, joined, lists, mix, owners, ragged, spans, text_blocks, windows

WORDS, SHARE, LITERALS = 8, 0.5, 4
FILTER_BITS = 1 << 23
#: Words that measure something.
UNITS = "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees".split()
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_CAPITAL = np.isin(np.arange(256), list(range(65, 91)))
_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(12), np.uint64(13)


def _hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([block.hashes(block.starts[:-1], block.starts[1:]) for block in text_blocks(pa.array(words))])


_UNIT_KEYS = np.sort(_hashes(UNITS))


def _folded(block: TextBlock, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word, equal for words that differ only in case."""
    own = block.lowered().hashes(begin, end)
    beyond = np.concatenate([[0], np.cumsum(block.data >= 0x80)])
    wide = np.flatnonzero(beyond[end] > beyond[begin])  # only these need more than A to Z
    if len(wide):
        _, first, same = np.unique(own[wide], return_index=True, return_inverse=True)
        words = b"\n".join(block.data[a:b].tobytes() for a, b in zip(begin[wide[first]], end[wide[first]], strict=True))
        own[wide] = _hashes(words.decode("utf-8", "replace").casefold().split("\n"))[same]
    return own


def _template(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word its template symbol, its own hash and whether it is a slot; and each row's first word."""
    data = block.data
    solid = _WORD[data]
    point = np.flatnonzero((data[1:-1] == 46) | (data[1:-1] == 44)) + 1 if len(data) > 2 else np.zeros(0, int)
    solid[point[_DIGIT[data[point - 1]] & _DIGIT[data[point + 1]]]] = True  # 1,000.5 is one number
    begin, end, firsts = block.runs(solid)
    own = _folded(block, begin, end)
    first = data[begin]
    second = data[np.minimum(begin + 1, len(data) - 1)] if len(data) else first
    accent = (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    third = data[np.minimum(begin + 2, len(data) - 1)] if len(data) else first
    follow = np.where(accent, third, second)
    name = (_CAPITAL[first] | accent) & (end - begin > np.where(accent, 2, 1)) & ~_CAPITAL[follow]
    symbol = np.where(_DIGIT[first], _NUMBER, np.where(name, _NAME, np.where(np.isin(own, _UNIT_KEYS), _UNIT, own)))
    return symbol, own, symbol <= _UNIT, firsts


def _longer(literal: np.ndarray, slot: np.ndarray, firsts: np.ndarray, row: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the windows that grew, to the right or to the left, from WORDS words with too few literals. With
    `whole`, only as many as it takes to cover each text, so that their total length follows the text's."""
    at = np.arange(max(0, len(slot) - WORDS + 1))
    at = at[(at + WORDS <= firsts[row[at] + 1]) & (literal[at + WORDS] - literal[at] < LITERALS)]
    literals = np.flatnonzero(~slot)
    if len(literals) < LITERALS:
        return at[:0], at[:0]
    last, first = literal[at] + LITERALS - 1, literal[at + WORDS] - LITERALS
    end = literals[np.minimum(last, len(literals) - 1)] + 1
    right = (last < len(literals)) & (end <= firsts[row[at] + 1])
    begin = literals[np.maximum(first, 0)]
    left = (first >= 0) & (begin >= firsts[row[at]])
    if whole:
        left &= at + WORDS == firsts[row[at] + 1]
        reach = 0
        for k in np.flatnonzero(right).tolist():
            right[k] = at[k] + WORDS > reach
            reach = end[k] if right[k] else reach
    return np.concatenate([at[right], begin[left]]), np.concatenate([end[right], at[left] + WORDS])


def _windows(block: TextBlock, sizes: list[int], whole: bool, bits: np.ndarray | None) -> pa.Array:
    symbol, own, slot, firsts = _template(block)
    count, row = np.diff(firsts), owners(firsts)
    literal = np.concatenate([[0], np.cumsum(~slot)])
    keys, places, length, exact = [], [], [], []

    def add(key: np.ndarray, at: np.ndarray, size: np.ndarray, plain: bool) -> None:
        key = mix(key + size.astype(np.uint64) * np.uint64(2) + np.uint64(plain))
        if bits is not None:
            place = (key % np.uint64(FILTER_BITS)).astype(np.int64)
            use = (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            key, at, size = key[use], at[use], size[use]
        keys.append(key)
        places.append(at)
        length.append(size)
        exact.append(np.full(len(at), plain))

    for size in (s for s in sizes if s <= WORDS):
        for plain, words in ((True, own), (False, symbol)):
            key, at = windows(words, firsts, size)
            use = count[row[at]] == size if whole and size < WORDS else np.ones(len(at), bool)
            if not plain:
                literals = literal[at + size] - literal[at]
                use &= (literals >= LITERALS) & (literals < size)  # without slots, it is the plain one
            add(key[use], at[use], np.full(int(use.sum()), size), plain)
    begin, end = _longer(literal, slot, firsts, row, whole)
    if not whole:
        known = np.isin(end - begin, sizes)
        begin, end = begin[known], end[known]
    add(spans(symbol, begin, end), begin, end - begin, False)
    keys, places, length, exact = (np.concatenate(x) for x in (keys, places, length, exact))
    order = np.argsort(places, kind="stable")
    keys, places, length, exact = keys[order], places[order], length[order], exact[order]
    slots = np.flatnonzero(slot)
    a = np.searchsorted(slots, places)
    b = np.where(exact, a, np.searchsorted(slots, places + length))
    values = lists(own[slots[ragged(a, b - a)]].view(np.int64), np.concatenate([[0], np.cumsum(b - a)]), pa.int64())
    found = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(places - firsts[row[places]], pa.int32()), pa.array(length, pa.int32()), values], ["key", "place", "size", "slots"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, firsts), pa.int32()), found)


_KIND = pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int32()), ("size", pa.int32()), ("slots", pa.list_(pa.int64()))]))
_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.LongType()), T.StructField("place", T.IntegerType()), T.StructField("size", T.IntegerType()), T.StructField("slots", T.ArrayType(T.LongType()))]))


def template_windows(rows: DataFrame, row_id: str, sizes: list[int], whole: bool = False, bits: np.ndarray | None = None) -> DataFrame:
    """The windows of each text: row_id, key, place, size, slots; those of the words themselves have no slots. With `whole`, only texts of just that length have
    windows shorter than WORDS; with `bits`, only windows that the filter knows are returned."""
    find = F.arrow_udf(lambda texts: joined([_windows(b, sizes, whole, bits) for b in text_blocks(texts)], _KIND), _TYPE).asNondeterministic()
    return rows.select(F.col(row_id), F.explode(find("text")).alias("w")).select(row_id, "w.*")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What documents (doc_id, text) hold of benchmark items (item_id, text), a row for each pair: doc_id, item_id,
    share of the item's windows, and changed: how many of its numbers, names and units have other values."""
    items = template_windows(benchmark, "item_id", list(range(1, WORDS + 1)), whole=True).distinct()
    places = items.select(F.pmod("key", F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct().toPandas()  # at most FILTER_BITS rows
    marked = np.zeros(FILTER_BITS, bool)
    marked[places["bit"].to_numpy(np.int64)] = True
    sizes = [r["size"] for r in items.select("size").distinct().orderBy("size").collect()]  # no more than the longest item has words
    found = template_windows(docs, "doc_id", sizes or [WORDS], bits=np.packbits(marked, bitorder="little"))

    asked = items.select("key", "item_id", F.col("place").alias("item_place"), F.sequence("place", F.col("place") + F.greatest(F.col("size") - WORDS, F.lit(0))).alias("covers"), F.col("slots").alias("item_slots"))
    hits = found.join(asked, "key").withColumn("values", F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b")))
    lined = hits.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.flatten(F.collect_set(F.when(F.size("item_slots") == 0, F.col("covers")))).alias("exact"),
        F.flatten(F.collect_set("covers")).alias("places"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"),
    )
    agree = F.size(F.array_distinct(F.transform("values", lambda v: v["a"]))) == F.size("values")
    changed = F.when(agree, F.size(F.filter("values", lambda v: v["a"] != v["b"]))).otherwise(0)
    whole = lined.select("doc_id", "item_id", F.when(agree, F.col("places")).otherwise(F.col("exact")).alias("places"), changed.alias("changed")).groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"), F.max("changed").alias("changed")
    )
    windows_of = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    share = whole.join(windows_of, "item_id").withColumn("share", F.col("n") / F.col("windows"))
    return share.where(F.col("share") >= SHARE).select("doc_id", "item_id", "share", "changed")
