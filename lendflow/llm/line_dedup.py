r"""Lines that many documents share, removed by probing sharded perfect-hash tables.

A line's key is the line without white space at its ends and with A to Z in lower case. Keys of at least `min_chars`
characters found in at least `min_docs` documents lose all their lines but those of the largest doc_id that has them.

The keys' 64-bit hashes are counted over all documents. Those found often enough are split into shards by hash; each
shard becomes one row of compact arrays behind a minimal perfect hash (a fingerprint, a document count and the largest
doc_id for each key). The documents' hashes stream past the arrays of their shard, and only hits go back to the texts.

Rows with the same doc_id count as one document. A null doc_id is a document below all others. A null text is one empty
line. Tables may be empty, and other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from lendflow.llm.textarrays import SPACE, TextBlock, distinct, joined, lists, mix, owners, ragged, strings, text_blocks
from lendflow.session import stored

SHARD_KEYS = 1 << 18
#: Copies of each shard's arrays, so that a line that much of the corpus shares isn't probed by one task alone.
COPIES = 8


def _keys(block: TextBlock, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the block's lines with long enough keys, and the keys' hashes."""
    begin, end, _ = block.lines
    solid = np.flatnonzero(~SPACE[block.data])
    a, b = np.searchsorted(solid, begin), np.searchsorted(solid, end)
    line = np.flatnonzero(b > a)
    left, right = solid[a[line]], solid[b[line] - 1] + 1
    characters = np.concatenate([[0], np.cumsum(block.data & 0xC0 != 0x80)])
    long = characters[right] - characters[left] >= min_chars
    return line[long], block.lowered().hashes(left[long], right[long])


def line_keys(text: Column, min_chars: int) -> Column:
    """The different hashes of a text's long lines: array<bigint>."""

    def keys(texts: pa.Array) -> pa.Array:
        made = []
        for block in text_blocks(texts):
            line, hashes = _keys(block, min_chars)
            values, firsts = distinct(hashes, owners(block.lines[2])[line], block.rows)
            made.append(lists(values.view(np.int64), firsts, pa.int64()))
        return joined(made, pa.list_(pa.int64()))

    return F.arrow_udf(keys, T.ArrayType(T.LongType())).asNondeterministic()(text)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: in each level a key that has its place alone keeps it; the others
    go on to the next level. A key's index is the number of places taken before its own."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0] + [int(t.sum()) for t in levels])
        self.ranks = [np.cumsum(t) - t for t in levels]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E37 + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's index, -1 where no place is taken. A key that was not built in may get any index."""
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, taken in enumerate(self.levels):
            place = self._place(keys[rest], level, len(taken))
            hit = taken[place]
            found[rest[hit]] = self.before[level] + self.ranks[level][place[hit]]
            rest = rest[~hit]
        return found


_INDEX = "shard int, copy int, sizes binary, places binary, fingerprints binary, documents binary, last binary"


def _index_shard(rows: pa.Table) -> pa.Table:
    keys = rows["key"].to_numpy().view(np.uint64)
    table = PerfectHash.build(keys)
    at = table.find(keys)
    by_index = lambda values: values[np.argsort(at)].tobytes()
    sizes = np.array([len(t) for t in table.levels], np.int64).tobytes()
    places = b"".join(np.packbits(t).tobytes() for t in table.levels)
    documents = np.minimum(rows["documents"].to_numpy(), 2**32 - 1).astype(np.uint32)
    row = [sizes, places, by_index(keys), by_index(documents), by_index(rows["last"].to_numpy())]
    columns = [pa.array([rows["shard"][0].as_py()] * COPIES, pa.int32()), pa.array(range(COPIES), pa.int32()), *(pa.array([x] * COPIES, pa.binary()) for x in row)]
    return pa.table(columns, [c.split()[0] for c in _INDEX.split(", ")])


class _Arrays:
    def __init__(self, row: dict, min_docs: int):
        sizes, at, levels = np.frombuffer(row["sizes"], np.int64).tolist(), 0, []
        places = np.frombuffer(row["places"], np.uint8)
        for size in sizes:
            levels.append(np.unpackbits(places[at : at + (size + 7) // 8], count=size).astype(bool))
            at += (size + 7) // 8
        self.table = PerfectHash(levels)
        self.keys, self.last = np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["last"], np.int64)
        self.often = np.frombuffer(row["documents"], np.uint32) >= min_docs

    def drops(self, keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
        at = self.table.find(keys)
        return (at >= 0) & (self.keys[at] == keys) & self.often[at] & (self.last[at] != documents)


def shared_lines(docs: DataFrame, doc_id: str, text: str, min_docs: int, min_chars: int) -> DataFrame:
    """The keys that each document loses: doc_id, keys array<bigint>. Documents that lose none are left out."""
    lowest = -(2**63)  # stands for a null doc_id
    found = docs.select(F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(lowest)).alias("doc_id"), F.explode(line_keys(F.col(f"`{text}`"), min_chars)).alias("key"))
    found = stored(found.distinct(), "line-keys")
    often = found.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last")).where(F.col("documents") >= min_docs)
    often = stored(often, "shared-lines")
    shards = often.count() // SHARD_KEYS + 1
    shard = F.pmod(F.hash("key"), F.lit(shards)).alias("shard")
    index = often.select("*", shard).groupBy("shard").applyInArrow(_index_shard, _INDEX)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, place = None, None
        for batch in batches:
            heads = np.flatnonzero(batch["sizes"].is_valid().to_numpy(zero_copy_only=False))
            spots = batch["shard"].to_numpy().astype(np.int64) * COPIES + batch["copy"].to_numpy()
            keys = batch["key"].fill_null(0).to_numpy().view(np.uint64)
            documents = batch["doc_id"].fill_null(0).to_numpy()
            for a, b in zip([0, *heads], [*heads, len(spots)], strict=True):
                if b > a:
                    if a in heads:
                        arrays, place, a = _Arrays(batch.slice(a, 1).to_pylist()[0], min_docs), spots[a], a + 1
                    own = np.flatnonzero(spots[a:b] == place) + a  # other shards without arrays have no frequent key
                    if arrays and len(own):
                        own = own[arrays.drops(keys[own], documents[own])]
                        yield pa.RecordBatch.from_arrays([pa.array(documents[own]), pa.array(keys[own].view(np.int64))], ["doc_id", "key"])

    asked = found.select(shard, F.pmod(F.hash("doc_id"), F.lit(COPIES)).alias("copy"), "key", "doc_id")
    lines = index.unionByName(asked, allowMissingColumns=True).repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("sizes").isNull())
    hits = lines.mapInArrow(probe, "doc_id bigint, key bigint")
    return hits.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


_RESULT = [("text", T.StringType(), pa.string()), ("n_lines", T.LongType(), pa.int64()), ("n_dropped", T.LongType(), pa.int64())]


def _without(min_chars: int):
    def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
        made, row = [], 0
        firsts = np.concatenate([[0], np.cumsum(drops.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        dropped = drops.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        for block in text_blocks(texts):
            begin, end, lines = block.lines
            line, hashes = _keys(block, min_chars)
            mine = slice(firsts[row], firsts[row + block.rows])
            owner = np.repeat(np.arange(block.rows), np.diff(firsts[row : row + block.rows + 1]))
            seed = np.uint64(0xD6E8FEB86659FD93)
            gone = np.isin(hashes + owners(lines)[line].astype(np.uint64) * seed, dropped[mine] + owner.astype(np.uint64) * seed)
            stays = np.ones(len(begin), bool)
            stays[line[gone]] = False
            row_of = owners(lines)
            left = np.flatnonzero(stays)
            # Each line that stays brings its line break, but for the last one of a text.
            final = np.ones(len(left), bool)
            final[:-1] = row_of[left[1:]] != row_of[left[:-1]]
            size = end[left] - begin[left] + ~final
            source = ragged(begin[left], size)
            bytes_ = block.data[np.minimum(source, len(block.data) - 1)] if len(block.data) else block.data
            if len(bytes_):
                bytes_ = bytes_.copy()
                bytes_[np.cumsum(size)[~final] - 1] = 10
            total = np.concatenate([[0], np.cumsum(size)])
            kept = strings(bytes_, total[np.searchsorted(left, lines)])
            n_dropped = np.bincount(row_of[~stays], minlength=block.rows)
            made.append(pa.StructArray.from_arrays([kept, pa.array(np.diff(lines), pa.int64()), pa.array(n_dropped, pa.int64())], [r[0] for r in _RESULT]))
            row += block.rows
        return joined(made, pa.struct([(name, kind) for name, _, kind in _RESULT]))

    return F.arrow_udf(cut, T.StructType([T.StructField(name, kind) for name, kind, _ in _RESULT])).asNondeterministic()


def drop_shared_lines(docs: DataFrame, result: str, doc_id: str = "doc_id", text: str = "text", min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """`docs` with one more column `result`: struct<text: what stays, n_lines: lines before, n_dropped>.

    `result` must not be a column of `docs`.
    """
    drops = shared_lines(docs, doc_id, text, min_docs, min_chars)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(row.alias("doc"), F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(-(2**63))).alias("doc_id"))
    both = rows.join(drops, "doc_id", "left")
    return both.select("doc.*", _without(min_chars)(F.col(f"doc.`{text}`"), F.coalesce("keys", F.array().cast("array<bigint>"))).alias(result))
