"""Arrow text columns as flat numpy arrays: words, lines and their 64-bit hashes, a bounded block of rows at a time.

A block holds about two million bytes, or one longer text alone, so memory follows the block and not the batch.
Hashes depend on the bytes alone, never on where a text stands, so they agree between tasks and runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: The bytes that separate words: space and \x09 to \x0D.
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: A to Z in lower case, all other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        n = max(size, BLOCK_BYTES + 2)
        _powers = tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, step)])) for step in (_STEP, _STEP_INVERSE))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBlock:
    """Consecutive rows of a text column: `data` has their bytes, row r is data[starts[r]:starts[r + 1]]."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts, self.rows = data, starts, len(starts) - 1

    def lowered(self) -> TextBlock:
        return TextBlock(LOWER[self.data], self.starts)

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * _power_tables(len(self.data) + 1)[0][: len(self.data)], out=out[1:])
        return out

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each data[begin:end], equal for equal bytes."""
        return mix((self._prefix[end] - self._prefix[begin]) * _power_tables(len(self.data) + 1)[1][begin])

    def runs(self, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end of every run of marked bytes, and for each row (and one past the last) the number of its first run."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = True
        before, after = np.zeros(len(solid), bool), np.zeros(len(solid), bool)
        before[1:], after[:-1] = solid[:-1], solid[1:]
        begin = np.flatnonzero(solid & (~before | edge[:-1]))
        end = np.flatnonzero(solid & (~after | edge[1:])) + 1
        return begin, end, np.searchsorted(begin, self.starts)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end of every word, and each row's first word."""
        return self.runs(~SPACE[self.data])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r"""Begin and end of every \n-separated line, and each row's first line. An empty row has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        rows = np.arange(self.rows)
        firsts = np.searchsorted(breaks, self.starts) + np.arange(self.rows + 1)
        begin = np.empty(firsts[-1], np.int64)
        end = np.empty(firsts[-1], np.int64)
        at = np.arange(len(breaks)) + np.searchsorted(self.starts, breaks, "right") - 1
        begin[firsts[rows]], begin[at + 1] = self.starts[:-1], breaks + 1
        end[firsts[rows + 1] - 1], end[at] = self.starts[1:], breaks
        return begin, end, firsts

    def counts(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each row are marked."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[self.starts[1:]] - total[self.starts[:-1]]


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The rows of a string or binary column in order, in blocks; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + most, "right")) - 1)
        stop = min(stop, len(texts))
        yield TextBlock(data[starts[row] : starts[stop]], starts[row : stop + 1] - starts[row])
        row = stop


def owners(firsts: np.ndarray) -> np.ndarray:
    """The row of every item, from each row's first item."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def windows(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` items within one row, and the number of each run's first item."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k : k + count]
    row = owners(firsts)
    at = np.flatnonzero(row[:count] == row[size - 1 :])
    return mix(total[at]), at


def spans(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run hashes[begin:end] of any length, equal for equal runs."""
    powers, inverse = _power_tables(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[: len(hashes)], dtype=np.uint64)])
    return mix((total[end] - total[begin]) * inverse[begin])


def lists(values: np.ndarray, firsts: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """One list per row of `values`."""
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values, kind))


def joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    """The blocks' results as one column."""
    return pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([], kind)


def ragged(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions begin[0], begin[0] + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(begin - before, lengths) + np.arange(int(lengths.sum()))


def strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Text rows from UTF-8 bytes; bytes that are no UTF-8 become U+FFFD."""
    made = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    try:
        made.validate(full=True)
        return made
    except pa.ArrowInvalid:
        return pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.string())


def distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's different hashes in order, one row after the other, and each row's first. `row` has every hash's row."""
    order = np.argsort(hashes)
    order = order[np.argsort(row[order].astype(np.uint16 if rows < 1 << 16 else np.int64), kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(rows + 1))


class Remembered:
    """Lists of ids by hash, such as the token ids of words met before. It starts anew once it holds `most` lists."""

    def __init__(self, most: int = 1 << 20):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.hashes, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        if len(self.hashes) > self.most:
            self.clear()
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def add(self, hashes: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        """`hashes` in order, and not yet here."""
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(count) - count)
        self.count, self.hashes = np.insert(self.count, at, count), np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        return self.start[at], self.count[at]


def digests(data: np.ndarray, starts: np.ndarray) -> list[str]:
    """The SHA-256 of every row data[starts[r]:starts[r + 1]], in hex."""
    view = memoryview(np.ascontiguousarray(data)).cast("B")
    return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]


def id_digests(ids: np.ndarray, starts: np.ndarray) -> list[str]:
    """The SHA-256 of every row's ids in decimal, with commas between them."""
    values, which = np.unique(ids, return_inverse=True)
    spelled = [f"{v},".encode() for v in values.tolist()]
    length = np.array([len(s) for s in spelled], np.int64)
    size, begin = length[which], (np.cumsum(length) - length)[which]
    total = np.concatenate([[0], np.cumsum(size)])[starts]
    text = np.frombuffer(b"".join(spelled), np.uint8)[ragged(begin, size)]
    commas = np.diff(total) > 0  # the last comma of a row does not count
    view = memoryview(text).cast("B") if len(text) else memoryview(b"")
    return [hashlib.sha256(view[a : b - c]).hexdigest() for a, b, c in zip(total[:-1].tolist(), total[1:].tolist(), commas.tolist(), strict=True)]


def round_trips(encode: Callable[[pa.Array], pa.Array], decode: Callable[[pa.Array], pa.Array], most: int = BLOCK_BYTES) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to the count and digest of their ids and the digest of what the ids decode to. Ids and decoded
    texts of about `most` bytes of text are held at a time; a null counts as an empty text."""

    def trips(texts: pa.Array) -> pa.Array:
        counts, coded, back, row = [], [], [], 0
        for block in text_blocks(texts, most):
            ids = encode(texts.slice(row, block.rows))
            firsts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            counts.append(np.diff(firsts))
            coded += id_digests(ids.flatten().to_numpy(zero_copy_only=False), firsts)
            for part in text_blocks(decode(ids), most):
                back += digests(part.data, part.starts)
            row += block.rows
        n = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(back, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return trips
