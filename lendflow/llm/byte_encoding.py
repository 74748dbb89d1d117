r"""Byte-level BPE encoding and decoding with the tokenizers library, over whole Arrow columns.

A vocabulary is a list of byte strings with ranks. The library works on characters, so each of the 256 bytes stands for one
printable character on the way in, and the table is reversed on the way out.

White space that follows something else always begins a new match of the split pattern, so texts are cut there, and each
different segment is split and encoded once and remembered. Ids are those of the tiktoken library for the same ranks,
without special tokens: a match that is a piece itself is one id, and of all pairs the lowest rank joins first.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, functions as F, types as T
from tokenizers import models

from lendflow.llm.textarrays import SPACE, Remembered, TextBlock, joined, lists, ragged, strings, text_blocks

#: How texts are split before pairs are joined, unless the caller says otherwise.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others for those from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)]


class Vocabulary:
    """The library's model for one list of ranks, and the bytes of every id."""

    def __init__(self, ranks: bytes, pattern: str):
        pieces = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        characters = byte_characters()
        self.characters = dict(enumerate(characters))
        spelled = {piece: "".join(characters[b] for b in piece) for piece in pieces}
        merges = []
        for piece, rank in sorted(pieces.items(), key=lambda x: x[1]):
            halves = [(piece[:k], piece[k:]) for k in range(1, len(piece)) if pieces.get(piece[:k], rank) < rank and pieces.get(piece[k:], rank) < rank]
            merges += [(spelled[a], spelled[b]) for a, b in sorted(halves, key=lambda h: (pieces[h[0]], pieces[h[1]]))]
        self.model = models.BPE(vocab={spelled[p]: r for p, r in pieces.items()}, merges=merges, ignore_merges=True)
        self.pattern = regex.compile(pattern)
        self.memory = Remembered()

        of_character = {c: b for b, c in enumerate(characters)}
        size = max(pieces.values()) + 1
        raw = [b""] * size
        for text, rank in ((spelled[p], r) for p, r in pieces.items()):
            raw[rank] = bytes(of_character[c] for c in text)
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        self.length = np.array([len(r) for r in raw], np.int64)
        self.start = np.cumsum(self.length) - self.length

    def encode(self, segment: bytes) -> list[int]:
        found = self.pattern.findall(segment.decode("utf-8"))
        return [token.id for match in found for token in self.model.tokenize(match.encode().decode("latin-1").translate(self.characters))]

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.start[ids], self.length[ids])]


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(ranks, pattern)


def _segments(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the segments: each row is cut before ASCII white space that follows no white space."""
    data = block.data
    cut = np.zeros(len(data) + 1, bool)
    after = SPACE[data[1:]] & ~SPACE[data[:-1]]
    # Other white space ends in these bytes: U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000. Nothing is cut behind it.
    wide = (data[:-1] >= 0x80) & np.isin(np.concatenate([[0], data[:-2]]).astype(np.uint8)[: len(data) - 1], [0xC2, 0x9A, 0x80, 0x81])
    cut[1:-1] = after & ~wide
    cut[block.starts] = True
    begin = np.flatnonzero(cut[:-1])
    return begin, np.append(begin[1:], len(data))


def _encode_block(v: Vocabulary, block: TextBlock) -> pa.Array:
    if not len(block.data):
        return lists(np.zeros(0, np.int32), np.zeros(block.rows + 1, np.int64), pa.int32())
    begin, end = _segments(block)
    hashes, first, same = np.unique(block.hashes(begin, end), return_index=True, return_inverse=True)
    new = ~v.memory.has(hashes)
    if new.any():
        text = block.data.tobytes()
        found = [v.encode(text[a:b]) for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist(), strict=True)]
        v.memory.add(hashes[new], np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64))
    start, count = v.memory.find(hashes)
    total = np.concatenate([[0], np.cumsum(count[same])])
    return lists(v.memory.ids[ragged(start[same], count[same])], total[np.searchsorted(begin, block.starts)], pa.int32())


def encoder(ranks: bytes, pattern: str = PATTERN):
    """A function from an Arrow column of texts to their ids. `ranks` is the content of a .tiktoken file."""
    return lambda texts: joined([_encode_block(_vocabulary(ranks, pattern), b) for b in text_blocks(texts)], pa.list_(pa.int32()))


def decoder(ranks: bytes, pattern: str = PATTERN):
    """A function from an Arrow column of id lists to their texts. Bytes of a character that the list holds only in part
    become U+FFFD."""

    def decode_ids(rows: pa.Array) -> pa.Array:
        v, made, step = _vocabulary(ranks, pattern), [], 2048
        for at in range(0, len(rows), step):
            part = rows.slice(at, step)
            ids = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(part).fill_null(0).to_numpy(zero_copy_only=False))])
            made.append(strings(v.bytes_of(ids), np.concatenate([[0], np.cumsum(v.length[ids])])[starts]))
        return joined(made, pa.string())

    return decode_ids


def encode(texts: Column, ranks_file: str, pattern: str = PATTERN) -> Column:
    """The ids of each text: array<int>. A null or empty text has no ids."""
    return F.arrow_udf(encoder(Path(ranks_file).read_bytes(), pattern), T.ArrayType(T.IntegerType())).asNondeterministic()(texts)


def decode(ids: Column, ranks_file: str) -> Column:
    """The text of each list of ids; null and empty lists give an empty text."""
    return F.arrow_udf(decoder(Path(ranks_file).read_bytes()), T.StringType()).asNondeterministic()(ids)


def offsets(ids: Column, ranks_file: str) -> Column:
    """Where each id stands in the text that the list decodes to: array<struct<start: int, end: int>>, in characters.

    An id that holds only some bytes of a character counts that character as its own, so neighbours may share one.
    """
    ranks = Path(ranks_file).read_bytes()

    def places(rows: pa.Array) -> pa.Array:
        v = _vocabulary(ranks, PATTERN)
        flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        data, stop = v.bytes_of(flat), np.cumsum(v.length[flat])
        leads = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        begin = stop - v.length[flat]
        inside = np.append(data & 0xC0 == 0x80, False)[begin]
        before = np.repeat(leads[np.append(begin, len(data))[firsts[:-1]]], np.diff(firsts))
        pair = pa.StructArray.from_arrays([pa.array(leads[begin] - inside - before, pa.int32()), pa.array(leads[stop] - before, pa.int32())], ["start", "end"])
        return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pair)

    return F.arrow_udf(places, "array<struct<start: int, end: int>>").asNondeterministic()(ids)
