"""SentencePiece BPE encoding and decoding as numpy merge rounds over whole blocks of text.

The model is a BPE model with byte fallback that leaves text as it is but for spaces. Its pieces hold spaces only at
their start, so a text falls into segments that merge on their own; each distinct segment is encoded once and remembered.
All segments merge together: a round finds the lowest pair rank of every segment, joins those pairs from the left and
closes the gaps, until no pair is left.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, functions as F, types as T

from lendflow.llm.textarrays import Remembered, TextBlock, joined, lists, ragged, strings, text_blocks

_NONE = np.int32(2**31 - 1)
_MARK = "▁"  # stands for a space in pieces


class Vocabulary:
    """Tables of one model: symbols of characters, ranks and results of pairs, bytes of every piece."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "  ﬁ Å\t x "
        if sp.decode(sp.encode(probe)) != probe:
            raise ValueError("the model changes texts before it encodes them; only models that keep them are supported")
        ids = range(sp.get_piece_size())
        pieces = {sp.id_to_piece(i): i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        if any(_MARK in p.lstrip(_MARK) for p in pieces):
            raise ValueError("the model has pieces with spaces inside; such pieces join words and aren't supported")
        _, ranks = np.unique([-sp.get_score(i) for i in pieces.values()], return_inverse=True)
        rank = dict(zip(pieces, ranks.tolist(), strict=True))

        symbols = dict(pieces)
        for piece in pieces:
            for c in piece:
                symbols.setdefault(c, len(ids) + len(symbols))  # a character that is no piece but may join one
        self.width = len(ids) + len(symbols) + 1
        self.of_character = np.full(0x110000, -1, np.int32)
        for c, i in symbols.items():
            if len(c) == 1:
                self.of_character[ord(c)] = i
        pairs, early = {}, set()
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                if (a := piece[:k]) in symbols and (b := piece[k:]) in symbols:
                    pairs[symbols[a] * self.width + symbols[b]] = (rank[piece], i)
                    early.update(rank[x] for x in (a, b) if len(x) > 1 and rank[x] >= rank[piece])
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_rank = np.array([pairs[p][0] for p in self.pairs.tolist()], np.int32)
        self.pair_piece = np.array([pairs[p][1] for p in self.pairs.tolist()], np.int32)
        # Joining a piece of these ranks can open a pair that comes before the segment's other pairs of the same rank.
        self.one_by_one = np.zeros(int(ranks.max(initial=0)) + 1, bool)
        self.one_by_one[list(early)] = True
        self.splits_at_newline = not any("\n" in p for p in pieces if len(p) > 1)

        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.is_piece = np.zeros(self.width, bool)
        self.is_piece[list(pieces.values())] = True
        raw = [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) else b" \xe2\x81\x87 " if sp.is_unknown(i) else sp.id_to_piece(i).replace(_MARK, " ").encode() for i in ids]
        self.piece_bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.piece_length = np.array([len(r) for r in raw], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.memory = Remembered()
        self.opens_with_space = np.array([r[:1] == b" " and not sp.is_unknown(i) for i, r in zip(ids, raw, strict=True)])

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_rank[at], _NONE), np.where(known, self.pair_piece[at], -1)


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def merge(vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join pairs within each segment until none is left. Symbols below 0 join nothing and stay. Returns the remaining
    symbols, in order, and how many each segment has."""
    segment = np.repeat(np.arange(len(lengths)), lengths)
    kept_symbols, kept_segments, kept_order = [], [], []
    rank, piece = np.full(len(symbols), _NONE), np.full(len(symbols), -1, np.int32)
    inner = np.flatnonzero(segment[:-1] == segment[1:])
    rank[inner], piece[inner] = vocabulary.look_up(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        sizes = np.diff(np.append(starts, len(symbols)))
        lowest = np.minimum.reduceat(rank, starts)
        done = np.repeat(lowest == _NONE, sizes)
        if done.any():
            kept_symbols.append(symbols[done])
            kept_segments.append(segment[done])
            symbols, segment, rank, piece = (x[~done] for x in (symbols, segment, rank, piece))
            continue
        hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
        fresh = np.concatenate([[True], segment[hit[1:]] != segment[hit[:-1]]])
        run = np.maximum.accumulate(np.where(fresh | np.concatenate([[True], np.diff(hit) != 1]), hit, 0))
        hit = hit[np.where(vocabulary.one_by_one[rank[hit]], fresh, (hit - run) % 2 == 0)]
        symbols[hit] = piece[hit]
        stay = np.ones(len(symbols), bool)
        stay[hit + 1] = False
        at = np.cumsum(stay)[hit] - 1
        symbols, segment, rank, piece = (x[stay] for x in (symbols, segment, rank, piece))
        near = np.concatenate([at, at[at > 0] - 1])
        last = near == len(symbols) - 1
        last[~last] = segment[near[~last]] != segment[near[~last] + 1]
        rank[near[last]] = _NONE
        near = near[~last]
        rank[near], piece[near] = vocabulary.look_up(symbols[near], symbols[near + 1])
    if not kept_symbols:
        return symbols, np.zeros(len(lengths), np.int64)
    segment = np.concatenate(kept_segments)
    order = np.argsort(segment, kind="stable")
    return np.concatenate(kept_symbols)[order], np.bincount(segment, minlength=len(lengths))


def _encode_block(vocabulary: Vocabulary, block: TextBlock) -> pa.Array:
    data = block.data
    if not len(data):
        return lists(np.zeros(0, np.int32), np.zeros(block.rows + 1, np.int64), pa.int32())
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    if vocabulary.splits_at_newline:
        line_end = np.flatnonzero(data == 10)
        cut[line_end] = cut[line_end + 1] = True
    cut[block.starts] = True
    begin = np.flatnonzero(cut[:-1])
    end = np.append(begin[1:], len(data))
    hashes, first, same = np.unique(block.hashes(begin, end), return_index=True, return_inverse=True)
    memory = vocabulary.memory
    new = ~memory.has(hashes)
    if new.any():
        memory.add(hashes[new], *_encode_segments(vocabulary, data, begin[first[new]], end[first[new]]))
    start, count = memory.find(hashes)
    total = np.concatenate([[0], np.cumsum(count[same])])
    return lists(memory.ids[ragged(start[same], count[same])], total[np.searchsorted(begin, block.starts)], pa.int32())


def _encode_segments(vocabulary: Vocabulary, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every data[begin:end], one segment after the other, and how many each has."""
    size = end - begin
    own = data[ragged(begin, size)]
    lead = own & 0xC0 != 0x80
    characters = np.frombuffer(own.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    characters = np.where(characters == 0x20, ord(_MARK), characters)
    lengths = np.add.reduceat(lead, np.cumsum(size) - size, dtype=np.int64)
    known = vocabulary.of_character[characters]
    symbols, counts = merge(vocabulary, np.where(known < 0, -1 - characters.astype(np.int64), known), lengths)

    # What is no piece becomes a piece for each of its bytes.
    strange = np.flatnonzero((symbols < 0) | ~vocabulary.is_piece[np.maximum(symbols, 0)])
    if len(strange):
        names = {v: k for k, v in enumerate(vocabulary.of_character.tolist()) if v >= 0} if (symbols[strange] >= 0).any() else {}
        values, which = np.unique(symbols[strange], return_inverse=True)
        spelled = [chr(-1 - v if v < 0 else names[v]).encode() for v in values.tolist()]
        table, long = np.frombuffer(b"".join(spelled), np.uint8), np.array([len(s) for s in spelled], np.int64)
        width = np.ones(len(symbols), np.int64)
        width[strange] = long[which]
        owner = np.repeat(np.arange(len(counts)), counts)
        target = np.cumsum(width) - width
        spread = np.repeat(symbols, width)
        spread[ragged(target[strange], long[which])] = vocabulary.byte_ids[table[ragged((np.cumsum(long) - long)[which], long[which])]]
        symbols, counts = spread, np.bincount(owner, weights=width, minlength=len(counts)).astype(np.int64)

    return symbols.astype(np.int32), counts


def encoder(model: bytes):
    """A function from an Arrow column of texts to their ids."""

    def encode_texts(texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.fill_null(""), _MARK, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        return joined([_encode_block(_vocabulary(model), b) for b in text_blocks(texts)], pa.list_(pa.int32()))

    return encode_texts


def decoder(model: bytes):
    """A function from an Arrow column of id lists to their texts."""

    def decode_ids(rows: pa.Array) -> pa.Array:
        v = _vocabulary(model)
        rows = rows.fill_null([]) if rows.null_count else rows
        made, step = [], 2048
        for at in range(0, len(rows), step):
            part = rows.slice(at, step)
            ids = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(part).to_numpy(zero_copy_only=False))]).astype(np.int64)
            begin, length = v.piece_start[ids], v.piece_length[ids].copy()
            seen = np.concatenate([[0], np.cumsum(length > 0)])
            first = np.searchsorted(seen, seen[starts[:-1]] + 1) - 1  # each row's first piece with text
            first = first[(first < starts[1:]) & (first < len(ids))]
            first = first[v.opens_with_space[ids[first]]]
            begin[first] += 1
            length[first] -= 1
            made.append(strings(v.piece_bytes[ragged(begin, length)], np.concatenate([[0], np.cumsum(length)])[starts]))
        return joined(made, pa.string())

    return decode_ids


def encode(texts: Column, model_file: str) -> Column:
    """The ids of each text, as the sentencepiece library encodes it without begin or end ids: array<int>.

    A null or empty text has no ids. Ids are the same whatever stands in other rows.
    """
    kind = T.ArrayType(T.IntegerType())
    return F.arrow_udf(encoder(Path(model_file).read_bytes()), kind).asNondeterministic()(texts)


def count(texts: Column, model_file: str) -> Column:
    """The number of ids of each text, as `encode` gives them."""
    encode_texts = encoder(Path(model_file).read_bytes())
    return F.arrow_udf(lambda part: encode_texts(part).value_lengths(), T.IntegerType()).asNondeterministic()(texts)


def decode(ids: Column, model_file: str) -> Column:
    """The text of each list of ids; null and empty lists give an empty text."""
    return F.arrow_udf(decoder(Path(model_file).read_bytes()), T.StringType()).asNondeterministic()(ids)
