r"""Phrases of two or three words that stand together more often than their words suggest, for each language.

A to Z count in lower case. Texts are cut into pieces at . , ; : ! ? and line breaks, and pieces into words at spaces and
tabs; a phrase lies within one piece. Every word begins a suffix of up to three words. Suffixes are routed by their first
two words to buckets of about half a million, equal ones that stand near each other as one with a count. In its bucket, a multikey
three-way quicksort moves pointers to suffixes: by the first word, then within equal ones by the second, then by the
third. The size of an equal partition is the phrase's count. A partition with fewer suffixes than a phrase needs is
abandoned. The sort works on all partitions of a bucket at once, one pivot each.

A word is hot if it occurs more often than a bucket is to hold. Phrases that begin with two hot words are spread by all
three words, so no pair of words can fill a bucket. There are at most as many hot words as buckets.

Words travel as 64-bit hashes; the job stops with an error if two words ever share one. A null text has no words, and rows
without a language form the language `und`. Repeated rows count each time. An empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lendflow.llm.textarrays import SPACE, TextBlock, mix, owners, ragged, strings, text_blocks
from lendflow.session import stored

BUCKET_WORDS = 1 << 19
#: Suffixes that are compared, and blocks whose words are added up, before they leave their task.
ROUTED_TOGETHER = 1 << 20
COUNTED_TOGETHER = 8
#: The bytes that end a piece; space and tab only end a word.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_KEYS = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _words(texts: pa.Array, languages: pa.Array) -> Iterator[tuple[TextBlock, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of rows: the block, begin and end of every word, its row, its piece and its key."""
    row = 0
    for block in text_blocks(texts):
        block = block.lowered()
        begin, end, firsts = block.runs(~(SPACE | BREAKS)[block.data])
        named = next(text_blocks(languages.slice(row, block.rows), 1 << 40))
        language = named.hashes(named.starts[:-1], named.starts[1:])
        owner = owners(firsts)
        piece = np.concatenate([[0], np.cumsum(BREAKS[block.data])])[begin]
        yield block, begin, end, owner, piece, mix(block.hashes(begin, end) + language[owner] * _KEYS[0])
        row += block.rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["language", "word", "key"]

    def added(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.Table.from_batches(parts).group_by(names).aggregate([("n", "sum")])
        yield from total.select([*names, "n_sum"]).rename_columns([*names, "n"]).to_batches()

    parts = []
    for batch in batches:
        languages, row = batch["language"], 0
        for block, begin, end, owner, _, key in _words(batch["text"], languages):
            key, first, count = np.unique(key, return_index=True, return_counts=True)
            size = (end - begin)[first]
            words = strings(block.data[ragged(begin[first], size)], np.concatenate([[0], np.cumsum(size)]))
            parts.append(pa.RecordBatch.from_arrays([languages.take(pa.array(owner[first] + row)), words, pa.array(key.view(np.int64)), pa.array(count, pa.int64())], [*names, "n"]))
            row += block.rows
            if len(parts) == COUNTED_TOGETHER:
                yield from added(parts)
                parts = []
    if parts:
        yield from added(parts)


def _mixed(*keys: np.ndarray) -> np.ndarray:
    return mix(sum((k * m for k, m in zip(keys, _KEYS)), np.uint64(0)))


def _route(buckets: int, hot: np.ndarray):
    """Suffixes of a table's texts as one row of packed arrays for each block and bucket. Buckets from `buckets` on hold
    the suffixes that are spread by all three words."""

    def pack(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, one, count = np.unique(_mixed(first, second, third), return_index=True, return_counts=True)
        first, second, third = first[one], second[one], third[one]
        bucket = (_mixed(first, second) % np.uint64(buckets)).astype(np.int64)
        crowded = np.flatnonzero(np.isin(first, hot) & np.isin(second, hot)) if len(hot) else np.zeros(0, np.int64)
        if len(crowded):
            # Each pair of hot words goes to its bucket once, and what follows it is spread.
            spread = crowded[third[crowded] != 0]
            apart = (_mixed(first[spread], second[spread], third[spread]) % np.uint64(buckets)).astype(np.int64) + buckets
            _, at, same = np.unique(_mixed(first[crowded], second[crowded]), return_index=True, return_inverse=True)
            pairs, times = crowded[at], np.bincount(same, weights=count[crowded]).astype(np.int64)
            rest = np.delete(np.arange(len(first)), crowded)
            pick = np.concatenate([rest, pairs, spread])
            third = np.concatenate([third[rest], np.zeros(len(pairs), np.uint64), third[spread]])
            count = np.concatenate([count[rest], times, count[spread]])
            bucket = np.concatenate([bucket[rest], bucket[pairs], apart])
            first, second = first[pick], second[pick]
        near = first >> np.uint64(32) << np.uint64(32) | second >> np.uint64(32)
        order = np.lexsort((near, bucket))  # equal words side by side compress well
        bucket = bucket[order]
        heads = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        packed = [a[order] for a in (first, second, third, count.astype(np.uint32))]
        ranges = list(zip(heads.tolist(), [*heads[1:].tolist(), len(bucket)], strict=True))
        for some in range(0, len(ranges), 256):
            part = ranges[some : some + 256]
            columns = [pa.array([a[i:j].tobytes() for i, j in part], pa.binary()) for a in packed]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[[i for i, _ in part]]), *columns], ["bucket", "first", "second", "third", "n"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, _, _, owner, piece, key in _words(batch["text"], batch["language"]):
                joins = np.zeros(len(key) + 2, bool)  # whether a word and the next one share a piece
                joins[: max(len(key) - 1, 0)] = (owner[1:] == owner[:-1]) & (piece[1:] == piece[:-1])
                at, after = np.flatnonzero(joins[:-2]), np.append(key, np.uint64(0))
                if len(at):
                    waiting.append((key[at], key[at + 1], np.where(joins[at + 1], after[np.minimum(at + 2, len(key))], np.uint64(0))))
                    size += len(at)
                if size >= ROUTED_TOGETHER:
                    yield from pack(*(np.concatenate(part) for part in zip(*waiting, strict=True)))
                    waiting, size = [], 0
        if waiting:
            yield from pack(*(np.concatenate(part) for part in zip(*waiting, strict=True)))

    return route


def partition_sizes(words: list[np.ndarray], weight: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of pointers to suffixes, whose k-th words are words[k]; 0 stands for no word.

    Gives, time and again, a number of words, pointers to one suffix for each phrase of so many words, and the phrases'
    counts: the summed weights of each equal partition. Partitions that weigh less than `least` are abandoned.
    """
    lead = (words[0] >> np.uint64(48)).astype(np.uint16)
    pointer = np.argsort(lead, kind="stable")  # dealt by the leading word's first bits, the sort begins with small partitions
    sizes = np.bincount(lead)
    sizes = sizes[sizes > 0]
    for depth, word in enumerate(words):
        deeper, deeper_sizes = [], []
        key, own = word[pointer], weight[pointer]
        while len(pointer):
            starts = np.cumsum(sizes) - sizes
            pivot = key[starts + sizes // 2]
            wide = np.repeat(pivot, sizes)
            side = (key > wide).astype(np.int8) - (key < wide)
            total = [np.add.reduceat(np.where(side == s, own, 0), starts) for s in (-1, 0, 1)]
            length = [np.add.reduceat(side == s, starts, dtype=np.int64) for s in (-1, 0, 1)]

            equal = (total[1] >= least) & (pivot != 0)
            members = pointer[np.repeat(equal, sizes) & (side == 0)]
            if len(members):
                size = length[1][equal]
                yield depth + 1, members[np.cumsum(size) - size], total[1][equal]
                deeper.append(members)
                deeper_sizes.append(size)

            stay = np.column_stack([total[0] >= least, total[2] >= least])
            moved = np.column_stack([length[0], length[2]]) * stay
            base = (np.cumsum(moved) - moved.ravel()).reshape(moved.shape) if len(moved) else moved
            places, picks = [], []
            for column, s in enumerate((-1, 1)):
                pick = np.flatnonzero((side == s) & np.repeat(stay[:, column], sizes))
                places.append(ragged(base[stay[:, column], column], moved[stay[:, column], column]))
                picks.append(pick)
            place, pick = np.concatenate(places), np.concatenate(picks)
            order = np.empty(len(place), np.int64)
            order[place] = pick
            pointer, key, own = pointer[order], key[order], own[order]
            sizes = moved.ravel()
            sizes = sizes[sizes > 0]
        if not deeper:
            return
        pointer, sizes = np.concatenate(deeper), np.concatenate(deeper_sizes)


def _count_bucket(buckets: int, least: int):
    def count(rows: pa.Table) -> pa.Table:
        packed = [np.frombuffer(b"".join(rows[c].to_pylist()), np.uint32 if c == "n" else np.uint64) for c in ("first", "second", "third", "n")]
        spread = rows["bucket"][0].as_py() >= buckets
        found = [np.zeros((0, 4), np.int64)]
        for length, at, total in partition_sizes(packed[:3], packed[3].astype(np.int64), least):
            if length == 3 or length == 2 and not spread:
                third = packed[2][at] if length == 3 else np.zeros(len(at), np.uint64)
                found.append(np.column_stack([packed[0][at].view(np.int64), packed[1][at].view(np.int64), third.view(np.int64), total]))
        return pa.table(list(np.concatenate(found).T.copy()), ["first", "second", "third", "a"])

    return count


def word_counts(texts: DataFrame) -> DataFrame:
    """Every word of each language with its key and number of occurrences: language, word, key, n."""
    words = texts.mapInArrow(_count_words, "language string, word string, key bigint, n bigint")
    words = stored(words.groupBy("language", "word", "key").agg(F.sum("n").alias("n")), "phrase-words")
    if not words.groupBy("key").count().where("count > 1").isEmpty():
        raise ValueError("two words share a 64-bit hash; phrases can't be told apart by it")
    return words


def phrase_counts(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of two and three words (`third` is 0 for two) that occur at least `least` times: first, second, third, a."""
    buckets = (words.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS + 1
    hot = [r["key"] for r in words.where(F.col("n") > BUCKET_WORDS).select("key").collect()]
    routed = texts.mapInArrow(_route(buckets, np.array(hot, np.int64).view(np.uint64)), "bucket bigint, first binary, second binary, third binary, n binary")
    return stored(routed.groupBy("bucket").applyInArrow(_count_bucket(buckets, least), "first bigint, second bigint, third bigint, a bigint"), "phrase-counts")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 10, covered: int = 50) -> DataFrame:
    """Phrases that occur at least `least` times, with their scores: language, phrase, a, l, r, n, score.

    A phrase that occurs `a` times is cut in two where its parts fit worst: its score is the lowest 1,000,000 * a * a /
    (l * r) of all cuts, rounded down, for parts that occur `l` and `r` times; the earliest cut wins a tie. `n` counts all
    words of the language. A phrase is left out if a longer one that holds it has at least `covered` percent of its count.
    """
    texts = docs.select(F.coalesce(F.col(f"`{language}`").cast("string"), F.lit("und")).alias("language"), F.col(f"`{text}`").alias("text"))
    words = word_counts(texts)
    found = phrase_counts(texts, words, least)
    frequent = words.where(F.col("n") >= least)
    word = lambda name: frequent.select(F.col("key").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))
    pairs, triples = found.where("third = 0").drop("third"), found.where("third != 0")

    longer = triples.select(F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), "a")
    longer = longer.groupBy("pair.first", "pair.second").agg(F.max("a").alias("longest"))
    score = lambda left, right: F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0))) div (CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0)))")

    two = pairs.join(longer, ["first", "second"], "left").where(F.coalesce(100 * F.col("longest") < covered * F.col("a"), F.lit(True)))
    two = two.join(frequent.select(F.col("key").alias("first"), "language", F.col("word").alias("first_word"), F.col("n").alias("first_n")), "first").join(word("second"), "second")
    two = two.select("language", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.struct(score("first_n", "second_n").alias("score"), F.lit(1).alias("cut"), F.col("first_n").alias("l"), F.col("second_n").alias("r")).alias("best"))

    head = pairs.select("first", "second", F.col("a").alias("head_n"))
    tail = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail_n"))
    three = triples.join(head, ["first", "second"]).join(tail, ["second", "third"])
    three = three.join(frequent.select(F.col("key").alias("first"), "language", F.col("word").alias("first_word"), F.col("n").alias("first_n")), "first").join(word("second"), "second").join(word("third"), "third")
    cuts = [F.struct(score(a, b).alias("score"), F.lit(k).alias("cut"), F.col(a).alias("l"), F.col(b).alias("r")) for k, a, b in ((1, "first_n", "tail_n"), (2, "head_n", "third_n"))]
    three = three.select("language", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a", F.least(*cuts).alias("best"))

    totals = words.groupBy("language").agg(F.sum("n").alias("n"))
    return two.unionByName(three).join(totals, "language").select("language", "phrase", "a", "best.l", "best.r", "n", "best.score")


def strongest(found: DataFrame, most: int) -> DataFrame:
    """The `most` phrases of each language with the highest scores, then counts, then by phrase; `rank` counts from 1."""
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
