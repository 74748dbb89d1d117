"""Near-duplicate documents by min-max hashing.

A document is its set of five-word shingles. Every hash function gives two signature values, the smallest and the
largest hash of the set, so that a signature costs half the hash evaluations; for either value, two documents agree
with a probability equal to their similarity. Four values make a band, and documents that share a band are compared on
their full sets. With 50 bands a pair at the least similarity of 0.75 shares none once in 10^8.

Documents with equal sets first collapse into one. Within a band all are compared with the smallest doc_id, never each
with each. Two groups that touch only at their edges may stay apart then, although they share a band. Their documents are
compared again where they also share rare shingles (`_bridges`), as any two that are similar enough do; documents that
are only half alike do not.

Rows with the same doc_id are versions of one document: what links one links all. A row without words, or without a
doc_id, is linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from lendflow.llm.components import components
from lendflow.llm.textarrays import TextBlock, distinct, joined, lists, mix, owners, text_blocks, windows
from lendflow.session import stored

WORDS, BANDS, BAND_VALUES, LEAST = 5, 50, 4, 75
#: Shingles of the documents that are compared in one place when links leave groups apart.
GROUP_SHINGLES = 300_000
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, (BANDS * BAND_VALUES // 2, 2), dtype=np.uint64) | np.uint64(1)


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Each row's different shingles in order, and each row's first. Fewer than five words are one shingle."""
    block = block.lowered()
    begin, end, firsts = block.words
    words = block.hashes(begin, end)
    row = owners(firsts)
    hashes, at = windows(words, firsts, WORDS)
    found, rows = [hashes], [row[at]]
    sizes = np.diff(firsts)
    for size in range(1, WORDS):
        hashes, at = windows(words, firsts, size)
        whole = sizes[row[at]] == size
        found.append(mix(hashes[whole] + np.uint64(size)))
        rows.append(row[at[whole]])
    return distinct(np.concatenate(found), np.concatenate(rows), block.rows)


def _signature(block: TextBlock) -> pa.Array:
    hashes, firsts = shingles(block)
    sizes = np.diff(firsts)
    full = np.flatnonzero(sizes)
    bands = np.zeros((len(full), BANDS), np.uint64)
    digest = np.zeros((block.rows, 2), np.uint64)
    if len(full):
        starts = firsts[full]
        digest[full, 0], digest[full, 1] = np.add.reduceat(hashes, starts), np.add.reduceat(mix(hashes), starts)
        value = 0
        for factor, shift in _FACTORS:
            moved = hashes * factor
            moved ^= moved >> np.uint64(32)
            moved *= shift
            for extreme in (np.minimum, np.maximum):
                band = value // BAND_VALUES
                bands[:, band] = mix(bands[:, band] + extreme.reduceat(moved, starts) + np.uint64(band))
                value += 1
    firsts = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
    bands = lists(bands.reshape(-1).view(np.int64), firsts, pa.int64())
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *(pa.array(digest[:, k].view(np.int64)) for k in (0, 1)), bands], ["n", "a", "b", "bands"])


_KIND = pa.struct([("n", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("bands", pa.list_(pa.int64()))])


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("n", "a", "b")] + [T.StructField("bands", T.ArrayType(T.LongType()))]))
def _signatures(texts: pa.Array) -> pa.Array:
    return joined([_signature(b) for b in text_blocks(texts)], _KIND)


@F.arrow_udf(T.BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts are similar enough."""
    made = []
    for at in range(0, len(left), 512):
        sets = []
        for texts in (left.slice(at, 512), right.slice(at, 512)):
            own = [shingles(b) for b in text_blocks(texts)]
            sizes = np.concatenate([np.diff(firsts) for _, firsts in own])
            row = np.repeat(np.arange(len(sizes)), sizes)
            sets.append((np.concatenate([h for h, _ in own]) + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), row, sizes))
        (a, row, m), (b, _, n) = sets
        both = np.bincount(row[np.isin(a, b)], minlength=len(m))
        made.append(100 * both >= LEAST * (m + n - both))
    return pa.array(np.concatenate(made) if made else [], pa.bool_())


_signatures, _similar = _signatures.asNondeterministic(), _similar.asNondeterministic()


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (u, v) whose texts are similar enough. `texts` has node and text."""
    left = texts.select(F.col("node").alias("u"), F.col("text").alias("text_u"))
    right = texts.select(F.col("node").alias("v"), F.col("text").alias("text_v"))
    return pairs.join(right, "v").join(left, "u").where(_similar("text_u", "text_v")).select("u", "v")


def _join_groups(rows: pa.Table) -> pa.Table:
    """Links between documents of different groups that are similar enough; of many between two groups, one is enough.

    Each document is held against all others at once: its shingles are marked, and the marks in every set are summed.
    """
    made = [shingles(b) for b in text_blocks(rows["text"])]
    sizes = np.concatenate([np.diff(firsts) for _, firsts in made])
    _, items = np.unique(np.concatenate([hashes for hashes, _ in made]), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    nodes = rows["node"].to_numpy()
    _, group = np.unique(rows["root"].to_numpy(), return_inverse=True)
    marks = np.zeros(int(items.max(initial=0)) + 1, np.int32)
    found = []
    for k in range(len(nodes)):
        apart = group != group[k]
        if apart.any():
            own = items[starts[k] : starts[k] + sizes[k]]
            marks[own] = 1
            both = np.add.reduceat(marks[items], starts)
            marks[own] = 0
            for other in np.flatnonzero(apart & (100 * both >= LEAST * (sizes + sizes[k] - both))):
                if group[other] != group[k]:
                    found.append((nodes[k], nodes[other]))
                    group[group == group[other]] = group[k]
    return pa.table({"u": pa.array([u for u, _ in found], pa.int64()), "v": pa.array([v for _, v in found], pa.int64())})


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingle_lists(texts: pa.Array) -> pa.Array:
    made = [shingles(b) for b in text_blocks(texts)]
    return joined([lists(hashes.view(np.int64), firsts, pa.int64()) for hashes, firsts in made], pa.list_(pa.int64()))


_shingle_lists = _shingle_lists.asNondeterministic()


def _meeting(members: DataFrame, key: str, least: int = 2) -> DataFrame:
    """The members (root and more) that share a `key` with another group, and the smallest group there (low)."""
    mixed = members.groupBy(key).agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
    return members.join(mixed.where(f"low != high AND size >= {least}"), key)


def _sharing_rare_shingles(near_others: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the documents (node, root), those that could be similar enough to one of another group: node, root, n, low.

    Only shingles that several groups hold count. A document needs LEAST per cent of its own among them, or it has no
    link to another group. If it has m of them and needs k, then any such link shares one of its m - k + 1 rarest.
    """
    sets = texts.join(near_others, "node").select("node", "root", F.xxhash64("text").alias("set"), _shingle_lists("text").alias("own"))
    items = stored(sets.select("node", "root", "set", F.size("own").alias("n"), F.explode("own").alias("shingle")), "shingles")
    common = _meeting(items, "shingle").groupBy("node", "root", "set", "n").agg(F.sort_array(F.collect_set(F.struct("size", "shingle"))).alias("common"))
    needed = F.ceil(F.col("n") * LEAST / 100)
    rare = common.withColumn("many", (F.size("common") - needed + 1).cast("int")).where("many > 0")
    rare = rare.select("node", "root", "n", F.explode(F.slice("common", F.lit(1), F.col("many"))).alias("one")).select("node", "root", "n", "one.shingle")
    return _meeting(stored(rare, "rare-shingles"), "shingle").select("node", "root", "n", "low").distinct()


def _bridges(places: DataFrame, texts: DataFrame, near: DataFrame) -> DataFrame:
    """Links between groups that `near` leaves apart although they share a band.

    Groups whose documents also share rare shingles, directly or through others, are compared in one place. Where they
    hold more than GROUP_SHINGLES, they are dealt into blocks, and every two blocks meet once.
    """
    roots = places.join(components(near), "node", "left").select("node", "band", F.coalesce("root", "node").alias("root"))
    near_others = _meeting(stored(roots, "band-groups"), "band", least=3).select("node", "root").distinct()
    touching = stored(_sharing_rare_shingles(near_others, texts), "touching-groups")
    areas = components(touching.select(F.col("low").alias("u"), F.col("root").alias("v"))).select(F.col("node").alias("root"), F.col("root").alias("area"))
    members = touching.groupBy("node", "root").agg(F.max("n").alias("n")).join(areas, "root")
    blocks = members.groupBy("area").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "area").withColumn("own", F.pmod(F.hash("node"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("area", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "root")
    return members.join(texts, "node").groupBy("area", "i", "j").applyInArrow(_join_groups, "u bigint, v bigint")


def links(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For doc_id (bigint) and text: each document's set (doc_id, n, a, b), and links (u, v) that connect whatever is
    similar enough, directly or through others. The links hold no more than a few for each document."""
    signed = stored(docs.select("doc_id", _signatures("text").alias("s")).select("doc_id", "s.*"), "signatures")
    known = signed.where("n > 0 AND doc_id IS NOT NULL")
    sets = stored(known.groupBy("a", "b", "n").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "distinct-sets")
    copies = known.join(sets.select("a", "b", "n", "node"), ["a", "b", "n"]).where("doc_id != node").select(F.col("node").alias("u"), F.col("doc_id").alias("v"))
    places = sets.select("node", "n", F.explode("bands").alias("band"))
    heads = places.groupBy("band").agg(F.min(F.struct("node", "n")).alias("head"), F.count("*").alias("size")).where("size > 1")
    pairs = places.join(heads, "band").where(f"node != head.node AND 100 * least(n, head.n) >= {LEAST} * greatest(n, head.n)")
    pairs = stored(pairs.select(F.col("head.node").alias("u"), F.col("node").alias("v")).distinct(), "candidate-pairs")
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    near = stored(_confirmed(pairs, texts), "links")
    more = _bridges(places.select("node", "band"), texts, near)
    return signed.drop("bands"), copies.unionByName(near).unionByName(stored(more, "more-links"))


def groups(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_shingles, and component_id, the smallest doc_id that it is linked
    with (its own where it is alone)."""
    sets, edges = links(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
    roots = components(edges).withColumnRenamed("node", "doc_id")
    return sets.join(roots, "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without those that have a near-duplicate chain to a smaller doc_id; the same columns."""
    extra = groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
