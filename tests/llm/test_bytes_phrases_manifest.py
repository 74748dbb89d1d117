"""Byte-level ids, phrases and manifests against other libraries and plain Python, on small made-up rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lendflow.llm import byte_encoding, merkle_manifest, phrase_mining, textarrays

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=byte_encoding.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_ids_equal_the_library(spark, library):
    rnd = random.Random(5)
    texts = ["", None, " " * 50, "it's 12  　 é  \n\n x", "漢字" * 40, "<|endoftext|>", "word " * 3000]
    texts += ["".join(rnd.choices("aab  \n\t'sétЖ漢1🙂.-\r 　", k=40)) for _ in range(400)]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, ids string")
    rows = rows.select("text", byte_encoding.encode(F.col("text"), RANKS).alias("found"))
    rows = rows.select("*", byte_encoding.decode(F.col("found"), RANKS).alias("back"), byte_encoding.offsets(F.col("found"), RANKS).alias("at")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = r["text"] or ""
        assert r["found"] == library.encode_ordinary(text) and r["back"] == text
        size = np.cumsum([0] + [len(library.decode_single_token_bytes(i)) for i in r["found"]])
        owner = [k for k, c in enumerate(text) for _ in c.encode()]  # the character that each byte belongs to
        assert [(s["start"], s["end"]) for s in r["at"]] == [(owner[a], owner[b - 1] + 1) for a, b in zip(size, size[1:])]


def test_split_characters_decode_to_a_replacement(spark, library):
    ids = library.encode_ordinary("🙂")
    assert len(ids) > 1
    rows = spark.createDataFrame([(ids[:1],), ([],), (None,)], "ids array<int>").select(byte_encoding.decode(F.col("ids"), RANKS)).collect()
    assert [r[0] for r in rows] == [library.decode_bytes(ids[:1]).decode("utf-8", "replace"), "", ""]


def test_round_trips_in_blocks_of_any_size(library):
    import pyarrow as pa

    ranks = open(RANKS, "rb").read()
    texts = ["one two", None, "", "é" * 50, "three"]
    want = [(len(i := library.encode_ordinary(t or "")), hashlib.sha256(",".join(map(str, i)).encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()) for t in texts]
    for most in (1, 20, 1 << 20):
        found = textarrays.round_trips(byte_encoding.encoder(ranks), byte_encoding.decoder(ranks), most)(pa.array(texts, pa.string()))
        assert [tuple(r.values()) for r in found.to_pylist()] == want
    assert len(textarrays.round_trips(byte_encoding.encoder(ranks), byte_encoding.decoder(ranks))(pa.array([], pa.string()))) == 0


def _phrases(rows, least):
    counts, total = defaultdict(Counter), Counter()
    for language, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[language or "und"] += len(words)
            for k in (1, 2, 3):
                counts[language or "und"].update(zip(*(words[i:] for i in range(k))))
    for language, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * c[q]}
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                yield language, " ".join(p), a, c[p[:k]], c[p[k:]], total[language], score


@pytest.mark.parametrize("bucket_words", [1 << 20, 150])
def test_phrases_equal_plain_counts(spark, monkeypatch, bucket_words):
    # small buckets make the common words hot, so their phrases are spread
    monkeypatch.setattr(phrase_mining, "BUCKET_WORDS", bucket_words)
    rnd = random.Random(8)
    words = ["the", "The", "of", "new", "york", "Café", "café", "É", "1", "|", "of the", "x y"]
    rows = [(rnd.choice(["en", "de", None, "und"]), "".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rnd.randint(0, 60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), ("en", "new york " * 300), (None, " \t\n,")] + [("fr", "à la carte")] * 4
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    found = phrase_mining.collocations(docs, least=4)
    assert sorted(map(tuple, found.collect())) == sorted(_phrases(rows, 4))
    best = phrase_mining.strongest(found, 2).groupBy("language").agg(F.max("rank").alias("most")).collect()
    assert best and all(r["most"] <= 2 for r in best)


def test_partition_sizes_are_counts():
    rnd = np.random.default_rng(1)
    words = [rnd.integers(0, 6, 5000).astype(np.uint64) * np.uint64(1 << 60) for _ in range(3)]
    weight = rnd.integers(1, 4, 5000)
    want = Counter()
    for row, w in zip(zip(*words), weight):
        for k in range(1, 4):
            if 0 in row[:k]:
                break
            want[row[:k]] += int(w)
    found = {tuple(w[p] for w in words[:k]): n for k, at, total in phrase_mining.partition_sizes(words, weight, 50) for p, n in zip(at, total.tolist())}
    assert found == {p: n for p, n in want.items() if n >= 50}


def _tree(nodes):
    """The root and, for each node, its siblings' digests from the leaf up."""
    way, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            start = i // 16 * 16
            way[k].append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 16])))
            at[k] = i // 16
        nodes = [hashlib.sha256("".join(nodes[i : i + 16]).encode()).hexdigest() for i in range(0, len(nodes), 16)]
    return (nodes or [None])[0], way


def test_manifest_equals_a_tree_in_memory(spark):
    # 4,400 leaves are 18 blocks of 256, so the last subtree has fewer members than the others
    sizes = {None: 3, "": 1, "a": 4400, "b": 257, "é": 17, "z": 16}
    rows = [(k, s, f"{k} {s}") for s, n in sizes.items() for k in range(n)] + [(None, "b", None), (5, "b", "5 b")]
    leaves = spark.createDataFrame(rows, "at long, part string, root string").repartition(5)
    leaves = leaves.withColumn("leaf", merkle_manifest.leaf([F.col("at"), F.col("root")]))
    found = merkle_manifest.prove(leaves, "part", ["at"])
    found = found.select("row.*", F.col("subroot"), F.col("root").alias("top"), "proof", merkle_manifest.folded_root(F.col("row.leaf"), F.col("proof")).alias("folded")).collect()
    assert len(found) == len(rows)
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for at, part, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups[part].append((at, hashlib.sha256((encode(at) + encode(text)).encode()).hexdigest()))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf in groups[s]]) for s in names}
    root, tops = _tree([trees[s][0] for s in names])
    want = Counter((at, s, leaf, trees[s][0], tuple(way + top)) for s, top in zip(names, tops) for (at, leaf), way in zip(groups[s], trees[s][1]))
    assert Counter((r["at"], r["part"], r["leaf"], r["subroot"], tuple(map(tuple, r["proof"]))) for r in found) == want
    assert all(r["top"] == r["folded"] == root for r in found)


def test_a_changed_row_is_noticed_and_empty_tables_work(spark):
    one = spark.createDataFrame([(1, "s", "text")], "doc_id long, source string, text string").withColumn("leaf", merkle_manifest.leaf([F.col("text")]))
    row = merkle_manifest.prove(one, "source", ["doc_id"]).select("root", "proof", merkle_manifest.folded_root(F.lit("0" * 64), F.col("proof")).alias("other")).first()
    assert row["root"] == hashlib.sha256(b"4:text").hexdigest() and row["proof"] == [] and row["other"] != row["root"]
    assert merkle_manifest.prove(one.limit(0), "source", ["doc_id"]).count() == 0
    assert phrase_mining.collocations(one.limit(0), language="source").count() == 0
