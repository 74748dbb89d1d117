"""Toxic sentences found from labels of whole documents (multiple-instance learning).

A sentence's words give it a probability; a document is toxic unless all its sentences are clean (noisy-or). The word
weights are trained on document labels alone, and the same weights then tell which sentences made a document toxic.

The model is fitted on a sample of at most about SAMPLE labelled documents of each class, in one task; all else covers
every row. A null or empty text has no sentences and scores 0. Only the text is read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from lendflow.llm.textarrays import TextBlock, joined, lists, text_blocks

#: The most labelled documents of each class that a fit reads, but for the spread of sampling by hash.
SAMPLE = 5000
#: A word counts if the labels of the sampled documents that have it differ from the others' with at least this
#: log-likelihood ratio (five standard deviations); the FEATURES most telling words are kept.
LEAST_RATIO, FEATURES = 25.0, 50_000
STEPS, RATE, DECAY = 250, 0.1, 1e-4
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_STOP = np.isin(np.arange(256), list(b".!?\n"))


@dataclass(frozen=True)
class ToxicityModel:
    keys: np.ndarray  # word hashes in order
    weights: np.ndarray
    bias: float


def _sentences(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each sentence's first word, begin and end of the sentences, each row's first sentence; only
    sentences with words count."""
    begin, end, _ = block.runs(_LETTER[block.data])
    left, right, _ = block.runs(~_STOP[block.data])
    first = np.searchsorted(begin, left)
    full = np.diff(np.append(first, len(begin))) > 0
    left, right = left[full], right[full]
    return block.lowered().hashes(begin, end), first[full], left, right, np.searchsorted(left, block.starts)


def _sum_by(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[firsts[1:]] - total[firsts[:-1]]


def _likelihood_ratio(toxic: np.ndarray, documents: np.ndarray, all_toxic: int, everything: int) -> np.ndarray:
    """How strongly having a word and being toxic go together: twice the log-likelihood gain over independence."""
    rest, rest_toxic = everything - documents, all_toxic - toxic
    part = lambda n, of, share: np.where(n > 0, n * np.log(np.maximum(n, 1) / np.maximum(of * share, 1e-9)), 0.0)
    p = all_toxic / max(everything, 1)
    return 2 * (part(toxic, documents, p) + part(documents - toxic, documents, 1 - p) + part(rest_toxic, rest, p) + part(rest - rest_toxic, rest, 1 - p))


def _fit(rows: pa.Table) -> pa.Table:
    words, firsts, docs, count = [], [], [0], 0
    for block in text_blocks(rows["text"]):
        hashes, first, _, _, row = _sentences(block)
        firsts.append(first + count)
        docs.extend(row[1:] + docs[-1] - row[0])
        words.append(hashes)
        count += len(hashes)
    hashes, docs = np.concatenate(words), np.array(docs)
    firsts = np.append(np.concatenate(firsts), len(hashes))
    y = rows["label"].to_numpy().astype(bool)
    share = rows["weight"].to_numpy() / rows["weight"].to_numpy().sum()

    keys, word = np.unique(hashes, return_inverse=True)
    doc_of = np.repeat(np.arange(len(y)), np.diff(firsts[docs]))
    pairs = np.unique(word * np.int64(len(y)) + doc_of)
    toxic = np.bincount(pairs // len(y), y[pairs % len(y)], len(keys))
    ratio = _likelihood_ratio(toxic, np.bincount(pairs // len(y), minlength=len(keys)), y.sum(), len(y))
    kept = np.flatnonzero(ratio >= LEAST_RATIO)
    kept = np.sort(kept[np.argsort(-ratio[kept], kind="stable")[:FEATURES]])
    known = np.full(len(keys), -1)
    known[kept] = np.arange(len(kept))
    word = known[word]
    firsts = np.concatenate([[0], np.cumsum(word >= 0)])[firsts]
    word = word[word >= 0]

    # Adam on the mean log loss; the last weight is the bias.
    x = np.append(np.zeros(len(kept)), -4.0)
    slow, square = np.zeros(len(x)), np.zeros(len(x))
    doc_of_sentence = np.repeat(np.arange(len(y)), np.diff(docs))
    for step in range(1, STEPS + 1):
        z = _sum_by(x[word], firsts) + x[-1]
        clean = np.exp(np.maximum(_sum_by(-np.logaddexp(0, z), docs), -50))
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        pull = np.where(y, -clean / np.maximum(1 - clean, 1e-9), 1.0) * share
        slope = p * pull[doc_of_sentence]
        gradient = np.append(np.bincount(word, np.repeat(slope, np.diff(firsts)), len(kept)), slope.sum())
        gradient[:-1] += DECAY * x[:-1] / max(len(kept), 1)
        slow, square = 0.9 * slow + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x -= RATE * (slow / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return pa.table({"key": pa.array(np.append(keys[kept].view(np.int64), 0)), "weight": pa.array(x), "bias": pa.array(np.arange(len(x)) == len(kept))})


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the texts of `docs` (doc_id, text) that `labels` (doc_id, label 0 or 1) names. Without any, every score
    is 0. The labels are sampled first, so that only the sample's texts are moved."""
    rows = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weight = F.expr("CASE label WHEN -1 THEN 1D " + " ".join(f"WHEN {k} THEN {max(1.0, n / SAMPLE)}D" for k, n in counts.items()) + " ELSE 1D END")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003)
    chosen = rows.withColumn("weight", weight).where(chance * F.col("weight") < 1)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "weight")  # about 2 * SAMPLE rows
    found = sample.groupBy().applyInArrow(_fit, "key bigint, weight double, bias boolean").toPandas()
    words = found[~found["bias"].astype(bool)]
    words = words[words["weight"].abs() > 0.01].assign(key=lambda w: w["key"].to_numpy().view(np.uint64)).sort_values("key")
    bias = found.loc[found["bias"].astype(bool), "weight"]
    return ToxicityModel(words["key"].to_numpy(), words["weight"].to_numpy(), float(bias.iloc[0]) if len(bias) else -50.0)


_SPAN = [("start", T.IntegerType(), pa.int32()), ("end", T.IntegerType(), pa.int32()), ("score", T.DoubleType(), pa.float64())]


def score(text: Column, model: ToxicityModel, least: float = 0.5) -> Column:
    """struct<score: the document's probability, sentences: start, end (in characters) and score of every sentence with
    a probability of at least `least`>."""

    def judge(texts: pa.Array) -> pa.Array:
        made = []
        for block in text_blocks(texts):
            hashes, first, left, right, row = _sentences(block)
            weight = np.zeros(len(hashes))
            if len(model.keys):
                at = np.minimum(np.searchsorted(model.keys, hashes), len(model.keys) - 1)
                weight = np.where(model.keys[at] == hashes, model.weights[at], 0.0)
            z = np.clip(_sum_by(weight, np.append(first, len(hashes))) + model.bias, -50, 50)
            whole = -np.expm1(_sum_by(-np.logaddexp(0, z), row))
            p = 1 / (1 + np.exp(-z))
            bad = np.flatnonzero(p >= least)
            characters = np.concatenate([[0], np.cumsum(block.data & 0xC0 != 0x80)])
            base = characters[block.starts[np.searchsorted(row, bad, "right") - 1]]
            spans = [characters[left[bad]] - base, characters[right[bad]] - base, p[bad]]
            spans = pa.StructArray.from_arrays([pa.array(v, kind) for v, (_, _, kind) in zip(spans, _SPAN, strict=True)], [s[0] for s in _SPAN])
            made.append(pa.StructArray.from_arrays([pa.array(np.clip(whole, 0, 1)), pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, row), pa.int32()), spans)], ["score", "sentences"]))
        return joined(made, pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct([(n, k) for n, _, k in _SPAN])))]))

    kind = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("sentences", T.ArrayType(T.StructType([T.StructField(n, k) for n, k, _ in _SPAN])))])
    return F.arrow_udf(judge, kind).asNondeterministic()(text)
