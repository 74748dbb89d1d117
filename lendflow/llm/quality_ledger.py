"""Quality rules judged once and kept as bits, so that policies can change without reading a text again.

`ledger` measures every text and stores one failure bit per rule beside the measurements. A policy is a named,
versioned set of rules; `rejected` applies one by a bitwise AND, and `ablation` tells, from counts of distinct bit
patterns, what each policy would let through without one of its rules.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from lendflow.llm.textarrays import SPACE, TextBlock, joined, owners, text_blocks, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 for b in range(256)])
_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])

#: Each rule's name and the condition under which a text fails it. A rule's place is its bit; add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "2 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 5 * n_lines",
    "few_letters": "2 * n_letters < word_chars",
}

#: Policies by name and version: the rules that reject a text.
POLICIES = {
    ("base", 1): ("too_few_words", "repeated_phrases"),
    ("corpus", 1): ("too_few_words", "repeated_phrases", "word_length", "symbols", "repeated_lines", "few_letters"),
}


def _measure(block: TextBlock) -> pa.Array:
    begin, end, firsts = block.words
    hashes = block.hashes(begin, end)
    solid = ~SPACE[block.data]

    grams, at = windows(hashes, firsts, 3)
    row = owners(firsts)
    key = grams + row[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key) + 1, bool)
    twice[1:-1] |= same if len(key) else False
    twice[: max(len(key) - 1, 0)] |= same
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[at[order[twice[: len(key)]]] + k] = True
    repeat = np.bincount(row[covered], minlength=block.rows)

    left, right, lines = block.lines
    total = np.concatenate([[0], np.cumsum(solid, dtype=np.int64)])
    full = np.flatnonzero(total[right] > total[left])
    line_row = owners(lines)[full]
    key = block.hashes(left[full], right[full]) + line_row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    _, first = np.unique(key, return_index=True)
    later = np.ones(len(key), bool)
    later[first] = False

    columns = (
        np.diff(firsts), block.counts(solid & _CHARACTER[block.data]), block.counts(_SYMBOL[block.data]), np.diff(lines),
        np.bincount(line_row[later], minlength=block.rows), repeat, block.counts(_LETTER[block.data]),
    )
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measurements(texts: pa.Array) -> pa.Array:
    """The measurements of each text; a null text has none of anything but one empty line."""
    return joined([_measure(b) for b in text_blocks(texts)], pa.struct([(m, pa.int64()) for m in MEASURES]))


measurements = measurements.asNondeterministic()  # so that filters on a measurement do not measure again


def failures(measured: str) -> Column:
    """A bit for each rule that the measurements in the struct column `measured` fail."""
    bits = [f"CASE WHEN {condition} THEN {1 << bit}L ELSE 0L END" for bit, condition in enumerate(RULES.values())]
    text = " + ".join(bits)
    for name in sorted(MEASURES, key=len, reverse=True):
        text = text.replace(name, f"`{measured}`.{name}")
    return F.expr(text)


def mask(policy: str, version: int) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy, version])


def ledger(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of `docs` with two more, `measured` (a struct) and `failed` (bigint, a bit per rule).

    Every row is judged on its whole text, whatever the other columns hold; repeated rows are judged alike. `keep` must
    not name `measured` or `failed`.
    """
    return docs.select(*(F.col(f"`{c}`") for c in keep), measurements(F.col(text)).alias("measured")).withColumn("failed", failures("measured"))


def rejected(policy: str, version: int, failed: str = "failed") -> Column:
    """True where the policy rejects."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy, version))) != 0


def keep_good(docs: DataFrame, policy: str = "corpus", version: int = 1, text: str = "text") -> DataFrame:
    """The rows of `docs` that the policy lets through, with the same columns."""
    name = "measured"
    while name in docs.columns:
        name += "_"
    judged = docs.withColumn(name, measurements(F.col(text)))
    return judged.where(failures(name).bitwiseAND(F.lit(mask(policy, version))) == 0).drop(name)


def ablation(judged: DataFrame) -> DataFrame:
    """What each rule does in each policy, from a ledger: texts that the policy rejects, that fail the rule, and that
    only this rule rejects (they would pass without it).

    The ledger is first summed by bit pattern, of which there are at most two to the number of rules.
    """
    rows = [(p, v, rule, mask(p, v), 1 << list(RULES).index(rule)) for (p, v), rules in POLICIES.items() for rule in rules]
    uses = judged.sparkSession.createDataFrame(rows, "policy string, version int, rule string, mask bigint, bit bigint")
    patterns = judged.groupBy("failed").agg(F.count("*").alias("n"))
    count = lambda condition: F.coalesce(F.expr(f"sum(CASE WHEN {condition} THEN n END)"), F.lit(0)).alias
    return (
        uses.join(patterns, F.expr("failed & mask != 0"), "left")
        .groupBy("policy", "version", "rule")
        .agg(count("true")("rejected"), count("failed & bit != 0")("failing"), count("failed & mask = bit")("only_this"))
    )
