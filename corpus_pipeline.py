"""From raw documents to token ids: reject poor texts, drop shared lines, keep one of each group of near-duplicates, take
out benchmark leaks, encode the rest.

Every stage but the last returns the columns of its documents, further ones included. A null text counts as empty: the
first stage rejects it, the others keep it. Rows without a doc_id are judged by their text alone. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendflow.llm import line_dedup, minmax_dedup, piece_encoding, quality_ledger, template_leaks
from lendflow.llm.queries import tokenizer_model
from lendflow.session import stored, table_path


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the corpus policy."""
    return quality_ledger.keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document without the lines that many share; n_chars follows the text."""
    cut = line_dedup.drop_shared_lines(docs, "without_shared_lines")
    changed = {"text": F.col("without_shared_lines.text"), "n_chars": F.length("without_shared_lines.text").cast("bigint")}
    return cut.select(*(changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minmax_dedup.keep_first(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item. Rows are told apart by their text, so that those that share a doc_id or
    have none are judged one by one."""
    text = F.xxhash64("text")
    found = template_leaks.leaks(docs.select(text.alias("doc_id"), "text"), spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(found.select(F.col("doc_id").alias("leaking_text")).distinct(), text == F.col("leaking_text"), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids."""
    encoded = docs.select("doc_id", "lang", "source", piece_encoding.encode(F.col("text"), tokenizer_model()).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", without_shared_lines),
    ("near-duplicates", one_of_each),
    ("benchmark leaks", without_leaks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each stored before the next one reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
