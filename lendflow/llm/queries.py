"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendflow.llm import byte_encoding, chat_windows, line_dedup, minmax_dedup, phrase_mining, piece_encoding, quality_ledger, repeated_spans, template_leaks, toxicity, url_rules, warc_archive
from lendflow.llm.textarrays import round_trips
from lendflow.session import new_run_dir, table_path

URL_RULES = [
    url_rules.HostRule("com", "/", "allow"),
    url_rules.HostRule("example.com", "/en/", "block"),
    url_rules.HostRule("www.example.com", "/en/", "allow"),
    url_rules.HostRule("net", "/es/", "block"),
    url_rules.HostRule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the third of the labels that is held out."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    labels = _table(spark, data_dir, "labels", "doc_id", F.col("toxic").alias("label")).where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), toxicity.fit(docs, labels)).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.score").alias("score"), (F.col("found.score") >= 0.7).cast("int").alias("predicted"), F.col("found.sentences").alias("sentences"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of what the training windows of each conversation hold."""
    count_tokens = partial(piece_encoding.count, model_file=tokenizer_model())
    return chat_windows.conversation_digests(chat_windows.format_windows(turns, count_tokens))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which listed rule."""
    judged = url_rules.judge(_table(spark, data_dir, "pages", "page_id", "url"), URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without byte strings that occur elsewhere in the corpus."""
    cut = repeated_spans.cut_repeats(_table(spark, data_dir, "documents", "doc_id", "text"), "cut")
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back from them."""
    folder = f"{new_run_dir(spark, 'warc')}/archive"
    warc_archive.write_archive(_table(spark, data_dir, "pages", "page_id", "url", "html"), folder)
    found = warc_archive.read_archive(spark, folder, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and quality verdicts of every document."""
    judged = quality_ledger.ledger(_table(spark, data_dir, "documents", "doc_id", "text"), ["doc_id"])
    measures = [F.col(f"measured.{m}").alias(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *measures, quality_ledger.rejected("base", 1).alias("base_failed"), (~quality_ledger.rejected("corpus", 1)).alias("kept"), "failed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return template_leaks.leaks(_table(spark, data_dir, "documents", "doc_id", "text"), _table(spark, data_dir, "benchmark", "item_id", "text"))


def _coded(spark: SparkSession, data_dir: str, encode, decode) -> DataFrame:
    """Digests of every document's ids and of what they decode to. One function does it all, a small block at a time, so
    that ids and decoded texts neither leave the Python process nor need a second one."""
    kind = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    coded = F.arrow_udf(round_trips(encode, decode), kind).asNondeterministic()
    return _table(spark, data_dir, "documents", "doc_id", "text").select("doc_id", coded("text").alias("coded")).select("doc_id", "coded.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = Path(tokenizer_model()).read_bytes()
    return _coded(spark, data_dir, piece_encoding.encoder(model), piece_encoding.decoder(model))


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    return _coded(spark, data_dir, byte_encoding.encoder(ranks), byte_encoding.decoder(ranks))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest doc_id of a group is kept."""
    found = minmax_dedup.groups(_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without lines that many documents share."""
    cut = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents", "doc_id", "text"), "cut")
    return cut.select("doc_id", "cut.n_lines", "cut.n_dropped", F.sha2("cut.text", 256).alias("kept_sha256"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are most closely bound to each other."""
    found = phrase_mining.strongest(phrase_mining.collocations(_table(spark, data_dir, "documents", "lang", "text")), 2000)
    return found.select(F.col("language").alias("lang"), F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
