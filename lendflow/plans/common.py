"""Shared inputs of the queries: tables, decoded topic, day batches and the chosen model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.decode import decode_messages
from lendflow.session import table_path
from lendflow.sources.archive import read_archive, with_event_time
from lendflow.sources.store import Snapshot, candidate_writes, restore_points
from lendflow.sources.topic import TopicSource, read_topic


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured application topic."""
    return read_topic(spark, TopicSource.table(data_dir))


def decoded_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic rows decoded into records, with key text, broker time and event time."""
    return decode_messages(topic(spark, data_dir))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of application records, with parsed event time."""
    return with_event_time(read_archive(spark, table_path(data_dir, "loan_applications")))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_run(snapshots: DataFrame) -> str | None:
    """The run whose model is used when none is named: the one with the most model versions.

    Versions are complete snapshot writes with weights, counted once per batch;
    ties go to the run written last.
    """
    cand = candidate_writes(snapshots)
    rows = (
        cand.groupBy("query_id")
        .agg(F.countDistinct("batch_id").alias("versions"), F.max("written_at").alias("last"))
        .orderBy(F.desc("versions"), F.desc("last"), F.asc("query_id"))
        .limit(1)
        .collect()
    )
    return rows[0]["query_id"] if rows else None


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "model_snapshots")


def restore_snapshot(spark: SparkSession, data_dir: str, query_id: str | None = None) -> Snapshot | None:
    """The restore point of a run (its latest complete snapshot), loaded once on the driver."""
    snaps = snapshots(spark, data_dir)
    qid = query_id or default_run(snaps)
    if qid is None:
        return None
    rows = restore_points(snaps).where(F.col("query_id") == F.lit(qid)).collect()
    return Snapshot.from_row(rows[0]) if rows else None
