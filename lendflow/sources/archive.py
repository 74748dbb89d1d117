"""The archive of decoded application records landed as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.timecols import parse_event_time
from lendflow.loans import RECORD_SCHEMA


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived application records with the declared record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` parsed from the record's ISO-8601 timestamp text."""
    return records.withColumn("event_timestamp", parse_event_time(F.col("timestamp")))
