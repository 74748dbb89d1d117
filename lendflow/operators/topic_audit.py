"""Topic-level operators: compaction, retry removal and offset audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSET_BLOCK = 1 << 20


def compact(messages: DataFrame) -> DataFrame:
    """Log compaction: the latest message per (topic, partition, key); tombstoned keys removed.

    A max over (offset, value, timestamp) picks the latest message with
    map-side partial aggregation, so a very hot key is reduced before the shuffle.
    """
    latest = messages.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(
        F.max(F.struct("offset", "value", "timestamp")).alias("m")
    )
    return latest.where(F.col("m.value").isNotNull()).select(
        "topic", "partition", "key", "m.value", "m.offset", "m.timestamp"
    )


def drop_retries(messages: DataFrame) -> DataFrame:
    """One message per identical (topic, partition, key, value): the lowest offset, with the copy count."""
    g = messages.groupBy("topic", "partition", "key", "value").agg(
        F.min(F.struct("offset", "timestamp", "timestampType")).alias("m"), F.count(F.lit(1)).cast("bigint").alias("copies")
    )
    return g.select("key", "value", "topic", "partition", "m.offset", "m.timestamp", "m.timestampType", "copies")


def offset_audit(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per (topic, partition): offset range, count, missing offsets, gaps and out-of-order create times.

    Consecutive pairs are compared inside blocks of ``block`` offsets (a
    window over a bounded group), then across block boundaries using one
    summary row per block, so no partition is ever gathered into one task.
    """
    m = messages.select("topic", "partition", "offset", "timestamp").withColumn("blk", F.floor(F.col("offset") / block))
    w = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    m = m.withColumn("p_off", F.lag("offset").over(w)).withColumn("p_ts", F.lag("timestamp").over(w))
    blocks = m.groupBy("topic", "partition", "blk").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("lo"),
        F.max("offset").alias("hi"),
        F.sum(F.when(F.col("offset") - F.col("p_off") > 1, 1).otherwise(0)).alias("g"),
        F.sum(F.when(F.col("timestamp") < F.col("p_ts"), 1).otherwise(0)).alias("o"),
        F.min_by("timestamp", "offset").alias("first_ts"),
        F.max_by("timestamp", "offset").alias("last_ts"),
    )
    wb = Window.partitionBy("topic", "partition").orderBy("blk")
    blocks = blocks.withColumn("prev_hi", F.lag("hi").over(wb)).withColumn("prev_ts", F.lag("last_ts").over(wb))
    blocks = blocks.withColumn("g", F.col("g") + F.when(F.col("lo") - F.col("prev_hi") > 1, 1).otherwise(0))
    blocks = blocks.withColumn("o", F.col("o") + F.when(F.col("first_ts") < F.col("prev_ts"), 1).otherwise(0))
    out = blocks.groupBy("topic", "partition").agg(
        F.min("lo").alias("min_offset"),
        F.max("hi").alias("max_offset"),
        F.sum("n").cast("bigint").alias("messages"),
        F.sum("g").cast("bigint").alias("gaps"),
        F.sum("o").cast("bigint").alias("out_of_order"),
    )
    return out.select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).cast("bigint").alias("missing"),
        "gaps", "out_of_order",
    )


def replay_from_time(messages: DataFrame, start) -> DataFrame:
    """Per partition, every message from the first offset created at or after ``start``.

    The start offsets are one row per partition (bounded by the topic's
    partition count), so they are broadcast to the scan.
    """
    starts = messages.where(F.col("timestamp") >= F.lit(start)).groupBy("topic", "partition").agg(
        F.min("offset").alias("_start")
    )
    return messages.join(F.broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("_start")).drop("_start")
