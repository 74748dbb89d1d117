"""Reports over the captured application topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions.decode import decode_object, is_json_object, json_object_map
from lendflow.functions.timecols import lag_seconds, utc_date
from lendflow.loans import CATEGORICAL, NUMERIC, RECORD_FIELDS, TOPIC_COLUMNS
from lendflow.operators.features import finite_sql, sql_string
from lendflow.operators.sketches import heavy_hitters
from lendflow.operators.topic_audit import compact, drop_retries, offset_audit
from lendflow.plans.common import decoded_topic, table, topic
from lendflow.sources.topic import TopicSource, offset_range_filter, read_from_time

ALL_NULL = " AND ".join(f"`{c}` IS NULL" for c in RECORD_FIELDS)
ANY_NULL = " OR ".join(f"`{c}` IS NULL" for c in RECORD_FIELDS)


def events_props_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the events table's JSON property text against a one-field schema (k bigint)."""
    ev = table(spark, data_dir, "events")
    return ev.select(
        "event_id", "ts", "event_type",
        decode_object(F.col("props"), "k bigint").getField("k").alias("k"),
        is_json_object(F.col("props")).alias("props_object"),
    )


def hot_key_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k message keys with the most traffic, their share of the topic and partitions.

    Counting per key uses partial aggregation, so a key holding a large part
    of the topic is summed on the map side. The partitions of a key are
    collected as a set, which is bounded by the topic's partition count, so
    one shuffle suffices. The ranking is a top-k, not a sort of all keys.
    """
    t = topic(spark, data_dir)
    total = t.count()
    g = t.groupBy("key").agg(F.count(F.lit(1)).alias("messages"), F.size(F.collect_set("partition")).alias("partitions"))
    top = g.orderBy(F.desc("messages"), F.asc_nulls_last("key")).limit(k)
    w = Window.orderBy(F.desc("messages"), F.asc_nulls_last("key"))  # at most k rows
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "key", F.col("messages").cast("bigint"),
        (F.col("messages") / F.lit(float(total))).alias("share"), F.col("partitions").cast("bigint"),
    )


def decode_errors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, messages by decode status: tombstone, empty, undecodable, partial or ok."""
    d = decoded_topic(spark, data_dir)
    status = (
        f"CASE WHEN value IS NULL THEN 'tombstone' WHEN length(value) = 0 THEN 'empty' "
        f"WHEN {ALL_NULL} THEN 'undecodable' WHEN {ANY_NULL} THEN 'partial' ELSE 'ok' END"
    )
    s = d.selectExpr("partition", "key", f"{status} AS status")
    return s.groupBy("partition", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"), F.countDistinct("key").cast("bigint").alias("distinct_keys")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON keys the record schema does not declare, with counts and first and last sightings."""
    t = topic(spark, data_dir).select(F.col("value").cast("string").alias("v"), "timestamp")
    objs = t.where(is_json_object(F.col("v"))).select(F.map_keys(json_object_map(F.col("v"))).alias("ks"), "timestamp")
    declared = "array(" + ", ".join(sql_string(c) for c in RECORD_FIELDS) + ")"
    keys = objs.selectExpr("explode(array_distinct(ks)) AS key_name", "timestamp").where(f"NOT array_contains({declared}, key_name)")
    g = keys.groupBy("key_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    declared_as = "CASE " + " ".join(f"WHEN lower(key_name) = {sql_string(c.lower())} THEN {sql_string(c)}" for c in RECORD_FIELDS) + " END"
    return g.selectExpr("key_name", "messages", "first_seen", "last_seen", f"{declared_as} AS declared_as")


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message key against the application id inside its value."""
    d = decoded_topic(spark, data_dir)
    trim = "regexp_replace({c}, '^\\\\s+|\\\\s+$', '')"
    cls = (
        "CASE WHEN key IS NULL THEN 'null_key' WHEN application_id IS NULL THEN 'no_id' "
        "WHEN key_text = application_id THEN 'match' "
        f"WHEN lower({trim.format(c='key_text')}) = lower({trim.format(c='application_id')}) THEN 'case_or_space' "
        "ELSE 'mismatch' END"
    )
    s = d.selectExpr("key", f"{cls} AS key_class")
    return s.groupBy("key_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"), F.countDistinct("key").cast("bigint").alias("distinct_keys")
    )


def event_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day: messages whose own event time is unparsed, ahead, late or on time, with the largest lag."""
    d = decoded_topic(spark, data_dir).where(F.col("timestamp").isNotNull())
    lag = lag_seconds(F.col("msg_timestamp"), F.col("event_timestamp"))
    cls = (
        F.when(F.col("event_timestamp").isNull(), "unparsed")
        .when(lag < 0, "ahead")
        .when(lag > 3600, "late")
        .otherwise("on_time")
    )
    s = d.select(utc_date(F.col("msg_timestamp")).alias("day"), cls.alias("lag_class"), lag.alias("lag"))
    return s.groupBy("day", "lag_class").agg(F.count(F.lit(1)).cast("bigint").alias("messages"), F.max("lag").alias("max_lag_seconds"))


def duplicate_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of byte-identical (key, value) messages delivered more than once, across partitions."""
    t = topic(spark, data_dir)
    g = t.groupBy("key", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.size(F.collect_set("partition")).cast("bigint").alias("partitions"),  # bounded by the topic's partitions
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min("offset").alias("_lo"),
        F.max("offset").alias("_hi"),
    )
    return g.where("copies >= 2").selectExpr(
        "key", "value", "copies", "partitions", "first_timestamp", "last_timestamp",
        "CASE WHEN partitions = 1 THEN _hi - _lo END AS offset_span",
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: offset range, missing offsets, gaps and out-of-order create times."""
    return offset_audit(topic(spark, data_dir))


def offset_range_read(spark: SparkSession, data_dir: str, ranges: dict | None = None) -> DataFrame:
    """Messages between start (inclusive) and end (exclusive) offsets of the named partitions.

    ``ranges`` maps partition -> (start, end); 'earliest' and 'latest' are
    accepted. By default every partition is read from earliest to latest.
    """
    return topic(spark, data_dir).where(offset_range_filter(ranges)).select(*TOPIC_COLUMNS)


def timestamp_replay(spark: SparkSession, data_dir: str, start: dt.datetime | None = None) -> DataFrame:
    """Replay each partition from its first message created at or after ``start``.

    Without ``start`` the replay begins at the midpoint of the topic's
    create-time span.
    """
    t = topic(spark, data_dir)
    if start is None:
        r = t.agg(F.min(F.unix_micros("timestamp")).alias("a"), F.max(F.unix_micros("timestamp")).alias("b")).collect()[0]
        if r["a"] is None:
            return t.limit(0)
        mid = (r["a"] + r["b"]) // 2
        start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=mid)
    return read_from_time(spark, TopicSource.table(data_dir), start).select(*TOPIC_COLUMNS)


def compacted_topic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-compacted topic: latest message per key in each partition, tombstoned keys removed."""
    return compact(topic(spark, data_dir))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender retries removed: one message per identical key and value per partition, lowest offset."""
    return drop_retries(topic(spark, data_dir))


def daily_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of each daily batch and how many each validation step removes.

    One pass over the topic: messages are counted per (day, decodable, the
    three category values, numerics-and-label valid). That table is bounded by
    the distinct category combinations per day, far below the message count;
    the first day, the batch-0 vocabularies and the classification are all
    computed from it.
    """
    d = decoded_topic(spark, data_dir)
    nums_ok = " AND ".join(finite_sql(c) for c in NUMERIC) + " AND coalesce(label IN (0, 1), false)"
    g = d.selectExpr(
        "CAST(floor(unix_micros(msg_timestamp) / 86400000000) AS BIGINT) AS day",
        f"({ALL_NULL}) AS undecodable",
        *[f"`{c}`" for c in CATEGORICAL],
        f"({nums_ok}) AS nums_ok",
    ).groupBy("day", "undecodable", *CATEGORICAL, "nums_ok").agg(F.count(F.lit(1)).alias("n"))
    g = g.persist()
    try:
        d0 = g.agg(F.min("day")).first()[0]
        schema = "batch_id bigint, messages bigint, undecodable bigint, unknown_category bigint, bad_numeric_or_label bigint, usable bigint"
        if d0 is None:
            return spark.createDataFrame([], schema)
        fit = " AND ".join(f"`{c}` IS NOT NULL" for c in CATEGORICAL) + " AND nums_ok"
        first = g.where(f"day = {int(d0)} AND {fit}")
        vocab = {}
        for c in CATEGORICAL:
            counts = first.groupBy(c).agg(F.sum("n").alias("rows")).collect()
            vocab[c] = [r[c] for r in sorted(counts, key=lambda r: (-r["rows"], r[c]))]
        cats_ok = " AND ".join(
            f"coalesce(`{c}` IN ({', '.join(sql_string(v) for v in vocab[c])}), false)" if vocab[c] else "false" for c in CATEGORICAL
        )
        cls = f"CASE WHEN undecodable THEN 0 WHEN NOT ({cats_ok}) THEN 1 WHEN NOT nums_ok THEN 2 ELSE 3 END"
        per_day = g.selectExpr(f"day - {int(d0)} AS batch_id", f"{cls} AS c", "n").groupBy("batch_id").agg(
            *[F.sum(F.when(F.col("c") == i, F.col("n")).otherwise(0)).alias(k) for i, k in enumerate(["undecodable", "unknown_category", "bad_numeric_or_label", "usable"])],
            F.sum("n").alias("messages"),
        )
        rows = per_day.collect()  # one row per day
    finally:
        g.unpersist()
    last = max(r["batch_id"] for r in rows)
    by_id = {r["batch_id"]: r for r in rows}
    cols = ["messages", "undecodable", "unknown_category", "bad_numeric_or_label", "usable"]
    data = [(b, *[int(by_id[b][c]) if b in by_id else 0 for c in cols]) for b in range(int(last) + 1)]
    return spark.createDataFrame(data, schema)


def approx_distinct_applications_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact messages and HyperLogLog++ distinct application ids per UTC event day."""
    # aggregate first and drop empty or NULL days afterwards, so no filter repeats the decoding
    d = decoded_topic(spark, data_dir)
    g = d.groupBy(utc_date(F.col("event_timestamp")).alias("day")).agg(
        F.count("application_id").cast("bigint").alias("messages"),
        F.approx_count_distinct("application_id", rsd).cast("bigint").alias("approx_distinct_ids"),
    )
    return g.where(F.col("day").isNotNull() & (F.col("messages") > 0))


def approx_heavy_keys(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Heavy-hitter message keys found in one bounded-memory pass, with approximate counts."""
    return heavy_hitters(topic(spark, data_dir), "key", share)
