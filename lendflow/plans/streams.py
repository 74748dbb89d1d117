"""Streaming queries over the application topic.

Each query here runs a Structured Streaming job over everything the topic
holds (available-now trigger), writes its sink under a fresh run folder in the
session's shared checkpoint folder, and returns the sink's contents. The same
jobs run continuously when given a Kafka ``TopicSource`` and a
processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.decode import decode_messages
from lendflow.functions.timecols import utc_date, utc_day_number
from lendflow.loans import HOME_OWNERSHIP, LOAN_INTENT, NUMERIC, PRIOR_DEFAULT, RECORD_FIELDS, TOPIC_COLUMNS
from lendflow.operators.features import finite_sql, sql_string
from lendflow.operators.linear import predict
from lendflow.operators.scoring import score_records, snapshot_margin
from lendflow.plans.common import restore_snapshot
from lendflow.session import new_run_dir
from lendflow.sources.store import ModelStore
from lendflow.sources.topic import TopicSource, stream_topic
from lendflow.streaming.runner import run_until_caught_up, stop_when_caught_up
from lendflow.streaming.tables import EpochLog
from lendflow.streaming.trainer import (
    EpochTrainer,
    FeatureWidthChanged,
    StopRequested,
    StreamTrainer,
    final_metrics,
    run_stream_trainer,
    start_stream_trainer,
)

INGEST_COLUMNS = ["topic", "partition", "offset", "key_text", *RECORD_FIELDS, "event_timestamp"]


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def topic_decode_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the topic from the earliest offsets, decode each value, append decoded rows to a table.

    The file sink commits each micro-batch exactly once with the checkpoint,
    so a restart neither loses nor repeats messages.
    """
    run = run_dir or new_run_dir(spark, "topic-ingest")
    decoded = decode_messages(stream_topic(spark, TopicSource.table(data_dir))).select(*INGEST_COLUMNS)
    writer = decoded.writeStream.format("parquet").option("path", f"{run}/table").option("checkpointLocation", f"{run}/checkpoint")
    run_until_caught_up(writer.queryName(_name("topic_ingest")))
    return spark.read.parquet(f"{run}/table")


def message_source(spark: SparkSession, data_dir: str, run_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """Land every topic message unchanged in a folder, from the earliest offsets.

    The job is started ``restarts`` + 1 times on the same checkpoint; later
    starts find nothing new, which shows a restart neither loses nor repeats.
    """
    run = run_dir or new_run_dir(spark, "message-landing")
    for _ in range(restarts + 1):
        src = stream_topic(spark, TopicSource.table(data_dir)).select(*TOPIC_COLUMNS)
        writer = src.writeStream.format("parquet").option("path", f"{run}/landed").option("checkpointLocation", f"{run}/checkpoint")
        run_until_caught_up(writer.queryName(_name("message_landing")))
    return spark.read.parquet(f"{run}/landed")


def route_messages(messages: DataFrame) -> DataFrame:
    """Messages fit for training addressed to the topic ``clean``, all others to ``dead-letter`` with the first reason
    that applies: no_record, bad_category, bad_number or bad_label. Values stay as they are."""
    allowed = {"person_home_ownership": HOME_OWNERSHIP, "loan_intent": LOAN_INTENT, "previous_loan_defaults_on_file": PRIOR_DEFAULT}
    empty = " AND ".join(f"`{c}` IS NULL" for c in RECORD_FIELDS)
    known = " AND ".join(f"coalesce(`{c}` IN ({', '.join(sql_string(x) for x in values)}), false)" for c, values in allowed.items())
    finite = " AND ".join(finite_sql(c) for c in NUMERIC)
    reason = f"CASE WHEN {empty} THEN 'no_record' WHEN NOT ({known}) THEN 'bad_category' WHEN NOT ({finite}) THEN 'bad_number' WHEN NOT coalesce(label IN (0, 1), false) THEN 'bad_label' END"
    routed = decode_messages(messages).withColumn("reason", F.expr(reason))
    return routed.selectExpr(
        "topic AS source_topic", "partition", "offset", "CASE WHEN reason IS NULL THEN 'clean' ELSE 'dead-letter' END AS topic",
        "CASE WHEN reason IS NULL THEN CAST(nullif(application_id, '') AS BINARY) ELSE key END AS key", "value", "reason",
    )


def dead_letter_routing(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Publish the topic onward: a folder of messages fit for training, and one of dead letters with their reasons."""
    run = run_dir or new_run_dir(spark, "message-routing")
    routed = route_messages(stream_topic(spark, TopicSource.table(data_dir)))
    writer = routed.writeStream.format("parquet").partitionBy("topic").option("path", f"{run}/topics").option("checkpointLocation", f"{run}/checkpoint")
    run_until_caught_up(writer.queryName(_name("message_routing")))
    return spark.read.schema(routed.schema).parquet(f"{run}/topics").select(*routed.columns)


def _trainer(spark, run, **kw) -> StreamTrainer:
    store = ModelStore(spark, f"{run}/store")
    return StreamTrainer(store, f"{run}/staging", f"{run}/work", _name("stream_train"), **kw)


def stream_train(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    source: TopicSource | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Train the default model from the topic stream, one daily batch at a time; returns the metrics table."""
    run = run_dir or new_run_dir(spark, "stream-train")
    trainer = _trainer(spark, run)
    run_id = run_stream_trainer(spark, source or TopicSource.table(data_dir), run, trainer, max_files_per_trigger=max_files_per_trigger)
    return final_metrics(trainer.store, run_id)


def live_topic_training(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    source: TopicSource | None = None,
    interval: str = "30 seconds",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The trainer on a live topic: each day is trained once a later one has begun, the open day is held back.

    The job looks for new messages every ``interval``. Here it is stopped once it has caught up with the topic; started
    again on the same ``run_dir``, it goes on where it stopped, with the open day's messages. Late messages train too.
    Returns the metrics of all closed days. ``start_stream_trainer`` runs the same job until someone stops it.
    """
    run = run_dir or new_run_dir(spark, "live-train")
    trainer = _trainer(spark, run, live=True)
    query = start_stream_trainer(spark, source or TopicSource.table(data_dir), run, trainer, interval, max_files_per_trigger)
    stop_when_caught_up(query)
    return final_metrics(trainer.store, str(query.id))


def stream_train_resume(
    spark: SparkSession,
    data_dir: str,
    stop_between_writes_of: int | None = 3,
    stop_after_batch: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Stop the stream trainer part-way, restart it on the same checkpoint and store, and finish.

    The stop comes between a batch's metrics and its snapshot
    (``stop_between_writes_of``) or right after a batch's snapshot
    (``stop_after_batch``). The restart restores the latest complete snapshot
    of the same run and rewrites what the stop left unfinished, so the metrics
    equal an uninterrupted run's.
    """
    run = run_dir or new_run_dir(spark, "stream-train-resume")
    first = _trainer(spark, run, stop_between_writes_of=stop_between_writes_of, stop_after_batch=stop_after_batch)
    first.query_name = "resume_" + uuid.uuid4().hex[:8]
    try:
        run_stream_trainer(spark, TopicSource.table(data_dir), run, first)
    except Exception as err:
        if "StopRequested" not in str(err) and not isinstance(err, StopRequested):
            raise
    second = _trainer(spark, run)
    second.query_name = first.query_name
    run_id = run_stream_trainer(spark, TopicSource.table(data_dir), run, second)
    return final_metrics(second.store, run_id)


def refit_per_batch_training(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Train with features refitted on every daily batch; stop at the first change of vector width.

    Returns the batches trained before the stop, with their vector width.
    """
    run = run_dir or new_run_dir(spark, "refit-train")
    trainer = _trainer(spark, run, refit_each_batch=True)
    try:
        run_stream_trainer(spark, TopicSource.table(data_dir), run, trainer)
    except Exception as err:
        if "feature width changed" not in str(err) and not isinstance(err, FeatureWidthChanged):
            raise
    run_id = trainer.run_id
    m = final_metrics(trainer.store, run_id)
    widths = trainer.store.snapshots().where(F.col("query_id") == F.lit(run_id)).groupBy("batch_id").agg(
        F.max(F.struct("written_at", F.size("weights").alias("w"))).alias("s")
    )
    return m.join(widths.select("batch_id", F.col("s.w").cast("int").alias("width")), "batch_id", "left")


def processing_time_stream_train(spark: SparkSession, data_dir: str, interval: str = "30 seconds", run_dir: str | None = None) -> DataFrame:
    """Train on whole processing-time micro-batches, with features refitted for each.

    The first micro-batch holds the whole backlog. Returns one metrics row per
    trained micro-batch.
    """
    run = run_dir or new_run_dir(spark, "processing-time-train")
    store = ModelStore(spark, f"{run}/store")
    trainer = EpochTrainer(store, _name("pt_train"))
    writer = (
        stream_topic(spark, TopicSource.table(data_dir))
        .writeStream.queryName(trainer.query_name)
        .option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(trainer)
    )
    q = run_until_caught_up(writer, processing_time=interval)
    return final_metrics(store, str(q.id))


def stream_scoring(spark: SparkSession, data_dir: str, query_id: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Score the topic stream with a saved model version loaded once; append one prediction per scorable message."""
    run = run_dir or new_run_dir(spark, "stream-scoring")
    snap = restore_snapshot(spark, data_dir, query_id)
    if snap is None:
        return spark.createDataFrame([], "partition int, offset bigint, application_id string, label int, margin double, probability double, prediction int")
    decoded = decode_messages(stream_topic(spark, TopicSource.table(data_dir)))
    scored = score_records(decoded, snap, ["partition", "offset", "application_id", "label"])
    writer = scored.writeStream.format("parquet").option("path", f"{run}/predictions").option("checkpointLocation", f"{run}/checkpoint")
    run_until_caught_up(writer.queryName(_name("stream_scoring")))
    return spark.read.parquet(f"{run}/predictions")


def stream_accuracy_monitor(spark: SparkSession, data_dir: str, query_id: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Per daily batch of the stream: a fixed saved model's accuracy and predicted versus observed default rate.

    Every micro-batch logs one row of sums for each day it touches, also for days without a scored message, since
    batch 0 is the earliest day of all messages. The monitoring view adds the sums up and numbers the days.
    """
    run = run_dir or new_run_dir(spark, "accuracy-monitor")
    snap = restore_snapshot(spark, data_dir, query_id)
    if snap is None:
        return spark.createDataFrame([], "batch_id bigint, rows bigint, accuracy double, predicted_rate double, default_rate double")
    log = EpochLog(spark, f"{run}/monitor")
    encodable, margin = snapshot_margin(snap)
    scored = F.when(encodable & F.coalesce(F.col("label").isin(0, 1), F.lit(False)), margin)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        found = decode_messages(batch).select(utc_day_number(F.col("msg_timestamp")).alias("day"), "label", scored.alias("margin"))
        prediction = predict(F.col("margin"))
        sums = found.groupBy("day").agg(
            F.count("margin").alias("rows"),
            F.sum(F.when(F.col("margin").isNotNull() & (prediction == F.col("label")), 1).otherwise(0)).alias("right"),
            F.sum(F.when(F.col("margin").isNotNull(), prediction).otherwise(0)).alias("predicted"),
            F.sum(F.when(F.col("margin").isNotNull(), F.col("label")).otherwise(0)).alias("defaults"),
        )
        log.write(sums, epoch_id)

    writer = stream_topic(spark, TopicSource.table(data_dir)).writeStream.option("checkpointLocation", f"{run}/checkpoint").foreachBatch(handle)
    run_until_caught_up(writer.queryName(_name("accuracy_monitor")))
    parts = log.read("day bigint, rows bigint, right bigint, predicted bigint, defaults bigint, _epoch bigint")
    first = parts.agg(F.min("day")).first()[0]
    days = parts.groupBy("day").agg(*[F.sum(c).alias(c) for c in ["rows", "right", "predicted", "defaults"]]).where("rows > 0")
    return days.select(
        (F.col("day") - F.lit(first)).cast("bigint").alias("batch_id"),
        "rows",
        (F.col("right") / F.col("rows")).alias("accuracy"),
        (F.col("predicted") / F.col("rows")).alias("predicted_rate"),
        (F.col("defaults") / F.col("rows")).alias("default_rate"),
    )


def _update_log(spark: SparkSession, agg: DataFrame, run: str, name: str) -> EpochLog:
    """Run a streaming aggregation in update mode, logging each micro-batch's updated rows."""
    log = EpochLog(spark, f"{run}/{name}")
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(lambda df, epoch_id: log.write(df, epoch_id))
    )
    run_until_caught_up(writer.queryName(_name(name)))
    return log


def daily_label_rate(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    source: TopicSource | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-event-day counts of applications, labelled rows and defaults, late arrivals included.

    The aggregation state lives in the stream's checkpoint; each micro-batch
    logs the days it updated, and the current table is the latest row per day.
    """
    run = run_dir or new_run_dir(spark, "daily-label-rate")
    # no filter before the aggregation: messages without event time form a NULL day, dropped when read
    d = decode_messages(stream_topic(spark, source or TopicSource.table(data_dir), max_files_per_trigger=max_files_per_trigger))
    agg = d.groupBy(utc_date(F.col("event_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("label").isin(0, 1), 1).otherwise(0)).alias("labelled"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("defaults"),
    )
    cur = _update_log(spark, agg, run, "daily_label_rate").current(["day"], []).where(F.col("day").isNotNull())
    return cur.select(
        "day", F.col("messages").cast("bigint"), F.col("labelled").cast("bigint"), F.col("defaults").cast("bigint"),
        F.when(F.col("labelled") > 0, F.col("defaults") / F.col("labelled")).alias("default_rate"),
    )


def hourly_application_counts(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    source: TopicSource | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tumbling one-hour event-time windows: messages, exact distinct ids and requested amount.

    The stream keeps one state row per (window, application id) with no
    watermark, so late messages still reach their window; distinct ids are
    then the number of id rows per window.
    """
    run = run_dir or new_run_dir(spark, "hourly-counts")
    d = decode_messages(stream_topic(spark, source or TopicSource.table(data_dir), max_files_per_trigger=max_files_per_trigger)).where(F.col("event_timestamp").isNotNull())
    agg = d.groupBy(F.window("event_timestamp", "1 hour").alias("w"), "application_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("loan_amnt").alias("amount")
    )
    agg = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "application_id", "n", "amount")
    cur = _update_log(spark, agg, run, "hourly_counts").current(["window_start", "window_end", "application_id"], [])
    return cur.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.count("application_id").cast("bigint").alias("distinct_ids"),
        F.sum("amount").cast("bigint").alias("total_amount"),
    )


def watermarked_window_counts(spark: SparkSession, data_dir: str, delay: str = "1 hour", run_dir: str | None = None) -> DataFrame:
    """Hourly event-time windows finalised by a watermark; messages later than the watermark are dropped.

    Output (append mode): window_start, window_end, messages, total_amount,
    one row per window once the watermark has passed its end.
    """
    run = run_dir or new_run_dir(spark, "watermarked-counts")
    d = decode_messages(stream_topic(spark, TopicSource.table(data_dir))).where(F.col("event_timestamp").isNotNull())
    agg = (
        d.withWatermark("event_timestamp", delay)
        .groupBy(F.window("event_timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("messages"), F.sum("loan_amnt").cast("bigint").alias("total_amount"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "total_amount")
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", f"{run}/windows").option("checkpointLocation", f"{run}/checkpoint")
    run_until_caught_up(writer.queryName(_name("watermarked")))
    return spark.read.parquet(f"{run}/windows")


def rate_limited_stream_read(
    spark: SparkSession,
    data_dir: str,
    source: TopicSource | None = None,
    max_offsets: int = 2000,
    max_files: int = 1,
    run_dir: str | None = None,
) -> DataFrame:
    """Read the topic in bounded micro-batches and report each micro-batch's share of the backlog.

    Spark's own limits do it: a Kafka topic gives at most ``max_offsets`` messages per trigger, a captured one at most
    ``max_files`` files. Output per micro-batch: batch_id, messages, partitions, min_offset, max_offset.
    """
    run = run_dir or new_run_dir(spark, "rate-limited-read")
    log = EpochLog(spark, f"{run}/batches")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        s = batch.agg(
            F.count(F.lit(1)).cast("bigint").alias("messages"),
            F.countDistinct("partition").cast("bigint").alias("partitions"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        log.write(s, epoch_id)

    src = stream_topic(spark, source or TopicSource.table(data_dir), max_offsets_per_trigger=max_offsets, max_files_per_trigger=max_files)
    writer = src.writeStream.option("checkpointLocation", f"{run}/checkpoint").foreachBatch(handle)
    run_until_caught_up(writer.queryName(_name("rate_limited")))
    read = log.read("messages bigint, partitions bigint, min_offset bigint, max_offset bigint, _epoch bigint")
    return read.select(F.col("_epoch").alias("batch_id"), "messages", "partitions", "min_offset", "max_offset")


def stream_dedup_first_seen(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    source: TopicSource | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass on only the first message seen for each application id; seen ids are checkpointed state.

    A streaming aggregation per id keeps the first message and the micro-batch
    time at which the id was first seen. Spark pre-aggregates each micro-batch
    on the map side, so an id carrying a large share of the traffic is reduced
    before the shuffle. Each micro-batch passes on the ids first seen in it;
    its output replaces its own log partition, so a replay changes nothing.
    """
    run = run_dir or new_run_dir(spark, "stream-dedup")
    src = source or TopicSource.table(data_dir)
    d = decode_messages(stream_topic(spark, src, max_files_per_trigger=max_files_per_trigger)).where(F.col("application_id").isNotNull())
    d = d.withColumn("_batch_time", F.current_timestamp())  # the same value for a whole micro-batch
    state = d.groupBy("application_id").agg(
        F.min(F.struct("partition", "offset", "event_timestamp")).alias("first"),
        F.min("_batch_time").alias("_seen"),
        F.max("_batch_time").alias("_now"),
    )
    log = EpochLog(spark, f"{run}/first_seen")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = batch.where(F.col("_seen") == F.col("_now")).select("application_id", "first.*")
        log.write(new, epoch_id)

    writer = state.writeStream.outputMode("update").option("checkpointLocation", f"{run}/checkpoint").foreachBatch(handle)
    run_until_caught_up(writer.queryName(_name("stream_dedup")))
    return log.read().select("application_id", "partition", "offset", "event_timestamp")


def stream_application_upsert(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    source: TopicSource | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the latest state of each application by merging decoded stream messages by application id.

    Each micro-batch reduces itself to one winner per id and logs it; the
    table's current row per id is the greatest (broker time, partition,
    offset) across the log, so replays and batch order do not change it.
    """
    run = run_dir or new_run_dir(spark, "application-upsert")
    log = EpochLog(spark, f"{run}/upserts")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        d = decode_messages(batch).where(F.col("application_id").isNotNull())
        rest = [c for c in RECORD_FIELDS if c != "application_id"] + ["event_timestamp"]
        best = d.groupBy("application_id").agg(F.max(F.struct("msg_timestamp", "partition", "offset", *rest)).alias("v"))
        log.write(best.select("application_id", "v.*"), epoch_id)

    writer = stream_topic(spark, source or TopicSource.table(data_dir), max_files_per_trigger=max_files_per_trigger).writeStream.option("checkpointLocation", f"{run}/checkpoint").foreachBatch(handle)
    run_until_caught_up(writer.queryName(_name("application_upsert")))
    cur = log.current(["application_id"], ["msg_timestamp", "partition", "offset"])
    return cur.select(*RECORD_FIELDS, "event_timestamp", "partition", "offset", "msg_timestamp")
