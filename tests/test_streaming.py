"""Streaming jobs against batch computations over the same topic."""

import os

import pytest
from pyspark.sql import functions as F

from lendflow.functions.timecols import utc_date
from lendflow.plans import streams, topic, training
from lendflow.plans.common import decoded_topic


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stream_trainer_equals_batch_and_restart(spark, small):
    live = {r["batch_id"]: r for r in streams.stream_train(spark, small).collect()}
    resumed = {r["batch_id"]: r for r in streams.stream_train_resume(spark, small, stop_between_writes_of=2).collect()}
    batch = {r["batch_id"]: r for r in training.prequential_accuracy(spark, small).collect()}
    assert set(live) == set(resumed) == set(batch)
    for k, r in live.items():
        assert (r["model_id"], r["n_rows"], r["n_dropped"], r["accuracy"]) == (
            resumed[k]["model_id"], resumed[k]["n_rows"], resumed[k]["n_dropped"], resumed[k]["accuracy"]
        )
        assert abs(batch[k]["accuracy_after"] - r["accuracy"]) < 1e-12
        assert batch[k]["rows"] == r["n_rows"] - r["n_dropped"]
    assert sorted(r["model_id"] for r in live.values()) == list(range(1, len(live) + 1))


@pytest.mark.parametrize("stop", [{"stop_between_writes_of": 0}, {"stop_between_writes_of": None, "stop_after_batch": 9}])
def test_restart_at_other_points(spark, small, stop):
    live = sorted(tuple(r) for r in streams.stream_train(spark, small).collect())
    resumed = sorted(tuple(r) for r in streams.stream_train_resume(spark, small, **stop).collect())
    assert live == resumed


def test_landing_is_exactly_once_across_restarts(spark, small):
    landed = streams.message_source(spark, small, restarts=2)
    src = topic.topic(spark, small) if hasattr(topic, "topic") else None
    n = spark.read.parquet(os.path.join(small, "app_messages.parquet")).count()
    assert landed.count() == n
    assert landed.select("topic", "partition", "offset").distinct().count() == n
    assert src is None or src.count() == n


def test_ingest_keeps_every_message(spark, small):
    got = streams.topic_decode_ingest(spark, small)
    want = decoded_topic(spark, small)
    assert got.count() == want.count()
    key = ["partition", "offset"]
    assert got.select(*key, "application_id", "event_timestamp").exceptAll(want.select(*key, "application_id", "event_timestamp")).count() == 0


def test_running_daily_counts_equal_batch(spark, small):
    got = {r["day"]: (r["messages"], r["labelled"], r["defaults"]) for r in streams.daily_label_rate(spark, small).collect()}
    d = decoded_topic(spark, small).where(F.col("event_timestamp").isNotNull())
    want = d.groupBy(utc_date(F.col("event_timestamp")).alias("day")).agg(
        F.count(F.lit(1)), F.sum(F.col("label").isin(0, 1).cast("int")), F.sum((F.col("label") == 1).cast("int"))
    )
    assert got == {r[0]: (r[1], r[2] or 0, r[3] or 0) for r in want.collect()}


def test_hourly_windows_equal_batch(spark, small):
    got = {r["window_start"]: (r["messages"], r["distinct_ids"], r["total_amount"]) for r in streams.hourly_application_counts(spark, small).collect()}
    d = decoded_topic(spark, small).where(F.col("event_timestamp").isNotNull())
    want = d.groupBy(F.window("event_timestamp", "1 hour").start.alias("w")).agg(
        F.count(F.lit(1)), F.countDistinct("application_id"), F.sum("loan_amnt")
    )
    assert got == {r[0]: (r[1], r[2], r[3]) for r in want.collect()}


def test_upsert_and_first_seen(spark, small):
    d = decoded_topic(spark, small).where(F.col("application_id").isNotNull())
    ids = {r[0] for r in d.select("application_id").distinct().collect()}
    first = streams.stream_dedup_first_seen(spark, small).collect()
    assert sorted(r["application_id"] for r in first) == sorted(ids)
    up = {r["application_id"]: (r["partition"], r["offset"]) for r in streams.stream_application_upsert(spark, small).collect()}
    best = d.groupBy("application_id").agg(F.max(F.struct("msg_timestamp", "partition", "offset")).alias("b")).collect()
    assert up == {r["application_id"]: (r["b"]["partition"], r["b"]["offset"]) for r in best}


def test_first_seen_over_several_micro_batches(spark, small, tmp_path):
    import time

    from lendflow.sources.topic import TopicSource

    t = spark.read.parquet(os.path.join(small, "app_messages.parquet"))
    land = str(tmp_path / "landed")
    for p in range(4):  # one file per topic partition, written in order so the stream reads them in order
        t.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(land)
        time.sleep(1.1)
    got = streams.stream_dedup_first_seen(spark, small, source=TopicSource.files(land), max_files_per_trigger=1).collect()
    d = decoded_topic(spark, small).where(F.col("application_id").isNotNull()).select("application_id", "partition").collect()
    first_part = {}
    for r in d:
        first_part[r["application_id"]] = min(first_part.get(r["application_id"], 99), r["partition"])
    assert sorted(r["application_id"] for r in got) == sorted(first_part)
    assert all(r["partition"] == first_part[r["application_id"]] for r in got)


@pytest.mark.parametrize("columns, query", [
    (["*"], streams.daily_label_rate),
    (["*"], streams.hourly_application_counts),
    (["*"], streams.message_source),
    (["batch_id", "model_id", "rows"], training.prequential_accuracy),
    (["*"], streams.stream_application_upsert),
    (["application_id"], streams.stream_dedup_first_seen),
    (["*"], streams.stream_scoring),
    (["*"], streams.topic_decode_ingest),
    (["*"], streams.watermarked_window_counts),
])
def test_topic_stored_as_a_folder_of_files(spark, small, tmp_path, columns, query):
    folder = str(tmp_path)
    spark.read.parquet(os.path.join(small, "app_messages.parquet")).repartition(3).write.parquet(f"{folder}/app_messages.parquet")
    spark.read.parquet(os.path.join(small, "model_snapshots.parquet")).write.parquet(f"{folder}/model_snapshots.parquet")
    found, want = (sorted(map(repr, query(spark, d).select(*columns).collect())) for d in (folder, small))
    assert want and found == want


def test_trainer_over_time_ordered_micro_batches(spark, small, tmp_path):
    import time

    from lendflow.sources.topic import TopicSource

    t = spark.read.parquet(os.path.join(small, "app_messages.parquet"))
    lo, hi = t.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    cuts = [lo + (hi - lo) * k // 4 for k in range(5)]
    cuts[-1] += 1
    land = str(tmp_path / "landed")
    for a, b in zip(cuts, cuts[1:]):  # four files of consecutive create-time ranges, written in order
        t.where((F.unix_micros("timestamp") >= a) & (F.unix_micros("timestamp") < b)).coalesce(1).write.mode("append").parquet(land)
        time.sleep(1.1)
    one = sorted(tuple(r) for r in streams.stream_train(spark, small).collect())
    many = sorted(tuple(r) for r in streams.stream_train(spark, small, source=TopicSource.files(land), max_files_per_trigger=1).collect())
    assert one == many


@pytest.mark.parametrize("order", ["partition", "reverse"])
def test_trainer_uses_every_message_in_any_order(spark, small, tmp_path, order):
    import time

    from lendflow.sources.topic import TopicSource

    t = spark.read.parquet(os.path.join(small, "app_messages.parquet"))
    middle = t.selectExpr("percentile(unix_micros(timestamp), 0.5)").first()[0]
    late = F.unix_micros("timestamp") >= middle
    land = str(tmp_path / "landed")
    for part in [F.col("partition") == p for p in range(4)] if order == "partition" else [late, ~late]:
        t.where(part).coalesce(1).write.mode("append").parquet(land)
        time.sleep(1.1)
    one = sorted(tuple(r) for r in streams.stream_train(spark, small).collect())
    many = sorted(tuple(r) for r in streams.stream_train(spark, small, source=TopicSource.files(land), max_files_per_trigger=1).collect())
    assert one == many


def test_live_trainer_goes_back_for_late_messages(spark, small, tmp_path):
    import time

    from lendflow.sources.store import ModelStore
    from lendflow.sources.topic import TopicSource
    from lendflow.streaming.trainer import StreamTrainer, final_metrics, run_stream_trainer, start_stream_trainer

    t = spark.read.parquet(os.path.join(small, "app_messages.parquet"))
    land, run = str(tmp_path / "landed"), str(tmp_path / "run")
    t.where("partition = 0").coalesce(1).write.parquet(land)
    make = lambda live: StreamTrainer(ModelStore(spark, f"{run}/store"), f"{run}/staging", f"{run}/work", "live_trainer_test", live=live)
    query = start_stream_trainer(spark, TopicSource.files(land), run, make(True), interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    closed = final_metrics(ModelStore(spark, f"{run}/store"), str(query.id)).count()
    time.sleep(1.1)
    t.where("partition > 0").coalesce(1).write.mode("append").parquet(land)
    last = make(False)
    run_stream_trainer(spark, TopicSource.files(land), run, last)
    got = sorted(tuple(r) for r in final_metrics(last.store, str(query.id)).collect())
    want = sorted(tuple(r) for r in streams.stream_train(spark, small).collect())
    assert 0 < closed < len(want) and got == want


@pytest.mark.parametrize("order", ["by day", "newest first", "mixed"])
def test_live_training_equals_all_messages_at_once(spark, small, tmp_path, order):
    """After every portion and restart, the table has what a bounded run gives for the messages so far, without the open day."""
    import time

    from lendflow.functions.timecols import utc_day_number
    from lendflow.sources.topic import TopicSource

    day = utc_day_number(F.col("timestamp"))
    t = spark.read.parquet(os.path.join(small, "app_messages.parquet")).withColumn("d", day)
    first = t.agg(F.min("d")).first()[0]
    t = t.where(F.col("d") < first + 5)  # a few days are enough here
    portions = {
        "by day": [F.col("d") < first + 2, F.col("d").between(first + 2, first + 3), F.col("d") > first + 3],
        "newest first": [F.col("d") > first + 3, F.col("d") == first + 1, (F.col("d") <= first + 3) & (F.col("d") != first + 1)],
        "mixed": [F.col("offset") % 3 == k for k in range(3)],
    }[order]
    land, run = str(tmp_path / "landed"), str(tmp_path / "run")
    for k, portion in enumerate(portions):
        t.where(portion).drop("d").coalesce(1).write.mode("append").parquet(land)
        got = sorted(tuple(r) for r in streams.live_topic_training(spark, small, run, TopicSource.files(land), interval="1 second").collect())
        whole = sorted(tuple(r) for r in streams.stream_train(spark, small, source=TopicSource.files(land)).collect())
        latest = spark.read.parquet(land).agg(F.max(day) - F.min(day)).first()[0]
        assert got == [r for r in whole if r[0] != latest], k
        time.sleep(1.1)


def test_merged_views_over_several_micro_batches(spark, small, tmp_path):
    import time

    from lendflow.sources.topic import TopicSource

    t = spark.read.parquet(os.path.join(small, "app_messages.parquet"))
    land = str(tmp_path / "landed")
    for p in range(4):  # each file spans the whole period, so keys are updated in several micro-batches
        t.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(land)
        time.sleep(1.1)
    src = TopicSource.files(land)
    from tests.compare import canonical

    for fn in (streams.daily_label_rate, streams.hourly_application_counts, streams.stream_application_upsert):
        one = canonical(map(tuple, fn(spark, small).collect()))
        many = canonical(map(tuple, fn(spark, small, source=src, max_files_per_trigger=1).collect()))
        assert one == many, fn.__name__


def test_rate_limited_read_covers_topic_in_bounded_batches(spark, small, tmp_path):
    from lendflow.sources.topic import TopicSource

    t = spark.read.parquet(os.path.join(small, "app_messages.parquet"))
    t.repartition(5).write.parquet(str(tmp_path / "landed"))
    out = streams.rate_limited_stream_read(spark, small, TopicSource.files(str(tmp_path / "landed")), max_files=2).collect()
    assert len(out) == 3 and sum(r["messages"] for r in out) == t.count()
    assert all(r["messages"] <= t.count() // 5 * 2 + 2 for r in out)


def test_watermarked_windows_are_final_counts(spark, small):
    got = streams.watermarked_window_counts(spark, small, delay="1 hour").collect()
    d = decoded_topic(spark, small).where(F.col("event_timestamp").isNotNull())
    want = {r[0]: r[1] for r in d.groupBy(F.window("event_timestamp", "1 hour").start).count().collect()}
    latest = d.agg(F.max("event_timestamp")).first()[0]
    assert got
    for r in got:
        assert r["messages"] == want[r["window_start"]]
        assert r["window_end"].timestamp() <= latest.timestamp() - 3600


def test_processing_time_trainer_takes_the_backlog_at_once(spark, small):
    out = streams.processing_time_stream_train(spark, small).collect()
    n = spark.read.parquet(os.path.join(small, "app_messages.parquet")).count()
    assert len(out) == 1 and out[0]["model_id"] == 1 and out[0]["n_rows"] == n
    assert 0.5 < out[0]["accuracy"] <= 1.0
