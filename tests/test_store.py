"""Model store and epoch log: exact round trips and idempotent rewrites."""

import os

import pytest
from pyspark.sql import functions as F

from lendflow.operators.features import FittedFeatures
from lendflow.operators.linear import LinearModel
from lendflow.session import new_run_dir
from lendflow.sources.store import ModelStore, restore_points
from lendflow.streaming.tables import EpochLog


def test_snapshot_round_trip_is_exact(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    f = FittedFeatures((("c", ("b'q", "a\\\\z", "é")),), (("x", 1.0 / 3.0, None), ("y", -2.5e-17, 7.0)))
    m1 = LinearModel((0.1, -1e-300, 1.0 / 7.0, 123456.789), -0.5)
    m2 = LinearModel((1.0, 2.0, 3.0, 4.0), 0.25)
    store.write_snapshot("run-a", 0, 1, m1, f)
    store.write_metrics("run-a", 0, 1, 0.5, 10, 2)
    store.write_snapshots_many("run-a", [(1, 2, m2, f)])
    store.write_metrics_many("run-a", [(1, 2, 0.75, 12, 0)])
    got = store.restore("run-a")
    assert (got.batch_id, got.model_id, got.model, got.features) == (1, 2, m2, f)
    first = store.restore("run-a", before_batch=1)
    assert first.model == m1 and first.features == f
    assert store.restore("run-b") is None
    # a rewrite of a batch replaces its records
    store.write_metrics("run-a", 0, 1, 0.9, 10, 2)
    rows = store.metrics().where("batch_id = 0").collect()
    assert len(rows) == 1 and rows[0]["accuracy"] == 0.9
    assert restore_points(store.snapshots()).count() == 1


def test_epoch_log_rewrite_is_idempotent(spark, tmp_path):
    log = EpochLog(spark, str(tmp_path / "log"))
    a = spark.createDataFrame([("k1", 1), ("k2", 5)], "k string, v int")
    log.write(a, 0)
    log.write(a, 0)  # a replayed micro-batch
    log.write(spark.createDataFrame([("k1", 3)], "k string, v int"), 1)
    assert log.read().count() == 3
    cur = {r["k"]: r["v"] for r in log.current(["k"], []).collect()}
    assert cur == {"k1": 3, "k2": 5}
    assert log.current(["k"], ["v"]).where(F.col("k") == "k1").first()["v"] == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_store_has_one_pair_for_each_batch(spark, data_root, folder):
    from lendflow.plans import models
    from lendflow.sources.store import CommittedStore, committed_pairs

    data = os.path.join(data_root, folder)
    snaps, metrics = (spark.read.parquet(os.path.join(data, f"{t}.parquet")) for t in ("model_snapshots", "batch_metrics"))
    want = {}
    for s in snaps.collect():
        slots = sum(max(len(c["labels"] or []) - 1, 0) for c in s["categories"] or []) + len(s["numerics"] or [])
        if s["complete"] and s["categories"] is not None and s["numerics"] is not None and s["weights"] is not None and len(s["weights"]) == slots and None not in s["weights"]:
            for m in metrics.collect():
                if (s["query_id"], s["batch_id"], s["model_id"]) == (m["query_id"], m["batch_id"], m["model_id"]):
                    key = s["query_id"], s["batch_id"]
                    want[key] = max(want.get(key, (s["written_at"], m["written_at"], s["weights"], m["accuracy"])), (s["written_at"], m["written_at"], s["weights"], m["accuracy"]))
    run = new_run_dir(spark, "repair-test")
    found = models.model_store_repair(spark, data, run).collect()
    assert {(r["query_id"], r["batch_id"]): (r["snapshot_written_at"], r["metrics_written_at"], r["weights"], r["accuracy"]) for r in found} == want
    assert len(found) == len(want) > 0

    store = CommittedStore(spark, f"{run}/committed")
    pairs = store.pairs()
    again = committed_pairs(pairs.withColumn("complete", F.lit(True)).withColumnRenamed("snapshot_written_at", "written_at"), pairs.withColumnRenamed("metrics_written_at", "written_at"))
    assert sorted(map(str, again.select(pairs.columns).collect())) == sorted(map(str, pairs.collect()))
    aside = spark.read.parquet(f"{run}/committed/aside-snapshots")
    assert aside.count() == snaps.count() - snaps.join(pairs, (snaps.query_id == pairs.query_id) & (snaps.batch_id == pairs.batch_id) & (snaps.model_id == pairs.model_id) & (snaps.written_at == pairs.snapshot_written_at), "left_semi").count()
    store.publish(snaps.limit(0), metrics)
    assert store.pairs().count() == 0  # the latest publication counts


def test_kafka_sink_gets_its_options_and_columns(spark):
    """The connector is not at hand, so this stops short of sending."""
    from lendflow.sources.topic import TopicSink, outgoing

    class Writer:
        def format(self, name):
            self.name = name
            return self

        def options(self, **options):
            self.given = options
            return self

    messages = spark.createDataFrame([(b"k", b"v", 3)], "key binary, value binary, offset int")
    sink = TopicSink.kafka("broker:9092", "loans", **{"kafka.acks": "all"})
    writer = sink.configured(Writer())
    assert (writer.name, writer.given) == ("kafka", {"kafka.bootstrap.servers": "broker:9092", "topic": "loans", "kafka.acks": "all"})
    assert outgoing(messages, sink).columns == ["key", "value"]
    assert outgoing(messages.withColumn("topic", F.lit("a")), TopicSink.kafka("broker:9092")).columns == ["key", "value", "topic"]
    with pytest.raises(ValueError):
        outgoing(messages, TopicSink.kafka("broker:9092"))


def test_published_streams_land_in_a_folder(spark, data_root):
    from lendflow.sources.topic import TopicSink, TopicSource, publish_stream, stream_topic
    from lendflow.streaming.runner import run_until_caught_up

    run = new_run_dir(spark, "publish-test")
    source = TopicSource.table(os.path.join(data_root, "sf0.001"))
    run_until_caught_up(publish_stream(stream_topic(spark, source).select("key", "value"), TopicSink.folder(f"{run}/out"), f"{run}/checkpoint"))
    assert spark.read.parquet(f"{run}/out").count() == spark.read.parquet(f"{source.location}/app_messages.parquet").count()
