"""The stream trainer: incremental default-model training from the application topic.

Training batches are UTC days of the broker create time, numbered from the
earliest day received. Micro-batches from the stream do not line up with days,
so each micro-batch is decoded and staged, partitioned by day and epoch. A
bounded run trains all days once everything is staged. A live run holds back the
latest day seen, which is still open, and trains every earlier one.

Every message is trained on. When one arrives for a day that was trained
before, the run goes back to the snapshot before that day and trains again
from there; an earlier first day renumbers the batches and trains all of them
again. Staged days are kept for this. So after every micro-batch the metrics are
those of a run that had received all messages so far at once.

State lives in the model store, not in the Python process:

* every trained day writes its metrics record first and its snapshot last;
* on restart the trainer restores the latest complete snapshot of its own run
  (the streaming query id, which the checkpoint keeps across restarts), with
  the frozen features stored in it, and continues the model-id count;
* a replayed micro-batch rewrites the same staging partitions and a replayed
  day rewrites the same metrics and snapshot partitions, so replays are
  idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.decode import decode_messages
from lendflow.functions.timecols import utc_day_number
from lendflow.loans import CATEGORICAL, L2_ALPHA, LABEL, LEARNING_RATE, NUMERIC, RECORD_FIELDS, STEPS_PER_BATCH
from lendflow.operators.features import FittedFeatures, fit_features, fitting_condition, in_vocabulary, slot_columns
from lendflow.operators.incremental import count_batches, run_incremental
from lendflow.operators.linear import BatchOutcome, LinearModel, train_steps
from lendflow.sources.store import ModelStore, matching_paths
from lendflow.sources.topic import TopicSource, stream_topic
from lendflow.streaming.runner import run_until_caught_up


class FeatureWidthChanged(RuntimeError):
    """A refitted batch would change the feature vector width of a carried-over model."""

    def __init__(self, batch_id: int, previous: int, new: int):
        super().__init__(f"feature width changed at batch {batch_id}: {previous} -> {new}; stopping before training it")
        self.batch_id = batch_id


class StopRequested(RuntimeError):
    """Raised on purpose to stop a run at a chosen point (used for restart drills)."""


STAGED_COLUMNS = ["partition", "offset", "msg_timestamp", *RECORD_FIELDS]


class StreamTrainer:
    """``foreachBatch`` handler that trains the default model day by day.

    ``refit_each_batch`` refits vocabularies and moments on every batch and
    stops with ``FeatureWidthChanged``
    when the vector width changes; otherwise features are fitted on batch 0
    and frozen. ``stop_after_batch`` and ``stop_between_writes_of`` raise
    ``StopRequested`` after that batch's snapshot, or between its metrics and
    its snapshot, to exercise recovery.
    """

    def __init__(
        self,
        store: ModelStore,
        staging_path: str,
        work_path: str,
        query_name: str,
        refit_each_batch: bool = False,
        live: bool = False,
        steps: int = STEPS_PER_BATCH,
        lr: float = LEARNING_RATE,
        alpha: float = L2_ALPHA,
        stop_after_batch: int | None = None,
        stop_between_writes_of: int | None = None,
    ):
        self.store = store
        self.spark: SparkSession = store.spark
        self.staging_path = staging_path.rstrip("/")
        self.work_path = work_path.rstrip("/")
        self.query_name = query_name
        self.refit = refit_each_batch
        self.steps, self.lr, self.alpha = steps, lr, alpha
        self.stop_after_batch = stop_after_batch
        self.stop_between_writes_of = stop_between_writes_of
        self.run_id: str | None = None
        self.live = live

    # -- streaming entry points ------------------------------------------
    def bind(self, run_id: str) -> None:
        self.run_id = run_id

    def _resolve_run_id(self) -> str:
        if self.run_id is None:
            for q in self.spark.streams.active:
                if q.name == self.query_name:
                    self.run_id = str(q.id)
        if self.run_id is None:
            raise RuntimeError(f"streaming query {self.query_name!r} is not active")
        return self.run_id

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self._resolve_run_id()
        batch = batch.withColumn("_day", utc_day_number(F.col("timestamp"))).hint("rebalance", "_day").drop("_day")
        decoded = decode_messages(batch).select(*STAGED_COLUMNS)
        staged = decoded.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint")).withColumn(
            "day", utc_day_number(F.col("msg_timestamp"))
        )
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "epoch")
            .parquet(self.staging_path)
        )
        if self.live:
            self.advance(epoch_id)

    def finish(self) -> None:
        """Train every staged day that is still open: the input has ended."""
        self.advance()

    # -- training ---------------------------------------------------------
    def _staged_days(self, epoch: int | None) -> dict[int, int]:
        """Days with staged messages of one micro-batch, or of all, each with its latest micro-batch: from folder names alone."""
        found: dict[int, int] = {}
        for path in matching_paths(self.spark, f"{self.staging_path}/day=*/epoch={'*' if epoch is None else epoch}"):
            day, number = (part.split("=")[1] for part in path.rsplit("/", 2)[1:])
            if day.lstrip("-").isdigit():  # messages without a create time belong to no day
                found[int(day)] = max(int(number), found.get(int(day), -1))
        return found

    def advance(self, epoch: int | None = None) -> None:
        """Train the days that are due. With ``epoch``, that micro-batch alone is new and the latest day is still open."""
        run_id = self._resolve_run_id()
        last = self.store.progress(run_id)
        changed = self._staged_days(None if last is None else epoch)
        if not changed:
            return
        days = sorted(int(path.rsplit("=", 1)[1]) for path in matching_paths(self.spark, f"{self.staging_path}/day=[-0-9]*"))
        origin, newest = days[0], max(changed.values())
        restored = self.store.restore_current(run_id)
        if last is not None and last["origin_day"] != origin:
            self.store.write_progress(run_id, origin, newest, from_batch=0)
            restored = None
        elif last is None or newest > last["epoch"]:
            late = min(day - origin for day, number in changed.items() if last is None or number > last["epoch"])
            again = restored is not None and late <= restored.batch_id
            self.store.write_progress(run_id, origin, newest, from_batch=late if again else None)
            if again:
                restored = self.store.restore_current(run_id)
        due = [day for day in days if day - origin > (restored.batch_id if restored is not None else -1) and (epoch is None or day < days[-1])]
        if not due:
            return
        self._origin = origin
        # Only the folders of these days are listed and read; the first day's are needed to fit the features.
        read = lambda chosen: self.spark.read.option("basePath", self.staging_path).parquet(*[f"{self.staging_path}/day={day}" for day in chosen]).withColumn("batch_id", F.col("day") - F.lit(origin))
        if self.refit:
            self._advance_refit(read(due), restored, run_id)
        else:
            self._advance_frozen(read(due), read([origin]), restored, run_id)

    def _write(self, run_id: str, out: BatchOutcome, features: FittedFeatures) -> None:
        self.store.write_metrics(
            run_id, out.batch_id, out.model_id, out.accuracy, out.extra["n_rows"], out.extra["n_dropped"]
        )
        if self.stop_between_writes_of is not None and out.batch_id == self.stop_between_writes_of:
            raise StopRequested(f"stopped between the metrics and the snapshot of batch {out.batch_id}")
        self.store.write_snapshot(run_id, out.batch_id, out.model_id, out.model, features)
        if self.stop_after_batch is not None and out.batch_id == self.stop_after_batch:
            raise StopRequested(f"stopped after batch {out.batch_id}")

    def _write_many(self, run_id: str, outs: list[BatchOutcome], features: FittedFeatures) -> None:
        """Write the metrics of all newly trained batches in one job, then their snapshots in one job.

        Every batch's metrics still precede its snapshot. A stop between the
        two jobs leaves batches with metrics but no snapshot; a restart
        restores the last complete snapshot and rewrites them with the same
        values.
        """
        self.store.write_metrics_many(
            run_id, [(o.batch_id, o.model_id, o.accuracy, o.extra["n_rows"], o.extra["n_dropped"]) for o in outs]
        )
        snaps = [(o.batch_id, o.model_id, o.model, features) for o in outs]
        if self.stop_between_writes_of is not None and any(o.batch_id == self.stop_between_writes_of for o in outs):
            self.store.write_snapshots_many(run_id, [s for s in snaps if s[0] < self.stop_between_writes_of])
            raise StopRequested(f"stopped between the metrics and the snapshot of batch {self.stop_between_writes_of}")
        if self.stop_after_batch is not None and any(o.batch_id == self.stop_after_batch for o in outs):
            self.store.write_snapshots_many(run_id, [s for s in snaps if s[0] <= self.stop_after_batch])
            raise StopRequested(f"stopped after batch {self.stop_after_batch}")
        self.store.write_snapshots_many(run_id, snaps)

    def _advance_frozen(self, rows: DataFrame, first_day: DataFrame, restored, run_id: str) -> None:
        fit_rows = fitting_condition(CATEGORICAL, NUMERIC, LABEL)
        if restored is not None:
            features, model, first_id = restored.features, restored.model, restored.model_id + 1
        else:
            features = fit_features(first_day.where(fit_rows), CATEGORICAL, NUMERIC)
            model, first_id = LinearModel.zeros(features.width), 1
        usable = fit_rows & in_vocabulary(features)
        # Train on the staging folder's own day partitions, so each day reads only its files.
        outs = run_incremental(
            rows,
            "day",
            LABEL,
            features,
            usable,
            f"{self.work_path}/encoded-{uuid.uuid4().hex[:8]}",
            model=model,
            first_model_id=first_id,
            steps=self.steps,
            lr=self.lr,
            alpha=self.alpha,
            staged=True,
        )
        for o in outs:
            o.batch_id -= self._origin
        self._write_many(run_id, outs, features)

    def _advance_refit(self, rows: DataFrame, restored, run_id: str) -> None:
        fit_rows = fitting_condition(CATEGORICAL, NUMERIC, LABEL)
        counts = count_batches(rows, "batch_id", fit_rows)
        model = restored.model if restored is not None else None
        width = restored.features.width if restored is not None else None
        next_id = restored.model_id + 1 if restored is not None else 1
        for b in sorted(counts):
            if counts[b].usable == 0:
                continue
            batch_rows = rows.where((F.col("batch_id") == F.lit(b)) & fit_rows)
            features = fit_features(batch_rows, CATEGORICAL, NUMERIC)
            if width is not None and features.width != width:
                raise FeatureWidthChanged(b, width, features.width)
            slots = [f"s{i}" for i in range(features.width)]
            enc = batch_rows.select(F.col(LABEL), *[c.alias(n) for c, n in zip(slot_columns(features), slots)])
            model, n, correct = train_steps(enc, slots, LABEL, model or LinearModel.zeros(features.width), self.steps, self.lr, self.alpha)
            out = BatchOutcome(b, next_id, n, 0, correct, model)
            out.extra.update(n_rows=counts[b].rows, n_dropped=counts[b].rows - counts[b].usable)
            self._write(run_id, out, features)
            width, next_id = features.width, next_id + 1


def run_stream_trainer(spark: SparkSession, source: TopicSource, run_dir: str, trainer: StreamTrainer,
                       max_files_per_trigger: int | None = None) -> str:
    """Run the trainer over everything the topic holds now, then train the open days.

    Returns the run id (the streaming query id kept by the checkpoint).
    """
    writer = (
        stream_topic(spark, source, max_files_per_trigger=max_files_per_trigger)
        .writeStream.queryName(trainer.query_name)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .foreachBatch(trainer)
    )
    q = run_until_caught_up(writer)
    trainer.bind(str(q.id))
    trainer.finish()
    return str(q.id)


def start_stream_trainer(spark: SparkSession, source: TopicSource, run_dir: str, trainer: StreamTrainer, interval: str = "30 seconds",
                         max_files_per_trigger: int | None = None):
    """Start a trainer that keeps running, with a micro-batch each ``interval``; returns the streaming query.

    ``trainer`` must be live: it trains days as they close and leaves the open
    day for later micro-batches, of this start or the next one on ``run_dir``.
    """
    messages = stream_topic(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = messages.writeStream.queryName(trainer.query_name).option("checkpointLocation", f"{run_dir}/checkpoint")
    return writer.trigger(processingTime=interval).foreachBatch(trainer).start()


def final_metrics(store: ModelStore, run_id: str) -> DataFrame:
    """The run's metrics table: the last record written for each batch, without batches that were withdrawn."""
    m = store.current(store.metrics(), run_id)
    best = m.groupBy("batch_id").agg(F.max(F.struct("written_at", "model_id", "n_rows", "n_dropped", "accuracy")).alias("r"))
    return best.select(
        F.col("batch_id").cast("bigint"),
        F.col("r.model_id").alias("model_id"),
        F.col("r.n_rows").alias("n_rows"),
        F.col("r.n_dropped").alias("n_dropped"),
        F.col("r.accuracy").alias("accuracy"),
    )


class EpochTrainer:
    """``foreachBatch`` handler training on whole micro-batches.

    Each non-empty micro-batch is one training batch: its features are refitted
    on its own rows, the carried-over weights are updated, and metrics and a
    snapshot keyed by the micro-batch id are written. A batch that would change
    the vector width stops the run with ``FeatureWidthChanged``.
    """

    def __init__(self, store: ModelStore, query_name: str, steps: int = STEPS_PER_BATCH, lr: float = LEARNING_RATE, alpha: float = L2_ALPHA):
        self.store = store
        self.spark = store.spark
        self.query_name = query_name
        self.steps, self.lr, self.alpha = steps, lr, alpha

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        run_id = next(str(q.id) for q in self.spark.streams.active if q.name == self.query_name)
        batch = batch.hint("rebalance")
        rows = decode_messages(batch).select(*RECORD_FIELDS).persist()
        try:
            fit_rows = fitting_condition(CATEGORICAL, NUMERIC, LABEL)
            c = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(fit_rows, 1).otherwise(0)).alias("u")).collect()[0]
            if not c["u"]:
                return
            restored = self.store.restore(run_id, before_batch=epoch_id)
            usable = rows.where(fit_rows)
            features = fit_features(usable, CATEGORICAL, NUMERIC)
            if restored is not None and restored.features.width != features.width:
                raise FeatureWidthChanged(epoch_id, restored.features.width, features.width)
            model = restored.model if restored is not None else LinearModel.zeros(features.width)
            slots = [f"s{i}" for i in range(features.width)]
            enc = usable.select(F.col(LABEL), *[x.alias(n) for x, n in zip(slot_columns(features), slots)])
            model, n, correct = train_steps(enc, slots, LABEL, model, self.steps, self.lr, self.alpha)
            model_id = (restored.model_id if restored is not None else 0) + 1
            self.store.write_metrics(run_id, epoch_id, model_id, correct / n, int(c["n"]), int(c["n"]) - int(c["u"]))
            self.store.write_snapshot(run_id, epoch_id, model_id, model, features)
        finally:
            rows.unpersist()
