"""The model store: per-batch metrics records and model snapshots.

Layout under one store folder::

    metrics/query_id=<run>/batch_id=<n>/part-*.parquet
    snapshots/query_id=<run>/batch_id=<n>/part-*.parquet
    progress/query_id=<run>/batch_id=0/part-*.parquet
    service/number=<n>/part-*.parquet

Writes replace the (run, batch) partition they belong to (dynamic partition
overwrite), so replaying a batch rewrites its records instead of adding to
them, and files only become visible when Spark commits the write. A snapshot
holds the weights together with the fitted vocabularies and moments, so a
restored model can score raw records without refitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.operators.features import FittedFeatures
from lendflow.operators.linear import LinearModel

CATEGORIES_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("labels", T.ArrayType(T.StringType()))])
)
NUMERICS_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("name", T.StringType()), T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType())]
    )
)
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("categories", CATEGORIES_TYPE),
        T.StructField("numerics", NUMERICS_TYPE),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("complete", T.BooleanType()),
    ]
)
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_dropped", T.LongType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


_CUTS = "array<struct<from_batch: bigint, at: bigint>>"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _sql_value(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return f"CAST({v} AS BIGINT)"
    if isinstance(v, float):
        return f"({v!r}D)" if v == v and abs(v) != float("inf") else f"double('{v}')"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(type(v))


def _write_partitions(df: DataFrame, path: str) -> None:
    """Replace the (query_id, batch_id) partitions present in ``df``, leaving the others."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("query_id", "batch_id")
        .parquet(path)
    )


def _write_record(spark: SparkSession, path: str, query_id: str, batch_id: int, columns: list[tuple[str, str]]) -> None:
    """Replace one (run, batch) partition of a store table with a single record.

    The record is built as SQL literals in one projection and written straight
    into its partition folder, so a rewrite of the same batch replaces it.
    """
    part = f"{path}/query_id={query_id}/batch_id={int(batch_id)}"
    spark.range(1).selectExpr(*[f"{expr} AS `{name}`" for name, expr in columns]).write.mode("overwrite").parquet(part)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a glob pattern names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return [str(f.getPath()) for f in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or []]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolve the listing now
        return df.select(*[f.name for f in schema.fields])
    except Exception as err:  # an empty store has no folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class ModelStore:
    """Metrics and snapshots of streaming or batch training runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- writes -----------------------------------------------------------
    def write_metrics(self, query_id: str, batch_id: int, model_id: int, accuracy: float, n_rows: int, n_dropped: int):
        cols = [
            ("model_id", _sql_value(int(model_id))),
            ("accuracy", _sql_value(float(accuracy))),
            ("n_rows", _sql_value(int(n_rows))),
            ("n_dropped", _sql_value(int(n_dropped))),
            ("written_at", "current_timestamp()"),
        ]
        _write_record(self.spark, f"{self.path}/metrics", query_id, batch_id, cols)

    def write_snapshot(self, query_id: str, batch_id: int, model_id: int, model: LinearModel, features: FittedFeatures):
        weights = "CAST(array(" + ", ".join(_sql_value(float(w)) for w in model.weights) + ") AS array<double>)"
        cats = "CAST(array(" + ", ".join(
            f"named_struct('name', {_sql_value(n)}, 'labels', CAST(array({', '.join(_sql_value(x) for x in labels)}) AS array<string>))"
            for n, labels in features.categories
        ) + f") AS {CATEGORIES_TYPE.simpleString()})"
        nums = "CAST(array(" + ", ".join(
            f"named_struct('name', {_sql_value(n)}, 'mean', CAST({_sql_value(m)} AS DOUBLE), 'std', CAST({_sql_value(s)} AS DOUBLE))"
            for n, m, s in features.numerics
        ) + f") AS {NUMERICS_TYPE.simpleString()})"
        cols = [
            ("model_id", _sql_value(int(model_id))),
            ("weights", weights),
            ("intercept", _sql_value(float(model.intercept))),
            ("categories", cats),
            ("numerics", nums),
            ("written_at", "current_timestamp()"),
            ("complete", "true"),
        ]
        _write_record(self.spark, f"{self.path}/snapshots", query_id, batch_id, cols)

    def write_metrics_many(self, query_id: str, records: list[tuple]):
        """Write several batches' metrics in one job: records of (batch_id, model_id, accuracy, n_rows, n_dropped).

        Each batch keeps its own partition, replaced as a whole (dynamic
        partition overwrite), so the result equals writing them one by one.
        """
        if not records:
            return
        now = _now()
        rows = [(int(b), int(m), float(a), int(n), int(d), query_id, now) for b, m, a, n, d in records]
        _write_partitions(self.spark.createDataFrame(rows, METRICS_SCHEMA), f"{self.path}/metrics")

    def write_snapshots_many(self, query_id: str, records: list[tuple]):
        """Write several batches' snapshots in one job: records of (batch_id, model_id, model, features)."""
        if not records:
            return
        now = _now()
        rows = []
        for b, m, model, features in records:
            cols = features.to_columns()
            rows.append((int(b), int(m), query_id, [float(w) for w in model.weights], float(model.intercept), cols["categories"], cols["numerics"], now, True))
        _write_partitions(self.spark.createDataFrame(rows, SNAPSHOT_SCHEMA), f"{self.path}/snapshots")

    def write_progress(self, query_id: str, origin_day: int, epoch: int, from_batch: int | None = None):
        """Record, before training, which day is batch 0 and that all input up to ``epoch`` is in.

        With ``from_batch``, what was written for that batch and later ones no longer counts; they are trained again.
        """
        last = self.progress(query_id)
        cuts = [(c["from_batch"], c["at"]) for c in (last["cuts"] if last else []) if from_batch is None or c["from_batch"] < from_batch]
        if from_batch is not None:
            cuts.append((int(from_batch), int(_now().timestamp() * 1_000_000)))
        listed = ", ".join(f"named_struct('from_batch', {_sql_value(b)}, 'at', {_sql_value(t)})" for b, t in cuts)
        cols = [("origin_day", _sql_value(int(origin_day))), ("epoch", _sql_value(int(epoch))), ("cuts", f"CAST(array({listed}) AS {_CUTS})"), ("written_at", "current_timestamp()")]
        _write_record(self.spark, f"{self.path}/progress", query_id, 0, cols)

    def promote(self, query_id: str, batch_id: int) -> None:
        """Put a saved version in service. The switch is one file that appears whole: readers see the old version or the new."""
        last = self._service_records().agg(F.max("number")).first()[0]
        number = 0 if last is None else last + 1
        cols = [("query_id", _sql_value(query_id)), ("batch_id", _sql_value(int(batch_id))), ("promoted_at", "current_timestamp()")]
        self.spark.range(1).selectExpr(*[f"{expr} AS `{name}`" for name, expr in cols]).write.parquet(f"{self.path}/service/number={number}")

    # -- reads ------------------------------------------------------------
    def metrics(self) -> DataFrame:
        return _read(self.spark, f"{self.path}/metrics", METRICS_SCHEMA)

    def snapshots(self) -> DataFrame:
        return _read(self.spark, f"{self.path}/snapshots", SNAPSHOT_SCHEMA)

    def progress(self, query_id: str):
        """The last record of ``write_progress`` for a run, or None."""
        path = f"{self.path}/progress/query_id={query_id}/batch_id=0"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(f"origin_day bigint, epoch bigint, cuts {_CUTS}, written_at timestamp").parquet(path).first()

    def current(self, records: DataFrame, query_id: str) -> DataFrame:
        """A run's metrics or snapshots without those that it has since withdrawn to train their batches again."""
        last = self.progress(query_id)
        found = records.where(F.col("query_id") == F.lit(query_id))
        # Cuts ascend in both batch and time, so each one decides for the batches up to the next.
        for cut in last["cuts"] if last else []:
            found = found.where((F.col("batch_id") < cut["from_batch"]) | (F.unix_micros("written_at") >= cut["at"]))
        return found

    def restore_current(self, query_id: str) -> "Snapshot | None":
        """As ``restore``, without snapshots that the run has withdrawn."""
        if not path_exists(self.spark, f"{self.path}/snapshots/query_id={query_id}"):
            return None
        rows = restore_points(self.current(self.snapshots(), query_id)).collect()
        return Snapshot.from_row(rows[0]) if rows else None

    def _service_records(self) -> DataFrame:
        schema = "query_id string, batch_id bigint, promoted_at timestamp, number bigint"
        return _read(self.spark, f"{self.path}/service", T.StructType.fromDDL(schema))

    def in_service(self) -> "Snapshot | None":
        """The version that was promoted last, or None."""
        chosen = self._service_records().agg(F.max(F.struct("number", "query_id", "batch_id"))).first()[0]
        if chosen is None:
            return None
        rows = latest_version_per_batch(self.snapshots(), chosen["query_id"]).where(F.col("batch_id") == chosen["batch_id"]).collect()
        return Snapshot.from_row(rows[0]) if rows else None

    def restore(self, query_id: str, before_batch: int | None = None) -> "Snapshot | None":
        """The latest complete snapshot of a run, optionally only below a batch id."""
        if not path_exists(self.spark, f"{self.path}/snapshots/query_id={query_id}"):
            return None
        rows = restore_points(self.snapshots(), before_batch).where(F.col("query_id") == query_id).collect()
        return Snapshot.from_row(rows[0]) if rows else None


def candidate_writes(snapshots: DataFrame) -> DataFrame:
    """Snapshot writes a restore may load: complete, with weights."""
    return snapshots.where(F.coalesce(F.col("complete"), F.lit(False)) & F.col("weights").isNotNull())


def restore_points(snapshots: DataFrame, before_batch: int | None = None) -> DataFrame:
    """Per run, its latest complete snapshot: highest batch_id, then latest written_at.

    With ``before_batch`` only writes with a lower batch id count. One row per
    run that has a candidate; a run without one starts from zero weights.
    """
    cand = candidate_writes(snapshots)
    if before_batch is not None:
        cand = cand.where(F.col("batch_id") < F.lit(int(before_batch)))
    best = cand.groupBy("query_id").agg(
        F.max(F.struct("batch_id", "written_at", *[c for c in cand.columns if c not in ("query_id", "batch_id", "written_at")])).alias("_b")
    )
    return best.select(
        "query_id",
        "_b.batch_id",
        "_b.model_id",
        "_b.weights",
        "_b.intercept",
        "_b.categories",
        "_b.numerics",
        "_b.written_at",
    )


def latest_version_per_batch(snapshots: DataFrame, query_id: str | None = None) -> DataFrame:
    """Each batch's latest complete write with weights (one row per run and batch)."""
    cand = candidate_writes(snapshots)
    if query_id is not None:
        cand = cand.where(F.col("query_id") == F.lit(query_id))
    w = Window.partitionBy("query_id", "batch_id").orderBy(F.desc("written_at"))
    return cand.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def usable_writes(snapshots: DataFrame) -> DataFrame:
    """Complete snapshot writes with fitted features and one weight for each of their slots."""
    slots = "aggregate(categories, 0, (n, c) -> n + greatest(coalesce(size(c.labels), 0) - 1, 0)) + size(numerics)"
    return snapshots.where(f"coalesce(complete AND size(weights) = {slots} AND forall(weights, w -> w IS NOT NULL), false)")


def committed_pairs(snapshots: DataFrame, metrics: DataFrame) -> DataFrame:
    """For each run and batch, the latest usable snapshot that has metrics of the same version, with the latest of those.

    A later write that is unusable or without metrics does not replace an earlier pair. Batches without a pair are left out.
    """
    keys = ["query_id", "batch_id", "model_id"]
    models = usable_writes(snapshots).select(*keys, F.col("written_at").alias("snapshot_written_at"), "weights", "intercept", "categories", "numerics")
    records = metrics.select(*keys, F.col("written_at").alias("metrics_written_at"), "accuracy", "n_rows", "n_dropped")
    both = models.join(records, keys)
    rest = [c for c in both.columns if c not in ("query_id", "batch_id", "snapshot_written_at", "metrics_written_at")]
    best = both.groupBy("query_id", "batch_id").agg(F.max(F.struct("snapshot_written_at", "metrics_written_at", *rest)).alias("p"))
    return best.select("query_id", "batch_id", "p.*")


class CommittedStore:
    """Pairs of metrics and model that appear together. Each publication is a new folder, readable once it is complete; the
    latest complete one counts, so a stop while writing leaves the one before it in place."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def publish(self, snapshots: DataFrame, metrics: DataFrame) -> None:
        """Set aside all writes that belong to no pair, then publish all pairs at once."""
        number = 1 + max([-1, *(int(p.rsplit("=", 1)[1]) for p in matching_paths(self.spark, f"{self.path}/*/publication=*"))])
        pairs = committed_pairs(snapshots, metrics)
        for name, rows, column in (("snapshots", snapshots, "snapshot_written_at"), ("metrics", metrics, "metrics_written_at")):
            kept = pairs.select("query_id", "batch_id", "model_id", F.col(column).alias("written_at"))
            rows.join(kept, kept.columns, "left_anti").write.parquet(f"{self.path}/aside-{name}/publication={number}")
        pairs.write.parquet(f"{self.path}/pairs/publication={number}")

    def pairs(self) -> DataFrame | None:
        """The pairs published last, or None."""
        complete = matching_paths(self.spark, f"{self.path}/pairs/publication=*/_SUCCESS")
        if not complete:
            return None
        latest = max(complete, key=lambda p: int(p.rsplit("/", 2)[1].split("=")[1]))
        return self.spark.read.parquet(latest.rsplit("/", 1)[0])


class Snapshot:
    """A restored model version: weights, fitted features and ids."""

    def __init__(self, query_id, batch_id, model_id, model: LinearModel, features: FittedFeatures):
        self.query_id = query_id
        self.batch_id = batch_id
        self.model_id = model_id
        self.model = model
        self.features = features

    @staticmethod
    def from_row(row) -> "Snapshot":
        """A stored NULL intercept is read as 0."""
        features = FittedFeatures.from_columns(row["categories"], row["numerics"])
        model = LinearModel(tuple(float(w) for w in row["weights"]), float(row["intercept"] or 0.0))
        return Snapshot(row["query_id"], row["batch_id"], row["model_id"], model, features)
