"""Tables maintained by streaming queries without a transactional table format.

``EpochLog`` keeps what each micro-batch emits in its own partition, written
with dynamic partition overwrite, so a replayed micro-batch replaces its own
rows and never duplicates them. Readers merge the log: the current row of a
key is its greatest version (merge on read). ``compact`` rewrites the merged
view when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.sources.store import path_exists


class EpochLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, epoch_id: int) -> None:
        (
            rows.withColumn("_epoch", F.lit(int(epoch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_epoch")
            .parquet(self.path)
        )

    def read(self, schema: str | None = None) -> DataFrame:
        """All logged rows. With their ``schema`` given, a log that no micro-batch has written to reads as empty."""
        if schema is None:
            return self.spark.read.parquet(self.path)
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def current(self, keys: list[str], order: list[str]) -> DataFrame:
        """The greatest version of every key by ``order`` (then by epoch), as a partial aggregate."""
        log = self.read()
        rest = [c for c in log.columns if c not in keys and c not in order and c != "_epoch"]
        best = log.groupBy(*keys).agg(F.max(F.struct(*order, "_epoch", *rest)).alias("_v"))
        return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in order + rest])

    def compact(self, keys: list[str], order: list[str], target: str) -> None:
        self.current(keys, order).write.parquet(target)  # a new folder; an existing one is refused
