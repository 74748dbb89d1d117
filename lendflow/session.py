"""Where jobs keep their working data.

Stream checkpoints, staged batches and job outputs go under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``). A cluster session without
one is refused, since its executors could not see each other's files; only a
local session gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a fresh local one when a local session has none."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="lendflow-")
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared folder and made through its file system."""
    path = f"{shared_dir(spark)}/lendflow/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """`rows` written to the shared folder as Parquet and read back: later steps neither repeat the work nor depend
    on executors that may be lost."""
    path = f"{new_run_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
