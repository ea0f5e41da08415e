"""Tables that cut a plan in two, in the folder that all executors share."""

from __future__ import annotations

import gc
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a single-machine session without one gets a temporary folder."""
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="kessan-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new path in the shared folder and read it back, so that nothing before it runs again."""
    path = f"{shared_folder(table.sparkSession)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like written() whose tables, and the shuffle files behind them, go when the block ends.

    What is needed afterwards must be written before that by other means.
    """
    folder = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    clean_up = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def keep(table: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(clean_up, "false")
        spark.conf.set(clean_up, "true")
        try:
            table.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(clean_up, before)
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of plans that nothing refers to any more.

    It does so when the JVM collects a plan. Python tells the JVM about dropped DataFrames once a
    second, and plans with Python functions go in a second collection only, hence two rounds with
    waits. Worth a call after a stage that has shuffled more than its result holds.
    """
    for _ in range(2):
        gc.collect()
        time.sleep(1.5)
        spark.sparkContext._jvm.System.gc()
    time.sleep(1)
