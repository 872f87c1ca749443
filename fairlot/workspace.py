"""Cluster utilities: store intermediate results on shared storage to survive executor loss, and manage parallelism."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import spark_partition_id

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fairlot-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitions and the row order within them."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Compute the aggregate ``metrics`` during the next action on ``rows``, avoiding an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the values of the aggregate ``metrics``."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Useful for wide rows, where later steps can prune columns."""
    staging_path = make_staging_path(rows.sparkSession, "staged")
    rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like ``stage_as_parquet``, but bucket by ``key`` so that joins and aggregations on it avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(get_shuffle_partitions(spark), key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=make_staging_path(spark, "staged"),
        compression="zstd",
    )
    staged_df = spark.table(table_name)
    # The DataFrame retains the bucketing metadata, and dropping an external table does not delete its files.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each enclosed action when it ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether an input is so small, or has so few splits, that reading it uses at most half the cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if num_cores / 2 < num_partitions <= num_cores:
        # A Parquet file splits only between row groups, so some of these partitions may be empty.
        num_partitions = rows.select(spark_partition_id()).distinct().count()
    return num_partitions <= num_cores / 2


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(rows)
        else rows
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that small Spark jobs overlap, and return their results."""
    with ThreadPoolExecutor() as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def job_slots(spark: SparkSession, parallelism: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a long-running step and its arguments to a pool of ``parallelism`` threads.

    Each thread has its own Spark fair scheduler pool, so a step with large jobs cannot starve the others. On error,
    pending steps are cancelled and running steps finish.
    """
    if parallelism < 1:
        raise ValueError(f"parallelism must be at least 1, not {parallelism}")

    def run_in_pool(step: Callable, *args: Any) -> Any:
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", threading.current_thread().name
        )
        return step(*args)

    executor = ThreadPoolExecutor(parallelism, thread_name_prefix="slot")
    try:
        yield lambda step, *args: executor.submit(
            inheritable_thread_target(spark)(run_in_pool), step, *args
        )
    finally:
        executor.shutdown(cancel_futures=True)
