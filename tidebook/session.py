"""Spark session configuration, shared scratch space, and helpers for checkpointing, caching and task sizing."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A few tens of megabytes, for rows that hold little more than a key.
BROADCAST_ROW_LIMIT = 500_000
# A task can group and sort this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 750_000
_ROWS_WORTH_A_TASK = 20_000
# Assigning rows in this many chunks per task balances task sizes to within about one percent.
_PIECES_PER_TASK = 100

# A response with duplicate keys is still valid JSON; the last value is used.
DECODING_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Spark's defaults are tuned for remote storage. On a single machine, opening files and listing directories are
# cheap, and small row groups let all cores read a batch's few files in parallel. Write time for a small batch is
# dominated by per-file overhead, so the write must not be coalesced into one task.
_SINGLE_MACHINE_DEFAULTS = {
    "parquet.block.row.count.limit": "50000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a configured session. All session tuning happens here. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("tidebook").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # The default INT96 encoding does not support predicate pushdown on timestamps.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **DECODING_SETTINGS,
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local_master(spark):
        apply_local_defaults(spark)
    return spark


def apply_local_defaults(spark: SparkSession) -> None:
    """Apply single-machine defaults to any settings the user has not configured."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for name, value in (_SINGLE_MACHINE_DEFAULTS | shuffle_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not _is_local_master(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = _create_temp_dir()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tidebook/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of ``materialize`` for iterative self-joins.

    A checkpoint retains its plan's size estimate. Each self-join squares that estimate, and after a dozen
    iterations it takes longer to compute than the data itself. A written table reports its actual size.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize the narrow side of a join and add a broadcast hint if it has at most ``limit`` rows.

    Spark only knows the size of an aggregate after it has also shuffled the other side. Counting first
    avoids shuffling the large table; above the limit, the join falls back to a regular shuffle join.
    """
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= limit else rows


@dataclass(frozen=True)
class Workload:
    """The number of ``tasks`` needed to group and sort a dataset in memory.

    ``lopsided`` indicates data skew: at least one group exceeds ``ROWS_PER_TASK``.
    """

    tasks: int
    lopsided: bool


def estimate_workload(group_counts: DataFrame) -> Workload:
    """Estimate the task count and skew from each group's ``count``, using all cores if there are enough rows.

    Spark sizes tasks by compressed bytes, but order-book rows are many times larger once decompressed.
    """
    total_rows, max_group_rows = (
        value or 0 for value in group_counts.agg(F.sum("count"), F.max("count")).first()
    )
    parallelism = min(
        group_counts.sparkSession.sparkContext.defaultParallelism,
        total_rows // _ROWS_WORTH_A_TASK,
    )
    return Workload(
        max(1, parallelism, ceil(total_rows / ROWS_PER_TASK)),
        max_group_rows > ROWS_PER_TASK,
    )


def compute_task_ranges(
    group_counts: DataFrame, workload: Workload, block: Column, key: Column
) -> DataFrame:
    """Return the ``first`` and ``last`` ``key`` per ``block`` and ``task``, balancing row counts across tasks.

    ``repartitionByRange`` needs one or two extra scans to sample range bounds; these are derived from each
    group's ``count`` instead. Blocks are split into chunks in parallel, and only the chunks are sorted globally.
    """

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    chunk = (
        count_preceding_rows(Window.partitionBy("block").orderBy("key"))
        * _PIECES_PER_TASK
        / ROWS_PER_TASK
    )
    task = (
        count_preceding_rows(Window.orderBy("block", "piece"))
        * workload.tasks
        / F.sum("count").over(Window.partitionBy())
    )
    return (
        group_counts.select(block.alias("block"), key.alias("key"), "count")
        .withColumn("piece", floor(chunk))
        .groupBy("block", "piece")
        .agg(
            F.min("key").alias("first"),
            F.max("key").alias("last"),
            F.sum("count").alias("count"),
        )
        .withColumn("task", floor(task).cast("int"))
        .groupBy("block", "task")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_temp_dir() -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="tidebook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")
