"""Compact the small files that frequent polls and batches write to a partitioned table.

Compaction deletes no data (see ``sources.swaps``), and streams reading the table neither skip nor duplicate rows,
even if they have a backlog (see ``sources.readers``). Those streams must be stopped during compaction. Files that
arrive while it runs are left untouched.
"""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    regexp_replace,
    when,
)

from tidebook.sources import readers, swaps
from tidebook.sources.files import Location
from tidebook.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite partitions that have multiple files smaller than ``target_bytes``, leaving the data unchanged.

    Files are merged only if they have been read by the same set of streams, and files in a stream's uncommitted
    batch are skipped. All new files are fully written before any old file is moved.
    """
    table.recover()
    staging_dir = table.location / swaps.COMPACTION_DIR / uuid.uuid4().hex
    try:
        planned_batches = readers.get_planned_batches(table)
        _plan_compaction(table, target_bytes).write.parquet((staging_dir / "plan").path)
        if _write_compacted_files(table, staging_dir, target_bytes):
            if readers.get_planned_batches(table) != planned_batches:
                raise RuntimeError(
                    f"A stream has gone on reading {table.path}. Stop it, and compact again."
                )
            swaps.commit_compaction(table.spark, table.location, staging_dir)
    finally:
        staging_dir.remove()


def count_partition_files(table: Table) -> DataFrame:
    """Count the data ``files`` in each partition."""
    return table.files().groupBy(*table.partition_by).agg(count("*").alias("files"))


def _plan_compaction(table: Table, target_bytes: int) -> DataFrame:
    """List the files to compact and assign each to an output group.

    The group ID, ``piece``, combines a sequence number with the streams that have read the group's rows.
    """
    group_window = Window.partitionBy("folder", "readers")
    byte_offset = F.sum("length").over(group_window.orderBy("file")) - col("length")
    # Files from a single compaction may be smaller than the target, but recompacting them alone would gain nothing.
    compaction_id = when(
        col("file").contains(swaps.COMPACTED_PREFIX),
        regexp_replace("file", rf"({swaps.COMPACTED_PREFIX}|part-)\d+", ""),
    )
    has_multiple_origins = F.min("origin").over(group_window) != F.max("origin").over(
        group_window
    )
    return (
        readers.list_files_with_readers(table)
        .filter((col("length") < target_bytes) & ~col("in_use"))
        .withColumn("origin", coalesce(compaction_id, "file"))
        .withColumn("fragmented", has_multiple_origins)
        .filter("fragmented")
        .withColumn(
            "piece", concat_ws("-", floor(byte_offset / target_bytes), "readers")
        )
        .select(*table.partition_by, "folder", "file", "uri", "piece")
    )


def _write_compacted_files(
    table: Table, staging_dir: Location, target_bytes: int
) -> bool:
    """Write the compacted files to ``staging_dir``. Return False if there is nothing to compact."""
    plan = table.spark.read.parquet((staging_dir / "plan").path)
    if plan.isEmpty():
        return False
    # Preserve load stamps so that retrying an interrupted load can still identify the rows it already wrote.
    stamped_table = table.stamped
    small_file_rows = stamped_table.read_partitions(plan).filter(
        col("_metadata.file_size") < target_bytes
    )
    planned_rows = small_file_rows.withColumn("uri", col("_metadata.file_path")).join(
        plan.select("uri", "piece"), "uri"
    )
    partition_cols = ("piece", *table.partition_by)
    stamped_table.as_stored(planned_rows, "piece").repartition(
        *partition_cols
    ).write.partitionBy(*partition_cols).parquet((staging_dir / "rows").path)
    return True
