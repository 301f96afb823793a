"""Streaming readers that consume each row of a table exactly once, regardless of compaction.

A file stream treats a compacted file as new, even if it has already read the rows. Each stream therefore registers
with the table under a random reader ID, and compaction embeds in each output file's name the IDs of the readers that
have already consumed its rows. A stream with a new checkpoint gets a new ID, so it reads the whole table.
"""

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substring_index,
)

from tidebook.sources.files import Location, run_concurrently
from tidebook.sources.progress import CheckpointProgress
from tidebook.sources.table import Table

_ENROLLED = "_readers"
_NAME = "_reader"
_RETIRED = "_retired"
_READER_NAME_PATTERN = "read[0-9a-f]{8}"


def read_stream(source: Table, target: Table, **options: str | int) -> DataFrame:
    """Stream new rows from ``source``, which must be the only input of the query that writes ``target``."""
    is_unread = _register_reader(source, target)
    return source.read_stream(**options).filter(is_unread)


def read_file_stream(source: Table, target: Table, **options: str | int) -> DataFrame:
    """Like ``read_stream``, but stream the ``uri`` of each file, to be loaded with ``read_batch_files``.

    Predicate pushdown and column pruning do not reach the scan from inside ``foreachBatch``, so a job that needs
    only part of a batch is faster if it reads the files itself.
    """
    is_unread = _register_reader(source, target)
    return (
        source.list_stream(**options)
        .filter(is_unread)
        .select(col("_metadata.file_path").alias("uri"))
    )


def read_batch_files(source: Table, files_df: DataFrame) -> DataFrame:
    """Read the files listed in a micro-batch from ``read_file_stream``."""
    return source.read_files([unquote(row.uri) for row in files_df.collect()])


def deregister_reader(target: Table) -> None:
    """Permanently retire the stream that writes ``target``, so that compaction no longer tracks it."""
    (target.progress.folder / _RETIRED).touch()


def list_files_with_readers(source: Table) -> DataFrame:
    """Return ``Table.files`` with each file's ``folder``, ``file`` name and the sorted ``readers`` that have read it.

    ``unnamed`` lists the readers not yet recorded in the file name. ``in_use`` flags files in an uncommitted batch.
    """
    depth = len(source.partition_by)

    def join_key(uri_col: str) -> Column:
        return substring_index(uri_col, "/", -depth - 1).alias("key")

    consumed_df = source.spark.sql(
        "SELECT '' AS key, '' AS reader, true AS committed WHERE false"
    )
    for reader_id, progress in _readers(source).items():
        consumed_df = consumed_df.union(
            progress.files(source.spark).select(
                join_key("path"), lit(reader_id), "committed"
            )
        )
    file_readers_df = consumed_df.groupBy("key").agg(
        collect_set("reader").alias("takers"), bool_and("committed").alias("done")
    )
    readers_in_name = regexp_extract_all("file", lit(_READER_NAME_PATTERN), 0)
    return (
        source.files()
        .select("*", join_key("uri"))
        .join(file_readers_df, "key", "left")
        .withColumn(
            "folder", array_join(F.slice(split("path", "/"), -depth - 1, depth), "/")
        )
        .withColumn("file", substring_index("path", "/", -1))
        .withColumn(
            "unnamed",
            array_except(coalesce("takers", readers_in_name), readers_in_name),
        )
        .withColumns(
            {
                "readers": sort_array(concat(readers_in_name, "unnamed")),
                "in_use": expr("done IS FALSE"),
            }
        )
        .drop("key", "takers", "done")
    )


def get_planned_batches(source: Table) -> dict[str, int]:
    """Return each reader's planned batch position, used to detect readers that are still running."""
    return {
        reader_id: progress.planned()
        for reader_id, progress in _readers(source).items()
    }


def renew(source: Table) -> None:
    """Reset the checkpoints of the stopped readers of ``source``, dropping entries for files removed by compaction.

    Spark tracks every file that a stream has ever read. Once each remaining file's name records its readers, the
    streams can resume from empty checkpoints. This is a no-op while any reader has an uncommitted batch.
    """
    checkpoints = _readers(source).values()
    if not checkpoints or any(
        progress.planned() != progress.committed() for progress in checkpoints
    ):
        return
    untagged_df = list_files_with_readers(source).filter(size("unnamed") > 0)
    renames = untagged_df.select(
        "folder", "file", concat_ws("-", "unnamed", "file")
    ).toLocalIterator()
    run_concurrently(
        Location.move_to,
        (
            [source.location / folder / name for name in names]
            for folder, *names in renames
        ),
    )
    for progress in checkpoints:
        progress.renew()


def _register_reader(source: Table, target: Table) -> Column:
    """Register the stream that writes ``target`` if it is new, and return a predicate matching its unread files."""
    checkpoint_dir = target.progress.folder
    if (checkpoint_dir / _RETIRED).exists():
        raise ValueError(
            f"{target.path} has been replaced by a rebuilt table and takes no more rows."
        )
    if not (reader_id := (checkpoint_dir / _NAME).read_text()):
        reader_id = f"read{uuid.uuid4().hex[:8]}"
        (source.location / _ENROLLED / reader_id).write_text(checkpoint_dir.path)
        (checkpoint_dir / _NAME).write_text(reader_id)
    return ~col("_metadata.file_name").contains(reader_id)


def _readers(source: Table) -> dict[str, CheckpointProgress]:
    readers = {}
    for entry in (source.location / _ENROLLED).children():
        checkpoint_dir = Location(source.spark, entry.read_text() or entry.path)
        if (checkpoint_dir / _NAME).read_text() == entry.name and not (
            checkpoint_dir / _RETIRED
        ).exists():
            readers[entry.name] = CheckpointProgress(checkpoint_dir)
    return readers
