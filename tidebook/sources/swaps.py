"""The commit phase of compaction: replace small input files with their compacted output.

Each compaction has a staging directory containing its ``plan`` and the compacted ``rows``. Once that directory is
under ``pending``, the next process to open the table completes the swap, so an interruption never hides any rows.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import collect_list

from tidebook.sources.files import Location, run_concurrently

COMPACTION_DIR = "_compaction"
COMPACTED_PREFIX = "compacted-"


def commit_compaction(spark: SparkSession, table: Location, work: Location) -> None:
    """Commit a fully written compaction and swap its files into the table."""
    (table / COMPACTION_DIR / "pending").make_folder()
    work.move_to(table / COMPACTION_DIR / "pending" / work.name)
    finish_pending_swaps(spark, table)


def finish_pending_swaps(spark: SparkSession, table: Location) -> None:
    """Complete any pending file moves. Old files are retained under ``replaced`` until their owner expires them."""
    for work in (table / COMPACTION_DIR / "pending").children():
        groups_df = (
            spark.read.parquet((work / "plan").path)
            .groupBy("folder", "piece")
            .agg(collect_list("file"))
        )
        run_concurrently(
            _swap_file_group,
            (
                (table, work, *group)
                for group in groups_df.toLocalIterator(prefetchPartitions=True)
            ),
        )
        (table / COMPACTION_DIR / "replaced").make_folder()
        _move_if_exists(work, table / COMPACTION_DIR / "replaced" / work.name)


def _swap_file_group(
    table: Location, work: Location, folder: str, piece: str, files: list[str]
) -> None:
    (work / "files" / folder).make_folder()
    for file in files:
        _move_if_exists(table / folder / file, work / "files" / folder / file)
    for compacted_file in (work / "rows" / f"piece={piece}" / folder).children():
        _move_if_exists(
            compacted_file,
            table / folder / f"{COMPACTED_PREFIX}{piece}-{compacted_file.name}",
        )


def _move_if_exists(source: Location, target: Location) -> None:
    if source.exists():
        source.move_to(target)
