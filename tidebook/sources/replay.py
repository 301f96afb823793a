"""Replay historical data through a streaming job in arrival order."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from tidebook.session import new_scratch_path
from tidebook.sources.table import Table

DEFAULT_BATCH_COUNT = 3


def compute_batch_cutoffs(
    df: DataFrame, arrival_col: str, batch_count: int = DEFAULT_BATCH_COUNT
) -> list[datetime]:
    """Return timestamps that split ``df`` into ``batch_count`` similar-sized batches, or ``[]`` if it is empty."""
    seconds_df = df.select(unix_seconds(arrival_col).alias("second"))
    quantiles = seconds_df.approxQuantile(
        "second", [i / batch_count for i in range(1, batch_count)], 0.01
    )
    return [datetime.fromtimestamp(cutoff, UTC) for cutoff in quantiles]


def replay_batches(
    df: DataFrame,
    table: Table,
    arrival_col: str = "landed_at",
    cuts: Sequence[datetime] | None = None,
) -> Iterator[int]:
    """Append ``df`` to ``table`` unchanged, in batches split at ``cuts``, yielding the batch index after each.

    ``arrival_col`` must be a non-null timestamp column. The last batch holds all rows from the final cutoff onward.
    """
    if cuts is None:
        cuts = compute_batch_cutoffs(df, arrival_col)
    table.recover()
    for batch_index, cutoff in enumerate(cuts):
        table.append(df.filter(col(arrival_col) < cutoff))
        df = df.filter(col(arrival_col) >= cutoff)
        yield batch_index
    table.append(df)
    yield len(cuts)


def replay(
    *history_dfs: DataFrame, arrival_col: str = "landed_at"
) -> Iterator[list[DataFrame]]:
    """Append the next batch of each DataFrame to its own staging table, and yield streams over those tables.

    The staging tables are created in new scratch directories and deleted after the last batch is processed.
    """
    spark = history_dfs[0].sparkSession
    staging_tables = [
        Table(spark, new_scratch_path(spark, "replay"), dict(df.dtypes))
        for df in history_dfs
    ]
    for _ in zip_longest(
        *(
            replay_batches(df, table, arrival_col)
            for df, table in zip(history_dfs, staging_tables)
        )
    ):
        yield [table.read_stream() for table in staging_tables]
    for table in staging_tables:
        table.location.remove()
