"""Streaming deduplication of polled data. Duplicates are detected no matter how late they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright, struct
from pyspark.sql.streaming import StreamingQuery

from tidebook.functions.clock import epoch_hour, period_start
from tidebook.operators.silver import with_notional
from tidebook.operators.snapshots import LEVEL, SNAPSHOT, timed
from tidebook.operators.trades import extract_distinct_trades
from tidebook.schemas import AMOUNT, NOTIONAL
from tidebook.session import (
    Workload,
    broadcast_if_small,
    cached,
    materialize,
    estimate_workload,
    compute_task_ranges,
)
from tidebook.sources.journal import Load
from tidebook.sources.table import Table
from tidebook.streaming.merges import replace_rows, unseen
from tidebook.streaming.runner import for_each_batch

DISTINCT_LEVELS = {
    "symbol": "string",
    "book_time": "timestamp",
    "side": "string",
    "price": AMOUNT,
    "size": AMOUNT,
    "notional_value": NOTIONAL,
}
TRADES = {
    "symbol": "string",
    "trade_id": "bigint",
    "poll_id": "bigint",
    "time": "timestamp",
    "price": AMOUNT,
    "size": AMOUNT,
    "notional_value": NOTIONAL,
}

# Snapshot row counts within each time block of this length are accumulated by a single task.
_BLOCK_SECONDS = 60

_TRADES_PER_RANGE_BITS = 18
_TRADE_RANGES = 4_096


def level_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``stream_distinct_levels``. A batch scans only the hourly partitions it covers."""
    return Table(spark, path, DISTINCT_LEVELS | {"epoch_hour": "int"}, ("epoch_hour",))


def trade_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``stream_trades``.

    Duplicates of a trade may have different timestamps, so the table is partitioned by trade ID range. IDs
    increase over time, so a batch touches about one range per market.
    """
    return Table(
        spark, path, TRADES | {"trade_range": "int"}, ("symbol", "trade_range")
    )


def stream_distinct_levels(
    silver: DataFrame, table: Table, every_seconds: int | None = None
) -> StreamingQuery:
    """Write book levels, deduplicated across polls by snapshot, side, price and size."""
    hour = epoch_hour("book_time").alias("epoch_hour")

    def write_batch(load: Load, levels_df: DataFrame) -> None:
        table.recover()
        with cached(levels_df.groupBy(*SNAPSHOT).count()) as snapshots:
            existing_keys_df = (
                table.read_partitions(snapshots.select(hour))
                .select(*SNAPSHOT)
                .distinct()
            )
            redelivered_df = broadcast_if_small(
                existing_keys_df.join(snapshots.select(*SNAPSHOT), list(SNAPSHOT))
            )
            # Redelivered snapshots are rare. Read only their partitions in full, and shuffle only their rows.
            existing_df = table.read_partitions(redelivered_df.select(hour)).join(
                redelivered_df, list(SNAPSHOT), "left_semi"
            )
            workload = estimate_workload(snapshots)
            new_df = unseen(
                *_assign_tasks([levels_df, existing_df], snapshots, workload), workload
            )
            table.append_once(
                load, with_notional(new_df).select("*", hour), arranged=True
            )

    # Select columns here, because column pruning does not reach the scan from inside foreachBatch.
    return for_each_batch(
        timed(silver).select(*LEVEL, "size"), table, write_batch, every_seconds
    )


def stream_trades(
    ticks: DataFrame, table: Table, every_seconds: int | None = None
) -> StreamingQuery:
    """Write deduplicated trades, keeping the record from the earliest poll even if that poll arrives last.

    New trades are appended. A partition is rewritten only when such a late poll supersedes an existing row.
    """
    join_keys = ["symbol", "trade_id"]
    trade_range = (
        (shiftright("trade_id", _TRADES_PER_RANGE_BITS) % _TRADE_RANGES)
        .cast("int")
        .alias("trade_range")
    )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        with cached(
            extract_distinct_trades(batch_df).select("*", trade_range)
        ) as trades_df:
            existing_df = table.read_partitions(trades_df).select(
                *join_keys, col("poll_id").alias("stored_poll")
            )
            # Materialize the join, because the upsert below may delete the files it reads.
            joined_df = materialize(
                trades_df.join(
                    existing_df.join(trades_df, join_keys, "left_semi"),
                    join_keys,
                    "left",
                )
            )
        updates_df = joined_df.filter("poll_id < stored_poll")
        replace_rows(
            table, Load(f"{load.source}-displaced", load.number), updates_df, join_keys
        )
        table.append_once(load, joined_df.filter("stored_poll IS NULL"))

    return for_each_batch(ticks, table, write_batch, every_seconds)


def _assign_tasks(
    level_dfs: Sequence[DataFrame], snapshots: DataFrame, workload: Workload
) -> list[DataFrame]:
    """Assign levels a ``task`` from the counts in ``snapshots``. Each task covers a time range, to write few files."""
    if workload.tasks == 1:
        return [df.select(*LEVEL, "size", lit(0).alias("task")) for df in level_dfs]
    block = period_start("book_time", _BLOCK_SECONDS)
    snapshot_key = struct(*SNAPSHOT)
    ranges_df = broadcast_if_small(
        compute_task_ranges(snapshots, workload, block, snapshot_key)
    )
    in_range = (block == col("block")) & snapshot_key.between(col("first"), col("last"))
    return [
        df.join(ranges_df, in_range, "left").select(*LEVEL, "size", "task")
        for df in level_dfs
    ]
