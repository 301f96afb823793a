"""Current-state tables holding each symbol's latest order book and quote."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32
from pyspark.sql.streaming import StreamingQuery

from tidebook.operators.snapshots import newest_snapshots
from tidebook.operators.trades import latest_quotes
from tidebook.schemas import AMOUNT, SPREAD
from tidebook.sources.journal import Load
from tidebook.sources.table import Table
from tidebook.streaming.runner import for_each_batch

CURRENT_BOOK_SCHEMA = {
    "symbol": "string",
    "side": "string",
    "price": AMOUNT,
    "size": AMOUNT,
    "level_rank": "int",
    "book_time": "timestamp",
}
QUOTE_BOARD_SCHEMA = {
    "symbol": "string",
    "poll_id": "bigint",
    "time": "timestamp",
    "trade_id": "string",
    **dict.fromkeys(("price", "size", "bid", "ask", "volume"), AMOUNT),
    "bid_ask_spread": SPREAD,
}

# Nearly every batch touches every symbol, so partitioning by symbol would only add more files to rewrite.
# The bucket count must not change after a table is created.
SYMBOL_BUCKETS = 4


def current_book_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``stream_current_book``."""
    return Table(
        spark, path, CURRENT_BOOK_SCHEMA | {"symbol_bucket": "int"}, ("symbol_bucket",)
    )


def quote_board_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``stream_quote_board``."""
    return Table(
        spark, path, QUOTE_BOARD_SCHEMA | {"symbol_bucket": "int"}, ("symbol_bucket",)
    )


def stream_current_book(
    silver: DataFrame,
    table: Table,
    every_seconds: int | None = None,
    buckets: int = SYMBOL_BUCKETS,
) -> StreamingQuery:
    """Maintain each symbol's latest snapshot. A newer one replaces all levels; one split across batches is merged."""
    return _stream_latest_records(
        newest_snapshots, silver, table, every_seconds, buckets
    )


def stream_quote_board(
    ticks: DataFrame,
    table: Table,
    every_seconds: int | None = None,
    buckets: int = SYMBOL_BUCKETS,
) -> StreamingQuery:
    """Maintain each symbol's latest tick. Late or duplicate ticks never overwrite it."""
    return _stream_latest_records(latest_quotes, ticks, table, every_seconds, buckets)


def _stream_latest_records(
    get_latest: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    table: Table,
    every_seconds: int | None,
    buckets: int,
) -> StreamingQuery:
    def build_state(candidates_df: DataFrame) -> DataFrame:
        return get_latest(candidates_df).withColumn(
            "symbol_bucket", crc32("symbol") % buckets
        )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        table.merge(
            load,
            build_state(batch_df),
            lambda existing_df, new_df: build_state(existing_df.unionByName(new_df)),
        )

    return for_each_batch(df, table, write_batch, every_seconds)
