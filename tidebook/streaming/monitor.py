"""Monitor data quality rule violations in incoming files and alert on high drop rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tidebook.operators.audits import count_book_violations
from tidebook.sources.journal import Load
from tidebook.sources.table import Table
from tidebook.streaming.gold import DATED_WINDOW_KEYS, with_window_date
from tidebook.streaming.merges import add_totals
from tidebook.streaming.runner import for_each_batch

QUALITY_WINDOW_SCHEMA = {
    "window_start": "timestamp",
    "symbol": "string",
    **dict.fromkeys(
        ("row_count", "bad_price", "bad_size", "bad_side", "dropped", "warned"),
        "bigint",
    ),
    "alert": "boolean",
}


def monitor_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``stream_quality``."""
    return Table(
        spark, path, QUALITY_WINDOW_SCHEMA | {"window_date": "date"}, ("window_date",)
    )


def stream_quality(
    book: DataFrame,
    table: Table,
    window_seconds: int = 300,
    alert_percent: int = 2,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Count rule violations in raw order-book rows and flag windows whose drop rate exceeds ``alert_percent``."""

    def add_alert_flag(counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn(
            "alert", col("dropped") * 100 > col("row_count") * alert_percent
        )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        add_totals(
            table,
            load,
            with_window_date(count_book_violations(batch_df, window_seconds)),
            DATED_WINDOW_KEYS,
            add_alert_flag,
        )

    return for_each_batch(book, table, write_batch, every_seconds)
