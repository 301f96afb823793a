"""Streaming buy intent: a series smoothed over sliding windows, and a signal for each reversal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tidebook.functions.amounts import buy_intent
from tidebook.functions.clock import utc_date
from tidebook.operators.kpis import (
    select_buy_intent,
    aggregate_by_window,
    with_window_end,
)
from tidebook.operators.trends import (
    filter_signal_windows,
    detect_signal_reversals,
    compute_sliding_totals,
)
from tidebook.schemas import NOTIONAL, RATIO
from tidebook.session import cached
from tidebook.sources.journal import Load
from tidebook.sources.table import Table
from tidebook.streaming.gold import DATED_WINDOW_KEYS, with_window_date
from tidebook.streaming.merges import add_totals, revise
from tidebook.streaming.runner import for_each_batch

_SIDE_NOTIONAL_SCHEMA = {
    "total_buy_notional": NOTIONAL,
    "total_sell_notional": NOTIONAL,
}

SLIDING_INTENT_SCHEMA = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "symbol": "string",
    **_SIDE_NOTIONAL_SCHEMA,
    "buy_intent_percent": RATIO,
    "whale_orders": "bigint",
}
_SIGNAL_BASE_SCHEMA = {
    "symbol": "string",
    "window_start": "timestamp",
    "signal": "string",
}
SIGNAL_SCHEMA = _SIGNAL_BASE_SCHEMA | {
    "buy_intent_percent": RATIO,
    "previous_signal_start": "timestamp",
}


def sliding_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``stream_sliding_intent``."""
    return Table(
        spark, path, SLIDING_INTENT_SCHEMA | {"window_date": "date"}, ("window_date",)
    )


def signal_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``stream_signals``. Retracted signals appear only in its ``changelog_table``."""
    return Table(spark, path, SIGNAL_SCHEMA | {"window_date": "date"}, ("window_date",))


def stream_sliding_intent(
    silver: DataFrame,
    table: Table,
    length_seconds: int = 300,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain buy intent over sliding windows. Rows are pre-aggregated into 30-second tumbling windows."""

    def with_derived_columns(df: DataFrame) -> DataFrame:
        return with_window_end(df, length_seconds).withColumn(
            "buy_intent_percent", buy_intent(*_SIDE_NOTIONAL_SCHEMA)
        )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        totals_df = with_window_date(
            compute_sliding_totals(aggregate_by_window(batch_df), length_seconds)
        )
        add_totals(table, load, totals_df, DATED_WINDOW_KEYS, with_derived_columns)

    return for_each_batch(silver, table, write_batch, every_seconds)


def stream_signals(
    silver: DataFrame, table: Table, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain bullish and bearish signals, updating or retracting those affected by late data.

    An updated window can affect any later signal but no earlier one. Each batch therefore recomputes a symbol's
    signals from its earliest date in the batch and writes the differences. Window totals and each symbol's latest
    signal are stored in state tables under the table directory, so that no batch has to scan the full history.
    """
    schema = {
        "symbol": "string",
        "window_start": "timestamp",
        **_SIDE_NOTIONAL_SCHEMA,
        "window_date": "date",
    }
    window_state = Table(
        table.spark, f"{table.path}/_state/windows", schema, ("window_date",)
    )
    signal_state = Table(
        table.spark,
        f"{table.path}/_state/latest",
        _SIGNAL_BASE_SCHEMA | {"part": "int"},
        ("part",),
    )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        table.recover()
        signal_state.recover()
        with cached(
            with_window_date(aggregate_by_window(batch_df)).select(*schema)
        ) as totals_df:
            add_totals(window_state, load, totals_df, DATED_WINDOW_KEYS)
            start_dates_df = totals_df.groupBy("symbol").agg(
                F.min("window_date").alias("since")
            )
            partition_filter = col("window_date") >= lit(
                totals_df.agg(F.min("window_date")).first()[0]
            )
            windows_df, existing_df = (
                source.read()
                .filter(partition_filter)
                .join(start_dates_df, "symbol")
                .filter("window_date >= since")
                for source in (window_state, table)
            )
            unaffected_df = (
                signal_state.read()
                .join(start_dates_df, "symbol")
                .filter(utc_date("window_start") < col("since"))
            )
            preceding_df = unaffected_df.select(*_SIGNAL_BASE_SCHEMA).union(
                _get_preceding_signals(existing_df)
            )
            reversals_df = detect_signal_reversals(
                filter_signal_windows(select_buy_intent(windows_df)).unionByName(
                    preceding_df, allowMissingColumns=True
                )
            )
            changes_df = revise(
                table,
                load,
                existing_df,
                with_window_date(reversals_df.dropna(subset=["buy_intent_percent"])),
            )
        signal_state.merge(
            load,
            changes_df.withColumn("part", lit(0)),
            _get_latest_signals,
            may_empty=True,
        )

    return for_each_batch(silver, table, write_batch, every_seconds)


def _get_preceding_signals(signals_df: DataFrame) -> DataFrame:
    """Infer predecessors not in ``signals_df`` from ``previous_signal_start``, given that signals alternate."""
    preceding_df = signals_df.selectExpr(
        "symbol",
        "previous_signal_start",
        "IF(signal = 'bullish', 'bearish', 'bullish')",
    )
    return (
        preceding_df.toDF(*_SIGNAL_BASE_SCHEMA)
        .dropna()
        .subtract(signals_df.select(*_SIGNAL_BASE_SCHEMA))
    )


def _get_latest_signals(latest: DataFrame, changes: DataFrame) -> DataFrame:
    retracted_df = changes.filter("withdrawn")
    added_df = changes.filter("NOT withdrawn")
    retained_df = latest.select(*_SIGNAL_BASE_SCHEMA).subtract(
        retracted_df.select(*_SIGNAL_BASE_SCHEMA)
    )
    active_df = retained_df.union(added_df.select(*_SIGNAL_BASE_SCHEMA)).union(
        _get_preceding_signals(retracted_df)
    )
    latest_aggs = F.max("window_start").alias("window_start"), max_by(
        "signal", "window_start"
    ).alias("signal")
    return active_df.groupBy("symbol").agg(*latest_aggs, lit(0).alias("part"))
