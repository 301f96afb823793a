"""Trades, quotes and returns from the ticker feed."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import correlation, returns, trades
from tidebook.queries.inputs import Inputs
from tidebook.schemas import DATE_AND_SYMBOL
from tidebook.session import new_scratch_path
from tidebook.sources.table import Table


def ticker_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily gold ticker table with spreads, price range and closing 24-hour volume."""
    daily_metrics = trades.compute_daily_ticker_metrics(Inputs(spark, data_dir).ticks())
    return Table(
        spark,
        new_scratch_path(spark, "ticker_daily"),
        dict(daily_metrics.dtypes),
        DATE_AND_SYMBOL,
    ).create(daily_metrics)


def trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 30-second, five-minute and hourly OHLCV candles from deduplicated ticker trades."""
    return trades.build_candles(
        trades.extract_distinct_trades(Inputs(spark, data_dir).ticks())
    )


def trade_capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades missed or duplicated by polling, per symbol and day."""
    return trades.count_missed_trades(Inputs(spark, data_dir).ticks())


def trades_with_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing order book and derive its aggressor side and effective spread."""
    inputs = Inputs(spark, data_dir)
    return trades.with_prevailing_book(
        trades.extract_distinct_trades(inputs.ticks()), inputs.silver()
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility and maximum drawdown per symbol."""
    return returns.realized_volatility(Inputs(spark, data_dir).closes())


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect confirmed peaks and troughs in traded prices."""
    return returns.detect_price_swings(Inputs(spark, data_dir).closes())


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contemporaneous and lead-lag return correlations between markets."""
    return correlation.compute_return_correlations(Inputs(spark, data_dir).closes())
