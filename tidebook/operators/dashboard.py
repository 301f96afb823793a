"""Dashboard time series, read from the 30-second gold table."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidebook.schemas import KPIS
from tidebook.settings import DASHBOARD_LOOKBACK


def filter_trailing_day(
    gold: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DASHBOARD_LOOKBACK,
) -> DataFrame:
    """Keep windows that start at or after ``as_of - lookback``. ``as_of`` defaults to now.

    Naive datetimes are treated as UTC. On the stored table, partition pruning skips earlier days.
    """
    as_of = as_of or datetime.now(UTC)
    cutoff = (
        as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    ) - lookback
    if "window_date" in gold.columns:
        gold = gold.filter(col("window_date") >= cutoff.date())
    return gold.filter(col("window_start") >= cutoff)


def sort_by_window(gold: DataFrame) -> DataFrame:
    """Sort by window start and then by symbol, in ascending order."""
    return gold.orderBy("window_start", "symbol")


def vwap_trend(gold: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return buy and sell VWAP over the trailing day."""
    return _select_time_series(gold, as_of, "vwap_buy", "vwap_sell")


def intent_trend(gold: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return buy intent over the trailing day."""
    return _select_time_series(gold, as_of, "buy_intent_percent")


def notional_trend(gold: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return buy and sell notional over the trailing day."""
    return _select_time_series(gold, as_of, "total_buy_notional", "total_sell_notional")


def whale_trend(gold: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return buy and sell whale order counts over the trailing day."""
    return _select_time_series(gold, as_of, "buy_whale_orders", "sell_whale_orders")


def market_trend(gold: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return buy minus sell notional over the trailing day. Positive is bullish and negative is bearish."""
    return _select_time_series(gold, as_of, _notional_delta())


def all_series(gold: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return all dashboard series for all symbols."""
    return _select_time_series(gold, as_of, *KPIS, _notional_delta())


def symbol_view(
    gold: DataFrame, symbol: str, as_of: datetime | None = None
) -> DataFrame:
    """Return all dashboard series for one symbol, reading only that symbol's partitions."""
    return all_series(gold.filter(col("symbol") == symbol), as_of)


def _select_time_series(
    gold: DataFrame, as_of: datetime | None, *metric_cols: Column | str
) -> DataFrame:
    return sort_by_window(
        filter_trailing_day(gold, as_of).select("window_start", "symbol", *metric_cols)
    )


def _notional_delta() -> Column:
    return (col("total_buy_notional") - col("total_sell_notional")).alias(
        "notional_delta"
    )
