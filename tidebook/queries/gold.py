"""Queries for order-book KPIs and gold table maintenance."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.operators import history, kpis, trends
from tidebook.plans import layers
from tidebook.plans.lake import Lake
from tidebook.plans.onboarding import backfill_markets
from tidebook.queries.inputs import HISTORY_LOAD, SECOND_LOAD_TIME, Inputs, new_lake
from tidebook.schemas import DAILY_GOLD, NOTIONAL, WINDOW_GOLD
from tidebook.session import new_scratch_path
from tidebook.settings import CORE_SYMBOLS
from tidebook.sources.journal import Load
from tidebook.sources.replay import replay_batches
from tidebook.sources.table import Table
from tidebook.streaming.gold import merge_action, merge_days

ORDER_KPIS = (
    kpis.Kpi("buy_orders", "bigint", "sum", "IF(side = 'buy', total_orders, NULL)"),
    kpis.Kpi("sell_orders", "bigint", "sum", "IF(side = 'sell', total_orders, NULL)"),
    kpis.Kpi("peak_notional", NOTIONAL, "max", "notional_value"),
)


def side_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time buy and sell notional per core market."""
    return _compute_lifetime_kpis(
        spark, data_dir, "total_buy_notional", "total_sell_notional"
    )


def side_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time buy and sell VWAP per core market."""
    return _compute_lifetime_kpis(spark, data_dir, "vwap_buy", "vwap_sell")


def whale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time buy and sell whale order counts per core market."""
    return _compute_lifetime_kpis(
        spark, data_dir, "buy_whale_orders", "sell_whale_orders"
    )


def buy_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time buy intent per core market."""
    return _compute_lifetime_kpis(spark, data_dir, "buy_intent_percent")


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven KPIs per day and core market directly from landed rows, in a single shuffle."""
    return kpis.compute_daily_metrics(Inputs(spark, data_dir).core_silver())


def gold_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven KPIs per 30-second window and core market directly from landed rows, in a single shuffle."""
    return kpis.compute_window_metrics(Inputs(spark, data_dir).core_silver())


def gold_orderbook_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily gold table from the persisted silver table."""
    lake = new_lake(spark)
    lake.silver_book.append(Inputs(spark, data_dir).core_silver())
    daily = lake.gold().daily
    merge_days(daily, HISTORY_LOAD, lake.with_settings(lake.silver_book.read()))
    return daily.read().select(*DAILY_GOLD)


def gold_orderbook_30s_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update 30-second gold from the silver stream as batches are appended to silver."""
    lake = new_lake(spark)
    for _ in replay_batches(Inputs(spark, data_dir).core_silver(), lake.silver_book):
        layers.window_gold_step(lake).awaitTermination()
    return lake.gold().windows.read().select(*WINDOW_GOLD)


def gold_full_refresh(
    spark: SparkSession, data_dir: str, stale_from: datetime = SECOND_LOAD_TIME
) -> DataFrame:
    """Fully refresh both gold tables from silver after they have missed all rows landed since ``stale_from``."""
    lake = new_lake(spark)
    silver = Inputs(spark, data_dir).core_silver()
    lake.silver_book.append(silver.filter(col("landed_at") < stale_from))
    layers.run_steps(lake, [layers.GOLD_STEPS])
    lake.silver_book.append(silver.filter(col("landed_at") >= stale_from))
    layers.refresh_gold(lake)

    gold = lake.gold()
    return kpis.union_gold_grains(gold.daily.read(), gold.windows.read())


def gold_daily_incremental(
    spark: SparkSession, data_dir: str, second_load: datetime = SECOND_LOAD_TIME
) -> DataFrame:
    """Build daily gold from an initial load, merge an incremental load, and report each row's merge action."""
    lake = new_lake(spark)
    daily = lake.gold().daily
    silver = lake.with_settings(Inputs(spark, data_dir).core_silver())
    initial_load = Load("landed", 1)
    incremental_load = Load("landed", 2)
    merge_days(daily, initial_load, silver.filter(col("landed_at") < second_load))
    merge_days(daily, incremental_load, silver.filter(col("landed_at") >= second_load))
    return daily.read().select(*DAILY_GOLD, merge_action(incremental_load))


def gold_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist every version of the daily totals (SCD Type 2) for point-in-time queries."""
    table = Table(
        spark,
        new_scratch_path(spark, "daily_history"),
        history.DAILY_VERSIONS_SCHEMA,
        ("transaction_date",),
    )
    return table.create(
        history.build_daily_versions(Inputs(spark, data_dir).core_silver())
    )


def onboard_symbols_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core markets, then backfill silver and daily gold for all other enabled markets."""
    inputs = Inputs(spark, data_dir)
    root = new_scratch_path(spark, "lake")
    markets = inputs.table("markets")
    backfill_markets(
        Lake(spark, root, markets.filter(col("symbol").isin(*CORE_SYMBOLS))),
        inputs.book(),
    )

    lake = Lake(spark, root, markets)
    backfill_markets(lake, inputs.book())
    return lake.gold().daily.read().select(*DAILY_GOLD, "out_of_band_rows")


def onboard_kpis_backfill(
    spark: SparkSession,
    data_dir: str,
    new_kpis: Sequence[kpis.Kpi] = ORDER_KPIS,
    added_at: datetime = SECOND_LOAD_TIME,
) -> DataFrame:
    """Add KPIs to a streaming 30-second gold table, backfill their history, and resume the stream."""
    lake = new_lake(spark)
    for _ in replay_batches(
        Inputs(spark, data_dir).core_silver(), lake.silver_book, cuts=[added_at]
    ):
        layers.window_gold_step(lake).awaitTermination()
        layers.add_kpis(lake, new_kpis)
    return (
        lake.gold().windows.read().select(*WINDOW_GOLD, *(kpi.name for kpi in new_kpis))
    )


def gold_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the seven KPIs for every market to five-minute, hourly and daily grains."""
    return kpis.compute_rollups(Inputs(spark, data_dir).windows())


def gold_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill short polling gaps in the 30-second VWAP series."""
    return trends.forward_fill_gaps(Inputs(spark, data_dir).windows())


def _compute_lifetime_kpis(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    totals = kpis.aggregate_by_side(Inputs(spark, data_dir).core_silver(), ["symbol"])
    return kpis.with_ratios(totals).select("symbol", *columns)
