"""Dashboard time series. Each query materializes 30-second gold and serves the 24 hours before ``as_of`` from it.

Pass ``as_of=None`` for the current time. To serve from an existing lake, use ``Lake.serve``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidebook.operators import dashboard
from tidebook.operators.kpis import aggregate_by_window
from tidebook.plans.refreshing import update_while_serving
from tidebook.queries.inputs import REPORT_TIME, SECOND_LOAD_TIME, Inputs, new_lake
from tidebook.schemas import WINDOW_GOLD
from tidebook.sources.replay import replay_batches
from tidebook.streaming.gold import window_rows

REFRESHES = (SECOND_LOAD_TIME, SECOND_LOAD_TIME + timedelta(seconds=30), REPORT_TIME)


def trailing_day(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return the full 30-second gold rows for the trailing 24 hours."""
    return dashboard.filter_trailing_day(
        _materialise_gold(spark, data_dir), as_of
    ).select(*WINDOW_GOLD)


def time_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 30-second gold rows in ascending window order."""
    return dashboard.sort_by_window(
        _materialise_gold(spark, data_dir).select(*WINDOW_GOLD)
    )


def dashboard_vwap_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return buy and sell VWAP per symbol for the trailing 24 hours."""
    return dashboard.vwap_trend(_materialise_gold(spark, data_dir), as_of)


def dashboard_intent_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return buy intent per symbol for the trailing 24 hours."""
    return dashboard.intent_trend(_materialise_gold(spark, data_dir), as_of)


def dashboard_notional_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return buy and sell notional per symbol for the trailing 24 hours."""
    return dashboard.notional_trend(_materialise_gold(spark, data_dir), as_of)


def dashboard_whale_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return buy and sell whale order counts per symbol for the trailing 24 hours."""
    return dashboard.whale_trend(_materialise_gold(spark, data_dir), as_of)


def dashboard_market_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return the notional delta (buy minus sell) per symbol for the trailing 24 hours."""
    return dashboard.market_trend(_materialise_gold(spark, data_dir), as_of)


def dashboard_symbol_view(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "BTC-USD",
    as_of: datetime | None = REPORT_TIME,
) -> DataFrame:
    """Return all dashboard series for one symbol for the trailing 24 hours."""
    return dashboard.symbol_view(_materialise_gold(spark, data_dir), symbol, as_of)


def dashboard_live_refresh(
    spark: SparkSession, data_dir: str, refreshes: Sequence[datetime] = REFRESHES
) -> DataFrame:
    """Replay order-book batches, serving the dashboard during each write, and return one snapshot per refresh time."""
    lake, snapshots = new_lake(spark), []
    for batch_index in replay_batches(
        Inputs(spark, data_dir).book(), lake.book_landing, cuts=refreshes[:-1]
    ):
        series = update_while_serving(
            lake, partial(dashboard.all_series, as_of=refreshes[batch_index])
        )
        snapshots.append(series.select(lit(refreshes[batch_index]).alias("as_of"), "*"))
    return reduce(DataFrame.unionByName, snapshots).orderBy(
        "as_of", "window_start", "symbol"
    )


def _materialise_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = aggregate_by_window(Inputs(spark, data_dir).core_silver())
    return new_lake(spark).gold().windows.create(window_rows(totals))
