"""The seven order-book KPIs, for any grouping of silver rows.

KPIs are computed in two steps. Totals are additive, so Spark partially aggregates them before the shuffle and
they can be re-aggregated across batches and periods. Ratios are then derived from the final totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit

from tidebook import schemas
from tidebook.functions.amounts import SIDES, buy_intent, on_side, vwap
from tidebook.functions.clock import period_start, add_seconds, utc_midnight
from tidebook.settings import WHALE_NOTIONAL, WINDOW_SECONDS

WINDOW_KEYS = ("symbol", "window_start")
ROLLUP_GRAINS = (300, 3_600, 86_400)


@dataclass(frozen=True)
class Kpi:
    """A custom KPI: the ``sum``, ``min`` or ``max`` of SQL expression ``value`` over silver rows, cast to ``type``."""

    name: str
    type: str
    aggregate: str
    value: str

    def __post_init__(self):
        if self.aggregate not in ("sum", "min", "max"):
            raise ValueError(f"Batches cannot be combined by {self.aggregate}.")
        if self.name in (*schemas.WINDOW_GOLD, *schemas.SIDE_SIZES, "window_date"):
            raise ValueError(f"Gold has a column {self.name} already.")

    def over(self, expr: str) -> Column:
        """Aggregate a SQL expression: the KPI's ``value`` for silver rows, or its ``name`` when merging totals."""
        return F.expr(f"{self.aggregate}({expr})").cast(self.type).alias(self.name)


def is_whale(threshold: Column | int = WHALE_NOTIONAL) -> Column:
    """Check whether a row's notional is strictly greater than ``threshold``."""
    return col("notional_value") > threshold


def tumbling_window_start(
    time_col: str, window_seconds: int = WINDOW_SECONDS
) -> Column:
    """Return the start of the tumbling window containing ``time_col``, aliased as ``window_start``."""
    return period_start(time_col, window_seconds).alias("window_start")


def aggregate_by_side(
    silver: DataFrame,
    keys: Sequence[Column | str],
    whale_notional: Column | int = WHALE_NOTIONAL,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate notional, size and whale order count per side. A missing side has null sums and a count of 0."""
    whale_condition = is_whale(whale_notional)
    return silver.groupBy(*keys).agg(
        *(
            F.sum(on_side(side, "notional_value")).alias(f"total_{side}_notional")
            for side in SIDES
        ),
        *(F.sum(on_side(side, "size")).alias(f"{side}_size") for side in SIDES),
        *(
            count_if(on_side(side, whale_condition)).alias(f"{side}_whale_orders")
            for side in SIDES
        ),
        *also,
    )


def aggregate_by_window(
    silver: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    whale_notional: Column | int = WHALE_NOTIONAL,
    kpis: Sequence[Kpi] = (),
) -> DataFrame:
    """Apply ``aggregate_by_side`` per symbol and exchange-time window, dropping rows with a null ``book_time``."""
    timestamped = silver.filter(col("book_time").isNotNull())
    kpi_aggs = [kpi.over(kpi.value) for kpi in kpis]
    return aggregate_by_side(
        timestamped,
        ["symbol", tumbling_window_start("book_time", window_seconds)],
        whale_notional,
        kpi_aggs,
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[str], kpis: Sequence[Kpi] = ()
) -> DataFrame:
    """Re-aggregate totals by ``keys``, using each custom KPI's aggregate function and summing all other columns."""
    sums = {
        name: F.sum(name).alias(name) for name in totals.columns if name not in keys
    }
    return totals.groupBy(*keys).agg(
        *(sums | {kpi.name: kpi.over(f"`{kpi.name}`") for kpi in kpis}).values()
    )


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add each side's VWAP and the buy intent."""
    return totals.withColumns(
        {
            **{
                f"vwap_{side}": vwap(f"total_{side}_notional", f"{side}_size")
                for side in SIDES
            },
            "buy_intent_percent": buy_intent(
                "total_buy_notional", "total_sell_notional"
            ),
        }
    )


def with_window_end(
    windows: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add ``window_end``, the exclusive upper bound of the window."""
    return windows.withColumn("window_end", add_seconds("window_start", window_seconds))


def compute_daily_metrics(
    silver: DataFrame, whale_notional: Column | int = WHALE_NOTIONAL
) -> DataFrame:
    """Compute the KPIs per symbol and poll date."""
    totals = aggregate_by_side(silver, schemas.DATE_AND_SYMBOL, whale_notional)
    return with_ratios(totals).select(*schemas.DAILY_GOLD)


def compute_window_metrics(
    silver: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    whale_notional: Column | int = WHALE_NOTIONAL,
) -> DataFrame:
    """Compute the KPIs per symbol and exchange-time window."""
    totals = aggregate_by_window(silver, window_seconds, whale_notional)
    return with_window_end(with_ratios(totals), window_seconds).select(
        *schemas.WINDOW_GOLD
    )


def union_gold_grains(daily: DataFrame, windows: DataFrame) -> DataFrame:
    """Union the daily and 30-second gold tables, labelling each row with its ``grain`` and ``period_start``."""
    columns = ("symbol", *schemas.KPIS)
    days = daily.select(
        lit("daily").alias("grain"),
        utc_midnight("transaction_date").alias("period_start"),
        *columns,
    )
    return days.union(windows.select(lit("30s"), "window_start", *columns))


def select_buy_intent(windows: DataFrame) -> DataFrame:
    """Return buy intent for the windows where it is defined: those with both sides and non-zero total notional."""
    intent = buy_intent("total_buy_notional", "total_sell_notional").alias(
        "buy_intent_percent"
    )
    return windows.select(*WINDOW_KEYS, intent).filter(
        col("buy_intent_percent").isNotNull()
    )


def explode_grains(windows: DataFrame, grains: Sequence[int]) -> DataFrame:
    """Explode each window into one row per grain, with its ``period_start`` at that grain."""
    if any(grain % WINDOW_SECONDS for grain in grains):
        raise ValueError(
            f"Grains must be multiples of {WINDOW_SECONDS} seconds: {grains}"
        )
    return (
        windows.withColumn("grain_seconds", explode(lit(list(grains))))
        .withColumn("period_start", period_start("window_start", col("grain_seconds")))
        .drop("window_start")
    )


def compute_rollups(
    totals: DataFrame, grains: Sequence[int] = ROLLUP_GRAINS
) -> DataFrame:
    """Roll up ``aggregate_by_window`` totals into KPIs at coarser grains. Ratios are recomputed, not averaged."""
    keys = ("grain_seconds", "period_start", "symbol")
    return with_ratios(merge_totals(explode_grains(totals, grains), keys)).select(
        *keys, *schemas.KPIS
    )
