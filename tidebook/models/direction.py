"""Logistic regression predicting the traded price's direction in the next window from the 30-second KPIs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, log, tanh

from tidebook.functions.amounts import (
    SIDES,
    on_side,
    safe_divide,
    unrounded_intent,
    unrounded_notional,
)
from tidebook.models.linear import (
    fit_logistic,
    predict_probability,
    report_area_under_roc,
    split_by_time,
)
from tidebook.operators.kpis import (
    WINDOW_KEYS,
    aggregate_by_side,
    tumbling_window_start,
)
from tidebook.operators.returns import pair_with_future_closes, with_returns
from tidebook.operators.snapshots import timed
from tidebook.session import materialize
from tidebook.settings import WINDOW_SECONDS

FEATURES = ("lean", "typical_lean", "whale_lean", "momentum", "premium")

# Scale for soft-clipping returns with tanh, so that a 10x price outlier has no more influence than a large move.
_TYPICAL_RETURN = 0.002


def build_direction_features(silver: DataFrame, closes: DataFrame) -> DataFrame:
    """Build features for each two-sided window with a close price, using only data known at the window's end.

    ``lean``, the notional imbalance, is dominated by a few whale orders. ``typical_lean`` compares each side's geometric
    mean notional instead, which reflects typical orders. ``closes`` must include the columns from ``with_returns``.
    """

    def soft_clip(price_return: Column) -> Column:
        return tanh(price_return / _TYPICAL_RETURN)

    mean_log_buy, mean_log_sell = (
        avg(on_side(side, log(unrounded_notional()))) for side in SIDES
    )
    typical_imbalance = tanh(mean_log_buy - mean_log_sell).alias("typical_lean")
    windows = aggregate_by_side(
        timed(silver),
        ["symbol", tumbling_window_start("book_time")],
        also=[typical_imbalance],
    )

    buy_whales = col("buy_whale_orders")
    sell_whales = col("sell_whale_orders")
    vwap_mid = (
        safe_divide("total_buy_notional", "buy_size")
        + safe_divide("total_sell_notional", "sell_size")
    ) / 2
    features = {
        "lean": unrounded_intent("total_buy_notional", "total_sell_notional") / 100
        - 0.5,
        "whale_lean": (buy_whales - sell_whales) / (buy_whales + sell_whales + 1),
        "momentum": soft_clip(col("log_return")),
        "premium": soft_clip(safe_divide("close", vwap_mid) - 1),
    }
    two_sided_windows = windows.dropna(subset=["buy_size", "sell_size"])
    return (
        two_sided_windows.join(closes, list(WINDOW_KEYS))
        .withColumns(features)
        .fillna(0.0, list(FEATURES))
    )


def score_direction(features: DataFrame, model_dir: str) -> DataFrame:
    """Add ``p_up``, the probability of a price increase predicted by the model in ``model_dir``."""
    return features.withColumn(
        "p_up", predict_probability(features.sparkSession, model_dir)
    )


def train_direction_model(
    silver: DataFrame, closes: DataFrame, training_end: datetime, model_dir: str
) -> DataFrame:
    """Fit, save and evaluate the model, then score every window followed by a price change."""
    price_changes = pair_with_future_closes(
        with_returns(closes), [WINDOW_SECONDS]
    ).filter("later_close <> close")
    examples = materialize(
        build_direction_features(silver, price_changes).select(
            *WINDOW_KEYS,
            split_by_time("window_start", training_end).alias("split"),
            (col("later_close") > col("close")).cast("int").alias("label"),
            *FEATURES,
        )
    )
    fit_logistic(examples, FEATURES, model_dir)
    predictions = score_direction(examples, model_dir)
    report_area_under_roc(predictions, "p_up", "lean", model_dir)
    return predictions.drop(*FEATURES)
