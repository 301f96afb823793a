"""Linear regression forecasting the next window's volatility from recent absolute returns and the quoted spread.

Based on the heterogeneous autoregressive (HAR) model of Corsi (2009). Absolute returns are log-transformed to put
low- and high-volatility markets on one scale and keep price outliers from dominating the fit. The spread is
included because market makers widen it when they expect the price to move.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    when,
)

from tidebook.functions.amounts import safe_divide
from tidebook.functions.clock import HOUR, MICROS_PER_SECOND, period_start, add_seconds
from tidebook.models.linear import (
    fit_least_squares,
    linear_score,
    report_rank_correlation,
    split_by_time,
)
from tidebook.operators.kpis import WINDOW_KEYS
from tidebook.operators.returns import compute_window_closes, with_returns
from tidebook.operators.series import with_bounded_window_columns, with_next
from tidebook.operators.silver import is_valid_quote
from tidebook.session import materialize
from tidebook.settings import WINDOW_SECONDS

# Feature name -> (source column, lookback seconds). Each rolling mean includes the current window.
_ROLLING_MEAN_SPECS = {
    "last_window": ("log_move", 0),
    "last_minutes": ("log_move", 300),
    "last_hour": ("log_move", HOUR),
    "recent_spread": ("log_spread", 120),
}
FEATURES = tuple(_ROLLING_MEAN_SPECS)

# Added to absolute returns and relative spreads before taking the logarithm, since both are often zero.
_MOVE_FLOOR = 1e-4


def build_volatility_features(ticks: DataFrame) -> DataFrame:
    """Compute ``move`` (the absolute log return) and the features for each window that has a return."""

    def rolling_means(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            name: avg(column).over(
                window_spec.rangeBetween(-lookback_seconds * MICROS_PER_SECOND, 0)
            )
            for name, (column, lookback_seconds) in _ROLLING_MEAN_SPECS.items()
        }

    # Avoid look-ahead bias: a tick has its trade's timestamp, but its quote may have been polled after the window.
    landed_in_time = col("landed_at") < add_seconds(
        period_start("time", WINDOW_SECONDS), WINDOW_SECONDS
    )
    spread = when(
        is_valid_quote() & landed_in_time, safe_divide(col("ask") - col("bid"), "bid")
    )
    closes = compute_window_closes(
        ticks, [avg(log(spread + _MOVE_FLOOR)).alias("log_spread")]
    )
    abs_returns = (
        with_returns(closes)
        .filter(isnotnull("log_return"))
        .select(*WINDOW_KEYS, "log_spread", F.abs("log_return").alias("move"))
        .withColumn("log_move", log(col("move") + _MOVE_FLOOR))
    )
    features = with_bounded_window_columns(
        abs_returns, ["symbol"], "window_start", -HOUR, rolling_means
    )
    return features.withColumn(
        "recent_spread", coalesce("recent_spread", "last_minutes")
    )


def forecast_volatility(features: DataFrame, model_dir: str) -> DataFrame:
    """Add ``forecast_move``, the typical next absolute return predicted by the model in ``model_dir``."""
    forecast = exp(linear_score(features.sparkSession, model_dir)) - _MOVE_FLOOR
    return features.withColumn("forecast_move", greatest(forecast, lit(0.0)))


def train_volatility_model(
    ticks: DataFrame, training_end: datetime, model_dir: str
) -> DataFrame:
    """Fit, save and evaluate the model, then forecast every window that has a next return."""
    features = build_volatility_features(ticks)
    examples = materialize(
        with_next(
            features,
            ["symbol"],
            "window_start",
            ["move", "log_move"],
            within=WINDOW_SECONDS,
        )
        .filter(isnotnull("next"))
        .select(
            *WINDOW_KEYS,
            split_by_time("window_start", training_end).alias("split"),
            col("next.move").alias("next_move"),
            col("next.log_move").alias("label"),
            *FEATURES,
        )
    )
    fit_least_squares(examples, FEATURES, model_dir)
    predictions = forecast_volatility(examples, model_dir)
    report_rank_correlation(
        predictions, "next_move", "forecast_move", "last_window", model_dir
    )
    return predictions.drop("label", *FEATURES)
