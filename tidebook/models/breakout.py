"""Logistic regression predicting whether the traded price will break a whale wall, from its position in the book."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, log, log1p

from tidebook.functions.amounts import (
    BASIS_POINTS,
    by_side,
    notional_exceeds,
    safe_divide,
)
from tidebook.models.linear import (
    fit_logistic,
    predict_probability,
    report_area_under_roc,
    split_by_time,
)
from tidebook.models.shapes import summarise_snapshots
from tidebook.operators.snapshots import LEVEL, SNAPSHOT
from tidebook.operators.support import breaks_level
from tidebook.operators.trades import compute_forward_trade_range
from tidebook.operators.walls import get_whale_levels
from tidebook.session import materialize
from tidebook.settings import BREAKOUT_SECONDS, WHALE_NOTIONAL

FEATURES = ("depth_behind_best", "distance_to_other_side", "backing", "log_share")


def build_wall_features(silver: DataFrame) -> DataFrame:
    """Build features for each price level with a whale order, using only that level's snapshot."""

    def relative_distance(reference_price: Column) -> Column:
        return safe_divide(F.abs(col("price") - reference_price), reference_price)

    best_price = by_side("best_bid", "best_ask")
    opposite_price = coalesce(by_side("best_ask", "best_bid"), best_price)
    return (
        get_whale_levels(silver, notional_exceeds(WHALE_NOTIONAL))
        .join(summarise_snapshots(silver), list(SNAPSHOT))
        .select(
            *LEVEL,
            (-relative_distance(best_price)).alias("nearness"),
            log1p(BASIS_POINTS * relative_distance(best_price)).alias(
                "depth_behind_best"
            ),
            log1p(BASIS_POINTS * relative_distance(opposite_price)).alias(
                "distance_to_other_side"
            ),
            by_side("buy_share", 1 - col("buy_share")).alias("backing"),
            (log("notional_value") - col("log_notional")).alias("log_share"),
        )
    )


def score_walls(features: DataFrame, model_dir: str) -> DataFrame:
    """Add ``p_break``, the breakout probability predicted by the model in ``model_dir``."""
    return features.withColumn(
        "p_break", predict_probability(features.sparkSession, model_dir)
    )


def train_breakout_model(
    silver: DataFrame,
    ticks: DataFrame,
    training_end: datetime,
    model_dir: str,
    horizon_seconds: int = BREAKOUT_SECONDS,
) -> DataFrame:
    """Fit, save and evaluate the model, then score every wall followed by trades within ``horizon_seconds``."""
    walls = materialize(build_wall_features(silver))
    examples = materialize(
        walls.join(
            compute_forward_trade_range(walls, ticks, horizon_seconds), list(SNAPSHOT)
        ).withColumns(
            {
                "split": split_by_time("book_time", training_end),
                "label": breaks_level("traded_low", "traded_high").cast("int"),
            }
        )
    )
    fit_logistic(examples, FEATURES, model_dir)
    predictions = score_walls(examples, model_dir)
    report_area_under_roc(predictions, "p_break", "nearness", model_dir)
    return predictions.select(*LEVEL, "split", "label", "p_break")
