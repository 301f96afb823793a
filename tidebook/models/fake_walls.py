"""Spoofing detection for whale walls placed near the best price, then cancelled or repriced as the price approaches.

Most walls are eventually cancelled, so cancellation alone is a weak signal. Features are weighted by fixed rules or by a
model trained on surveillance staff verdicts. They depend on how a wall ended, so they are only available in hindsight.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from tidebook.functions.amounts import (
    BASIS_POINTS,
    SIDES,
    price_priority_key,
    by_side,
    on_side,
    safe_divide,
    unrounded_notional,
)
from tidebook.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    overlapping_periods,
    utc_date,
)
from tidebook.models.linear import (
    TRAIN,
    fit_logistic,
    predict_probability,
    report_area_under_roc,
    split_by_time,
)
from tidebook.operators.kpis import is_whale
from tidebook.operators.snapshots import LEVEL, SNAPSHOT, compute_price_ranges, timed
from tidebook.operators.trades import compute_forward_trade_range
from tidebook.operators.walls import (
    WALL_KEYS,
    classify_wall_outcomes,
    merge_wall_observations,
)
from tidebook.session import materialize
from tidebook.settings import WHALE_NOTIONAL, WINDOW_SECONDS

# Rule-based fallback: the log-odds of a fake wall are this intercept plus a weighted sum of features in [0, 1].
_BASE_LOG_ODDS = -4.0
RULE_WEIGHTS = {
    "fled": 5.0,
    "reappeared": 2.0,
    "recurrence": 2.0,
    "unusual_withdrawal": 1.0,
    "nearness": 1.0,
    "prominence": 1.0,
    "brevity": 0.5,
}
# The lifetime at which brevity is 0.5, and the distance from the best price (basis points) at which nearness is 0.5.
_BRIEF_SECONDS, _NEAR_POINTS = 60, 20
# Relative price tolerance and time tolerance for treating orders of equal size as the same order.
_MOVE_SHARE, _RECURRENCE_SECONDS = 0.02, 600
# Minimum training examples per class. Below this, the rules are more reliable than a fitted model.
_MIN_EXAMPLES = 20


def build_fake_wall_features(
    silver: DataFrame,
    ticks: DataFrame,
    threshold: int = WHALE_NOTIONAL,
    poll_seconds: int = WINDOW_SECONDS,
    min_remaining_ratio: float = 0.2,
) -> DataFrame:
    """Return one row per wall lifetime, with its ``ending`` and spoofing features.

    ``ending`` is ``traded`` if the market crossed the wall or a trade reached it within ``poll_seconds`` of its last
    observation. Otherwise it is ``moved`` if the same size ``reappeared`` at a new price nearby, or else ``pulled``,
    ``shrunk`` or ``unseen``. Notional left at the wall's price is attributed to other traders unless it exceeds
    ``min_remaining_ratio`` times the threshold; with 0, any notional left counts as the wall's remainder.

    ``fled`` is the fraction withdrawn times the fraction of the price gap that closed. ``unusual_withdrawal`` discounts
    the fraction withdrawn by the symbol's daily rate of cancellations without a price approach. ``recurrence`` grows
    with each repeat placement.
    """
    aggregations = {
        "opening": F.min,
        "closing": F.max,
        "size": F.max,
        "prominence": F.max,
    }
    lifetimes = merge_wall_observations(
        _get_wall_observations(
            silver, ticks, threshold, poll_seconds, min_remaining_ratio
        ),
        aggregations,
    )

    outcome = col("closing.outcome")
    ending = (
        when(col("closing.reached") | (outcome == "broken"), "traded")
        .when(col("closing.moved"), "moved")
        .when(outcome.isin("pulled", "shrunk"), outcome)
        .otherwise("unseen")
    )
    is_withdrawn = col("closing.moved") | ending.isin("pulled", "shrunk")
    order_window = Window.partitionBy("symbol", "side", "size", "day").orderBy(
        unix_seconds("first_seen")
    )
    feature_exprs = {
        "ending": ending,
        "withdrawn": when(is_withdrawn, 1 - col("closing.share_left")).otherwise(0.0),
        "approach": least(
            greatest(1 - safe_divide("closing.distance", "opening.distance"), lit(0.0)),
            lit(1.0),
        ),
        "reappeared": col("closing.moved").cast("double"),
        "recurrence": 1
        - 1
        / count("*").over(
            order_window.rangeBetween(-_RECURRENCE_SECONDS, _RECURRENCE_SECONDS)
        ),
        "nearness": 1 / (1 + col("opening.distance") * BASIS_POINTS / _NEAR_POINTS),
        "brevity": 1
        / (
            1
            + micros_between("first_seen", "last_seen")
            / (_BRIEF_SECONDS * MICROS_PER_SECOND)
        ),
    }
    walls = materialize(
        lifetimes.withColumn("day", utc_date("first_seen")).withColumns(feature_exprs)
    )
    baseline_withdrawal = col("withdrawn") * (1 - col("approach"))
    cancel_rates = walls.groupBy("symbol", "day").agg(
        (F.sum(baseline_withdrawal) / (count("*") + 1)).alias("pull_rate")
    )
    return (
        walls.join(cancel_rates, ["symbol", "day"])
        .withColumn("fled", col("withdrawn") * col("approach"))
        .withColumn("unusual_withdrawal", col("withdrawn") * (1 - col("pull_rate")))
        .select(
            *WALL_KEYS,
            "first_seen",
            "last_seen",
            "snapshots",
            "peak_notional",
            "ending",
            *RULE_WEIGHTS,
        )
    )


def score_fake_walls(features: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Add a ``fake_score`` in [0, 1], using the model in ``model_dir`` if given and the rules otherwise.

    A wall that was traded and did not reappear scores 0. ``credible_notional`` is the peak notional discounted by the
    score, for use in whale signals. Walls with an ``unseen`` ending are not discounted.
    """
    log_odds = sum(
        (col(feature) * weight for feature, weight in RULE_WEIGHTS.items()),
        lit(_BASE_LOG_ODDS),
    )
    score = (
        1 / (1 + exp(-log_odds))
        if model_dir is None
        else predict_probability(features.sparkSession, model_dir)
    )
    is_filled = expr("ending = 'traded' AND reappeared = 0")
    predictions = features.withColumn(
        "fake_score", when(is_filled, 0.0).otherwise(score)
    )
    return predictions.withColumn(
        "credible_notional",
        expr("peak_notional * (1 - IF(ending = 'unseen', 0, fake_score))"),
    )


def train_fake_wall_model(
    features: DataFrame, reviews: DataFrame, training_end: datetime, model_dir: str
) -> DataFrame:
    """Fit and save the model, evaluate it against the rule-based baseline, and score every wall.

    Walls are labelled by majority vote of their reviews. Falls back to the rules if either class has too few examples.
    """
    features = materialize(features)
    walls_by_hour = features.withColumn(
        "hour", explode(overlapping_periods("first_seen", "last_seen", HOUR))
    )
    vote_margin = count_if(col("verdict") == "fake") - count_if(
        col("verdict") == "genuine"
    )
    examples = materialize(
        walls_by_hour.join(
            reviews.withColumn("hour", period_start("book_time", HOUR)),
            [*WALL_KEYS, "hour"],
        )
        .filter("book_time BETWEEN first_seen AND last_seen")
        .groupBy(*features.columns)
        .agg(when(vote_margin != 0, vote_margin > 0).cast("int").alias("label"))
        .filter("label IS NOT NULL")
        .withColumn("split", split_by_time("first_seen", training_end))
    )
    class_counts = examples.filter(col("split") == TRAIN).groupBy("label").count()
    if class_counts.filter(col("count") >= _MIN_EXAMPLES).count() < 2:
        return score_fake_walls(features)
    fit_logistic(examples, list(RULE_WEIGHTS), model_dir)
    rule_predictions = score_fake_walls(examples).withColumnRenamed(
        "fake_score", "rule_score"
    )
    report_area_under_roc(
        score_fake_walls(rule_predictions, model_dir),
        "fake_score",
        "rule_score",
        model_dir,
    )
    return score_fake_walls(features, model_dir)


def _get_wall_observations(
    silver: DataFrame,
    ticks: DataFrame,
    threshold: int,
    poll_seconds: int,
    min_remaining_ratio: float,
) -> DataFrame:
    """Return one row per wall and snapshot, with the fields needed if it is a lifetime's first or last observation."""

    def relative_distance(best_price_col: str) -> Column:
        return safe_divide(
            price_priority_key() - price_priority_key(best_price_col), best_price_col
        ).alias("distance")

    def is_nearby(price: Column) -> Column:
        return F.abs(safe_divide(price, "price") - 1) <= _MOVE_SHARE

    levels = materialize(
        _get_large_levels(silver, round(threshold * min_remaining_ratio))
    )
    side_totals = [
        F.sum(on_side(side, unrounded_notional())).alias(f"{side}_total")
        for side in SIDES
    ]
    order_keys = ["symbol", "side", "size"]
    prices_by_size = levels.groupBy(*order_keys, "book_time").agg(
        collect_list("price").alias("prices")
    )
    new_prices = array_except("next_prices", "prices")
    closing = struct(
        "book_time",
        "outcome",
        exists(new_prices, is_nearby).eqNullSafe(True).alias("moved"),
        (
            price_priority_key(by_side("traded_low", "traded_high"))
            >= price_priority_key()
        )
        .eqNullSafe(True)
        .alias("reached"),
        coalesce(safe_divide("next_notional", "notional"), lit(0.0)).alias(
            "share_left"
        ),
        relative_distance("next_best_price"),
    )
    return (
        classify_wall_outcomes(
            levels, compute_price_ranges(silver, side_totals), threshold
        )
        .join(
            compute_forward_trade_range(levels, ticks, poll_seconds),
            list(SNAPSHOT),
            "left",
        )
        .join(prices_by_size, [*order_keys, "book_time"])
        .join(
            prices_by_size.toDF(*order_keys, "next_time", "next_prices"),
            [*order_keys, "next_time"],
            "left",
        )
        .withColumns(
            {
                "opening": struct("book_time", relative_distance("best_price")),
                "closing": closing,
                "prominence": safe_divide(
                    "level_total", by_side("buy_total", "sell_total")
                ),
            }
        )
    )


def _get_large_levels(silver: DataFrame, min_notional: int) -> DataFrame:
    """Return each large level's max size and notional. Summing would make a retried write look like a shrinking wall."""
    return (
        timed(silver)
        .filter(is_whale(min_notional))
        .groupBy(*LEVEL)
        .agg(
            F.max("size").alias("size"),
            F.max("notional_value").alias("notional"),
            F.sum(unrounded_notional()).alias("level_total"),
        )
    )
