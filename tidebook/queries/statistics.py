"""Approximate statistics and ML queries. Each model is saved to a new directory and loaded from it for scoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.models import (
    anomalies,
    bands,
    breakout,
    direction,
    fake_walls,
    regimes,
    volatility,
)
from tidebook.models.linear import TRAIN, split_by_time
from tidebook.models.shapes import SHAPE_FEATURES, build_shape_features
from tidebook.operators import profiles, walls
from tidebook.queries.inputs import BASELINE_TRAINING_END, TRAINING_END, Inputs
from tidebook.session import materialize, new_scratch_path
from tidebook.sources.table import Table


def approx_whale_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate notional percentiles per symbol and side, for calibrating each market's whale threshold."""
    return profiles.estimate_notional_percentiles(Inputs(spark, data_dir).silver())


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread percentiles and maxima by hour of day, to show when each market is cheapest to trade."""
    return profiles.compute_hourly_spread_percentiles(Inputs(spark, data_dir).ticks())


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct resting levels per day and trailing week from stored daily sketches."""
    sketches = Table(
        spark,
        new_scratch_path(spark, "level_sketches"),
        profiles.LEVEL_SKETCHES_SCHEMA,
        ("book_date",),
    )
    return profiles.estimate_distinct_levels(
        sketches.create(profiles.level_sketches(Inputs(spark, data_dir).silver()))
    )


def approx_frequent_wall_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price zones where each symbol's whale orders occur most often."""
    return walls.find_frequent_whale_zones(Inputs(spark, data_dir).silver())


def price_direction_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a model and predict the probability that the traded price rises in the next window."""
    inputs = Inputs(spark, data_dir)
    model_dir = new_scratch_path(spark, "direction_model")
    return direction.train_direction_model(
        inputs.silver(), inputs.closes(), training_end, model_dir
    )


def wall_breakout_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a model and predict the probability that the price trades through a whale wall within two minutes."""
    inputs = Inputs(spark, data_dir)
    model_dir = new_scratch_path(spark, "breakout_model")
    return breakout.train_breakout_model(
        inputs.silver(), inputs.ticks(), training_end, model_dir
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a model and forecast the magnitude of the next window's price move."""
    model_dir = new_scratch_path(spark, "volatility_model")
    return volatility.train_volatility_model(
        Inputs(spark, data_dir).ticks(), training_end, model_dir
    )


def liquidity_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the snapshots of all markets into four liquidity regimes by spread, depth and imbalance."""
    features = materialize(build_shape_features(Inputs(spark, data_dir).silver()))
    model_dir = new_scratch_path(spark, "regime_model")
    regimes.fit_regimes(features, model_dir)
    return regimes.assign_regimes(features, model_dir)


def snapshot_anomaly_scores(
    spark: SparkSession, data_dir: str, training_end: datetime = BASELINE_TRAINING_END
) -> DataFrame:
    """Score each snapshot's combination of spread, depth and imbalance against its market's baseline."""
    features = build_shape_features(Inputs(spark, data_dir).silver())
    features = materialize(
        features.withColumn("split", split_by_time("book_time", training_end))
    )
    model_dir = new_scratch_path(spark, "anomaly_model")
    anomalies.fit_baselines(features.filter(col("split") == TRAIN), model_dir)
    return anomalies.score_anomalies(features, model_dir).drop(*SHAPE_FEATURES)


def learned_price_bands(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit a price band per symbol and count the out-of-band rows after the training period."""
    table = bands.band_table(spark, new_scratch_path(spark, "price_bands"))
    return bands.fit_price_bands(Inputs(spark, data_dir).silver(), training_end, table)


def fake_wall_detection(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Score each whale wall's likelihood of being spoofed, using a model trained on reviews of earlier walls."""
    inputs = Inputs(spark, data_dir)
    model_dir = new_scratch_path(spark, "fake_wall_model")
    features = fake_walls.build_fake_wall_features(inputs.silver(), inputs.ticks())
    return fake_walls.train_fake_wall_model(
        features, inputs.table("wall_reviews"), training_end, model_dir
    )
