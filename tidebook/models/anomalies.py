"""Snapshot anomaly detection using the squared Mahalanobis distance from a per-symbol baseline."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, covar_pop, lit

from tidebook.models.shapes import SHAPE_FEATURES
from tidebook.sources.table import Table

_MEAN_COLUMNS = {name: f"{name}_mean" for name in SHAPE_FEATURES}
_COVARIANCE_COLUMNS = {
    (a, b): f"{a}_by_{b}" for a, b in combinations_with_replacement(SHAPE_FEATURES, 2)
}


def fit_baselines(
    train_df: DataFrame, model_dir: str, min_snapshots: int = 3, ridge: float = 1e-4
) -> None:
    """Save each symbol's shape feature means and covariance matrix to a new ``model_dir``.

    ``ridge`` is added to every variance, which keeps the matrix invertible if a feature is constant.
    """
    means = (avg(name).alias(column) for name, column in _MEAN_COLUMNS.items())
    covariances = (
        (covar_pop(a, b) + (ridge if a == b else 0)).alias(column)
        for (a, b), column in _COVARIANCE_COLUMNS.items()
    )
    baselines = train_df.groupBy("symbol").agg(
        count("*").alias("snapshots"), *means, *covariances
    )
    _baseline_stats_table(train_df.sparkSession, model_dir).create(
        baselines.filter(col("snapshots") >= min_snapshots)
    )


def score_anomalies(
    shape_features: DataFrame, model_dir: str, threshold: float = 16
) -> DataFrame:
    """Add ``score`` and flag scores above ``threshold`` as ``is_anomaly``. Both are null without a symbol baseline."""
    return (
        shape_features.join(
            _baseline_stats_table(shape_features.sparkSession, model_dir).read(),
            "symbol",
            "left",
        )
        .select(*shape_features.columns, _squared_mahalanobis_distance().alias("score"))
        .withColumn("is_anomaly", col("score") > threshold)
    )


def _squared_mahalanobis_distance() -> Column:
    """Build the squared Mahalanobis distance expression by Gaussian elimination on the covariance matrix."""
    deviation = {
        name: col(name) - col(column) for name, column in _MEAN_COLUMNS.items()
    }
    covariance = {pair: col(column) for pair, column in _COVARIANCE_COLUMNS.items()}
    distance = lit(0.0)
    for index, pivot in enumerate(SHAPE_FEATURES):
        variance = covariance[pivot, pivot]
        remaining_features = SHAPE_FEATURES[index + 1 :]
        distance += deviation[pivot] ** 2 / variance
        for name in remaining_features:
            deviation[name] -= deviation[pivot] * covariance[pivot, name] / variance
        for a, b in combinations_with_replacement(remaining_features, 2):
            covariance[a, b] -= covariance[pivot, a] * covariance[pivot, b] / variance
    return distance


def _baseline_stats_table(spark: SparkSession, model_dir: str) -> Table:
    moment_schema = dict.fromkeys(
        (*_MEAN_COLUMNS.values(), *_COVARIANCE_COLUMNS.values()), "double"
    )
    return Table(
        spark,
        f"{model_dir}/norms",
        {"symbol": "string", "snapshots": "bigint", **moment_schema},
    )
