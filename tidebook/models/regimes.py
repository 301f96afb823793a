"""Liquidity regimes: k-means clusters of snapshot shape features, standardised per symbol."""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
    when,
)

from tidebook.models.linear import assemble_features
from tidebook.models.shapes import SHAPE_FEATURES
from tidebook.sources.table import Table

_STANDARDISED_COLUMNS = tuple(f"{name}_z" for name in SHAPE_FEATURES)
_SEED = 7
# Floating-point summation order can give a constant feature a standard deviation up to this tolerance.
_EPSILON = 1e-12


def fit_regimes(
    shape_features: DataFrame, model_dir: str, num_regimes: int = 4
) -> None:
    """Fit and save per-symbol scaling statistics and the centroids shared by all symbols to a new ``model_dir``."""
    spark = shape_features.sparkSession
    moments = (
        aggregate(name).alias(f"{name}_{moment}")
        for name in SHAPE_FEATURES
        for moment, aggregate in (("mean", avg), ("stddev", stddev_pop))
    )
    scaling_stats = _scaling_table(spark, model_dir).create(
        shape_features.groupBy("symbol").agg(*moments)
    )
    centroids = [[0.0] * len(SHAPE_FEATURES)]
    if not scaling_stats.isEmpty():
        train_df = assemble_features(
            _standardise(shape_features, scaling_stats), _STANDARDISED_COLUMNS
        )
        model = KMeans(k=num_regimes, seed=_SEED, maxIter=50, tol=0.01).fit(train_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    arrow_table = pa.table({"regime": range(len(centroids)), "centre": centroids})
    _centroid_table(spark, model_dir).create(
        spark.createDataFrame(arrow_table).coalesce(1)
    )


def assign_regimes(shape_features: DataFrame, model_dir: str) -> DataFrame:
    """Add the ``regime`` of the nearest saved centroid. Symbols without scaling statistics get z-scores of 0."""
    spark = shape_features.sparkSession

    def distance_struct(regime: int, centroid: list[float]) -> Column:
        squared_distance = sum(
            (col(name) - value) ** 2
            for name, value in zip(_STANDARDISED_COLUMNS, centroid)
        )
        return struct(squared_distance.alias("distance"), lit(regime).alias("regime"))

    nearest = array_min(
        array(
            *(
                distance_struct(*row)
                for row in _centroid_table(spark, model_dir).read().collect()
            )
        )
    )
    standardised_df = _standardise(
        shape_features, _scaling_table(spark, model_dir).read()
    )
    return standardised_df.select(
        *shape_features.columns, nearest["regime"].alias("regime")
    )


def _standardise(df: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    def z_score(name: str) -> Column:
        stddev = col(f"{name}_stddev")
        return when(
            stddev > _EPSILON, (col(name) - col(f"{name}_mean")) / stddev
        ).otherwise(0.0)

    return df.join(scaling_stats, "symbol", "left").withColumns(
        dict(zip(_STANDARDISED_COLUMNS, map(z_score, SHAPE_FEATURES)))
    )


def _scaling_table(spark: SparkSession, model_dir: str) -> Table:
    moment_schema = {
        f"{name}_{moment}": "double"
        for name in SHAPE_FEATURES
        for moment in ("mean", "stddev")
    }
    return Table(spark, f"{model_dir}/scaling", {"symbol": "string", **moment_schema})


def _centroid_table(spark: SparkSession, model_dir: str) -> Table:
    return Table(
        spark, f"{model_dir}/centres", {"regime": "int", "centre": "array<double>"}
    )
