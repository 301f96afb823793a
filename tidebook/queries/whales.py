"""Whale wall, support and resistance queries across all markets."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import support, tracks, walls
from tidebook.queries.inputs import Inputs


def whale_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whale rows, each with its share of the notional on its side of the snapshot."""
    return walls.whale_rows(Inputs(spark, data_dir).silver())


def whale_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten whale price levels by peak notional for each day and symbol."""
    return walls.whale_leaderboard(Inputs(spark, data_dir).silver())


def whale_wall_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per uninterrupted wall at a price level, with its lifetime."""
    return walls.compute_wall_lifetimes(Inputs(spark, data_dir).silver())


def whale_wall_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often walls hold, shrink, are pulled or are broken by the next snapshot."""
    return walls.count_wall_outcomes(Inputs(spark, data_dir).silver())


def whale_wall_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-size whales that move with the price into tracks, each likely a single repriced order."""
    return tracks.build_wall_tracks(Inputs(spark, data_dir).silver())


def support_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's support and resistance levels and their change since the previous snapshot."""
    return support.support_resistance(Inputs(spark, data_dir).silver())


def support_resistance_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most persistent support and resistance zones for each day and symbol."""
    return support.find_persistent_zones(Inputs(spark, data_dir).silver())


def support_resistance_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first trade that breaks each snapshot's support or resistance within two minutes."""
    inputs = Inputs(spark, data_dir)
    return support.detect_breakouts(inputs.silver(), inputs.ticks())
