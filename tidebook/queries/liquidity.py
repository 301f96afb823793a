"""Order-book depth, fill cost and order flow queries for all markets."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import depth, flow
from tidebook.queries.inputs import Inputs


def book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's depth curve: levels ranked from the best price, with cumulative size and notional."""
    return depth.compute_depth_curves(Inputs(spark, data_dir).silver())


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best bid and ask, spread, mid price and size-weighted mid price for each snapshot."""
    return depth.compute_top_of_book(Inputs(spark, data_dir).silver())


def depth_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy intent at several order-book depths per 30-second window."""
    return depth.depth_imbalance(Inputs(spark, data_dir).silver())


def depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liquidity within 10, 25, 50 and 100 basis points of each snapshot's mid price."""
    return depth.depth_bands(Inputs(spark, data_dir).silver())


def order_fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fill price per snapshot for orders of 10,000 to 1,000,000 USD."""
    return depth.compute_fill_costs(Inputs(spark, data_dir).silver())


def liquidity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resting liquidity by five-minute period and price bucket."""
    return depth.liquidity_heatmap(Inputs(spark, data_dir).silver())


def time_weighted_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily depth and buy intent, which polling rate and duplicate deliveries do not inflate."""
    return depth.time_weighted_liquidity(Inputs(spark, data_dir).silver())


def book_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots into a change log of added, removed and resized levels."""
    return flow.compute_level_changes(Inputs(spark, data_dir).silver())


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net buying pressure from changes at the best bid and ask, per 30-second window."""
    return flow.order_flow_imbalance(Inputs(spark, data_dir).silver())
