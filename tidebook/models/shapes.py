"""Shape features of an order book snapshot: spread, depth and buy/sell imbalance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from tidebook.functions.amounts import on_side, safe_divide, unrounded_notional
from tidebook.operators.snapshots import SNAPSHOT, compute_price_ranges

SHAPE_FEATURES = ("log_spread", "log_notional", "buy_share")


def summarise_snapshots(silver: DataFrame) -> DataFrame:
    """Return ``compute_price_ranges`` with each snapshot's log total notional and buy-side share of notional."""
    total_notional = F.sum(unrounded_notional())
    buy_notional = F.sum(on_side("buy", unrounded_notional()).otherwise(0))
    return compute_price_ranges(
        silver,
        [
            log(total_notional).alias("log_notional"),
            (buy_notional / total_notional).alias("buy_share"),
        ],
    )


def build_shape_features(silver: DataFrame) -> DataFrame:
    """Compute ``SHAPE_FEATURES`` for every snapshot with a positive bid-ask spread."""
    log_spread = log(safe_divide(col("best_ask") - col("best_bid"), "best_bid"))
    valid_snapshots = summarise_snapshots(silver).filter("best_ask > best_bid")
    return valid_snapshots.withColumn("log_spread", log_spread).select(
        *SNAPSHOT, *SHAPE_FEATURES
    )
