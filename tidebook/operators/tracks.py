"""Track a large order that is repeatedly re-placed as the price moves.

Two observations share an edge if they have the same symbol, side and size and are close in both time and price.
A track is a connected component of that graph. Enumerating all edges would be quadratic in a busy market, so
prices are bucketed into cells narrow enough that any two prices in a cell are within the price tolerance:

1. Within each cell, a window function sessionizes observations into runs by time gap.
2. For each observation, look up the min and max price of each nearby cell over a forward time window. If any
   observation there is within tolerance, so is the min or the max, which represents its whole run.
3. Find connected components over the resulting small set of edges between runs.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
)

from tidebook.functions.clock import period_start, add_seconds
from tidebook.operators.components import find_connected_components
from tidebook.operators.kpis import is_whale
from tidebook.operators.series import compute_forward_min_max, with_run_start
from tidebook.operators.snapshots import timed
from tidebook.session import materialize
from tidebook.settings import WHALE_NOTIONAL

ORDER = ("symbol", "side", "size")

_SLOTS_PER_BLOCK = 360
# Cells are computed with a floating-point logarithm. This margin keeps rounding error from adding or dropping edges.
_MARGIN = 1.001


def build_wall_tracks(
    silver: DataFrame,
    max_gap_seconds: int = 60,
    max_price_ratio: Decimal = Decimal("1.005"),
    threshold: int = WHALE_NOTIONAL,
) -> DataFrame:
    """Return one row per track with its time range, price range and observation count."""
    observations = (
        timed(silver)
        .filter(is_whale(threshold))
        .select(*ORDER, "book_time", "price")
        .distinct()
    )
    observations = materialize(
        _with_runs(observations, max_gap_seconds, max_price_ratio)
    )
    components = find_connected_components(
        _build_edges(observations, max_gap_seconds, max_price_ratio)
    )
    return (
        observations.join(components, "node", "left")
        .groupBy(*ORDER, coalesce("root", "node").alias("track"))
        .agg(
            F.min("book_time").alias("first_seen"),
            F.min(struct("book_time", "price"))["price"].alias("first_price"),
            F.max("book_time").alias("last_seen"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            count("*").alias("sightings"),
        )
        .drop("track")
    )


def _price_cell(price_ratio: Decimal, log_offset: float = 0) -> Column:
    """Return the log-scale cell index of ``price * price_ratio ** log_offset``."""
    return floor((log("price") / math.log(price_ratio) + log_offset) * _MARGIN)


def _with_runs(
    observations: DataFrame, gap_seconds: int, price_ratio: Decimal
) -> DataFrame:
    """Add each observation's price ``cell`` and a ``node`` ID that identifies its run."""
    bucketed = observations.withColumns(
        {
            "cell": _price_cell(price_ratio),
            "block": period_start("book_time", gap_seconds * _SLOTS_PER_BLOCK),
        }
    )
    runs = with_run_start(
        bucketed,
        [*ORDER, "cell", "block"],
        "book_time",
        add_seconds("book_time", gap_seconds),
    )
    return runs.withColumn("node", struct("run_start", "cell", *ORDER)).drop(
        "block", "run_start"
    )


def _build_edges(
    observations: DataFrame, gap_seconds: int, price_ratio: Decimal
) -> DataFrame:
    """Build a sparse set of edges between runs with the same connectivity as the full graph."""
    candidate_cells = sequence(
        _price_cell(price_ratio, -_MARGIN), _price_cell(price_ratio, _MARGIN)
    )
    probes = observations.withColumn("cell", explode(candidate_cells))
    forward_ranges = compute_forward_min_max(
        probes,
        observations,
        [*ORDER, "cell"],
        "book_time",
        struct("price", "node"),
        gap_seconds,
        include_start=True,
    )
    return (
        forward_ranges.withColumn("witness", explode(array("lowest", "highest")))
        .filter(
            greatest("price", "witness.price")
            <= least("price", "witness.price") * lit(price_ratio)
        )
        .select("node", col("witness.node").alias("other"))
    )
