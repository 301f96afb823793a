"""Lagged correlations between the returns of all markets.

A self-join on the window would produce a row for every pair of symbols in every window. Instead, each day's
returns are pivoted into a window-by-symbol matrix, and a few matrix products compute the day's sums for all
pairs at once. With many symbols the matrix is split into tiles to bound the work per task.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    unix_seconds,
    when,
)

from tidebook.functions.clock import DAY, overlapping_periods, add_seconds
from tidebook.operators.kpis import WINDOW_KEYS
from tidebook.operators.returns import with_returns
from tidebook.session import materialize
from tidebook.settings import WINDOW_SECONDS

PAIR_KEYS = ("symbol_a", "symbol_b", "lag_seconds")

_SUM_COLUMNS = ("observations", "a", "b", "aa", "bb", "ab")
_SUMS_SCHEMA = (
    "symbol_a string, symbol_b string, lag_seconds int, observations bigint, "
    "a double, b double, aa double, bb double, ab double"
)
# Relative tolerance for zero variance: rounding error leaves a constant series with about this fraction of its
# sum of squares after centring.
_EPSILON = 1e-13


def compute_return_correlations(
    closes: DataFrame,
    lags: Sequence[int] = (0, 30, 60),
    min_observations: int = 3,
    tile_symbols: int = 256,
) -> DataFrame:
    """Compute the Pearson correlation of each symbol's returns with every other symbol's ``lag_seconds`` later."""
    if any(lag < 0 or lag % WINDOW_SECONDS for lag in lags):
        raise ValueError(
            f"Lags must be multiples of {WINDOW_SECONDS} seconds and not negative: {lags}"
        )
    returns = materialize(
        with_returns(closes).select(*WINDOW_KEYS, "log_return").dropna()
    )
    num_symbols = returns.select("symbol").distinct().count()
    pair_sums = (
        _replicate_to_tiles(
            returns, max(1, math.ceil(num_symbols / tile_symbols)), max(lags)
        )
        .groupBy("day", "tile_a", "tile_b")
        .applyInPandas(_make_pair_sums_fn(tuple(lags)), _SUMS_SCHEMA)
        .groupBy(*PAIR_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    count, sum_a, sum_b, sum_aa, sum_bb, sum_ab = map(col, _SUM_COLUMNS)
    centred_ss_a = sum_aa - sum_a * sum_a / count
    centred_ss_b = sum_bb - sum_b * sum_b / count
    has_variance = (centred_ss_a > sum_aa * _EPSILON) & (
        centred_ss_b > sum_bb * _EPSILON
    )
    coefficient = (sum_ab - sum_a * sum_b / count) / sqrt(centred_ss_a * centred_ss_b)
    correlation = when(has_variance, greatest(lit(-1.0), least(lit(1.0), coefficient)))
    return pair_sums.where(count >= min_observations).select(
        *PAIR_KEYS, count, correlation.alias("correlation")
    )


def _replicate_to_tiles(returns: DataFrame, num_tiles: int, max_lag: int) -> DataFrame:
    """Replicate each return across its row and column of the tile grid, for every day whose lags include it."""
    tile_ids = sequence(lit(0), lit(num_tiles - 1))
    grid_row = transform(
        tile_ids,
        lambda other: struct(col("tile").alias("tile_a"), other.alias("tile_b")),
    )
    grid_column = transform(
        tile_ids,
        lambda other: struct(other.alias("tile_a"), col("tile").alias("tile_b")),
    )
    step = ((unix_seconds("window_start") - unix_seconds("day")) / WINDOW_SECONDS).cast(
        "int"
    )
    return (
        returns.withColumn("tile", pmod(F.hash("symbol"), num_tiles))
        .withColumn(
            "day",
            explode(
                overlapping_periods(
                    add_seconds("window_start", -max_lag), "window_start", DAY
                )
            ),
        )
        .withColumns({"step": step, "day": unix_seconds("day")})
        .select(
            "day",
            "tile",
            "symbol",
            "step",
            "log_return",
            inline(array_union(grid_row, grid_column)),
        )
    )


def _make_pair_sums_fn(lags: Sequence[int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the ``applyInPandas`` function that computes pairwise sums for one day and tile.

    It is a closure, so executors do not need this package installed.
    """
    steps_per_day = DAY // WINDOW_SECONDS
    steps = range(steps_per_day + max(lags) // WINDOW_SECONDS)

    def pivot_returns(
        returns: pd.DataFrame,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pivoted = returns.pivot(
            index="step", columns="symbol", values="log_return"
        ).reindex(steps)
        return (
            pivoted.columns.to_numpy(),
            pivoted.notna().to_numpy(float),
            pivoted.fillna(0).to_numpy(float),
        )

    def compute_pair_sums(returns: pd.DataFrame) -> pd.DataFrame:
        symbols_a, mask_a, a = pivot_returns(
            returns[returns["tile"] == returns["tile_a"]]
        )
        symbols_b, full_mask_b, full_b = pivot_returns(
            returns[returns["tile"] == returns["tile_b"]]
        )
        mask_a = mask_a[:steps_per_day].T
        a = a[:steps_per_day].T
        frames = []
        for lag in lags:
            lag_slice = slice(
                lag // WINDOW_SECONDS, lag // WINDOW_SECONDS + steps_per_day
            )
            mask_b = full_mask_b[lag_slice]
            b = full_b[lag_slice]
            observations = (mask_a @ mask_b).astype("int64")
            products = (
                observations,
                a @ mask_b,
                mask_a @ b,
                (a * a) @ mask_b,
                mask_a @ (b * b),
                a @ b,
            )
            idx_a, idx_b = np.nonzero(
                (observations > 0) & (symbols_a[:, None] != symbols_b[None, :])
            )
            sums = {
                name: product[idx_a, idx_b]
                for name, product in zip(_SUM_COLUMNS, products)
            }
            pair_keys = {
                "symbol_a": symbols_a[idx_a],
                "symbol_b": symbols_b[idx_b],
                "lag_seconds": lag,
            }
            frames.append(pd.DataFrame(pair_keys | sums))
        return pd.concat(frames)

    return compute_pair_sums
