"""Per-group quantiles that avoid sorting a whole group in one task.

Uses the nearest-rank method: the ``p`` quantile of ``n`` values is the value at 1-based rank ``ceil(p * n)``.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    floor,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tidebook.functions.amounts import safe_divide
from tidebook.session import broadcast_if_small, materialize

_NUM_BUCKETS = 4_096
_SORT_LIMIT = 1_000_000
# One task merges a group's sketches from all input tasks, so keep the accuracy no higher than needed.
_SKETCH_ACCURACY = 2_000


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    sort_limit: int = _SORT_LIMIT,
) -> DataFrame:
    """Compute exact quantiles per group from the ``occurrences`` of each distinct value in ``value_col``.

    Returns one column per entry in ``probabilities``. Each search starts with the group's full range and
    repeatedly narrows it to the histogram bucket containing the target rank, until at most ``sort_limit``
    values remain. Only those are sorted. ``counts`` is read more than once and should be materialized.
    """
    range_aggs = [
        F.sum("occurrences").alias("_rows"),
        F.count("*").alias("_values"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    ]

    def narrow_ranges(ranges: DataFrame, bucket: Column) -> DataFrame:
        in_range = counts.join(ranges, list(keys)).filter(
            col(value_col).between(col("_low"), col("_high"))
        )
        buckets = in_range.groupBy(
            *keys, "_name", "_position", bucket.alias("_bucket")
        ).agg(*range_aggs)
        rank_offset = F.sum("_rows").over(
            Window.partitionBy(*keys, "_name").orderBy("_bucket")
        ) - col("_rows")
        return buckets.withColumn("_position", col("_position") - rank_offset).filter(
            "_position BETWEEN 1 AND _rows"
        )

    target_ranks = [
        struct(
            lit(name).alias("_name"),
            _position(probability, col("_rows")).alias("_position"),
        )
        for name, probability in probabilities.items()
    ]
    ranges = (
        counts.groupBy(*keys).agg(*range_aggs).select("*", inline(array(*target_ranks)))
    )
    while not ranges.filter(col("_values") > sort_limit).isEmpty():
        normalized_value = safe_divide(
            col(value_col) - col("_low"), col("_high") - col("_low")
        )
        ranges = materialize(
            narrow_ranges(ranges, floor(normalized_value * _NUM_BUCKETS))
        )

    quantiles = [
        F.min(when(col("_name") == name, col("_low"))).alias(name)
        for name in probabilities
    ]
    return narrow_ranges(ranges, col(value_col)).groupBy(*keys).agg(*quantiles)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Estimate per-group quantiles of a high-cardinality column and compute any ``extra_aggs``.

    The first pass merges sketches, with a rank error of at most 0.05 percent. Sketches store doubles, so a
    second pass recovers the original decimal for each estimate. Neither pass shuffles the input rows.
    """
    double_value = col(value_col).cast("double")
    sketch = percentile_approx(
        double_value, list(probabilities.values()), _SKETCH_ACCURACY
    )
    group_stats = broadcast_if_small(
        df.groupBy(*keys).agg(
            *extra_aggs, F.count(value_col).alias("_rows"), sketch.alias("_estimates")
        )
    )
    estimates = [col("_estimates")[index] for index in range(len(probabilities))]

    # Rows between two estimates are only counted. Decimals that cast to the same estimate are grouped separately.
    bucket = sum((estimate < col("_rough")).cast("int") for estimate in estimates)
    candidate = when(array_contains("_estimates", col("_rough")), col(value_col))
    cumulative_counts = (
        df.select(*keys, value_col, double_value.alias("_rough"))
        .join(group_stats, list(keys))
        .groupBy(*keys, bucket.alias("_stretch"), candidate.alias(value_col))
        .count()
        .withColumn(
            "_reached",
            F.sum("count").over(
                Window.partitionBy(*keys).orderBy("_stretch", value_col)
            ),
        )
        .join(group_stats, list(keys))
    )

    def resolve_decimal(estimate: Column, probability: float) -> Column:
        match = when(double_value == estimate, col(value_col))
        reaches_target_rank = col("_reached") >= _position(probability, col("_rows"))
        return coalesce(F.min(when(reaches_target_rank, match)), F.max(match))

    quantiles = [
        resolve_decimal(est, probabilities[name]).alias(name)
        for est, name in zip(estimates, probabilities)
    ]
    return (
        cumulative_counts.groupBy(*group_stats.columns)
        .agg(*quantiles)
        .drop("_rows", "_estimates")
    )


def _position(probability: float, count: Column) -> Column:
    return ceil(lit(Decimal(str(probability))) * count).cast("bigint")
