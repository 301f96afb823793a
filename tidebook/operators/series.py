"""Window computations over time series that never load a whole series into one task.

There are few markets and one of them can hold a third of all rows, so a window partitioned by symbol is
skewed and does not scale. Each function here partitions by key and time block, then handles block boundaries
using a row or two per block. The results are identical to those of a window over the whole series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from tidebook.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    overlapping_periods,
    add_seconds,
)

Aggregate = Callable[[str], Column]

# Block length as a multiple of the horizon. At 10, one row in ten is replicated to an adjacent block.
_BLOCK_SIZE_FACTOR = 10


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    horizon_seconds: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Add window columns that look at most ``horizon_seconds`` ahead, or back if it is negative.

    Rows near a block boundary are replicated to the adjacent block. The window is ordered by ``time_col`` in
    microseconds. It always contains the rows within the horizon and may contain others, so the expressions
    from ``build_columns`` must not depend on rows beyond the horizon.
    """
    window = Window.partitionBy(*keys, "_block").orderBy("_micros", *tiebreakers)
    return (
        df.withColumn("_block", explode(overlapping_blocks(time_col, horizon_seconds)))
        .withColumn("_micros", unix_micros(time_col))
        .withColumns(dict(build_columns(window)))
        .filter(col("_block") == block_start(time_col, horizon_seconds))
        .drop("_block", "_micros")
    )


def block_start(time_col: str, horizon_seconds: int) -> Column:
    """Return the start of a row's block, with blocks sized for a lookahead or lookback of ``horizon_seconds``."""
    return period_start(time_col, abs(horizon_seconds) * _BLOCK_SIZE_FACTOR)


def overlapping_blocks(time_col: str, horizon_seconds: int) -> Column:
    """Return an array of a row's ``block_start`` and the start of any adjacent block whose horizon covers the row."""
    shifted_time = add_seconds(time_col, -horizon_seconds)
    start, end = (
        (shifted_time, time_col) if horizon_seconds > 0 else (time_col, shifted_time)
    )
    return overlapping_periods(start, end, abs(horizon_seconds) * _BLOCK_SIZE_FACTOR)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
    *,
    within: int,
) -> DataFrame:
    """Add ``next``, the following row's time and ``columns``, or null if the gap exceeds ``within`` seconds."""
    return _with_neighbour(df, keys, time_col, columns, "next", within)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
    *,
    within: int | None = None,
) -> DataFrame:
    """Add ``previous``, the preceding row's time and ``columns``, looking back at most ``within`` seconds if set."""
    if within is not None:
        return _with_neighbour(df, keys, time_col, columns, "previous", -within)

    value = struct(time_col, *columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    is_interior = (
        lag(time_col).over(block_window).isNotNull()
        & lead(time_col).over(block_window).isNotNull()
    )
    return (
        df.withColumn("_block", period_start(time_col, HOUR))
        .withColumns(
            {
                "previous": lag(value).over(block_window),
                "_block": when(is_interior, col("_block")),
            }
        )
        # Boundary rows now share the null partition, where each block's first row follows the previous block's last.
        .withColumn("previous", coalesce("previous", lag(value).over(block_window)))
        .drop("_block")
    )


def with_prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    agg_fn: Aggregate,
    value: Column,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over all earlier rows, excluding the current row.

    ``agg_fn`` must be associative, such as ``F.sum``. The first row of each hourly block, its head, stores the
    block total. A window over the heads computes each block's carry-in from earlier blocks, which then seeds
    the running aggregate within the block.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    head_window = Window.partitionBy(*keys, when(~col("_head"), col("_block"))).orderBy(
        time_col
    )
    full_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_value = when(col("_head"), col("_carry")).otherwise(
        lag("_value").over(block_window)
    )
    return (
        df.withColumns({"_block": period_start(time_col, HOUR), "_value": value})
        .withColumns(
            {
                "_head": row_number().over(block_window) == 1,
                "_total": agg_fn("_value").over(full_frame),
            }
        )
        .withColumn(
            "_carry",
            agg_fn("_total").over(
                head_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("_value", lagged_value)
        .withColumn(output_col, agg_fn("_value").over(block_window))
        .drop("_block", "_value", "_head", "_total", "_carry")
    )


def with_row_index(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``position``, the zero-based row index within each series."""
    return with_prefix_aggregate(df, keys, time_col, "position", F.sum, lit(1)).fillna(
        0, ["position"]
    )


def with_run_start(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: Column | str
) -> DataFrame:
    """Add ``run_start``, shared by intervals that touch or overlap. ``keys`` must include a time block."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = max_previous_end.isNull() | (col(start_col) > max_previous_end)
    marked = intervals.withColumn("run_start", when(is_run_start, col(start_col)))
    return marked.withColumn("run_start", F.max("run_start").over(window))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    aggs: Mapping[str, Aggregate],
    overhang_seconds: int,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Merge intervals from ``start_col`` to ``end_col`` that touch or overlap, applying ``aggs`` to other columns.

    No interval may extend more than ``overhang_seconds`` past the block in which it starts. The first pass merges
    within each block. Runs clear of both block boundaries are final, so the second pass merges only the few others.
    """
    block = period_start(start_col, block_seconds)

    def merge_within(df: DataFrame, partition_key: Column) -> DataFrame:
        runs = with_run_start(
            df.withColumn("_scope", partition_key),
            [*keys, "_scope"],
            start_col,
            end_col,
        )
        agg_exprs = [
            agg_fn(name).alias(name)
            for name, agg_fn in {end_col: F.max, **aggs}.items()
        ]
        return (
            runs.groupBy(*keys, "_scope", col("run_start").alias(start_col))
            .agg(*agg_exprs)
            .drop("_scope")
        )

    is_interior = (col(start_col) > add_seconds(block, overhang_seconds)) & (
        col(end_col) < add_seconds(block, block_seconds)
    )
    return merge_within(merge_within(intervals, block), when(is_interior, block))


def compute_forward_min_max(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    horizon_seconds: int,
    include_start: bool = False,
) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` event ``value`` within ``horizon_seconds`` after each probe row.

    Time is bucketed into slots of ``horizon_seconds``, so each probe's range splits into a suffix of one slot and
    a prefix of the next. Both use a running min and max, which avoids a range join between probes and events.
    The result has one row for each of the two segments that contains an event.
    """

    def build_segment(
        slot_time: Column | str, offset_micros: int, is_suffix: bool
    ) -> Column:
        return struct(
            period_start(slot_time, horizon_seconds).alias("_slot"),
            (unix_micros(slot_time) + offset_micros).alias("_at"),
            lit(is_suffix).alias("_from_here"),
        )

    def aggregate_segment(agg_fn: Aggregate) -> Column:
        slot_window = Window.partitionBy(*keys, "_slot")
        suffix_agg = agg_fn("_value").over(slot_window.orderBy(desc("_at")))
        prefix_agg = agg_fn("_value").over(slot_window.orderBy("_at"))
        return when(col("_from_here"), suffix_agg).otherwise(prefix_agg)

    segments = array(
        build_segment(time_col, 0 if include_start else 1, True),
        build_segment(add_seconds(time_col, horizon_seconds), 0, False),
    )
    event_values = events.select(
        *keys,
        period_start(time_col, horizon_seconds).alias("_slot"),
        unix_micros(time_col).alias("_at"),
        value.alias("_value"),
    )
    return (
        probes.select("*", inline(segments))
        .unionByName(event_values, allowMissingColumns=True)
        .withColumns(
            {"lowest": aggregate_segment(F.min), "highest": aggregate_segment(F.max)}
        )
        .filter(col("_from_here").isNotNull() & col("lowest").isNotNull())
        .select(*probes.columns, "lowest", "highest")
    )


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    output_col: str,
    horizon_seconds: int,
) -> DataFrame:
    offset_fn = lead if horizon_seconds > 0 else lag
    paired = with_bounded_window_columns(
        df,
        keys,
        time_col,
        horizon_seconds,
        lambda w: {output_col: offset_fn(struct(time_col, *columns)).over(w)},
    )
    in_horizon = (
        F.abs(micros_between(time_col, f"{output_col}.{time_col}"))
        <= abs(horizon_seconds) * MICROS_PER_SECOND
    )
    return paired.withColumn(output_col, when(in_horizon, col(output_col)))
