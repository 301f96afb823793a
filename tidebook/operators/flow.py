"""Changes between consecutive order-book snapshots. Each function takes silver order-book rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lag,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    when,
)

from tidebook.functions.amounts import SIDES, on_side
from tidebook.functions.clock import MICROS_PER_SECOND, micros_between
from tidebook.operators.kpis import tumbling_window_start
from tidebook.operators.series import overlapping_blocks, block_start, with_previous
from tidebook.operators.snapshots import (
    LEVEL,
    SNAPSHOT,
    get_best_quotes,
    timed,
    filter_two_sided,
)
from tidebook.schemas import AMOUNT, TOTAL_SIZE
from tidebook.session import estimate_workload
from tidebook.settings import SNAPSHOT_GAP_SECONDS


def compute_level_changes(
    silver: DataFrame, max_gap_seconds: int = SNAPSHOT_GAP_SECONDS
) -> DataFrame:
    """Return the levels added, removed or resized in each snapshot.

    Applying the changes to the previous snapshot reconstructs the current one.

    Rows are shuffled once, by symbol and time block. Within a partition, each snapshot is aggregated into one
    row with a price-to-size map per side, and then compared with the previous row.
    """
    levels = timed(silver).select(*LEVEL, "size")
    workload = estimate_workload(levels.groupBy(*SNAPSHOT).count())
    if workload.lopsided:
        levels = levels.groupBy(*LEVEL).agg(F.sum("size").alias("size"))
    block_window = Window.partitionBy("block", "symbol").orderBy("book_time")
    # Key the map by the price's exact string form, which is much faster to look up than a decimal.
    map_entry = struct(col("price").cast("string"), col("size").cast(TOTAL_SIZE))
    snapshot_pairs = (
        levels.withColumn(
            "block", explode(overlapping_blocks("book_time", -max_gap_seconds))
        )
        .repartition(workload.tasks, "block", "symbol")
        .groupBy("block", *LEVEL)
        .agg(F.sum("size").alias("size"))
        .groupBy("book_time", "block", "symbol")
        .agg(
            *(
                map_from_entries(collect_list(on_side(side, map_entry))).alias(side)
                for side in SIDES
            )
        )
        .withColumns(
            {
                f"previous_{name}": lag(name).over(block_window)
                for name in ("book_time", *SIDES)
            }
        )
        .withColumnRenamed("previous_book_time", "previous_time")
        .filter(col("block") == block_start("book_time", max_gap_seconds))
        .filter(
            micros_between("previous_time", "book_time")
            <= max_gap_seconds * MICROS_PER_SECOND
        )
    )

    def zip_level_sizes(side: str) -> Column:
        def build_size_pair(
            price: Column, old_size: Column, new_size: Column
        ) -> Column:
            level_cols = lit(side).alias("side"), price.cast(AMOUNT).alias("price")
            return struct(
                *level_cols, old_size.alias("old_size"), new_size.alias("new_size")
            )

        return map_values(map_zip_with(f"previous_{side}", side, build_size_pair))

    change_type = (
        when(col("old_size").isNull(), "added")
        .when(col("new_size").isNull(), "removed")
        .otherwise("resized")
    )
    return (
        snapshot_pairs.select(
            *SNAPSHOT, "previous_time", inline(concat(*map(zip_level_sizes, SIDES)))
        )
        .filter("old_size IS DISTINCT FROM new_size")
        .select(
            *LEVEL,
            "previous_time",
            change_type.alias("change_type"),
            "old_size",
            "new_size",
        )
    )


def order_flow_imbalance(
    silver: DataFrame, max_gap_seconds: int = SNAPSHOT_GAP_SECONDS
) -> DataFrame:
    """Compute order flow imbalance per window: net size added at the best bid minus that added at the best ask.

    Follows Cont, Kukanov and Stoikov, "The Price Impact of Order Book Events" (2014).
    """

    def compute_flow(price_col: str, size_col: str, direction: int) -> Column:
        move = (col(price_col) - col("previous")[price_col]) * direction
        old_size = col("previous")[size_col]
        return (
            when(move > 0, col(size_col))
            .when(move < 0, -old_size)
            .otherwise(col(size_col) - old_size)
        )

    quote_cols = ["best_bid", "bid_size", "best_ask", "ask_size"]
    bid_flow = compute_flow("best_bid", "bid_size", 1)
    ask_flow = compute_flow("best_ask", "ask_size", -1)
    return (
        with_previous(
            filter_two_sided(get_best_quotes(silver)),
            ["symbol"],
            "book_time",
            quote_cols,
            within=max_gap_seconds,
        )
        .filter(col("previous").isNotNull())
        .groupBy("symbol", tumbling_window_start("book_time"))
        .agg(
            count("*").alias("pairs"),
            F.sum(bid_flow).alias("bid_flow"),
            F.sum(ask_flow).alias("ask_flow"),
            F.sum(bid_flow - ask_flow).alias("imbalance"),
        )
    )
