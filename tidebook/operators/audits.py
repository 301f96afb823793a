"""Data quality audits for feeds and tables: integrity, outages, latency and reconciliation between layers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tidebook.functions.amounts import SIDES, on_side
from tidebook.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    add_seconds,
    utc_date,
)
from tidebook.operators.kpis import tumbling_window_start
from tidebook.operators.markets import with_default_settings, with_settings
from tidebook.operators.quality import (
    LEVEL_RULES,
    VALID_PRICE,
    VALID_SIDE,
    VALID_SIZE,
    any_failed,
)
from tidebook.operators.quantiles import exact_quantiles
from tidebook.operators.series import with_previous
from tidebook.operators.snapshots import LEVEL, SNAPSHOT, SNAPSHOT_SIDE, timed
from tidebook.schemas import DATE_AND_SYMBOL, TOTAL_SIZE
from tidebook.session import materialize, estimate_workload
from tidebook.settings import CORE_BANDS, WINDOW_SECONDS, PriceBand


def snapshot_integrity(silver: DataFrame) -> DataFrame:
    """Report each snapshot's poll and duplicate counts, and whether the book is one-sided, crossed or locked.

    Rows are repartitioned by snapshot side before counting distinct prices, so that no task holds a whole input split.
    """
    levels = timed(silver).select(*LEVEL, "poll_id")
    workload = estimate_workload(levels.groupBy(*SNAPSHOT).count())
    level_counts = (
        levels.groupBy(*levels.columns).count()
        if workload.lopsided
        else levels.withColumn("count", lit(1))
    )
    side_stats = (
        level_counts.repartition(workload.tasks, *SNAPSHOT_SIDE)
        .groupBy("book_time", "symbol", "side")
        .agg(
            F.sum("count").alias("row_count"),
            collect_set("poll_id").alias("polls"),
            # Set lookups are much faster on strings than on decimals, and the cast is lossless.
            size(collect_set(col("price").cast("string"))).alias("levels"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    snapshots = side_stats.groupBy(*SNAPSHOT).agg(
        F.sum("row_count").alias("row_count"),
        size(array_distinct(flatten(collect_list("polls"))))
        .cast("bigint")
        .alias("polls"),
        *(
            F.sum(on_side(side, "levels").otherwise(0)).alias(f"{side}_levels")
            for side in SIDES
        ),
        F.max(on_side("buy", "highest")).alias("best_bid"),
        F.min(on_side("sell", "lowest")).alias("best_ask"),
    )
    status = (
        when(isnull("best_ask"), "no_asks")
        .when(isnull("best_bid"), "no_bids")
        .when(col("best_bid") > col("best_ask"), "crossed")
        .when(col("best_bid") == col("best_ask"), "locked")
        .otherwise("ok")
    )
    return snapshots.withColumns(
        {"surplus_rows": expr("row_count - buy_levels - sell_levels"), "status": status}
    ).select(
        *SNAPSHOT,
        "row_count",
        "polls",
        "buy_levels",
        "sell_levels",
        "surplus_rows",
        "status",
    )


def compute_control_totals(book: DataFrame) -> DataFrame:
    """Compute counts, sums and the time range per day and symbol. Any copy of the same landed rows must match them."""
    return book.groupBy(*DATE_AND_SYMBOL).agg(
        count("*").alias("row_count"),
        count_distinct("poll_id").alias("polls"),
        F.sum("price").cast(TOTAL_SIZE).alias("price_sum"),
        F.sum("size").cast(TOTAL_SIZE).alias("size_sum"),
        F.min("book_time").alias("first_book_time"),
        F.max("book_time").alias("last_book_time"),
    )


def count_ticker_violations(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Count the ticks that fail each quality check, per day and symbol. Silver does not drop these ticks."""
    violations = {
        "bad_price": VALID_PRICE.failed,
        "bad_size": VALID_SIZE.failed,
        "missing_time": isnull("time"),
        "missing_quote": isnull("bid") | isnull("ask"),
        "crossed_quote": col("bid") > col("ask"),
        "out_of_band": col("out_of_band") & (col("price") > 0),
    }
    return (
        with_settings(ticks, markets)
        .groupBy(*DATE_AND_SYMBOL)
        .agg(
            count("*").alias("ticks"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
            (count("*") - count_distinct("poll_id")).alias("repeated_rows"),
        )
    )


def count_book_violations(
    book: DataFrame, window_seconds: int, bands: Sequence[PriceBand] = CORE_BANDS
) -> DataFrame:
    """Count the rows that silver drops or warns about, per symbol in ``bands`` and landing-time window."""
    is_dropped = any_failed(LEVEL_RULES)
    violations = {
        "bad_price": VALID_PRICE.failed,
        "bad_size": VALID_SIZE.failed,
        "bad_side": VALID_SIDE.failed,
        "dropped": is_dropped,
        "warned": ~is_dropped & col("out_of_band"),
    }
    return (
        with_default_settings(book, bands)
        .filter("enabled")
        .groupBy("symbol", tumbling_window_start("landed_at", window_seconds))
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def feed_gaps(feeds: Mapping[str, DataFrame], min_gap_seconds: int = 90) -> DataFrame:
    """Find ingestion gaps longer than ``min_gap_seconds``, per symbol and per feed.

    No such gap fits in a time bucket of that length, so only each bucket's first and last landing times are compared.
    """
    series_keys = ["feed", "scope", "symbol"]
    bucket = period_start("landed_at", min_gap_seconds).alias("slot")
    landing_dfs = (
        df.select(lit(feed).alias("feed"), "symbol", "landed_at")
        for feed, df in feeds.items()
    )
    bucket_bounds = (
        reduce(DataFrame.unionByName, landing_dfs)
        .groupBy("feed", "symbol", bucket)
        .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
        .selectExpr(
            "* EXCEPT (symbol)",
            "stack(2, 'symbol', symbol, 'feed', NULL) AS (scope, symbol)",
        )
        .filter("scope = 'feed' OR symbol IS NOT NULL")
        .groupBy(*series_keys, "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return (
        with_previous(bucket_bounds, series_keys, "slot", ["last"])
        .select(
            *series_keys,
            col("previous.last").alias("gap_start"),
            col("first").alias("gap_end"),
        )
        .withColumn("gap_micros", micros_between("gap_start", "gap_end"))
        .filter(col("gap_micros") > min_gap_seconds * MICROS_PER_SECOND)
    )


def ingest_latency(
    book: DataFrame, slow_threshold_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute volume and exact percentiles of poll ingestion latency, per symbol and landing date."""
    group_keys = ["symbol", "landing_date"]
    latency_counts = materialize(
        timed(book)
        .filter(isnotnull("symbol"))
        .groupBy("poll_id", *SNAPSHOT, "landed_at")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "landing_date": utc_date("landed_at"),
                "delay": micros_between("book_time", "landed_at"),
            }
        )
        .groupBy(*group_keys, "delay")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("occurrences"))
    )
    quantiles = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
    slow_count = when(
        col("delay") > slow_threshold_seconds * MICROS_PER_SECOND, col("occurrences")
    ).otherwise(0)
    return (
        latency_counts.groupBy(*group_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("occurrences").alias("deliveries"),
            F.max("delay").alias("max_micros"),
            F.sum(slow_count).alias("slow_deliveries"),
        )
        .join(
            exact_quantiles(latency_counts, group_keys, "delay", quantiles), group_keys
        )
        .select(
            *group_keys,
            "row_count",
            "deliveries",
            *quantiles,
            "max_micros",
            "slow_deliveries",
        )
    )


def find_late_revisions(
    silver: DataFrame, publish_delay_seconds: int = 2 * WINDOW_SECONDS
) -> DataFrame:
    """Find windows revised by late-arriving rows after a dashboard first showed them, with initial and final totals."""
    is_late = col("landed_at") > add_seconds("window_start", publish_delay_seconds)
    on_time_notional = when(~is_late, col("notional_value"))
    return (
        timed(silver)
        .select("*", tumbling_window_start("book_time"))
        .groupBy("window_start", "symbol")
        .agg(
            count_if(~is_late).alias("on_time_rows"),
            count_if(is_late).alias("late_rows"),
            *(
                F.sum(on_side(side, on_time_notional)).alias(f"shown_{side}_notional")
                for side in SIDES
            ),
            *(
                F.sum(on_side(side, "notional_value")).alias(f"final_{side}_notional")
                for side in SIDES
            ),
            F.max("landed_at").alias("settled_at"),
        )
        .filter("late_rows > 0")
    )


def reconcile_daily_notional(silver: DataFrame) -> DataFrame:
    """Reconcile each day's notional between daily gold (by poller date) and 30-second gold (by exchange time).

    The notional columns of every row satisfy ``daily - untimed - moved_out + moved_in = window``.
    """
    is_transaction_date = col("transaction_date").eqNullSafe(col("report_date"))
    is_event_date = col("event_date").eqNullSafe(col("report_date"))

    def sum_notional_if(condition: Column) -> Column:
        return F.sum(when(condition, col("notional")).otherwise(0))

    return (
        silver.groupBy(*DATE_AND_SYMBOL, utc_date("book_time").alias("event_date"))
        .agg(F.sum("notional_value").alias("notional"))
        .withColumn(
            "report_date",
            explode(array_distinct(array("transaction_date", "event_date"))),
        )
        .filter(isnotnull("report_date"))
        .groupBy("report_date", "symbol")
        .agg(
            sum_notional_if(is_transaction_date).alias("daily_notional"),
            sum_notional_if(is_event_date).alias("window_notional"),
            sum_notional_if(is_transaction_date & isnull("event_date")).alias(
                "untimed_notional"
            ),
            sum_notional_if(
                is_transaction_date & isnotnull("event_date") & ~is_event_date
            ).alias("moved_out_notional"),
            sum_notional_if(is_event_date & ~is_transaction_date).alias(
                "moved_in_notional"
            ),
        )
    )
