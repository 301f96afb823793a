"""Gold tables, maintained incrementally from silver rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tidebook import schemas
from tidebook.functions.clock import MICROS_PER_SECOND, micros_between, utc_date
from tidebook.operators.kpis import (
    WINDOW_KEYS,
    Kpi,
    aggregate_by_side,
    tumbling_window_start,
    aggregate_by_window,
    with_ratios,
    with_window_end,
)
from tidebook.settings import WHALE_NOTIONAL, WINDOW_SECONDS
from tidebook.sources.journal import Load
from tidebook.sources.table import Table
from tidebook.streaming.merges import add_totals, replace_rows
from tidebook.streaming.runner import for_each_update

DATED_WINDOW_KEYS = (*WINDOW_KEYS, "window_date")


def daily_table(spark: SparkSession, path: str) -> Table:
    """Return the daily gold table. Each row also records how many loads contributed to it, and the latest one."""
    audit_schema = {
        "out_of_band_rows": "bigint",
        "loads": "bigint",
        "last_load": "string",
    }
    return Table(
        spark,
        path,
        schemas.DAILY_GOLD | schemas.SIDE_SIZES | audit_schema,
        schemas.DATE_AND_SYMBOL,
    )


def window_table(spark: SparkSession, path: str, kpis: Sequence[Kpi] = ()) -> Table:
    """Return the 30-second gold table. Symbol/date partitions hold at most 2,880 rows and let dashboards prune."""
    schema = (
        schemas.WINDOW_GOLD
        | {kpi.name: kpi.type for kpi in kpis}
        | schemas.SIDE_SIZES
        | {"window_date": "date"}
    )
    return Table(spark, path, schema, ("symbol", "window_date"))


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of silver rows that ``stream_bounded_windows`` excluded from aggregation."""
    return Table(spark, path, schemas.SILVER_BOOK | {"landed_at": "timestamp"})


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add ``window_date``, the partition column of windowed tables."""
    return windows.withColumn("window_date", utc_date("window_start"))


def window_rows(totals: DataFrame) -> DataFrame:
    """Add the derived columns that ``window_table`` requires to window totals."""
    return with_window_date(with_window_end(with_ratios(totals)))


def merge_days(table: Table, load: Load, silver: DataFrame) -> None:
    """Merge a load of silver rows, already enriched by ``markets.with_settings``, into the daily gold table."""
    count_aggs = count_if("out_of_band").alias("out_of_band_rows"), lit(1).alias(
        "loads"
    )
    totals_df = aggregate_by_side(
        silver, schemas.DATE_AND_SYMBOL, col("whale_threshold"), count_aggs
    )

    def with_derived_columns(df: DataFrame) -> DataFrame:
        return with_ratios(df).withColumn("last_load", lit(str(load)))

    add_totals(table, load, totals_df, schemas.DATE_AND_SYMBOL, with_derived_columns)


def merge_action(load: Load) -> Column:
    """Return a column marking each daily gold row as inserted, updated or unchanged by the latest ``load``."""
    upsert_action = when(col("loads") == 1, "inserted").otherwise("updated")
    return (
        when(col("last_load") == str(load), upsert_action)
        .otherwise("unchanged")
        .alias("merge_action")
    )


def merge_windows(
    table: Table,
    load: Load,
    silver: DataFrame,
    whale_notional: Column | int = WHALE_NOTIONAL,
    kpis: Sequence[Kpi] = (),
) -> None:
    """Merge a load of silver rows into the 30-second gold table. Late rows update their window regardless of age."""
    totals_df = with_window_date(
        aggregate_by_window(silver, whale_notional=whale_notional, kpis=kpis)
    )
    add_totals(table, load, totals_df, DATED_WINDOW_KEYS, window_rows, kpis)


def stream_window_state(
    silver: DataFrame, table: Table, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain the 30-second gold table using Spark's state store. No rows are dropped, and state is unbounded."""

    def write_batch(load: Load, updates_df: DataFrame) -> None:
        replace_rows(table, load, window_rows(updates_df), WINDOW_KEYS)

    return for_each_update(_running_totals(silver), table, write_batch, every_seconds)


def stream_bounded_windows(
    silver: DataFrame,
    table: Table,
    quarantine: Table,
    tolerance_seconds: int = 600,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain the 30-second gold table with bounded state. Each silver row is aggregated or sent to ``quarantine``.

    Rows are quarantined if their event time is null or more than ``tolerance_seconds`` from ``landed_at``. In
    ``landed_at`` order, any other row lags an earlier one by at most twice the tolerance, so a slightly longer
    watermark evicts old windows. Rows read out of that order, after their window was evicted, are also quarantined.
    """
    skew_micros = F.abs(micros_between("book_time", "landed_at"))
    is_on_time = coalesce(
        skew_micros <= tolerance_seconds * MICROS_PER_SECOND, lit(False)
    )
    watermark_delay = f"{2 * tolerance_seconds + WINDOW_SECONDS} seconds"
    totals_df = _running_totals(
        silver.filter(is_on_time).withWatermark("book_time", watermark_delay)
    )

    def build_batch_filter(load: Load) -> Column:
        # On-time rows ahead of the watermark are always aggregated, so keep only totals and quarantine candidates.
        return isnull("timely_at") | (
            unix_millis("timely_at") <= table.progress.watermark(load.number)
        )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        updates_df, candidates_df = (
            batch_df.filter(isnotnull(name)).select(f"{name}.*")
            for name in ("total", "row")
        )
        replace_rows(table, load, window_rows(updates_df), WINDOW_KEYS)
        # The state store emits every window it aggregated a row into, so unmatched windows have been evicted.
        windowed_df = candidates_df.withColumn(
            "window_start", when(is_on_time, tumbling_window_start("book_time"))
        )
        quarantine.append_once(
            load, windowed_df.join(updates_df, list(WINDOW_KEYS), "left_anti")
        )

    timely_at = when(is_on_time & isnotnull("symbol"), col("book_time")).alias(
        "timely_at"
    )
    input_df = silver.select(struct(*quarantine.schema).alias("row"), timely_at)
    combined_df = totals_df.selectExpr("struct(*) AS total").unionByName(
        input_df, allowMissingColumns=True
    )
    return for_each_update(
        combined_df,
        table,
        write_batch,
        every_seconds,
        build_batch_filter,
        also=[quarantine],
    )


def _running_totals(silver: DataFrame) -> DataFrame:
    totals_df = aggregate_by_side(
        silver, ["symbol", window("book_time", f"{WINDOW_SECONDS} seconds")]
    )
    return totals_df.withColumn("window_start", col("window.start")).drop("window")
