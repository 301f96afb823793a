"""Data quality queries: rule results, invalid snapshots and ticks, outages, latency and late revisions."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import audits, quality
from tidebook.plans.layers import write_quarantine, store_silver_book
from tidebook.queries.inputs import HISTORY_LOAD, Inputs, new_lake


def quality_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed order-book rows that pass the four drop rules."""
    return quality.filter_valid_rows(Inputs(spark, data_dir).book())


def quality_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed order-book rows with a pass/fail flag for each of the five price-band rules."""
    return quality.with_warnings(Inputs(spark, data_dir).book())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order-book rows that pass and fail each of the nine rules."""
    return quality.rule_counts(Inputs(spark, data_dir).book())


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each order-book row to silver or quarantine, and return the quarantined rows with their failed rules."""
    lake = new_lake(spark)
    book = Inputs(spark, data_dir).book()
    store_silver_book(lake, HISTORY_LOAD, book)
    write_quarantine(lake, HISTORY_LOAD, book)
    return lake.quarantine.read()


def price_band_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows priced outside their market's price band."""
    return quality.find_band_violations(Inputs(spark, data_dir).core_silver())


def snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each snapshot for a missing side, crossed prices and duplicate deliveries."""
    return audits.snapshot_integrity(Inputs(spark, data_dir).silver())


def ticker_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quality violations that reach the unvalidated silver ticker table, per day and symbol."""
    inputs = Inputs(spark, data_dir)
    return audits.count_ticker_violations(inputs.ticks(), inputs.table("markets"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-symbol and feed-wide outages in the order-book and ticker pollers."""
    inputs = Inputs(spark, data_dir)
    return audits.feed_gaps({"book": inputs.book(), "ticker": inputs.ticks()})


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order-book row counts and ingestion latency compared with the dashboard refresh interval."""
    return audits.ingest_latency(Inputs(spark, data_dir).book())


def late_window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 30-second windows revised by late-arriving rows after first appearing on the dashboard."""
    return audits.find_late_revisions(Inputs(spark, data_dir).core_silver())


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily and 30-second gold notional, breaking down the differences by cause."""
    return audits.reconcile_daily_notional(Inputs(spark, data_dir).core_silver())
