"""Queries that replay captured data through the streaming jobs.

Each query replays a captured table in several batches, unmodified and in landing order. The job restarts
after each batch and resumes from its checkpoint. The query returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.silver import silver_book
from tidebook.plans.live import LIVE_JOBS
from tidebook.queries.inputs import Inputs
from tidebook.schemas import KPIS
from tidebook.session import new_scratch_path
from tidebook.sources.replay import replay
from tidebook.streaming import gold


def late_data_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-second gold metrics using Spark's state store without a watermark, so late rows are never dropped."""
    return _run_replay_job(spark, data_dir, "windows")


def stream_gold_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-second gold metrics with bounded state.

    Rows whose landing time and event time differ by more than ten minutes are quarantined.
    """
    windows = gold.window_table(spark, new_scratch_path(spark, "windows"))
    quarantine = gold.quarantine_table(spark, new_scratch_path(spark, "set_aside"))
    for [book] in replay(Inputs(spark, data_dir).book()):
        gold.stream_bounded_windows(
            silver_book(book), windows, quarantine
        ).awaitTermination()
    return windows.read().select("window_start", "symbol", *KPIS)


def stream_sliding_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy intent and whale order counts over five-minute windows that slide every 30 seconds."""
    return _run_replay_job(spark, data_dir, "intent")


def stream_intent_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a signal when buy intent reaches the bullish or bearish threshold, suppressing consecutive repeats."""
    return _run_replay_job(spark, data_dir, "signals")


def stream_current_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest order-book snapshot for each symbol."""
    return _run_replay_job(spark, data_dir, "book")


def stream_latest_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest trade and quote for each symbol."""
    return _run_replay_job(spark, data_dir, "quotes")


def stream_snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate order-book rows caused by write retries and cached responses."""
    return _run_replay_job(spark, data_dir, "levels")


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trades in the tick stream."""
    return _run_replay_job(spark, data_dir, "trades")


def stream_whale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per burst of whale activity for each symbol and side."""
    return _run_replay_job(spark, data_dir, "alerts")


def stream_trades_at_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that reach a whale wall's price within 30 seconds after its snapshot."""
    return _run_replay_job(spark, data_dir, "matches")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule failures per core market and five-minute landing window, and alert on high drop rates."""
    return _run_replay_job(spark, data_dir, "quality")


def _run_replay_job(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    job = LIVE_JOBS[job_name]
    inputs = Inputs(spark, data_dir)
    table = job.table_at(spark, new_scratch_path(spark, job_name))
    for streams in replay(
        *(inputs.table(feed.capture).select(*feed.columns) for feed in job.feeds)
    ):
        job.start(streams, table).awaitTermination()
    return job.read(table)
