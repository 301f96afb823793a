"""Queries for the bronze and silver tables and end-to-end pipeline runs."""

from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from tidebook import schemas
from tidebook.operators import silver
from tidebook.plans import layers
from tidebook.plans.compaction import compact
from tidebook.queries.inputs import (
    COMPACTED_LOAD_TIME,
    HISTORY_LOAD,
    SECOND_LOAD_TIME,
    Inputs,
    new_lake,
)
from tidebook.session import materialize, new_scratch_path
from tidebook.sources.replay import replay_batches, compute_batch_cutoffs
from tidebook.sources.table import Table
from tidebook.streaming.feeds import HEALTH_SCHEMA


def bronze_orderbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order-book files into bronze over several batches, ingesting each file exactly once."""
    lake = new_lake(spark)
    for _ in replay_batches(Inputs(spark, data_dir).book(), lake.book_landing):
        layers.bronze_book_step(lake).awaitTermination()
    return lake.bronze_book.read()


def bronze_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticker files into bronze over several batches, ingesting each file exactly once."""
    lake = new_lake(spark)
    for _ in replay_batches(Inputs(spark, data_dir).ticks(), lake.ticker_landing):
        layers.bronze_ticker_step(lake).awaitTermination()
    return lake.bronze_ticker.read()


def book_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the USD notional value to every landed order-book row, including invalid rows."""
    return silver.with_notional(Inputs(spark, data_dir).book())


def ticker_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's quote with its bid-ask spread, which is negative for crossed quotes."""
    return silver.with_spread(
        Inputs(spark, data_dir)
        .ticks()
        .select("poll_id", "symbol", "time", "bid", "ask")
    )


def ticker_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's last trade with its USD notional value."""
    return silver.with_notional(
        Inputs(spark, data_dir)
        .ticks()
        .select("poll_id", "symbol", "time", "price", "size")
    )


def silver_orderbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the nine quality rules, write valid order-book rows with notional to silver, and record rule counts."""
    lake = new_lake(spark)
    layers.store_silver_book(lake, HISTORY_LOAD, Inputs(spark, data_dir).book())
    return lake.silver_book.read()


def silver_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every tick to silver with its spread and notional."""
    lake = new_lake(spark)
    layers.store_silver_ticks(lake, HISTORY_LOAD, Inputs(spark, data_dir).ticks())
    return lake.silver_ticker.read()


def ticker_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ticks in the current and legacy wide schemas into one silver ticker table."""
    inputs = Inputs(spark, data_dir)
    ticks = silver.merge_tick_schema_versions(
        {"current": inputs.ticks(), "wide": inputs.table("ticker_ticks_wide")}
    )
    path = new_scratch_path(spark, "silver_ticker")
    return Table(
        spark, path, schemas.VERSIONED_SILVER_TICKER, schemas.DATE_AND_SYMBOL
    ).create(ticks)


def orderbook_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process order-book responses through every layer and return the stored 30-second metrics."""
    lake = new_lake(spark)
    response_table = _create_response_table(spark)
    response_table.append(Inputs(spark, data_dir).table("book_responses"))
    layers.process_books(response_table.path, lake)
    return lake.gold().windows.read().select(*schemas.WINDOW_GOLD)


def ticker_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally process ticker responses into silver, stopping and resuming halfway."""
    lake = new_lake(spark)
    response_table = _create_response_table(spark)
    responses = Inputs(spark, data_dir).table("ticker_responses")
    for _ in replay_batches(
        responses,
        response_table,
        "fetched_at",
        compute_batch_cutoffs(responses, "fetched_at", 2),
    ):
        layers.process_tickers(response_table.path, lake)
    return lake.silver_ticker.read()


def update_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all six tables from both landing directories, rerun with no new files, and return row counts."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    lake.book_landing.append(inputs.book())
    lake.ticker_landing.append(inputs.ticks())
    layers.update_layers(lake)
    layers.update_layers(lake)
    return layers.compute_layer_volumes(lake).drop("control_total")


def rebuild_from_landing(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[datetime, datetime] = (COMPACTED_LOAD_TIME, SECOND_LOAD_TIME),
) -> DataFrame:
    """Rebuild all six tables from compacted landing directories, then resume incremental loading.

    Returns the row counts and control totals after each stage.
    """
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    batches = zip(
        replay_batches(inputs.book(), lake.book_landing, cuts=cuts),
        replay_batches(inputs.ticks(), lake.ticker_landing, cuts=cuts),
    )

    def with_stage(stage: str, volumes: DataFrame) -> DataFrame:
        return volumes.selectExpr(f"'{stage}' AS stage", "*")

    next(batches)
    layers.update_layers(lake)
    next(batches)
    compact(lake.book_landing)
    compact(lake.ticker_landing)
    layers.rebuild_layers(lake)
    rebuilt_snapshot = layers.snapshot_volumes(lake)
    next(batches)
    layers.update_layers(lake)
    resumed_volumes = materialize(layers.compute_layer_volumes(lake, rebuilt_snapshot))
    return with_stage("rebuilt", rebuilt_snapshot.volumes).union(
        with_stage("resumed", resumed_volumes)
    )


def stream_drift_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both response streams, count skipped responses and rescued values, and alert if a feed lands no rows."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    response_tables = (_create_response_table(spark), _create_response_table(spark))
    feeds = inputs.table("book_responses"), inputs.table("ticker_responses")
    for _ in zip_longest(
        *(
            replay_batches(responses, table, "fetched_at")
            for responses, table in zip(feeds, response_tables)
        )
    ):
        layers.land_responses(*(table.path for table in response_tables), lake)
    return (
        lake.health["book"]
        .read()
        .union(lake.health["ticker"].read())
        .select(*HEALTH_SCHEMA)
    )


def checkpoint_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = SECOND_LOAD_TIME
) -> DataFrame:
    """Run bronze, silver and 30-second gold until ``stop_at``, then resume from checkpoints on the remaining data."""
    lake = new_lake(spark)
    stages = [
        [layers.bronze_book_step],
        [layers.silver_book_step],
        [layers.window_gold_step],
    ]
    for _ in replay_batches(
        Inputs(spark, data_dir).book(), lake.book_landing, cuts=[stop_at]
    ):
        layers.run_steps(lake, stages)
    return lake.gold().windows.read().select(*schemas.WINDOW_GOLD)


def _create_response_table(spark: SparkSession) -> Table:
    return Table(spark, new_scratch_path(spark, "responses"), schemas.RESPONSE)
