"""Process API responses and landed files through the bronze, silver and gold layers.

Every step is a checkpointed streaming query, so runs are incremental and reruns are idempotent.
With ``every_seconds`` all steps run concurrently until stopped. Without it they process the backlog in order and exit.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from tidebook import schemas
from tidebook.operators.kpis import Kpi, merge_totals
from tidebook.operators.quality import filter_invalid_rows, rule_counts
from tidebook.operators.silver import enforce_types, silver_book, build_silver_ticks
from tidebook.plans.compaction import TARGET_FILE_BYTES, compact
from tidebook.plans.lake import Gold, Lake
from tidebook.session import materialize
from tidebook.sources.journal import Load
from tidebook.sources.readers import (
    read_file_stream,
    renew,
    deregister_reader,
    read_batch_files,
)
from tidebook.sources.table import Table
from tidebook.streaming.feeds import FEEDS, store_outcomes
from tidebook.streaming.gold import merge_days, merge_windows
from tidebook.streaming.runner import append_stream, for_each_batch, wait_for_all

Step = Callable[[Lake, int | None], StreamingQuery]

# Triggers with the same interval fire together, so each layer would add a full interval of latency. Only the first
# stage always uses the requested trigger interval; downstream stages cap theirs at this value.
_FOLLOW_SECONDS = 5

_CONTROLLED = (
    ("total_buy_notional", "total_sell_notional"),
    ("notional_value",),
    ("size",),
)


@dataclass(frozen=True)
class VolumeSnapshot:
    """A point-in-time result of ``compute_layer_volumes``, with the URIs of its input ``files``."""

    volumes: DataFrame
    files: Sequence[str]


def store_silver_book(lake: Lake, load: Load, bronze: DataFrame) -> None:
    """Append valid rows to silver and record the counts for each validation rule."""
    rows = _prepare_for_validation(lake, bronze)
    lake.silver_book.append_once(load, silver_book(rows, lake.rules))
    lake.rule_counts.append_once(
        load, rule_counts(rows, lake.rules).withColumn("load_id", lit(str(load)))
    )


def write_quarantine(lake: Lake, load: Load, polled_rows: DataFrame) -> None:
    """Quarantine the rows that fail silver validation, with their ``poll_id`` and failed rules."""
    lake.quarantine.append_once(
        load,
        filter_invalid_rows(_prepare_for_validation(lake, polled_rows), lake.rules),
    )


def store_silver_ticks(lake: Lake, load: Load, bronze: DataFrame) -> None:
    """Append ticks to silver."""
    lake.silver_ticker.append_once(load, build_silver_ticks(bronze))


def bronze_book_step(lake: Lake, every_seconds: int | None = None) -> StreamingQuery:
    """Append each newly landed order-book file to bronze."""
    return append_stream(
        lake.stream(lake.book_landing, lake.bronze_book),
        lake.bronze_book,
        every_seconds,
    )


def bronze_ticker_step(lake: Lake, every_seconds: int | None = None) -> StreamingQuery:
    """Append each newly landed ticker file to bronze."""
    return append_stream(
        lake.stream(lake.ticker_landing, lake.bronze_ticker),
        lake.bronze_ticker,
        every_seconds,
    )


def silver_book_step(lake: Lake, every_seconds: int | None = None) -> StreamingQuery:
    """Validate new bronze order-book rows and append the valid ones to silver."""
    bronze = lake.bronze_book
    silver = lake.silver_book

    def write_batch(load: Load, files: DataFrame) -> None:
        store_silver_book(lake, load, read_batch_files(bronze, files))

    return for_each_batch(
        read_file_stream(bronze, silver, **lake.stream_options),
        silver,
        write_batch,
        every_seconds,
    )


def silver_ticker_step(lake: Lake, every_seconds: int | None = None) -> StreamingQuery:
    """Enrich new bronze ticks and append them to silver."""
    write = partial(store_silver_ticks, lake)
    return for_each_batch(
        lake.stream(lake.bronze_ticker, lake.silver_ticker),
        lake.silver_ticker,
        write,
        every_seconds,
    )


def daily_gold_step(
    lake: Lake, every_seconds: int | None = None, gold: Gold | None = None
) -> StreamingQuery:
    """Merge new silver rows into the daily gold aggregates."""
    gold = gold or lake.gold()

    def merge_batch(load: Load, silver: DataFrame) -> None:
        merge_days(gold.daily, load, lake.with_settings(silver))

    return for_each_batch(
        lake.stream(lake.silver_book, gold.daily),
        gold.daily,
        merge_batch,
        every_seconds,
    )


def window_gold_step(
    lake: Lake, every_seconds: int | None = None, gold: Gold | None = None
) -> StreamingQuery:
    """Merge new silver rows into the 30-second gold aggregates, regardless of how late they arrive."""
    gold = gold or lake.gold()

    def merge_batch(load: Load, silver: DataFrame) -> None:
        merge_windows(
            gold.windows,
            load,
            lake.with_settings(silver),
            col("whale_threshold"),
            gold.kpis,
        )

    return for_each_batch(
        lake.stream(lake.silver_book, gold.windows),
        gold.windows,
        merge_batch,
        every_seconds,
    )


GOLD_STEPS = (daily_gold_step, window_gold_step)


def run_steps(
    lake: Lake, stages: Sequence[Sequence[Step]], every_seconds: int | None = None
) -> None:
    """Run the pipeline ``stages``. Steps within a stage are independent and run concurrently."""
    if every_seconds is None:
        for stage in stages:
            wait_for_all(step(lake, None) for step in stage)
    else:
        intervals = chain([every_seconds], repeat(min(every_seconds, _FOLLOW_SECONDS)))
        wait_for_all(
            step(lake, interval)
            for stage, interval in zip(stages, intervals)
            for step in stage
        )


def update_layers(lake: Lake, every_seconds: int | None = None) -> None:
    """Incrementally update all six tables from both landing folders."""
    stages = [
        (bronze_book_step, bronze_ticker_step),
        (silver_book_step, silver_ticker_step),
        GOLD_STEPS,
    ]
    run_steps(lake, stages, every_seconds)


def land_responses(
    book_folder: str, ticker_folder: str, lake: Lake, every_seconds: int | None = None
) -> None:
    """Decode captured responses from both feeds into the landing folders, without running downstream steps."""
    book_step = _landing_step(book_folder, "book", lake.book_landing)
    ticker_step = _landing_step(ticker_folder, "ticker", lake.ticker_landing)
    run_steps(lake, [[book_step, ticker_step]], every_seconds)


def process_books(
    responses_folder: str, lake: Lake, every_seconds: int | None = None
) -> None:
    """Process captured order-book responses through landing, bronze and silver into both gold tables."""
    landing_step = _landing_step(responses_folder, "book", lake.book_landing)
    run_steps(
        lake,
        [[landing_step], [bronze_book_step], [silver_book_step], GOLD_STEPS],
        every_seconds,
    )


def process_tickers(
    responses_folder: str, lake: Lake, every_seconds: int | None = None
) -> None:
    """Process captured ticker responses through landing and bronze into silver."""
    landing_step = _landing_step(responses_folder, "ticker", lake.ticker_landing)
    run_steps(
        lake,
        [[landing_step], [bronze_ticker_step], [silver_ticker_step]],
        every_seconds,
    )


def refresh_gold(lake: Lake, kpis: Sequence[Kpi] | None = None) -> Gold:
    """Fully refresh both gold tables from silver. If given, ``kpis`` replaces the current custom KPIs.

    Stop the gold steps first. The refresh writes a new generation with new checkpoints, so later updates do not
    double-count. Readers see the old tables until it completes, and the old generation must be deleted separately.
    """
    previous_gold = lake.gold()
    gold = lake.next_gold(previous_gold.kpis if kpis is None else kpis)
    run_steps(lake, [[partial(step, gold=gold) for step in GOLD_STEPS]])
    gold.publish()
    for table in (previous_gold.daily, previous_gold.windows):
        deregister_reader(table)
    return gold


def add_kpis(lake: Lake, kpis: Sequence[Kpi]) -> None:
    """Add custom KPIs to 30-second gold for future updates and backfill their history. Stop the gold steps first.

    Adding an existing KPI is a no-op. A KPI with the same name but a different definition replaces the old one.
    """
    existing_kpis = lake.gold().kpis
    if not set(kpis) <= set(existing_kpis):
        refresh_gold(
            lake, list({kpi.name: kpi for kpi in (*existing_kpis, *kpis)}.values())
        )


def rebuild_layers(lake: Lake) -> None:
    """Reset bronze, silver and gold and rebuild them from the landing folders, as ``refresh_gold`` does for gold.

    The lake's current rules and markets apply to all history. Stop all steps first.
    """
    previous_tables = lake.layers()
    new_build = lake.next_build()
    update_layers(new_build)
    lake.switch_to(new_build)
    for table in previous_tables:
        deregister_reader(table)


def compact_lake(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact small files in every append-only table and clear them from its readers' checkpoints.

    Stop all steps first. Previously started steps catch up beforehand, so no partition is left partially processed.
    """
    gold, layer_tables = lake.gold(), lake.layers()
    stages = (
        [
            (lake.bronze_book, bronze_book_step),
            (lake.bronze_ticker, bronze_ticker_step),
        ],
        [
            (lake.silver_book, silver_book_step),
            (lake.silver_ticker, silver_ticker_step),
        ],
        [(gold.daily, daily_gold_step), (gold.windows, window_gold_step)],
    )
    run_steps(
        lake,
        [
            [step for table, step in stage if table.progress.folder.exists()]
            for stage in stages
        ],
    )
    append_only = [
        table for table in layer_tables if table not in (gold.daily, gold.windows)
    ]
    for table in (
        lake.book_landing,
        lake.ticker_landing,
        *append_only,
        lake.rule_counts,
        *lake.outcomes.values(),
    ):
        if table.location.exists():
            compact(table, target_bytes)
            renew(table)


def compute_layer_volumes(
    lake: Lake, snapshot: VolumeSnapshot | None = None
) -> DataFrame:
    """Return row counts per symbol for each of the six tables, with a ``control_total`` for reconciling rebuilds.

    The control total sums size in bronze, and notional in silver and gold. Data files are immutable, so if a
    table still contains all its files from an earlier ``snapshot``, only files added since then are read.
    """
    volume_dfs, incremental_tables = [], []
    for table in lake.layers():
        name, rows = table.location.name, table.read()
        if snapshot:
            counted_files = {uri for uri in snapshot.files if f"/{name}/" in uri}
            current_files = set(rows.inputFiles())
            if counted_files and counted_files <= current_files:
                rows = table.read_files(
                    sorted(map(unquote, current_files - counted_files))
                )
                incremental_tables.append(name)
        volume_dfs.append(_row_volumes(name, rows))
    if incremental_tables:
        volume_dfs.append(
            snapshot.volumes.filter(col("table_name").isin(incremental_tables))
        )
    return merge_totals(
        reduce(DataFrame.unionByName, volume_dfs), ("table_name", "symbol")
    )


def snapshot_volumes(lake: Lake) -> VolumeSnapshot:
    """Materialize ``compute_layer_volumes`` as a baseline for later incremental calls."""
    volumes = compute_layer_volumes(lake)
    return VolumeSnapshot(materialize(volumes), volumes.inputFiles())


def _row_volumes(table_name: str, rows: DataFrame) -> DataFrame:
    """Return each row's contribution to its table's row count and control total."""
    columns = next(names for names in _CONTROLLED if names[0] in rows.columns)
    if len(columns) == 1:
        # A plain projection lets Spark prune the amount column when the control total is not selected.
        amounts = rows.select(
            "symbol", lit(0).alias("position"), col(columns[0]).alias("amount")
        )
    else:
        amounts = rows.select(
            "symbol", posexplode(array(*columns)).alias("position", "amount")
        )
    return amounts.select(
        lit(table_name).alias("table_name"),
        "symbol",
        (col("position") == 0).cast("bigint").alias("row_count"),
        col("amount").cast(schemas.NOTIONAL).alias("control_total"),
    )


def _prepare_for_validation(lake: Lake, bronze: DataFrame) -> DataFrame:
    return lake.with_settings(enforce_types(bronze, schemas.BOOK))


def _landing_step(responses_folder: str, feed: str, landing: Table) -> Step:
    """Build a step that appends decoded rows to ``landing`` and records each response's outcome and rescued values."""
    decode, audit = FEEDS[feed]

    def step(lake: Lake, every_seconds: int | None) -> StreamingQuery:
        def write_batch(load: Load, responses: DataFrame) -> None:
            landing.append_once(load, decode(responses))
            store_outcomes(
                lake.outcomes[feed], lake.health[feed], load, audit(responses)
            )

        lake.health[feed].recover()
        responses = Table(lake.spark, responses_folder, schemas.RESPONSE).read_stream(
            **lake.stream_options
        )
        return for_each_batch(responses, landing, write_batch, every_seconds)

    return step
