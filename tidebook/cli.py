"""Run data lake pipelines, serve dashboard data, or run a named query over captured tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidebook import schemas
from tidebook.operators import dashboard
from tidebook.operators.kpis import Kpi
from tidebook.operators.quality import Rule
from tidebook.plans import layers
from tidebook.plans.compaction import TARGET_FILE_BYTES
from tidebook.plans.lake import Lake
from tidebook.plans.live import LIVE_JOBS
from tidebook.plans.onboarding import backfill_markets
from tidebook.queries import get_query_catalog
from tidebook.session import build_session
from tidebook.sources.captures import capture_table
from tidebook.sources.table import Table

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_SERIES = {
    "vwap": dashboard.vwap_trend,
    "intent": dashboard.intent_trend,
    "notional": dashboard.notional_trend,
    "whales": dashboard.whale_trend,
    "market": dashboard.market_trend,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, if any, or write it as Parquet to a new ``--output`` directory."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_query_catalog().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)
    result_df = options.run(build_session(options.master), options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _books(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process captured order-book responses through landing, bronze and silver into both gold tables."""
    layers.process_books(options.responses, _build_lake(spark, options), options.every)


def _tickers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process captured ticker responses through landing and bronze into silver."""
    layers.process_tickers(
        options.responses, _build_lake(spark, options), options.every
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update bronze, silver and gold from both landing directories."""
    layers.update_layers(_build_lake(spark, options), options.every)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a full refresh of both gold tables from silver."""
    layers.refresh_gold(_build_lake(spark, options))


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from the landing directories."""
    layers.rebuild_layers(_build_lake(spark, options))


def _add_kpis(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add KPIs to the 30-second gold table and backfill them."""
    layers.add_kpis(
        _build_lake(spark, options),
        [Kpi(**kpi) for kpi in json.loads(options.kpis.read_text())],
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill newly enabled markets from bronze."""
    lake = _build_lake(spark, options)
    layers.silver_book_step(lake).awaitTermination()
    backfill_markets(lake, lake.bronze_book.read())


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in landing, bronze and silver."""
    layers.compact_lake(_build_lake(spark, options), options.target_bytes)


def _volumes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report row counts and totals by table and symbol."""
    return layers.compute_layer_volumes(Lake(spark, options.lake)).orderBy(
        "table_name", "symbol"
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Return the last 24 hours of one series for all symbols, or of all series for one symbol."""
    view = (
        _SERIES[options.series]
        if options.symbol is None
        else partial(dashboard.symbol_view, symbol=options.symbol)
    )
    return Lake(spark, options.lake).serve(partial(view, as_of=options.as_of))


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the lake's tables."""
    return Lake(spark, options.lake).sql(options.statement)


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates its output table as files arrive in the captured tables."""
    job = LIVE_JOBS[options.job]
    table = job.table_at(spark, options.table)
    streams = [
        capture_table(spark, options.data_dir, feed.capture).read_stream()
        for feed in job.feeds
    ]
    job.start(streams, table, options.every).awaitTermination()
    return job.read(table)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of captured tables."""
    return get_query_catalog()[options.name](spark, options.data_dir)


def _build_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    markets_df = (
        Table(spark, options.markets, schemas.MARKET).read()
        if options.markets
        else None
    )
    rules = (
        [Rule(**rule) for rule in json.loads(options.rules.read_text())]
        if options.rules
        else None
    )
    return Lake(spark, options.lake, markets_df, rules, options.files_per_batch)


def _build_parser() -> argparse.ArgumentParser:
    lake_args, source_args, config_args, trigger_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_args.add_argument("lake", help="root folder of the lake")
    source_args.add_argument(
        "responses", help="folder in which Parquet files of captured responses arrive"
    )
    config_args.add_argument(
        "--markets",
        help="Parquet table of market settings; default: the five core markets",
    )
    config_args.add_argument(
        "--rules",
        type=Path,
        help="JSON list of quality rules, each with name, condition, action",
    )
    config_args.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of so many files",
    )
    trigger_args.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; default: catch up and end",
    )
    output_args.add_argument("--output", help="new folder to write the whole result to")
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="tidebook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("books", _books, source_args, lake_args, config_args, trigger_args)
    add_command("tickers", _tickers, source_args, lake_args, config_args, trigger_args)
    add_command("update", _update, lake_args, config_args, trigger_args)
    add_command("refresh", _refresh, lake_args, config_args)
    add_command("rebuild", _rebuild, lake_args, config_args)
    kpis_parser = add_command("add-kpis", _add_kpis, lake_args, config_args)
    kpis_parser.add_argument(
        "kpis",
        type=Path,
        help="JSON list of KPIs, each with name, type, aggregate, value",
    )
    add_command("backfill", _backfill, lake_args, config_args)
    add_command("compact", _compact, lake_args, config_args).add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add_command("volumes", _volumes, lake_args, output_args)
    add_command("sql", _sql, lake_args, output_args).add_argument("statement")

    dashboard_parser = add_command("dashboard", _dashboard, lake_args, output_args)
    dashboard_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ISO-8601 time; default: now"
    )
    view_group = dashboard_parser.add_mutually_exclusive_group(required=True)
    view_group.add_argument("--series", choices=_SERIES)
    view_group.add_argument("--symbol")

    watch_parser = add_command("watch", _watch, trigger_args, output_args)
    watch_parser.add_argument("job", choices=LIVE_JOBS)
    watch_parser.add_argument(
        "data_dir",
        help="folder of the captured tables, each a folder in which files arrive",
    )
    watch_parser.add_argument("table", help="folder of the job's table and progress")

    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument(
        "name",
        choices=get_query_catalog(),
        metavar="name",
        help="one of the names that list prints",
    )
    query_parser.add_argument("data_dir", help="folder of the captured tables")
    subparsers.add_parser("list", help="List the named queries.")
    return parser
