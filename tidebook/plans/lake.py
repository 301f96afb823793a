"""Storage layout of the landing, bronze, silver and gold tables under a single root directory."""

import copy
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidebook import schemas
from tidebook.operators.kpis import Kpi
from tidebook.operators.markets import (
    MARKET_RULES,
    with_default_settings,
    with_settings,
)
from tidebook.operators.quality import BOOK_RULES, Rule
from tidebook.sources.files import Location
from tidebook.sources.readers import read_stream
from tidebook.sources.serving import serve
from tidebook.sources.table import Table
from tidebook.streaming.feeds import FEEDS, health_table, outcome_table
from tidebook.streaming.gold import daily_table, window_table

QUARANTINE_SCHEMA = {"poll_id": "bigint", **schemas.BOOK, "failed_rules": "string"}

_PUBLISHED = "_PUBLISHED"
_KPIS_FILE = "_kpis.json"

# Statistics on these columns do not help data skipping: raw order books are filtered by market and time, and
# every Parquet page holds whole snapshots, with both sides and all sizes.
_LEVEL_VALUE_COLUMNS = ("side", "price", "size")


@dataclass(frozen=True)
class Gold:
    """One generation of the two gold tables. A full refresh builds a new generation alongside the active one.

    ``kpis`` lists the custom KPIs that the 30-second table has in addition to the standard seven.
    """

    folder: Location
    kpis: Sequence[Kpi]
    daily: Table
    windows: Table

    def publish(self) -> None:
        """Mark this generation as published so that ``Lake.gold`` returns it."""
        (self.folder / _PUBLISHED).touch()


class Lake:
    """The tables under ``root``. Each rebuild puts bronze and downstream tables in a new subdirectory of ``rebuilt``.

    Without ``markets``, silver accepts the five core symbols under the nine default rules. With a settings
    table it accepts the enabled markets, each with its own price band and whale threshold. ``rules`` overrides
    either rule set. ``files_per_batch`` sets ``maxFilesPerTrigger`` to limit batch size when processing a backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        markets: DataFrame | None = None,
        rules: Sequence[Rule] | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.markets = markets
        self.rules = rules or (BOOK_RULES if markets is None else MARKET_RULES)
        self.stream_options = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )

        self.book_landing = Table(
            spark,
            f"{root}/landing/orderbook",
            schemas.BOOK,
            schemas.DATE_AND_SYMBOL,
            _LEVEL_VALUE_COLUMNS,
        )
        self.ticker_landing = Table(
            spark, f"{root}/landing/ticker", schemas.TICKER, schemas.DATE_AND_SYMBOL
        )
        self.outcomes = {
            feed: outcome_table(spark, f"{root}/feeds/{feed}/response_outcomes")
            for feed in FEEDS
        }
        self.health = {
            feed: health_table(spark, f"{root}/feeds/{feed}/feed_health")
            for feed in FEEDS
        }
        self._rebuilds = Location(spark, f"{root}/rebuilt")
        generation = _published_generation_number(self._rebuilds)
        self._use(
            _generation_location(self._rebuilds, generation)
            if generation
            else Location(spark, root)
        )

    def with_settings(self, df: DataFrame) -> DataFrame:
        """Add each row's market settings to ``df``."""
        return (
            with_default_settings(df)
            if self.markets is None
            else with_settings(df, self.markets)
        )

    def stream(self, source: Table, target: Table) -> DataFrame:
        """Stream the rows of ``source`` not yet consumed by ``target``, exactly once even across compactions."""
        return read_stream(source, target, **self.stream_options)

    def gold(self) -> Gold:
        """Return the active generation of the gold tables."""
        return self._gold(
            _generation_location(
                self._base / "gold", _published_generation_number(self._base / "gold")
            )
        )

    def next_gold(self, kpis: Sequence[Kpi]) -> Gold:
        """Create an empty generation of the gold tables, hidden from readers until it is published."""
        folder = _next_generation_location(self._base / "gold")
        (folder / _KPIS_FILE).write_text(json.dumps(list(map(asdict, kpis))))
        return self._gold(folder)

    def next_build(self) -> "Lake":
        """Return a copy of this lake with empty bronze and downstream tables, unpublished until ``switch_to``."""
        staged_lake = copy.copy(self)
        staged_lake._use(_next_generation_location(self._rebuilds))
        staged_lake.next_gold(self.gold().kpis).publish()
        return staged_lake

    def switch_to(self, staged_lake: "Lake") -> None:
        """Publish ``staged_lake`` so that this instance, and any opened later, uses its tables."""
        (staged_lake._base / _PUBLISHED).touch()
        self._use(staged_lake._base)

    def layers(self) -> list[Table]:
        """Return the bronze, silver and gold tables that exist in storage."""
        gold = self.gold()
        tables = (
            self.bronze_book,
            self.bronze_ticker,
            self.silver_book,
            self.silver_ticker,
            gold.daily,
            gold.windows,
        )
        return _existing_tables(tables)

    def serve(self, view: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``view`` (e.g. a dashboard series) to the current 30-second gold table. Safe while streams run."""
        return serve([self.gold().windows], view)

    def sql(self, statement: str) -> DataFrame:
        """Run SQL with each stored table as a temp view named after its directory. Safe while streams run."""
        overwrite_tables = _existing_tables(
            (self.gold().daily, self.gold().windows, *self.health.values())
        )
        candidate_tables = _existing_tables(
            (*self.layers(), self.rule_counts, self.quarantine, *self.outcomes.values())
        )

        def run_query(*overwrite_dfs: DataFrame) -> DataFrame:
            table_dfs = [
                *zip(overwrite_tables, overwrite_dfs),
                *(
                    (table, table.read())
                    for table in candidate_tables
                    if table not in overwrite_tables
                ),
            ]
            for name in {table.location.name for table, _ in table_dfs}:
                view_dfs = (
                    df for table, df in table_dfs if table.location.name == name
                )
                reduce(DataFrame.unionByName, view_dfs).createOrReplaceTempView(name)
            return self.spark.sql(statement)

        return serve(overwrite_tables, run_query)

    def _use(self, base: Location) -> None:
        def make_table(
            name: str, schema: schemas.Schema, partition_by: Sequence[str] = ()
        ) -> Table:
            return Table(self.spark, f"{base.path}/{name}", schema, partition_by)

        self._base = base
        self.bronze_book = replace(
            make_table("bronze_orderbook", schemas.BOOK),
            without_statistics=_LEVEL_VALUE_COLUMNS,
        )
        self.bronze_ticker = make_table("bronze_ticker", schemas.TICKER)
        self.silver_book = make_table(
            "silver_orderbook", schemas.SILVER_BOOK, schemas.DATE_AND_SYMBOL
        )
        self.silver_ticker = make_table(
            "silver_ticker", schemas.SILVER_TICKER, schemas.DATE_AND_SYMBOL
        )
        self.rule_counts = make_table(
            "rule_counts", {"load_id": "string", **schemas.RULE_COUNTS}
        )
        self.quarantine = make_table("quarantine", QUARANTINE_SCHEMA)

    def _gold(self, folder: Location) -> Gold:
        kpis = [
            Kpi(**kpi) for kpi in json.loads((folder / _KPIS_FILE).read_text() or "[]")
        ]
        return Gold(
            folder,
            kpis,
            daily_table(self.spark, f"{folder.path}/gold_orderbook_daily_metrics"),
            window_table(self.spark, f"{folder.path}/gold_orderbook_30s_metrics", kpis),
        )


def _existing_tables(tables: Sequence[Table]) -> list[Table]:
    return [table for table in tables if table.location.exists()]


def _generation_location(parent: Location, number: int) -> Location:
    return parent / f"generation-{number}"


def _latest_generation_number(generations: Sequence[Location]) -> int:
    return max(
        (int(folder.name.removeprefix("generation-")) for folder in generations),
        default=0,
    )


def _published_generation_number(parent: Location) -> int:
    return _latest_generation_number(
        [folder for folder in parent.children() if (folder / _PUBLISHED).exists()]
    )


def _next_generation_location(parent: Location) -> Location:
    return _generation_location(
        parent, _latest_generation_number(parent.children()) + 1
    )
