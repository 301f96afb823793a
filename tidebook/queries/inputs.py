"""Shared query inputs and defaults."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.kpis import aggregate_by_window
from tidebook.operators.returns import compute_window_closes
from tidebook.operators.silver import ANY_MARKET_RULES, silver_book
from tidebook.plans.lake import Lake
from tidebook.session import new_scratch_path
from tidebook.sources.captures import capture_table
from tidebook.sources.journal import Load

# Defaults for queries that take a timestamp parameter.
REPORT_TIME = datetime(2025, 3, 9, 23, 59, tzinfo=UTC)
SECOND_LOAD_TIME = datetime(2025, 3, 9, tzinfo=UTC)
COMPACTED_LOAD_TIME = datetime(2025, 3, 8, tzinfo=UTC)
TRAINING_END = datetime(2025, 3, 8, tzinfo=UTC)
BASELINE_TRAINING_END = datetime(2025, 3, 9, tzinfo=UTC)

# Load identifier for queries that write an entire captured table in one batch.
HISTORY_LOAD = Load("history")


@dataclass(frozen=True)
class Inputs:
    """Accessors for the captured tables in ``data_dir`` and the derived DataFrames shared across queries."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a captured table without transforming it."""
        return capture_table(self.spark, self.data_dir, name).read()

    def book(self) -> DataFrame:
        """Read the landed order-book rows."""
        return self.table("book_levels")

    def ticks(self) -> DataFrame:
        """Read the landed ticks."""
        return self.table("ticker_ticks")

    def core_silver(self) -> DataFrame:
        """Return the valid order-book rows for the five core markets."""
        return silver_book(self.book())

    def silver(self) -> DataFrame:
        """Return the valid order-book rows for all markets."""
        return silver_book(self.book(), ANY_MARKET_RULES)

    def windows(self) -> DataFrame:
        """Return the 30-second window aggregates for all markets."""
        return aggregate_by_window(self.silver())

    def closes(self) -> DataFrame:
        """Return the last traded price per market and 30-second window."""
        return compute_window_closes(self.ticks())


def new_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))
