"""Streaming job definitions: the sources, target table and output columns of each job over polled rows."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidebook import schemas
from tidebook.operators.quality import BOOK_RULES, Rule
from tidebook.operators.silver import ANY_MARKET_RULES, silver_book
from tidebook.sources.table import Table
from tidebook.streaming import boards, dedup, gold, intent, monitor, whales

_LEVEL_COLUMNS = ("symbol", "book_time", "side", "price", "size", "landed_at")
_TRADE_COLUMNS = ("poll_id", "symbol", "time", "trade_id", "price", "size", "landed_at")


@dataclass(frozen=True)
class StreamSource:
    """The ``columns`` that a job reads from a captured table, and the ``rules`` that order-book rows must pass."""

    capture: str
    columns: Sequence[str]
    rules: Sequence[Rule] = ()

    def cleaned(self, df: DataFrame) -> DataFrame:
        """Apply the silver transformation if this source has validation rules; otherwise return ``df`` unchanged."""
        return silver_book(df, self.rules) if self.rules else df


LANDED_LEVELS = StreamSource("book_levels", _LEVEL_COLUMNS)
VALID_LEVELS = StreamSource("book_levels", _LEVEL_COLUMNS, ANY_MARKET_RULES)
CORE_LEVELS = StreamSource("book_levels", _LEVEL_COLUMNS, BOOK_RULES)
TRADES = StreamSource("ticker_ticks", _TRADE_COLUMNS)
QUOTES = StreamSource("ticker_ticks", (*_TRADE_COLUMNS, "bid", "ask", "volume"))


@dataclass(frozen=True)
class LiveJob:
    """A function from the ``streaming`` package with its sources, target table and output columns."""

    stream: Callable[..., StreamingQuery]
    feeds: Sequence[StreamSource]
    table_at: Callable[[SparkSession, str], Table]
    columns: Collection[str]

    def start(
        self,
        streams: Sequence[DataFrame],
        table: Table,
        every_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job, given a stream of polled rows for each of its feeds."""
        cleaned_streams = (
            source.cleaned(df) for source, df in zip(self.feeds, streams, strict=True)
        )
        return self.stream(*cleaned_streams, table, every_seconds=every_seconds)

    def read(self, table: Table) -> DataFrame:
        """Read the job's target table, excluding internal metadata columns."""
        return table.read().select(*self.columns)


LIVE_JOBS = {
    "windows": LiveJob(
        gold.stream_window_state, [CORE_LEVELS], gold.window_table, schemas.WINDOW_GOLD
    ),
    "intent": LiveJob(
        intent.stream_sliding_intent,
        [VALID_LEVELS],
        intent.sliding_table,
        intent.SLIDING_INTENT_SCHEMA,
    ),
    "signals": LiveJob(
        intent.stream_signals, [VALID_LEVELS], intent.signal_table, intent.SIGNAL_SCHEMA
    ),
    "book": LiveJob(
        boards.stream_current_book,
        [VALID_LEVELS],
        boards.current_book_table,
        boards.CURRENT_BOOK_SCHEMA,
    ),
    "quotes": LiveJob(
        boards.stream_quote_board,
        [QUOTES],
        boards.quote_board_table,
        boards.QUOTE_BOARD_SCHEMA,
    ),
    "levels": LiveJob(
        dedup.stream_distinct_levels,
        [VALID_LEVELS],
        dedup.level_table,
        dedup.DISTINCT_LEVELS,
    ),
    "trades": LiveJob(dedup.stream_trades, [TRADES], dedup.trade_table, dedup.TRADES),
    "alerts": LiveJob(
        whales.stream_alerts, [VALID_LEVELS], whales.alert_table, whales.ALERT_SCHEMA
    ),
    "matches": LiveJob(
        whales.stream_wall_matches,
        [VALID_LEVELS, TRADES],
        whales.match_table,
        whales.MATCH_SCHEMA,
    ),
    "quality": LiveJob(
        monitor.stream_quality,
        [LANDED_LEVELS],
        monitor.monitor_table,
        monitor.QUALITY_WINDOW_SCHEMA,
    ),
}
