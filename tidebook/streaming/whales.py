"""Streaming jobs that alert on bursts of whale orders and match trades to order-book walls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tidebook.functions.clock import epoch_hour, add_seconds, utc_date
from tidebook.operators.bursts import (
    BURST_GAP_SECONDS,
    merge_bursts,
    aggregate_burst_slots,
)
from tidebook.operators.kpis import is_whale
from tidebook.operators.snapshots import timed
from tidebook.operators.trades import filter_priced_ticks, match_trades_to_walls
from tidebook.schemas import AMOUNT, NOTIONAL, Schema
from tidebook.session import cached, estimate_workload
from tidebook.sources.journal import Load
from tidebook.sources.table import Table
from tidebook.streaming.merges import revise, unseen
from tidebook.streaming.runner import for_each_batch

ALERT_SCHEMA = {
    "symbol": "string",
    "side": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "whale_rows": "bigint",
    "peak_notional": NOTIONAL,
    "low_price": AMOUNT,
    "high_price": AMOUNT,
}

_WALL_SCHEMA = {
    "symbol": "string",
    "book_time": "timestamp",
    "side": "string",
    "wall_price": AMOUNT,
}
_TRADE_SCHEMA = {
    "symbol": "string",
    "poll_id": "bigint",
    "trade_time": "timestamp",
    "trade_price": AMOUNT,
}
MATCH_SCHEMA = _WALL_SCHEMA | _TRADE_SCHEMA


def alert_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``stream_alerts``.

    Alerts that were merged into another alert appear only in its ``changelog_table``.
    """
    return Table(spark, path, ALERT_SCHEMA | {"last_date": "date"}, ("last_date",))


def match_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``stream_wall_matches``."""
    return _hourly_table(spark, path, MATCH_SCHEMA)


def stream_alerts(
    silver: DataFrame, table: Table, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain one alert per burst. A late-arriving whale order can extend a burst or merge two bursts.

    Alerts are partitioned by end date, so a batch can skip those that ended before its earliest whale order.
    Only partitions with changed alerts are rewritten.
    """

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        table.recover()
        with cached(aggregate_burst_slots(batch_df)) as bursts_df:
            cutoffs_df = bursts_df.groupBy("symbol", "side").agg(
                add_seconds(F.min("first_seen"), -BURST_GAP_SECONDS).alias("since")
            )
            recent_df = table.read().filter(
                col("last_date")
                >= lit(cutoffs_df.agg(utc_date(F.min("since"))).first()[0])
            )
            stored_df = recent_df.join(cutoffs_df, ["symbol", "side"]).filter(
                "last_seen >= since"
            )
            alerts_df = merge_bursts(
                stored_df.select(*ALERT_SCHEMA).unionByName(bursts_df)
            )
            revise(
                table,
                load,
                stored_df,
                alerts_df.withColumn("last_date", utc_date("last_seen")),
            )

    return for_each_batch(silver, table, write_batch, every_seconds)


def stream_wall_matches(
    silver: DataFrame,
    ticks: DataFrame,
    table: Table,
    within_seconds: int = 30,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Append each match between a trade and a recent wall exactly once, regardless of arrival order.

    Either side may arrive days late, so a stream-stream join would need unbounded state for both inputs.
    Instead, walls and trades are stored in hourly partitions under the table's directory, and each batch
    reads only the hours around its own rows. A match is emitted by the batch in which its second side arrives.
    """
    state_table = _hourly_table(
        table.spark, f"{table.path}/_state/seen", MATCH_SCHEMA | {"load_id": "string"}
    )
    walls_df = (
        timed(silver)
        .filter(is_whale())
        .selectExpr("symbol", "book_time", "side", "price AS wall_price")
    )
    trades_df = filter_priced_ticks(ticks).selectExpr(
        "symbol", "poll_id", "time AS trade_time", "price AS trade_price"
    )
    event_time = coalesce("book_time", "trade_time")
    nearby_hours = sequence(
        *(
            epoch_hour(add_seconds(event_time, sign * within_seconds))
            for sign in (-1, 1)
        )
    )

    def find_matches(
        wall_events_df: DataFrame, trade_events_df: DataFrame
    ) -> DataFrame:
        return match_trades_to_walls(
            wall_events_df.select(*_WALL_SCHEMA).dropna(),
            trade_events_df.select(*_TRADE_SCHEMA).dropna(),
            within_seconds,
        )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        is_current_load = col("load_id") == str(load)
        range_cols = ("epoch_hour", "symbol")
        with cached(
            batch_df.withColumn("epoch_hour", epoch_hour(event_time))
        ) as events_df:
            stored_df = state_table.read_partitions(events_df).filter(~is_current_load)
            unseen_df = unseen(
                events_df,
                stored_df,
                estimate_workload(events_df.groupBy(*range_cols).count()),
                range_cols,
            )
            state_table.append_once(
                load, unseen_df.withColumn("load_id", lit(str(load))), arranged=True
            )
            nearby_df = state_table.read_partitions(
                events_df.select(explode(nearby_hours).alias("epoch_hour"))
            )
            new_df = nearby_df.filter(is_current_load)
            old_df = nearby_df.filter(~is_current_load)
            matches_df = find_matches(new_df, nearby_df).unionByName(
                find_matches(old_df, new_df)
            )
            table.append_once(
                load, matches_df.withColumn("epoch_hour", epoch_hour(event_time))
            )

    return for_each_batch(
        walls_df.unionByName(trades_df, allowMissingColumns=True),
        table,
        write_batch,
        every_seconds,
    )


def _hourly_table(spark: SparkSession, path: str, schema: Schema) -> Table:
    return Table(spark, path, {**schema, "epoch_hour": "int"}, ("epoch_hour",))
