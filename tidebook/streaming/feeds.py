"""Record the ingestion outcome of each response, so that schema drift and other exchange API changes are detected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size

from tidebook.functions.clock import utc_date
from tidebook.operators.decode import HTTP_OK, decode_books, decode_ticks
from tidebook.operators.drift import audit_books, audit_ticks
from tidebook.operators.kpis import tumbling_window_start
from tidebook.session import cached
from tidebook.sources.journal import Load
from tidebook.sources.table import Table
from tidebook.streaming.gold import DATED_WINDOW_KEYS, with_window_date
from tidebook.streaming.merges import add_totals

# The decode and audit functions for each feed's responses.
FEEDS = {"book": (decode_books, audit_books), "ticker": (decode_ticks, audit_ticks)}

OUTCOME_SCHEMA = {
    "feed": "string",
    "response_id": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp",
    "outcome": "string",
    "landed_rows": "bigint",
    "rescued": "array<struct<path: string, reason: string, _rescued_data: string>>",
}
HEALTH_SCHEMA = {
    "feed": "string",
    "symbol": "string",
    "window_start": "timestamp",
    **dict.fromkeys(
        ("responses", "skipped", "drifted", "landed_rows", "rescued_values"), "bigint"
    ),
    "alert": "boolean",
}


def outcome_table(spark: SparkSession, path: str) -> Table:
    """Return the audit table: one row per response, with its outcome and the rescued values that decoding dropped."""
    return Table(spark, path, OUTCOME_SCHEMA | {"fetch_date": "date"}, ("fetch_date",))


def health_table(spark: SparkSession, path: str) -> Table:
    """Return the table of counts per symbol and window, with an alert when requests succeeded but no rows landed."""
    return Table(
        spark,
        path,
        HEALTH_SCHEMA | {"answered": "bigint", "window_date": "date"},
        ("window_date",),
    )


def store_outcomes(
    outcomes: Table,
    health: Table,
    load: Load,
    audit_df: DataFrame,
    window_seconds: int = 300,
) -> None:
    """Idempotently write a load of audited responses to the outcome and health tables."""

    def with_alert(df: DataFrame) -> DataFrame:
        return df.withColumn("alert", (col("answered") > 0) & (col("landed_rows") == 0))

    with cached(audit_df):
        outcomes.append_once(
            load, audit_df.withColumn("fetch_date", utc_date("fetched_at"))
        )
        counts_df = audit_df.groupBy(
            "feed", "symbol", tumbling_window_start("fetched_at", window_seconds)
        ).agg(
            count("*").alias("responses"),
            count_if(col("outcome") != "ok").alias("skipped"),
            count_if(size("rescued") > 0).alias("drifted"),
            F.sum("landed_rows").alias("landed_rows"),
            F.sum(size("rescued")).alias("rescued_values"),
            count_if(col("status_code") == HTTP_OK).alias("answered"),
        )
        add_totals(
            health,
            load,
            with_window_date(counts_df),
            ("feed", *DATED_WINDOW_KEYS),
            with_alert,
        )
