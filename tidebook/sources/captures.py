"""Captured input tables, each stored as a ``<table>.parquet`` file or directory under one data directory."""

from pyspark.sql import SparkSession

from tidebook import schemas
from tidebook.session import DECODING_SETTINGS
from tidebook.sources.table import Table

CAPTURES = {
    "book_levels": schemas.POLLED_BOOK,
    "ticker_ticks": schemas.POLLED_TICKER,
    "ticker_ticks_wide": schemas.POLLED_WIDE_TICKER,
    "book_responses": schemas.RESPONSE,
    "ticker_responses": schemas.RESPONSE,
    "markets": schemas.MARKET,
    "wall_reviews": schemas.WALL_REVIEW,
}


def capture_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the named table from ``CAPTURES`` with its declared schema.

    Opening a response table also applies ``DECODING_SETTINGS`` to the session.
    """
    if CAPTURES[name] == schemas.RESPONSE:
        for setting, value in DECODING_SETTINGS.items():
            spark.conf.set(setting, value)
    return Table(spark, f"{data_dir}/{name}.parquet", CAPTURES[name])
