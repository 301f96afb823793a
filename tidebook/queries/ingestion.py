"""Queries that ingest captured responses into the landing folders and report skipped data and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, struct

from tidebook.operators import audits, decode, drift
from tidebook.plans.compaction import TARGET_FILE_BYTES, compact, count_partition_files
from tidebook.queries.inputs import Inputs, new_lake
from tidebook.schemas import DATE_AND_SYMBOL, POLLED_BOOK
from tidebook.session import materialize, new_scratch_path
from tidebook.sources.replay import replay_batches
from tidebook.sources.table import Table


def payload_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful order-book responses that have a body."""
    return decode.answered(Inputs(spark, data_dir).table("book_responses"))


def book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode usable order-book responses into one row per level, at full depth, with each level's array index."""
    levels = decode.explode_levels(
        decode.decode_book_snapshots(Inputs(spark, data_dir).table("book_responses"))
    )
    return levels.select(
        "response_id",
        "symbol",
        "book_time",
        "side",
        "entry_index",
        "price",
        "size",
        "total_orders",
    )


def book_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bid and ask levels in each order-book response before and after applying the depth limit."""

    def count_levels(suffix: str) -> dict[str, Column]:
        return {
            f"{side}_{suffix}": coalesce(array_size(side), lit(0))
            for side in ("bids", "asks")
        }

    snapshots = decode.decode_book_snapshots(
        Inputs(spark, data_dir).table("book_responses")
    )
    counts = decode.limit_book_depth(
        snapshots.withColumns(count_levels("sent"))
    ).withColumns(count_levels("kept"))
    return counts.select(
        "response_id",
        "symbol",
        "book_time",
        "bids_sent",
        "asks_sent",
        "bids_kept",
        "asks_kept",
    )


def book_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first 50 levels per side of each order-book response into typed rows."""
    return decode.decode_books(Inputs(spark, data_dir).table("book_responses"))


def ticker_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode ticker responses into typed ticks, keeping only those in which all eight fields parse."""
    return decode.decode_ticks(Inputs(spark, data_dir).table("ticker_responses"))


def book_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed order-book rows with those decoded from captured responses."""
    return decode.union_books(
        Inputs(spark, data_dir).book(), book_decode(spark, data_dir)
    )


def book_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order-book responses and append them to a landing folder."""
    return _write_to_landing(new_lake(spark).book_landing, book_decode(spark, data_dir))


def ticker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ticker responses and append them to a landing folder."""
    return _write_to_landing(
        new_lake(spark).ticker_landing, ticker_decode(spark, data_dir)
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's responses by outcome: usable, or the reason they were skipped."""
    inputs = Inputs(spark, data_dir)
    return drift.response_outcomes(
        inputs.table("book_responses"), inputs.table("ticker_responses")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types observed in each feed, with first-seen and last-seen timestamps."""
    inputs = Inputs(spark, data_dir)
    return drift.build_field_history(
        inputs.table("book_responses"), inputs.table("ticker_responses")
    )


def ticker_drift_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode ticker responses despite schema drift, storing unknown keys and unparseable values as rescued data."""
    return drift.rescue_ticks(Inputs(spark, data_dir).table("ticker_responses"))


def book_drift_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-book response values that do not match the schema, including individual level entries."""
    return drift.rescue_books(Inputs(spark, data_dir).table("book_responses"))


def landing_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Land order-book rows in batches, compact the folder, and report control totals and file counts per partition."""
    landing = Table(
        spark, new_scratch_path(spark, "landing"), POLLED_BOOK, DATE_AND_SYMBOL
    )
    list(replay_batches(Inputs(spark, data_dir).book(), landing))
    file_counts_before = materialize(count_partition_files(landing))
    compact(landing, target_bytes)

    # Use a struct as a null-safe join key: structs compare equal even when their fields are null.
    join_key = struct(*DATE_AND_SYMBOL).alias("partition")
    return (
        audits.compute_control_totals(landing.read())
        .select("*", join_key)
        .join(
            file_counts_before.select(join_key, col("files").alias("files_before")),
            "partition",
        )
        .join(
            count_partition_files(landing).select(
                join_key, col("files").alias("files_after")
            ),
            "partition",
        )
        .drop("partition")
    )


def _write_to_landing(landing: Table, rows: DataFrame) -> DataFrame:
    landing.append(rows)
    return landing.read()
