"""Helpers for starting streaming queries and awaiting their termination.

Every job takes ``every_seconds``. If set, the job triggers at that interval until it is stopped. If ``None``,
it processes all available data and terminates. A restarted job resumes from its checkpoint.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidebook.session import cached
from tidebook.sources.journal import Load
from tidebook.sources.table import Table

BatchWriter = Callable[[Load, DataFrame], None]

_POLL_SECONDS = 1


def for_each_batch(
    rows: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Update ``table`` by calling ``write_batch(load, batch_df)`` per batch. A replayed batch gets the same load ID."""
    renewals = table.progress.renewals
    source = f"stream.{renewals}" if renewals else "stream"
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    return (
        rows.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(Load(source, batch_id), batch_df)
        )
        .outputMode("update")
        .queryName(table.path)
        .option("checkpointLocation", table.progress.checkpoint.path)
        .trigger(**trigger)
        .start()
    )


def append_stream(
    rows: DataFrame, table: Table, every_seconds: int | None = None
) -> StreamingQuery:
    """Append each batch idempotently. Unlike Spark's built-in file sink, this produces a table that can be compacted."""
    table.recover()
    return for_each_batch(rows, table, table.append_once, every_seconds)


def for_each_update(
    rows: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    every_seconds: int | None = None,
    build_filter: Callable[[Load], Column] | None = None,
    also: Sequence[Table] = (),
) -> StreamingQuery:
    """Run ``for_each_batch`` on the updated rows of a stateful aggregation.

    Each batch is cached while it is written. ``build_filter``, if given, returns a predicate selecting the rows
    that ``write_batch`` needs. Empty batches, such as those Spark runs to evict state, are only recorded in the
    journals of ``table`` and the additional output tables listed in ``also``.
    """

    def materialize_and_write(load: Load, batch_df: DataFrame) -> None:
        with cached(
            batch_df.filter(build_filter(load)) if build_filter else batch_df
        ) as filtered_df:
            # Spark saves state only when a batch is computed, so materialize it even if it is already committed.
            if filtered_df.count():
                write_batch(load, filtered_df)
            else:
                for output_table in (table, *also):
                    output_table.journal.pass_over(load)

    return for_each_batch(rows, table, materialize_and_write, every_seconds)


def wait_for_all(queries: Iterable[StreamingQuery]) -> None:
    """Block until all ``queries`` terminate. If one fails, or fails to start, stop the others and raise."""
    active_queries: list[StreamingQuery] = []
    try:
        for query in queries:
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
