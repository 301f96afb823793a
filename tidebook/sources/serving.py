"""Read tables safely while streaming jobs overwrite their partitions."""

import time
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tidebook.session import materialize
from tidebook.sources.table import Table

_RETRY_DELAY_SECONDS = 0.1
# Errors that Spark and Hadoop raise when a file is removed after being listed.
_FILE_NOT_FOUND_ERRORS = (
    "FILE_NOT_EXIST",
    "FileNotFoundException",
    "NoSuchFileException",
)


def serve(
    tables: Sequence[Table],
    query: Callable[..., DataFrame],
    patience_seconds: float = 300,
) -> DataFrame:
    """Run ``query`` over ``tables`` and materialize the result in the shared directory, isolated from later writes.

    Each partition is read once, in its state either before or after a concurrent write. If a file is removed
    mid-read, or a partition was missed while being overwritten, the tables are listed again and the read is retried.
    """
    deadline = time.monotonic() + patience_seconds
    last_error = None
    while True:
        try:
            table_dfs = [table.read() for table in tables]
            result_df = materialize(query(*table_dfs))
            if all(map(_is_listing_complete, tables, table_dfs)):
                return result_df
        except (Py4JJavaError, PySparkException) as error:
            if not any(
                error_name in str(error) for error_name in _FILE_NOT_FOUND_ERRORS
            ):
                raise
            last_error = error
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"No whole reading of {[table.path for table in tables]} was to be had."
            ) from last_error
        time.sleep(_RETRY_DELAY_SECONDS)


def _is_listing_complete(table: Table, stored: DataFrame) -> bool:
    """Check that ``stored`` covers every partition. A missed one is either mid-overwrite or in a fresh listing."""

    def get_pending_partitions() -> set[str]:
        return {
            folder for _, folders in table.journal.unfinished() for folder in folders
        }

    def get_input_partitions(df: DataFrame) -> set[str]:
        return {
            unquote("/".join(file.split("/")[-len(table.partition_by) - 1 : -1]))
            for file in df.inputFiles()
        }

    return get_pending_partitions() | get_input_partitions(
        table.read()
    ) | get_pending_partitions() <= get_input_partitions(stored)
