"""A directory of Parquet files with a declared schema and partition layout."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tidebook.schemas import Schema, to_ddl
from tidebook.session import cached
from tidebook.sources.files import Location
from tidebook.sources.journal import LoadJournal, Load
from tidebook.sources.progress import CheckpointProgress
from tidebook.sources.swaps import finish_pending_swaps

# Spark uses this partition directory name for both null and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Escapes symbols that would map to the null partition, and symbols that already start with this prefix.
_ESCAPE_PREFIX = "__TEXT__"
_ESCAPE_SYMBOL_EXPR = f"IF(symbol IN ('', '{_NULL_PARTITION}') OR startswith(symbol, '{_ESCAPE_PREFIX}'), '{_ESCAPE_PREFIX}' || symbol, symbol)"
_UNESCAPE_SYMBOL_EXPR = f"IF(startswith(symbol, '{_ESCAPE_PREFIX}'), substr(symbol, {len(_ESCAPE_PREFIX) + 1}), symbol)"

# By default a file stream silently ignores files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# Maximum number of partitions to read by explicit path. Above this, the whole table is listed and semi-joined.
_NAMED_PARTITIONS = 10_000

# Scans assign files to tasks by file count more than by row count, and cannot split a row group. Evenly sized files
# avoid the skew of the busiest markets all landing in the same task.
_ROWS_PER_FILE = 250_000

# Parquet statistics types: "column" for page min/max values and "size" for byte counts.
_STATISTICS = ("column", "size")

# Metadata column outside the declared schema that lets a retried load identify the rows it has already written.
_LOAD_COLUMN = "_load"

_log = logging.getLogger(__name__)


class InterruptedLoadError(RuntimeError):
    """Raised when an interrupted merge has left the table unsafe to write to."""


@dataclass(frozen=True)
class Table:
    """A plain partitioned Parquet table, readable by any engine. Spark writes and commits each row exactly once.

    Partition columns must be the symbol, integers or dates. Metadata is stored in hidden subdirectories. Columns
    that do not benefit from page skipping can be listed in ``without_statistics`` to speed up writes.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()
    without_statistics: Sequence[str] = ()

    @cached_property
    def location(self) -> Location:
        """The table's root directory."""
        return Location(self.spark, self.path)

    @property
    def progress(self) -> CheckpointProgress:
        """The checkpoint of the stream that writes this table, stored with the data so that the two stay together."""
        return CheckpointProgress(self.location / "_checkpoint")

    @property
    def journal(self) -> LoadJournal:
        """The journal of loads written to this table."""
        return LoadJournal(self.location / "_loads")

    def read(self) -> DataFrame:
        """Read the whole table, with columns in schema order."""
        finish_pending_swaps(self.spark, self.location)
        return self._restore(
            self.spark.read.schema(self._file_schema).parquet(self.path)
        )

    def read_partitions(self, df: DataFrame) -> DataFrame:
        """Read the partitions that match the partition values in ``df``."""
        finish_pending_swaps(self.spark, self.location)
        return self._read_folders(self._folders_of(df), df)

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given data files. Glob characters in ``paths`` are treated as literals."""
        return self._read_paths(
            [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        )

    def read_stream(self, **options: str | int) -> DataFrame:
        """Read the table as a stream. ``options`` are passed to Spark's file stream source.

        For a table that may be compacted, use ``readers.read_stream``.
        """
        self.recover()
        reader = self.spark.readStream.schema(self._file_schema).options(
            maxFileAge=_MAX_FILE_AGE, **options
        )
        return self._restore(reader.parquet(self.path))

    def list_stream(self, **options: str | int) -> DataFrame:
        """Like ``read_stream``, but with one row per file. Files are opened only if ``content`` is selected."""
        self.recover()
        partition_schema = {name: self.schema[name] for name in self.partition_by}
        reader = self.spark.readStream.format("binaryFile").schema(
            to_ddl(_BINARY_FILE_SCHEMA | partition_schema)
        )
        return reader.options(maxFileAge=_MAX_FILE_AGE, **options).load(self.path)

    def files(self) -> DataFrame:
        """List the partition values, ``path``, ``uri`` and ``length`` of each data file without opening it."""
        partition_schema = {name: self.schema[name] for name in self.partition_by}
        finish_pending_swaps(self.spark, self.location)
        if not self.location.children():
            return self._no_rows(
                partition_schema
                | {"path": "string", "uri": "string", "length": "bigint"}
            )
        listing_df = (
            self.spark.read.format("binaryFile")
            .schema(to_ddl(_BINARY_FILE_SCHEMA | partition_schema))
            .load(self.path)
        )
        files_df = listing_df.selectExpr(
            *partition_schema, "path", "_metadata.file_path AS uri", "length"
        )
        return self._with_symbol(files_df, _UNESCAPE_SYMBOL_EXPR)

    def create(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and read it back. Fails if the path already exists."""
        self._writer(df).mode("errorifexists").parquet(self.path)
        return self.read()

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append ``df`` as one file per partition, splitting files that would be too large.

        Set ``arranged`` to skip the shuffle when ``df`` is already clustered by the partition columns.
        """
        self._writer(df, arranged).mode("append").parquet(self.path)

    def append_once(self, load: Load, df: DataFrame, arranged: bool = False) -> None:
        """Like ``append``, but idempotent: a retried load writes only the rows that are still missing."""
        if self._has(load):
            return
        if self.journal.was_begun(load):
            df = self._conform(df).exceptAll(_filter_by_load(load, self.stamped.read()))
            arranged = False
        self.journal.begin(load)
        self.stamped.append(df.withColumn(_LOAD_COLUMN, lit(str(load))), arranged)
        self.journal.finish(load)

    def merge(
        self,
        load: Load,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        may_empty: bool = False,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``, exactly once per load.

        ``merge_fn`` must not move rows between partitions, so that a retry can skip partitions already overwritten.
        Unless ``may_empty`` is set, it must return at least one row for each affected partition.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace.")
        if self._has(load):
            return
        self.recover()
        self._check_interrupted(load)
        with cached(changes_df):
            folders = self._folders_of(changes_df)
            existing_df, pending_df = (
                self.stamped._read_folders(folders, changes_df),
                changes_df,
            )
            if self.journal.was_begun(load):
                written_df = _filter_by_load(load, existing_df)
                existing_df, pending_df = (
                    self._among(df, written_df, "left_anti")
                    for df in (existing_df, changes_df)
                )
            merged_df = merge_fn(existing_df.drop(_LOAD_COLUMN), pending_df).withColumn(
                _LOAD_COLUMN, lit(str(load))
            )
            target_folders = self._folders() if folders is None else folders
            self.journal.begin(load, target_folders)
            writer = self.stamped._writer(merged_df).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").parquet(self.path)
            if may_empty and target_folders:
                self._clear(
                    self.stamped._read_folders(folders, changes_df).filter(
                        ~_is_from_load(load)
                    )
                )
        self.journal.finish(load)

    def recover(self) -> None:
        """Create the table directory and finish pending swaps, so that a job can read the table before writing."""
        self.location.make_folder()
        finish_pending_swaps(self.spark, self.location)

    def as_stored(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert ``df`` to the table's on-disk schema and partition values, retaining ``extra_cols``."""
        return self._with_symbol(self._conform(df, *extra_cols), _ESCAPE_SYMBOL_EXPR)

    @cached_property
    def stamped(self) -> "Table":
        """This table with an extra column identifying the load that wrote each row."""
        return replace(self, schema={**self.schema, _LOAD_COLUMN: "string"})

    def _has(self, load: Load) -> bool:
        if is_committed := self.journal.has(load):
            _log.info("Skipping %s, which %s has taken already.", load, self.path)
        return is_committed

    def _check_interrupted(self, load: Load) -> None:
        for interrupted, target_folders in self.journal.unfinished():
            # Overwrites are not atomic: Spark may stop between deleting the old directory and renaming the new one.
            if missing := [
                folder
                for folder in target_folders
                if not (self.location / folder).exists()
            ]:
                raise InterruptedLoadError(
                    f"{self.path} lost {missing} while {interrupted} was written. Rebuild the table."
                )
            if (
                interrupted != load
                and target_folders
                and not _filter_by_load(interrupted, self.stamped.read()).isEmpty()
            ):
                raise InterruptedLoadError(
                    f"{self.path} holds part of {interrupted}. Repeat that load before {load}."
                )

    def _clear(self, stale_df: DataFrame) -> None:
        """Truncate the partitions in ``stale_df``, since dynamic overwrite skips partitions with no output rows."""
        data_schema = {
            name: dtype
            for name, dtype in self.schema.items()
            if name not in self.partition_by
        }
        for folder in self._folders(self._partition_names(stale_df).collect()):
            self._no_rows(data_schema).write.mode("overwrite").parquet(
                f"{self.path}/{folder}"
            )

    @property
    def _file_schema(self) -> str:
        # Partition columns go last, where a stream that starts on an empty directory will later find them.
        data_schema = {
            name: dtype
            for name, dtype in self.schema.items()
            if name not in self.partition_by
        }
        return to_ddl(
            data_schema | {name: self.schema[name] for name in self.partition_by}
        )

    def _no_rows(self, schema: Schema) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).filter("false")

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in self.schema.items()),
            *extra_cols,
        )

    def _restore(self, stored_df: DataFrame) -> DataFrame:
        return self._with_symbol(stored_df.select(*self.schema), _UNESCAPE_SYMBOL_EXPR)

    def _with_symbol(self, df: DataFrame, symbol_expr: str) -> DataFrame:
        return (
            df.withColumn("symbol", expr(symbol_expr))
            if "symbol" in self.partition_by
            else df
        )

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        df = self.as_stored(df)
        if self.partition_by and not arranged:
            # Rebalancing shuffles each partition to one task, but splits those that exceed the advisory size.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.partitionBy(*self.partition_by).option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        for name in self.without_statistics:
            writer = writer.options(
                **{
                    f"parquet.{kind}.statistics.enabled#{name}": False
                    for kind in _STATISTICS
                }
            )
        return writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )

    def _among(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        # A struct join key is null-safe: structs compare equal even when their fields are null.
        join_key = struct(*self.partition_by)
        return df.join(
            other_df.select(join_key.alias("_partition")).distinct(),
            join_key == col("_partition"),
            how,
        )

    def _read_folders(self, folders: Sequence[str] | None, df: DataFrame) -> DataFrame:
        if folders is None:
            return self._among(self.read(), df, "left_semi")
        return self._read_paths([f"{self.path}/{folder}" for folder in folders])

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._no_rows(self.schema)
        reader = self.spark.read.schema(self._file_schema).option("basePath", self.path)
        return self._restore(reader.parquet(*paths))

    def _partition_names(self, df: DataFrame) -> DataFrame:
        values_df = self._with_symbol(
            df.select(*self.partition_by).distinct(), _ESCAPE_SYMBOL_EXPR
        )
        return values_df.selectExpr(
            *(
                f"'{name}=' || nvl(string({name}), '{_NULL_PARTITION}')"
                for name in self.partition_by
            )
        )

    def _folders_of(self, df: DataFrame) -> list[str] | None:
        """Return the existing partition directories for ``df``, or None if it spans too many to read by path."""
        if not self.location.children():
            return []
        if not self.partition_by:
            return [""]
        names_df = self._partition_names(df)
        partitions = names_df.orderBy(1).limit(_NAMED_PARTITIONS + 1).collect()
        return (
            self._folders(partitions) if len(partitions) <= _NAMED_PARTITIONS else None
        )

    def _folders(
        self, partitions: Sequence[tuple[str, ...]] | None = None
    ) -> list[str]:
        """Return on-disk partition directories, optionally limited to ``partitions``. Each parent is listed once."""
        dirs = {(): self.location}
        for depth in range(1, len(self.partition_by) + 1):
            dirs = {
                (*key, unquote(child.name)): child
                for key, parent in dirs.items()
                for child in parent.children()
            }
            if partitions is not None:
                dirs = {
                    key: dirs[key]
                    for key in dirs.keys() & {names[:depth] for names in partitions}
                }
        return sorted(
            folder.path.removeprefix(f"{self.location.path}/")
            for folder in dirs.values()
        )


def _is_from_load(load: Load) -> Column:
    return col(_LOAD_COLUMN).eqNullSafe(str(load))


def _filter_by_load(load: Load, df: DataFrame) -> DataFrame:
    return df.filter(_is_from_load(load)).drop(_LOAD_COLUMN)
