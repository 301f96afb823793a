"""Stream the rows of a partition through a Python generator, for inherently sequential processing."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tidebook.llm.arrays import SLICE_BYTES

_MAX_BATCH_ROWS = 256
_ROW_BYTES = 256


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to the rows of each partition in order, emitting the results in size-bounded batches."""

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*results))), schema=schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(n, _MAX_BATCH_ROWS)
            for batch in batches
            for n in range(0, len(batch), _MAX_BATCH_ROWS)
        )
        results, buffered_bytes = [], 0
        for result in func(row for chunk in chunks for row in chunk.to_pylist()):
            results.append(result)
            buffered_bytes += _ROW_BYTES + sum(
                len(value) for value in result if isinstance(value, str | bytes)
            )
            if buffered_bytes >= SLICE_BYTES:
                yield to_record_batch(results)
                results, buffered_bytes = [], 0
        if results:
            yield to_record_batch(results)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
