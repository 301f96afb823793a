"""Skew-tolerant lookup joins that add one value per key to a large table."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tidebook.session import BROADCAST_ROW_LIMIT, materialize

MAX_HOT_KEYS = 1_000


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def hash_key(*columns: Column | str) -> Column:
    """Hash the columns into a non-null 128-bit key that distinguishes nulls from empty values."""
    fields = [
        (col(column) if isinstance(column, str) else column).alias(str(n))
        for n, column in enumerate(columns)
    ]
    return unhex(md5(to_json(struct(*fields))))


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    output_col: str,
    entries_per_row: Column | None = None,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left join ``lookup`` on ``key``, adding its ``value`` as ``output_col`` (null for unmatched rows).

    ``lookup`` has one row per ``key``, with its ``value`` and its row count in ``rows``. It is broadcast if it has at
    most ``limit`` entries, counting ``entries_per_row`` (default one) for each row. Otherwise both sides are shuffled,
    and the ``MAX_HOT_KEYS`` most frequent keys are salted across all partitions. No remaining key can account for
    more than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    lookup = materialize(lookup)
    key_col = temp_column_name()
    salt_col = temp_column_name()
    df = df.withColumn(key_col, key)
    values = lookup.select(col("key").alias(key_col), col("value").alias(output_col))
    if (
        lookup.agg(
            F.sum(lit(1) if entries_per_row is None else entries_per_row)
        ).first()[0]
        or 0
    ) <= limit:
        return df.join(broadcast(values), key_col, "left").drop(key_col)

    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = lookup.orderBy(desc("rows"), "key").limit(MAX_HOT_KEYS)
    salt_counts = broadcast(
        hot_keys.select(
            col("key").alias(key_col), least("rows", lit(partitions)).alias(salt_col)
        )
    )
    num_salts = coalesce(salt_col, lit(1))
    df = df.join(salt_counts, key_col, "left").withColumn(
        salt_col, pmod(xxhash64(*_hashable_columns(df)), num_salts)
    )
    values = values.join(salt_counts, key_col, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return df.join(values, [key_col, salt_col], "left").drop(key_col, salt_col)


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns Spark can hash. Salting on row values keeps partitioning deterministic across task retries."""
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return [col("`" + name.replace("`", "``") + "`") for name in names]
