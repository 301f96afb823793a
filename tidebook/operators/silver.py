"""Silver-layer casting, validation and enrichment. All transforms are row-wise and support batch and streaming."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tidebook import schemas
from tidebook.functions.amounts import notional
from tidebook.operators.quality import BOOK_RULES, LEVEL_RULES, Rule, filter_valid_rows

# For analyses that cover every polled market rather than a fixed symbol list.
ANY_MARKET_RULES = (*LEVEL_RULES, Rule("named_symbol", "symbol IS NOT NULL"))


def enforce_types(rows: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Cast the columns whose types differ from ``schema``. Values that cannot be cast become null."""
    mismatched_cols = [
        name for name, dtype in rows.dtypes if schema.get(name, dtype) != dtype
    ]
    return rows.withColumns(
        {name: col(name).try_cast(schema[name]) for name in mismatched_cols}
    )


def with_notional(rows: DataFrame) -> DataFrame:
    """Add ``notional_value``, the dollar value of a level or trade."""
    return rows.withColumn("notional_value", notional())


def with_spread(ticks: DataFrame) -> DataFrame:
    """Add ``bid_ask_spread``, which is negative for a crossed quote."""
    return ticks.withColumn("bid_ask_spread", col("ask") - col("bid"))


def is_valid_quote() -> Column:
    """Return whether a tick has a positive bid and an ask at or above the bid."""
    return (col("bid") > 0) & (col("ask") >= col("bid"))


def silver_book(bronze: DataFrame, rules: Sequence[Rule] = BOOK_RULES) -> DataFrame:
    """Cast order-book rows, apply the drop rules and add the notional. Extra input columns are preserved."""
    return with_notional(filter_valid_rows(enforce_types(bronze, schemas.BOOK), rules))


def build_silver_ticks(
    bronze: DataFrame, schema: schemas.Schema = schemas.SILVER_TICKER
) -> DataFrame:
    """Compute every tick's spread and notional from the unrounded amounts, then cast to ``schema``."""
    return enforce_types(with_notional(with_spread(bronze)), schema).select(*schema)


def merge_tick_schema_versions(ticks_by_version: Mapping[str, DataFrame]) -> DataFrame:
    """Union ticks ingested with different decimal types into one silver table, tagged with ``schema_version``.

    All amounts are widened first, so that every notional is rounded once and in the same way.
    """
    widened = (
        enforce_types(ticks, schemas.POLLED_WIDE_TICKER).withColumn(
            "schema_version", lit(version)
        )
        for version, ticks in ticks_by_version.items()
    )
    return reduce(
        DataFrame.unionByName,
        (
            build_silver_ticks(ticks, schemas.VERSIONED_SILVER_TICKER)
            for ticks in widened
        ),
    )
