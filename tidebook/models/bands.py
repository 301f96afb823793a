"""Price bands fitted to historical data, replacing manually configured bands."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tidebook.operators.quantiles import exact_quantiles
from tidebook.operators.snapshots import timed
from tidebook.session import materialize
from tidebook.sources.table import Table

_BOUND_TYPE = "decimal(24,10)"


def band_table(spark: SparkSession, path: str) -> Table:
    """Return the fitted bands table. ``markets.replace_bands`` applies it to the settings for silver warnings."""
    return Table(
        spark,
        path,
        {"symbol": "string", "min_price": _BOUND_TYPE, "max_price": _BOUND_TYPE},
    )


def fit_price_bands(
    silver: DataFrame,
    training_end: datetime,
    output_table: Table,
    multipliers: tuple[Decimal, Decimal] = (Decimal("0.8"), Decimal("1.25")),
) -> DataFrame:
    """Fit and save a band per symbol on rows before ``training_end``, and count later out-of-band rows.

    The bounds are the 1st and 99th price percentiles, which are robust to outliers, scaled by the lower and
    upper ``multipliers``. The order book is scanned only once, to count the rows at each price.
    """
    is_training = col("book_time") < training_end
    price_counts = materialize(
        timed(silver)
        .groupBy("symbol", "price")
        .agg(
            count_if(is_training).alias("occurrences"),
            count_if(~is_training).alias("checked"),
        )
    )
    percentiles = exact_quantiles(
        price_counts.filter("occurrences > 0"),
        ["symbol"],
        "price",
        {"low": 0.01, "high": 0.99},
    )
    lower_multiplier, upper_multiplier = map(lit, multipliers)
    bounds = {
        "min_price": col("low") * lower_multiplier,
        "max_price": col("high") * upper_multiplier,
    }
    bands = output_table.create(percentiles.withColumns(bounds))

    def count_checked_rows(condition: Column) -> Column:
        return F.sum(col("checked") * condition.cast("int"))

    return (
        price_counts.join(bands, "symbol", "left")
        .groupBy("symbol")
        .agg(
            F.sum("occurrences").alias("training_rows"),
            F.sum("checked").alias("checked_rows"),
            F.min("min_price").alias("min_price"),
            F.min("max_price").alias("max_price"),
            count_checked_rows(col("price") < col("min_price")).alias("rows_below"),
            count_checked_rows(col("price") > col("max_price")).alias("rows_above"),
        )
    )
