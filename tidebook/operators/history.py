"""SCD Type 2 history of the daily totals, versioned by load date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, row_number

from tidebook.functions.clock import utc_date
from tidebook.operators.kpis import aggregate_by_side
from tidebook.schemas import DATE_AND_SYMBOL, KPIS

_TOTAL_COLUMNS = (
    "total_buy_notional",
    "total_sell_notional",
    "buy_whale_orders",
    "sell_whale_orders",
)

DAILY_VERSIONS_SCHEMA = {
    "transaction_date": "date",
    "symbol": "string",
    "valid_from": "date",
    "valid_to": "date",
    "version": "int",
    **{name: KPIS[name] for name in _TOTAL_COLUMNS},
}


def build_daily_versions(silver: DataFrame) -> DataFrame:
    """Build one version of each day's totals per UTC date on which its rows landed. Requires ``landed_at``."""
    version_window = Window.partitionBy(*DATE_AND_SYMBOL).orderBy("valid_from")
    return aggregate_by_side(
        silver, [*DATE_AND_SYMBOL, utc_date("landed_at").alias("valid_from")]
    ).select(
        *DATE_AND_SYMBOL,
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        row_number().over(version_window).alias("version"),
        *(F.sum(name).over(version_window).alias(name) for name in _TOTAL_COLUMNS),
    )


def get_versions_as_of(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the versions that were current after the load on ``as_of``."""
    return versions.filter(
        (col("valid_from") <= as_of) & (isnull("valid_to") | (col("valid_to") > as_of))
    )
