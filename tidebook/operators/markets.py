"""Per-market settings stored in a lookup table: enabled flag, price band and whale threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from tidebook.operators.quality import LEVEL_RULES, WARN, Rule, any_failed, band_rule
from tidebook.schemas import AMOUNT
from tidebook.settings import CORE_BANDS, WHALE_NOTIONAL, PriceBand

# Silver data quality rules for rows enriched by ``with_settings``. The same rules cover any number of markets.
MARKET_RULES = (
    *LEVEL_RULES,
    Rule("valid_symbol_list", "enabled"),
    Rule("price_reasonable", "NOT out_of_band", WARN),
)


def with_default_settings(
    df: DataFrame, bands: Sequence[PriceBand] = CORE_BANDS
) -> DataFrame:
    """Add the same columns as ``with_settings``, using ``bands`` instead of a settings table."""
    return df.withColumns(
        {
            "enabled": col("symbol").isin([band.symbol for band in bands]),
            "whale_threshold": lit(WHALE_NOTIONAL),
            "out_of_band": any_failed([band_rule(band) for band in bands]),
        }
    )


def with_settings(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``enabled``, ``whale_threshold`` and ``out_of_band``. Unlisted markets are disabled and have no price band.

    Spark broadcasts the settings table if it fits within the broadcast threshold, and uses a shuffle join otherwise.
    """
    return df.join(markets, "symbol", "left").selectExpr(
        *df.columns,
        "enabled IS TRUE AS enabled",
        f"coalesce(whale_threshold, {WHALE_NOTIONAL}) AS whale_threshold",
        "(price < min_price OR price > max_price) IS TRUE AS out_of_band",
    )


def replace_bands(markets: DataFrame, bands: DataFrame) -> DataFrame:
    """Return ``markets`` with ``min_price`` and ``max_price`` updated from ``bands`` for matching symbols."""
    band_updates = bands.select(
        "symbol", struct("min_price", "max_price").alias("band")
    )
    bounds = {
        bound: when(isnull("band"), col(bound)).otherwise(
            col("band")[bound].try_cast(AMOUNT)
        )
        for bound in ("min_price", "max_price")
    }
    return markets.join(band_updates, "symbol", "left").withColumns(bounds).drop("band")
