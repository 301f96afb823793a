"""Named data-quality rules that drop or flag failing rows, with pass and fail counts per rule."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tidebook.settings import CORE_BANDS, PriceBand

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` that rows should satisfy. A null result counts as a failure."""

    name: str
    condition: str
    action: str = DROP

    def __post_init__(self) -> None:
        if self.action not in (DROP, WARN):
            raise ValueError(
                f"Rule {self.name} must either {DROP} or {WARN}, not {self.action!r}."
            )

    @property
    def failed(self) -> Column:
        """Whether a row fails the rule; never null."""
        return expr(f"({self.condition}) IS NOT TRUE")


VALID_PRICE = Rule("valid_price", "price > 0")
VALID_SIZE = Rule("valid_size", "size > 0")
VALID_SIDE = Rule("valid_side", "side IN ('buy', 'sell')")
LEVEL_RULES = (VALID_PRICE, VALID_SIZE, VALID_SIDE)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def band_rule(band: PriceBand) -> Rule:
    """Build a warn rule for prices outside one market's band. Rows from other markets pass."""
    asset = band.symbol.removesuffix("-USD").replace("-", "_").lower()
    condition = f"symbol <> {_quote_sql_string(band.symbol)} OR price BETWEEN {band.low:f} AND {band.high:f}"
    return Rule(f"{asset}_price_reasonable", condition, WARN)


def build_book_rules(bands: Sequence[PriceBand] = CORE_BANDS) -> tuple[Rule, ...]:
    """Build the silver order-book rules for the markets in ``bands``."""
    symbol_rule = Rule(
        "valid_symbol_list",
        f"symbol IN ({', '.join(_quote_sql_string(band.symbol) for band in bands)})",
    )
    return (*LEVEL_RULES, symbol_rule, *map(band_rule, bands))


BOOK_RULES = build_book_rules()


def any_failed(rules: Sequence[Rule]) -> Column:
    """Return whether a row fails at least one of ``rules``."""
    return reduce(or_, (rule.failed for rule in rules), lit(False))


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule] = BOOK_RULES) -> DataFrame:
    """Return the rows that pass every drop rule. Conditions are left unwrapped to allow predicate pushdown."""
    conditions = (expr(rule.condition) for rule in rules if rule.action == DROP)
    return df.filter(reduce(and_, conditions, lit(True)))


def filter_invalid_rows(df: DataFrame, rules: Sequence[Rule] = BOOK_RULES) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, with a comma-separated ``failed_rules`` column."""
    failed_names = (
        when(rule.failed, rule.name) for rule in rules if rule.action == DROP
    )
    return df.withColumn("failed_rules", concat_ws(",", *failed_names)).filter(
        col("failed_rules") != ""
    )


def with_warnings(df: DataFrame, rules: Sequence[Rule] = BOOK_RULES) -> DataFrame:
    """Add a boolean column named after each warn rule, true when the row passes it."""
    return df.withColumns(
        {rule.name: ~rule.failed for rule in rules if rule.action == WARN}
    )


def rule_counts(df: DataFrame, rules: Sequence[Rule] = BOOK_RULES) -> DataFrame:
    """Count passed and failed rows per rule in a single pass. Every rule is evaluated on every row."""
    failure_counts = array(*(count_if(rule.failed) for rule in rules))
    totals = df.agg(count("*").alias("total"), failure_counts.alias("failed"))
    labelled_totals = totals.withColumns(
        {
            "rule": lit([rule.name for rule in rules]),
            "action": lit([rule.action for rule in rules]),
        }
    )
    per_rule = labelled_totals.select(
        "total", inline(arrays_zip("rule", "action", "failed"))
    )
    return per_rule.selectExpr("rule", "action", "total - failed AS passed", "failed")


def find_band_violations(
    silver: DataFrame, bands: Sequence[PriceBand] = CORE_BANDS
) -> DataFrame:
    """Return the rows priced outside their market's band, with the violated ``rule`` and the ``direction``."""

    def build_violation(band: PriceBand) -> Column:
        rule = band_rule(band)
        direction = when(col("price") < band.low, "below").otherwise("above")
        return when(
            rule.failed,
            struct(lit(rule.name).alias("rule"), direction.alias("direction")),
        )

    return (
        silver.withColumn("violation", coalesce(*map(build_violation, bands)))
        .filter(col("violation").isNotNull())
        .select(
            "symbol",
            "side",
            "price",
            "size",
            "book_time",
            "transaction_date",
            "violation.*",
        )
    )
