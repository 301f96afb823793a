from datetime import UTC, date, datetime
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import amount, timestamp_at, frame, collect_rows
from tidebook.functions import amounts, clock
from tidebook.schemas import AMOUNT, NOTIONAL

DECIMAL_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)

positive_amounts = st.decimals("0.00000001", "999999999999.99999999", places=8)
notionals = st.decimals("0.0000000000001", 10**20, places=13)
spark_hypothesis_settings = settings(max_examples=10, deadline=None, database=None)


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(10) ** -places, context=DECIMAL_CONTEXT)


@spark_hypothesis_settings
@given(st.lists(st.tuples(positive_amounts, positive_amounts), min_size=20))
def test_notional_is_price_times_size_rounded_half_up(spark, pairs):
    result_df = frame(spark, {"price": AMOUNT, "size": AMOUNT}, pairs).select(
        amounts.notional()
    )
    assert collect_rows(result_df) == [
        (round_half_up(DECIMAL_CONTEXT.multiply(price, size), 13),)
        for price, size in pairs
    ]


@spark_hypothesis_settings
@given(st.lists(st.tuples(notionals, notionals), min_size=20))
def test_buy_intent_is_rounded_percentage_of_total_notional(spark, pairs):
    result_df = frame(spark, {"buy": NOTIONAL, "sell": NOTIONAL}, pairs).select(
        amounts.buy_intent("buy", "sell")
    )
    assert collect_rows(result_df) == [
        (
            round_half_up(
                DECIMAL_CONTEXT.divide(buy, DECIMAL_CONTEXT.add(buy, sell)), 6
            )
            * 100,
        )
        for buy, sell in pairs
    ]


def test_buy_intent_rounds_before_scaling_and_requires_both_sides(spark):
    pairs = [
        tuple(map(amount, pair)) for pair in ((1, 2), (1, 1_999_999), (1, None), (0, 0))
    ]
    result_df = frame(spark, {"buy": NOTIONAL, "sell": NOTIONAL}, pairs).select(
        amounts.buy_intent("buy", "sell")
    )
    assert collect_rows(result_df) == [
        (Decimal("33.333300"),),
        (Decimal("0.000100"),),
        (None,),
        (None,),
    ]


@spark_hypothesis_settings
@given(st.lists(positive_amounts, min_size=20), st.integers(1, 6))
def test_prices_are_truncated_to_significant_digits(spark, prices, digits):
    prices = [
        *prices,
        Decimal("99999999999.99999999"),
        Decimal("1000"),
        Decimal("0.00000012"),
    ]
    result_df = frame(spark, {"price": AMOUNT}, zip(prices)).select(
        amounts.truncate_to_significant_digits("price", digits)
    )
    assert collect_rows(result_df) == [
        (Context(digits, ROUND_DOWN).plus(price),) for price in prices
    ]


def test_periods_are_end_exclusive_and_support_pre_epoch_timestamps(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    timestamps_df = frame(
        spark,
        {"time": "timestamp"},
        zip([timestamp_at(29.999999), timestamp_at(30), before_epoch, None]),
    )
    result_df = timestamps_df.select(
        clock.period_start("time", 30), clock.utc_date("time"), clock.utc_hour("time")
    )
    assert collect_rows(result_df) == [
        (timestamp_at(0), date(2025, 3, 6), 0),
        (timestamp_at(30), date(2025, 3, 6), 0),
        (before_epoch.replace(second=30, microsecond=0), date(1969, 12, 31), 23),
        (None, None, None),
    ]


def test_buy_intent_and_notional_difference_do_not_overflow_on_large_totals(spark):
    totals_df = frame(
        spark, {"buy": NOTIONAL, "sell": NOTIONAL}, [(Decimal("9e24"), Decimal("3e24"))]
    )
    result_df = totals_df.select(
        amounts.buy_intent("buy", "sell"), amounts.notional_difference("buy", "sell")
    )
    assert collect_rows(result_df) == [(75, Decimal("6e24"))]


def test_notional_exceeds_compares_all_sixteen_decimal_places(spark):
    pairs = [
        ("999999.90000001", "0.10000001"),
        ("1000", "100"),
        ("999999999999", "999999999999"),
        ("1", "1"),
    ]
    df = frame(
        spark,
        {"price": AMOUNT, "size": AMOUNT},
        [tuple(map(Decimal, pair)) for pair in pairs],
    )
    assert collect_rows(df.select(amounts.notional_exceeds(100_000))) == [
        (True,),
        (False,),
        (True,),
        (False,),
    ]
