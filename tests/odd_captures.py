"""Synthetic capture tables with deliberately invalid and corrupted rows.

Values are drawn from small pools so that ties, duplicates and differences exactly at a threshold are common.
Each polling session spans midnight, so it also crosses a boundary of every time bucket that jobs split a series into.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from itertools import count

from tests.builders import (
    amount,
    timestamp_at,
    book_body,
    book_level,
    response,
    tick,
    ticker_body,
)

_DAY = 86_400
_MIDNIGHT_OFFSETS = (-7 * _DAY, 0, 2 * _DAY, 3 * _DAY)
_POLL_INTERVALS = (10, 10, 15, 20, 30, 30, 30, 30, 60, 90, 120, 300, 330)
_JITTER = (0, 0, 0, 0, 0.000001, -0.000001, 0.5)
_LANDING_DELAYS = (
    1,
    1,
    1,
    1,
    2,
    30,
    30.000001,
    60,
    600,
    600.000001,
    -600,
    -601,
    3 * _DAY,
)
_PRICES = {
    "BTC-USD": 50_000,
    "ETH-USD": 1_000,
    "DOGE-USD": 1.5,
    "SOL/USD": 100,
    "": 10,
    "é %3A=": 0.1,
    None: 20,
}
_STEP = Decimal("0.001")

_AMOUNT_TEXTS = (
    "1.5",
    2,
    0.25,
    "1e-3",
    "1E+3",
    "-4",
    "0",
    "0.123456785",
    "1000000000000",
    "x",
    "",
    None,
    True,
    [1],
)
_TIME_TEXTS = (
    "2025-03-06T00:00:29.999999999Z",
    "2025-03-06T05:30:00+05:30",
    "2025-03-05T23:59:59.5-00:30",
    "2025-03-06T00:00:00",
    "2025-03-06",
    "2025-13-06T00:00:00Z",
    1741219200,
    None,
)
_MALFORMED_BODIES = (
    None,
    "",
    "[]",
    "7",
    "null",
    "<html>busy</html>",
    '{"time": "2025',
    "{} trailing",
    "{},{}]",
    "{}",
)


def generate_edge_case_captures(seed: int = 1) -> dict[str, list]:
    """Generate rows for all six capture tables, keyed by table name."""
    chance = random.Random(seed)
    wide_ticks = [
        tick(0, "0.123456785000000", size="3.000000000000005", bid="0.123456784999999"),
        tick(
            1,
            "999999999999.999999995",
            size="-0.000000050000000",
            volume="1000000000000",
            symbol=None,
        ),
        tick(None, None, transaction_date=None, poll_id=7),
    ]
    markets = [
        ("BTC-USD", True, amount(49_900), amount(50_100), None),
        ("ETH-USD", False, None, amount(1_000), amount(10)),
        ("DOGE-USD", True, None, None, amount(60_000)),
        ("SOL/USD", True, amount(100), None, amount(0)),
        ("", True, None, None, None),
        ("NEVER-POLLED", True, None, None, None),
    ]
    return {
        "book_levels": _generate_book_levels(chance),
        "ticker_ticks": _generate_ticks(chance),
        "ticker_ticks_wide": wide_ticks * 2,
        "book_responses": _generate_responses(chance, _random_book_body),
        "ticker_responses": _generate_responses(chance, _random_ticker_body),
        "markets": markets,
    }


def _generate_polls(
    chance: random.Random, intervals: tuple[int, ...]
) -> list[tuple[str | None, float, Decimal, Decimal]]:
    """Generate a (symbol, offset in seconds, mid price, price step) tuple for each poll."""
    polls = []
    for symbol, price in _PRICES.items():
        step = amount(price) * _STEP
        for midnight in _MIDNIGHT_OFFSETS:
            second, mid = midnight - 600, amount(price)
            while second < midnight + 600:
                polls.append((symbol, second + chance.choice(_JITTER), mid, step))
                second += chance.choice(intervals)
                mid += step * chance.choice((-2, -1, 0, 0, 1, 2))
    return polls


def _random_landing_metadata(chance: random.Random, second: float) -> dict:
    event_date = timestamp_at(second).date()
    return {
        "landed_at": timestamp_at(second + chance.choice(_LANDING_DELAYS)),
        "transaction_date": chance.choice(
            (event_date,) * 8 + (event_date + timedelta(days=1), None)
        ),
    }


def _inject_faults(chance: random.Random, row: dict, faults: dict[str, tuple]) -> dict:
    return row | {
        column: chance.choice(values)
        for column, values in faults.items()
        if chance.random() < 0.03
    }


def _generate_book_levels(chance: random.Random) -> list[dict]:
    bad_amounts = (None, amount(0), amount(-1), amount("0.00000001"))
    faults = {
        "price": bad_amounts,
        "size": bad_amounts,
        "side": ("BUY", "sell ", "", None),
        "book_time": (None,),
    }
    rows, poll_ids = [], count()
    for symbol, second, mid, step in _generate_polls(chance, _POLL_INTERVALS):
        # Convert target notionals to level sizes at the market's initial price.
        sizes = [
            round(notional / (step / _STEP), 8)
            for notional in (900, 10_000, 60_000, 100_000, 150_000, 700_000)
        ]
        snapshot = [
            _inject_faults(
                chance,
                book_level(
                    second,
                    side,
                    mid + sign * step * steps,
                    chance.choice(sizes),
                    symbol,
                ),
                faults,
            )
            for side, sign in (("buy", -1), ("sell", 1))
            for steps in chance.choices(
                (-1, 0, 1, 1, 1, 1, 2, 2, 2, 3, 3, 5, 5, 10, 11), k=chance.randrange(7)
            )
        ]
        for _ in range(chance.choice((1, 1, 1, 1, 2))):
            poll_fields = {
                "poll_id": next(poll_ids),
                "total_orders": chance.choice((1, 3, 0, None)),
            }
            poll_fields |= _random_landing_metadata(chance, second)
            rows += [row | poll_fields for row in snapshot] * chance.choice(
                (1, 1, 1, 1, 3)
            )
    tiny_notional_rows = [
        book_level(7_200, side, "0.00000001", "0.00000001") for side in ("buy", "sell")
    ]
    return rows + tiny_notional_rows


def _generate_ticks(chance: random.Random) -> list[dict]:
    bad_amounts = (None, amount(0), amount(-1))
    faults = dict.fromkeys(("price", "size", "bid", "ask", "volume"), bad_amounts)
    faults |= {
        "time": (None,),
        "trade_id": (None, "", "n/a", "-5", "12\n", "007", "7", "9" * 18, "9" * 19),
    }
    polls = _generate_polls(chance, (0, 5, 10, 10, 15, 15, 20, 30, 30, 60, 150))
    rows = []
    for poll_id, (symbol, second, mid, step) in zip(
        chance.sample(range(len(polls)), len(polls)), polls
    ):
        values = {
            "poll_id": poll_id,
            "trade_id": str(2**20 + int(second) // 12),
            "size": chance.choice((1, "0.33333333", 25)),
            "bid": mid - step * chance.choice((-1, 0, 1, 2)),
            "volume": chance.randrange(1_000),
        }
        row = _inject_faults(
            chance,
            tick(
                second,
                mid,
                symbol,
                **values,
                **_random_landing_metadata(chance, second),
            ),
            faults,
        )
        rows += [row] * chance.choice((1, 1, 1, 2))
    extreme_prices = ("999999999999.99999999", "0.00000001", "999999999999.99999999")
    pre_epoch_ticks = [
        tick(30 * step - 21_000 * _DAY, price, "x},y")
        for step, price in enumerate(extreme_prices)
    ]
    return rows + pre_epoch_ticks


def _random_book_body(chance: random.Random) -> dict:
    def random_entry():
        items = [
            chance.choice(_AMOUNT_TEXTS),
            chance.choice(_AMOUNT_TEXTS),
            chance.choice((1, "2", "many", 2**31)),
        ]
        return chance.choice(
            (["50000.5", "3", 2],) * 6
            + (items, items, items[:2], [*items, 1], "5", None, {})
        )

    def random_side():
        return chance.choice(
            ([random_entry() for _ in range(chance.choice((0, 3, 55)))],) * 6
            + (None, "none", {"a": 1})
        )

    return book_body(bids=random_side(), asks=random_side())


def _random_ticker_body(chance: random.Random) -> dict:
    overrides = {
        chance.choice(
            ("ask", "bid", "volume", "price", "size", "rfq_volume")
        ): chance.choice(_AMOUNT_TEXTS)
    }
    trade_id = chance.choice((42, 42, "007", -3, 2**63 - 1, 2**63, "t-9", 1.5, None))
    return ticker_body(trade_id=trade_id, **overrides)


def _generate_responses(chance: random.Random, make_body) -> list[dict]:
    rows = []
    for response_id in range(200):
        body = make_body(chance)
        body |= chance.choice(({}, {}, {"time": chance.choice(_TIME_TEXTS)}))
        body |= chance.choice(
            (
                {},
                {},
                {"Price": "1"},
                {"größe": None, "a.b": {"tags": ["x", 1.5]}},
                {"": False},
            )
        )
        if chance.random() < 0.1:
            del body[chance.choice(list(body))]
        body_json = json.dumps(
            dict(chance.sample(list(body.items()), len(body))),
            indent=chance.choice((None, 1)),
        )
        rows.append(
            response(
                (
                    _MALFORMED_BODIES[response_id % len(_MALFORMED_BODIES)]
                    if response_id < 30
                    else body_json
                ),
                response_id,
                symbol=chance.choice(list(_PRICES)),
                status_code=chance.choice((200,) * 10 + (429, None)),
                second=chance.choice(_MIDNIGHT_OFFSETS) + chance.choice((-1, 0, 45)),
            )
        )
    return rows
