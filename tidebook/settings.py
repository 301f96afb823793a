"""Default business settings. Functions that use a setting accept an argument to override it."""

from datetime import timedelta
from decimal import Decimal
from typing import NamedTuple


class PriceBand(NamedTuple):
    """The plausible price range for a market, with inclusive bounds."""

    symbol: str
    low: Decimal
    high: Decimal


# Markets accepted into the silver layer by default, with their plausible price ranges in dollars.
CORE_BANDS = (
    PriceBand("BTC-USD", Decimal("10000"), Decimal("1000000")),
    PriceBand("ETH-USD", Decimal("500"), Decimal("10000")),
    PriceBand("ADA-USD", Decimal("0.1"), Decimal("5")),
    PriceBand("SOL-USD", Decimal("5"), Decimal("1000")),
    PriceBand("DOGE-USD", Decimal("0.01"), Decimal("1.5")),
)
CORE_SYMBOLS = tuple(band.symbol for band in CORE_BANDS)

# A level is a whale when its notional, in dollars, is strictly above this threshold.
WHALE_NOTIONAL = 100_000

# Number of entries kept from each side of an order-book response.
BOOK_DEPTH = 50

# Duration of a gold aggregation window, which is also the dashboard refresh interval.
WINDOW_SECONDS = 30

# History shown on a dashboard.
DASHBOARD_LOOKBACK = timedelta(days=1)

# A gap longer than this is treated as an outage, and snapshots are not compared across it.
SNAPSHOT_GAP_SECONDS = 120

# How long after a snapshot trades are checked for a breakout through its levels.
BREAKOUT_SECONDS = 120
