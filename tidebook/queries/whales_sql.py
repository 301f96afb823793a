"""Reference SQL for ``whales``."""

from tidebook.queries.inputs_sql import (
    LEVELS,
    PRICED_TICKS,
    SNAPSHOTS,
    TIMESTAMPED_SILVER,
    truncate_significant_digits,
)

_WHALES = f"(SELECT * FROM {TIMESTAMPED_SILVER} WHERE notional_value > 100000)"
_WALLS = f"(SELECT * FROM {LEVELS} JOIN {SNAPSHOTS} USING (symbol, book_time) WHERE notional > 100000)"
_LARGEST_LEVELS = f"""(
    SELECT * FROM {LEVELS}
    QUALIFY row_number() OVER (PARTITION BY symbol, book_time, side ORDER BY notional DESC, level_rank) = 1)"""

WHALE_WALLS = f"""
SELECT symbol, book_time, side, price, size, total_orders, notional_value,
    notional_value / sum(notional_value) OVER (PARTITION BY symbol, book_time, side) AS side_share
FROM {TIMESTAMPED_SILVER} QUALIFY notional_value > 100000
"""

WHALE_LEADERBOARD = f"""
WITH prices AS (
    SELECT book_time::DATE AS book_date, symbol, side, price, max(notional_value) AS peak_notional,
        first(book_time ORDER BY notional_value DESC, book_time) AS peak_time,
        count(DISTINCT book_time) AS sightings
    FROM {_WHALES} GROUP BY ALL
)
SELECT book_date, symbol,
    row_number() OVER (PARTITION BY book_date, symbol ORDER BY peak_notional DESC, peak_time, side, price)::INT
        AS place,
    side, price, peak_notional, peak_time, sightings
FROM prices QUALIFY place <= 10
"""

WHALE_WALL_LIFETIMES = f"""
WITH marked AS (
    SELECT *, lag(book_time) OVER (PARTITION BY symbol, side, price ORDER BY book_time) = previous_time
        AND book_time <= previous_time + INTERVAL 120 SECOND AS continues
    FROM {_WALLS}
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY symbol, side, price ORDER BY book_time) AS run FROM marked
)
SELECT symbol, side, price, min(book_time) AS first_seen, max(book_time) AS last_seen,
    count(*) AS snapshots, max(notional) AS peak_notional
FROM numbered GROUP BY symbol, side, price, run
"""

WHALE_WALL_OUTCOMES = f"""
WITH fates AS (
    SELECT wall.symbol, wall.book_time, wall.side, wall.notional,
        CASE WHEN count(later.price) = 0 THEN 'unknown'
            WHEN bool_or(later.price = wall.price AND later.notional > 100000) THEN 'held'
            WHEN bool_or(later.price = wall.price) THEN 'shrunk'
            WHEN bool_and((later.price < wall.price) = (wall.side = 'buy')) THEN 'broken'
            WHEN bool_and((later.price > wall.price) = (wall.side = 'buy')) THEN 'out_of_view'
            ELSE 'pulled' END AS outcome
    FROM {_WALLS} wall LEFT JOIN {LEVELS} later
        ON later.symbol = wall.symbol AND later.side = wall.side AND later.book_time = wall.next_time
        AND later.book_time <= wall.book_time + INTERVAL 120 SECOND
    GROUP BY wall.symbol, wall.book_time, wall.side, wall.price, wall.notional
)
SELECT symbol, book_time::DATE AS book_date, side, outcome, count(*) AS walls, sum(notional) AS total_notional
FROM fates GROUP BY ALL
"""

WHALE_WALL_TRACKS = f"""
WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT symbol, side, size, book_time, price FROM {_WHALES})
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM sightings a JOIN sightings b USING (symbol, side, size)
    WHERE abs(epoch_us(a.book_time) - epoch_us(b.book_time)) <= 60000000
        AND greatest(a.price, b.price) <= least(a.price, b.price) * 1.005
), reachable AS (
    SELECT id, id AS origin FROM sightings
    UNION
    SELECT other, origin FROM reachable JOIN links USING (id) WHERE other > origin
)
SELECT symbol, side, size, min(book_time) AS first_seen, first(price ORDER BY book_time, price) AS first_price,
    max(book_time) AS last_seen, min(price) AS low_price, max(price) AS high_price, count(*) AS sightings
FROM sightings JOIN (SELECT id, min(origin) AS track FROM reachable GROUP BY id) USING (id)
GROUP BY symbol, side, size, track
"""

SUPPORT_RESISTANCE = f"""
WITH snapshots AS (
    SELECT symbol, book_time,
        max(price) FILTER (side = 'buy') AS support_price, max(notional) FILTER (side = 'buy') AS support_notional,
        max(price) FILTER (side = 'sell') AS resistance_price,
        max(notional) FILTER (side = 'sell') AS resistance_notional
    FROM {_LARGEST_LEVELS} GROUP BY ALL
)
SELECT *, support_price - lag(support_price) OVER series AS support_shift,
    resistance_price - lag(resistance_price) OVER series AS resistance_shift
FROM snapshots WINDOW series AS (PARTITION BY symbol ORDER BY book_time)
"""

SUPPORT_RESISTANCE_ZONES = f"""
WITH zones AS (
    SELECT symbol, book_time::DATE AS book_date, side, {truncate_significant_digits("price", 3)} AS zone_price,
        count(*) AS votes, sum(notional) AS total_notional, min(book_time) AS first_seen, max(book_time) AS last_seen
    FROM {_LARGEST_LEVELS} GROUP BY ALL
)
SELECT symbol, book_date, side,
    row_number() OVER (PARTITION BY symbol, book_date, side ORDER BY votes DESC, total_notional DESC, zone_price)::INT
        AS place,
    zone_price, votes, total_notional, first_seen, last_seen
FROM zones QUALIFY place <= 3
"""

SUPPORT_RESISTANCE_BREAKOUTS = f"""
WITH tests AS (
    SELECT heavy.symbol, book_time, side, heavy.price AS level_price, time, poll_id, tick.price AS trade_price,
        if(side = 'buy', tick.price < heavy.price, tick.price > heavy.price) AS breaks
    FROM {_LARGEST_LEVELS} heavy LEFT JOIN {PRICED_TICKS} tick
        ON tick.symbol = heavy.symbol AND time > book_time AND time <= book_time + INTERVAL 120 SECOND
)
SELECT symbol, book_time, side, level_price,
    CASE bool_or(breaks) WHEN true THEN 'broken' WHEN false THEN 'held' ELSE 'no_trades' END AS outcome,
    min(time) FILTER (breaks) AS break_time,
    first(trade_price ORDER BY time, poll_id) FILTER (breaks) AS break_price
FROM tests GROUP BY symbol, book_time, side, level_price
"""
