"""DuckDB reference SQL for the data quality checks on the quote feed and the daily table."""

from quotelake.functions.prices import METRICS
from quotelake.plans.inputs_sql import (
    BEST_QUOTES,
    HIGHEST_BIDS,
    IS_USABLE,
    METRIC_COLUMNS,
    STORED_QUOTES,
    day_bars,
)

MINUTE_COVERAGE = f"""
WITH marked AS (
    SELECT *, CAST(rate_time AS DATE) AS trade_date, {IS_USABLE} IS TRUE AS usable,
           count(DISTINCT (bid, ask)) FILTER (usable) OVER (PARTITION BY ticker, rate_time) AS prices
    FROM usd_quotes WHERE rate_time IS NOT NULL)
SELECT ticker, trade_date, count(*) AS row_count, count(*) FILTER (NOT usable) AS unusable_rows,
       count(DISTINCT (rate_time, bid, ask)) FILTER (usable) AS quote_count,
       count(DISTINCT rate_time) FILTER (prices > 1) AS conflicting_times,
       CAST(count(DISTINCT date_trunc('minute', rate_time)) FILTER (usable) AS INTEGER) AS minutes_covered
FROM marked GROUP BY ticker, trade_date"""

QUOTE_GAPS = f"""
SELECT ticker, lag(rate_time) OVER series AS gap_start, rate_time AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       lag(bid) OVER series AS bid_before, bid AS bid_after
FROM {HIGHEST_BIDS} WINDOW series AS (PARTITION BY ticker ORDER BY rate_time)
QUALIFY gap_end > gap_start + INTERVAL 15 MINUTE"""

STALE_PRICE_RUNS = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY rate_time)
              - row_number() OVER (PARTITION BY ticker, bid, ask ORDER BY rate_time) AS island
    FROM {BEST_QUOTES})
SELECT ticker, min(rate_time) AS run_start, max(rate_time) AS run_end, count(*) AS quote_count, bid, ask
FROM islands GROUP BY ticker, bid, ask, island HAVING quote_count >= 3 AND run_end >= run_start + INTERVAL 10 MINUTE"""

PRICE_SPIKES = f"""
SELECT ticker, rate_time, bid, quantile_disc(bid, 0.5) OVER around AS median_bid,
       if(bid > median_bid, 'up', 'down') AS direction
FROM {HIGHEST_BIDS} WINDOW around AS (PARTITION BY ticker ORDER BY rate_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around = 11 AND (bid > 1.002e0 * median_bid OR bid < 0.998e0 * median_bid)"""

AUDIT_DAILY_HISTORY = f"""
WITH faults AS (
    SELECT ticker, trade_date, unnest([
        if({" OR ".join(f"{metric} IS NULL" for metric in METRICS)}, 'missing_price', NULL),
        if(least({METRIC_COLUMNS}) <= 0, 'not_positive', NULL),
        if(min_bid = max_bid AND min_ask = max_ask, 'min_equals_max', NULL),
        if(least(open_bid, close_bid) < min_bid OR greatest(open_bid, close_bid) > max_bid
           OR least(open_ask, close_ask) < min_ask OR greatest(open_ask, close_ask) > max_ask,
           'outside_range', NULL)]) AS problem
    FROM daily_history)
SELECT ticker, trade_date, problem, count(*) AS rows_hit FROM faults WHERE problem IS NOT NULL GROUP BY ALL
UNION ALL
SELECT ticker, trade_date, if(count(DISTINCT ({METRIC_COLUMNS})) = 1, 'repeated', 'conflicting'), count(*)
FROM daily_history GROUP BY ticker, trade_date HAVING count(*) > 1"""

REPAIRED_OPEN_CLOSE = ", ".join(
    f"least(greatest(coalesce(avg(price) FILTER (metric = '{prefix}_{side}'), (min_{side} + max_{side}) / 2), "
    f"min_{side}), max_{side}) AS {prefix}_{side}"
    for prefix in ("open", "close")
    for side in ("bid", "ask")
)

REPAIR_DAILY_HISTORY = f"""
WITH prices AS (
    SELECT ticker, trade_date, metric, right(metric, 3) AS side, CAST(price AS DOUBLE) AS price
    FROM (SELECT DISTINCT * FROM daily_history) UNPIVOT (price FOR metric IN ({METRIC_COLUMNS})) WHERE price > 0),
repaired AS (
    SELECT ticker, trade_date,
           max(price) FILTER (side = 'bid') AS max_bid, max(price) FILTER (side = 'ask') AS max_ask,
           min(price) FILTER (side = 'bid') AS min_bid, min(price) FILTER (side = 'ask') AS min_ask, {REPAIRED_OPEN_CLOSE}
    FROM prices GROUP BY ticker, trade_date)
SELECT ticker, trade_date, {METRIC_COLUMNS}, stored_rows,
       CASE WHEN max_bid IS NULL OR max_ask IS NULL OR min_bid = max_bid AND min_ask = max_ask THEN 'beyond_repair'
            WHEN problems > 0 THEN 'repaired' ELSE 'sound' END AS outcome
FROM (SELECT ticker, trade_date, count(*) AS stored_rows FROM daily_history GROUP BY ALL)
LEFT JOIN (SELECT ticker, trade_date, count(*) AS problems FROM ({AUDIT_DAILY_HISTORY}) GROUP BY ALL)
USING (ticker, trade_date)
LEFT JOIN repaired USING (ticker, trade_date)"""

MISSING_DAILY_ROWS = """
WITH gaps AS (
    SELECT ticker, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) + 1 AS gap_start,
           trade_date - 1 AS gap_end
    FROM (SELECT DISTINCT ticker, trade_date FROM daily_history))
SELECT ticker, gap_start, gap_end, CAST(count(*) AS INTEGER) AS missing_weekdays
FROM (SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS missing FROM gaps)
WHERE isodow(missing) <= 5 GROUP BY ALL"""

_MISMATCH_COUNT = " + ".join(
    f"max(CAST(old.{metric} IS NULL "
    f"OR abs(CAST(old.{metric} AS DOUBLE) - fresh.{metric}) > 0.002 * fresh.{metric} AS INTEGER))"
    for metric in METRICS
)
RECONCILE_DAILY_HISTORY = f"""
WITH fresh AS {day_bars(STORED_QUOTES, "lower(ticker)")},
old AS (SELECT * REPLACE (lower(ticker) AS ticker) FROM daily_history
        WHERE trade_date IN (SELECT trade_date FROM fresh)),
compared AS (
    SELECT ticker, trade_date, count(old.ticker) AS stored_rows, count(fresh.ticker) > 0 AS has_quotes,
           if(stored_rows > 0 AND has_quotes, {_MISMATCH_COUNT}, NULL) AS differing
    FROM fresh FULL JOIN old USING (ticker, trade_date) GROUP BY 1, 2)
SELECT ticker, trade_date, stored_rows, differing,
       CASE WHEN stored_rows = 0 THEN 'not_stored' WHEN NOT has_quotes THEN 'no_quotes'
            WHEN differing = 0 THEN 'agrees' ELSE 'differs' END AS status
FROM compared"""
