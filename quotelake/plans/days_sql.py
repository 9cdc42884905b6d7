"""Reference DuckDB SQL for the daily aggregation queries."""

from quotelake.functions.prices import METRICS
from quotelake.plans.inputs_sql import (
    BEST_QUOTES,
    DATED_QUOTES,
    METRIC_COLUMNS,
    STORED_QUOTES,
    aggregate_bars,
    day_bars,
    to_pacific_time,
)

DAILY_METRICS = f"SELECT * FROM {day_bars(STORED_QUOTES)}"

PACIFIC_DAY_METRICS = f"""
WITH quotes AS (SELECT *, CAST({to_pacific_time("rate_time")} AS DATE) AS local_date FROM {STORED_QUOTES})
SELECT * FROM {aggregate_bars("quotes", "ticker, local_date")}"""

DAILY_EXTREMES = f"""
SELECT ticker, trade_date, side, max(price) AS max_price, first(rate_time ORDER BY price DESC, rate_time) AS max_time,
       min(price) AS min_price, first(rate_time ORDER BY price, rate_time) AS min_time
FROM {DATED_QUOTES} UNPIVOT (price FOR side IN (bid, ask)) GROUP BY ALL"""

MIDNIGHT_PRICES = f"""
WITH quotes AS {BEST_QUOTES}, days AS (SELECT DISTINCT ticker, trade_date FROM {DATED_QUOTES})
SELECT days.ticker, trade_date, opening.rate_time AS open_time, opening.bid AS open_bid, opening.ask AS open_ask,
       closing.rate_time AS close_time, closing.bid AS close_bid, closing.ask AS close_ask
FROM days
ASOF LEFT JOIN quotes AS opening ON opening.ticker = days.ticker AND opening.rate_time <= CAST(trade_date AS TIMESTAMP)
ASOF JOIN quotes AS closing ON closing.ticker = days.ticker AND closing.rate_time < CAST(trade_date + 1 AS TIMESTAMP)"""

DAILY_TIME_WEIGHTED_PRICE = f"""
WITH points AS (SELECT ticker, trade_date, rate_time, max((bid + ask) / 2) AS mid FROM {DATED_QUOTES} GROUP BY ALL),
standing AS (
    SELECT *, epoch_us(coalesce(lead(rate_time) OVER (PARTITION BY ticker, trade_date ORDER BY rate_time),
                                CAST(trade_date + 1 AS TIMESTAMP))) - epoch_us(rate_time) AS held
    FROM points)
SELECT ticker, trade_date, CAST(sum(held) AS BIGINT) AS held_micros, sum(mid * held) / sum(held) AS weighted_mid
FROM standing GROUP BY ALL"""

UPSERT_DAILY_HISTORY = f"""
WITH fresh AS {day_bars(STORED_QUOTES, "lower(ticker)")}
SELECT *, if(EXISTS (FROM daily_history AS old WHERE old.ticker = fresh.ticker AND old.trade_date = fresh.trade_date),
             'replaced', 'inserted') AS outcome
FROM fresh
UNION ALL
SELECT ticker, trade_date, {", ".join(f"CAST({metric} AS DOUBLE)" for metric in METRICS)}, 'kept'
FROM daily_history ANTI JOIN fresh USING (ticker, trade_date)"""

LATE_RECOMPUTE = f"""
WITH late AS (
    SELECT ticker, trade_date, count(*) AS late_rows, max(arrived_at) AS last_arrival
    FROM {DATED_QUOTES} WHERE CAST(arrived_at AS DATE) > trade_date GROUP BY ALL)
SELECT ticker, trade_date, late_rows, last_arrival, {METRIC_COLUMNS}
FROM late JOIN {day_bars(STORED_QUOTES)} USING (ticker, trade_date)"""
