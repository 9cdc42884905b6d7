"""DuckDB reference SQL for the intraday queries."""

from quotelake.plans.inputs_sql import (
    BEST_QUOTES,
    MINUTE_MEANS,
    MINUTE_PRICES,
    STORED_QUOTES,
    aggregate_bars,
)

QUOTES_BY_SIDE = """
SELECT ticker, rate_time, side, price FROM usd_quotes UNPIVOT (price FOR side IN (bid, ask))
WHERE rate_time IS NOT NULL AND price > 0 AND isfinite(price)"""

INTRADAY_BARS = f"""
WITH members AS (
    SELECT *, time_bucket(to_minutes(bar_minutes), rate_time) AS bar_start
    FROM (SELECT *, unnest([5, 15, 60]) AS bar_minutes FROM {STORED_QUOTES}))
SELECT * FROM {aggregate_bars("members", "ticker, bar_minutes, bar_start")}"""

MINUTE_GRID_FILL = f"""
WITH quoted AS {MINUTE_MEANS},
grid AS (
    SELECT ticker, unnest(generate_series(min(quote_minute), max(quote_minute), INTERVAL 1 MINUTE)) AS quote_minute
    FROM quoted GROUP BY ticker)
SELECT grid.ticker, grid.quote_minute, bid, ask,
       CAST(date_diff('minute', quoted.quote_minute, grid.quote_minute) AS INTEGER) AS age_minutes
FROM grid ASOF JOIN quoted ON grid.ticker = quoted.ticker AND grid.quote_minute >= quoted.quote_minute
WHERE age_minutes <= 10"""

ROLLING_24H_RANGE = f"""
WITH extremes AS (
    SELECT ticker, date_trunc('minute', rate_time) AS quote_minute, max(bid) AS high, min(bid) AS low
    FROM {STORED_QUOTES} GROUP BY ALL)
SELECT ticker, quote_minute, bid, max(high) OVER last_day AS max_bid, min(low) OVER last_day AS min_bid,
       CAST(count(*) OVER last_day AS INTEGER) AS minutes_quoted, bid / first_value(bid) OVER last_day AS change_ratio
FROM {MINUTE_PRICES} JOIN extremes USING (ticker, quote_minute)
WINDOW last_day AS (PARTITION BY ticker ORDER BY quote_minute RANGE INTERVAL 1439 MINUTE PRECEDING)"""

MINUTE_RETURNS = f"""(
    WITH prices AS {MINUTE_PRICES}
    SELECT later.ticker, later.quote_minute, CAST(later.quote_minute AS DATE) AS trade_date,
           ln(later.bid / earlier.bid) AS move
    FROM prices AS later JOIN prices AS earlier
      ON earlier.ticker = later.ticker AND earlier.quote_minute = later.quote_minute - INTERVAL 1 MINUTE)"""

REALIZED_VOLATILITY = f"""
SELECT ticker, trade_date, CAST(count(*) AS INTEGER) AS return_count, sqrt(sum(move * move)) AS volatility,
       max(abs(move)) AS largest_move
FROM {MINUTE_RETURNS} GROUP BY ALL"""

CROSS_RATES = f"""
WITH listed AS (SELECT * FROM {MINUTE_MEANS} WHERE ticker IN (SELECT ticker FROM instruments))
SELECT quote_minute, base.ticker AS base_ticker, counter.ticker AS counter_ticker, base.mid / counter.mid AS cross_rate
FROM listed AS base JOIN listed AS counter USING (quote_minute) WHERE base.ticker < counter.ticker"""

QUOTES_IN_EURO = f"""
WITH best AS {BEST_QUOTES},
matched AS (
    SELECT quotes.*, if(euro.rate_time >= quotes.rate_time - INTERVAL 5 MINUTE, euro.rate_time, NULL) AS euro_time,
           if(euro_time IS NULL, NULL, (euro.bid + euro.ask) / 2) AS euro_mid
    FROM (FROM best WHERE ticker <> 'EUR') AS quotes
    ASOF LEFT JOIN (FROM best WHERE ticker = 'EUR') AS euro ON quotes.rate_time >= euro.rate_time)
SELECT ticker, rate_time, euro_time, bid / euro_mid AS bid_eur, ask / euro_mid AS ask_eur FROM matched"""

SPREAD_BY_HOUR = f"""
SELECT ticker, hour_of_day, count(*) AS quote_count, avg(spread) AS mean_spread, median(spread) AS median_spread,
       max(spread) AS max_spread
FROM (SELECT ticker, CAST(hour(rate_time) AS INTEGER) AS hour_of_day,
             10000 * abs(ask - bid) / ((bid + ask) / 2) AS spread
      FROM (SELECT DISTINCT ticker, rate_time, bid, ask FROM {STORED_QUOTES}))
GROUP BY ALL"""

TRADING_RULE_BACKTEST = f"""
WITH minutes AS (
    FROM {BEST_QUOTES} QUALIFY rate_time = max(rate_time) OVER (PARTITION BY ticker, date_trunc('minute', rate_time))),
signals AS (
    SELECT *, CASE WHEN count(*) OVER earlier < lookback THEN NULL WHEN bid > max(bid) OVER earlier THEN 1
                   WHEN bid < min(bid) OVER earlier THEN -1 END AS signal
    FROM (SELECT *, unnest([15, 60, 240]) AS lookback FROM minutes)
    WINDOW earlier AS (
        PARTITION BY ticker, lookback ORDER BY rate_time ROWS BETWEEN lookback PRECEDING AND 1 PRECEDING)),
positions AS (
    SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER series, 0) AS held
    FROM signals WINDOW series AS (PARTITION BY ticker, lookback ORDER BY rate_time)),
steps AS (
    SELECT *, coalesce(lag(held) OVER series * ln(bid / lag(bid) OVER series), 0) AS gain,
           abs(held - lag(held, 1, 0) OVER series) AS change
    FROM positions WINDOW series AS (PARTITION BY ticker, lookback ORDER BY rate_time)),
days AS (
    SELECT ticker, lookback, CAST(rate_time AS DATE) AS trade_date, CAST(count(*) FILTER (change > 0) AS INT) AS trades,
           arg_max(held, rate_time) AS end_position, sum(gain) AS gains, sum(change * abs(ln(ask / bid)) / 2) AS costs
    FROM steps GROUP BY ALL)
SELECT ticker, lookback, trade_date, trades, end_position, exp(sum(gains) OVER so_far) AS gross_value,
       exp(sum(gains - costs) OVER so_far) AS net_value
FROM days WINDOW so_far AS (PARTITION BY ticker, lookback ORDER BY trade_date)"""
