"""DuckDB reference SQL defining the expected results of the daily history time series queries."""

from quotelake.functions.prices import METRICS
from quotelake.plans.inputs_sql import closes, returns

PERIOD_BARS = f"""
WITH members AS (
    SELECT *, CAST(date_trunc(period_kind, trade_date) AS DATE) AS period_start,
           min(trade_date) OVER period AS first_date, max(trade_date) OVER period AS last_date
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_kind
          FROM (SELECT DISTINCT * FROM daily_history WHERE {" AND ".join(f"{metric} > 0" for metric in METRICS)}))
    WINDOW period AS (PARTITION BY ticker, period_kind, date_trunc(period_kind, trade_date)))
SELECT ticker, period_kind, period_start,
       avg(open_bid) FILTER (trade_date = first_date) AS open_bid,
       avg(open_ask) FILTER (trade_date = first_date) AS open_ask,
       CAST(max(max_bid) AS DOUBLE) AS max_bid, CAST(max(max_ask) AS DOUBLE) AS max_ask,
       CAST(min(min_bid) AS DOUBLE) AS min_bid, CAST(min(min_ask) AS DOUBLE) AS min_ask,
       avg(close_bid) FILTER (trade_date = last_date) AS close_bid,
       avg(close_ask) FILTER (trade_date = last_date) AS close_ask,
       CAST(count(DISTINCT trade_date) AS INTEGER) AS day_count
FROM members GROUP BY ticker, period_kind, period_start"""

DAILY_RETURNS = f"""
SELECT *, lag(trade_date) OVER series AS previous_date, ln(close_bid / lag(close_bid) OVER series) AS log_return,
       100 * close_bid / first_value(close_bid) OVER series AS rebased
FROM {closes()} WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)"""

MOVING_AVERAGE_BANDS = f"""
SELECT *, CAST(count(*) OVER recent AS INTEGER) AS close_count, avg(close_bid) OVER recent AS moving_mean,
       moving_mean + 2 * stddev_pop(close_bid) OVER recent AS upper_band,
       moving_mean - 2 * stddev_pop(close_bid) OVER recent AS lower_band
FROM {closes()} WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)"""

EXPONENTIAL_TREND = f"""
SELECT ticker, trade_date, close_bid,
       list_reduce(so_far, lambda mean, close: mean + 2 / 13 * (close - mean)) AS fast_mean,
       list_reduce(so_far, lambda mean, close: mean + 2 / 27 * (close - mean)) AS slow_mean
FROM (SELECT *, list(close_bid) OVER (PARTITION BY ticker ORDER BY trade_date) AS so_far FROM {closes()})"""

MAX_DRAWDOWN = f"""
WITH closes AS {closes()},
troughs AS (
    SELECT * FROM (SELECT ticker, trade_date AS trough_date, close_bid / max(close_bid) OVER series AS trough_ratio,
                          max(close_bid) OVER series AS peak
                   FROM closes WINDOW series AS (PARTITION BY ticker ORDER BY trade_date))
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trough_ratio, trough_date) = 1)
SELECT ticker, trough_ratio, min(trade_date) FILTER (close_bid = peak) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND close_bid >= peak) AS recovery_date
FROM troughs JOIN closes USING (ticker) GROUP BY ticker, trough_ratio, trough_date"""

TOP_MOVERS = f"""
SELECT trade_date,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY abs(log_return) DESC, ticker) AS INTEGER) AS place,
       ticker, log_return
FROM {returns()} QUALIFY place <= 5"""

DOLLAR_INDEX = f"""
SELECT trade_date, CAST(count(*) AS INTEGER) AS member_count,
       100 * exp(-sum(avg(log_return)) OVER (ORDER BY trade_date)) AS index_level
FROM {returns("upper(ticker)")} WHERE ticker IN (SELECT ticker FROM instruments) GROUP BY trade_date"""

RETURN_CORRELATIONS = f"""
WITH moves AS {returns("upper(ticker)")}
SELECT own.ticker, listed.ticker AS listed_ticker, CAST(count(*) AS INTEGER) AS common_days,
       corr(own.log_return, listed.log_return) AS correlation, regr_slope(own.log_return, listed.log_return) AS beta
FROM moves AS own JOIN moves AS listed USING (trade_date)
WHERE own.ticker <> listed.ticker AND listed.ticker IN (SELECT ticker FROM instruments)
GROUP BY 1, 2 HAVING count(*) >= 10 AND count(DISTINCT own.log_return) > 1 AND count(DISTINCT listed.log_return) > 1"""

VALUE_AT_RISK = f"""
WITH losses AS (
    SELECT ticker, trade_date, 1 - close_bid / lag(close_bid) OVER (PARTITION BY ticker ORDER BY trade_date) AS loss
    FROM {closes()} QUALIFY loss IS NOT NULL),
tails AS (
    SELECT *, list(loss) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
              AS earlier
    FROM losses)
SELECT ticker, trade_date, loss, CAST(len(earlier) AS INT) AS window_days, worst[-1] AS value_at_risk,
       list_avg(worst) AS expected_shortfall, loss - worst[-1] > 1e-12 AS breached
FROM (SELECT *, list_reverse_sort(earlier)[1:(len(earlier) + 19) // 20] AS worst FROM tails WHERE len(earlier) >= 20)"""

SIMILAR_PRICE_PATTERNS = f"""
WITH stretches AS (
    SELECT ticker, trade_date, list(log_return) OVER ten AS moves, min(trade_date) OVER ten AS first_date,
           lead(log_return) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_return
    FROM {returns("upper(ticker)")}
    WINDOW ten AS (PARTITION BY ticker ORDER BY trade_date ROWS 9 PRECEDING) QUALIFY len(moves) = 10),
patterns AS (
    FROM stretches WHERE ticker IN (SELECT ticker FROM instruments)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)),
candidates AS (
    SELECT patterns.ticker AS listed_ticker, stretches.ticker AS match_ticker, stretches.trade_date AS match_end,
           list_distance(patterns.moves, stretches.moves) AS distance, stretches.next_return
    FROM patterns JOIN stretches ON stretches.trade_date < patterns.first_date)
SELECT listed_ticker,
       CAST(row_number() OVER (PARTITION BY listed_ticker ORDER BY distance, match_end, match_ticker) AS INT) AS place,
       match_ticker, match_end, distance, next_return
FROM candidates QUALIFY place <= 5"""
