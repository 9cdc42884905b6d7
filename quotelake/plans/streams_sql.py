"""DuckDB reference SQL that computes each streaming query's expected final output from the static tables."""

from quotelake.plans.charts_sql import REQUESTED_TICKERS, historical_series
from quotelake.plans.inputs_sql import (
    BEST_QUOTES,
    DATED_QUOTES,
    DELIVERED_QUOTES,
    METRIC_COLUMNS,
    MINUTE_MEANS,
    STORABLE_LINES,
    STORED_QUOTES,
    as_double,
    as_json,
    validate_records,
    day_bars,
    has_price,
    to_usd_quotes,
    to_pacific_time,
)

STREAM_INGEST_RAW = f"""
SELECT *, CAST(arrived_at AS DATE) AS ingest_date FROM stream_records WHERE {has_price("payload")}"""

STREAM_INGEST_PROCESSED = f"""
SELECT ticker || strftime(rate_time, '/%Y/%m/%d') AS folder, ticker,
       date_trunc('minute', rate_time) AS quote_minute, bid, ask
FROM {DELIVERED_QUOTES}"""

STREAM_TWO_CONSUMERS = f"""
SELECT CAST(arrived_at AS DATE) AS ingest_date, count(*) AS delivered,
       count(*) FILTER ({has_price("payload")}) AS archived,
       count(*) FILTER (reason IS NULL) AS processed, count(reason) AS rejected
FROM {validate_records("stream_records")} GROUP BY 1"""

POLLS_TO_DAILY_TABLE = f"""
WITH records AS (SELECT response_text AS payload FROM poll_responses),
lines AS (SELECT ticker, date_trunc('minute', rate_time) AS rate_time, bid, ask FROM {to_usd_quotes("records")})
SELECT * FROM {day_bars("lines", "lower(ticker)")}"""

STREAM_TO_DAILY_TABLE = f"SELECT * FROM {day_bars(DELIVERED_QUOTES)}"

STREAM_DAILY_METRICS = f"SELECT * FROM {day_bars(STORED_QUOTES)}"

STREAM_DEDUP = f"SELECT DISTINCT ticker, rate_time, bid, ask FROM {STORED_QUOTES}"

STREAM_MINUTE_MEANS = (
    f"SELECT ticker, quote_minute, bid, ask, row_count FROM {MINUTE_MEANS}"
)

STREAM_LATEST_QUOTES = f"""
SELECT ticker, display_name, rate_time, bid, ask FROM {BEST_QUOTES} LEFT JOIN instruments USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY rate_time DESC, display_name) = 1"""

STREAM_SLIDING_24H = f"""
SELECT ticker, date_trunc('hour', rate_time) - to_hours(age) AS window_start, count(*) AS row_count,
       max(bid) AS max_bid, min(bid) AS min_bid, avg((bid + ask) / 2) AS mean_mid
FROM (SELECT *, unnest(range(24)) AS age FROM {STORED_QUOTES}) GROUP BY ALL"""

STREAM_CROSS_RATES = f"""
WITH mids AS {MINUTE_MEANS}
SELECT own.ticker, quote_minute, own.mid AS usd_mid, own.mid / euro.mid AS euro_rate
FROM mids AS own JOIN mids AS euro USING (quote_minute) WHERE own.ticker <> 'EUR' AND euro.ticker = 'EUR'"""

STREAM_RANGE_BREAKOUTS = f"""
WITH limits AS (
    SELECT upper(ticker) AS ticker, trade_date + 1 AS trade_date,
           {as_double("max(max_bid) FILTER (max_bid > 0)")} AS high,
           {as_double("min(min_bid) FILTER (min_bid > 0)")} AS low
    FROM daily_history GROUP BY 1, 2),
tested AS (SELECT * FROM (SELECT * REPLACE (upper(ticker) AS ticker) FROM {DATED_QUOTES})
           JOIN limits USING (ticker, trade_date))
SELECT ticker, trade_date, 'up' AS direction, high AS limit_price,
       min(rate_time) AS first_time, max(bid) AS furthest_bid
FROM tested WHERE bid > 1.0005e0 * high GROUP BY ALL
UNION ALL
SELECT ticker, trade_date, 'down', low, min(rate_time), min(bid) FROM tested WHERE bid < 0.9995e0 * low GROUP BY ALL"""

STREAM_QUOTE_SESSIONS = f"""
WITH marked AS (
    SELECT *, rate_time > lag(rate_time) OVER (PARTITION BY ticker ORDER BY rate_time) + INTERVAL 30 MINUTE AS opens
    FROM {STORED_QUOTES}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY rate_time) AS session FROM marked)
SELECT ticker, min(rate_time) AS session_start, max(rate_time) AS session_end, count(*) AS row_count,
       min(bid) AS min_bid, max(bid) AS max_bid
FROM numbered GROUP BY ticker, session"""

STREAM_POLL_HEALTH = f"""
SELECT pair, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls, count(*) FILTER (is_priced) AS priced,
       count(*) FILTER (has_code AND NOT is_priced) AS refused,
       count(*) FILTER (NOT has_code AND NOT is_priced) AS broken
FROM (SELECT *, {has_price("response_text")} AS is_priced,
             coalesce(json_type({as_json("response_text")}, '$.code') <> 'NULL', false) AS has_code
      FROM poll_responses)
GROUP BY ALL"""

STREAM_TO_HISTORY_CHART = f"""
WITH delivered AS {day_bars(DELIVERED_QUOTES)},
merged AS (
    SELECT * FROM (SELECT upper(ticker) AS ticker, trade_date, {METRIC_COLUMNS} FROM daily_history)
    ANTI JOIN delivered USING (ticker, trade_date)
    UNION ALL FROM delivered)
{historical_series("merged")}"""

STREAM_TO_24H_CHART = f"""
SELECT request_id, ticker, utc_minute, {to_pacific_time("utc_minute")} AS local_minute, avg(bid) AS bid, avg(ask) AS ask
FROM {REQUESTED_TICKERS}
JOIN (SELECT *, date_trunc('minute', rate_time) AS utc_minute FROM {DELIVERED_QUOTES}) USING (ticker)
WHERE chart = 'last_24h' AND arrived_at <= requested_at
  AND utc_minute > requested_at - INTERVAL 24 HOUR AND utc_minute <= requested_at
GROUP BY request_id, ticker, utc_minute"""

STREAM_APPEND_DAY_FILES = f"""
SELECT object_key, count(*) AS line_count, count(bid) AS added_lines, avg(bid) AS added_bid, avg(ask) AS added_ask,
       1 AS file_count
FROM (SELECT ticker || strftime(rate_time, '/%Y/%m/%d/TODAYS-DATA.csv') AS object_key, bid, ask FROM {DELIVERED_QUOTES}
      UNION ALL SELECT object_key, NULL, NULL FROM {STORABLE_LINES})
GROUP BY object_key"""

STREAM_POLL_DELIVERY = f"""
WITH answers AS (SELECT response_id, response_text AS payload FROM poll_responses)
SELECT response_id, pair AS instrument, rate_time, count(DISTINCT sequence_number) AS record_count,
       min(arrived_at) AS first_arrival
FROM {to_usd_quotes("answers")} LEFT JOIN {DELIVERED_QUOTES} USING (pair, rate_time, quoted_bid, quoted_ask)
GROUP BY response_id, pair, rate_time"""
