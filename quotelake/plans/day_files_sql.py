"""Reference DuckDB SQL for the CSV store queries."""

from quotelake.functions.prices import METRICS
from quotelake.plans.inputs_sql import (
    CSV_QUOTES,
    METRIC_COLUMNS,
    PARSED_LINES,
    STORABLE_LINES,
    aggregate_bars,
    day_bars,
    to_pacific_time,
)

READ_QUOTES_CSV = f"""
SELECT object_key, if(good, ticker, NULL) AS ticker, if(good, rate_time, NULL) AS quote_minute,
       if(good, bid, NULL) AS bid, if(good, ask, NULL) AS ask, if(good, NULL, csv_line) AS corrupt_line
FROM {PARSED_LINES} WHERE csv_line <> ''"""

MINUTE_MEAN = f"""
SELECT ticker, rate_time AS utc_minute, {to_pacific_time("rate_time")} AS local_minute,
       avg(bid) AS bid, avg(ask) AS ask, count(*) AS line_count
FROM {CSV_QUOTES} GROUP BY ticker, rate_time"""

DAILY_METRICS_YESTERDAY = f"""
WITH yesterday AS (SELECT * FROM {CSV_QUOTES} WHERE regexp_full_match(object_key, '[^/]+/2015/11/03/[^/]+'))
SELECT ticker, DATE '2015-11-03' AS trade_date, {METRIC_COLUMNS} FROM {aggregate_bars("yesterday", "ticker")}"""

DAILY_METRICS_BACKFILL = f"""
SELECT * FROM {day_bars(CSV_QUOTES)}
JOIN (SELECT ticker, CAST(rate_time AS DATE) AS trade_date, count(*) AS line_count FROM {CSV_QUOTES} GROUP BY ALL)
USING (ticker, trade_date)"""

COMPACT_QUOTE_FILES = f"""
SELECT object_key, count(*) AS lines_read, count(*) FILTER (NOT good) AS bad_lines,
       count(*) FILTER (good) - count(DISTINCT csv_line) FILTER (good) AS repeats_dropped,
       count(DISTINCT csv_line) FILTER (good) AS lines_kept,
       min(rate_time) FILTER (good) AS first_minute, max(rate_time) FILTER (good) AS last_minute
FROM {PARSED_LINES} GROUP BY object_key"""

RETIRE_DAY_FILES = f"""
WITH files AS (
    SELECT object_key, lower(split_part(object_key, '/', 1)) AS ticker, count(*) AS lines,
           regexp_extract(object_key, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/[^/]+$', 1) AS folders,
           if(folders LIKE '0000%', NULL, CAST(try_strptime(folders, '%Y/%m/%d') AS DATE)) AS file_date
    FROM {STORABLE_LINES} GROUP BY object_key),
loaded AS (
    SELECT DISTINCT lower(ticker) AS ticker, trade_date AS file_date, true AS is_loaded
    FROM daily_history WHERE {" AND ".join(f"{metric} > 0" for metric in METRICS)})
SELECT object_key, file_date,
       CASE WHEN file_date IS NULL THEN 'unknown' WHEN file_date >= DATE '2015-11-03' THEN 'recent'
            WHEN is_loaded THEN 'retired' ELSE 'not_loaded' END AS outcome,
       if(outcome = 'retired', 0, lines) AS live_lines, lines - live_lines AS cold_lines
FROM files LEFT JOIN loaded USING (ticker, file_date)"""
