"""Reference DuckDB SQL for the chart page queries."""

from quotelake.functions.prices import METRICS
from quotelake.plans.inputs_sql import (
    CSV_QUOTES,
    HIGHEST_BIDS,
    METRIC_COLUMNS,
    MINUTE_MEANS,
    STORED_QUOTES,
    to_pacific_time,
)


def parse_date(expr: str) -> str:
    whitespace = r"[ \t\n\v\f\r]+"
    date_pattern = "|".join(
        f"[0-9]{{4}}{sep}[0-9]{{1,2}}{sep}[0-9]{{1,2}}"
        for sep in ("/", "-", whitespace)
    )
    parsed = f"CAST(try_strptime(regexp_replace({expr}, '[^0-9]+', '-', 'g'), '%Y-%m-%d') AS DATE)"
    return f"CASE WHEN regexp_full_match({expr}, '{date_pattern}') AND NOT starts_with({expr}, '0000') THEN {parsed} END"


RESOLVED_REQUESTS = f"""(
    SELECT request_id, requested_at,
           CASE data_range WHEN 'historical' THEN 'historical' WHEN 'daily' THEN 'last_24h' END AS chart,
           nullif(upper(instrument_one), 'NO_THANKS') AS ticker_one,
           nullif(upper(instrument_two), 'NO_THANKS') AS ticker_two,
           {parse_date("start_date")} AS from_date, {parse_date("end_date")} AS to_date,
           coalesce(list_filter(values_to_show, lambda name, place:
               name IN {METRICS} AND list_position(values_to_show, name) = place), []) AS names
    FROM chart_requests)"""

REQUESTED_TICKERS = f"(SELECT *, unnest(list_distinct([ticker_one, ticker_two])) AS ticker FROM {RESOLVED_REQUESTS})"


def unpivot_metrics(daily_table: str) -> str:
    return f"""(
    SELECT upper(ticker) AS ticker, trade_date, metric, CAST(price AS DOUBLE) AS price
    FROM {daily_table} UNPIVOT INCLUDE NULLS (price FOR metric IN ({METRIC_COLUMNS})))"""


def historical_series(daily_table: str) -> str:
    return f"""
SELECT request_id, ticker || '_' || metric AS series, trade_date, price
FROM (SELECT *, unnest(names) AS metric FROM {REQUESTED_TICKERS} WHERE chart = 'historical')
JOIN {unpivot_metrics(daily_table)} USING (ticker, metric)
WHERE trade_date BETWEEN coalesce(from_date, trade_date) AND coalesce(to_date, trade_date)"""


STORED_VALUES = unpivot_metrics("daily_history")

ROUTE_CHART_REQUESTS = f"""
SELECT request_id, chart, ticker_one, ticker_two,
       (ticker_one IS NULL OR ticker_one IN (SELECT ticker FROM instruments))
       AND (ticker_two IS NULL OR ticker_two IN (SELECT ticker FROM instruments)) AS all_listed,
       from_date, to_date, coalesce(array_to_string(names, ','), '') AS metrics,
       CASE WHEN chart IS NULL THEN 'bad_range' WHEN ticker_one IS NULL AND ticker_two IS NULL THEN 'no_instrument'
            WHEN chart = 'historical' AND len(names) = 0 THEN 'no_metrics' ELSE 'ok' END AS status
FROM {RESOLVED_REQUESTS}"""

HISTORICAL_CHART = historical_series("daily_history")

LAST_24H_CHART = f"""
WITH minutes AS (
    SELECT ticker, rate_time AS utc_minute, side, avg(price) AS price
    FROM {CSV_QUOTES} UNPIVOT (price FOR side IN (bid, ask)) GROUP BY ALL)
SELECT request_id, ticker || '_' || side AS series, utc_minute, {to_pacific_time("utc_minute")} AS local_minute, price
FROM {REQUESTED_TICKERS} JOIN minutes USING (ticker)
WHERE chart = 'last_24h' AND utc_minute > requested_at - INTERVAL 24 HOUR AND utc_minute <= requested_at"""

HISTORICAL_RANGE = """
SELECT trade_date, open_bid, max_ask, close_bid FROM daily_history
WHERE lower(ticker) = 'eur' AND trade_date BETWEEN DATE '2015-06-01' AND DATE '2015-10-30' ORDER BY trade_date"""

HISTORICAL_OVERLAY = """
WITH closes AS (
    SELECT lower(ticker) AS ticker, trade_date,
           avg(CAST(close_bid AS DOUBLE)) AS bid, avg(CAST(close_ask AS DOUBLE)) AS ask
    FROM daily_history GROUP BY 1, 2)
SELECT trade_date, eur.bid AS eur_close_bid, eur.ask AS eur_close_ask,
       jpy.bid AS jpy_close_bid, jpy.ask AS jpy_close_ask
FROM (FROM closes WHERE ticker = 'eur') AS eur FULL JOIN (FROM closes WHERE ticker = 'jpy') AS jpy USING (trade_date)
ORDER BY trade_date"""

LAST_24H_OVERLAY = f"""
SELECT ticker, quote_minute AS utc_minute, {to_pacific_time("quote_minute")} AS local_minute, bid, ask FROM {MINUTE_MEANS}
WHERE ticker IN ('EUR', 'JPY')
  AND quote_minute > TIMESTAMP '2015-11-01 06:30:30' AND quote_minute <= TIMESTAMP '2015-11-02 06:30:30'"""

SERIES_LONG = f"""
SELECT series, trade_date,
       CAST(row_number() OVER (PARTITION BY series ORDER BY trade_date) AS INTEGER) AS point_no, price
FROM (SELECT ticker || '_' || metric AS series, trade_date, avg(price) AS price
      FROM {STORED_VALUES} WHERE price IS NOT NULL GROUP BY 1, 2)"""

CHART_DOWNSAMPLE = f"""
WITH points AS (
    SELECT *, CAST(epoch_us(rate_time) AS HUGEINT) AS micros,
           CAST(200 * (micros - min(micros) OVER series)
                // (max(micros) OVER series - min(micros) OVER series + 1) AS INTEGER) AS bucket_no
    FROM {HIGHEST_BIDS} WINDOW series AS (PARTITION BY ticker))
SELECT ticker, rate_time, bucket_no, bid FROM points
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY ticker, bucket_no ORDER BY rate_time),
    row_number() OVER (PARTITION BY ticker, bucket_no ORDER BY rate_time DESC),
    row_number() OVER (PARTITION BY ticker, bucket_no ORDER BY bid, rate_time),
    row_number() OVER (PARTITION BY ticker, bucket_no ORDER BY bid DESC, rate_time))"""

PRICE_AT_REQUEST = f"""
SELECT request_id, upper(instrument_one) AS ticker, rate_time, bid, ask
FROM chart_requests LEFT JOIN {STORED_QUOTES} AS quotes
  ON quotes.ticker = upper(instrument_one) AND rate_time <= requested_at AND arrived_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rate_time DESC, bid DESC, ask DESC) = 1"""
