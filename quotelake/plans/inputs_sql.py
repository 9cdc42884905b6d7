"""DuckDB SQL fragments shared by the reference queries. Each input table is a view of the same name."""

from quotelake.functions.prices import METRICS

METRIC_COLUMNS = ", ".join(METRICS)

IS_USABLE = "(rate_time IS NOT NULL AND bid > 0 AND isfinite(bid) AND ask > 0 AND isfinite(ask))"
STORED_QUOTES = f"(SELECT * FROM usd_quotes WHERE {IS_USABLE})"
DATED_QUOTES = f"(SELECT *, CAST(rate_time AS DATE) AS trade_date FROM {STORED_QUOTES})"
HIGHEST_BIDS = (
    f"(SELECT ticker, rate_time, max(bid) AS bid FROM {STORED_QUOTES} GROUP BY ALL)"
)
BEST_QUOTES = f"""(
    SELECT ticker, rate_time, bid, ask FROM {STORED_QUOTES}
    QUALIFY row_number() OVER (PARTITION BY ticker, rate_time ORDER BY bid DESC, ask DESC) = 1)"""
MINUTE_PRICES = f"""(
    SELECT ticker, date_trunc('minute', rate_time) AS quote_minute, arg_max(bid, rate_time) AS bid
    FROM {HIGHEST_BIDS} GROUP BY ALL)"""
MINUTE_MEANS = f"""(
    SELECT ticker, date_trunc('minute', rate_time) AS quote_minute, avg(bid) AS bid, avg(ask) AS ask,
           avg((bid + ask) / 2) AS mid, count(*) AS row_count
    FROM {STORED_QUOTES} GROUP BY ALL)"""

NUMBER = r"\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
PARSED_LINES = f"""(
    SELECT *, coalesce(
        len(fields) = 4 AND ticker <> '' AND strftime(rate_time, '%Y-%m-%d %H:%M') = fields[2] AND year(rate_time) > 0
        AND regexp_full_match(fields[3], '{NUMBER}') AND regexp_full_match(fields[4], '{NUMBER}') AND {IS_USABLE},
        false) AS good
    FROM (
        SELECT *, string_split(csv_line, ',') AS fields, fields[1] AS ticker,
               try_strptime(fields[2], '%Y-%m-%d %H:%M') AS rate_time,
               TRY_CAST(fields[3] AS DOUBLE) AS bid, TRY_CAST(fields[4] AS DOUBLE) AS ask
        FROM quote_lines))"""
STORABLE_LINES = r"(FROM quote_lines WHERE regexp_full_match(csv_line, '[^\r\n]+'))"
CSV_QUOTES = (
    f"(SELECT object_key, ticker, rate_time, bid, ask FROM {PARSED_LINES} WHERE good)"
)


def as_json(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN {expr} END"


def has_price(expr: str) -> str:
    return f"coalesce(json_type({as_json(expr)}, '$.prices[0]') = 'OBJECT', false)"


def validate_records(records: str) -> str:
    """Build SQL that adds the first price's fields and the rejection reason, if any, to ``records``."""
    price_checks = " AND ".join(
        f"json_type(price, '$.{side}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"AND quoted_{side} > 0 AND isfinite(quoted_{side})"
        for side in ("bid", "ask")
    )
    return f"""(
    SELECT *, CASE
        WHEN {as_json("payload")} IS NULL THEN 'not_json'
        WHEN NOT {has_price("payload")} THEN 'no_price'
        WHEN regexp_full_match(pair, 'USD_[A-Z]{{3}}|[A-Z]{{3}}_USD') IS NOT TRUE THEN 'bad_pair'
        WHEN regexp_full_match(micros, '[0-9]{{1,16}}') IS NOT TRUE THEN 'bad_time'
        WHEN ({price_checks}) IS NOT TRUE THEN 'bad_price' END AS reason
    FROM (
        SELECT *, price ->> '$.instrument' AS pair, price ->> '$.time' AS micros,
               TRY_CAST(price ->> '$.bid' AS DOUBLE) AS quoted_bid, TRY_CAST(price ->> '$.ask' AS DOUBLE) AS quoted_ask
        FROM (SELECT *, json_extract({as_json("payload")}, '$.prices[0]') AS price FROM {records})))"""


def to_usd_quotes(records: str) -> str:
    """Build SQL that converts the valid ``records`` to USD quotes."""
    return f"""(
    SELECT *, starts_with(pair, 'USD') AS inverted, if(inverted, pair[5:7], pair[1:3]) AS ticker,
           make_timestamp(CAST(micros AS BIGINT)) AS rate_time,
           if(inverted, 1 / quoted_bid, quoted_bid) AS bid, if(inverted, 1 / quoted_ask, quoted_ask) AS ask
    FROM {validate_records(records)} WHERE reason IS NULL)"""


DELIVERED_QUOTES = to_usd_quotes("stream_records")


def aggregate_bars(quotes: str, keys: str) -> str:
    """Build SQL for the bid and ask OHLC metrics and the count of distinct ``quotes``, grouped by ``keys``."""
    return f"""(
    SELECT {keys},
           avg(bid) FILTER (rate_time = first_time) AS open_bid, avg(ask) FILTER (rate_time = first_time) AS open_ask,
           max(bid) AS max_bid, max(ask) AS max_ask, min(bid) AS min_bid, min(ask) AS min_ask,
           avg(bid) FILTER (rate_time = last_time) AS close_bid, avg(ask) FILTER (rate_time = last_time) AS close_ask,
           count(*) AS quote_count
    FROM (
        SELECT *, min(rate_time) OVER bar AS first_time, max(rate_time) OVER bar AS last_time
        FROM (SELECT DISTINCT {keys}, rate_time, bid, ask FROM {quotes}) WINDOW bar AS (PARTITION BY {keys}))
    GROUP BY {keys})"""


def day_bars(quotes: str, ticker_expr: str = "ticker") -> str:
    """Build SQL for the bid and ask OHLC metrics, grouped by ``ticker_expr`` and UTC day."""
    dated_quotes = f"(SELECT {ticker_expr} AS ticker, CAST(rate_time AS DATE) AS trade_date, rate_time, bid, ask FROM {quotes})"
    return f"(SELECT ticker, trade_date, {METRIC_COLUMNS} FROM {aggregate_bars(dated_quotes, 'ticker, trade_date')})"


def to_pacific_time(expr: str) -> str:
    return f"timezone('America/Los_Angeles', timezone('UTC', {expr}))"


def as_double(expr: str) -> str:
    """Cast a decimal to the nearest double via VARCHAR; DuckDB's direct cast can be slightly off for long decimals."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DOUBLE)"


def closes(ticker_expr: str = "ticker") -> str:
    """Build SQL for the highest positive closing bid, grouped by ``ticker_expr`` and date."""
    return f"""(
    SELECT {ticker_expr} AS ticker, trade_date, {as_double("max(close_bid)")} AS close_bid
    FROM daily_history WHERE close_bid > 0 GROUP BY 1, 2)"""


def returns(ticker_expr: str = "ticker") -> str:
    return f"""(
    SELECT ticker, trade_date,
           ln(close_bid / lag(close_bid) OVER (PARTITION BY ticker ORDER BY trade_date)) AS log_return
    FROM {closes(ticker_expr)} QUALIFY log_return IS NOT NULL)"""
