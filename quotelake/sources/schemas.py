"""Explicit table schemas; none are inferred. Timestamps are UTC, stored without a time zone."""

from quotelake.functions.prices import METRICS

STORED_PRICE_TYPE = "decimal(38,20)"

INSTRUMENTS = "pair string, ticker string, display_name string"
POLL_RESPONSES = (
    "response_id bigint, pair string, polled_at timestamp_ntz, response_text string"
)
STREAM_RECORDS = "sequence_number string, partition_key string, arrived_at timestamp_ntz, payload string"
RAW_ARCHIVE = "object_key string, object_text string"
QUOTE = "ticker string, rate_time timestamp_ntz, bid double, ask double"
USD_QUOTES = f"{QUOTE}, arrived_at timestamp_ntz"
QUOTE_LINES = "object_key string, csv_line string"
DAILY_HISTORY = "ticker string, trade_date date, " + ", ".join(
    f"{metric} {STORED_PRICE_TYPE}" for metric in METRICS
)
DAILY_METRICS = DAILY_HISTORY.replace(STORED_PRICE_TYPE, "double")
CHART_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, instrument_one string, instrument_two string, "
    "data_range string, start_date string, end_date string, values_to_show array<string>"
)

# Input tables for the built-in queries.
TABLES = {
    "instruments": INSTRUMENTS,
    "poll_responses": POLL_RESPONSES,
    "stream_records": STREAM_RECORDS,
    "raw_archive": RAW_ARCHIVE,
    "usd_quotes": USD_QUOTES,
    "quote_lines": QUOTE_LINES,
    "daily_history": DAILY_HISTORY,
    "chart_requests": CHART_REQUESTS,
}
