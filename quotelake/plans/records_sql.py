"""DuckDB reference SQL for the queries on stream records and the raw archive."""

from quotelake.plans.inputs_sql import (
    CSV_QUOTES,
    DELIVERED_QUOTES,
    STORED_QUOTES,
    as_json,
    validate_records,
    has_price,
    to_usd_quotes,
)

ARCHIVE_LINES = f"""(
    SELECT object_key, line,
           if(json_type(document, '$.SequenceNumber') = 'VARCHAR', document ->> '$.SequenceNumber', NULL)
               AS sequence_number,
           if(json_type(document, '$.Data') = 'VARCHAR', document ->> '$.Data', NULL) AS payload
    FROM (SELECT *, {as_json("line")} AS document
          FROM (SELECT object_key, unnest(string_split(object_text, chr(10))) AS line FROM raw_archive)))"""

POLL_FRESHNESS = f"""
WITH answers AS (SELECT polled_at, response_text AS payload FROM poll_responses)
SELECT pair, CAST(polled_at AS DATE) AS poll_date, count(*) AS valid_answers,
       count(*) FILTER (sighting = 1) AS quote_count, avg(age) AS mean_age, max(age) AS max_age
FROM (SELECT *, (epoch_us(polled_at) - epoch_us(rate_time)) / 1e6 AS age,
             row_number() OVER (PARTITION BY pair, rate_time, quoted_bid, quoted_ask ORDER BY polled_at) AS sighting
      FROM {to_usd_quotes("answers")})
GROUP BY ALL"""

DELIVERY_REPEATS = f"""
SELECT ticker, CAST(rate_time AS DATE) AS trade_date, count(*) AS deliveries,
       count(DISTINCT (rate_time, bid, ask)) AS quote_count, count(DISTINCT sequence_number) - quote_count AS put_again,
       deliveries - count(DISTINCT sequence_number) AS delivered_again
FROM {DELIVERED_QUOTES} GROUP BY 1, 2"""

NORMALIZE_USD = f"""
SELECT sequence_number, pair, ticker, rate_time, date_trunc('minute', rate_time) AS quote_minute, bid, ask
FROM {DELIVERED_QUOTES}"""

SUPPORTED_QUOTES = f"""
SELECT DISTINCT sequence_number, pair, instruments.ticker, display_name, inverted, rate_time,
       quoted_bid AS bid, quoted_ask AS ask
FROM {DELIVERED_QUOTES} JOIN instruments USING (pair)"""

REJECTED_RECORDS = f"""
SELECT sequence_number, arrived_at, payload, reason, count(*) AS deliveries
FROM {validate_records("stream_records")} WHERE reason IS NOT NULL GROUP BY ALL"""

ARCHIVE_CATCH_UP = f"""
SELECT DISTINCT sequence_number, CAST(arrived_at AS DATE) AS ingest_date, payload
FROM stream_records ANTI JOIN {ARCHIVE_LINES} AS archived USING (sequence_number)
WHERE {has_price("payload")}"""

REPLAY_RAW_ARCHIVE = f"""
WITH records AS (
    SELECT sequence_number, payload, count(*) AS copies
    FROM {ARCHIVE_LINES} WHERE sequence_number IS NOT NULL GROUP BY ALL)
SELECT sequence_number, ticker, rate_time, bid, ask, copies FROM {to_usd_quotes("records")}"""

COMPACT_RAW_ARCHIVE = f"""
SELECT CAST(try_strptime(object_key[:11], '%Y/%m/%d/') AS DATE) AS ingest_date, count(*) AS lines_read,
       count(*) FILTER (NOT good) AS bad_lines,
       count(*) FILTER (good) - count(DISTINCT line) FILTER (good) AS repeats_dropped,
       count(DISTINCT line) FILTER (good) AS lines_kept
FROM (SELECT *, sequence_number IS NOT NULL AND payload IS NOT NULL AS good FROM {ARCHIVE_LINES}) GROUP BY 1"""

UNPROCESSED_MINUTES = f"""
WITH delivered AS (SELECT *, date_trunc('minute', rate_time) AS quote_minute FROM {DELIVERED_QUOTES})
SELECT ticker, quote_minute, count(DISTINCT sequence_number) AS record_count, min(arrived_at) AS first_arrival
FROM delivered ANTI JOIN (SELECT ticker, rate_time AS quote_minute FROM {CSV_QUOTES}) USING (ticker, quote_minute)
GROUP BY ALL"""

REPROCESS_MISSED_RECORDS = f"""
WITH records AS (
    SELECT DISTINCT sequence_number, ticker, date_trunc('minute', rate_time) AS quote_minute, bid, ask
    FROM {DELIVERED_QUOTES})
SELECT ticker, quote_minute, bid, ask
FROM records ANTI JOIN (SELECT ticker, rate_time AS quote_minute FROM {CSV_QUOTES}) USING (ticker, quote_minute)"""

MERGE_STREAM_INTO_QUOTES = f"""
WITH candidates AS (
    SELECT ticker, rate_time, bid, ask, arrived_at, true AS is_stored FROM {STORED_QUOTES}
    UNION ALL SELECT ticker, rate_time, bid, ask, arrived_at, false FROM {DELIVERED_QUOTES})
SELECT ticker, rate_time, bid, ask, arrived_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY ticker, rate_time) THEN 'updated' ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY ticker, rate_time
                           ORDER BY arrived_at DESC, is_stored DESC, bid DESC, ask DESC) = 1"""
