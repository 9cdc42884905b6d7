"""Parse the price service's JSON responses into USD quotes.

A response looks like ``{"prices": [{"instrument": "USD_JPY", "time": "1446078027208120", "bid":
113.021, "ask": 113.048}]}``. Only the first price is used, and ``time`` is in epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    is_variant_null,
    lit,
    regexp_replace,
    substring,
    try_variant_get,
    when,
)

from quotelake.functions.prices import SIDES, is_valid_price
from quotelake.functions.times import from_epoch_micros
from quotelake.operators.joins import broadcast_if_small
from quotelake.operators.parsing import (
    json_digits,
    json_number,
    json_string,
    piece,
    with_columns_no_pushdown,
    with_json,
)

USD_PAIR_PATTERN = r"(?:USD_[A-Z]{3}|[A-Z]{3}_USD)"
EPOCH_MICROS_PATTERN = r"[0-9]{1,16}"
PLAIN_PRICE_PATTERN = r"(?:[1-9][0-9]{0,20}(?:\.[0-9]+)?|0\.0{0,20}[1-9][0-9]*)"

# Fast path: nearly every response has exactly these tokens. A match guarantees a valid payload, so its
# fields can be extracted by string splitting, which is much cheaper than parsing the JSON.
STANDARD_RESPONSE_TOKENS = (
    rf'\A \{{ "prices" : \[ \{{ "instrument" : "{USD_PAIR_PATTERN}" , "time" : "{EPOCH_MICROS_PATTERN}" , '
    rf'"bid" : {PLAIN_PRICE_PATTERN} , "ask" : {PLAIN_PRICE_PATTERN} \}} \] \}} \z'
)
STANDARD_RESPONSE_PATTERN = STANDARD_RESPONSE_TOKENS.replace(" ", r"[ \t\r\n]*")


def with_parsed_response(df: DataFrame, text_col: str) -> DataFrame:
    """Flag standard-format responses as ``is_usual`` and parse any other valid JSON into ``answer``.

    Also adds ``price``, the first element of the parsed ``prices`` array, or null if that is not an object.
    """
    flagged = df.withColumn(
        "is_usual", coalesce(col(text_col).rlike(STANDARD_RESPONSE_PATTERN), lit(False))
    )
    parsed = with_json(flagged, when(~col("is_usual"), col(text_col)), "answer")
    price_schema = "struct<instrument:variant, time:variant, bid:variant, ask:variant>"
    return parsed.withColumn(
        "price", try_variant_get("answer", "$.prices[0]", price_schema)
    )


def _has_price() -> Column:
    return col("is_usual") | col("price").isNotNull()


def filter_priced_records(records: DataFrame) -> DataFrame:
    """Keep records whose ``payload`` contains a price object, without validating its fields."""
    flagged = with_columns_no_pushdown(
        with_parsed_response(records, "payload"), is_priced=_has_price()
    )
    return flagged.filter("is_priced").select(records.columns)


def validate_records(records: DataFrame) -> DataFrame:
    """Add the quoted ``pair``, ``rate_time``, ``bid`` and ``ask``, or a rejection ``reason`` for invalid records.

    The reason is the first failed check among ``not_json``, ``no_price``, ``bad_pair``, ``bad_time`` and
    ``bad_price``; it is null for a valid record. Malformed payloads never raise an error.
    """
    is_standard = col("is_usual")
    parsed_fields = _extract_price_fields(col("price"))
    reason = (
        when(is_standard, None)
        .when(col("answer").isNull(), "not_json")
        .when(col("price").isNull(), "no_price")
        .when(col("pair").isNull(), "bad_pair")
        .when(col("micros").isNull(), "bad_time")
        .when(
            ~coalesce(
                is_valid_price(col("bid")) & is_valid_price(col("ask")), lit(False)
            ),
            "bad_price",
        )
    )
    validated = with_columns_no_pushdown(
        with_parsed_response(records, "payload").withColumns(parsed_fields),
        reason=reason,
    )
    standard_fields = _extract_standard_fields(col("payload"))
    fields = {
        name: when(is_standard, standard_fields[name]).when(
            col("reason").isNull(), col(name)
        )
        for name in parsed_fields
    }
    rate_time = from_epoch_micros(col("micros")).alias("rate_time")
    return validated.withColumns(fields).select(
        *records.columns, "reason", "pair", rate_time, *SIDES
    )


def _extract_standard_fields(payload: Column) -> dict[str, Column]:
    return {
        "pair": piece(payload, '"', 6),
        "micros": piece(payload, '"', 10).try_cast("bigint"),
        "bid": piece(piece(payload, ":", -2), ",", 1).try_cast("double"),
        "ask": piece(piece(payload, ":", -1), "}", 1).try_cast("double"),
    }


def _extract_price_fields(price: Column) -> dict[str, Column]:
    """Extract the fields of a parsed price object; missing or malformed fields are null."""
    pair = json_string(price["instrument"])
    time = json_digits(price["time"])
    return {
        "pair": when(pair.rlike(rf"\A{USD_PAIR_PATTERN}\z"), pair),
        "micros": when(time.rlike(rf"\A{EPOCH_MICROS_PATTERN}\z"), time).cast("bigint"),
        **{side: json_number(price[side]) for side in SIDES},
    }


def drop_valid_payloads(validated: DataFrame) -> DataFrame:
    """Null out the payloads of valid records and drop ``partition_key``, making the result much cheaper to cache."""
    return validated.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    ).drop("partition_key")


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Keep the records that passed :func:`validate_records`."""
    return validated.filter(col("reason").isNull()).drop("reason")


def is_usd_base() -> Column:
    return col("pair").startswith("USD")


def to_usd_quotes(validated: DataFrame, swap_sides: bool = False) -> DataFrame:
    """Convert valid records to quotes with a ``ticker``, and ``bid`` and ``ask`` in USD per unit of that currency.

    For USD-base pairs, each side is inverted independently to match the existing stored quotes, which
    leaves the bid above the ask. ``swap_sides`` swaps bid and ask for those pairs.
    """
    inverted = is_usd_base()
    source_sides = reversed(SIDES) if swap_sides else SIDES
    prices = {
        side: when(inverted, 1 / col(source)).otherwise(col(side))
        for side, source in zip(SIDES, source_sides)
    }
    ticker = when(inverted, substring("pair", 5, 3)).otherwise(substring("pair", 1, 3))
    return filter_valid_records(validated).withColumns({"ticker": ticker, **prices})


def listed_quotes(records: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the distinct valid records of listed pairs, with ticker, display name and prices as quoted."""
    quotes = filter_valid_records(validate_records(records)).join(
        broadcast_if_small(instruments), "pair"
    )
    inverted = is_usd_base().alias("inverted")
    return quotes.select(
        "sequence_number",
        "pair",
        "ticker",
        "display_name",
        inverted,
        "rate_time",
        *SIDES,
    ).distinct()


def answer_kinds(responses: DataFrame) -> DataFrame:
    """Classify each response in ``kind``: ``priced``, ``refused`` (an error object with a ``code``) or ``broken``."""
    error_code = try_variant_get("answer", "$.code", "variant")
    kind = when(_has_price(), "priced").when(
        error_code.isNotNull() & ~is_variant_null(error_code), "refused"
    )
    return with_parsed_response(responses, "response_text").select(
        *responses.columns, kind.otherwise("broken").alias("kind")
    )


def with_single_line_payload(responses: DataFrame) -> DataFrame:
    """Add ``payload`` (``response_text`` collapsed to one line, or null if it is not JSON) and ``price_count``.

    JSON allows literal tabs and line breaks only between tokens, so removing them does not change any
    value.
    """
    is_standard = col("is_usual")
    single_line = regexp_replace("response_text", r"[\t\r\n][\t\r\n ]*+", "")
    prices = try_variant_get("answer", "$.prices", "array<variant>")
    payloads = with_columns_no_pushdown(
        with_parsed_response(responses, "response_text"),
        payload=when(is_standard | col("answer").isNotNull(), single_line),
        price_count=when(is_standard, 1).otherwise(array_size(prices)),
    )
    return payloads.select(*responses.columns, "payload", "price_count")


def parse_archive_records(lines: DataFrame) -> DataFrame:
    """Parse ``sequence_number`` and ``payload`` from each archive ``line``; missing fields are null."""
    record = try_variant_get(
        "document", "$", "struct<SequenceNumber:variant, Data:variant>"
    )
    parsed = with_columns_no_pushdown(
        with_json(lines, col("line"), "document").withColumn("record", record),
        sequence_number=json_string(col("record.SequenceNumber")),
        payload=json_string(col("record.Data")),
    )
    return parsed.drop("document", "record")


def is_complete_record() -> Column:
    """Check whether :func:`parse_archive_records` found both a sequence number and a payload."""
    return col("sequence_number").isNotNull() & col("payload").isNotNull()
