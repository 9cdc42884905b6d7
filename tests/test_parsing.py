"""Tests for parsing JSON responses and CSV lines. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from quotelake.operators import payloads
from quotelake.sources import schemas
from quotelake.sources.instruments import listed_instruments
from quotelake.sources.readers import read_table
from tests.tables import at, collect_row_counts, make_df, payload, record, collect_rows

QUOTE_TIME = at("2015-10-29 00:20:27.208120")
VALID_PAYLOAD = payload("USD_JPY", QUOTE_TIME, 125.0, 128.0)

PAYLOADS_BY_REJECT_REASON = {
    None: [
        VALID_PAYLOAD,
        f" {VALID_PAYLOAD}\n",
        payload("USD_JPY", QUOTE_TIME, 125, 128, indent="\t"),
        VALID_PAYLOAD.replace("125.0", "1.25e2"),
        VALID_PAYLOAD.replace('"1446078027208120"', "1446078027208120"),
        VALID_PAYLOAD.replace("USD", r"USD"),
        VALID_PAYLOAD.replace("}]", ', "status": "halted"}, null]'),
        VALID_PAYLOAD.replace('"bid"', '"bid": 1, "bid"'),
    ],
    "not_json": [
        *(
            None,
            "",
            "404 not found",
            "1,2",
            "1],[2",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD + "}",
            VALID_PAYLOAD * 2,
        ),
        *(
            VALID_PAYLOAD.replace("125.0", number)
            for number in ("NaN", "0125", "125.", "+125")
        ),
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("}]", ",}]"),
    ],
    "no_price": [
        "null",
        "5",
        f"[{VALID_PAYLOAD}]",
        json.dumps(VALID_PAYLOAD),
        '{"code": 40}',
        '{"prices": []}',
        '{"prices": [1]}',
    ],
    "bad_pair": [
        '{"prices": [{}]}',
        *(
            payload(pair, QUOTE_TIME, 0, 0)
            for pair in ("usd_jpy", "EUR_GBP", " USD_JPY", None)
        ),
    ],
    "bad_time": [
        VALID_PAYLOAD.replace('"1446078027208120"', time)
        for time in ('""', "-1", "1.0", "1e3", "1" * 17, "null")
    ],
    "bad_price": [
        VALID_PAYLOAD.replace("125.0", bid)
        for bid in ('"125.0"', "0", "0.0", "-1", "1e999", "true", "null", "[1]")
    ],
}


def validate_payloads(spark, raw_payloads):
    records_df = make_df(
        spark,
        schemas.STREAM_RECORDS,
        [record(i, QUOTE_TIME, text) for i, text in enumerate(raw_payloads)],
    )
    return payloads.validate_records(records_df)


@pytest.mark.parametrize("reason", PAYLOADS_BY_REJECT_REASON)
def test_assigns_first_matching_reject_reason(spark, reason):
    expected_quote = (None,) * 4 if reason else ("USD_JPY", QUOTE_TIME, 125.0, 128.0)
    actual = collect_rows(
        validate_payloads(spark, PAYLOADS_BY_REJECT_REASON[reason]),
        "payload",
        "reason",
        "pair",
        "rate_time",
        "bid",
        "ask",
    )
    assert actual == [
        (text, reason, *expected_quote) for text in PAYLOADS_BY_REJECT_REASON[reason]
    ]


def test_parsing_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    positions = [rng.randrange(len(VALID_PAYLOAD)) for _ in range(3000)]
    fuzzed_payloads = [
        VALID_PAYLOAD[:n]
        + rng.choice(["", *'{}[]",: \n\\0.e-x'])
        + VALID_PAYLOAD[n + rng.randrange(2) :]
        for n in positions
    ]
    for text, reason, bid, ask in collect_rows(
        validate_payloads(spark, fuzzed_payloads), "payload", "reason", "bid", "ask"
    ):
        try:
            parsed = json.loads(text)
        except ValueError:
            assert reason == "not_json", text
        else:
            assert reason != "not_json", text
            assert reason or (bid, ask) == (
                parsed["prices"][0]["bid"],
                parsed["prices"][0]["ask"],
            ), text


@pytest.mark.parametrize(
    ("swap_sides", "yen"), [(False, (1 / 125, 1 / 128)), (True, (1 / 128, 1 / 125))]
)
def test_inverts_only_usd_base_pairs(spark, swap_sides, yen):
    quotes_df = payloads.to_usd_quotes(
        validate_payloads(
            spark, [VALID_PAYLOAD, payload("EUR_USD", QUOTE_TIME, 1.1, 1.2), "{}"]
        ),
        swap_sides,
    )
    assert collect_rows(quotes_df, "ticker", "bid", "ask") == [
        ("JPY", *yen),
        ("EUR", 1.1, 1.2),
    ]


def test_builtin_instruments_match_sample_table(spark, sample_dir):
    assert collect_row_counts(listed_instruments(spark)) == collect_row_counts(
        read_table(spark, sample_dir, "instruments")
    )
