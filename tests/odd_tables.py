"""Small input tables covering edge cases. All data is synthetic, including the corrupted texts."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from itertools import cycle

from quotelake.functions.prices import METRICS
from quotelake.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tests.tables import (
    make_archive_line,
    at,
    make_daily_row,
    parse_date,
    payload,
    make_price_object,
    record,
)

# High-volume periods cover two midnights, the repeated hour when Pacific DST ends, and the nightly job's previous day.
PERIOD_STARTS = [
    at(text)
    for text in (
        "2015-10-31 23:40",
        "2015-11-01 08:40",
        "2015-11-01 23:45",
        "2015-11-03 06:10",
    )
]
BASE_PRICES = {
    "EUR": 1.1,
    "JPY": 0.0083,
    "XAU": 999.5,
    "TNY": 7.4e-05,
    "eur": 1.2,
    "Ünï": 9.99,
}
NOON = at("2015-11-02 12:00")


def _generate_quotes(rng: random.Random) -> list[tuple]:
    quotes = []
    for ticker, bid in BASE_PRICES.items():
        for time in PERIOD_STARTS:
            for _ in range(120 if ticker == "EUR" else 40):
                time += timedelta(
                    microseconds=rng.randrange(
                        40_000_000 if ticker == "EUR" else 120_000_000
                    )
                )
                bid *= rng.choice([1, math.exp(rng.gauss(0, 0.002))])
                spike = rng.choice([1] * 15 + [1.01, 0.99])
                quotes.append(
                    (
                        ticker,
                        time,
                        bid * spike,
                        bid * spike * (0.9997 if ticker == "JPY" else 1.0003),
                    )
                )
    conflicts = [
        (ticker, time, bid * rng.choice([1, 1.001]), ask * 1.002)
        for ticker, time, bid, ask in quotes[::7]
    ]
    burst = [
        ("EUR", NOON + n * 20_000 * MICROSECOND, 1.1 + rng.choice([0, 0, 0, 0.01]), 1.2)
        for n in range(200)
    ]
    duplicates = [("JPY", NOON + SECOND, 0.0083, 0.0082)] * 400
    pegged = [
        ("SAR", at("2015-11-01 22:00") + n * 15 * MINUTE, 0.2666, 0.2665)
        for n in range(20)
    ]
    boundary_quotes = [
        ("XAU", at("2015-11-02 00:00"), 1000.5, 1001.0),
        ("XAU", at("2015-11-02 00:00"), 999.5, 1001.0),
        ("XAU", at("2015-11-02 23:59:59.999999"), 998.0, 999.0),
        ("XAU", at("2015-11-02 23:59:59.999999"), 998.0, 999.5),
        ("EUR", at("2015-11-02 23:58"), 1.1, 1.2),
        ("GBP", at("2015-11-03 00:03"), 1.5, 1.6),
        ("GBP", at("2015-11-03 00:03:00.000001"), 1.5, 1.6),
        ("GBP", at("2015-11-03 00:33:00.000001"), 1.5, 1.6),
        ("GBP", at("2015-11-03 01:03:00.000002"), 1.4, 1.6),
        ("ONE", at("2015-11-02 23:58"), 2.0, 2.0),
        ("OLD", at("1969-12-31 23:59:30"), 2.0, 2.1),
        ("OLD", at("1970-01-01 00:00:30"), 2.2, 2.3),
    ]
    invalid_quotes = [
        ("BAD", NOON, price, 1.0) for price in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    invalid_quotes += [
        ("EUR", None, 1.1, 1.2),
        ("EUR", NOON, 5.0, math.nan),
        ("EUR", NOON, 5.0, None),
    ]
    rows = (
        quotes
        + quotes[::5]
        + conflicts
        + burst
        + duplicates
        + pegged
        + boundary_quotes
        + invalid_quotes
    )
    delays = [2 * SECOND] * 20 + [
        40 * SECOND,
        -3 * SECOND,
        10 * MINUTE,
        11 * MINUTE,
        2 * DAY,
    ]
    return [(*quote, (quote[1] or NOON) + rng.choice(delays)) for quote in rows]


def _make_edge_case_payloads() -> list[str | None]:
    valid = make_price_object("USD_JPY", NOON, 120.5, 120.6)
    overrides = [
        *(
            {"instrument": pair}
            for pair in ("usd_jpy", "EUR_GBP", "USD_JPY\n", "USD_USD", None, 7)
        ),
        *(
            {"time": time}
            for time in (
                1446465600000000,
                1446465600,
                "0",
                "2015-11-02",
                "1" * 17,
                1.5,
                "",
                None,
            )
        ),
        *({"bid": bid} for bid in ("120.5", 0, -1, None, True, [1], 120, 1e-07)),
        {"status": "halted"},
    ]
    documents = [{"prices": [valid | override]} for override in overrides]
    documents += [
        {"prices": prices}
        for prices in ([], None, [None], [{}], [valid, 3], [[valid]], valid, "x")
    ]
    documents += [
        {"prices": [dict(reversed(valid.items()))], "code": 1},
        {"code": 40, "message": "Zu spät ✗"},
    ]
    documents += [{"code": None}, [valid], "text", 5, None]
    valid_json = json.dumps({"prices": [valid]})
    malformed = [
        None,
        "",
        " ",
        "404 not found",
        "<html>down</html>",
        valid_json[:-9],
        valid_json + "}",
        valid_json + valid_json,
    ]
    return [
        json.dumps(document, ensure_ascii=False) for document in documents
    ] + malformed


def _make_responses(quotes: list[tuple], indent: str | None) -> list[tuple]:
    """Return (pair, arrival time, payload) for valid responses built from ``quotes`` and for all edge cases."""
    pairs = {"EUR": "EUR_USD", "JPY": "USD_JPY", "TNY": "TNY_USD"}
    sampled = [
        quote
        for quote in quotes[::3]
        if quote[0] in pairs and quote[1] and quote[2] < 5
    ]
    valid = [
        (pairs[t], arrival, payload(pairs[t], time, bid, ask, indent))
        for t, time, bid, ask, arrival in sampled
    ]
    return valid + [
        ("USD_JPY", NOON + n * HOUR, text)
        for n, text in enumerate(_make_edge_case_payloads())
    ]


def _make_archive_objects(records: list[tuple]) -> list[tuple]:
    lines = [make_archive_line(entry) for entry in records[::2]]
    texts = ["\n".join(lines[start : start + 12]) for start in range(0, len(lines), 10)]
    truncated = make_archive_line(records[1])[:-1]
    texts += [
        "",
        f"\n{lines[0]}\n\n{truncated}",
        json.dumps({"SequenceNumber": 3, "Data": records[3][3]}),
    ]
    texts += [
        json.dumps({"SequenceNumber": records[5][0], "Data": json.loads(records[5][3])})
    ]
    objects = [
        (f"2015/11/0{1 + index // 8}/RAW-DATA-{index}", text)
        for index, text in enumerate(texts)
    ]
    return [*objects, ("2015/11/31/RAW-DATA", lines[0]), ("stray", lines[1])]


def _make_quote_lines(quotes: list[tuple]) -> list[tuple]:
    lines = [
        (
            f"{ticker}/{time:%Y/%m/%d}/TODAYS-DATA.csv",
            f"{ticker},{time:%Y-%m-%d %H:%M},{bid},{ask}",
        )
        for ticker, time, bid, ask, _ in quotes
        if time and ticker.isascii()
    ]
    times = (
        "2015-11-31 10:00",
        "2015-11-03 24:00",
        "2015-11-03 10:00:30",
        "2015-11-3 10:00",
        "2015-11-03",
    )
    prices = (
        "1.5",
        "1,2,3",
        "None,1",
        " 1,2",
        "1e400,1",
        "1d,1",
        "1.2.3,1",
        "+1.,.5E1",
        "9.9,10.5",
    )
    texts = [
        None,
        "",
        "instrument,datetime,bid,ask",
        ",2015-11-03 10:00,1,2",
        '"EUR",2015-11-03 10:00,1,2',
    ]
    texts += [f"EUR,{time},1,2" for time in times] + [
        f"EUR,2015-11-03 10:00,{pair}" for pair in prices
    ]
    lines += [
        ("EUR/2015/11/03/TODAYS-DATA.csv", text)
        for text in [*texts, *texts, "EUR,2015-10-01 10:00,3,4"]
    ]
    bad_path_lines = [
        ("a/b/2015/11/03/deep.csv", "EUR,2015-11-03 00:00,7,8"),
        ("BAD/2015/11/03/other.csv", "nothing good"),
    ]
    return lines + bad_path_lines


def _generate_daily_history(rng: random.Random) -> list[tuple]:
    days = [parse_date("2015-09-01") + n * DAY for n in range(63)]
    market_returns = [rng.gauss(0, 0.004) for _ in days]
    rows = []
    for ticker, beta in {
        "eur": 1,
        "gbp": 1,
        "tny": 1,
        "jpy": 0,
        "xau": -1,
        "EUR": 0,
    }.items():
        close = BASE_PRICES.get(ticker.upper(), 1.5)
        for day, market_return in zip(days, market_returns):
            close *= math.exp(beta * market_return + rng.gauss(0, 0.001))
            high = close * (1 + rng.random() / 100)
            low = close * (1 - rng.random() / 100)
            if rng.random() > 0.15:
                rows.append(
                    make_daily_row(
                        ticker,
                        day,
                        close,
                        max_bid=high,
                        max_ask=high,
                        min_bid=low,
                        min_ask=low,
                    )
                )
    rows += (
        rows[::9]
        + [make_daily_row("sar", day, 0.2666) for day in days[20:]]
        + [make_daily_row("one", days[0], 2)]
    )
    overrides = [
        {"close_bid": 0},
        {"close_bid": None},
        {"open_ask": 9},
        {"min_bid": -1},
        dict.fromkeys(METRICS),
        {},
    ]
    for ticker in ("eur", "bad"):
        rows += [
            make_daily_row(ticker, day, 1.1, **override)
            for day, override in zip(days[::-1], overrides)
        ]
    return rows


def _generate_chart_requests(rng: random.Random) -> list[tuple]:
    currencies = [
        "eur",
        "eur",
        "jpy",
        "JPY",
        "xau",
        "tny",
        "sar",
        " eur",
        "zzz",
        "no_thanks",
        None,
    ]
    dates = [
        "2015/10/01",
        "2015-9-15",
        "2015  10\t20",
        "2015/02/30",
        "2015/10-01",
        "٢٠١٥/10/01",
        "1/2/2015",
        "",
        None,
    ]
    metrics = [
        ["close_bid"],
        ["max_ask", "open_bid", "max_ask"],
        [None, "volume", "min_bid"],
        list(METRICS),
        [],
        None,
    ]
    times = [
        NOON + 2 * SECOND,
        NOON + 3 * SECOND,
        at("2015-11-02 00:00"),
        at("2015-10-01 00:00"),
    ]
    times += [
        start + offset * 7 * MINUTE + 5 * SECOND
        for start in PERIOD_STARTS
        for offset in range(4)
    ]
    ranges = ["historical"] * 4 + ["daily"] * 4 + ["Daily", None]
    fields = (currencies, currencies, ranges, dates, dates, metrics)
    return [
        (request_id, time, *map(rng.choice, fields))
        for request_id, time in zip(range(150), cycle(times))
    ]


def _build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    quotes = _generate_quotes(rng)
    jitter = cycle((-SECOND, 0 * SECOND, SECOND))
    records = [
        record(n, arrival + next(jitter), text)
        for n, (_, arrival, text) in enumerate(_make_responses(quotes, None))
    ]
    return {
        "instruments": [
            (f"{ticker}_USD", ticker, ticker.title())
            for ticker in ("EUR", "GBP", "XAU")
        ]
        + [(f"USD_{ticker}", ticker, ticker.title()) for ticker in ("JPY", "SAR")],
        "poll_responses": [
            (poll_id, *response)
            for poll_id, response in enumerate(_make_responses(quotes, "\t"))
        ],
        "stream_records": records + records[::4],
        "raw_archive": _make_archive_objects(records),
        "usd_quotes": quotes,
        "quote_lines": _make_quote_lines(quotes),
        "daily_history": _generate_daily_history(rng),
        "chart_requests": _generate_chart_requests(rng),
    }


EDGE_CASE_TABLES = _build_tables()
