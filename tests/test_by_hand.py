"""Check queries against hand-calculated results on small synthetic inputs covering boundary conditions and ties."""

from __future__ import annotations

from math import e, hypot, log
from typing import NamedTuple

import pytest

from quotelake.functions.prices import METRICS
from quotelake.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from quotelake.plans.catalog import QUERIES
from tests.tables import (
    at,
    make_daily_row,
    parse_date,
    payload,
    record,
    collect_rows,
    write_tables,
)

MIDNIGHT = at("2015-11-02")
MONDAY = parse_date("2015-11-02")
SUNDAY, TUESDAY = MONDAY - DAY, MONDAY + DAY
INSTRUMENT_TABLES = {
    "instruments": [(f"{ticker}_USD", ticker, ticker) for ticker in ("EUR", "GBP")]
}


class QueryCase(NamedTuple):
    """A query's input tables and its expected rows after filtering by ``where`` and selecting ``columns``."""

    tables: dict
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


def at_minute(number, microseconds=0):
    return MIDNIGHT + number * MINUTE + microseconds * MICROSECOND


def day(number):
    return MONDAY + number * DAY


def quotes(*rows):
    """Build ``usd_quotes`` from (ticker, time, bid[, ask[, arrival]]) tuples, duplicating each row."""
    return {
        "usd_quotes": [(*row, *(row[2], row[1])[len(row) - 3 :]) for row in rows] * 2
    }


def history(*rows, **closes):
    """Build ``daily_history`` from ``rows`` plus two copies of each ticker's ``closes``, starting on Monday."""
    series = [
        make_daily_row(ticker, day(n), close)
        for ticker in closes
        for n, close in enumerate(closes[ticker])
    ]
    return {"daily_history": [*rows, *series, *series]}


def request(
    number,
    moment=MIDNIGHT,
    one="eur",
    two=None,
    chart="daily",
    start=None,
    end=None,
    metrics=None,
):
    return number, moment, one, two, chart, start, end, metrics


def delivered(*rows):
    """Build ``stream_records`` from (sequence number, arrival time, quote time, price) tuples."""
    return {
        "stream_records": [
            record(n, arrival, payload("EUR_USD", time, x, x))
            for n, arrival, time, x in rows
        ]
    }


def polled(*rows):
    responses = [
        (polled_at, payload("EUR_USD", time, price, price, indent="\t"))
        for polled_at, time, price in rows
    ]
    return {
        "poll_responses": [
            (poll_id, "EUR_USD", *response)
            for poll_id, response in enumerate(responses)
        ]
    }


QUOTE_CASES = {
    "quote_gaps": QueryCase(
        quotes(
            ("A", at_minute(-10), 1),
            ("A", at_minute(5), 2),
            ("A", at_minute(5), 3),
            ("A", at_minute(20, 1), 4),
        ),
        [("A", at_minute(5), at_minute(20, 1), 900, 3, 4)],
    ),
    "stale_price_runs": QueryCase(
        quotes(
            *[("A", at_minute(minute), 1) for minute in (-5, 0, 5)],
            ("A", at_minute(0), 0.5),
            *[
                ("SHORT", time, 1)
                for time in (at_minute(-5), at_minute(0), at_minute(5, -1))
            ],
            *[("FEW", at_minute(minute), 1) for minute in (0, 60)],
        ),
        [("A", at_minute(-5), at_minute(5), 3, 1, 1)],
    ),
    "price_spikes": QueryCase(
        quotes(
            *[
                (ticker, at_minute(index - 5), bid if index == spike_index else 1)
                for ticker, spike_index, bid in (
                    ("UP", 5, 1.0021),
                    ("ON", 5, 1.002),
                    ("DOWN", 5, 0.9979),
                    ("EARLY", 4, 2),
                )
                for index in range(11)
            ]
        ),
        [("DOWN", MIDNIGHT, 0.9979, 1, "down"), ("UP", MIDNIGHT, 1.0021, 1, "up")],
    ),
    "minute_coverage": QueryCase(
        quotes(
            ("A", at_minute(0), 1),
            ("A", at_minute(0), 2),
            ("A", at_minute(1, -1), 1),
            ("A", at_minute(1), 0),
        ),
        [("A", MONDAY, 8, 2, 3, 1, 1)],
    ),
    "minute_grid_fill": QueryCase(
        quotes(
            ("A", at_minute(-3), 1), ("A", at_minute(-3, 5), 2), ("A", at_minute(9), 7)
        ),
        [
            *[("A", at_minute(age - 3), 1.5, 1.5, age) for age in range(11)],
            ("A", at_minute(9), 7, 7, 0),
        ],
    ),
    "rolling_24h_range": QueryCase(
        quotes(
            ("A", at_minute(5), 8),
            ("A", at_minute(5, 1), 1),
            ("A", at_minute(1444), 2),
            ("A", at_minute(1445), 3),
        ),
        [
            ("A", at_minute(5), 1, 8, 1, 1, 1),
            ("A", at_minute(1444), 2, 8, 1, 2, 2),
            ("A", at_minute(1445), 3, 3, 2, 2, 1.5),
        ],
    ),
    "realized_volatility": QueryCase(
        quotes(
            *[
                ("A", at_minute(minute), bid)
                for minute, bid in ((-1, 1), (0, e**3), (0, 1), (1, 1 / e), (3, 99))
            ]
        ),
        [("A", MONDAY, 2, 5.0, 4.0)],
    ),
    "trend_reversals": QueryCase(
        quotes(
            *[
                ("A", at_minute(minute), bid)
                for minute, bid in enumerate((1, 1, 0.9951, 0.995, 0.5, 0.5024, 0.5025))
            ]
        ),
        [
            ("A", at_minute(3), "peak", at_minute(0), 1, 0.995),
            ("A", at_minute(6), "trough", at_minute(4), 0.5, 0.5025),
        ],
    ),
    "midnight_prices": QueryCase(
        quotes(
            ("A", at_minute(0, -1), 1),
            ("A", at_minute(0), 2, 4),
            ("A", at_minute(0), 2, 3),
            ("A", at_minute(1440, 1), 5),
        ),
        [(SUNDAY, None, 1), (MONDAY, 4, 4), (TUESDAY, 4, 5)],
        "trade_date open_ask close_ask",
    ),
    "daily_extremes": QueryCase(
        quotes(
            ("A", at_minute(1), 9.9, 11),
            ("A", at_minute(2), 10.5, 11),
            ("A", at_minute(3), 10.5, 10),
        ),
        [
            ("A", MONDAY, "ask", 11, at_minute(1), 10, at_minute(3)),
            ("A", MONDAY, "bid", 10.5, at_minute(2), 9.9, at_minute(1)),
        ],
    ),
    "daily_time_weighted_price": QueryCase(
        quotes(
            ("A", at_minute(-4), 1, 3),
            ("A", at_minute(-4), 1),
            ("A", at_minute(-1), 6),
            ("A", at_minute(1440, -1), 9),
        ),
        [("A", SUNDAY, 240_000_000, 3.0), ("A", MONDAY, 1, 9.0)],
    ),
    "cross_rates": QueryCase(
        quotes(
            ("EUR", at_minute(0), 1),
            ("EUR", at_minute(1, -1), 2),
            ("GBP", at_minute(0), 2, 4),
            ("GBP", at_minute(1), 5),
        )
        | INSTRUMENT_TABLES,
        [(MIDNIGHT, "EUR", "GBP", 0.5)],
    ),
    "quotes_in_euro": QueryCase(
        quotes(
            ("EUR", at_minute(-1), 1, 3),
            ("EUR", at_minute(-1), 1, 2),
            *[
                ("A", time, 4, 6)
                for time in (
                    at_minute(-1, -1),
                    at_minute(-1),
                    at_minute(4),
                    at_minute(4, 1),
                )
            ],
        ),
        [
            (at_minute(-1, -1), None, None),
            (at_minute(-1), 2, 3),
            (at_minute(4), 2, 3),
            (at_minute(4, 1), None, None),
        ],
        "rate_time bid_eur ask_eur",
    ),
    "price_at_request": QueryCase(
        quotes(
            ("EUR", at_minute(0), 1, 1, at_minute(1)),
            ("EUR", at_minute(3), 2, 2, at_minute(2)),
        )
        | {
            "chart_requests": [
                *map(
                    request,
                    range(4),
                    (at_minute(1, -1), at_minute(1), at_minute(3, -1), at_minute(3)),
                )
            ]
        },
        [(0, None), (1, 1), (2, 1), (3, 2)],
        "request_id bid",
    ),
    # Go long at 2 on Sunday, paying a half-spread of 1. Monday's 4 and 0.5 cut equity to a quarter; reversing costs 2.
    "trading_rule_backtest": QueryCase(
        quotes(
            *[
                ("A", at_minute(n - 16), bid, bid * e**2)
                for n, bid in enumerate([1] * 14 + [1.5, 2, 4, 0.5])
            ]
        ),
        [
            ("A", 15, SUNDAY, 1, 1, 1.0, 1 / e),
            ("A", 15, MONDAY, 1, -1, 0.25, 0.25 / e**3),
        ],
        where="lookback = 15",
    ),
}

HISTORY_CASES = {
    "audit_daily_history": QueryCase(
        history(
            make_daily_row("sound", MONDAY, 1, max_bid=2),
            *[make_daily_row("twice", MONDAY, 1, max_bid=2, open_ask=None)] * 2,
            make_daily_row("wrong", MONDAY, 1),
            make_daily_row("wrong", MONDAY, 1, max_bid=2, close_bid=0),
        ),
        [
            ("twice", "missing_price", 2),
            ("twice", "repeated", 2),
            ("wrong", "conflicting", 2),
        ]
        + [
            ("wrong", problem, 1)
            for problem in ("min_equals_max", "not_positive", "outside_range")
        ],
        "ticker problem rows_hit",
    ),
    "repair_daily_history": QueryCase(
        history(
            make_daily_row("gap", MONDAY, 1, max_bid=3, open_bid=None),
            make_daily_row("none", MONDAY, None),
            make_daily_row("sound", MONDAY, 1, max_bid=3),
            *[make_daily_row("twice", MONDAY, price) for price in (1, 1, 4)],
        ),
        [
            ("gap", 2, 3, "repaired"),
            ("none", None, None, "beyond_repair"),
            ("sound", 1, 3, "sound"),
        ]
        + [("twice", 2.5, 4, "repaired")],
        "ticker open_bid max_bid outcome",
    ),
    "missing_daily_rows": QueryCase(
        history(
            *[make_daily_row("a", day(offset), None) for offset in (-3, 0, 0, 2, 8)]
        ),
        [("a", day(1), day(1), 1), ("a", day(3), day(7), 3)],
    ),
    "reconcile_daily_history": QueryCase(
        quotes(*[(ticker, MIDNIGHT, 1000) for ticker in "ABC"])
        | history(
            make_daily_row("b", MONDAY, 1000, min_bid=997.9, max_bid=None),
            a=[1002, 5],
            d=[1],
        ),
        [
            ("a", 2, 0, "agrees"),
            ("b", 1, 2, "differs"),
            ("c", 0, None, "not_stored"),
            ("d", 2, None, "no_quotes"),
        ],
        "ticker stored_rows differing status",
    ),
    "daily_returns": QueryCase(
        history(make_daily_row("a", MONDAY, 1), a=[2, 0, None, 3]),
        [("a", MONDAY, 2, None, None, 100), ("a", day(3), 3, MONDAY, log(1.5), 150)],
    ),
    "moving_average_bands": QueryCase(
        history(a=[21] + [1] * 20),
        [
            (TUESDAY, 2, 11, 31.0),
            (day(19), 20, 2, 2 + 2 * 19**0.5),
            (day(20), 20, 1, 1.0),
        ],
        "trade_date close_count moving_mean upper_band",
        f"trade_date = '{TUESDAY}' OR close_count = 20",
    ),
    "exponential_trend": QueryCase(
        history(a=[1, None, 352]),
        [("a", MONDAY, 1, 1, 1), ("a", day(2), 352, 55.0, 27.0)],
    ),
    "max_drawdown": QueryCase(
        history(a=[4, 4, 2, 2, 3.9, 4, 8, 4], b=[2, 1, 1.9]),
        [("a", 0.5, MONDAY, day(2), day(5)), ("b", 0.5, MONDAY, TUESDAY, None)],
    ),
    "top_movers": QueryCase(
        history(a=[1, 2], B=[1, 2], c=[1, 3], d=[4, 1], e=[1, 5], f=[1, 6]),
        [
            (1, "f", log(6)),
            (2, "e", log(5)),
            (3, "d", -log(4)),
            (4, "c", log(3)),
            (5, "B", log(2)),
        ],
        "place ticker log_return",
    ),
    "dollar_index": QueryCase(
        history(eur=[1, 4, 1], gbp=[1, 1], xyz=[1, 9]) | INSTRUMENT_TABLES,
        [(TUESDAY, 2, 50.0), (day(2), 1, 200.0)],
    ),
    "period_bars": QueryCase(
        history(
            make_daily_row("a", SUNDAY, 5), make_daily_row("a", MONDAY, 4), a=[2, 1, 0]
        ),
        [
            ("month", SUNDAY, 5, 1, 3),
            ("week", day(-7), 5, 5, 1),
            ("week", MONDAY, 3, 1, 2),
        ]
        + [("year", parse_date("2015-01-01"), 5, 1, 3)],
        "period_kind period_start open_bid close_bid day_count",
    ),
    "return_correlations": QueryCase(
        history(
            eur=[1, 2] * 5 + [1], ten=[4, 1] * 5 + [4], nine=[1, 2] * 5, peg=[1] * 11
        )
        | INSTRUMENT_TABLES,
        [("TEN", "EUR", 10, -1.0, -2.0)],
    ),
    "series_long": QueryCase(
        history(make_daily_row("A", MONDAY, 0), a=[3, None, 5]),
        [("A_min_ask", MONDAY, 1, 2), ("A_min_ask", day(2), 2, 5)],
        where="series = 'A_min_ask'",
    ),
    # The tail contains one observation with 20 prior losses and two with 21.
    "value_at_risk": QueryCase(
        history(a=[16, 8] + [6] * 19 + [3, 0.75]),
        [
            ("a", day(21), 0.5, 20, 0.5, 0.5, False),
            ("a", day(22), 0.75, 21, 0.5, 0.5, True),
        ],
    ),
    # The EUR pattern starts on day 12, so the other ticker's window ending that day overlaps it and is excluded.
    "similar_price_patterns": QueryCase(
        history(eur=[None] * 11 + [1] * 11, b=[1, 2] + [1] * 10 + [3])
        | INSTRUMENT_TABLES,
        [
            ("EUR", 1, "B", day(11), log(2), log(3)),
            ("EUR", 2, "B", day(10), hypot(log(2), log(2)), 0),
        ],
    ),
}

FRIDAY_QUOTE_TIME = at_minute(-3 * 1440)
RECORD_CASES = {
    "poll_freshness": QueryCase(
        polled(
            *[
                (FRIDAY_QUOTE_TIME + days * DAY + SECOND, FRIDAY_QUOTE_TIME, 1)
                for days in (0, 0, 1, 2)
            ]
        ),
        [(day(-3), 2, 1, 1), (day(-2), 1, 0, 86_401), (SUNDAY, 1, 0, 172_801)],
        "poll_date valid_answers quote_count max_age",
    ),
    "delivery_repeats": QueryCase(
        delivered(
            *[
                (number, MIDNIGHT, MIDNIGHT, price)
                for number, price in ((1, 1), (1, 1), (1, 1), (2, 1), (3, 2))
            ]
        ),
        [("EUR", MONDAY, 5, 2, 1, 2)],
    ),
    "unprocessed_minutes": QueryCase(
        delivered(
            (1, at_minute(9), at_minute(1, -1), 1),
            (2, at_minute(8), at_minute(1), 1),
            *[(3, at_minute(7), at_minute(1), 1)] * 2,
        )
        | {
            "quote_lines": [
                ("any", "EUR,2015-11-02 00:00,5,5"),
                ("any", "EUR,2015-11-02 00:01,0,5"),
            ]
        },
        [("EUR", at_minute(1), 2, at_minute(7))],
    ),
    "stream_poll_delivery": QueryCase(
        polled((MIDNIGHT, MIDNIGHT, 1), (MIDNIGHT, MIDNIGHT, 2))
        | delivered(
            *[(1, at_minute(5), MIDNIGHT, 1.0)] * 2,
            (2, at_minute(-5), MIDNIGHT, 1),
            (3, MIDNIGHT, at_minute(0, 1), 2),
        ),
        [(0, "EUR_USD", MIDNIGHT, 2, at_minute(-5)), (1, "EUR_USD", MIDNIGHT, 0, None)],
    ),
    "stream_to_24h_chart": QueryCase(
        delivered((1, at_minute(1), MIDNIGHT, 1), (2, at_minute(2), at_minute(0, 9), 3))
        | {
            "chart_requests": [
                *map(
                    request,
                    range(4),
                    (
                        at_minute(1, -1),
                        at_minute(1),
                        at_minute(1440, -1),
                        at_minute(1440),
                    ),
                )
            ]
        },
        [
            (1, "EUR", MIDNIGHT, MIDNIGHT - 8 * HOUR, 1, 1),
            (2, "EUR", MIDNIGHT, MIDNIGHT - 8 * HOUR, 2, 2),
        ],
    ),
    "route_chart_requests": QueryCase(
        {
            "chart_requests": [
                request(1, chart="Daily", one=None),
                request(2, one="no_thanks"),
                request(
                    3,
                    chart="historical",
                    two=" gbp",
                    start="2015/2/30",
                    metrics=["Close_bid"],
                ),
                request(
                    4,
                    chart="historical",
                    start="2015  11 2",
                    metrics=[METRICS[1], None, *METRICS[:2]],
                ),
            ]
        }
        | INSTRUMENT_TABLES,
        [
            (1, True, None, "", "bad_range"),
            (2, True, None, "", "no_instrument"),
            (3, False, None, "", "no_metrics"),
        ]
        + [(4, True, MONDAY, "open_ask,open_bid", "ok")],
        "request_id all_listed from_date metrics status",
    ),
}
CASES = QUOTE_CASES | HISTORY_CASES | RECORD_CASES


@pytest.fixture(scope="module")
def results(spark, pool, tmp_path_factory):
    def run_case(query, case, data_dir):
        return sorted(
            collect_rows(
                QUERIES[query](spark, data_dir).filter(case.where),
                *case.columns.split(),
            )
        )

    return {
        query: pool.submit(
            run_case,
            query,
            case,
            write_tables(tmp_path_factory.mktemp(query), case.tables),
        )
        for query, case in CASES.items()
    }


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(results, query):
    expected = [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in CASES[query].rows
    ]
    assert results[query].result() == expected
