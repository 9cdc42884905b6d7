"""Queries for the chart page: labelled time series for a date range or the last 24 hours."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    date_add,
    date_sub,
    equal_null,
    explode,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    size,
    struct,
    try_multiply,
    upper,
    when,
)

from quotelake.functions.form_fields import (
    parse_metrics,
    parse_ticker,
    parse_date_text,
    within_bounds,
)
from quotelake.functions.prices import METRICS, SIDES, metrics_as_doubles
from quotelake.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    PACIFIC,
    as_utc,
    date_of,
    to_zone,
    units_between,
    utc_literal,
)
from quotelake.operators.as_of import join_max_as_of
from quotelake.operators.csv_lines import lines_of_days, quotes_of_lines
from quotelake.operators.joins import broadcast_if_small, prefilter, join_ordered_series
from quotelake.operators.quotes import (
    TICKER_MINUTE_KEYS,
    minute_means,
    upper_tickers,
    with_minute,
)
from quotelake.session import MAX_SERIES_POINTS
from quotelake.sources.scratch import materialize

# Longer tickers have too many case variants to enumerate.
LONGEST_SPELLED = 6


def validate_metrics(metrics: Sequence[str]) -> list[str]:
    """Return ``metrics`` deduplicated, raising ``ValueError`` for any name that is not a daily metric."""
    unknown = [name for name in metrics if name not in METRICS]
    if unknown:
        raise ValueError(
            f"Unknown metrics {unknown}; choose from {', '.join(METRICS)}."
        )
    return list(dict.fromkeys(metrics))


def _series_label(name: Column | str) -> Column:
    return concat("ticker", lit("_"), name).alias("series")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's form fields into a chart type, tickers, date bounds and metrics."""
    data_range = col("data_range")
    return requests.select(
        "request_id",
        "requested_at",
        when(data_range == "historical", "historical")
        .when(data_range == "daily", "last_24h")
        .alias("chart"),
        parse_ticker(col("instrument_one")).alias("ticker_one"),
        parse_ticker(col("instrument_two")).alias("ticker_two"),
        parse_date_text(col("start_date")).alias("from_date"),
        parse_date_text(col("end_date")).alias("to_date"),
        parse_metrics(col("values_to_show")).alias("metrics"),
    )


def route_requests(requests: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each parsed request with its validation ``status`` and whether all its tickers are listed."""
    routed = resolve_requests(requests)
    listed_tickers = instruments.select("ticker").distinct()
    for suffix in ("one", "two"):
        lookup = listed_tickers.select(col("ticker").alias(f"listed_{suffix}"))
        routed = routed.join(
            lookup, col(f"ticker_{suffix}") == col(f"listed_{suffix}"), "left"
        )
    all_listed = equal_null("ticker_one", "listed_one") & equal_null(
        "ticker_two", "listed_two"
    )
    status = (
        when(col("chart").isNull(), "bad_range")
        .when(coalesce("ticker_one", "ticker_two").isNull(), "no_instrument")
        .when((col("chart") == "historical") & (size("metrics") == 0), "no_metrics")
        .otherwise("ok")
    )
    return routed.select(
        "request_id",
        "chart",
        "ticker_one",
        "ticker_two",
        all_listed.alias("all_listed"),
        "from_date",
        "to_date",
        array_join("metrics", ",").alias("metrics"),
        status.alias("status"),
    )


def _requested_tickers(requests: DataFrame, chart: str) -> DataFrame:
    """Return one row per request of type ``chart`` and distinct requested ticker."""
    tickers = array_distinct(array_compact(array("ticker_one", "ticker_two")))
    return (
        resolve_requests(requests)
        .filter(col("chart") == chart)
        .withColumn("ticker", explode(tickers))
    )


def historical_series(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the stored series for each historical request's tickers and metrics, each ordered by date.

    A ticker has a few hundred rows per year. If reruns have left one with too many to collect into an array, its
    rows go through a regular join, which Spark can split across tasks, and that part of the result is sorted.
    """
    requested = _requested_tickers(requests, "historical").withColumn(
        "metric", explode("metrics")
    )
    metric_index = array_position(lit(list(METRICS)), col("metric")).alias("place")
    requested = requested.select(
        "request_id",
        "ticker",
        _series_label("metric"),
        metric_index,
        "from_date",
        "to_date",
    )
    daily_metrics = upper_tickers(history).select(
        "ticker", "trade_date", *metrics_as_doubles()
    )
    bounds = col("from_date"), col("to_date")

    def select_points(df: DataFrame) -> DataFrame:
        price = coalesce(
            *[
                when(col("place") == n, col(metric))
                for n, metric in enumerate(METRICS, 1)
            ]
        )
        return df.select("request_id", "series", "trade_date", price.alias("price"))

    skewed_tickers = (
        daily_metrics.groupBy("ticker")
        .count()
        .filter(col("count") > MAX_SERIES_POINTS.get(history.sparkSession))
    )
    if skewed_tickers.isEmpty():
        return select_points(
            join_ordered_series(
                requested, daily_metrics, ["ticker"], "trade_date", bounds
            )
        )
    unskewed_requests, skewed_requests = (
        requested.join(skewed_tickers, "ticker", how) for how in ("anti", "semi")
    )
    skewed_rows = skewed_requests.join(daily_metrics, "ticker").filter(
        within_bounds(col("trade_date"), *bounds)
    )
    skewed_series = select_points(skewed_rows).orderBy(
        "request_id", "series", "trade_date"
    )
    return select_points(
        join_ordered_series(
            unskewed_requests, daily_metrics, ["ticker"], "trade_date", bounds
        )
    ).union(skewed_series)


def requested_ticker_days(requests: DataFrame) -> DataFrame:
    """Return each ``ticker`` and ``trade_date`` a last-24-hours request needs: its own date and the day before."""
    dates = array(date_of("requested_at"), date_sub(date_of("requested_at"), 1))
    return (
        _requested_tickers(requests, "last_24h")
        .select("ticker", explode(dates).alias("trade_date"))
        .distinct()
    )


def _join_last_24h(requests: DataFrame, minutes: DataFrame) -> DataFrame:
    """Join each request to its ticker's ``minutes`` in the 24 hours up to ``requested_at``, in time order.

    Each minute is replicated under its own date and the next, so a request can use its date as a join key
    and find all of its 24 hours among at most 2880 minutes.
    """
    quote_date = date_of("quote_minute")
    requested_at = col("requested_at")
    keyed_minutes = minutes.withColumn(
        "request_date", explode(array(quote_date, date_add(quote_date, 1)))
    )
    keyed_requests = requests.withColumn("request_date", date_of("requested_at"))
    bounds = requested_at - lit(DAY - MICROSECOND), requested_at
    return join_ordered_series(
        keyed_requests,
        keyed_minutes,
        ["ticker", "request_date"],
        "quote_minute",
        bounds,
    )


def last_24h_series(
    requests: DataFrame, lines: DataFrame, zone: str = PACIFIC
) -> DataFrame:
    """Return each last-24-hours request's per-minute mean bid and ask from the CSV ``lines``, in time order.

    Lines for tickers and days that no request needs are filtered out before parsing.
    """
    quotes = quotes_of_lines(lines_of_days(lines, requested_ticker_days(requests)))
    minutes = minute_means(quotes).select(
        *TICKER_MINUTE_KEYS, to_zone("quote_minute", zone).alias("local_minute"), *SIDES
    )
    requested_sides = _requested_tickers(requests, "last_24h").withColumn(
        "side", explode(lit(list(SIDES)))
    )
    is_bid = (col("side") == "bid").alias("is_bid")
    series = requested_sides.select(
        "request_id", "ticker", _series_label("side"), is_bid, "requested_at"
    )
    joined = _join_last_24h(series, minutes)
    price = when(col("is_bid"), col("bid")).otherwise(col("ask")).alias("price")
    return joined.select(
        "request_id",
        "series",
        col("quote_minute").alias("utc_minute"),
        "local_minute",
        price,
    )


def last_24h_series_as_of(
    requests: DataFrame, quotes: DataFrame, zone: str = PACIFIC
) -> DataFrame:
    """Return each last-24-hours request's per-minute means, using only quotes that had arrived by request time.

    To avoid joining requests to individual quotes, requests are unioned with each minute's arrivals and
    pick up the running totals as of their timestamp.
    """
    requested = _requested_tickers(requests, "last_24h").select(
        "request_id", "ticker", "requested_at"
    )
    filtered_quotes = prefilter(
        quotes.withColumn("trade_date", date_of("rate_time")),
        requested_ticker_days(requests),
    )
    arrivals = with_minute(filtered_quotes).groupBy(
        *TICKER_MINUTE_KEYS, col("arrived_at").alias("moment")
    )
    arrivals = arrivals.agg(
        *[F.sum(side).alias(side) for side in SIDES], count("*").alias("rows")
    )
    request_minutes = _join_last_24h(
        requested, with_minute(filtered_quotes).select(*TICKER_MINUTE_KEYS).distinct()
    )
    request_events = request_minutes.select(
        "request_id", *TICKER_MINUTE_KEYS, col("requested_at").alias("moment")
    )

    running_window = Window.partitionBy(*TICKER_MINUTE_KEYS).orderBy("moment")
    means = {
        side: F.sum(side).over(running_window) / F.sum("rows").over(running_window)
        for side in SIDES
    }
    events = arrivals.unionByName(request_events, allowMissingColumns=True)
    request_means = events.withColumns(means).dropna(subset=["request_id", "bid"])
    time_cols = col("quote_minute").alias("utc_minute"), to_zone(
        "quote_minute", zone
    ).alias("local_minute")
    series = request_means.select(
        "request_id", "ticker", *time_cols, *SIDES
    ).repartition("request_id")
    return series.sortWithinPartitions("request_id", "ticker", "utc_minute")


def date_range(
    history: DataFrame,
    ticker: str,
    metrics: Sequence[str],
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return one ticker's stored ``metrics`` ordered by date. A blank or unparseable date leaves that bound open."""
    columns = validate_metrics(metrics)
    return (
        _filter_history(history, [ticker], start, end)
        .select("trade_date", *columns)
        .orderBy("trade_date")
    )


def overlay_by_date(
    history: DataFrame,
    tickers: Sequence[str],
    metrics: Sequence[str],
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Pivot to one row per date with a ``<ticker>_<metric>`` column per combination, averaging duplicate days."""
    tickers = list(dict.fromkeys(ticker.lower() for ticker in tickers))
    columns = [
        avg(when(lower("ticker") == ticker, col(metric).cast("double"))).alias(
            f"{ticker}_{metric}"
        )
        for ticker in tickers
        for metric in validate_metrics(metrics)
    ]
    filtered = _filter_history(history, tickers, start, end)
    pivoted = (
        filtered.groupBy("trade_date").agg(*columns)
        if columns
        else filtered.select("trade_date").distinct()
    )
    return pivoted.orderBy("trade_date")


def _filter_history(
    history: DataFrame, tickers: Sequence[str], start: str | None, end: str | None
) -> DataFrame:
    start_date, end_date = (
        parse_date_text(lit(text).cast("string")) for text in (start, end)
    )
    ticker_filter = lower("ticker").isin([ticker.lower() for ticker in tickers])
    if all(ticker.isascii() and len(ticker) <= LONGEST_SPELLED for ticker in tickers):
        # Unlike a filter on lower(ticker), an IN list of case variants can be pushed down to skip row groups.
        case_variants = (
            product(*zip(ticker.lower(), ticker.upper())) for ticker in tickers
        )
        ticker_filter = col("ticker").isin(
            ["".join(letters) for variants in case_variants for letters in variants]
        )
    return history.filter(
        ticker_filter & within_bounds(col("trade_date"), start_date, end_date)
    )


def minute_series(quotes: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Return each ticker's mean bid and ask per minute in time order, with the local time in ``zone``."""
    means = minute_means(quotes).withColumnRenamed("quote_minute", "utc_minute")
    local_minute = to_zone("utc_minute", zone).alias("local_minute")
    return means.select(
        "ticker", "utc_minute", local_minute, *SIDES, "row_count"
    ).orderBy("ticker", "utc_minute")


def overlay_last_24h(
    quotes: DataFrame, tickers: Sequence[str], as_of: datetime, zone: str = PACIFIC
) -> DataFrame:
    """Return the minute series of ``tickers`` for the 1440 minutes ending with the one that contains ``as_of``."""
    end = as_utc(as_of).replace(second=0, microsecond=0) + MINUTE
    rate_time = col("rate_time")
    recent_quotes = quotes.filter(
        (rate_time >= utc_literal(end - DAY)) & (rate_time < utc_literal(end))
    )
    return minute_series(
        recent_quotes.filter(col("ticker").isin(list(tickers))), zone
    ).drop("row_count")


def labelled_series(history: DataFrame) -> DataFrame:
    """Unpivot the daily table into one numbered series per ticker and metric, averaging duplicate days."""
    daily_metrics = (
        upper_tickers(history)
        .groupBy("ticker", "trade_date")
        .agg(*[avg(col(metric).cast("double")).alias(metric) for metric in METRICS])
    )
    # A running count per metric numbers all eight series in one pass, before the unpivot multiplies the rows.
    running_window = (
        Window.partitionBy("ticker")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = daily_metrics.withColumns(
        {
            f"{metric}_no": count(metric).over(running_window).cast("int")
            for metric in METRICS
        }
    )
    points = [
        struct(
            lit(metric).alias("metric"),
            col(f"{metric}_no").alias("point_no"),
            col(metric).alias("price"),
        )
        for metric in METRICS
    ]
    unpivoted = numbered.select("ticker", "trade_date", inline(array(*points))).filter(
        col("price").isNotNull()
    )
    return unpivoted.select(_series_label("metric"), "trade_date", "point_no", "price")


def downsample(quotes: DataFrame, num_buckets: int = 200) -> DataFrame:
    """Split each ticker's time span into ``num_buckets`` and keep each bucket's first, last, min and max bid.

    Rendered at one bucket per pixel, these points produce the same chart as the full series (the M4
    aggregation of Jugel et al., 2014). Ties on bid are broken by earliest timestamp.
    """
    rate_time, bid = col("rate_time"), col("bid")
    spans = materialize(
        quotes.groupBy("ticker").agg(
            F.min(rate_time).alias("first_time"), F.max(rate_time).alias("last_time")
        )
    )
    spans = spans.withColumn(
        "span", units_between(col("first_time"), col("last_time")) + 1
    )
    elapsed = units_between(col("first_time"), rate_time)
    # Fall back to much slower decimal arithmetic only on bigint overflow, which takes a span of centuries.
    numerators = (
        try_multiply(elapsed, lit(num_buckets)),
        elapsed.cast("decimal(20,0)") * num_buckets,
    )
    bucket = coalesce(
        *[call_function("div", numerator, col("span")) for numerator in numerators]
    )
    points = (
        quotes.groupBy(rate_time, "ticker")
        .agg(F.max(bid).alias("bid"))
        .join(broadcast_if_small(spans), "ticker")
    )
    point = struct(rate_time, bid)
    lowest, highest = (
        min_by(point, struct(sort_key, rate_time)) for sort_key in (bid, -bid)
    )
    m4_points = array_distinct(array(F.min(point), F.max(point), lowest, highest))
    buckets = points.groupBy(bucket.cast("int").alias("bucket_no"), "ticker").agg(
        m4_points.alias("kept")
    )
    return buckets.select("ticker", "bucket_no", inline("kept")).select(
        "ticker", "rate_time", "bucket_no", "bid"
    )


def quotes_as_of_requests(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each request's first currency that was quoted and stored by request time."""
    request_events = requests.select(
        "request_id",
        upper("instrument_one").alias("ticker"),
        col("requested_at").alias("moment"),
    )
    quote_events = quotes.select(
        "ticker",
        greatest("rate_time", "arrived_at").alias("moment"),
        struct("rate_time", *SIDES).alias("quote"),
    )
    return join_max_as_of(
        request_events, quote_events, "ticker", "moment", "quote"
    ).select("request_id", "ticker", "quote.*")
