"""Properties that keep the jobs fast on large, skewed data: bounded groups, few shuffles, pruned scans."""

from __future__ import annotations

import random
import re
import statistics

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit

from quotelake.functions.times import DAY, HOUR, MINUTE, SECOND
from quotelake.jobs.serving import last_days_from_files
from quotelake.operators import blocks, charts
from quotelake.operators.joins import broadcast_if_small, prefilter
from quotelake.operators.quantiles import summarise_distinct
from quotelake.plans.catalog import QUERIES
from quotelake.session import MAX_BLOCK_ROWS
from quotelake.sources import schemas
from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.tables import (
    at,
    collect_row_counts,
    make_daily_row,
    make_df,
    parse_date,
    get_query_plan,
    collect_rows,
    write_tables,
)

START = at("2015-10-01")


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def make_quotes_at_interval(interval, count, ticker="EUR"):
    return [(ticker, START + n * interval, 1.0 + n, 2.0) for n in range(count)]


@pytest.mark.parametrize(
    ("step", "length"),
    [(HOUR, DAY), (10 * MINUTE, 6 * HOUR), (MINUTE, HOUR), (SECOND, SECOND)],
)
def test_block_length_decreases_as_quote_frequency_increases(cramped, step, length):
    assert (
        blocks.plan_blocks(
            make_df(cramped, schemas.QUOTE, make_quotes_at_interval(step, 200)),
            ["ticker"],
        ).length
        == length
    )


def test_skewed_hour_is_split_even_below_row_limit(spark):
    quotes = (
        make_quotes_at_interval(MINUTE, 60_000)
        + make_quotes_at_interval(MINUTE, 1) * 30_000
    )
    assert (
        blocks.plan_blocks(make_df(spark, schemas.QUOTE, quotes), ["ticker"]).length
        == SECOND
    )


def test_only_skewed_hour_is_split_into_one_second_blocks(cramped):
    quotes_df = make_df(
        cramped,
        schemas.QUOTE,
        make_quotes_at_interval(SECOND / 10, 300) * 3
        + make_quotes_at_interval(MINUTE, 120, "JPY"),
    )
    block_sizes_df = (
        blocks.deduplicate_in_blocks(quotes_df, {"bid": F.max})
        .groupBy("ticker", "block")
        .count()
    )
    assert collect_row_counts(block_sizes_df, "ticker", "count") == {
        ("EUR", 10): 30,
        ("JPY", 60): 2,
    }


@pytest.mark.parametrize("reach", [1, 3])
def test_cross_block_lag_and_lead_match_full_series_window(spark, reach):
    rng = random.Random(reach)
    sizes = [rng.choice([0, 1, 2, 5, 13, 30]) for _ in range(60)]
    timestamps = [
        START + minute * MINUTE + n * SECOND
        for minute, size in enumerate(sizes)
        for n in range(size)
    ]
    quotes_df = make_df(
        spark,
        schemas.QUOTE,
        [(rng.choice("AAB"), ts, rng.random(), 1.0) for ts in timestamps],
    )

    def build_window_columns(window):
        return {
            "back": lag("bid", reach).over(window),
            "ahead": lead("bid", reach).over(window),
        }

    expected_df = quotes_df.withColumns(
        build_window_columns(Window.partitionBy("ticker").orderBy("rate_time"))
    )
    for predicate in (lit(True), col("back") < col("ahead")):
        actual_df = blocks.with_cross_block_window(
            blocks.with_block(quotes_df, MINUTE),
            "rate_time",
            reach,
            build_window_columns,
            predicate,
        )
        assert collect_row_counts(actual_df) == collect_row_counts(
            expected_df.where(predicate)
        )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_medians_are_exact_for_large_tied_and_narrow_range_groups(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    groups = {
        "even": [rng.lognormvariate(0, 2) for _ in range(120_000)],
        "tied": [float(rng.randrange(3)) for _ in range(30_001)],
        "split": [0.0, 1.0] * 10_000,
        "packed": [1.04, *(1 + rng.random() / 1e9 for _ in range(30_001))],
        "signed": [rng.gauss(-0.1, 1) for _ in range(1000)],
        "two": [1.0, 4.0],
        "one": [7.0],
    }
    rows = [(name, i, value) for name in groups for i, value in enumerate(groups[name])]
    with_duplicates_df = make_df(
        spark, "name string, number int, x double", rows + rows[::3]
    ).repartition(5)
    medians_df = summarise_distinct(with_duplicates_df, {"name": col("name")}, col("x"))
    assert dict(collect_rows(medians_df, "name", "median")) == {
        name: statistics.median(groups[name]) for name in groups
    }


def test_does_not_broadcast_above_size_limit(spark, cramped):
    for session, is_broadcast in ((spark, True), (cramped, False)):
        large_df = session.range(100)
        small_df = session.range(3)
        assert (
            "BroadcastExchange"
            in get_plan_operators(large_df.join(broadcast_if_small(small_df), "id"))
        ) == is_broadcast
        assert prefilter(large_df, small_df).count() == (3 if is_broadcast else 100)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        ("normalize_usd", 0),
        ("read_quotes_csv", 0),
        ("quotes_by_side", 0),
        ("daily_extremes", 1),
        ("approx_spread_quantiles", 1),
        ("price_spikes", 2),
        ("stale_price_runs", 2),
        ("daily_time_weighted_price", 2),
        ("rolling_24h_range", 2),
        ("realized_volatility", 2),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(
    spark, odd_dir, query, shuffles
):
    operators = get_plan_operators(QUERIES[query](spark, odd_dir))
    assert operators.count("Exchange") == shuffles
    assert not any(
        re.search("Python|Pandas|Cartesian|NestedLoop", op) for op in operators
    )


def test_daily_metrics_do_not_sort_or_shuffle_quotes(spark, odd_dir):
    operators = get_plan_operators(QUERIES["daily_metrics"](spark, odd_dir))
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")
    assert not any(op.startswith("Sort") for op in operators)


def test_each_input_is_parsed_once(spark, odd_dir):
    assert (
        get_query_plan(QUERIES["normalize_usd"](spark, odd_dir)).count("parseJson") == 1
    )
    assert get_query_plan(QUERIES["minute_mean"](spark, odd_dir)).count("RLIKE") == 1


def test_top_movers_uses_partial_window_group_limit(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(QUERIES["top_movers"](spark, odd_dir)),
    )


def test_last_24h_overlay_pushes_down_ticker_and_time_filters(spark, odd_dir):
    plan = get_query_plan(QUERIES["last_24h_overlay"](spark, odd_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan).group()
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(ticker",
            "GreaterThanOrEqual(rate_time",
            "LessThan(rate_time",
        )
    )
    assert "arrived_at" not in plan


def test_date_range_prunes_partitions_and_columns(spark, lake):
    table = lake.daily(spark)
    table.replace_partitions(
        make_df(
            spark,
            schemas.DAILY_HISTORY,
            [make_daily_row("eur", parse_date("2015-01-02"), 1)],
        )
    )
    plan = get_query_plan(
        charts.date_range(table.read(spark), "eur", ["max_ask"], "2015/1/1", "2015/1/3")
    )
    assert re.search(r"PartitionFilters: .*>= 2015-01-01.*<= 2015-01-03", plan)
    assert "ReadSchema: struct<ticker:string,max_ask:decimal(38,20)>" in plan


@pytest.mark.parametrize("query", ["historical_range", "historical_overlay"])
def test_historical_queries_push_down_ticker_filter(spark, odd_dir, query):
    assert re.search(
        r"PushedFilters: .*In\(ticker, .*eur",
        get_query_plan(QUERIES[query](spark, odd_dir)),
    )


@pytest.mark.parametrize("query", ["historical_chart", "last_24h_chart"])
def test_chart_queries_explode_only_points_in_requested_range(spark, odd_dir, query):
    assert "inline(slice(points" in get_query_plan(QUERIES[query](spark, odd_dir))


def test_daily_metrics_above_broadcast_limit_reduce_quotes_before_shuffle(
    cramped, odd_dir
):
    result_df = QUERIES["daily_metrics"](cramped, odd_dir)
    operators = get_plan_operators(result_df)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert (
        get_query_plan(result_df).count("usd_quotes")
        == len(re.findall(r"rank\(.*\), 1, Partial", get_query_plan(result_df)))
        == 2
    )


def get_max_window_partition_sizes(df):
    """Yield the row count of the largest partition of each window in the analyzed plan of ``df``."""
    spark = df.sparkSession
    stack = [df._jdf.queryExecution().analyzed()]
    sql = spark._jvm.org.apache.spark.sql
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            key_projection = sql.catalyst.plans.logical.Project(
                node.partitionSpec(), node.child()
            )
            keys_df = DataFrame(
                sql.classic.Dataset.ofRows(spark._jsparkSession, key_projection), spark
            )
            yield keys_df.groupBy(keys_df.columns).count().agg(F.max("count")).first()[
                0
            ]


@pytest.mark.parametrize("query", ["price_spikes", "stale_price_runs"])
def test_window_partitions_stay_within_row_limit_for_hot_ticker(spark, tmp_path, query):
    session, max_rows = spark.newSession(), 15_000
    session.conf.set(MAX_BLOCK_ROWS.setting, max_rows)
    timestamps = [START + n * SECOND / 4 for n in range(4 * 3600 * 5)]
    timestamps += [START + HOUR + n * SECOND / 999 for n in range(9000)]
    quotes = [
        ("EUR", ts, 1.1 if n % 9001 == 9000 else 1.0, 2.0, ts)
        for n, ts in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path, {"usd_quotes": quotes})
    result_df = QUERIES[query](session, data_dir)
    assert_same_rows(result_df.toArrow(), run_sql(get_reference_sql(query), data_dir))
    partition_sizes = list(get_max_window_partition_sizes(result_df))
    assert len(partition_sizes) >= 3
    assert max(partition_sizes) <= max_rows
