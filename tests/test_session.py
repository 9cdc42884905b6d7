"""Test that user settings override library defaults and that results don't depend on how the session was created."""

from __future__ import annotations

from quotelake.operators.parsing import ALLOW_DUPLICATE_KEYS_SETTING
from quotelake.plans.catalog import QUERIES
from quotelake.plans.streams import stream_poll_health
from quotelake.session import SMALL_PARTITION_SETTINGS
from tests.tables import at, payload, record, collect_rows, write_tables


def test_defaults_do_not_override_user_settings(spark):
    assert {
        setting: spark.conf.get(setting) for setting in SMALL_PARTITION_SETTINGS
    } == SMALL_PARTITION_SETTINGS
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_stream_changes_only_duplicate_keys_setting_in_caller_session(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    stream_poll_health(session, odd_dir)
    assert session.conf.getAll == original_conf | {ALLOW_DUPLICATE_KEYS_SETTING: "true"}


def test_duplicate_json_keys_are_accepted_in_default_session(spark, pool, tmp_path):
    noon = at("2015-11-03 12:00")
    text = payload("EUR_USD", noon, 1.5, 2)[:-1] + ', "note": 1, "note": 2}'
    tables = {
        "stream_records": [record(1, noon, text)],
        "poll_responses": [(1, "EUR_USD", noon, text)],
    }
    data_dir = write_tables(
        tmp_path, tables | {"instruments": [("EUR_USD", "EUR", "Euro")]}
    )
    expected = {
        ("rejected_records", "reason"): [],
        ("publish_poll_responses", "payload"): [(text,)],
        ("stream_ingest_raw", "payload"): [(text,)],
        ("supported_quotes", "bid"): [(1.5,)],
        ("stream_poll_health", "priced"): [(1,)],
    }

    def run_in_new_session(query, column):
        session = spark.newSession()
        assert session.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) == "false"
        return collect_rows(QUERIES[query](session, data_dir), column)

    assert list(pool.map(run_in_new_session, *zip(*expected))) == list(
        expected.values()
    )
