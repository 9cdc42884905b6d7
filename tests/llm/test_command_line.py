from __future__ import annotations

import pytest

from quotelake.llm import __main__ as command_line
from tests.tables import collect_row_counts, collect_rows, write_table


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command and reads its output table."""
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)

    def run_command(*args):
        command_line.main([*map(str, args), "--output", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_corpus_query_writes_to_new_output_directory(command, sample_dir):
    rules_per_policy = collect_row_counts(
        command("quality_ablations", "--data-dir", sample_dir), "policy"
    )
    assert rules_per_policy == {
        ("v1-minimal",): 2,
        ("v2-standard",): 8,
        ("v3-strict",): 10,
    }


def test_filter_urls_applies_stored_rules_and_blocklist(command, tmp_path):
    write_table(
        tmp_path / "pages.parquet",
        "page_id long, url string",
        [(n, f"http://{n}.example/") for n in range(3)],
    )
    rules_path = write_table(
        tmp_path / "rules",
        "host string, path string, verdict string",
        [("0.example", "/", "block")],
    )
    blocklist_path = write_table(
        tmp_path / "listed", "url string", [("https://www.1.example",)]
    )
    classified_df = command(
        "filter_urls",
        "--data-dir",
        tmp_path,
        "--rules",
        rules_path,
        "--block-list",
        blocklist_path,
    )
    assert sorted(collect_rows(classified_df, "page_id", "verdict")) == [
        (0, "block"),
        (1, "block"),
        (2, "allow"),
    ]


def test_convert_arcs_converts_archive_directory(command, tmp_path):
    (tmp_path / "old").mkdir()
    # Synthetic ARC record.
    (tmp_path / "old" / "one.arc").write_text(
        "dns:a.example 192.0.2.1 19970101120000 text/dns 9\n192.0.2.1\n"
    )
    report_df = command(
        "convert_arcs", "--source", tmp_path / "old", "--target", tmp_path / "new"
    )
    assert collect_rows(report_df, "warc_file", "resource") == [("one.arc.warc.gz", 1)]
    assert (tmp_path / "new" / "one.arc.warc.gz").exists()
