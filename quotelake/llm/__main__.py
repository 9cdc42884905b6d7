"""``python -m quotelake.llm COMMAND`` runs a predefined corpus query or a crawl processing job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm import archives, inputs, queries, url_filter
from quotelake.session import build_session
from quotelake.sources import scratch


def convert_arcs(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert a directory of ARC files to WARC, and count each file's records and corrupt bytes."""
    return archives.convert_arcs(spark, source, target)


def filter_urls(
    spark: SparkSession, data_dir: str, rules: str, block_list: str | None = None
) -> DataFrame:
    """Report whether the site rules and the block list allow each page's URL."""
    pages = inputs.pages(spark, data_dir).select("page_id", "url")
    blocked_urls = spark.read.parquet(block_list) if block_list else None
    return url_filter.classify_urls(pages, spark.read.parquet(rules), blocked_urls)


COMMANDS = [
    *dict(inspect.getmembers(queries, inspect.isfunction)).values(),
    convert_arcs,
    filter_urls,
]
# Help text for the CLI options, which are generated from each command's parameters.
OPTIONS = {
    "data_dir": "holds the tables as <table>.parquet",
    "source": "holds .arc and .arc.gz files, at any depth",
    "target": "gets the WARC files; it must be new or empty",
    "rules": "a Parquet table of host, path and verdict",
    "block_list": "a Parquet table with a url column",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    with scratch.scope():
        result = command(build_session(f"quotelake {command.__name__}"), **options)
        if output:
            result.write.parquet(output)
        else:
            result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quotelake.llm",
        description="Prepare a text corpus for training language models.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=is_required,
                metavar="PATH",
                help=OPTIONS[name],
            )
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
    return parser


if __name__ == "__main__":
    main()
