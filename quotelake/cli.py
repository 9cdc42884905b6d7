"""Command-line interface. Run ``python -m quotelake <command> --help`` for a command's usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from quotelake.commands import COMMANDS, query, show
from quotelake.functions.prices import METRICS
from quotelake.plans.catalog import QUERIES
from quotelake.session import build_session
from quotelake.sources import scratch
from quotelake.sources.lake import Lake
from quotelake.streaming.consumers import CONSUMERS
from quotelake.streaming.live_tables import LIVE_TABLES, RECORD_TABLES

# argparse settings for each command parameter. Parameters without a default become required options.
OPTIONS = {
    "lake": {"type": Lake, "metavar": "FOLDER", "help": "the lake's root folder"},
    "responses": {"metavar": "PARQUET", "help": "polled answers"},
    "records": {
        "metavar": "PARQUET",
        "help": "stream records to read instead of the lake's own stream",
    },
    "lines": {
        "metavar": "PARQUET",
        "help": "CSV lines to read instead of the lake's own store",
    },
    "objects": {
        "metavar": "PARQUET",
        "help": "archive objects that count besides the lake's own archive",
    },
    "quotes": {
        "metavar": "PARQUET",
        "help": "dollar quotes from outside the lake's own quote table",
    },
    "history": {"metavar": "PARQUET", "help": "stored daily metrics"},
    "requests": {"metavar": "PARQUET", "help": "what users entered on the chart page"},
    "source": {"metavar": "PARQUET", "help": "the folder to read as a stream"},
    "into": {"metavar": "FOLDER", "help": "where to write the compacted store"},
    "load": {"help": "name of this input's rejects in the quarantine"},
    "only": {"choices": CONSUMERS, "help": "run one consumer alone"},
    "table": {"choices": list(LIVE_TABLES), "help": "the live table"},
    "daily_table": {
        "choices": ("daily", "delivered_daily", "daily_metrics"),
        "help": "the table to chart (daily)",
    },
    "run_on": {
        "action": "store_true",
        "help": "take one batch a minute for ever instead of ending with the input",
    },
    "files_per_batch": {
        "type": int,
        "metavar": "N",
        "help": "work off a backlog this many files at a time",
    },
    "by_month": {
        "action": "store_true",
        "help": "start the daily table with a folder per month, not per date",
    },
    "run_date": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the day after the one to load (UTC today)",
    },
    "day": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "take only this date's day files",
    },
    "first": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the first date to load",
    },
    "last": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the last date to load",
    },
    "chart": {
        "choices": ("historical", "last_24h", "last_24h_as_known"),
        "help": "the kind of chart",
    },
    "tickers": {
        "nargs": "+",
        "metavar": "TICKER",
        "help": "the currencies, in any case",
    },
    "metrics": {
        "nargs": "+",
        "choices": METRICS,
        "metavar": "METRIC",
        "help": "any of %(choices)s",
    },
    "start": {
        "help": "first date as Y/M/D, Y-M-D or 'Y M D'; any other text leaves the range open"
    },
    "end": {"help": "last date, in the same forms"},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "the end of the 24 hours, in UTC unless it has an offset (now)",
    },
    "zone": {"help": "the time zone for display (%(default)s)"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "one of the queries below",
    },
    "data_dir": {
        "metavar": "FOLDER",
        "help": "the folder with the input tables as <table>.parquet",
    },
}
OWN_OPTIONS = {
    show: {"table": OPTIONS["table"] | {"choices": [*LIVE_TABLES, *RECORD_TABLES]}}
}


def _list_queries() -> str:
    return "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query_fn)}"
        for name, query_fn in QUERIES.items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotelake", description="Spark jobs for a lake of currency quotes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=help_text,
            description=help_text,
            epilog=_list_queries() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        options = OPTIONS | OWN_OPTIONS.get(command, {})
        signature = inspect.signature(command, eval_str=True)
        for name, parameter in list(signature.parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **options[name], **kwargs
            )
        if signature.return_annotation is not None:
            subparser.add_argument(
                "--output",
                metavar="FOLDER",
                help="write the whole result to a new Parquet folder",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. The first rows of its result are printed unless ``--output`` is given."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    with scratch.scope():
        result = command(build_session(f"quotelake {command.__name__}"), **options)
        if output:
            result.write.parquet(output)
        elif result is not None:
            result.show(truncate=False)
