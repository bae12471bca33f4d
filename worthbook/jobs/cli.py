"""Command-line interface, run with ``python -m worthbook <command>`` or ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from worthbook.catalog import discover_queries
from worthbook.generators.datasets import NEWS
from worthbook.jobs import commands
from worthbook.jobs.session import start_session
from worthbook.model import ASSET_CLASSES

_INPUT_FILE_ARGS = ("--input", "--clients", "--assets", "--stocks", "--multiline-names")
_TERMS_ARGS = ("--as-of", "--config")
_GENERATOR_ARGS = ("count", "--output", "--seed")
_BATCH_ARGS = ("--tables", "--store", "--batch", "--number")
_STREAM_ARGS = ("--landing", "--store", "--every")

_COMMANDS = {
    commands.value: (*_INPUT_FILE_ARGS, "--output", *_TERMS_ARGS),
    commands.check_report: (*_INPUT_FILE_ARGS, "--expected", *_TERMS_ARGS),
    commands.generate_clients: (*_GENERATOR_ARGS, "--names", "--surnames"),
    commands.generate_stocks: (*_GENERATOR_ARGS, "--news", "--as-of"),
    commands.generate_assets: (
        *_GENERATOR_ARGS,
        *_INPUT_FILE_ARGS,
        "--classes",
        "--as-of",
    ),
    commands.load: (*_INPUT_FILE_ARGS, "--tables"),
    commands.export: ("--tables", "--output"),
    commands.quarantine: (*_INPUT_FILE_ARGS, "--output"),
    commands.backfill: ("year", "--tables", "--output", "--config"),
    commands.rebuild_day: ("--tables", "--output", *_TERMS_ARGS),
    commands.merge_updates: _BATCH_ARGS,
    commands.refresh_report: (*_BATCH_ARGS, *_TERMS_ARGS),
    commands.fit_rates: ("--tables", "--output"),
    commands.stream_intake: _STREAM_ARGS,
    commands.stream_quote_match: (*_STREAM_ARGS, "--quote-landing"),
    commands.stream_report: (*_STREAM_ARGS, "--tables", *_TERMS_ARGS),
    commands.stream_positions: (*_STREAM_ARGS, "--tables"),
    commands.stream_activity: _STREAM_ARGS,
    commands.stream_alerts: _STREAM_ARGS,
    commands.stream_sessions: _STREAM_ARGS,
    commands.query: ("name", "--tables", "--output"),
}


def _argument_specs() -> dict[str, dict]:
    return {
        "count": dict(type=int, help="number of rows to write"),
        "year": dict(type=int),
        "name": dict(
            choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
        ),
        "--input": dict(required=True, help="folder of input files"),
        "--clients": dict(
            default="clients", help="client CSV file or folder within --input"
        ),
        "--assets": dict(
            default="assets", help="asset CSV file or folder within --input"
        ),
        "--stocks": dict(
            default="stocks", help="quote JSON file or folder within --input"
        ),
        "--multiline-names": dict(
            action="store_true", help="quoted names may hold line breaks"
        ),
        "--tables": dict(required=True, help="folder of Parquet tables"),
        "--output": dict(
            required=True, help="where to write; earlier output is replaced"
        ),
        "--expected": dict(required=True, help="CSV report to compare with"),
        "--as-of": dict(
            type=date.fromisoformat, default=date.today(), help="default: today"
        ),
        "--config": dict(help="JSON file of daily rates"),
        "--seed": dict(type=int, default=0),
        "--names": dict(help="text file of first names, one per line"),
        "--surnames": dict(help="text file of surnames, one per line"),
        "--news": dict(nargs="+", default=NEWS, help="news labels"),
        "--classes": dict(nargs="+", default=ASSET_CLASSES, help="asset classes"),
        "--store": dict(required=True, help="folder in which the job keeps its tables"),
        "--batch": dict(required=True, help="Parquet file or folder of updates"),
        "--number": dict(
            type=int, required=True, help="the batch's number, rising from 1"
        ),
        "--landing": dict(required=True, help="folder to watch"),
        "--quote-landing": dict(required=True, help="folder to watch for quotes"),
        "--every": dict(
            help="keep looking at this interval, as in '1 minute'; default: once"
        ),
    }


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="worthbook", description="Portfolio valuation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = _argument_specs()
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Start and stop a session if ``spark`` is omitted."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("worthbook").setLevel(logging.INFO)
    if spark is not None:
        return int(bool(args.command(spark, args)))
    with start_session(f"worthbook {args.command.__name__}") as session:
        return int(bool(args.command(session, args)))
