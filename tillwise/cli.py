"""CLI to list, describe and run reports and jobs, run streams continuously, and stage incoming files."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.catalog import discover_reports, discover_stream_jobs
from tillwise.checks import LOG, CheckFailed, check
from tillwise.jobs.ledger_build import StoredLedger
from tillwise.period import FIRST_HALF_2024, Period, add_months, parse_month
from tillwise.session import build_session
from tillwise.shop import Shop
from tillwise.sources.deliveries import read_export_lines
from tillwise.sources.schemas import EXPORT_LINES, SOURCES
from tillwise.sources.tables import read_source, write_csv
from tillwise.streaming.backfill import follow

MAX_DISPLAY_ROWS = 60
MAX_COLUMN_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with status 2 on a usage error and 1 on a failed data quality check."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    LOG.setLevel(logging.INFO)
    try:
        args.handler(args)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))
    except CheckFailed as error:
        parser.exit(1, f"{parser.prog}: stopped: {error}\n")


def _handle_list(args: argparse.Namespace) -> None:
    for name, report in discover_reports().items():
        print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    print(inspect.getdoc(args.report))
    _, _, *options = inspect.signature(args.report).parameters.values()
    if options:
        print("\nOptions and their defaults:")
    for option in options:
        print(f"  {option.name}={option.default}")


def _handle_run(args: argparse.Namespace) -> None:
    options = _validate_options(args.report, args)
    shop = _build_shop(args)
    if args.ledger:
        shop = StoredLedger(shop.spark, args.ledger).serve(shop)
    result = args.report(shop.spark, shop, **options)
    if args.parquet:
        result.write.parquet(args.parquet)
    elif args.csv:
        write_csv(result, args.csv)
    else:
        result.orderBy(result.columns).show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)


def _handle_follow(args: argparse.Namespace) -> None:
    job_class = discover_stream_jobs()[args.job]
    options = _validate_options(job_class, args)
    follow(
        job_class(_build_shop(args), args.out_dir, **options), args.every
    ).awaitTermination()


def _handle_stage(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    last_id = (
        args.after
        and read_source(spark, args.after, EXPORT_LINES)
        .agg(F.max("line_id"))
        .first()[0]
    )
    check(
        not args.after or last_id is not None,
        f"{args.after} has no lines to number on from",
    )
    read_export_lines(spark, dict(args.feeds), last_id or 0).write.parquet(args.target)


def _build_shop(args: argparse.Namespace) -> Shop:
    if args.first_month > args.last_month:
        raise argparse.ArgumentTypeError("the first month lies after the last")
    period = Period(args.first_month, add_months(args.last_month, 1))
    return Shop(build_session(args.master), args.data, dict(args.table), period)


def _validate_options(
    target: Callable[..., object], args: argparse.Namespace
) -> dict[str, object]:
    """Check that ``target`` accepts the options after its first two arguments, and return them."""
    options = dict(args.options)
    try:
        inspect.signature(target).bind(None, None, **options)
    except TypeError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail and marketing analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the reports and jobs").set_defaults(
        handler=_handle_list
    )

    describe = commands.add_parser(
        "describe", help="explain a report or job and its options"
    )
    describe.set_defaults(handler=_describe)
    describe.add_argument("report", type=_resolve_report)

    run = commands.add_parser("run", help="run a report or job")
    run.set_defaults(handler=_handle_run)
    run.add_argument("report", type=_resolve_report)
    _add_shop_arguments(run)
    run.add_argument(
        "--ledger",
        metavar="FOLDER",
        help="take sales from the ledger that was built here",
    )
    output = run.add_mutually_exclusive_group()
    output.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to this new folder"
    )
    output.add_argument(
        "--csv", metavar="FOLDER", help="write the result to this new folder"
    )

    stream = commands.add_parser(
        "follow", help="keep a streaming job running on arriving files"
    )
    stream.set_defaults(handler=_handle_follow)
    stream.add_argument("job", choices=discover_stream_jobs(), metavar="job")
    _add_shop_arguments(stream)
    stream.add_argument(
        "--out-dir",
        required=True,
        metavar="FOLDER",
        help="the job's tables and checkpoint",
    )
    stream.add_argument(
        "--every",
        default="5 minutes",
        help="time between batches (default: %(default)s)",
    )

    stage = commands.add_parser(
        "stage", help="turn delivered CSV files into an export_lines table"
    )
    stage.set_defaults(handler=_handle_stage)
    stage.add_argument("target", help="new folder for the table")
    stage.add_argument(
        "feeds",
        nargs="+",
        type=_make_path_parser("feed"),
        metavar="FEED=PATH",
        help="a feed's files",
    )
    stage.add_argument(
        "--after", metavar="TABLE", help="the staged delivery that this one follows"
    )
    return parser


def _add_shop_arguments(parser: argparse.ArgumentParser) -> None:
    month_kwargs = {"type": parse_month, "metavar": "YYYY-MM"}
    parser.add_argument("data", help="folder with the shop's raw tables")
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="KEY=VALUE",
        help="see 'describe'",
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_make_path_parser("name"),
        metavar="NAME=PATH",
        help="take this table from elsewhere",
    )
    parser.add_argument("--first-month", default=FIRST_HALF_2024.start, **month_kwargs)
    parser.add_argument(
        "--last-month", default=FIRST_HALF_2024.last_month, **month_kwargs
    )


def _resolve_report(name: str) -> Callable[..., DataFrame]:
    reports = discover_reports()
    if name not in reports:
        raise argparse.ArgumentTypeError(f"there is no {name}; see 'tillwise list'")
    return reports[name]


def _make_path_parser(attribute: str) -> Callable[[str], tuple[str, str]]:
    """Build a ``key=path`` parser whose key must match a source's ``attribute`` (``name`` or ``feed``)."""
    valid_keys = [getattr(source, attribute) for source in SOURCES]

    def read(text: str) -> tuple[str, str]:
        key, _, path = text.partition("=")
        if key not in valid_keys or not path:
            raise argparse.ArgumentTypeError(
                f"expected one of {', '.join(valid_keys)}, then = and a path"
            )
        return key, path

    return read


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``key=value``, decoding the value as JSON with exact decimals and falling back to a string."""
    key, value = text.split("=", 1)
    try:
        return key, json.loads(value, parse_float=Decimal)
    except json.JSONDecodeError:
        return key, value
