"""Command-line interface: run any job by name, and show or save its result."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame

from peakledger.jobs import JOBS
from peakledger.operators.baseline import BaselineRules
from peakledger.operators.cohorts import Cohort
from peakledger.session import build_session, local_settings
from peakledger.sources.files import MissingDataError
from peakledger.sources.scratch import working_space
from peakledger.sources.store import (
    CSV_OPTIONS,
    StaleDataError,
    ConcurrentModificationError,
)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--inputs", required=True, help="folder of the raw sources")
    common.add_argument("--store", help="folder of the stored datasets")
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common.add_argument(
        "--order-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="sort by NAME or by NAME:desc",
    )
    output = common.add_mutually_exclusive_group()
    output.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print (default 50)",
    )
    output.add_argument(
        "--csv",
        metavar="PATH",
        help="save the whole result to a new CSV folder instead",
    )
    output.add_argument(
        "--parquet",
        metavar="PATH",
        help="save the whole result to a new Parquet folder instead",
    )

    parser = argparse.ArgumentParser(
        prog="peakledger", description="Demand-response analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        _add_job_options(
            commands.add_parser(name, parents=[common], help=summary),
            inspect.signature(job),
        )
    sql = commands.add_parser(
        "sql",
        parents=[common],
        help="Run a Spark SQL query over the published staging tables.",
    )
    sql.add_argument("query")
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    """Add the options that the job accepts. Unset options are suppressed so that the job's own defaults apply."""
    options = parser.add_argument_group(
        "job options", argument_default=argparse.SUPPRESS
    )
    if "as_of" in signature.parameters:
        options.add_argument("--as-of", type=date.fromisoformat)
    if "first_issue" in signature.parameters:
        options.add_argument("--first-issue", type=datetime.fromisoformat)
    if "cohort" in signature.parameters:
        for filter_flag in ("--markets", "--zones", "--partners"):
            options.add_argument(
                filter_flag,
                nargs="*",
                help="any cohort option replaces the whole default cohort",
            )
        for date_flag in ("--first-day", "--last-day"):
            options.add_argument(date_flag, type=date.fromisoformat)
    if "rules" in signature.parameters:
        for rule in fields(BaselineRules):
            kwargs = (
                {"action": "store_true"} if rule.type is bool else {"type": rule.type}
            )
            options.add_argument(
                f"--{rule.name.replace('_', '-')}",
                help=f"default {rule.default}",
                **kwargs,
            )


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    provided = vars(args)
    options = {
        name: provided[name] for name in ("as_of", "first_issue") if name in provided
    }
    for name, config_class in (("cohort", Cohort), ("rules", BaselineRules)):
        if values := {
            field.name: provided[field.name]
            for field in fields(config_class)
            if field.name in provided
        }:
            options[name] = config_class(**values)
    return options


def _write_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.order_by:
        sort_columns = [key.removesuffix(":desc") for key in args.order_by]
        result = result.orderBy(
            sort_columns, ascending=[not key.endswith(":desc") for key in args.order_by]
        )
    if args.csv:
        result.write.csv(args.csv, **CSV_OPTIONS)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 if required data is missing, stale or concurrently modified."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("peakledger").setLevel(logging.INFO)
    spark = build_session(local_settings(args.local) if args.local else None)
    try:
        with working_space(spark):
            if args.job == "sql":
                JOBS["publish_staging_tables"](spark, args.inputs, args.store)
                result = spark.sql(args.query)
            else:
                result = JOBS[args.job](
                    spark, args.inputs, args.store, **_get_job_options(args)
                )
            _write_result(result, args)
    except (MissingDataError, StaleDataError, ConcurrentModificationError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
