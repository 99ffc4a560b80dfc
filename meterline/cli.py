"""Command-line interface for the daily pipelines, warehouse SQL queries and registered jobs."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterline.gold.published import build_gold, build_standard_reports
from meterline.plans.incremental_run import Arrivals, run_incremental
from meterline.plans.nightly import run_nightly
from meterline.plans.runs import DailyRun, today
from meterline.registry import get_all_jobs
from meterline.session import build_session
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.warehouse import Warehouse
from meterline.streaming.options import StreamOptions

# Maps a job parameter's type annotation to the function that parses its CLI value.
_ARG_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or write it in full to Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _run_nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw files into bronze, build and validate the star schema, and report results by day."""
    run = DailyRun(Warehouse(spark, args.silver, "silver"), args.run_date)
    return run_nightly(
        run, Warehouse(spark, args.bronze, "bronze"), args.raw, args.zones
    )


def _run_incremental(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load only new files, uploads and revisions into the star schema and report results by day."""
    run = DailyRun(Warehouse(spark, args.silver, "silver"), args.run_date)
    bronze = Warehouse(spark, args.bronze, "bronze")
    return run_incremental(run, bronze, Arrivals.in_folder(spark, args.data))


def _run_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the daily, payment type, vendor and latest-time reports on a published star schema."""
    return build_standard_reports(Warehouse(spark, args.silver, "silver"))


def _run_gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build gold tables from the star schema, reconcile them with the fact table, and publish."""
    return build_gold(
        Warehouse(spark, args.silver, "silver"), Warehouse(spark, args.gold, "gold")
    )


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement against a warehouse's tables."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    for name in warehouse.stored_names():
        warehouse.register(name)
    KeyedTable.restore_views(warehouse)
    spark.catalog.setCurrentDatabase(args.database)
    return spark.sql(args.statement)


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: Namespace
) -> DataFrame:
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: provided_args[name] for name in parameters if name in provided_args
    }
    if "warehouse" in job_kwargs:
        job_kwargs["warehouse"] = Warehouse(spark, args.warehouse, args.database)
    if "options" in parameters:
        option_names = provided_args.keys() & {
            field.name for field in fields(StreamOptions)
        }
        overrides = {name: provided_args[name] for name in option_names}
        job_kwargs["options"] = replace(parameters["options"].default, **overrides)
    return job(spark, args.data, **job_kwargs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="meterline", description="Taxi-trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, description: str, handler: Callable) -> ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(run=handler)
        command.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        return command

    def add_pipeline_command(
        name: str, handler: Callable, *layers: str
    ) -> ArgumentParser:
        command = add_command(name, handler.__doc__, handler)
        for layer in layers:
            command.add_argument(
                f"--{layer}", required=True, help=f"folder of the {layer} tables"
            )
        return command

    nightly = add_pipeline_command("nightly", _run_nightly, "bronze", "silver")
    nightly.add_argument(
        "--raw", required=True, help="folder with green/puYear=*/puMonth=*"
    )
    nightly.add_argument("--zones", required=True, help="the zone lookup's CSV file")
    incremental = add_pipeline_command(
        "incremental", _run_incremental, "bronze", "silver"
    )
    incremental.add_argument("--data", required=True, help="folder of the input tables")
    for subparser in (nightly, incremental):
        subparser.add_argument(
            "--run-date",
            type=_ARG_PARSERS[date],
            default=today(),
            help="default: today",
        )
    add_pipeline_command("reports", _run_reports, "silver")
    add_pipeline_command("gold", _run_gold, "silver", "gold")

    sql = add_command("sql", _run_sql.__doc__, _run_sql)
    sql.add_argument("statement")
    _add_warehouse_options(sql, required=True)

    for name, job in get_all_jobs().items():
        _add_job_options(add_command(name, job.__doc__, partial(_run_job, job)), job)
    return parser


def _add_warehouse_options(command: ArgumentParser, required: bool = False) -> None:
    command.add_argument(
        "--warehouse", required=required, help="folder of the lasting tables"
    )
    command.add_argument(
        "--database", default="meterline", help="their database in the catalog"
    )


def _add_job_options(command: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    command.add_argument("--data", required=True, help="folder of the input tables")
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "warehouse":
            _add_warehouse_options(command)
        elif name == "options":
            _add_stream_options(command)
        elif parameter.default is not parameter.empty:
            flag = "--" + name.replace("_", "-")
            arg_type = _ARG_PARSERS[parameter.annotation]
            command.add_argument(
                flag, type=arg_type, help=f"default: {parameter.default}"
            )


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--interval", help="keep running, with a batch this often: '1 minute'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
