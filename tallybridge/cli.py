"""Run reports, jobs and streams, and inspect their published output."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallybridge.errors import TallybridgeError
from tallybridge.parameters import format_default_settings, parse_settings
from tallybridge.plans.delivery.jobs import load_csv_feed
from tallybridge.registry import is_job, discover_queries
from tallybridge.session import get_session
from tallybridge.sources.catalog import register_folder, run_sql
from tallybridge.sources.store import Store
from tallybridge.sources.tables import read_validated_tables, table_path, list_tables
from tallybridge.streaming import consolidation, delivery, tracker
from tallybridge.streaming.runner import read_inbox_stream

# Stream name -> (start function, streaming input tables, static input tables).
STREAMS = {
    "variance_bridge": (delivery.follow_variance_bridge, ["unit_weekly"], []),
    "unit_status": (delivery.follow_unit_status, ["unit_weekly"], []),
    "feed_lateness": (delivery.follow_feed_lateness, ["unit_weekly"], []),
    "kpi_alerts": (tracker.follow_kpi_alerts, ["guidance", "actuals"], []),
    "consolidation": (consolidation.follow_consolidation, ["entity_gmv"], ["fx_rates"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one CLI command and return the exit code."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallybridge").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except TallybridgeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybridge", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _cmd_list)
    describe = add_command("describe", _cmd_describe)
    run = add_command("run", _cmd_run)
    for subparser in (describe, run):
        subparser.add_argument("name", choices=list(discover_queries()), metavar="name")
    run.add_argument("--output", help="the folder to publish to")
    run.add_argument(
        "--csv", action="store_true", help="publish a report as CSV, not Parquet"
    )
    follow = add_command("follow", _cmd_follow)
    follow.add_argument("name", choices=list(STREAMS))
    follow.add_argument("--output", required=True, help="the folder to publish to")
    follow.add_argument(
        "--every", help="keep running, such as '5 minutes'; else stop when current"
    )
    for subparser in (run, follow):
        subparser.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--set", action="append", default=[], metavar="NAME=VALUE"
        )

    load = add_command("load-csv", _cmd_load_csv)
    for flag in ("--weekly", "--roster", "--output"):
        load.add_argument(flag, required=True)
    sql = add_command("sql", _cmd_sql)
    sql.add_argument("folder")
    sql.add_argument("statement", help="Spark SQL, with :name for a parameter")
    sql.add_argument("--parameters", type=json.loads, metavar="JSON")
    show = add_command("show", _cmd_show)
    show.add_argument("output", help="a folder that a job published to")
    show.add_argument("table", nargs="?")
    for subparser in (run, show):
        subparser.add_argument(
            "--order-by", nargs="+", metavar="COLUMN", help="sort, ascending"
        )
    add_command("superseded", _cmd_superseded).add_argument("output")
    return parser


def _cmd_list(options: argparse.Namespace) -> None:
    """List the reports and jobs."""
    lines = []
    for name, query in discover_queries().items():
        summary = inspect.getdoc(query).splitlines()[0]
        lines.append(f"{name:<27}{'job' if is_job(query) else 'report':<8}{summary}\n")
    sys.stdout.write("".join(lines))


def _cmd_describe(options: argparse.Namespace) -> None:
    """Print the description and default settings of a report or job."""
    query = discover_queries()[options.name]
    print(inspect.getdoc(query), "", *format_default_settings(query), sep="\n")


def _cmd_run(options: argparse.Namespace) -> None:
    """Run a report or job, and print its first rows."""
    query = discover_queries()[options.name]
    settings = parse_settings(query, options.set)
    spark = get_session()
    if is_job(query):
        _apply_order_by(
            query(spark, options.input, options.output, **settings), options
        ).show()
        return
    # Jobs validate their own inputs. For a report, validate every table in the input folder.
    read_validated_tables(spark, options.input, *list_tables(spark, options.input))
    result = _apply_order_by(query(spark, options.input, **settings), options)
    if options.output:
        with Store(spark, options.output).revise() as revision:
            write = revision.write_csv if options.csv else revision.write
            result = _apply_order_by(write(options.name, result), options)
    result.show()


def _cmd_follow(options: argparse.Namespace) -> None:
    """Incrementally process the files added to a table's folder since the last run."""
    start_stream, streaming, static = STREAMS[options.name]
    settings = parse_settings(start_stream, options.set)
    spark = get_session()
    dfs = [
        read_inbox_stream(spark, table_path(options.input, name), name)
        for name in streaming
    ]
    dfs += read_validated_tables(spark, options.input, *static)
    start_stream(
        *dfs, Store(spark, options.output), options.every, **settings
    ).awaitTermination()


def _cmd_load_csv(options: argparse.Namespace) -> None:
    """Load the weekly feed and the roster from CSV files."""
    reports = load_csv_feed(
        get_session(), options.weekly, options.roster, options.output
    )
    reports.groupBy("verdict").count().show()


def _cmd_sql(options: argparse.Namespace) -> None:
    """Run a SQL statement on the tables in an input or output folder, and print the first rows."""
    spark = get_session()
    register_folder(spark, options.folder)
    run_sql(spark, options.statement, options.parameters).show()


def _cmd_show(options: argparse.Namespace) -> None:
    """Print a published table's first rows, or the current paths of every table."""
    store = Store(get_session(), options.output)
    if options.table:
        _apply_order_by(store.read(options.table), options).show()
        return
    for name in store.table_names():
        print(name, *store.paths(name), sep="\n  ")


def _cmd_superseded(options: argparse.Namespace) -> None:
    """Print the folders of superseded revisions, which can be cleaned up."""
    for path in Store(get_session(), options.output).superseded():
        print(path)


def _apply_order_by(df: DataFrame, options: argparse.Namespace) -> DataFrame:
    return df.orderBy(options.order_by) if options.order_by else df
