"""Run the reports, jobs and live tables from the command line."""

import datetime as dt
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyworks.catalog import JOBS, REPORTS, get_query_summary
from tallyworks.jobs.dashboards import ALL
from tallyworks.jobs.loads import NAMESPACES, load_exports
from tallyworks.jobs.refresh import TARGETS, last_refresh, refresh_dashboards
from tallyworks.plans import retention, sales
from tallyworks.session import build_session
from tallyworks.sources.csv_files import ARRIVED_AT_SETTING
from tallyworks.sources.schemas import SchemaMismatch
from tallyworks.sources.tables import FORMATS, write_table
from tallyworks.streaming.feed import CleanedFeed, DailyQuality, WeeklyOnTime
from tallyworks.streaming.payers import PayerState
from tallyworks.streaming.revenue import DailyRevenue

LIVE_TABLES = {
    "cleaned_feed": CleanedFeed,
    "daily_quality": DailyQuality,
    "weekly_on_time": WeeklyOnTime,
    "daily_revenue": DailyRevenue,
    "payer_state": PayerState,
}

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _list()
        return
    if usage_error := _get_usage_error(arguments):
        parser.error(usage_error)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = build_session()
    if arrived_at := getattr(arguments, "feed_arrived_at", None):
        spark.conf.set(ARRIVED_AT_SETTING, arrived_at.isoformat())
    try:
        arguments.run(spark, arguments)
    except (FileNotFoundError, FileExistsError, SchemaMismatch) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    input_options = ArgumentParser(add_help=False)
    input_options.add_argument(
        "--data",
        required=True,
        action="append",
        help="a data folder, or the output of a load or merge; repeat it to search several in turn",
    )
    input_options.add_argument(
        "--feed-arrived-at",
        type=dt.datetime.fromisoformat,
        help="when a CSV feed without arrival columns came, in the order of its files and lines",
    )
    publish_options = ArgumentParser(add_help=False)
    publish_options.add_argument(
        "--output", required=True, help="the folder to publish in"
    )
    export_options = ArgumentParser(add_help=False)
    export_options.add_argument(
        "--output", help="write the whole result to this new folder"
    )
    export_options.add_argument("--format", choices=FORMATS, default="parquet")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list)
    report = add_command("report", _report, input_options, export_options)
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument(
        "--start", type=dt.date.fromisoformat, help="sales: the first order date"
    )
    report.add_argument(
        "--end", type=dt.date.fromisoformat, help="sales: the last order date"
    )
    report.add_argument("--regions", nargs="+", help="sales: the customers' regions")
    report.add_argument("--channels", nargs="+", help="sales: the orders' channels")
    report.add_argument(
        "--cost-per-signup",
        nargs="+",
        type=_channel_cost,
        metavar="CHANNEL=COST",
        help="acquisition_payback: use these costs instead of the spend ledger",
    )
    add_command("job", _job, input_options, publish_options).add_argument(
        "name", choices=JOBS, metavar="NAME"
    )

    refresh = add_command("refresh", _refresh, input_options, publish_options)
    refresh.add_argument("--target", choices=TARGETS, default=ALL)
    refresh.add_argument(
        "--anew", action="store_true", help="don't resume an unfinished refresh"
    )

    load = add_command("load", _load, input_options, publish_options)
    load.add_argument("namespace", choices=NAMESPACES)
    layout = load.add_mutually_exclusive_group()
    layout.add_argument(
        "--catalog", action="store_true", help="name the tables in the catalog too"
    )
    layout.add_argument(
        "--by-date", action="store_true", help="store each day in its own folder"
    )

    stream = add_command("stream", _stream, publish_options)
    stream.add_argument("name", choices=LIVE_TABLES)
    stream.add_argument(
        "--landing", required=True, help="the folder in which Parquet files land"
    )
    stream.add_argument(
        "--data", help="for daily_revenue: the folder that holds the orders"
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )
    stream.add_argument(
        "--partitions", type=int, help="of the state; fixed by the first start"
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of this size"
    )
    return parser


def _channel_cost(text: str) -> tuple[str, Decimal]:
    channel, cost = text.rsplit("=", 1)
    return channel, Decimal(f"{float(cost):.2f}")


def _get_filters(arguments: Namespace) -> dict:
    filters = {
        name: getattr(arguments, name)
        for name in ("start", "end", "regions", "channels")
    }
    return {name: value for name, value in filters.items() if value is not None}


def _get_usage_error(arguments: Namespace) -> str | None:
    """Return an error message if the combination of options is invalid, otherwise None."""
    if (
        arguments.command == "stream"
        and arguments.name == "daily_revenue"
        and not arguments.data
    ):
        return "daily_revenue needs --data, the folder that holds the orders"
    if arguments.command == "load" and len(arguments.data) > 1:
        return "load takes one folder of exports"
    if arguments.command == "report":
        report = REPORTS[arguments.name]
        supports_filters = (
            report.__module__ == sales.__name__ and report is not sales.line_economics
        )
        if _get_filters(arguments) and not supports_filters:
            return f"{arguments.name} reads neither orders nor visits, so it takes no filters"
        if arguments.cost_per_signup and report is not retention.acquisition_payback:
            return "only acquisition_payback takes --cost-per-signup"
    return None


def _list() -> None:
    """List all reports and jobs."""
    for heading, queries in [("Reports", REPORTS), ("Jobs", JOBS)]:
        print(f"{heading}:")
        for name, query in queries.items():
            print(f"  {name:30}{get_query_summary(query)}")


def _report(spark: SparkSession, arguments: Namespace) -> None:
    """Show or save a report."""
    source = arguments.data
    filters = _get_filters(arguments)
    if filters:
        source = sales.filter_data_source(spark, source, **filters)
    cost_args = [dict(arguments.cost_per_signup)] if arguments.cost_per_signup else []
    _output_result(REPORTS[arguments.name](spark, source, *cost_args), arguments)


def _job(spark: SparkSession, arguments: Namespace) -> None:
    """Run a job that publishes tables."""
    _show_result(JOBS[arguments.name](spark, arguments.data, arguments.output))


def _refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh one or all dashboards, or resume an interrupted refresh."""
    refresh_dashboards(
        spark,
        arguments.data,
        arguments.output,
        arguments.target,
        resume=not arguments.anew,
    )
    _show_result(last_refresh(spark, arguments.output, arguments.target))


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Load CSV exports into typed, validated tables."""
    load_summary = load_exports(
        spark,
        arguments.namespace,
        arguments.data[0],
        arguments.output,
        catalog=arguments.catalog,
        by_date=arguments.by_date,
    )
    _show_result(load_summary)


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Update a live table once or on a trigger interval."""
    table_cls = LIVE_TABLES[arguments.name]
    table = table_cls(
        spark,
        arguments.output,
        *([arguments.data] if table_cls is DailyRevenue else []),
    )
    table.start(
        arguments.landing, arguments.interval, arguments.partitions
    ).awaitTermination()


def _output_result(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        write_table(result, arguments.output, arguments.format)
    else:
        _show_result(result)


def _show_result(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)
