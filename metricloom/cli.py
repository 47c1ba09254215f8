"""Run a study, a single report or an incremental job from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from metricloom.plans import (
    commerce,
    conferences,
    experiment,
    games,
    housing,
    journeys,
    monetization,
    quality,
    readers,
    shop,
    startups,
    tickets,
    venues,
)
from metricloom.session import DEFAULT_SETTINGS
from metricloom.sources.schemas import APP_SESSIONS, TICKET_ORDERS
from metricloom.sources.tables import EXPORT_FORMATS, ExportReader
from metricloom.streaming import loads, orders, sessions, visits
from metricloom.streaming.runner import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    experiment,
    tickets,
    startups,
    venues,
    games,
    readers,
    housing,
    conferences,
    quality,
    commerce,
    journeys,
    shop,
    sessions,
    orders,
    visits,
)


def get_available_reports() -> dict[str, Query]:
    """Return the jobs in ``SUBJECTS`` with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: job
        for module in SUBJECTS
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }


def run_report(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run one report on a directory of Parquet tables and write its result."""
    get_available_reports()[name](spark, data_dir).write.parquet(f"{output_dir}/{name}")
    return spark.read.parquet(f"{output_dir}/{name}")


def merge_sessions(
    spark: SparkSession,
    extract_path: str,
    label: str,
    output_dir: str,
    export_format: str = "auto",
) -> DataFrame:
    """Merge a session extract into the target table, unless its label was already loaded."""
    extract_df = ExportReader(spark, export_format).read(extract_path, APP_SESSIONS)
    return loads.merge_extracts(spark, {label: extract_df}, output_dir)


def refresh_kpis(
    spark: SparkSession,
    orders_path: str,
    label: str,
    output_dir: str,
    export_format: str = "auto",
) -> DataFrame:
    """Update the daily KPI table with a batch of orders, unless its label was already loaded."""
    orders_df = ExportReader(spark, export_format).read(orders_path, TICKET_ORDERS)
    return loads.refresh_daily_kpis(spark, {label: orders_df}, output_dir)


COMMANDS = {
    "report": run_report,
    "experiment-study": experiment.run_study,
    "ticket-study": tickets.run_study,
    "startup-study": startups.run_study,
    "venue-study": venues.run_study,
    "game-study": games.run_study,
    "reader-study": readers.run_study,
    "property-study": housing.run_study,
    "conference-study": conferences.run_study,
    "journey-study": journeys.run_study,
    "monetization-study": monetization.run_study,
    "shop-study": shop.run_study,
    "drop-order-copies": tickets.drop_order_copies,
    "diff-sessions": quality.diff_session_extracts,
    "merge-sessions": merge_sessions,
    "refresh-kpis": refresh_kpis,
    "track-engagement": sessions.track_engagement,
    "monitor-experiment": sessions.monitor_experiment,
    "alert-on-arm-overlap": sessions.alert_on_arm_overlap,
    "track-bookings": orders.track_bookings,
    "track-region-revenue": orders.track_region_revenue,
    "track-hourly-orders": orders.track_hourly_orders,
    "track-visits": visits.track_visits,
}

# argparse settings for non-string parameters, keyed by type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str] | None: {"type": json.loads, "metavar": "JSON"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per parameter except ``spark``."""
    parser = argparse.ArgumentParser(prog="metricloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the reports that 'report --name' accepts.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
            choices = (
                {"choices": EXPORT_FORMATS} if parameter.name == "export_format" else {}
            )
            required = parameter.default is parameter.empty
            subparser.add_argument(
                option,
                required=required,
                default=parameter.default,
                **type_kwargs,
                **choices,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, report in get_available_reports().items():
            print(f"{name:32} {_get_docstring_summary(report)}")
        return
    if command == "report" and arguments["name"] not in get_available_reports():
        parser.error(f"unknown report {arguments['name']!r}; see 'metricloom list'")
    builder = SparkSession.builder.appName(f"metricloom {command}").config(
        map=DEFAULT_SETTINGS
    )
    result = COMMANDS[command](builder.getOrCreate(), **arguments)
    (result.finish() if isinstance(result, StreamJob) else result).show(truncate=40)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
