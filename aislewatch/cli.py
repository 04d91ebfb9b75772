"""Command-line interface to list jobs, run a job, replay a raw event log, or start the streaming dashboard."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aislewatch.plans import catalog
from aislewatch.plans.charts import replay_log
from aislewatch.session import session_builder
from aislewatch.settings import load_dashboard_settings
from aislewatch.sources.event_log import LOG_FORMATS, EventLog
from aislewatch.streaming.dashboard import start_dashboard

_JOB_OPTIONS = (
    "out_dir",
    "interval",
    "load",
    "refresh_ms",
    "cutoff",
    "rehearsals",
    "split",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    arguments.command(arguments, parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aislewatch", description="Shop dashboards from a clickstream, on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of tables"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=list(catalog.discover_jobs()), metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run_parser.add_argument(
        "--out-dir", help="where the job keeps its topics, tables and checkpoint"
    )
    run_parser.add_argument(
        "--interval",
        help='keep a live table running with this trigger, such as "30 seconds"',
    )
    run_parser.add_argument(
        "--load",
        type=int,
        help="the number of this input among the loads of a stored table, from 1",
    )
    run_parser.add_argument(
        "--refresh-ms",
        type=int,
        help="the arrival time between two revisions of a feed or changelog",
    )
    run_parser.add_argument(
        "--cutoff",
        type=_parse_datetime,
        help="the end of the history that a prediction may use",
    )
    run_parser.add_argument(
        "--rehearsals",
        type=int,
        help="how many weeks of outcomes the propensity model is fitted on",
    )
    run_parser.add_argument(
        "--split",
        type=_parse_datetime,
        help="the boundary between two periods that are compared",
    )

    replay_parser = subparsers.add_parser(
        "replay", help="rebuild all five charts from a raw log in one batch run"
    )
    replay_parser.set_defaults(command=_run_replay)
    replay_parser.add_argument(
        "location", help="a path, or broker addresses for the kafka format"
    )
    replay_parser.add_argument(
        "out_dir", help="where the topic folders and the quarantine go"
    )
    replay_parser.add_argument("--format", choices=LOG_FORMATS, default="jsonl")

    dashboard_parser = subparsers.add_parser(
        "dashboard", help="start or resume the live charts"
    )
    dashboard_parser.set_defaults(command=_run_dashboard)
    dashboard_parser.add_argument(
        "settings", help="a TOML file that names the log, the output and the checkpoint"
    )
    return parser


def _parse_datetime(text: str) -> datetime:
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    return session_builder().config(map=dict(arguments.conf)).getOrCreate()


def _list_jobs(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    for name, job in catalog.discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    job = catalog.discover_jobs()[arguments.job]
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{arguments.job} does not take --{name.replace('_', '-')}")
    _write_or_show(
        job(_get_spark_session(arguments), arguments.data_dir, **options),
        arguments.result,
    )


def _run_replay(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    event_log = EventLog(arguments.location, arguments.format)
    _write_or_show(
        replay_log(_get_spark_session(arguments), event_log, arguments.out_dir)
        .groupBy("topic")
        .count()
    )


def _run_dashboard(
    arguments: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    try:
        settings = load_dashboard_settings(arguments.settings)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    start_dashboard(_get_spark_session(arguments), settings).awaitTermination()


def _write_or_show(df: DataFrame, folder: str | None = None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(truncate=100)
