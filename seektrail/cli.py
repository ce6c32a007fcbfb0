"""Search-behaviour metrics from interaction logs."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from seektrail.catalog import discover_jobs
from seektrail.functions.clock import BEGINNING_MS, END_MS, Expiry
from seektrail.operators.quirks import Quirks
from seektrail.plans.incremental import apply_load
from seektrail.plans.stores import user_windows
from seektrail.session import build_session
from seektrail.sources.activity_messages import DEFAULT_TOPICS
from seektrail.streaming import (
    active_users,
    alerts,
    event_time,
    landing,
    published,
    sessions,
    user_tables,
)
from seektrail.streaming.job import LogJob, StreamJob
from seektrail.streaming.live_metrics import MetricsJob
from seektrail.streaming.live_state import STORE_NAMES, LiveState
from seektrail.vocabulary import METRICS, SOURCES

_logger = logging.getLogger(__name__)

_STREAMING_JOBS = {
    "active-users": active_users.ActiveUsersJob,
    "attribution": sessions.AttributionJob,
    "cover-windows": user_tables.CoverWindowsJob,
    "event-time": event_time.EventTimeJob,
    "first-study": user_tables.FirstSeenStudyJob,
    "landing": landing.LandingJob,
    "metric-expiry": published.MetricExpiryJob,
    "metric-table": published.MetricTableJob,
    "sessions": sessions.SessionsJob,
    "stalled-challenges": alerts.StalledChallengesJob,
}
_COMPATIBILITY_FLAGS = {
    "first_gap_in_ms": "count a total's first typing gap in milliseconds",
    "user_id_as_study": "use the user id as the study unless a visit or event comes first",
    "swap_stay_names": "swap the names pagestay and totalpagestay",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("seektrail").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seektrail", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run_batch_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder for the tables, models and state that the job keeps"
    )

    load_parser = add_command("load", _run_incremental_load)
    load_parser.add_argument("load_dir", help="folder of the load's archive tables")
    load_parser.add_argument("store_dir", help="folder of the table of current metrics")

    live_parser = add_command("live", _run_live_job)
    _add_stream_options(live_parser)
    _add_metric_options(live_parser)

    stream_parser = add_command("stream", _run_streaming_job)
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    _add_stream_options(stream_parser)

    state_parser = add_command("state", _query_state)
    state_parser.add_argument("state_dir")
    state_parser.add_argument(
        "--store", choices=STORE_NAMES, help="show this store instead of the values"
    )
    state_parser.add_argument("--user", help="only this user's rows")

    windows_parser = add_command("windows", _query_windows)
    windows_parser.add_argument(
        "windows_dir", help="output folder of the job user_window_table"
    )
    windows_parser.add_argument("user")
    windows_parser.add_argument(
        "--from-ms", type=int, default=BEGINNING_MS, help="first start wanted"
    )
    windows_parser.add_argument(
        "--to-ms", type=int, default=END_MS, help="last start wanted"
    )

    for result_parser in (run_parser, load_parser, state_parser, windows_parser):
        result_parser.add_argument(
            "--save", help="write the result to this new Parquet table"
        )
        result_parser.add_argument(
            "--rows", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="folder of the input, or kafka://host:port")
    parser.add_argument("output_dir")
    parser.add_argument("--state-dir", help="by default 'state' in the output folder")
    parser.add_argument(
        "--batch-size", type=int, help="most files or offsets per micro-batch"
    )
    parser.add_argument(
        "--wall-clock", action="store_true", help="run timers when nothing arrives"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", default="10 seconds", help="time between micro-batches"
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="stop when the input is caught up"
    )
    trigger_group.add_argument(
        "--finish", action="store_true", help="declare the input complete"
    )


def _add_metric_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--metrics", nargs="+", choices=METRICS, default=METRICS, metavar="TYPE"
    )
    for flag, valid_names in (("--topic", SOURCES), ("--metric-topic", METRICS)):
        parser.add_argument(
            flag,
            type=_make_rename_parser(valid_names),
            action="append",
            default=[],
            metavar="NAME=TOPIC",
        )
    parser.add_argument("--brokers", help="also publish to kafka://host:port")
    parser.add_argument(
        "--strict", action="store_true", help="fail on an invalid message"
    )
    parser.add_argument(
        "--expire", action="store_true", help="forget idle totals and old keys"
    )
    parser.add_argument("--max-age-ms", type=int, default=Expiry.max_age_ms)
    parser.add_argument("--sweep-period-ms", type=int, default=Expiry.period_ms)
    for name, help_text in _COMPATIBILITY_FLAGS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )


def _make_rename_parser(valid_names: Sequence[str]) -> Callable[[str], tuple[str, str]]:
    def parse(text: str) -> tuple[str, str]:
        name, _, topic = text.partition("=")
        if name not in valid_names or not topic:
            raise argparse.ArgumentTypeError(
                f"NAME must be one of {', '.join(valid_names)}"
            )
        return name, topic

    return parse


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:31}{job.__doc__.splitlines()[0]}")


def _run_batch_job(options: argparse.Namespace) -> None:
    """Run one job over a folder of tables."""
    job = discover_jobs()[options.job]
    output_kwargs = {"output_dir": options.output} if options.output else {}
    if (
        output_kwargs
        and not {"output_dir", "options"} & inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(
            f"{options.job} keeps no tables of its own; use --save for its result"
        )
    _save_or_show(
        job(build_session(options.master), options.data_dir, **output_kwargs), options
    )


def _run_incremental_load(options: argparse.Namespace) -> None:
    """Apply one load of the archive to a table of current metrics."""
    spark = build_session(options.master)
    _save_or_show(apply_load(spark, options.load_dir, options.store_dir), options)


def _run_live_job(options: argparse.Namespace) -> None:
    """Turn the raw activity topics into metric topics, until interrupted."""
    job = MetricsJob(
        build_session(options.master),
        options.source,
        options.output_dir,
        options.state_dir,
        batch_size=options.batch_size,
        topics=DEFAULT_TOPICS | dict(options.topic),
        metrics=options.metrics,
        metric_topics=dict(options.metric_topic),
        brokers=options.brokers,
        expiry=(
            Expiry(options.max_age_ms, options.sweep_period_ms)
            if options.expire
            else None
        ),
        strict=options.strict,
        wall_clock=options.wall_clock,
        quirks=Quirks(
            **{name: getattr(options, name) for name in _COMPATIBILITY_FLAGS}
        ),
    )
    _run_and_log_throughput(job, options)


def _run_streaming_job(options: argparse.Namespace) -> None:
    """Run one of the other streaming jobs, until interrupted."""
    locations = (options.source, options.output_dir, options.state_dir)
    job_class = _STREAMING_JOBS[options.job]
    job_kwargs = {"batch_size": options.batch_size}
    if issubclass(job_class, LogJob):
        job_kwargs["wall_clock"] = options.wall_clock
    elif options.wall_clock:
        raise SystemExit(
            f"{options.job} has no timers that could follow the server's clock"
        )
    _run_and_log_throughput(
        job_class(build_session(options.master), *locations, **job_kwargs), options
    )


def _run_and_log_throughput(job: StreamJob, options: argparse.Namespace) -> None:
    if options.finish:
        job.finish()
    elif options.once:
        job.catch_up()
    else:
        _run_until_interrupted(job, options.interval)
    for batch_stats in job.throughput():
        _logger.info("processed %s", batch_stats)


def _run_until_interrupted(job: StreamJob, trigger_interval: str) -> None:
    interrupted = threading.Event()
    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signal_number, lambda *_: interrupted.set())
    query = job.start(trigger_interval)
    while not query.awaitTermination(1):
        if interrupted.is_set():
            job.stop()


def _query_state(options: argparse.Namespace) -> None:
    """Read current values, or another store, from the live job's state."""
    state = LiveState(build_session(options.master), options.state_dir)
    if options.store:
        _save_or_show(state.store(options.store, options.user), options)
    else:
        _save_or_show(state.current_values(options.user), options)


def _query_windows(options: argparse.Namespace) -> None:
    """Read one user's new pages per minute from the stored window table."""
    table = user_windows(build_session(options.master), options.windows_dir)
    windows_df = table.between(options.user, options.from_ms, options.to_ms)
    _save_or_show(windows_df.orderBy("window_start_ms"), options)


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=60)
