"""The command line: load landed runs once, follow them as a stream, or run any single job."""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections import deque
from datetime import UTC, datetime
from functools import partial

from funnelhouse import jobs
from funnelhouse.crm.run_log import WORKER_SOURCE, filter_unlogged_rows
from funnelhouse.errors import SourceDataError, MissingSettingError
from funnelhouse.plans.publishing import compact_tables
from funnelhouse.plans.worker import Worker
from funnelhouse.session import start_session
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import open_warehouse, read_files, stream_files
from funnelhouse.sources.seals import (
    first_incomplete_run,
    infer_completion_markers,
    is_before,
    page_headers,
)
from funnelhouse.streaming.activity import DEAL_EDITS, STATUS_CHANGES
from funnelhouse.streaming.deals import QUARANTINED_VERSIONS
from funnelhouse.streaming.follow import EVERY_FIVE_MINUTES, TriggerConfig
from funnelhouse.streaming.landing import LandingZone
from funnelhouse.streaming.repair import PENDING_VERSIONS
from funnelhouse.streaming.runs import run_page_stream

logger = logging.getLogger(__name__)

OK, RUN_FAILED, BAD_SETTINGS = 0, 1, 2

# Append-only tables that gain a new directory with each run or micro-batch.
_COMPACTABLE_TABLES = (
    tables.DEAL_PRODUCTS,
    DEAL_EDITS,
    STATUS_CHANGES,
    QUARANTINED_VERSIONS,
    PENDING_VERSIONS,
)


def _sync(arguments: argparse.Namespace) -> int:
    spark = start_session()
    pages = read_files(spark, arguments.landing, tables.LANDED_PAGES, arguments.format)
    warehouse = open_warehouse(spark, arguments.warehouse, arguments.seed)
    unlogged_headers = filter_unlogged_rows(
        page_headers(pages), warehouse.read(tables.SYNC_LOG), WORKER_SOURCE
    )
    inferred_markers = (
        infer_completion_markers(unlogged_headers) if arguments.unsealed else None
    )
    pages = pages.where(
        is_before("run_at", first_incomplete_run(unlogged_headers, inferred_markers))
    )
    stop_event = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    try:
        outcomes = Worker(warehouse, should_stop=stop_event.is_set).sync(pages)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
    for outcome in outcomes:
        print(outcome.run_at.isoformat(), outcome.status, outcome.error or "")
    return RUN_FAILED if stop_event.is_set() or any(o.error for o in outcomes) else OK


def _follow(arguments: argparse.Namespace) -> int:
    spark = start_session()
    reader_args = spark, arguments.landing, tables.LANDED_PAGES, arguments.format
    warehouse = open_warehouse(spark, arguments.warehouse, arguments.seed)
    landing_zone = LandingZone(
        warehouse, partial(read_files, *reader_args), is_final=arguments.unsealed
    )
    trigger = TriggerConfig(
        None if arguments.once else arguments.every, frees_copies=arguments.free
    )
    last_failure = deque(maxlen=1)
    run_page_stream(
        stream_files(*reader_args), landing_zone, trigger, on_error=last_failure.append
    )
    return RUN_FAILED if last_failure else OK


def _superseded(arguments: argparse.Namespace) -> int:
    warehouse = open_warehouse(start_session(), arguments.warehouse)
    for name in warehouse.table_names():
        for folder in warehouse.superseded_folders(name):
            print(folder)
    return OK


def _compact(arguments: argparse.Namespace) -> int:
    compact_tables(
        open_warehouse(start_session(), arguments.warehouse), _COMPACTABLE_TABLES
    )
    return OK


def _run(arguments: argparse.Namespace) -> int:
    job = getattr(jobs, arguments.job)
    cli_options = {"warehouse_dir": arguments.warehouse, "run_at": arguments.run_at}
    job_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    parameters = inspect.signature(job).parameters
    if unsupported := job_kwargs.keys() - parameters.keys():
        logger.error(
            "%s does not take %s", arguments.job, ", ".join(sorted(unsupported))
        )
        return BAD_SETTINGS
    if "run_at" in parameters:
        job_kwargs.setdefault("run_at", datetime.now(UTC))
    failed_runs = []
    if "on_error" in parameters:
        job_kwargs["on_error"] = failed_runs.append
    result = job(start_session(), arguments.data, **job_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
    return RUN_FAILED if failed_runs else OK


def _list(_: argparse.Namespace) -> int:
    for name in jobs.__all__:
        print(f"{name:31}", inspect.getdoc(getattr(jobs, name)).splitlines()[0])
    return OK


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_dir_argument(
    parser: argparse.ArgumentParser, name: str, description: str
) -> None:
    env_var = f"FUNNELHOUSE_{name.upper()}"
    default = os.environ.get(env_var)
    help_text = f"folder of {description}; defaults to ${env_var}"
    parser.add_argument(
        f"--{name}", default=default, required=not default, help=help_text
    )


def _add_storage_arguments(parser: argparse.ArgumentParser) -> None:
    _add_dir_argument(parser, "landing", "landed pages")
    _add_dir_argument(parser, "warehouse", "the warehouse")
    unsealed_help = (
        "also load runs without a seal; only safe if each run lands all at once"
    )
    parser.add_argument("--unsealed", action="store_true", help=unsealed_help)
    parser.add_argument(
        "--seed", help="input folder with the stored tables to start from"
    )
    parser.add_argument(
        "--format", choices=["parquet", "json"], help="of the landed files"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    sync = subparsers.add_parser(
        "sync", help="load every sealed run that is not logged yet"
    )
    _add_storage_arguments(sync)
    sync.set_defaults(action=_sync)

    follow = subparsers.add_parser(
        "follow", help="keep loading runs as they are sealed"
    )
    _add_storage_arguments(follow)
    follow.add_argument(
        "--every", default=EVERY_FIVE_MINUTES.interval, help="time between looks"
    )
    follow.add_argument(
        "--once", action="store_true", help="end when the landed input is used up"
    )
    follow.add_argument(
        "--free", action="store_true", help="remove own outdated copies each look"
    )
    follow.set_defaults(action=_follow)

    run = subparsers.add_parser("run", help="run one job on an input folder")
    run.add_argument("job", choices=jobs.__all__, metavar="job")
    run.add_argument("--data", required=True, help="the input folder")
    run.add_argument("--warehouse", help="the warehouse that the job reads and writes")
    run.add_argument(
        "--run-at",
        type=_parse_timestamp,
        help="for jobs that take a run time; default now",
    )
    run.add_argument(
        "--output", help="new folder for the result; without it a few rows are shown"
    )
    run.set_defaults(action=_run)

    for name, action, help_text in (
        ("superseded", _superseded, "list the folders that no current table uses"),
        ("compact", _compact, "gather each table that is only added to in few folders"),
    ):
        maintenance = subparsers.add_parser(name, help=help_text)
        _add_dir_argument(maintenance, "warehouse", "the warehouse")
        maintenance.set_defaults(action=action)

    subparsers.add_parser("list", help="list all jobs").set_defaults(action=_list)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if bad data fails a run or job, or 2 for bad settings."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelhouse").setLevel(logging.INFO)
    try:
        return arguments.action(arguments)
    except (SourceDataError, MissingSettingError, FileNotFoundError) as error:
        logger.error("%s", error)
        return RUN_FAILED if isinstance(error, SourceDataError) else BAD_SETTINGS
