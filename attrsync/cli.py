"""Command-line interface for running the sync and the built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from attrsync.crm.sending import Connection
from attrsync.functions.times import HOUR
from attrsync.functions.values import total
from attrsync.jobs.catalog import AREAS, get_all_jobs, get_area_jobs
from attrsync.plans.eligibility import get_erased_wallets
from attrsync.session import get_session
from attrsync.sources.inputs import Inputs
from attrsync.sources.scratch import new_scratch_path
from attrsync.streaming.snapshots import live_sync
from attrsync.sync.erasure import purge
from attrsync.sync.guard import RunRefused
from attrsync.sync.run import RunResult, catch_up, run_sync
from attrsync.sync.settings import SyncSettings
from attrsync.sync.store import SyncStore

# Exit code for a run that finished but left unacknowledged customers for the next run.
EXIT_INCOMPLETE = 3
# Exit code for a run that failed a safety check and sent nothing.
EXIT_REFUSED = 4


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except RunRefused as error:
        print(json.dumps({"refused": str(error), **vars(error)}))
        return EXIT_REFUSED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="attrsync", description="Keep customer attributes in sync with a CRM."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, needs_settings: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if needs_settings:
            subparser.add_argument(
                "settings", type=_settings, help="the sync's TOML file"
            )
        return subparser

    now = datetime.now(UTC)
    sync_parser = add_command("sync", _sync)
    sync_parser.add_argument(
        "--at",
        type=_time,
        default=now,
        help="the run time (default: now); repeat it to restart a run",
    )
    sync_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="post to a stand-in and leave the store as it is",
    )
    backfill_parser = add_command("catch-up", _catch_up)
    backfill_parser.add_argument(
        "--first", type=_time, required=True, help="the time of the first missed run"
    )
    backfill_parser.add_argument(
        "--last", type=_time, default=now, help="no run after this time (default: now)"
    )
    add_command("follow", _follow).add_argument(
        "landing", help="the folder into which whole snapshots are moved"
    )
    add_command("purge", _purge)
    add_command("compact", _compact).add_argument(
        "--cutoff", type=_time, required=True, help="keep the log whole from here on"
    )
    add_command("jobs", _list_jobs, needs_settings=False)
    job_parser = add_command("run", _run_job, needs_settings=False)
    job_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    input_group = job_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--data", help="a folder that holds each input table as <role>.parquet"
    )
    input_group.add_argument(
        "--settings",
        type=_settings,
        help="read the inputs and the store of this sync, as of now",
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    job_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    return parser


def _sync(options: argparse.Namespace) -> int:
    """Run the sync once."""
    spark, settings = get_session(), options.settings
    if options.dry_run:
        scratch_path = new_scratch_path(spark, "dry-run")
        current_tables = SyncStore(spark, settings).as_inputs()
        stub_connection = Connection.to_stand_in()
        settings = replace(
            settings,
            tables=current_tables,
            store=scratch_path,
            names={},
            connection=stub_connection,
        )
    return _report_results([run_sync(spark, settings, options.at)])


def _catch_up(options: argparse.Namespace) -> int:
    """Backfill missed hourly runs, starting from the first incomplete one."""
    run_times = [
        options.first + HOUR * hours
        for hours in range((options.last - options.first) // HOUR + 1)
    ]
    return _report_results(catch_up(get_session(), options.settings, run_times))


def _follow(options: argparse.Namespace) -> None:
    """Sync snapshots as they arrive, until stopped."""
    live_sync(
        get_session(), options.settings, options.landing
    ).follow().awaitTermination()


def _purge(options: argparse.Namespace) -> None:
    """Purge erased customers from the store and list the older versions that still contain them."""
    spark, settings = get_session(), options.settings
    store = SyncStore(spark, settings)
    store.take_over()
    tables = store.tables()
    erased_wallets = get_erased_wallets(
        Inputs(spark, settings.tables)["user_accounts"], settings.eligibility
    )
    removed_counts = (
        purge(erased_wallets, tables).agg(*map(total, tables)).first().asDict()
    )
    print(
        json.dumps(
            {"removed": removed_counts, "folders_to_expire": store.superseded_folders()}
        )
    )


def _compact(options: argparse.Namespace) -> None:
    """Prune old audit log entries, compact small files from past runs, and list superseded directories."""
    store = SyncStore(get_session(), options.settings)
    store.compact(options.cutoff)
    print(json.dumps({"folders_to_expire": store.superseded_folders()}))


def _list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for area in AREAS:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a built-in job."""
    job = get_all_jobs()[options.job]
    job_settings = dict(
        _parse_job_setting(job, assignment) for assignment in options.set
    )
    if options.settings and "as_of" in inspect.signature(job).parameters:
        job_settings.setdefault("as_of", datetime.now(UTC))
    spark = get_session()
    data = options.data or SyncStore(spark, options.settings).as_inputs()
    result = job(spark, data, **job_settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _report_results(results: Iterable[RunResult]) -> int:
    """Print each run's summary. Only the last run determines the exit code, since it retries earlier failures."""
    exit_code = 0
    for result in results:
        counts = result.summary().drop("run_time").first().asDict()
        print(json.dumps({"run_time": result.run_time.isoformat(), **counts}))
        exit_code = (
            EXIT_INCOMPLETE
            if counts["acknowledged_rows"] < counts["change_rows"]
            else 0
        )
    return exit_code


def _settings(path: str) -> SyncSettings:
    try:
        return SyncSettings.from_toml(
            Path(path).read_text(encoding="utf-8"), os.environ
        )
    except KeyError as error:
        raise argparse.ArgumentTypeError(f"{path} lacks {error}") from error
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_job_setting(job: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, inferring the value's type from the setting's default."""
    parsers_by_type = {
        datetime: _time,
        bool: {"true": True, "false": False}.__getitem__,
        int: int,
        float: float,
        str: str,
        type(None): str,
        tuple: lambda text: tuple(text.split(",")),
    }
    parsers = {
        name: parsers_by_type[type(value)]
        for name, value in (job.__kwdefaults__ or {}).items()
        if type(value) in parsers_by_type
    }
    name, _, text = assignment.partition("=")
    try:
        return name, parsers[name](text)
    except (KeyError, ValueError):
        raise SystemExit(
            f"cannot set {assignment!r}; {job.__name__} takes: {', '.join(parsers) or 'nothing'}"
        ) from None
