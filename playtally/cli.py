"""Command-line interface with one subcommand per scheduled or manually triggered job."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial

from playtally.functions.dates import ONE_DAY, DateWindow, parse_date
from playtally.jobs import (
    erasure,
    expiry,
    exporting,
    history,
    incremental,
    loading,
    merging,
    recovery,
    restatement,
)
from playtally.jobs.compaction import compact_small_files
from playtally.jobs.publishing import (
    backfill,
    backfill_active_users,
    read_inputs,
    run_metrics,
)
from playtally.jobs.reporting import REPORTS, ReportInputs, publish_report
from playtally.plans.metrics import METRICS
from playtally.schemas import (
    ERASURE_REQUESTS,
    LATE_LOGIN,
    LOGIN,
    LOGIN_BY_DAY,
    REGISTER,
    REGISTER_BY_DAY,
    REGISTER_CHANGES,
)
from playtally.session import build_session
from playtally.sources.catalog import CatalogDatabase
from playtally.sources.parquet import Folder
from playtally.sources.stores import Source, Target
from playtally.sources.warehouse import Warehouse
from playtally.streaming.accounts import AccountState, FirstLogins, Sessions
from playtally.streaming.intake import DistinctLogins, LateLogins, RegistrationBursts
from playtally.streaming.metrics import (
    DailyActiveUsers,
    NewUsers,
    Retention,
    SlidingWeeklyUsers,
)

# Read credentials from the environment: arguments are visible in process lists and scheduler logs.
JDBC_OPTION_PREFIX = "PLAYTALLY_JDBC_"

_STORED_LOGS = {"login": LOGIN_BY_DAY, "register": REGISTER_BY_DAY}
_STREAM_JOBS = {
    "dau": DailyActiveUsers,
    "wau": SlidingWeeklyUsers,
    "nru": NewUsers,
    "retention": Retention,
    "distinct-logins": DistinctLogins,
    "account-state": AccountState,
    "sessions": Sessions,
    "first-logins": FirstLogins,
    "registration-bursts": RegistrationBursts,
    "late-logins": LateLogins,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Exit with status 2 on invalid arguments or unusable sources."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    try:
        args.command(args)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_folder(args: argparse.Namespace, location: str) -> Folder:
    if location.startswith(("jdbc:", "catalog:")):
        raise ValueError(
            f"a {location.partition(':')[0]} location is not supported here"
        )
    return Folder(build_session(), location, dict(args.table))


def _build_warehouse(args: argparse.Namespace, url: str) -> Warehouse:
    options = {
        name.removeprefix(JDBC_OPTION_PREFIX).lower(): value
        for name, value in os.environ.items()
        if name.startswith(JDBC_OPTION_PREFIX)
    }
    return Warehouse(build_session(), url, options, dict(args.table), args.connections)


def _build_source(args: argparse.Namespace) -> Source:
    if args.source.startswith("catalog:"):
        database = args.source.removeprefix("catalog:")
        return CatalogDatabase(build_session(), database, dict(args.table))
    return (_build_warehouse if args.source.startswith("jdbc:") else _build_folder)(
        args, args.source
    )


def _build_target(args: argparse.Namespace) -> Target:
    return (_build_warehouse if args.target.startswith("jdbc:") else _build_folder)(
        args, args.target
    )


def _run(args: argparse.Namespace) -> None:
    """Run metric jobs for one as-of date, and print a line of JSON on each."""
    for report in run_metrics(
        args.jobs, args.as_of, _build_source(args), _build_target(args), args.preview
    ):
        print(json.dumps(asdict(report), default=str))


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild a metric, or all three of active users, for a range of dates in one pass."""
    backfill_fn = (
        backfill_active_users
        if args.job == "active-users"
        else partial(backfill, args.job)
    )
    backfill_fn(_build_source(args), _build_target(args), args.first, args.last)


def _report(args: argparse.Namespace) -> None:
    """Store a snapshot of each named report or prediction."""
    inputs = ReportInputs(_build_source(args), args.as_of, args.first)
    target = _build_folder(args, args.target)
    for name in args.reports:
        snapshot_df = publish_report(name, inputs, target)
        if args.preview:
            snapshot_df.show(args.preview)


def _resume(args: argparse.Namespace) -> None:
    """Publish a daily metric day by day, skipping the days finished earlier."""
    window = DateWindow(args.first, args.last)
    state_folder = _build_folder(args, args.state)
    recovery.publish_days(
        args.job, window, _build_source(args), _build_target(args), state_folder
    )


def _catch_up(args: argparse.Namespace) -> None:
    """Publish and list the days on which a daily job never succeeded."""
    window = DateWindow(args.first, args.last)
    for day in recovery.catch_up(
        args.job, window, _build_source(args), _build_target(args)
    ):
        print(day)


def _update_mau(args: argparse.Namespace) -> None:
    """Update monthly active users from the logins past the saved bookmark."""
    source = _build_source(args)
    target = _build_folder(args, args.target)
    incremental.update_mau(source.read(LOGIN), source.read(REGISTER), target)


def _load(args: argparse.Namespace) -> None:
    """Load a folder of staged text files into a log stored by day."""
    staging = _build_folder(args, args.source)
    target = _build_folder(args, args.target)
    loading.load_files(staging.root, _STORED_LOGS[args.log], target)


def _merge(args: argparse.Namespace) -> None:
    """Merge the source's late logins or registration changes into the target's stored log."""
    source = _build_source(args)
    target = _build_folder(args, args.target)
    if args.log == "login":
        merging.merge_late_logins(source.read(LATE_LOGIN), target)
    else:
        merging.merge_register_changes(source.read(REGISTER_CHANGES), target)


def _compact(args: argparse.Namespace) -> None:
    """Gather the small files of the target's stored log."""
    days = compact_small_files(
        _build_folder(args, args.target).table(_STORED_LOGS[args.log])
    )
    print(f"{len(days)} days rewritten")


def _erase(args: argparse.Namespace) -> None:
    """Remove the users in the source's erasure requests from the target's logs and archive."""
    requests_df = _build_source(args).read(ERASURE_REQUESTS)
    target = _build_folder(args, args.target)
    table_specs = dict(_STORED_LOGS)
    if target.table(expiry.LOGIN_ARCHIVE).exists():
        table_specs["archive"] = expiry.LOGIN_ARCHIVE
    for name, spec in table_specs.items():
        print(
            f"{name}: {erasure.erase_users(requests_df, target.table(spec)).count()} days rewritten"
        )


def _expire(args: argparse.Namespace) -> None:
    """Replace the old days of the target's stored login log by a daily archive."""
    days = expiry.expire_logins(
        _build_folder(args, args.target), args.as_of, args.keep_days
    )
    print(f"{len(days)} days archived")


def _history(args: argparse.Namespace) -> None:
    """Record the source's registration changes in a history, which starts from the source's log."""
    source = _build_source(args)
    target = _build_folder(args, args.target)
    changes_df = source.read(REGISTER_CHANGES)
    if not target.table(history.REGISTER_HISTORY).exists():
        history.initialize_history(source.read(REGISTER), target)
    print(f"{len(history.record_changes(changes_df, target))} days rewritten")


def _restate(args: argparse.Namespace) -> None:
    """Correct published metrics for the source's late logins or registration changes."""
    source = _build_source(args)
    target = _build_folder(args, args.target)
    log_dfs = source.read(LOGIN), source.read(REGISTER)
    if args.metrics == "retention":
        changes_df = restatement.restate_retention(
            *log_dfs, source.read(REGISTER_CHANGES), target
        )
    else:
        late_logins_df = source.read(LATE_LOGIN)
        changes_df = restatement.restate_active_users(
            *log_dfs, late_logins_df, args.as_of, target
        )
    print(f"{changes_df.count()} rows changed")


def _export(args: argparse.Namespace) -> None:
    """Write one run's rows of a metric as delimited text, for a bulk load."""
    metric = METRICS[args.job]
    metric_df = metric.for_date(*read_inputs(metric, _build_source(args)), args.as_of)
    exporting.export_delimited(
        metric_df, _build_folder(args, args.target).path(f"{args.job}_{args.as_of}")
    )


def _stream(args: argparse.Namespace) -> None:
    """Keep a table current from the log files that land in the source folder."""
    landing = _build_folder(args, args.source)
    target = _build_folder(args, args.target)
    options = {"registrations": landing} if args.job == "dau" else {}
    _STREAM_JOBS[args.job](target, **options).run(landing, args.every)


def _parse_date_arg(text: str) -> date:
    try:
        return parse_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


def _parse_table_mapping(text: str) -> tuple[str, str]:
    default_name, _, actual_name = text.partition("=")
    if not (default_name and actual_name):
        raise argparse.ArgumentTypeError("expected DEFAULT=ACTUAL")
    return default_name, actual_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtally",
        description="User metrics of a game platform.",
        epilog=f"JDBC options, such as USER and PASSWORD, are read from {JDBC_OPTION_PREFIX}*.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    today = datetime.now(UTC).date()

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        has_source: bool = True,
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if has_source:
            sub.add_argument(
                "--source", required=True, help="folder, catalog:DATABASE or JDBC URL"
            )
        sub.add_argument("--target", required=True, help="folder or JDBC URL")
        sub.add_argument(
            "--table",
            type=_parse_table_mapping,
            action="append",
            default=[],
            metavar="DEFAULT=ACTUAL",
            help="use another name for a table, such as dau=public.dau",
        )
        sub.add_argument(
            "--connections", type=int, default=8, help="JDBC connections at once"
        )
        return sub

    def add_as_of(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--as-of", type=_parse_date_arg, default=today, help="default: today in UTC"
        )

    def add_preview(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--preview", type=int, default=0, metavar="ROWS", help="print result rows"
        )

    def add_job_and_range(
        sub: argparse.ArgumentParser, jobs: list[str], required: bool
    ) -> None:
        sub.add_argument("job", choices=jobs)
        sub.add_argument(
            "--first", type=_parse_date_arg, required=required, help="first target day"
        )
        sub.add_argument(
            "--last", type=_parse_date_arg, required=required, help="last target day"
        )

    run_parser = add_command("run", _run)
    run_parser.add_argument("jobs", nargs="+", choices=METRICS)
    add_as_of(run_parser)
    add_preview(run_parser)

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "reports", nargs="+", choices=REPORTS, metavar="REPORT", help="%(choices)s"
    )
    report_parser.add_argument(
        "--first", type=_parse_date_arg, help="first day to report on; default: all"
    )
    add_as_of(report_parser)
    add_preview(report_parser)

    daily_jobs = [name for name, metric in METRICS.items() if metric.period == ONE_DAY]
    add_job_and_range(
        add_command("backfill", _backfill), [*METRICS, "active-users"], required=False
    )
    add_job_and_range(add_command("catch-up", _catch_up), daily_jobs, required=True)
    resume_parser = add_command("resume", _resume)
    add_job_and_range(resume_parser, daily_jobs, required=True)
    resume_parser.add_argument(
        "--state", required=True, help="folder for the record of finished days"
    )

    add_command("update-mau", _update_mau)
    add_command("load", _load).add_argument("log", choices=_STORED_LOGS)
    add_command("merge", _merge).add_argument("log", choices=_STORED_LOGS)
    add_command("compact", _compact, has_source=False).add_argument(
        "log", choices=_STORED_LOGS
    )

    add_command("erase", _erase)
    add_command("history", _history)
    expire_parser = add_command("expire", _expire, has_source=False)
    expire_parser.add_argument(
        "--keep-days", type=int, required=True, help="days that stay in the log"
    )
    add_as_of(expire_parser)

    restate_parser = add_command("restate", _restate)
    restate_parser.add_argument("metrics", choices=["active-users", "retention"])
    add_as_of(restate_parser)

    export_parser = add_command("export", _export)
    export_parser.add_argument("job", choices=METRICS)
    add_as_of(export_parser)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    return parser
