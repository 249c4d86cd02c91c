"""Streaming jobs that maintain account-level tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    date_sub,
    isnull,
    size,
    struct,
    to_date,
)

from playtally.functions.dates import (
    DateWindow,
    date_literal,
    group_consecutive_days,
    expand_days,
)
from playtally.functions.times import HOUR
from playtally.operators.changes import find_changed_counts
from playtally.operators.selection import (
    filter_valid_account_rows,
    any_of,
    build_key_filter,
)
from playtally.operators.sizing import scaled_parallelism
from playtally.operators.timelines import (
    merge_spans,
    find_next_event_within,
    build_slot_spans,
)
from playtally.plans.sessions import SESSION_GAP
from playtally.schemas import (
    ACCOUNT_KEYS,
    ACCOUNT_KEY_TYPES,
    BIGINT,
    BOOLEAN,
    ACCOUNT_SHUFFLE_KEYS,
    DATE,
    LOGIN,
    REGISTER,
    STRING,
    UTC_TIME,
    TableSpec,
    columns,
)
from playtally.sources.journal import Journal, get_new_entries
from playtally.sources.parquet import Folder
from playtally.sources.segments import VersionedTable
from playtally.streaming.job import StreamJob, union_log_streams


def _times(log_df: DataFrame) -> DataFrame:
    return filter_valid_account_rows(log_df).select(*ACCOUNT_KEYS, "created_dt", "day")


def _build_batch_account_filter(
    journal: Journal, batch_id: int, days: Sequence[date]
) -> Callable[[DataFrame], DataFrame]:
    return build_key_filter(
        journal.read(days).filter(col("batch_id") == batch_id), ACCOUNT_KEYS
    )


class AccountState(StreamJob):
    """Track each account's first and last login, active day count and most recent OS."""

    inputs = (LOGIN,)
    storage = VersionedTable
    result = TableSpec(
        "account_state",
        columns(
            **ACCOUNT_KEY_TYPES,
            first_login_at=UTC_TIME,
            last_login_at=UTC_TIME,
            active_days=BIGINT,
            last_os=STRING,
        ),
        key=tuple(ACCOUNT_SHUFFLE_KEYS),
        stored_by="uid",
    )

    def prepare(self, login: DataFrame) -> DataFrame:
        return (
            filter_valid_account_rows(login)
            .groupBy(ACCOUNT_SHUFFLE_KEYS)
            .agg(
                F.min("created_dt").alias("first_login_at"),
                F.max("created_dt").alias("last_login_at"),
                size(collect_set("day")).cast("bigint").alias("active_days"),
                F.max(struct("created_dt", "id", "os_code"))["os_code"].alias(
                    "last_os"
                ),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)


class Sessions(StreamJob):
    """Sessionize logins per account. A late-arriving login may extend a session or merge two."""

    inputs = (LOGIN,)
    storage = VersionedTable
    result = TableSpec(
        "sessions",
        columns(
            **ACCOUNT_KEY_TYPES,
            started_at=UTC_TIME,
            ended_at=UTC_TIME,
            login_times=BIGINT,
            start_date=DATE,
            end_date=DATE,
        ),
        # Spark supports data skipping on date columns, but not on TIMESTAMP_NTZ columns.
        key=(*ACCOUNT_SHUFFLE_KEYS, "started_at", "ended_at", "start_date", "end_date"),
        stored_by="start_date",
    )

    def __init__(self, target: Folder, max_gap: timedelta = SESSION_GAP) -> None:
        super().__init__(target)
        self._max_gap = max_gap
        self._times = self.journal("times", **ACCOUNT_KEY_TYPES, created_dt=UTC_TIME)

    def prepare(self, login: DataFrame) -> DataFrame:
        return _times(login)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scaled_parallelism(batch_df):
            days = self._times.record(batch_id, batch_df.distinct())
        if days:
            with scaled_parallelism(self._times.read(days)):
                self._merge_batch(batch_id, days)

    def _merge_batch(self, batch_id: int, days: Sequence[date]) -> None:
        """Merge the batch's login timestamps for ``days`` into the existing sessions."""
        filter_accounts = _build_batch_account_filter(self._times, batch_id, days)
        # A retried batch must not read its own earlier output, or it would double-count its logins.
        date_filter = any_of(
            [self._comes_near(window) for window in group_consecutive_days(days)]
        )
        is_candidate = date_filter & (col("batch_id") < batch_id)
        existing_df = self.table.read(
            lambda versions_df: filter_accounts(versions_df.filter(is_candidate))
        )

        new_logins_df = get_new_entries(
            batch_id, filter_accounts(self._times.read(days))
        )
        spans_df = build_slot_spans(new_logins_df, ACCOUNT_KEYS, self._max_gap)
        spans_df = spans_df.union(existing_df.select(spans_df.columns))
        merged_df = merge_spans(
            spans_df, ACCOUNT_SHUFFLE_KEYS, self._max_gap
        ).withColumns(
            {"start_date": to_date("started_at"), "end_date": to_date("ended_at")}
        )
        changes_df = find_changed_counts(
            existing_df, merged_df, self.result.key, "login_times"
        )
        upsert_columns = {
            "login_times": col("new_count"),
            "is_deleted": isnull("new_count"),
        }
        self.table.upsert(batch_id, changes_df.withColumns(upsert_columns))

    def _comes_near(self, window: DateWindow) -> Column:
        """Return a predicate for sessions close enough to ``window`` to be affected by its logins."""
        margin_days = self._max_gap.days + 1
        lower_bound = date_sub(date_literal(window.start), margin_days)
        upper_bound = date_add(date_literal(window.end), margin_days)
        return (col("end_date") >= lower_bound) & (col("start_date") <= upper_bound)


class FirstLogins(StreamJob):
    """Match each registration timestamp to the account's first login within one hour, if any."""

    inputs = (LOGIN, REGISTER)
    storage = VersionedTable
    result = TableSpec(
        "first_logins",
        columns(
            **ACCOUNT_KEY_TYPES,
            registered_at=UTC_TIME,
            first_login_at=UTC_TIME,
            activated=BOOLEAN,
        ),
        key=(*ACCOUNT_SHUFFLE_KEYS, "registered_at"),
        stored_by="uid",
    )

    def __init__(self, target: Folder) -> None:
        super().__init__(target)
        self._times = self.journal(
            "times", **ACCOUNT_KEY_TYPES, created_dt=UTC_TIME, is_login=BOOLEAN
        )

    def prepare(self, login: DataFrame, register: DataFrame) -> DataFrame:
        return union_log_streams(_times(login), _times(register))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self._times.record(batch_id, batch_df.distinct())
        if not days:
            return
        filter_accounts = _build_batch_account_filter(self._times, batch_id, days)
        # A login just after midnight may match a registration from the previous day.
        registrations_df = filter_accounts(
            self._times.read(expand_days(days, back=1))
        ).filter("NOT is_login")
        logins_df = filter_accounts(
            self._times.read(expand_days(days, back=1, ahead=1))
        ).filter("is_login")
        matched_df = find_next_event_within(
            registrations_df, logins_df, ACCOUNT_SHUFFLE_KEYS, HOUR
        ).select(
            *ACCOUNT_KEYS,
            col("created_dt").alias("registered_at"),
            col("next_time").alias("first_login_at"),
            col("next_time").isNotNull().alias("activated"),
        )
        self.table.upsert(batch_id, matched_df)
