"""Streaming jobs that incrementally update active user, new user and retention metrics."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count, date_sub, explode, when

from playtally.functions.dates import SEVEN_DAYS
from playtally.operators.calendars import each_day, to_calendars
from playtally.operators.cohorts import count_retained, join_cohorts
from playtally.operators.selection import (
    filter_valid_account_rows,
    between,
    drop_null_days,
    build_key_filter,
    filter_not_null,
)
from playtally.operators.sizing import scaled_parallelism
from playtally.plans.metrics import dau_series
from playtally.schemas import (
    ACCOUNT_KEYS,
    ACCOUNT_KEY_TYPES,
    BIGINT,
    DATE,
    DAU,
    GAME_KEYS,
    GAME_KEY_TYPES,
    LOGIN,
    NRU,
    PLAYER_KEYS,
    REGISTER,
    RETENTION,
    STRING,
    TableSpec,
    columns,
)
from playtally.session import cached
from playtally.sources.journal import Journal, get_new_entries
from playtally.sources.parquet import Folder, ParquetTable
from playtally.sources.stores import Source
from playtally.streaming.job import StreamJob, deduplicate_stream, union_log_streams


def _publish_sums(
    journal: Journal, days: Collection[date], table: ParquetTable
) -> None:
    """Overwrite the table's counts for ``days`` with the sum of all batches' increments."""
    if days:
        increments = journal.read(days).withColumnRenamed("day", table.spec.stored_by)
        count_col = table.spec.count_column
        table.replace(
            increments.groupBy(*table.spec.key).agg(F.sum(count_col).alias(count_col))
        )


class DailyActiveUsers(StreamJob):
    """Update the DAU table, using the state store to add only users not yet counted for a day.

    Countries are looked up in the ``registrations`` log at processing time.
    """

    inputs = (LOGIN,)
    result = DAU

    def __init__(self, target: Folder, registrations: Source) -> None:
        super().__init__(target)
        self._registrations = registrations
        self._gains = self.journal(
            "gains",
            **GAME_KEY_TYPES,
            country_code=STRING,
            os_code=STRING,
            login_count=BIGINT,
        )

    def prepare(self, login: DataFrame) -> DataFrame:
        return deduplicate_stream(
            drop_null_days(login).select(*ACCOUNT_KEYS, "os_code", "day")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            register = self._registrations.read(REGISTER).transform(
                build_key_filter(batch_df, ACCOUNT_KEYS)
            )
            increments = dau_series(batch_df, register).withColumnRenamed(
                "login_date", "day"
            )
            _publish_sums(
                self._gains, self._gains.record(batch_id, increments), self.table
            )


class SlidingWeeklyUsers(StreamJob):
    """Count active accounts per game in each sliding seven-day window, including open windows.

    A journal stores the end dates of each account's windows as bitmaps, one row per month. An
    account is added to a window's count only in the first batch that sets that window's bit.
    """

    inputs = (LOGIN,)
    result = TableSpec(
        "wau_by_game",
        columns(
            **GAME_KEY_TYPES,
            login_start_date=DATE,
            login_end_date=DATE,
            login_count=BIGINT,
        ),
        key=(*GAME_KEYS, "login_start_date", "login_end_date"),
        stored_by="login_end_date",
    )

    def __init__(self, target: Folder) -> None:
        super().__init__(target)
        self._gains = self.journal(
            "gains", **GAME_KEY_TYPES, login_start_date=DATE, login_count=BIGINT
        )
        self._windows = self.journal("windows", **ACCOUNT_KEY_TYPES, days=BIGINT)

    def prepare(self, login: DataFrame) -> DataFrame:
        return filter_valid_account_rows(login).select(*ACCOUNT_KEYS, "day")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        end_dates = [end for _, end in SEVEN_DAYS.bounds_covering(col("day"))]
        windows = batch_df.select(*ACCOUNT_KEYS, explode(array(end_dates)).alias("day"))
        batch_bitmaps = to_calendars(
            windows.filter(col("day") <= date.max), ACCOUNT_KEYS
        )
        with scaled_parallelism(batch_df):
            months = self._windows.record(
                batch_id, batch_bitmaps.withColumnRenamed("month_start", "day")
            )
        if not months:
            return
        bitmaps = self._windows.read(months).withColumnRenamed("day", "month_start")
        with scaled_parallelism(bitmaps):
            days = self._gains.record(batch_id, self._gains_of(batch_id, bitmaps))
        _publish_sums(self._gains, days, self.table)

    @staticmethod
    def _gains_of(batch_id: int, bitmaps: DataFrame) -> DataFrame:
        """Count, per game and window, the accounts that this batch adds to the window."""
        is_current_batch = col("batch_id") == batch_id
        previous_bitmap = bit_or(when(is_current_batch, 0).otherwise(col("days")))
        start_date = date_sub("day", SEVEN_DAYS.length - 1).alias("login_start_date")
        return (
            bitmaps.transform(
                build_key_filter(bitmaps.filter(is_current_batch), ACCOUNT_KEYS)
            )
            .groupBy(*ACCOUNT_KEYS, "month_start")
            .agg(bit_or("days").bitwiseXOR(previous_bitmap).alias("days"))
            .transform(each_day)
            .groupBy(*GAME_KEYS, start_date, "day")
            .agg(count("*").alias("login_count"))
        )


class NewUsers(StreamJob):
    """Update the NRU table, using the state store to add only users not yet counted in a group."""

    inputs = (REGISTER,)
    result = NRU

    def __init__(self, target: Folder) -> None:
        super().__init__(target)
        self._gains = self.journal(
            "gains", **GAME_KEY_TYPES, country_code=STRING, register_count=BIGINT
        )

    def prepare(self, register: DataFrame) -> DataFrame:
        return deduplicate_stream(
            drop_null_days(register).select(*ACCOUNT_KEYS, "country_code", "day")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(*GAME_KEYS, "country_code", "day")
        days = self._gains.record(
            batch_id, grouped.agg(count("uid").alias("register_count"))
        )
        _publish_sums(self._gains, days, self.table)


class Retention(StreamJob):
    """Update the retention table from login and registration streams, either of which may lag.

    Each pair of registration and login day is counted exactly once, in the batch in which the
    second of the two arrives. Stored state is filtered to the batch's players before the shuffle.
    """

    inputs = (LOGIN, REGISTER)
    result = RETENTION

    def __init__(self, target: Folder) -> None:
        super().__init__(target)
        self._visits = self.journal("visits", game_id=STRING, uid=BIGINT)
        self._members = self.journal(
            "members", **ACCOUNT_KEY_TYPES, registrations=BIGINT
        )
        self._gains = self.journal(
            "gains", **GAME_KEY_TYPES, reg_date=DATE, ret_count=BIGINT
        )

    def prepare(self, login: DataFrame, register: DataFrame) -> DataFrame:
        logs = (
            filter_not_null(drop_null_days(log), *PLAYER_KEYS).select(
                *ACCOUNT_KEYS, "day"
            )
            for log in (login, register)
        )
        return union_log_streams(*logs)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy(batch_df.columns).agg(count("*").alias("rows"))
        ) as event_counts:
            registrations = event_counts.filter("NOT is_login").withColumnRenamed(
                "rows", "registrations"
            )
            login_days = self._visits.record(batch_id, event_counts.filter("is_login"))
            reg_days = self._members.record(batch_id, registrations)
            filter_batch_players = build_key_filter(event_counts, PLAYER_KEYS)

        members = filter_batch_players(self._members.read())
        matches = join_cohorts(
            members,
            get_new_entries(
                batch_id, filter_batch_players(self._visits.read(login_days))
            ),
        )
        if reg_days:
            logins = filter_batch_players(between(self._visits.read(), reg_days[0]))
            is_current_batch = col("batch_id") == batch_id
            matches = matches.union(
                join_cohorts(
                    members.filter(is_current_batch), logins.filter(~is_current_batch)
                )
            )
        increments = count_retained(matches).withColumnRenamed("curr_date", "day")
        _publish_sums(self._gains, self._gains.record(batch_id, increments), self.table)
