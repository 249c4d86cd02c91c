"""Ingestion monitoring: login deduplication, late-arriving logins and registration spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, to_date

from playtally.functions.dates import expand_days
from playtally.functions.times import HOUR, hour_number, tumbling_window_start
from playtally.jobs.merging import find_new_rows
from playtally.operators.selection import filter_valid_account_rows, drop_null_days
from playtally.schemas import (
    ACCOUNT_KEYS,
    ACCOUNT_KEY_TYPES,
    BIGINT,
    DATE,
    GAME_KEYS,
    GAME_KEY_TYPES,
    LATE_LOGIN,
    LOGIN,
    LOGIN_BY_DAY,
    REGISTER,
    UTC_TIME,
    TableSpec,
    columns,
)
from playtally.session import cached
from playtally.sources.parquet import Folder
from playtally.streaming.job import StreamJob, deduplicate_stream

# Side tables are partitioned by batch ID, so a retried batch overwrites its own rows.
UNDATED_LOGINS = LOGIN.extended(
    "log_login_undated", stored_by="batch_id", batch_id=BIGINT
)
TOO_LATE_LOGINS = LATE_LOGIN.extended(
    "login_too_late", stored_by="batch_id", batch_id=BIGINT
)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id))


class DistinctLogins(StreamJob):
    """Deduplicate the login log into a table partitioned by day.

    Rows are checked against the target table, so duplicates are dropped no matter how late they
    arrive. Rows with a null date are quarantined.
    """

    inputs = (LOGIN,)
    result = LOGIN_BY_DAY

    def __init__(self, target: Folder) -> None:
        super().__init__(target)
        self.quarantine = target.table(UNDATED_LOGINS)

    def prepare(self, login: DataFrame) -> DataFrame:
        return login.withColumn("login_date", to_date("created_dt"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_undated = col("login_date").isNull()
        with cached(batch_df):
            days = self.table.partitions_of(batch_df)
            if None in days:
                self.quarantine.replace(
                    _with_batch_id(batch_df.filter(is_undated), batch_id)
                )
            self.table.append(
                find_new_rows(
                    batch_df.filter(~is_undated), self.table.read(days - {None})
                )
            )


class LateLogins(StreamJob):
    """Count logins that arrived within and after ``grace_days``, per game and day.

    Lateness is based on each row's ``arrived_at``, so it does not depend on batch boundaries.
    Rows past the grace period are written unchanged to a side table for restatement.
    """

    inputs = (LATE_LOGIN,)
    result = TableSpec(
        "late_login_counts",
        columns(
            **GAME_KEY_TYPES,
            login_date=DATE,
            accepted_rows=BIGINT,
            too_late_rows=BIGINT,
            login_count=BIGINT,
            missed_users=BIGINT,
        ),
        key=(*GAME_KEYS, "login_date"),
        stored_by="login_date",
    )

    def __init__(self, target: Folder, grace_days: int = 3) -> None:
        super().__init__(target)
        self.too_late = target.table(TOO_LATE_LOGINS)
        self._grace_days = grace_days
        self._users = self.journal(
            "users", **ACCOUNT_KEY_TYPES, accepted=BIGINT, too_late=BIGINT
        )

    def prepare(self, login: DataFrame) -> DataFrame:
        days_late = datediff(to_date("arrived_at"), "day")
        return drop_null_days(login).withColumn(
            "is_too_late", days_late > self._grace_days
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_too_late = col("is_too_late")
        with cached(batch_df):
            self.too_late.replace(
                _with_batch_id(batch_df.filter(is_too_late), batch_id)
            )
            counts_by_user = batch_df.groupBy(*ACCOUNT_KEYS, "day").agg(
                count_if(~is_too_late).alias("accepted"),
                count_if(is_too_late).alias("too_late"),
            )
            days = self._users.record(batch_id, counts_by_user)
        has_uid = col("uid").isNotNull()
        self.table.replace(
            self._users.read(days)
            .groupBy(*ACCOUNT_KEYS, col("day").alias("login_date"))
            .agg(
                F.sum("accepted").alias("accepted"), F.sum("too_late").alias("too_late")
            )
            .groupBy(*GAME_KEYS, "login_date")
            .agg(
                F.sum("accepted").alias("accepted_rows"),
                F.sum("too_late").alias("too_late_rows"),
                count_if(has_uid & (col("accepted") > 0)).alias("login_count"),
                count_if(has_uid & (col("accepted") == 0)).alias("missed_users"),
            )
        )


class RegistrationBursts(StreamJob):
    """Alert when hourly registrations reach ``factor`` times the mean of the previous 24 hours.

    Hours with fewer than ``min_users`` new users never alert. An alert is retracted if
    late-arriving rows raise the baseline enough.
    """

    inputs = (REGISTER,)
    result = TableSpec(
        "registration_bursts",
        columns(
            **GAME_KEY_TYPES,
            hour_start=UTC_TIME,
            new_users=BIGINT,
            prior_users=BIGINT,
            day=DATE,
        ),
        key=(*GAME_KEYS, "hour_start"),
        stored_by="day",
    )

    def __init__(self, target: Folder, min_users: int = 5, factor: int = 12) -> None:
        super().__init__(target)
        self._min_users = min_users
        self._factor = factor
        self._gains = self.journal(
            "gains", **GAME_KEY_TYPES, hour_start=UTC_TIME, new_users=BIGINT
        )

    def prepare(self, register: DataFrame) -> DataFrame:
        hour_start = tumbling_window_start("created_dt", HOUR).alias("hour_start")
        return deduplicate_stream(
            filter_valid_account_rows(register).select(*ACCOUNT_KEYS, hour_start, "day")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = [*GAME_KEYS, "hour_start", "day"]
        increments = batch_df.groupBy(group_keys).agg(count("*").alias("new_users"))
        days = expand_days(self._gains.record(batch_id, increments), ahead=1)

        hourly_window = Window.partitionBy(*GAME_KEYS).orderBy(
            hour_number(col("hour_start"))
        )
        prior_users = coalesce(
            F.sum("new_users").over(hourly_window.rangeBetween(-24, -1)), lit(0)
        )
        alerts = (
            self._gains.read(expand_days(days, back=1))
            .groupBy(group_keys)
            .agg(F.sum("new_users").alias("new_users"))
            .withColumn("prior_users", prior_users)
            .filter(col("new_users") >= self._min_users)
            .filter(24 * col("new_users") >= self._factor * col("prior_users"))
        )
        self.table.rewrite(days, alerts)
