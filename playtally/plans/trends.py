"""Daily and weekly activity trends per game."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from playtally.functions.dates import DateWindow, month_start
from playtally.operators.accounts import (
    build_account_calendars,
    get_account_days,
    get_account_weeks,
)
from playtally.operators.counting import count_rolling_users, sum_if
from playtally.operators.selection import before
from playtally.schemas import ACCOUNT_SHUFFLE_KEYS, GAME_KEYS


def daily_active_accounts(login: DataFrame) -> DataFrame:
    """Count ``active_users`` per game and ``day``, omitting days without logins."""
    return (
        get_account_days(login)
        .groupBy(*GAME_KEYS, "day")
        .agg(count("*").alias("active_users"))
    )


def rolling_active_users(login: DataFrame, as_of: date) -> DataFrame:
    """Compute exact trailing 1-, 7- and 30-day and month-to-date active accounts for each date."""
    window_starts = {
        f"users_{days}d": date_sub("end_day", days - 1) for days in (1, 7, 30)
    }
    window_starts["users_mtd"] = month_start("end_day")
    return (
        count_rolling_users(
            build_account_calendars(before(login, as_of)),
            GAME_KEYS,
            window_starts,
            longest=31,
        )
        .filter((col("end_day") < as_of) & (col("users_30d") > 0))
        .withColumnRenamed("end_day", "report_date")
    )


def daily_kpi_report(
    login: DataFrame, register: DataFrame, window: DateWindow
) -> DataFrame:
    """Report active, new and cumulative registered accounts per game for each day in ``window``."""
    first_day = F.min("day").over(Window.partitionBy(ACCOUNT_SHUFFLE_KEYS))
    registrations = (
        get_account_days(register)
        .withColumn("is_first", col("day") == first_day)
        .groupBy(*GAME_KEYS, "day")
        .agg(count("*").alias("new_users"), count_if("is_first").alias("first_timers"))
    )
    count_cols = ("active_users", "new_users", "first_timers")
    daily_counts = (
        daily_active_accounts(login)
        .unionByName(registrations, allowMissingColumns=True)
        .groupBy(*GAME_KEYS, "day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    game_window = Window.partitionBy(*GAME_KEYS).orderBy(unix_date("day"))
    prev_week_users = F.sum("active_users").over(game_window.rangeBetween(-7, -7))
    return (
        _fill_missing_days(daily_counts, count_cols, window)
        .select(
            *GAME_KEYS,
            col("day").alias("report_date"),
            "active_users",
            "new_users",
            F.sum("first_timers").over(game_window).alias("total_registered"),
            (try_divide("active_users", prev_week_users) - 1).alias("week_change"),
        )
        .filter(col("report_date").between(window.start, window.end))
    )


def _fill_missing_days(
    daily_counts: DataFrame, count_cols: tuple[str, ...], window: DateWindow
) -> DataFrame:
    """Add zero-filled rows for each game's missing days in ``window``."""
    date_spine = sequence(lit(window.start), lit(window.end))
    counts_by_day = map_from_entries(collect_list(struct("day", struct(*count_cols))))
    day_entry = try_element_at("by_day", "day")
    return (
        daily_counts.groupBy(*GAME_KEYS)
        .agg(counts_by_day.alias("by_day"))
        .withColumn("day", explode(array_union(date_spine, map_keys("by_day"))))
        .select(
            *GAME_KEYS,
            "day",
            *(coalesce(day_entry[name], lit(0)).alias(name) for name in count_cols),
        )
    )


def dau_anomalies(
    login: DataFrame, as_of: date, drop_ratio: float = 0.5, spike_ratio: float = 2.0
) -> DataFrame:
    """Flag DAU drops and spikes against the median of the same weekday in the prior four weeks."""
    weekly_counts = [
        sum_if(col("weeks_ago") == weeks, "active_users") for weeks in range(5)
    ]
    sorted_history = sort_array(array(*weekly_counts[1:]))
    anomaly_label = (
        when(col("ratio") <= drop_ratio, "drop")
        .when(col("ratio") >= spike_ratio, "spike")
        .otherwise("normal")
    )
    return (
        daily_active_accounts(before(login, as_of))
        .withColumn("weeks_ago", explode(lit(list(range(5)))))
        .groupBy(*GAME_KEYS, date_add("day", 7 * col("weeks_ago")).alias("report_date"))
        .agg(
            weekly_counts[0].alias("active_users"),
            ((sorted_history[1] + sorted_history[2]) / 2).alias("baseline"),
        )
        .filter((col("report_date") < as_of) & (col("baseline") > 0))
        .withColumn("ratio", col("active_users") / col("baseline"))
        .withColumn("verdict", anomaly_label)
    )


def growth_accounting(login: DataFrame, as_of: date) -> DataFrame:
    """Split each week's change in active accounts into new, retained, returned and churned."""
    prev_active_week = lag("week_start").over(
        Window.partitionBy(ACCOUNT_SHUFFLE_KEYS).orderBy("week_start")
    )
    weekly_counts = (
        get_account_weeks(before(login, as_of))
        .withColumn("days_away", datediff("week_start", prev_active_week))
        .groupBy(*GAME_KEYS, "week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(col("days_away").isNull()).alias("new_users"),
            count_if(col("days_away") == 7).alias("retained_users"),
            count_if(col("days_away") > 7).alias("returned_users"),
        )
    )

    def sum_at_lag(days_ago: int, count_col: str) -> Column:
        return sum_if(col("days_ago") == days_ago, count_col)

    # Carry each week's counts into the next, so churn is reported even for weeks with no activity.
    count_cols = ("active_users", "new_users", "retained_users", "returned_users")
    return (
        weekly_counts.withColumn("days_ago", explode(lit([0, 7])))
        .groupBy(*GAME_KEYS, date_add("week_start", "days_ago").alias("week_start"))
        .agg(
            *(sum_at_lag(0, name).alias(name) for name in count_cols),
            (sum_at_lag(7, "active_users") - sum_at_lag(0, "retained_users")).alias(
                "churned_users"
            ),
        )
        .filter(col("week_start") < as_of)
    )
