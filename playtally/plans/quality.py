"""Data quality checks for late-arriving data and rows the metrics drop, miscount or cannot join."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sort_array,
    when,
)

from playtally.functions.dates import month_start
from playtally.functions.times import day_start
from playtally.operators.attribution import country_or_unknown
from playtally.operators.counting import sum_if
from playtally.operators.ordering import with_max_preceding_day
from playtally.operators.selection import before, drop_null_days, filter_not_null
from playtally.operators.skew import aggregate_per_key
from playtally.schemas import (
    ACCOUNT_KEYS,
    ACCOUNT_SHUFFLE_KEYS,
    PLAYER_SHUFFLE_KEYS,
    GAME_KEYS,
    LOGIN,
    REGISTER,
    STRING,
    UNKNOWN_COUNTRY,
)
from playtally.sources.stores import conform_to_schema


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def _check_rows(log: DataFrame, as_of: date) -> DataFrame:
    """Run the single-table checks, returning ``check_name``, ``bad_rows`` and ``total_rows``."""
    code_cols = [field.name for field in log.schema if field.dataType == STRING]
    min_code_length = least(
        *(coalesce(octet_length(col_name), lit(0)) for col_name in code_cols)
    )
    conditions = {
        "null_uid": col("uid").isNull(),
        "null_time": col("created_dt").isNull(),
        "future_time": col("created_dt") >= day_start(as_of),
        "blank_code": min_code_length == 0,
    }

    def aggregate_by_id(df: DataFrame) -> DataFrame:
        distinct_rows = df.groupBy(df.columns).agg(count("*").alias("copies"))
        return distinct_rows.groupBy("id").agg(
            F.sum("copies").alias("rows"),
            count("*").alias("variants"),
            *(
                sum_if(is_invalid, "copies").alias(name)
                for name, is_invalid in conditions.items()
            ),
        )

    totals = aggregate_per_key(log, ["id"], aggregate_by_id).agg(
        _sum_or_zero("rows").alias("total_rows"),
        *(_sum_or_zero(name).alias(name) for name in conditions),
        _sum_or_zero(col("rows") - col("variants")).alias("repeated_row"),
        _sum_or_zero(when(col("variants") > 1, col("rows"))).alias("conflicting_id"),
    )
    return totals.unpivot("total_rows", None, "check_name", "bad_rows")


def _check_referential_integrity(
    log: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    key_counts = log.groupBy(join_keys).agg(count("*").alias("rows"))
    unmatched = key_counts.join(lookup.select(join_keys).distinct(), join_keys, "anti")
    return unmatched.agg(
        lit("unmatched").alias("check_name"), _sum_or_zero("rows").alias("bad_rows")
    )


def check_logs(
    login: DataFrame, register: DataFrame, countries: DataFrame, as_of: date
) -> DataFrame:
    """Run seven data quality checks on each log and return the failed and total row counts.

    Raises:
        SchemaError: If a log's column names or types do not match its declared schema.
    """
    login = conform_to_schema(login, LOGIN).select(LOGIN.column_names)
    register = conform_to_schema(register, REGISTER).select(REGISTER.column_names)

    def build_report(
        log_name: str, log: DataFrame, integrity_check: DataFrame
    ) -> DataFrame:
        checks = _check_rows(log, as_of).unionByName(
            integrity_check, allowMissingColumns=True
        )
        return checks.withColumn("log_name", lit(log_name))

    account_check = _check_referential_integrity(login, register, ACCOUNT_SHUFFLE_KEYS)
    country_check = _check_referential_integrity(
        filter_not_null(register, "country_code"), countries, ["country_code"]
    )
    total_rows = F.max("total_rows").over(Window.partitionBy("log_name"))
    return (
        build_report("login", login, account_check)
        .unionByName(build_report("register", register, country_check))
        .select("log_name", "check_name", "bad_rows", total_rows.alias("total_rows"))
    )


def registration_conflicts(register: DataFrame) -> DataFrame:
    """Find accounts with multiple registration rows, which inflate retention or span countries."""
    return (
        filter_not_null(register, *ACCOUNT_KEYS)
        .groupBy(REGISTER.column_names)
        .agg(count("*").alias("copies"))
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.sum("copies").alias("register_rows"),
            count("*").alias("distinct_rows"),
            sort_array(collect_set(country_or_unknown())).alias("country_codes"),
            F.min("created_dt").alias("first_registered_at"),
            F.max("created_dt").alias("last_registered_at"),
        )
        .filter(col("register_rows") > 1)
    )


def unknown_country_causes(login: DataFrame, register: DataFrame) -> DataFrame:
    """Count logins attributed to the unknown country by game, month and cause."""
    logins = (
        drop_null_days(login)
        .groupBy(*ACCOUNT_KEYS, month_start("day").alias("month_start"))
        .agg(count("*").alias("login_rows"))
    )
    country = col("country_code")
    accounts = register.groupBy(ACCOUNT_SHUFFLE_KEYS).agg(
        bool_or(country.isNull()).alias("has_null_country"),
        bool_or(country == UNKNOWN_COUNTRY).alias("has_stored_unknown"),
        lit(True).alias("is_registered"),
    )
    players = register.groupBy(PLAYER_SHUFFLE_KEYS).agg(
        lit(True).alias("is_registered_anywhere")
    )
    cause = (
        when(isnull("env_code") | isnull("game_id") | isnull("uid"), "null_key")
        .when(col("has_null_country"), "null_country")
        .when(col("has_stored_unknown"), "stored_xx")
        .when(col("is_registered"), None)
        .when(col("is_registered_anywhere"), "other_env")
        .otherwise("unregistered")
    )
    return (
        logins.join(accounts, ACCOUNT_SHUFFLE_KEYS, "left")
        .join(players, PLAYER_SHUFFLE_KEYS, "left")
        .withColumn("cause", cause)
        .filter(col("cause").isNotNull())
        .groupBy(*GAME_KEYS, "month_start", "cause")
        .agg(F.sum("login_rows").alias("login_rows"), count("uid").alias("login_count"))
    )


def late_load_profile(login: DataFrame, as_of: date) -> DataFrame:
    """Compute the load delay distribution and cumulative completeness for each login date.

    IDs reflect load order, so a login's delay is the days it lags the latest date loaded before it.
    """
    logins = with_max_preceding_day(before(login, as_of), "id", "latest_day")
    days_late = greatest(datediff("latest_day", "day"), lit(0))
    day_window = Window.partitionBy("login_date")
    cumulative_rows = F.sum("login_rows").over(day_window.orderBy("days_late"))
    return (
        logins.groupBy(col("day").alias("login_date"), days_late.alias("days_late"))
        .agg(count("*").alias("login_rows"))
        .withColumn(
            "complete_share", cumulative_rows / F.sum("login_rows").over(day_window)
        )
    )
