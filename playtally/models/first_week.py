"""Predict whether a new account will return in the week after its registration day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    hour,
    lit,
    log,
    log1p,
    signum,
)

from playtally.functions.bits import count_small_distinct
from playtally.functions.dates import DateWindow, add_days
from playtally.functions.times import hour_number
from playtally.models.binary import predict_probability
from playtally.operators.accounts import get_first_registrations
from playtally.operators.attribution import country_or_unknown
from playtally.operators.calendars import count_days, to_calendars
from playtally.operators.counting import sum_if
from playtally.operators.selection import filter_valid_account_rows, between
from playtally.operators.skew import salted_join
from playtally.plans.lifecycle import FIRST_WEEK_DAYS
from playtally.schemas import ACCOUNT_KEYS, ACCOUNT_SHUFFLE_KEYS, GAME_KEYS
from playtally.session import materialize

# Lookback window for the user's pre-registration activity across all games.
LOOK_BACK_DAYS = 14


def predict_return(
    login: DataFrame, register: DataFrame, cohort_window: DateWindow
) -> DataFrame:
    """Predict ``return_probability`` for accounts first registered in ``cohort_window``.

    Features use only data available at the end of the registration day. The model is trained on
    accounts whose first week ended before ``cohort_window`` starts. The result also includes the
    observed label, ``came_back``.
    """
    features = {
        "logged_in": signum("first_day_logins"),
        "log_logins": log1p("first_day_logins"),
        "log_hours": log1p("first_day_hours"),
        "log_earlier_days": log1p("earlier_days"),
        "log_crowd": log("crowd"),
        "day_left": 1 - hour("registered_at") / 24,
    }
    login = between(login, last=add_days(cohort_window.end, FIRST_WEEK_DAYS))
    accounts = _build_new_account_features(
        login, between(register, last=cohort_window.end)
    ).withColumns(features)
    scored = predict_probability(
        training=accounts.filter(
            date_add("reg_date", FIRST_WEEK_DAYS) < cohort_window.start
        ),
        scoring=accounts.filter(col("reg_date") >= cohort_window.start),
        outcome="came_back",
        numbers=list(features),
        categories=["game_id"],
    )
    probability = col("probability").alias("return_probability")
    return scored.select(*ACCOUNT_KEYS, "reg_date", probability, "came_back")


def _build_new_account_features(login: DataFrame, register: DataFrame) -> DataFrame:
    """Build each account's registration-day features and ``came_back`` label.

    ``crowd`` is the number of accounts first registered in the same hour, game and country.
    """
    cohort_keys = ["hour", *GAME_KEYS, "country_code"]
    registrations = materialize(
        get_first_registrations(register).withColumns(
            {
                "country_code": country_or_unknown(),
                "hour": hour_number(col("registered_at")),
            }
        )
    )
    registrations = salted_join(
        registrations,
        registrations.groupBy(cohort_keys).agg(count("*").alias("crowd")),
        cohort_keys,
    )

    account_cols = [*ACCOUNT_KEYS, "reg_date", "registered_at", "crowd"]
    daily_activity = (
        filter_valid_account_rows(login)
        .groupBy(*ACCOUNT_KEYS, "day")
        .agg(
            count("*").alias("logins"),
            count_small_distinct(hour("created_dt")).alias("hours"),
        )
    )
    age_days = datediff("day", "reg_date")
    first_week_stats = (
        registrations.join(daily_activity, ACCOUNT_SHUFFLE_KEYS, "left")
        .groupBy(account_cols)
        .agg(
            sum_if(age_days == 0, "logins").alias("first_day_logins"),
            sum_if(age_days == 0, "hours").alias("first_day_hours"),
            (count_if(age_days.between(1, FIRST_WEEK_DAYS)) > 0).alias("came_back"),
        )
    )

    user_keys = ["uid", "env_code"]
    prior_active_days = count_days(
        date_sub("reg_date", LOOK_BACK_DAYS), col("reg_date")
    )
    return materialize(
        first_week_stats.join(
            to_calendars(filter_valid_account_rows(login), user_keys), user_keys, "left"
        )
        .groupBy(first_week_stats.columns)
        .agg(coalesce(F.sum(prior_active_days), lit(0)).alias("earlier_days"))
    )
