"""Attribute logins to their accounts' registration countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from playtally.operators.selection import filter_not_null
from playtally.operators.skew import salted_join
from playtally.schemas import ACCOUNT_KEYS, ACCOUNT_SHUFFLE_KEYS, UNKNOWN_COUNTRY


def country_or_unknown(country_col: Column | str = "country_code") -> Column:
    """Replace null country codes with ``UNKNOWN_COUNTRY``. Empty strings are preserved."""
    return coalesce(country_col, lit(UNKNOWN_COUNTRY))


def get_account_countries(register: DataFrame) -> DataFrame:
    """Return distinct account-country pairs across all registrations, regardless of date."""
    countries = filter_not_null(register, *ACCOUNT_KEYS).withColumn(
        "country_code", country_or_unknown()
    )
    return countries.select(*ACCOUNT_KEYS, "country_code").distinct()


def with_country(
    df: DataFrame, register: DataFrame, aggregated: bool = True
) -> DataFrame:
    """Add ``country_code``, repeating each row once per registration country of its account.

    Unmatched rows get ``UNKNOWN_COUNTRY``. Unless ``df`` is already ``aggregated`` to a few rows
    per account, a salted join is used to handle skewed accounts.
    """
    join_fn = DataFrame.join if aggregated else salted_join
    joined = join_fn(df, get_account_countries(register), ACCOUNT_SHUFFLE_KEYS, "left")
    return joined.select(*df.columns, country_or_unknown().alias("country_code"))
