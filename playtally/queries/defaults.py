"""Default dates, log readers and output folders shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import DateWindow, add_days
from playtally.schemas import LOGIN, REGISTER
from playtally.session import new_work_dir
from playtally.sources.parquet import Folder

SEASON_WINDOW = DateWindow(date(2023, 11, 1), date(2024, 3, 31))
# Default as-of dates for full-season reports and for a single scheduled run, respectively.
DAY_AFTER_SEASON = add_days(SEASON_WINDOW.end, 1)
RUN_DATE = date(2024, 3, 16)


def read_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the login log with its declared schema."""
    return Folder(spark, data_dir).read(LOGIN)


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registration log with its declared schema."""
    return Folder(spark, data_dir).read(REGISTER)


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the login and registration logs."""
    return read_login(spark, data_dir), read_register(spark, data_dir)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder at ``out_dir``, defaulting to a new one on shared storage."""
    return Folder(spark, out_dir or new_work_dir(spark))
