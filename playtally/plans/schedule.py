"""Audits of the scheduler's run history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from playtally.functions.dates import DateWindow
from playtally.operators.cohorts import build_cohorts, join_cohorts
from playtally.operators.selection import drop_null_days
from playtally.plans.metrics import METRICS

SUCCEEDED = "SUCCEEDED"


def get_run_windows(job_runs: DataFrame) -> DataFrame:
    """The runs of the metric jobs, each with its ``as_of``, ``window_start`` and ``window_end``."""
    windows = []
    for name, metric in METRICS.items():
        start, end = metric.period.bounds_before(col("as_of"))
        bounds = struct(start.alias("window_start"), end.alias("window_end"))
        windows.append(when(col("job_name") == name, bounds))
    return (
        job_runs.filter(col("job_name").isin(list(METRICS)))
        .withColumn("as_of", to_date("started_at"))
        .withColumn("window", coalesce(*windows))
        .select(*job_runs.columns, "as_of", "window.*")
    )


def window_bounds(job_runs: DataFrame) -> DataFrame:
    """Each run's window, and whether an earlier run of its job had already succeeded on it."""
    runs = get_run_windows(job_runs).withColumn("order", struct("started_at", "run_id"))
    first_successes = (
        runs.filter(col("run_state") == SUCCEEDED)
        .groupBy("job_name", "window_end")
        .agg(F.min("order").alias("first_success"))
    )
    is_rerun = coalesce(col("first_success") < col("order"), lit(False))
    return runs.join(first_successes, ["job_name", "window_end"], "left").select(
        "run_id",
        "job_name",
        "as_of",
        "window_start",
        "window_end",
        is_rerun.alias("is_rerun"),
    )


def _filter_successful_windows(job_runs: DataFrame, job_name: str) -> DataFrame:
    is_success = (col("job_name") == job_name) & (col("run_state") == SUCCEEDED)
    return (
        get_run_windows(job_runs)
        .filter(is_success)
        .select("window_start", "window_end")
        .distinct()
    )


def collect_successful_windows(job_runs: DataFrame, job_name: str) -> set[DateWindow]:
    """The windows that successful runs of the job covered. This runs a job."""
    return {
        DateWindow(*bounds)
        for bounds in _filter_successful_windows(job_runs, job_name).collect()
    }


def find_missed_days(
    job_runs: DataFrame, job_name: str, expected: DateWindow
) -> DataFrame:
    """Each ``day`` of ``expected`` on which no window of a successful run of the job ends."""
    every_day = explode(sequence(lit(expected.start), lit(expected.end))).alias("day")
    covered = _filter_successful_windows(job_runs, job_name).select(
        col("window_end").alias("day")
    )
    return job_runs.sparkSession.range(1).select(every_day).join(covered, "day", "anti")


def target_counts(
    login: DataFrame, register: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """For every run, the rows that decide whether it has anything to write.

    Those are the log rows in its window, or for retention the retained registrations. The logs
    are counted by day once, however many runs there are.
    """
    one_each = lit(1).alias("rows")
    retained = join_cohorts(build_cohorts(register), login)
    counted = [
        drop_null_days(login).select(lit("logins").alias("subject"), "day", one_each),
        drop_null_days(register).select(lit("nru"), "day", one_each),
        retained.select(lit("retention"), "curr_date", "registrations"),
    ]
    daily = reduce(DataFrame.union, counted).groupBy("subject", "day").sum("rows")

    job_name = col("job_name")
    run_days = get_run_windows(job_runs).select(
        "run_id",
        "job_name",
        when(job_name.isin("nru", "retention"), job_name)
        .otherwise("logins")
        .alias("subject"),
        explode(sequence("window_start", "window_end")).alias("day"),
    )
    return (
        run_days.join(daily.toDF("subject", "day", "rows"), ["subject", "day"], "left")
        .groupBy("run_id", "job_name")
        .agg(coalesce(F.sum("rows"), lit(0)).alias("target_count"))
        .withColumn("would_write", col("target_count") > 0)
    )
