"""Incremental monthly active user updates from a login log with monotonically increasing ids."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.functions.dates import month_start
from playtally.operators.selection import drop_null_days
from playtally.plans.metrics import mau_series
from playtally.schemas import ACCOUNT_KEYS, MAU
from playtally.sources.files import MarkerStore
from playtally.sources.journal import Journal
from playtally.sources.parquet import Folder

logger = logging.getLogger(__name__)


def update_mau(
    login_df: DataFrame, register_df: DataFrame, target: Folder
) -> list[date]:
    """Process logins after the saved bookmark and update all affected months, regardless of age.

    Distinct counts are not additive, so each month's users are stored in a journal from which the
    affected months are recomputed. The bookmark (the high-water mark of processed ids) is
    committed last, so a failed run can be retried safely.

    Returns:
        The start dates of the updated months, or an empty list if there are no new logins.
    """
    state_folder = target.subfolder("state/incremental_mau")
    bookmarks = MarkerStore(state_folder.spark, state_folder.path("bookmarks"))
    bookmark_ids = [int(name) for name in bookmarks.names()]
    if bookmark_ids:
        login_df = login_df.filter(col("id") > max(bookmark_ids))
    (max_id,) = login_df.agg(F.max("id")).first()
    if max_id is None:
        logger.info("mau: no login past the bookmark")
        return []

    users_df = (
        drop_null_days(login_df.filter(col("id") <= max_id))
        .select(*ACCOUNT_KEYS, "os_code", month_start("day").alias("day"))
        .distinct()
    )
    journal = Journal(
        state_folder.spark, state_folder.path("users"), users_df.drop("day").schema
    )
    affected_months = journal.record(len(bookmark_ids), users_df)
    if affected_months:
        target.publish(MAU, mau_series(journal.read(affected_months), register_df))
    bookmarks.add(str(max_id))
    logger.info(
        "mau: updated %d months and moved the bookmark to id %d",
        len(affected_months),
        max_id,
    )
    return affected_months
