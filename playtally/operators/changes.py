"""Compare two versions of a table. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def find_missing_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming`` that are not in ``existing``.

    A single aggregation replaces a distinct and an anti join, and partial aggregation
    deduplicates both inputs before the shuffle.
    """
    columns = incoming.columns
    return (
        incoming.withColumn("is_stored", lit(False))
        .unionByName(existing.select(*columns, lit(True).alias("is_stored")))
        .groupBy(columns)
        .agg(F.max("is_stored").alias("is_stored"))
        .filter(~col("is_stored"))
        .select(columns)
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ, with ``surplus`` as new count minus old count."""
    return (
        new.withColumn("surplus", lit(1))
        .unionByName(old.select(*new.columns, lit(-1).alias("surplus")))
        .groupBy(new.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
    )


def find_changed_counts(
    old: DataFrame, new: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return ``old_count`` and ``new_count`` (null if absent) for keys whose count changed."""
    combined = old.select(*keys, col(count_col).alias("old_count")).unionByName(
        new.select(*keys, col(count_col).alias("new_count")), allowMissingColumns=True
    )
    return (
        combined.groupBy(*keys)
        .agg(
            F.max("old_count").alias("old_count"), F.max("new_count").alias("new_count")
        )
        .filter(~col("old_count").eqNullSafe(col("new_count")))
    )
