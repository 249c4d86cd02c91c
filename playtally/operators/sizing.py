"""Shuffle partition sizing by row count, to keep task size stable as a log grows.

A session has a fixed number of shuffle partitions. Adaptive query execution coalesces them by
compressed size, but a log row takes many times that space in a task's sorts and hash tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from playtally.session import overridden

# A sort and a few hash tables of this many log rows take a few hundred megabytes together.
ROWS_PER_TASK = 400_000
# Approximate size of ROWS_PER_TASK rows in a Parquet or shuffle file.
_BYTES_PER_TASK = "8m"
# Capped because the driver tracks every task. Beyond the cap, tasks grow and spill unless the
# session is configured with more shuffle partitions.
_MAX_TASKS = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions_for_count(spark: SparkSession, row_count: int) -> int:
    """Estimate partitions for ``row_count`` rows: one if they fit, else at least one per core."""
    if row_count <= ROWS_PER_TASK:
        return 1
    shuffle_partitions = get_shuffle_partitions(spark)
    min_partitions = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return min(
        max(math.ceil(row_count / ROWS_PER_TASK), min_partitions),
        max(_MAX_TASKS, shuffle_partitions),
    )


def estimate_partitions(rows: DataFrame) -> int:
    """Estimate the number of partitions needed for ``rows``. Triggers a Spark job."""
    return estimate_partitions_for_count(rows.sparkSession, rows.count())


def partitioned(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or let Spark choose if ``tasks`` is 1."""
    return rows.repartition(tasks, *keys) if tasks > 1 else rows.repartition(*keys)


def scaled_parallelism(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes scans and shuffles for ``rows``. Triggers a Spark job.

    Unlike :func:`partitioned`, this allows partial aggregation before the shuffle. It temporarily
    overrides the config of the DataFrame's session, so it suits jobs with a dedicated session.
    """
    spark = rows.sparkSession
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(
            max(estimate_partitions(rows), get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _BYTES_PER_TASK,
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_TASK,
    }
    return overridden(spark, conf_overrides)
