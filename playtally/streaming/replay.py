"""Backfill an incremental job by replaying stored logs, unchanged and in load order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from playtally.sources.parquet import Folder
from playtally.sources.stores import Source
from playtally.streaming.job import StreamJob


def split_by_id(df: DataFrame, num_splits: int, id_col: str = "id") -> list[DataFrame]:
    """Split a log into ascending ID ranges with roughly equal row counts. Null IDs come first."""
    quantiles = [i / num_splits for i in range(num_splits)]
    _, *bounds = (
        df.agg(percentile_approx(id_col, quantiles)).first()[0] or [0] * num_splits
    )
    row_id = col(id_col)
    predicates = [
        lit(False),
        *((row_id < bound) | row_id.isNull() for bound in bounds),
        lit(True),
    ]
    return [
        df.filter(~below_lower & below_upper)
        for below_lower, below_upper in pairwise(predicates)
    ]


def replay(
    job: StreamJob, source: Source, landing: Folder, num_batches: int = 3
) -> DataFrame:
    """Replay the job's input logs through ``landing`` in batches and return the final table.

    For each batch, the job restarts from its checkpoint and runs until caught up. It can then
    continue with any new files in ``landing``, which must be empty before the replay.
    """
    splits = [split_by_id(source.read(spec), num_batches) for spec in job.inputs]
    for batch_index, batch_dfs in enumerate(zip(*splits)):
        for spec, df in zip(job.inputs, batch_dfs):
            table = landing.table(spec)
            write = table.append if batch_index else table.create
            write(df)
        job.run(landing)
    return job.table.read()
