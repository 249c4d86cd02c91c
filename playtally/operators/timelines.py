"""Operators that need each key's rows in time order: sessions, gaps and as-of joins.

An ordinary key is shuffled once and sorted in one task. That would fail on a shared account, so
the rows of a busy key first meet within short slots of time, and only one summary per slot goes
on to be sorted with the rest. Finding the busy keys runs a job, and so does sizing the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from playtally.functions.times import seconds_between, tumbling_window_start
from playtally.operators.sizing import estimate_partitions, partitioned
from playtally.operators.skew import split_skewed_keys

# Short enough for a busy key's rows in a slot to fit a task, and long enough to leave it few slots.
_SLOT_WIDTH = timedelta(minutes=15)
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def build_slot_spans(
    times: DataFrame, keys: Sequence[str], width: timedelta
) -> DataFrame:
    """Condense ``created_dt`` into one span per key and slot of ``width``.

    A span has the columns ``started_at``, ``ended_at`` and ``login_times``, its number of rows.
    """
    return (
        times.groupBy(*keys, tumbling_window_start("created_dt", width).alias("slot"))
        .agg(
            F.min("created_dt").alias("started_at"),
            F.max("created_dt").alias("ended_at"),
            count("*").alias("login_times"),
        )
        .drop("slot")
    )


def _to_point_spans(times: DataFrame) -> DataFrame:
    time = col("created_dt")
    span = {"started_at": time, "ended_at": time, "login_times": lit(1)}
    return times.withColumns(span).drop("created_dt")


def _with_slot(times: DataFrame) -> DataFrame:
    return times.withColumn("slot", tumbling_window_start("created_dt", _SLOT_WIDTH))


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Merge spans that overlap or lie at most ``max_gap`` apart, and give each a ``session_no``.

    Spans of a key that start at the same time are taken for copies and count once.
    """
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    reached = F.max("ended_at").over(in_order.rowsBetween(*_PRECEDING_ROWS))
    opens = when(col("started_at") <= reached + lit(max_gap), 0).otherwise(1)
    is_copy = lag("started_at").over(in_order).eqNullSafe(col("started_at"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumns({"opens": opens, "is_copy": is_copy})
        .filter(~col("is_copy"))
        .withColumn("session_no", F.sum("opens").over(so_far))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("login_times").alias("login_times"),
        )
    )


def sessionize(rows: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Each key's runs of distinct ``created_dt`` at most ``max_gap`` apart, as numbered spans."""
    times = rows.select(*keys, "created_dt")
    tasks = estimate_partitions(times)
    ordinary, busy = split_skewed_keys(times, keys, tasks)
    spans = _to_point_spans(ordinary).unionByName(
        build_slot_spans(busy.distinct(), keys, max_gap)
    )
    return merge_spans(partitioned(spans, keys, tasks), keys, max_gap)


def seconds_since_previous(keys: Sequence[str]) -> Column:
    """For spans that do not overlap, the seconds since the end of the key's previous one."""
    previous_end = lag("ended_at").over(Window.partitionBy(*keys).orderBy("started_at"))
    return seconds_between(previous_end, col("started_at"))


def compute_time_gaps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with ``gap_seconds`` per two consecutive distinct ``created_dt`` of a key."""

    def gaps(spans: DataFrame, *within: str) -> DataFrame:
        return spans.select(
            *keys, seconds_since_previous([*keys, *within]).alias("gap_seconds")
        )

    ordinary, busy = split_skewed_keys(rows.select(*keys, "created_dt"), keys)
    busy = busy.distinct()
    between_spans = gaps(
        _to_point_spans(ordinary).unionByName(build_slot_spans(busy, keys, _SLOT_WIDTH))
    )
    inside_slots = gaps(_to_point_spans(_with_slot(busy)), "slot")
    return between_spans.unionByName(inside_slots).filter(col("gap_seconds") > 0)


def with_next_row(
    rows: DataFrame, keys: Sequence[str], time: str, *values: str, tasks: int = 1
) -> DataFrame:
    """Add ``next``, a struct of the ``time`` and ``values`` of the key's next row, if there is one.

    A key has one row per ``time`` at most. Rows are sorted within their slot only, and the last of
    a slot takes the first of the key's next one. That needs no search for busy keys. The slots are
    spread over ``tasks``.
    """
    slotted = rows.withColumn("slot", tumbling_window_start(time, _SLOT_WIDTH))
    this = struct(time, *values)
    in_next_slot = lead(F.min(this)).over(Window.partitionBy(*keys).orderBy("slot"))
    slots = slotted.groupBy(*keys, "slot").agg(in_next_slot.alias("in_next_slot"))
    in_slot = lead(this).over(Window.partitionBy(*keys, "slot").orderBy(time))
    joined = partitioned(slotted, [*keys, "slot"], tasks).join(slots, [*keys, "slot"])
    return joined.select(*rows.columns, coalesce(in_slot, "in_next_slot").alias("next"))


def join_state_as_of(
    probes: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """An as-of join: the ``state`` that a key's latest change had set at each probe's time.

    Args:
        probes: Rows of the keys, ``created_dt`` and any further columns.
        changes: Rows of the non-null keys, ``created_dt`` and a non-null ``state``. Among the
            changes of one instant, the greatest state counts.
        keys: Columns that must be equal.

    Returns:
        The probes with their ``day`` in place of their time, and their ``state``, which is null
        before the first change. Rows that come out equal may or may not be repeated.
    """
    is_probe = col("is_probe")
    time = col("created_dt")
    both = probes.withColumn("is_probe", lit(True)).unionByName(
        changes.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )
    tasks = estimate_partitions(both)

    def resolved_probes(timeline: DataFrame, *within: str) -> DataFrame:
        timeline = partitioned(timeline, [*keys, *within], tasks)
        in_order = Window.partitionBy(*keys, *within).orderBy(time, is_probe, "state")
        last_set = last(when(~is_probe, col("state")), ignorenulls=True)
        state = coalesce("state", last_set.over(in_order.rowsBetween(*_PRECEDING_ROWS)))
        return timeline.withColumn("state", state).filter(is_probe)

    ordinary, busy = split_skewed_keys(both, keys, tasks)

    # A busy key's probes take any state set within their slot and move to its start, where
    # equal ones collapse. Of its changes, each slot's last is kept and moves to the end.
    busy = _with_slot(busy)
    busy_probes = (
        resolved_probes(busy.distinct(), "slot")
        .drop(time)
        .withColumnRenamed("slot", "created_dt")
        .distinct()
    )
    busy_changes = (
        busy.filter(~is_probe)
        .groupBy((col("slot") + lit(_SLOT_WIDTH)).alias("created_dt"), *keys, is_probe)
        .agg(F.max(struct(time, "state"))["state"].alias("state"))
    )
    timeline = ordinary.unionByName(busy_probes)
    timeline = timeline.unionByName(busy_changes, allowMissingColumns=True)
    return (
        resolved_probes(timeline).withColumn("day", to_date(time)).drop(time, is_probe)
    )


def find_next_event_within(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], reach: timedelta
) -> DataFrame:
    """Each distinct probe's ``next_time``: its key's first event from then until ``reach`` later.

    Both sides have the non-null keys and ``created_dt``, with few repeats. Such an event lies in
    the probe's slot or the next, so the probe goes to both and the events are shuffled only once.
    """
    time = col("created_dt")
    is_probe = col("is_probe")
    slotted = [*keys, time, tumbling_window_start(time, reach).alias("slot")]
    both_slots = explode(array("slot", col("slot") + lit(reach)))
    timeline = (
        probes.select(slotted)
        .withColumns({"slot": both_slots, "is_probe": lit(True)})
        .unionByName(events.select(*slotted, lit(False).alias("is_probe")))
    )
    latest_first = Window.partitionBy(*keys, "slot").orderBy(time.desc(), is_probe)
    next_in_slot = F.min(when(~is_probe, time)).over(
        latest_first.rowsBetween(*_PRECEDING_ROWS)
    )
    in_reach = when(col("next_time") < time + lit(reach), col("next_time"))
    return (
        timeline.withColumn("next_time", next_in_slot)
        .filter(is_probe)
        .groupBy(*keys, time)
        .agg(F.min(in_reach).alias("next_time"))
    )
