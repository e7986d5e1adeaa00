"""Running sums over time, and the runs of one state that follow from them.

Spells that overlap, repeat or touch are brought into order by marks: what a
spell adds comes at its start and goes at its end, and the sum of all marks up
to a moment says what holds from there. A spell costs two marks however long
it is. Sums are taken in slices of a week and carried forward with one row per
slice, so a key with a large share of all rows is spread over its weeks. More
rows mean more tasks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptimekit.functions.formatting import SECONDS_PER_DAY
from uptimekit.functions.parsing import truncate_seconds
from uptimekit.session import reliable_checkpoint

NODE = ("node_id",)
SLICE_S = 7 * SECONDS_PER_DAY
# Rows that one task sorts and sums up, on average.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame, most_per_row: int = 1) -> int:
    """Number of tasks for ``rows``, or for at most so many times their number.

    Left to itself, Spark merges partitions by their compressed size. A task
    that sorts narrow rows needs many times that in memory.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() * most_per_row // ROWS_PER_TASK))


def _by_key(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    return df.repartition(tasks, *keys) if keys else df


def span_marks(spells: DataFrame, keys: Sequence[str], **amounts: Column | int) -> DataFrame:
    """Marks ``*keys, at, *amounts``: two per spell from ``start_s`` up to, not including, ``end_s``.

    Empty and reversed spells have none.
    """
    named = {name: F.lit(amount).cast("long") for name, amount in amounts.items()}

    def mark(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("at"), *((amount * sign).alias(name) for name, amount in named.items()))

    return spells.where("end_s > start_s").select(*keys, F.inline(F.array(mark("start_s", 1), mark("end_s", -1))))


def levels(
    marks: DataFrame, keys: Sequence[str], names: Sequence[str], slice_s: int = SLICE_S, tasks: int | None = None
) -> DataFrame:
    """Sums of the marks up to each moment, per key: ``*keys, slice, at``, and for every
    name the sum from that moment on and, as ``<name>_before``, the one before it.

    Keys must not be null. Without keys, all marks form one sequence. The marks
    are counted first, unless the number of ``tasks`` is given.
    """
    group = [*keys, "slice"]
    tasks = tasks or tasks_for(marks)
    # Joining slices drops null ones; said here, both uses of the dealt marks are planned alike and share them.
    dealt = marks.withColumn("slice", F.expr(f"at div {slice_s}")).where("slice is not null").repartition(tasks, *group)
    moments = dealt.groupBy(*group, "at").agg(*(F.sum(n).alias(n) for n in names))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        _by_key(moments.groupBy(*group).agg(*(F.sum(n).alias(n) for n in names)), keys, tasks)
        .select(*group, *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_carried") for n in names))
    )
    so_far = Window.partitionBy(*group).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = moments.withColumns({f"{n}_within": F.sum(n).over(so_far) for n in names})
    summed = within.join(carried, group).withColumns({f"{n}_sum": F.col(f"{n}_carried") + F.col(f"{n}_within") for n in names})
    return summed.select(
        *group, "at", *(F.col(f"{n}_sum").alias(n) for n in names), *((F.col(f"{n}_sum") - F.col(n)).alias(f"{n}_before") for n in names)
    )


def state_runs(sums: DataFrame, keys: Sequence[str], state: Callable[[Callable[[str], Column]], Column]) -> DataFrame:
    """The longest runs of one state: ``*keys, state, start_s, end_s``.

    ``sums`` comes from :func:`levels`; ``state`` derives the state from a
    function that gives the sum of a name. The last run of a key has no end.
    """
    group = [*keys, "slice"]
    compared = sums.select(*group, "at", state(F.col).alias("state"), state(lambda n: F.col(f"{n}_before")).alias("before"))
    # Used twice below, and runs are often the spells of a further sum: keep them, or the work multiplies.
    changes = reliable_checkpoint(compared.where("not (state <=> before)").drop("before"))
    tasks = tasks_for(changes)
    changes = changes.repartition(tasks, *group)
    # The next change is in the same slice, or the first one of the next slice that has any.
    by_slice = Window.partitionBy(*keys).orderBy("slice")
    firsts = _by_key(changes.groupBy(*group).agg(F.min("at").alias("first")), keys, tasks)
    following = firsts.select(*group, F.lead("first").over(by_slice).alias("following"))
    within = Window.partitionBy(*group).orderBy("at")
    return changes.withColumn("next", F.lead("at").over(within)).join(following, group).select(
        *keys, "state", F.col("at").alias("start_s"), F.coalesce("next", "following").alias("end_s")
    )


def coverage(spells: DataFrame, keys: Sequence[str] = NODE, at_least: int = 1, tasks: int | None = None) -> DataFrame:
    """Per key, the runs covered by ``at_least`` spells (``state`` is true) and those between them."""
    sums = levels(span_marks(spells, keys, n=1), keys, ["n"], tasks=tasks)
    return state_runs(sums, keys, lambda level: level("n") >= at_least)


def covered_runs(spells: DataFrame, keys: Sequence[str] = NODE, at_least: int = 1, tasks: int | None = None) -> DataFrame:
    """Per key, the separate runs ``start_s`` to ``end_s`` covered by ``at_least`` spells."""
    return coverage(spells, keys, at_least, tasks).where("state").drop("state")


ON, OFF, UNKNOWN = "on", "off", "unknown"
TIMELINE_STATES = {"1": ON, "0": OFF}


def judge_reports(events: DataFrame) -> DataFrame:
    """Every event with ``start_s, end_s, state`` and the ``reason`` that keeps it off the timeline, if any.

    Reasons, the first that applies: ``no_machine``, ``unknown_type`` (neither
    ``1`` nor ``0``), ``no_time``, ``clock_reset`` (starts at the epoch or
    before) and ``no_length`` (ends at or before its start, in whole seconds).
    """
    state = F.create_map(*(F.lit(x) for item in TIMELINE_STATES.items() for x in item))
    judged = events.withColumns(
        {
            "start_s": truncate_seconds(F.col("start_time")),
            "end_s": truncate_seconds(F.col("end_time")),
            "state": F.when(F.col("event_type").isNotNull(), F.try_element_at(state, F.col("event_type"))),
        }
    )
    return judged.withColumn(
        "reason",
        F.when(F.col("node_id").isNull(), "no_machine")
        .when(F.col("state").isNull(), "unknown_type")
        .when(F.col("start_s").isNull() | F.col("end_s").isNull(), "no_time")
        .when(F.col("start_s") <= 0, "clock_reset")
        .when(F.col("end_s") <= F.col("start_s"), "no_length"),
    )


def machine_timeline(judged: DataFrame) -> DataFrame:
    """One gap-free row of states per machine: ``node_id, state, start_s, end_s``.

    A second is ``on`` if any report says so, else ``off`` if one does, else
    ``unknown``. Takes the output of :func:`judge_reports`.
    """
    used = judged.where("reason is null")
    reported = {s: (F.col("state") == s).cast("long") for s in (ON, OFF)}
    sums = levels(span_marks(used, NODE, **reported), NODE, [ON, OFF])
    runs = state_runs(sums, NODE, lambda level: F.when(level(ON) > 0, ON).when(level(OFF) > 0, OFF).otherwise(UNKNOWN))
    return runs.where("end_s is not null")
