"""Per-machine uptime from active intervals.

An interval is active when its event type is exactly the string ``"1"``.
Every per-machine figure here is one ``groupBy(node_id)`` aggregation with
map-side partial aggregation, so the shuffle carries at most one row per
machine per input partition. A machine holding a large share of all rows
(such as a default id shared by cloned installations) is therefore reduced
inside each map task before anything moves, and no task ever holds a
machine's raw intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptimekit.functions.formatting import SECONDS_PER_DAY, hours_per_day, span_days
from uptimekit.functions.parsing import (
    ACTIVE_EVENT_TYPE,
    checked_difference,
    checked_sum,
    truncate_seconds,
)
from uptimekit.operators.timeline import coverage, covered_runs, tasks_for

PROFILE_COLUMNS = ["node_id", "avg_hours_per_day", "active_span_days", "start_epoch", "end_epoch"]

MIN_ACTIVE_DAYS = 300
MIN_HOURS_PER_DAY = 1


def is_active(event_type: Column) -> Column:
    """True only for the exact string ``"1"``; ``01``, ``1.0``, `` 1``, ``ON`` and null are not active."""
    return F.coalesce(event_type == ACTIVE_EVENT_TYPE, F.lit(False))


def active_intervals(events: DataFrame, *extra: str | Column) -> DataFrame:
    """Active intervals of structured events, times truncated toward zero to whole seconds.

    Rows with a null id or time are dropped; repeated rows, reversed and
    zero-length intervals are kept as they are. ``extra`` names further
    columns to keep.
    """
    start_s = truncate_seconds(F.col("start_time"))
    end_s = truncate_seconds(F.col("end_time"))
    return (
        events.where(
            (F.col("event_type") == ACTIVE_EVENT_TYPE)
            & F.col("node_id").isNotNull()
            & F.col("start_time").isNotNull()
            & F.col("end_time").isNotNull()
        )
        .select("event_id", "node_id", start_s.alias("start_s"), end_s.alias("end_s"), *extra)
        .where(F.col("start_s").isNotNull() & F.col("end_s").isNotNull())
    )


def text_active_intervals(parsed: DataFrame) -> DataFrame:
    """Active intervals of parsed trace text (``parse_trace`` output)."""
    return parsed.where(F.col("event_type") == ACTIVE_EVENT_TYPE).select(
        "node_id", "start_s", "end_s"
    )


def machine_stats(intervals: DataFrame) -> DataFrame:
    """All per-machine figures in one aggregation.

    ``uptime_s`` sums positive lengths only (reversed intervals add 0);
    ``total_uptime_s`` is the signed sum; ``start_epoch``/``end_epoch`` are the
    least start and greatest end over all intervals, reversed ones included.
    Unused columns are pruned by the optimizer, so callers pay only for what
    they select.
    """
    length = checked_difference(F.col("end_s"), F.col("start_s"))
    stats = intervals.groupBy("node_id").agg(
        checked_sum(F.greatest(length, F.lit(0))).alias("uptime_s"),
        checked_sum(length).alias("total_uptime_s"),
        F.min("start_s").alias("start_epoch"),
        F.max("end_s").alias("end_epoch"),
        F.count("*").alias("n_intervals"),
        F.count_if(F.col("end_s") < F.col("start_s")).alias("n_reversed"),
    )
    return stats.withColumn(
        "span_s", checked_difference(F.col("end_epoch"), F.col("start_epoch"))
    )


def total_uptime(intervals: DataFrame) -> DataFrame:
    """Signed total active seconds per machine; zero and negative totals are kept."""
    return machine_stats(intervals).select("node_id", "total_uptime_s")


def clamped_uptime(intervals: DataFrame) -> DataFrame:
    """Sum of positive active interval lengths per machine; overlaps count each time."""
    return machine_stats(intervals).select("node_id", "uptime_s")


def observation_window(intervals: DataFrame) -> DataFrame:
    """First active start, last active end and the span between them, per machine."""
    return machine_stats(intervals).select("node_id", "start_epoch", "end_epoch", "span_s")


def profile_stats(intervals: DataFrame) -> DataFrame:
    """Unrounded profile inputs of machines with a positive span.

    Columns: ``node_id, uptime_s, span_s, start_epoch, end_epoch, n_intervals``
    plus the rounded ``avg_hours_per_day`` and ``active_span_days``.
    """
    return (
        machine_stats(intervals)
        .where(F.col("span_s") > 0)
        .withColumn("avg_hours_per_day", hours_per_day(F.col("uptime_s"), F.col("span_s")))
        .withColumn("active_span_days", span_days(F.col("span_s")))
    )


def activity_profile(intervals: DataFrame) -> DataFrame:
    """Average active hours per day over the observed span, span in days, first start, last end.

    The denominator is the whole span, idle days included, so averages over
    24 are possible when intervals overlap. No threshold is applied.
    """
    return profile_stats(intervals).select(*PROFILE_COLUMNS)


def _exact(value: float | int) -> Column:
    return F.lit(str(value)).cast("decimal(38,9)")


def span_ok(span_s: Column, min_days: float) -> Column:
    """Span of at least ``min_days`` days, on whole seconds, bound inclusive."""
    return span_s.cast("decimal(38,0)") >= _exact(min_days) * SECONDS_PER_DAY


def hours_ok(uptime_s: Column, span_s: Column, min_hours: float) -> Column:
    """Average of at least ``min_hours`` per day before rounding: ``uptime*24 >= min_hours*span``."""
    return uptime_s.cast("decimal(38,0)") * 24 >= _exact(min_hours) * span_s.cast("decimal(38,0)")


def qualifying_stats(
    intervals: DataFrame,
    min_days: float = MIN_ACTIVE_DAYS,
    min_hours: float = MIN_HOURS_PER_DAY,
) -> DataFrame:
    stats = profile_stats(intervals)
    return stats.where(
        span_ok(F.col("span_s"), min_days)
        & hours_ok(F.col("uptime_s"), F.col("span_s"), min_hours)
    )


def qualifying_machines(
    intervals: DataFrame,
    min_days: float = MIN_ACTIVE_DAYS,
    min_hours: float = MIN_HOURS_PER_DAY,
) -> DataFrame:
    """Machines active over at least ``min_days`` days averaging at least ``min_hours`` per day.

    Both thresholds are tested on whole seconds before rounding, both
    inclusive; each returned row equals that machine's activity profile row.
    """
    return qualifying_stats(intervals, min_days, min_hours).select(*PROFILE_COLUMNS)


def threshold_funnel(
    intervals: DataFrame,
    min_days: float = MIN_ACTIVE_DAYS,
    min_hours: float = MIN_HOURS_PER_DAY,
) -> DataFrame:
    """How many profiled machines pass the span test, the hours test, and both."""
    stats = profile_stats(intervals)
    s_ok = span_ok(F.col("span_s"), min_days)
    h_ok = hours_ok(F.col("uptime_s"), F.col("span_s"), min_hours)
    return stats.agg(
        F.count("*").alias("n_profiles"),
        F.count_if(s_ok).alias("n_span_ok"),
        F.count_if(h_ok).alias("n_hours_ok"),
        F.count_if(s_ok & h_ok).alias("n_both"),
    )


def overcounted_machines(intervals: DataFrame) -> DataFrame:
    """Profiled machines whose summed active time exceeds their observed span."""
    return (
        profile_stats(intervals)
        .where(F.col("uptime_s") > F.col("span_s"))
        .select("node_id", "uptime_s", "span_s", "n_intervals", "avg_hours_per_day")
    )


def uptime_sign_audit(intervals: DataFrame) -> DataFrame:
    """Machines with reversed intervals: signed and clamped totals and the seconds between them."""
    return (
        machine_stats(intervals)
        .where(F.col("n_reversed") > 0)
        .select(
            "node_id",
            "total_uptime_s",
            "uptime_s",
            "n_reversed",
            checked_difference(F.col("uptime_s"), F.col("total_uptime_s")).alias("reversed_s"),
        )
    )


# Days that a date can name: 0001-01-01 to 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def merged_uptime(intervals: DataFrame) -> DataFrame:
    """Seconds per machine covered by at least one active interval: ``node_id, merged_uptime_s``."""
    length = F.col("end_s") - F.col("start_s")
    return covered_runs(intervals).groupBy("node_id").agg(checked_sum(length).alias("merged_uptime_s"))


def daily_active_fleet(intervals: DataFrame) -> DataFrame:
    """Per UTC day: machines with any active time that day and their active hours.

    Hours count each machine's overlapping intervals once. Output: ``day``
    (date), ``machines``, ``active_hours``. Days beyond the year 9999 are left
    out. A run adds its first and last day to its machine; the whole days in
    between go to the fleet as a change at either end, so a run costs the same
    however many days it lasts.
    """
    day_s = F.lit(SECONDS_PER_DAY).cast("bigint")
    tasks = tasks_for(intervals, 2)  # a start and an end each, and later a first and a last day
    runs = covered_runs(intervals, tasks=tasks).select(
        "node_id", "start_s", "end_s", F.floor(F.col("start_s") / day_s).alias("first"), F.floor((F.col("end_s") - 1) / day_s).alias("last")
    )
    first_part = F.least(F.col("end_s"), (F.col("first") + 1) * day_s) - F.col("start_s")
    last_part = F.when(F.col("last") > F.col("first"), F.col("end_s") - F.col("last") * day_s)
    part = lambda day, covered: F.struct(F.col(day).alias("day"), covered.alias("covered"))
    parts = (
        runs.select("node_id", F.inline(F.array(part("first", first_part), part("last", last_part))))
        .where("covered > 0")
        .repartition(tasks, "day", "node_id")
        .groupBy("day", "node_id")
        .agg(F.sum("covered").alias("covered"))
        .groupBy("day")
        .agg(F.count("*").alias("machines"), F.sum("covered").alias("covered"))
    )
    change = lambda day, n: F.struct(day.alias("day"), F.lit(n).cast("bigint").alias("change"))
    changes = (
        runs.where("last > first + 1")
        .select(F.inline(F.array(change(F.col("first") + 1, 1), change(F.col("last"), -1))))
        .groupBy("day")
        .agg(F.sum("change").alias("change"))
    )
    by_day = Window.orderBy("day")  # one row per day in all
    days = F.sequence(F.greatest("day", F.lit(FIRST_DAY)), F.least("until", F.lit(LAST_DAY + 1)) - 1)
    whole = (
        changes.select("day", F.sum("change").over(by_day).alias("machines"), F.lead("day").over(by_day).alias("until"))
        .where((F.col("machines") > 0) & (F.col("day") <= LAST_DAY) & (F.col("until") > FIRST_DAY))
        .select(F.explode(days).alias("day"), "machines", (F.col("machines") * day_s).alias("covered"))
    )
    return (
        parts.where(F.col("day").between(FIRST_DAY, LAST_DAY))
        .unionByName(whole)
        .groupBy("day")
        .agg(F.sum("machines").alias("machines"), (F.sum("covered") / 3600.0).alias("active_hours"))
        .select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "machines", "active_hours")
    )


def overlap_free_uptime(intervals: DataFrame) -> DataFrame:
    """Per machine: clamped uptime, uptime with overlaps counted once, and the overlap between.

    ``merged_hours_per_day`` is the merged uptime over the observed span
    (rounded half up to 4 places), null when the span is not positive; it
    never exceeds 24. Machines whose intervals are all reversed or empty
    have a merged uptime of 0.
    """
    stats = machine_stats(intervals).select("node_id", "uptime_s", "span_s")
    merged = merged_uptime(intervals)
    joined = stats.join(merged, "node_id", "left").withColumn(
        "merged_uptime_s", F.coalesce(F.col("merged_uptime_s"), F.lit(0).cast("bigint"))
    )
    return joined.select(
        "node_id",
        "uptime_s",
        "merged_uptime_s",
        (F.col("uptime_s") - F.col("merged_uptime_s")).alias("overlap_s"),
        F.when(
            F.col("span_s") > 0, hours_per_day(F.col("merged_uptime_s"), F.col("span_s"))
        ).alias("merged_hours_per_day"),
    )


def idle_spells(intervals: DataFrame) -> DataFrame:
    """Per machine: idle time between its merged active intervals, and the longest idle spell.

    Over positive intervals, with overlaps merged. ``covered_span_s`` runs
    from the first active start to the last active end; ``idle_s`` is that
    span minus the merged uptime; ``longest_idle_s`` is the longest stretch
    inside it covered by no interval (0 when coverage is continuous).
    """
    length = F.col("end_s") - F.col("start_s")
    active = F.col("state")
    spans = (
        coverage(intervals)
        .where("end_s is not null")
        .groupBy("node_id")
        .agg(
            (F.max("end_s") - F.min("start_s")).alias("covered_span_s"),
            checked_sum(F.when(active, length).otherwise(0)).alias("merged_uptime_s"),
            F.max(F.when(active, 0).otherwise(length)).alias("longest_idle_s"),
        )
    )
    return spans.select(
        "node_id",
        "covered_span_s",
        "merged_uptime_s",
        (F.col("covered_span_s") - F.col("merged_uptime_s")).alias("idle_s"),
        "longest_idle_s",
    )
