"""Changes in how machines are used: lasting changes of daily hours, and machines that leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptimekit.functions.formatting import SECONDS_PER_DAY
from uptimekit.operators.fleet_trends import SECONDS_PER_HOUR, settled_intervals

MIN_PART_DAYS = 28
# Sums of squares that agree to this many places are a tie.
TIE_PLACES = 7


def _daily_seconds(intervals: DataFrame) -> DataFrame:
    """Runs of days with the same active seconds: ``node_id, day, until, value``.

    An interval changes the value at its first day, at its last one and after
    either, so it costs six small changes however long it is, and they are
    summed per machine and day before anything moves.
    """
    first, last = (F.expr(f"{at} div {SECONDS_PER_DAY}") for at in ("start_s", "(end_s - 1)"))
    spans = intervals.select("node_id", "start_s", "end_s", first.alias("first"), last.alias("last"))
    inside = F.col("last") > F.col("first")
    head = F.when(inside, (F.col("first") + 1) * SECONDS_PER_DAY).otherwise(F.col("end_s")) - F.col("start_s")
    tail = F.when(inside, F.col("end_s") - F.col("last") * SECONDS_PER_DAY).otherwise(0)
    whole = F.when(inside, SECONDS_PER_DAY).otherwise(0)
    change = lambda day, value: F.struct(day.alias("day"), value.cast("long").alias("change"))
    changes = spans.select(
        "node_id",
        F.inline(
            F.array(
                change(F.col("first"), head),
                change(F.col("first") + 1, whole - head),
                change(F.col("last"), tail - whole),
                change(F.col("last") + 1, -tail),
            )
        ),
    )
    by_day = Window.partitionBy("node_id").orderBy("day")
    return (
        changes.groupBy("node_id", "day")
        .agg(F.sum("change").alias("change"))
        .select("node_id", "day", F.lead("day").over(by_day).alias("until"), F.sum("change").over(by_day).alias("value"))
        .where("until is not null")
    )


def usage_change_points(events: DataFrame, min_part_days: int = MIN_PART_DAYS) -> DataFrame:
    """Per machine, the day on which its daily active hours changed for good.

    ``node_id, change_day, hours_before, hours_after, explained``: the split of
    its days into two parts, each of ``min_part_days`` or more, that leaves the
    least squared differences from the parts' means. ``explained`` is the share
    of all squared differences that the split removes. Overlapping intervals
    each count in full. Machines with too few days, or the same hours every
    day, are left out.

    Within a run of equal days the differences are least at one of its ends,
    so only the ends of runs are tried.
    """
    runs = _daily_seconds(settled_intervals(events))
    machine = Window.partitionBy("node_id")
    before = machine.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days, value = F.col("until") - F.col("day"), F.col("value") / SECONDS_PER_HOUR
    total = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0))
    summed = runs.select(
        "node_id",
        "day",
        "until",
        "value",
        F.min("day").over(machine).alias("first"),
        F.max("until").over(machine).alias("end"),
        total(F.col("value") * days, machine).alias("all"),
        total(F.col("value") * days, before).alias("earlier"),
        F.sum(value * value * days).over(machine).alias("squares"),
        (F.min("value").over(machine) < F.max("value").over(machine)).alias("varies"),
    ).where(F.col("varies") & (F.col("end") - F.col("first") >= 2 * min_part_days))
    low = F.greatest(F.col("day"), F.col("first") + min_part_days)
    high = F.least(F.col("until"), F.col("end") - min_part_days)
    splits = summed.where(low <= high).select("*", F.explode(F.array(low, high)).alias("split"))

    def mean_square(seconds: Column, n: Column) -> Column:
        return (seconds / SECONDS_PER_HOUR) * (seconds / SECONDS_PER_HOUR) / n

    one = F.col("earlier") + F.col("value") * (F.col("split") - F.col("day"))
    n_one, n_two = F.col("split") - F.col("first"), F.col("end") - F.col("split")
    gain = mean_square(one, n_one) + mean_square(F.col("all") - one, n_two)
    none = mean_square(F.col("all"), F.col("end") - F.col("first"))
    best = F.max(
        F.struct(
            F.round(gain, TIE_PLACES),
            (-F.col("split")).alias("early"),
            (one / n_one / SECONDS_PER_HOUR).alias("hours_before"),
            ((F.col("all") - one) / n_two / SECONDS_PER_HOUR).alias("hours_after"),
            ((gain - none) / (F.col("squares") - none)).alias("explained"),
        )
    )
    return (
        splits.groupBy("node_id")
        .agg(best.alias("best"))
        .select(
            "node_id",
            F.date_from_unix_date((-F.col("best.early")).cast("int")).alias("change_day"),
            "best.hours_before",
            "best.hours_after",
            "best.explained",
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Of the machines first active in each month, how many were active in each later month.

    ``cohort`` (``YYYY-MM``), ``months_later, n_machines, n_active,
    retention``, up to the last month in which any machine was active, months
    without an active machine included.
    """

    def month(at: Column) -> Column:
        day = F.date_from_unix_date(F.expr(f"{at} div {SECONDS_PER_DAY}").cast("int"))
        return F.year(day) * 12 + F.month(day) - 1

    active = (
        settled_intervals(events)
        .select("node_id", F.explode(F.sequence(month("start_s"), month("(end_s - 1)"))).alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("node_id")))
    )
    counted = active.groupBy("cohort", "month").agg(F.count("*").alias("n_active"))
    # From here on there is at most one row per pair of months.
    cohorts = counted.select(
        "cohort", F.col("n_active").alias("n_machines"), "month", F.max("month").over(Window.partitionBy()).alias("last")
    ).where("month = cohort")
    grid = cohorts.select("cohort", "n_machines", F.explode(F.sequence("cohort", "last")).alias("month"))
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(counted, ["cohort", "month"], "left").select(
        F.format_string("%04d-%02d", F.expr("cohort div 12"), F.col("cohort") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
        "n_machines",
        n_active.alias("n_active"),
        (n_active / F.col("n_machines")).alias("retention"),
    )
