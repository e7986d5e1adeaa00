"""Forecast of each machine's active hours from what happened to machines in the same situation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptimekit.functions.formatting import SECONDS_PER_DAY
from uptimekit.operators.fleet_trends import SECONDS_PER_HOUR
from uptimekit.operators.timeline import ON, covered_runs, judge_reports

PERIOD_S = 28 * SECONDS_PER_DAY
# Past periods to learn from. The latest is left out: reports of its long intervals are still to come.
LEARNED = range(-12, -1)
SHARES = 8
# Hours of on and off time that every machine's share starts from, so that a few reports don't decide it.
PRIOR_HOURS = 10

SITUATION = ["now_on", "silence", "share"]


def period_hours(spells: DataFrame, at: int, first: int, last: int) -> DataFrame:
    """Hours covered by a machine's spells in 28-day periods ``first`` to ``last``: ``node_id, period, hours``.

    Period 0 starts at ``at``. Overlaps count once; periods without any have no row.
    """
    low, high = at + first * PERIOD_S, at + (last + 1) * PERIOD_S
    inside = spells.select("node_id", F.greatest("start_s", F.lit(low)).alias("start_s"), F.least("end_s", F.lit(high)).alias("end_s"))
    period = lambda moment: F.floor((moment - at) / PERIOD_S)
    runs = covered_runs(inside.where("end_s > start_s"))
    each = runs.select("*", F.explode(F.sequence(period(F.col("start_s")), period(F.col("end_s") - 1))).alias("period"))
    starts = at + F.col("period") * PERIOD_S
    covered = F.least("end_s", starts + PERIOD_S) - F.greatest("start_s", starts)
    return each.groupBy("node_id", "period").agg((F.sum(covered) / SECONDS_PER_HOUR).alias("hours"))


def situations(reports: DataFrame, at: int, periods: list[int]) -> DataFrame:
    """Each machine as its reports showed it at the start of each period: ``node_id, period`` and its situation.

    Reports follow one another, so a machine is taken to be on (``now_on``) if
    its latest report says that it was off until then. ``silence`` is the age
    of that report, in steps that double, and ``share`` is the machine's share
    of time on. Only reports received before the period started count, and
    machines without one of time on are left out.
    """
    settled = reports.where("end_s <= received_s")
    length, on = F.col("end_s") - F.col("start_s"), F.col("state") == ON

    def known(period: int) -> Column:
        seen = F.col("received_s") < at + period * PERIOD_S
        return F.struct(
            F.lit(period).cast("long").alias("period"),
            F.max(F.when(seen, F.col("end_s"))).alias("heard_s"),
            F.max(F.when(seen & on, F.col("end_s"))).alias("on_until_s"),
            F.sum(F.when(seen & on, length)).alias("on_s"),
            F.sum(F.when(seen, length)).alias("all_s"),
        )

    machines = settled.groupBy("node_id").agg(F.array(*map(known, periods)).alias("known"))
    silent_days = (at + F.col("period") * PERIOD_S - F.col("heard_s")) / SECONDS_PER_DAY
    prior = PRIOR_HOURS * SECONDS_PER_HOUR
    return (
        machines.select("node_id", F.inline("known"))
        .where("on_s is not null")
        .select(
            "node_id",
            "period",
            (F.col("on_until_s") < F.col("heard_s")).alias("now_on"),
            F.floor(F.log2(1 + silent_days)).alias("silence"),
            F.floor(SHARES * (F.col("on_s") + prior) / (F.col("all_s") + 2 * prior)).alias("share"),
        )
    )


def availability_forecast(events: DataFrame, at: int) -> DataFrame:
    """Active hours of each machine in the 28 days before and after ``at`` (epoch seconds), with a forecast of the latter.

    ``node_id, last_hours, predicted_hours, actual_hours``, one row per machine
    with active time received before ``at``. The forecast is the median of the
    hours that followed, over the past year, whenever any machine was in the
    same situation; for a new situation it is ``last_hours``. It uses only what
    was received before ``at``; ``actual_hours`` uses all rows.

    Hours are learned as whole numbers, so that each median counts at most 673
    values, and the situations are few enough to broadcast at any fleet size.
    """
    reports = judge_reports(events.withColumn("received_s", F.unix_seconds("received_at"))).where("reason is null")
    reports = reports.select("node_id", "state", "start_s", "end_s", "received_s")
    active, known = reports.where(F.col("state") == ON), F.col("received_s") < at
    past = period_hours(active.where(known), at, LEARNED.start, -1)
    seen = situations(reports, at, [*LEARNED, 0])
    learned = (
        seen.where("period < 0")
        .join(past, ["node_id", "period"], "left")
        .groupBy(*SITUATION)
        .agg(F.percentile(F.round(F.coalesce("hours", F.lit(0.0))), F.lit(0.5)).alias("predicted_hours"))
    )
    forecast = seen.where("period = 0").join(F.broadcast(learned), SITUATION).select("node_id", "predicted_hours")
    hours = lambda periods, period, name: periods.where(F.col("period") == period).select("node_id", F.col("hours").alias(name))
    machines = active.where(known).select("node_id").distinct()
    last = F.coalesce("last_hours", F.lit(0.0))
    return (
        machines.join(hours(past, -1, "last_hours"), "node_id", "left")
        .join(forecast, "node_id", "left")
        .join(hours(period_hours(active, at, 0, 0), 0, "actual_hours"), "node_id", "left")
        .select(
            "node_id",
            last.alias("last_hours"),
            F.coalesce("predicted_hours", last).alias("predicted_hours"),
            F.coalesce("actual_hours", F.lit(0.0)).alias("actual_hours"),
        )
    )
