"""How many machines are on, or go off, at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptimekit.functions.formatting import SECONDS_PER_DAY
from uptimekit.operators.fleet_trends import collector, month_of, settled_intervals
from uptimekit.operators.timeline import covered_runs, levels, span_marks, tasks_for

OUTAGE_WINDOW_S = 600


def fleet_capacity_by_day(events: DataFrame) -> DataFrame:
    """Per UTC day, the least and the most machines on in any one second, and the first such peak.

    ``day, min_on, max_on, peak_at``, for every day from the first active
    second to the last, idle ones included. A machine counts once however many
    of its intervals cover a second; intervals that end after their arrival
    are left out.
    """
    used = settled_intervals(events)
    tasks = tasks_for(used, 2)  # a start and an end each
    # An empty mark opens every day, so that each day knows its level from its first second on.
    days = used.agg(F.min("start_s").alias("first"), F.max(F.col("end_s") - 1).alias("last")).where("first is not null")
    openings = days.select(
        F.explode(F.sequence(F.expr(f"first div {SECONDS_PER_DAY}"), F.expr(f"last div {SECONDS_PER_DAY}"))).alias("day")
    ).select((F.col("day") * SECONDS_PER_DAY).alias("at"), F.lit(0).alias("on"), F.lit(1).alias("day"))
    marks = span_marks(covered_runs(used, tasks=tasks), [], on=1).withColumn("day", F.lit(0)).unionByName(openings)
    return (
        levels(marks, [], ["on", "day"], SECONDS_PER_DAY, tasks)
        .groupBy("slice")
        .agg(
            F.min("on").alias("min_on"),
            F.max(F.struct("on", (-F.col("at")).alias("early"))).alias("peak"),
            F.max(F.col("day") - F.col("day_before")).alias("opened"),
        )
        .where("opened = 1")  # the last interval may end at midnight, which opens no day
        .select(
            F.date_from_unix_date(F.col("slice").cast("int")).alias("day"),
            "min_on",
            F.col("peak.on").alias("max_on"),
            F.timestamp_seconds(-F.col("peak.early")).alias("peak_at"),
        )
    )


def collector_outage_peaks(events: DataFrame, window_s: int = OUTAGE_WINDOW_S) -> DataFrame:
    """Per collector and month, the ``window_s`` seconds in which most machines went off together.

    ``collector, month, window_start, n_stopped, n_on``. A machine stops where
    an interval ends and no other one covers that second, whichever collector
    reports it. Windows begin with a stop of their collector and belong to the
    month of their first second; of equal windows, the earliest is taken.
    ``n_on`` counts the machines that the collector saw on just before.

    Seen from a stop, the windows that contain it begin in the ``window_s``
    seconds up to it. Merged per machine, these stretches add up to the number
    of different machines that stop in the window of each first second.
    """
    # Null keys don't match in joins, so files outside a collector's folder have an empty name here.
    used = settled_intervals(events, F.coalesce(collector(), F.lit("")).alias("collector"))
    tasks = tasks_for(used, 5)  # at most two stretches with a start and an end each, and a stop
    ends = covered_runs(used, tasks=tasks).select("node_id", "end_s")
    stops = used.select("collector", "node_id", "end_s").distinct().join(ends, ["node_id", "end_s"], "left_semi")
    reach = stops.select("collector", "node_id", (F.col("end_s") - window_s + 1).alias("start_s"), (F.col("end_s") + 1).alias("end_s"))
    machine = ["collector", "node_id"]
    names = ["stopped", "on", "stop"]
    marks = [
        span_marks(covered_runs(reach, machine, tasks=tasks), ["collector"], stopped=1),
        span_marks(covered_runs(used, machine, tasks=tasks), ["collector"], on=1),
        stops.select("collector", F.col("end_s").alias("at"), F.lit(1).alias("stop")),
    ]
    filled = [m.select("collector", "at", *(F.col(n) if n in m.columns else F.lit(0).alias(n) for n in names)) for m in marks]
    sums = levels(filled[0].unionByName(filled[1]).unionByName(filled[2]), ["collector"], names, tasks=tasks)
    peak = F.max(F.struct("stopped", (-F.col("at")).alias("early"), "on_before"))
    return (
        sums.where("stop > stop_before")
        .groupBy("collector", month_of(F.col("at")).alias("month"))
        .agg(peak.alias("peak"))
        .select(
            F.nullif("collector", F.lit("")).alias("collector"),
            "month",
            F.timestamp_seconds(-F.col("peak.early")).alias("window_start"),
            F.col("peak.stopped").alias("n_stopped"),
            F.col("peak.on_before").alias("n_on"),
        )
    )


def shared_machine_ids(events: DataFrame) -> DataFrame:
    """Machine ids that two collectors saw on in the same second: a sign of cloned installations.

    ``node_id, collector_a, collector_b, overlap_s, first_s, last_s``, each
    pair once and each common second once. Files outside a collector's folder
    are left out. Only ids seen by several collectors are compared, by one
    sequence per pair of collectors.
    """
    used = settled_intervals(events, collector().alias("collector"), settled=False).where("collector is not null")
    machine = ["node_id", "collector"]
    tasks = tasks_for(used, 2)  # a start and an end each
    runs = covered_runs(used, machine, tasks=tasks)
    seen_by = used.groupBy("node_id").agg(F.collect_set("collector").alias("collectors")).where(F.size("collectors") > 1)
    others = seen_by.select("node_id", F.explode("collectors").alias("collector"), "collectors").select(
        *machine, F.explode("collectors").alias("other")
    )
    # Dealt by both keys, so that neither more runs nor an id seen everywhere make a task larger.
    pairs = (
        runs.repartition(tasks, *machine)
        .join(others.where("other != collector").repartition(tasks, *machine), machine)
        .select(*machine, "start_s", "end_s", F.least("collector", "other").alias("collector_a"), F.greatest("collector", "other").alias("collector_b"))
    )
    key = ["node_id", "collector_a", "collector_b"]
    return (
        covered_runs(pairs, key, at_least=2)
        .groupBy(*key)
        .agg(
            F.sum(F.col("end_s") - F.col("start_s")).alias("overlap_s"),
            F.min("start_s").alias("first_s"),
            (F.max("end_s") - 1).alias("last_s"),
        )
    )
