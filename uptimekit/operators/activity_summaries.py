"""Daily summaries of sessions, small enough to keep, from which any span of days can be answered.

A day's summary holds its number of sessions, a sketch of the machines and a
sketch of the lengths. Sketches of the same kind merge, so late sessions add a
further summary to their day, and 30 days are merged as easily as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.functions.formatting import SECONDS_PER_DAY
from uptimekit.operators.fleet_trends import settled_intervals

WINDOW_DAYS = 30
# Standard error of a machine count: 0.8 %. Rank error of a length: 0.3 %.
MACHINE_SKETCH_BITS = 14
LENGTH_SKETCH_SIZE = 1000


def daily_summaries(events: DataFrame) -> DataFrame:
    """One row per UTC day on which sessions ended: ``day, n_sessions, machines, lengths``."""
    return (
        settled_intervals(events)
        .groupBy(F.date_from_unix_date(F.expr(f"end_s div {SECONDS_PER_DAY}").cast("int")).alias("day"))
        .agg(
            F.count("*").alias("n_sessions"),
            F.hll_sketch_agg("node_id", MACHINE_SKETCH_BITS).alias("machines"),
            F.kll_sketch_agg_bigint(F.col("end_s") - F.col("start_s"), LENGTH_SKETCH_SIZE).alias("lengths"),
        )
    )


def trailing_activity(summaries: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per day with a summary, the sessions of that day and the days before it, ``window_days`` in all.

    ``day, n_sessions`` (exact), ``n_machines, median_s, p95_s`` (estimates).
    Every summary goes to the days whose window holds it.
    """
    windows = summaries.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(window_days - 1)), lambda n: F.date_add("day", n))).alias("day"),
        "n_sessions",
        "machines",
        "lengths",
    )
    return (
        windows.join(summaries.select("day").distinct(), "day", "left_semi")
        .groupBy("day")
        .agg(
            F.sum("n_sessions").alias("n_sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("machines")).alias("n_machines"),
            F.kll_merge_agg_bigint("lengths", LENGTH_SKETCH_SIZE).alias("lengths"),
        )
        .select(
            "day",
            "n_sessions",
            "n_machines",
            F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5)).cast("double").alias("median_s"),
            F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.95)).cast("double").alias("p95_s"),
        )
    )
