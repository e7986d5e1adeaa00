"""Data-quality audits of the structured event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.session import reliable_checkpoint
from uptimekit.functions.parsing import ACTIVE_EVENT_TYPE, truncate_seconds
from uptimekit.operators.fleet import top_machines
from uptimekit.operators.intervals import is_active

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
# 1% keeps estimates well inside a 5% tolerance.
DISTINCT_RSD = 0.01


def event_type_audit(events: DataFrame) -> DataFrame:
    """Rows per raw event type value (byte for byte, null as its own row) and whether it is active."""
    return events.groupBy("event_type").agg(F.count("*").alias("n_rows")).select(
        "event_type", "n_rows", is_active(F.col("event_type")).alias("is_active")
    )


def source_file_quality(events: DataFrame) -> DataFrame:
    """Per collector file: rows, active rows, incomplete, reversed and unknown-type rows."""
    start_s = truncate_seconds(F.col("start_time"))
    end_s = truncate_seconds(F.col("end_time"))
    counted_active = (
        (F.col("event_type") == ACTIVE_EVENT_TYPE)
        & F.col("node_id").isNotNull()
        & start_s.isNotNull()
        & end_s.isNotNull()
    )
    incomplete = (
        F.col("node_id").isNull()
        | F.col("event_type").isNull()
        | F.col("start_time").isNull()
        | F.col("end_time").isNull()
    )
    odd_type = F.col("event_type").isNotNull() & ~F.col("event_type").isin("0", "1")
    return events.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_if(counted_active).alias("n_active"),
        F.count_if(incomplete).alias("n_incomplete"),
        F.count_if(counted_active & (end_s < start_s)).alias("n_reversed"),
        F.count_if(odd_type).alias("n_odd_type"),
    )


def repeated_event_ids(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: rows, distinct arrivals, first and last arrival.

    Two aggregations instead of a distinct aggregate: the first collapses
    exact copies per (event_id, received_at) with map-side combine, the
    second counts arrivals per event_id over the much smaller result.
    """
    arrivals = events.groupBy("event_id", "received_at").agg(F.count("*").alias("copies"))
    return (
        arrivals.groupBy("event_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("received_at").alias("n_arrivals"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n_rows") > 1)
    )


def approx_machine_count(events: DataFrame) -> DataFrame:
    """Estimated number of distinct non-null machine ids, from a HyperLogLog++ sketch."""
    return events.agg(
        F.approx_count_distinct("node_id", DISTINCT_RSD).cast("double").alias("machines")
    )


SECONDS_PER_DAY = 86400
# Arrival-lag bands, in days after the interval's end.
LATE_BANDS_DAYS = (1, 7, 30)


def late_arrival_audit(events: DataFrame) -> DataFrame:
    """Per collector file: rows, closed intervals, and how many arrived over 1, 7 and 30 days late.

    The lag is ``received_at`` minus the interval's end, in seconds; rows
    with an open interval (no end) have no lag.
    """
    lag_s = F.unix_micros(F.col("received_at")) / 1_000_000 - F.col("end_time")
    aggs = [
        F.count("*").alias("n_rows"),
        F.count("end_time").alias("n_closed"),
    ]
    for days in LATE_BANDS_DAYS:
        aggs.append(F.count_if(lag_s > days * SECONDS_PER_DAY).alias(f"n_late_{days}d"))
    aggs.append((F.max(lag_s) / SECONDS_PER_DAY).alias("max_lag_days"))
    return events.groupBy("source_file").agg(*aggs)


MACHINE_SHARE_TOP = 20


def machine_row_share(events: DataFrame, k: int = MACHINE_SHARE_TOP) -> DataFrame:
    """The ``k`` machine ids holding the most event rows, with their share of all rows.

    A default id shared by cloned installations shows up here first; its
    share tells how much skew a per-machine shuffle would face without
    map-side aggregation.
    """
    counts = reliable_checkpoint(events.groupBy("node_id").agg(F.count("*").alias("n_rows")))
    total = counts.agg(F.sum("n_rows")).scalar()
    per_machine = counts.where(F.col("node_id").isNotNull()).withColumn("share", F.col("n_rows") / total)
    return top_machines(per_machine, "n_rows", ["n_rows", "share"], k)
