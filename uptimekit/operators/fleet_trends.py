"""Fleet-wide views over time: feed delays, hours of the week, and how long machines stay on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptimekit.functions.formatting import SECONDS_PER_DAY
from uptimekit.functions.parsing import ACTIVE_EVENT_TYPE, truncate_seconds
from uptimekit.operators.intervals import active_intervals
from uptimekit.operators.quantiles import exact_percentiles

SECONDS_PER_HOUR = 3600
HOURS_PER_WEEK = 168
SECONDS_PER_WEEK = HOURS_PER_WEEK * SECONDS_PER_HOUR
# The epoch fell on a Thursday, three days into its week.
EPOCH_WEEKDAY_S = 72 * SECONDS_PER_HOUR

COLLECTOR_FOLDER = r"(?:^|/)(collector-[0-9]+)/"


def collector(source_file: str = "source_file") -> Column:
    """The collector whose folder a file lies in, else null."""
    return F.nullif(F.regexp_extract(source_file, COLLECTOR_FOLDER, 1), F.lit(""))


def month_of(seconds: Column) -> Column:
    """UTC month (``YYYY-MM``) of epoch seconds, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")), "yyyy-MM")


def settled_intervals(events: DataFrame, *extra: Column, settled: bool = True) -> DataFrame:
    """Active intervals of some length that start after the epoch.

    A start at the epoch or before marks a reset clock. If ``settled``, an end
    after the row's arrival is a clock error too, and the row is left out.
    """
    kept = active_intervals(events, F.unix_seconds("received_at").alias("received_s"), *extra)
    kept = kept.where((F.col("start_s") > 0) & (F.col("end_s") > F.col("start_s")))
    return kept.where("end_s <= received_s") if settled else kept


def collector_lag_trend(events: DataFrame) -> DataFrame:
    """Per collector and month of arrival: rows, and the median and 95th percentile delay.

    The delay runs from an interval's end to its arrival, both in whole
    seconds; it is negative for an end in the future. Open intervals have no
    delay. Files outside a collector's folder form a group with a null
    collector. Delays spread over months of seconds, so their ranks come from
    running counts over value ranges, not from one task per group.
    """
    delays = events.select(
        collector().alias("collector"),
        month_of(F.unix_seconds("received_at")).alias("month"),
        F.try_subtract(F.unix_seconds("received_at"), truncate_seconds(F.col("end_time"))).alias("delay_s"),
    )
    # Joins inside the percentiles don't match null keys, so null is an empty name there.
    named = delays.withColumn("collector", F.coalesce("collector", F.lit("")))
    found = exact_percentiles(named, "delay_s", [0.5, 0.95], ["collector", "month"], distributed=True)
    return found.select(
        F.when(F.col("collector") != "", F.col("collector")).alias("collector"),
        "month",
        F.col("n").alias("n_rows"),
        F.col("q")[0].cast("double").alias("median_delay_s"),
        F.col("q")[1].cast("double").alias("p95_delay_s"),
    )


def week_sums(intervals: DataFrame, *keys: str) -> DataFrame:
    """Sums from which the active seconds of each hour of the week follow: ``*keys, slot, weeks, rest, n``.

    The active seconds before a moment are whole weeks, whole hours of the last
    week and a rest. Interval ends count for and starts against, summed by the
    hour of the week they fall in, so an interval costs two rows however long it is.
    An hour's active seconds are its ``rest`` and 3600 for each of all ``weeks``
    and for each ``n`` of a later hour.
    """
    used = intervals.where((F.col("start_s") > 0) & (F.col("end_s") > F.col("start_s")))
    moment = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).cast("bigint").alias("sign"))
    moments = used.select(*keys, F.inline(F.array(moment("end_s", 1), moment("start_s", -1))))
    into_week = F.col("at") % SECONDS_PER_WEEK + EPOCH_WEEKDAY_S
    return (
        moments.select(
            *keys,
            "sign",
            (F.expr(f"at div {SECONDS_PER_WEEK}") + F.floor(into_week / SECONDS_PER_WEEK)).alias("weeks"),
            F.floor(into_week % SECONDS_PER_WEEK / SECONDS_PER_HOUR).alias("slot"),
            (into_week % SECONDS_PER_HOUR).alias("rest"),
        )
        .groupBy(*keys, "slot")
        .agg(*(F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("weeks", "rest")), F.sum("sign").alias("n"))
    )


def weekly_availability(intervals: DataFrame) -> DataFrame:
    """Active machine seconds in each hour of the week (UTC), and their share of all.

    Always 168 rows, Monday (1) to Sunday (7). Overlapping intervals each
    count in full. Intervals that start at the epoch or before, the mark of a
    reset clock, and reversed ones are left out.
    """
    sums = week_sums(intervals)
    slots = intervals.sparkSession.range(HOURS_PER_WEEK).withColumnRenamed("id", "slot")
    every = Window.partitionBy()
    later = Window.orderBy("slot").rowsBetween(1, Window.unboundedFollowing)
    whole_hours = F.sum("weeks").over(every) + F.coalesce(F.sum("n").over(later), F.lit(0))
    hours = slots.join(F.broadcast(sums), "slot", "left").select(
        "slot", (F.coalesce(whole_hours, F.lit(0)) * SECONDS_PER_HOUR + F.coalesce("rest", F.lit(0))).alias("active_s")
    )
    total = F.sum("active_s").over(every)
    return hours.select(
        (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
        (F.col("slot") % 24).cast("int").alias("hour"),
        "active_s",
        F.when(total > 0, F.col("active_s") / total).alias("share"),
    )


def sessions(events: DataFrame) -> DataFrame:
    """Times that machines stayed on: ``length`` in seconds, and whether the session ``ended``.

    A session without an end is as long as it was seen to last on arrival.
    """
    start_s, end_s = truncate_seconds(F.col("start_time")), truncate_seconds(F.col("end_time"))
    ended = F.col("end_time").isNotNull()
    length = F.try_subtract(F.when(ended, end_s).otherwise(F.unix_seconds("received_at")), start_s)
    return events.where(
        (F.col("event_type") == ACTIVE_EVENT_TYPE) & F.col("node_id").isNotNull() & (F.col("start_time") > 0)
    ).select(length.alias("length"), ended.alias("ended"))


def session_survival(events: DataFrame) -> DataFrame:
    """Estimated share of sessions that last longer than each number of whole hours.

    The product-limit estimate: sessions still open on arrival count as at
    risk up to the length seen so far. One row per number of hours at which a
    session ended. Starts at the epoch or before (a reset clock) and negative
    lengths are left out.
    """
    per_hour = (
        sessions(events).where(F.col("length") >= 0)
        .groupBy(F.floor(F.col("length") / SECONDS_PER_HOUR).alias("hours"))
        .agg(F.count("*").alias("n"), F.count_if("ended").alias("n_ended"))
    )
    # One row per whole hour, however many sessions there are, so one ordering takes them all.
    longer = Window.orderBy(F.desc("hours")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = per_hour.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_ended > 0")
    shorter = Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only the longest session can leave nobody at risk, so no later row needs the logarithm of 0.
    lasting = F.sum(F.log1p(-F.col("n_ended") / F.col("n_at_risk"))).over(shorter)
    return steps.select(
        "hours",
        "n_at_risk",
        "n_ended",
        F.when(F.col("n_ended") == F.col("n_at_risk"), 0.0).otherwise(F.exp(lasting)).alias("survival"),
    )
