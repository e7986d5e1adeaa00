"""What late data changes: qualifying machines as published at each month's end and as known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptimekit.functions.formatting import SECONDS_PER_DAY, hours_per_day, span_days
from uptimekit.functions.parsing import checked_difference
from uptimekit.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    MIN_ACTIVE_DAYS,
    MIN_HOURS_PER_DAY,
    active_intervals,
    hours_ok,
    span_ok,
)

PUBLISHED, RESTATED = VERSIONS = ("published", "restated")
ADDED, REMOVED, CHANGED = CHANGES = ("added", "removed", "changed")
MONTHS_PER_YEAR = 12


def month_number(seconds: Column) -> Column:
    """Months since the year 0 of the UTC month that epoch seconds fall in; times outside the calendar count as its ends."""
    day = F.greatest(F.lit(FIRST_DAY), F.least(F.lit(LAST_DAY), F.floor(seconds / SECONDS_PER_DAY)))
    date = F.date_from_unix_date(day.cast("int"))
    return F.year(date) * MONTHS_PER_YEAR + F.month(date) - 1


def month_name(number: Column) -> Column:
    year, month = F.floor(number / MONTHS_PER_YEAR), number % MONTHS_PER_YEAR + 1
    return F.format_string("%04d-%02d", year.cast("int"), month.cast("int"))


def received_months(events: DataFrame) -> DataFrame:
    """The months in which any event was received: ``number``."""
    return events.select(month_number(F.unix_seconds("received_at")).alias("number")).where("number is not null").distinct()


def qualifying_versions(
    events: DataFrame, min_days: float = MIN_ACTIVE_DAYS, min_hours: float = MIN_HOURS_PER_DAY
) -> DataFrame:
    """Each machine's profile in both versions, from month ``number`` until before month ``until``.

    ``published`` holds what was received by a month's end, ``restated`` what is
    known now; either is null where the machine does not qualify. ``change``
    says how they differ. A last row has no ``until``.

    An interval joins either version in one month and stays in it. So sums per
    machine and month, added up over the months, give all versions of all
    months from one pass over the events.
    """
    kept = active_intervals(events, F.unix_seconds("received_at").alias("received_s"))
    ended = month_number(F.col("end_s") - 1)
    joins = F.array(
        F.struct(F.lit(RESTATED).alias("version"), ended.alias("number")),
        F.struct(F.lit(PUBLISHED).alias("version"), F.greatest(ended, month_number(F.col("received_s"))).alias("number")),
    )
    length = F.greatest(checked_difference(F.col("end_s"), F.col("start_s")), F.lit(0))
    measures = {"uptime_s": (F.sum, length), "start_epoch": (F.min, F.col("start_s")), "end_epoch": (F.max, F.col("end_s"))}
    dealt = kept.select("node_id", *(value.alias(name) for name, (_, value) in measures.items()), F.inline(joins))
    monthly = dealt.groupBy("node_id", "number").agg(
        *(how(F.when(F.col("version") == v, F.col(name))).alias(f"{v}_{name}") for v in VERSIONS for name, (how, _) in measures.items())
    )
    months = Window.partitionBy("node_id").orderBy("number")
    so_far = monthly.select(
        "node_id",
        "number",
        F.lead("number").over(months).alias("until"),
        *(how(f"{v}_{name}").over(months).alias(f"{v}_{name}") for v in VERSIONS for name, (how, _) in measures.items()),
    )

    def profile(version: str) -> Column:
        uptime, start, end = (F.col(f"{version}_{name}") for name in measures)
        span = checked_difference(end, start)
        passes = (span > 0) & span_ok(span, min_days) & hours_ok(uptime, span, min_hours)
        columns = {"avg_hours_per_day": hours_per_day(uptime, span), "active_span_days": span_days(span), "start_epoch": start, "end_epoch": end}
        return F.when(start.isNotNull(), F.when(passes, F.struct(*(c.alias(name) for name, c in columns.items()))))

    change = (
        F.when(F.col(PUBLISHED).isNull() & F.col(RESTATED).isNotNull(), ADDED)
        .when(F.col(PUBLISHED).isNotNull() & F.col(RESTATED).isNull(), REMOVED)
        .when(F.col(PUBLISHED) != F.col(RESTATED), CHANGED)
    )
    profiles = so_far.select("node_id", "number", "until", *(profile(v).alias(v) for v in VERSIONS))
    return profiles.where(F.col(PUBLISHED).isNotNull() | F.col(RESTATED).isNotNull()).withColumn("change", change)


def restated_machines(versions: DataFrame, months: DataFrame) -> DataFrame:
    """Every machine added, removed or changed by late data, for each of the ``months``: ``month, node_id, change`` and both profiles."""
    last = months.agg(F.max("number")).first()[0]
    if last is None:
        last = 0
    end = F.least(F.coalesce("until", F.lit(last + 1)), F.lit(last + 1)) - 1
    differ = versions.where(F.col("change").isNotNull() & (F.col("number") <= end))
    each = differ.select("node_id", "change", *VERSIONS, F.explode(F.sequence("number", end)).alias("number"))
    # One row per calendar month at most.
    return each.join(F.broadcast(months), "number", "left_semi").select(month_name(F.col("number")).alias("month"), "node_id", "change", *VERSIONS)


def restatement_counts(versions: DataFrame, months: DataFrame) -> DataFrame:
    """Per month: machines in both versions, and how many were added, removed or changed."""
    flags = {f"n_{v}": F.col(v).isNotNull() for v in VERSIONS} | {f"n_{c}": F.col("change") == c for c in CHANGES}
    mark = lambda at, sign: F.struct(F.col(at).alias("number"), F.lit(sign).cast("long").alias("sign"))
    marks = versions.select(*(F.coalesce(flag, F.lit(False)).alias(n) for n, flag in flags.items()), F.inline(F.array(mark("number", 1), mark("until", -1))))
    by_month = marks.where("number is not null").groupBy("number").agg(*(F.sum(F.when(F.col(n), F.col("sign")).otherwise(0)).alias(n) for n in flags))
    every = months.select("number", *(F.lit(0).cast("long").alias(n) for n in flags)).unionByName(by_month)
    so_far = Window.orderBy("number")  # one row per calendar month
    sums = every.groupBy("number").agg(*(F.sum(n).alias(n) for n in flags)).select("number", *(F.sum(n).over(so_far).alias(n) for n in flags))
    return sums.join(F.broadcast(months), "number", "left_semi").select(month_name(F.col("number")).alias("month"), *flags)
