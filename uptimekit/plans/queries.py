"""The library's named queries: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the fleet tables (``trace_events``, ``trace_lines``,
``profile_lines``, each a Parquet file or folder named after the table).
Each query composes the operators of :mod:`uptimekit.operators` and
:mod:`uptimekit.sources`. Nothing is collected unless a query needs a model
parameter (a t quantile, an eigen decomposition, k-means centres). Queries
that write use a fresh folder under the session's checkpoint root and return
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptimekit.operators import audits, fleet, fleet_capacity, fleet_trends, forecast, intervals, quantiles
from uptimekit.operators import session_models, usage_changes, weekly_patterns
from uptimekit.plans import jobs, reports
from uptimekit.session import reliable_checkpoint, scratch_location
from uptimekit.sources import tables, trace_text
from uptimekit.sources.tables import PROFILE_LINES, TRACE_EVENTS, TRACE_LINES, table_path
from uptimekit.streaming import silence_stream, uptime_stream


# ---------------------------------------------------------------- inputs


def events_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.active_intervals(tables.trace_events(spark, folder))


def events_profile(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.activity_profile(events_intervals(spark, folder))


def stored_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The activity profile, written once for queries that pass over it more than once."""
    return reliable_checkpoint(events_profile(spark, folder))


def events_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.with_utilization(events_profile(spark, folder))


# ------------------------------------------------------ per-machine uptime


def active_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Active (type exactly '1') intervals of the events, times truncated to whole seconds."""
    return events_intervals(spark, folder)


def total_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Signed sum of active interval lengths per machine; reversed intervals subtract."""
    return intervals.total_uptime(events_intervals(spark, folder))


def clamped_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of positive active interval lengths per machine; reversed intervals add nothing."""
    return intervals.clamped_uptime(events_intervals(spark, folder))


def observation_window(spark: SparkSession, folder: str) -> DataFrame:
    """First active start, last active end and the span between them, per machine."""
    return intervals.observation_window(events_intervals(spark, folder))


def activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average active hours per day over the span, span in days, first start and last end."""
    return events_profile(spark, folder)


def qualifying_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of machines active at least 300 days averaging at least one hour a day."""
    return intervals.qualifying_machines(events_intervals(spark, folder))


def threshold_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many profiled machines pass the span test, the hours test, and both."""
    return intervals.threshold_funnel(events_intervals(spark, folder))


def overcounted_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Profiled machines whose summed active time exceeds their observed span."""
    return intervals.overcounted_machines(events_intervals(spark, folder))


def uptime_sign_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Machines with reversed intervals: signed and clamped totals and the seconds between them."""
    return intervals.uptime_sign_audit(events_intervals(spark, folder))


# ------------------------------------------------------------ event audits


def event_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw event-type value, and whether that value counts as active."""
    return audits.event_type_audit(tables.trace_events(spark, folder))


def source_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector file: rows, active rows, incomplete, reversed and unknown-type rows."""
    return audits.source_file_quality(tables.trace_events(spark, folder))


def repeated_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered more than once, with their distinct arrivals and first and last arrival."""
    return audits.repeated_event_ids(tables.trace_events(spark, folder))


def approx_machine_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct machines in the structured events (HyperLogLog)."""
    return audits.approx_machine_count(tables.trace_events(spark, folder))


# ------------------------------------------------------------- trace text


def read_trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored trace line with its file and line number, text unchanged."""
    return trace_text.read_trace_lines(tables.trace_lines(spark, folder))


def parse_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient parse of the trace text: one typed event per well-formed line."""
    return trace_text.parse_trace(tables.trace_lines(spark, folder))


def parse_trace_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict parse of the trace text: a malformed active line fails the query."""
    return trace_text.parse_trace_strict(tables.trace_lines(spark, folder))


def quarantine_trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Trace lines the lenient parse skips, with their reason, written as a quarantine table."""
    rejected = trace_text.quarantine_trace_lines(tables.trace_lines(spark, folder))
    return trace_text.write_quarantine(rejected, scratch_location(spark, "trace-quarantine"))


def validate_trace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace file, line counts by parse outcome and whether a strict parse accepts it."""
    return trace_text.validate_trace_files(tables.trace_lines(spark, folder))


def text_total_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Signed total active seconds per machine from the leniently parsed trace text."""
    parsed = trace_text.parse_trace(tables.trace_lines(spark, folder))
    return intervals.total_uptime(intervals.text_active_intervals(parsed))


# ------------------------------------------------------------ fleet views


def with_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """The activity profile plus utilization as a percentage of the 24-hour day."""
    return events_utilization(spark, folder)


def with_start_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's first start as days after the earliest start in the fleet."""
    return fleet.with_start_offset(stored_profile(spark, folder)).select(
        "node_id", "start_epoch", "start_day_offset"
    )


def lifespan_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's lifespan group, cut at the quartiles of the span in days."""
    return fleet.with_lifespan_quartile(stored_profile(spark, folder)).select(
        "node_id", "active_span_days", "lifespan_quartile", "quartile_no"
    )


def enriched_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The activity profile with utilization and lifespan group, as the statistics read it."""
    return fleet.enriched_profile(stored_profile(spark, folder))


def fleet_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of profiled machines (0 for an empty fleet)."""
    return fleet.fleet_count(events_profile(spark, folder))


def top_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """The five machines with the highest utilization, ties by machine id."""
    columns = ["utilization_pct", "active_span_days"]
    return fleet.top_machines(events_utilization(spark, folder), "utilization_pct", columns)


def top_daily_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The five machines with the highest average daily hours, ties by machine id."""
    columns = ["avg_hours_per_day", "active_span_days"]
    return fleet.top_machines(events_profile(spark, folder), "avg_hours_per_day", columns)


def qualifying_top_daily_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Among qualifying machines, the five with the highest average daily hours."""
    return fleet.top_machines(
        qualifying_machines(spark, folder),
        "avg_hours_per_day",
        ["avg_hours_per_day", "active_span_days"],
    )


def profile_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five profile rows with the smallest machine ids."""
    return fleet.preview(events_profile(spark, folder))


def median_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median utilization across the fleet."""
    return quantiles.median_of(events_utilization(spark, folder), "utilization_pct", "median_pct")


# ------------------------------------------------------------ distributions

SPAN = "active_span_days"
UTILIZATION = "utilization_pct"
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
QUARTILES = [0.25, 0.5, 0.75]


# ---------------------------------------------------- approximate quantiles


def approx_median_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median utilization from a quantile sketch."""
    table = quantiles.approx_percentiles(events_utilization(spark, folder), UTILIZATION, [0.5])
    return table.select(F.col("q")[0].alias("median_pct"))


def approx_lifespan_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartile edges of the span in days from a quantile sketch."""
    table = quantiles.approx_percentiles(events_profile(spark, folder), SPAN, QUARTILES)
    return quantiles.percentile_rows(table, QUARTILES, "edge")


def approx_utilization_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of utilization from a quantile sketch."""
    table = quantiles.approx_percentiles(events_utilization(spark, folder), UTILIZATION, DECILES)
    return quantiles.percentile_rows(table, DECILES, "value")


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate utilization quartiles within each lifespan group."""
    table = quantiles.approx_percentiles(
        enriched_profile(spark, folder), UTILIZATION, QUARTILES, ["lifespan_quartile"]
    )
    return table.select(
        "lifespan_quartile",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


# --------------------------------------------------------------- regression


# ------------------------------------------------------------- multivariate


# -------------------------------------------------------- sinks and jobs


PROFILE_FILES = 10


def _verify_same(written: DataFrame, read: DataFrame, what: str) -> None:
    missing = written.exceptAll(read).limit(1).count()
    extra = read.exceptAll(written).limit(1).count()
    if missing or extra:
        raise AssertionError(f"{what}: rows read back differ from the rows written")


def activity_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole profile job over the stored trace text; returns the written rows."""
    return jobs.activity_profile_job(
        spark, table_path(folder, TRACE_LINES), scratch_location(spark, "activity-profile-job")
    )


def qualifying_machines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole qualifying-machines job over the stored trace text; returns the written rows."""
    return jobs.qualifying_machines_job(
        spark, table_path(folder, TRACE_LINES), scratch_location(spark, "qualifying-job")
    )


def total_uptime_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole strict totals job over the stored trace text; fails on a malformed active line."""
    return jobs.total_uptime_job(
        spark, table_path(folder, TRACE_LINES), scratch_location(spark, "total-uptime-job")
    )


def fleet_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole statistics job over the delivered profile CSV; returns the enriched rows."""
    return jobs.fleet_statistics_job(
        spark, table_path(folder, PROFILE_LINES), scratch_location(spark, "fleet-statistics-job")
    )


def fleet_figures_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole figures job over the delivered profile CSV; returns every row as a figure point."""
    return jobs.fleet_figures_job(
        spark, table_path(folder, PROFILE_LINES), scratch_location(spark, "fleet-figures-job")
    )


def clean_trace_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning job over the stored trace text; returns each event once."""
    return jobs.clean_trace_job(spark, table_path(folder, TRACE_LINES), scratch_location(spark, "clean-trace-job"))


def merge_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole merge job over the delivered profile CSV; returns each machine's latest report."""
    return jobs.merge_profiles_job(
        spark, table_path(folder, PROFILE_LINES), scratch_location(spark, "merge-profiles-job")
    )


def machine_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole timeline job over the structured events; returns every machine's states in order."""
    return jobs.machine_timeline_job(spark, table_path(folder, TRACE_EVENTS), scratch_location(spark, "machine-timeline-job"))


def trailing_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole summary job over the structured events; returns the activity of each trailing 30 days."""
    return jobs.trailing_activity_job(spark, table_path(folder, TRACE_EVENTS), scratch_location(spark, "trailing-activity-job"))


# ------------------------------------------------------------------ reports


def utilization_distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram, density, ECDF and median of utilization, stacked as one table."""
    return reports.utilization_distribution_report(fleet.with_utilization(stored_profile(spark, folder)))


def lifespan_boxplot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every machine's point with its outlier flag, beside its group's box statistics."""
    return reports.lifespan_boxplot_report(enriched_profile(spark, folder))


def joint_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fit line with band plus marginal histograms and densities of span and utilization."""
    return reports.joint_analysis_report(fleet.with_utilization(stored_profile(spark, folder)))


def pca_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """PCA scores with clusters, loading arrows and variance shares, as one table."""
    return reports.pca_cluster_report(stored_profile(spark, folder))


# ---------------------------------------------------------------- streaming
#
# Each streaming query reads its table as a stream (every file present now),
# runs to completion with an available-now trigger, and returns the
# maintained table. State and progress go under the checkpoint root.


def _run_machine_state(spark: SparkSession, folder: str) -> str:
    base = scratch_location(spark, "uptime-stream")
    events = uptime_stream.event_stream(spark, tables.stream_path(folder, TRACE_EVENTS))
    query = uptime_stream.start_machine_state(events, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return f"{base}/table"


def stream_total_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Signed totals maintained by a streaming run over the structured events."""
    return uptime_stream.maintained_totals(spark, _run_machine_state(spark, folder))


def stream_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Activity profiles maintained by a streaming run over the structured events."""
    return uptime_stream.maintained_profile(spark, _run_machine_state(spark, folder))


def stream_qualifying_machines(spark: SparkSession, folder: str) -> DataFrame:
    """The qualifying set maintained by a streaming run over the structured events."""
    return uptime_stream.maintained_qualifying(spark, _run_machine_state(spark, folder))


def stream_silent_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Machines not heard of for more than 30 days, from a streaming run over the structured events."""
    base = scratch_location(spark, "silence-stream")
    events = uptime_stream.event_stream(spark, tables.stream_path(folder, TRACE_EVENTS))
    silence_stream.start_silence_alerts(events, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return silence_stream.silences(spark, f"{base}/table")


# ------------------------------------------------------ further audits


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector file, how many events arrived more than 1, 7 and 30 days late."""
    return audits.late_arrival_audit(tables.trace_events(spark, folder))


def machine_row_share(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 machine ids with the most events and their share of all rows."""
    return audits.machine_row_share(tables.trace_events(spark, folder))


def resent_trace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trace files that repeat another file's lines, with the original and the lines they add."""
    return trace_text.resent_trace_files(tables.trace_lines(spark, folder))


def overlap_free_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine, uptime with overlapping and repeated intervals counted once, and the overlap."""
    return intervals.overlap_free_uptime(events_intervals(spark, folder))


def daily_active_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the machines active that day and their active hours, overlaps counted once."""
    return intervals.daily_active_fleet(events_intervals(spark, folder))


def idle_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine, idle time between merged active intervals and the longest idle spell."""
    return intervals.idle_spells(events_intervals(spark, folder))


# -------------------------------------------------------------- fleet trends


def collector_lag_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector and month, the median and 95th percentile delay from interval end to arrival."""
    return fleet_trends.collector_lag_trend(tables.trace_events(spark, folder))


def weekly_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Active machine seconds in each hour of the week, to schedule work when most machines are on."""
    return fleet_trends.weekly_availability(events_intervals(spark, folder))


def session_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of sessions that outlast each number of hours, open sessions included."""
    return fleet_trends.session_survival(tables.trace_events(spark, folder))


def fleet_capacity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the fewest and the most machines on at the same moment."""
    return fleet_capacity.fleet_capacity_by_day(tables.trace_events(spark, folder))


def collector_outage_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector and month, the ten minutes in which most machines went off together."""
    return fleet_capacity.collector_outage_peaks(tables.trace_events(spark, folder))


def shared_machine_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Machine ids that two collectors report as on at the same time."""
    return fleet_capacity.shared_machine_ids(tables.trace_events(spark, folder))


def usage_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine, the day on which its daily active hours changed for good."""
    return usage_changes.usage_change_points(tables.trace_events(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many machines of each joining month were active in each later month."""
    return usage_changes.cohort_retention(tables.trace_events(spark, folder))


# 2018-07-01 00:00 UTC
FORECAST_AT = 1_530_403_200


def availability_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's active hours in the 28 days from July 2018 on, forecast from its history."""
    return forecast.availability_forecast(tables.trace_events(spark, folder), FORECAST_AT)


def session_length_models(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential, Weibull and log-normal models of how long machines stay on."""
    return session_models.session_length_models(tables.trace_events(spark, folder))


def stand_in_machines(spark: SparkSession, folder: str) -> DataFrame:
    """For each machine, another one with nearly the same weekly pattern of active hours."""
    return weekly_patterns.stand_in_machines(events_intervals(spark, folder))


def qualifying_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole restatement job over the structured events; returns its numbers per month."""
    return jobs.qualifying_restatement_job(spark, table_path(folder, TRACE_EVENTS), scratch_location(spark, "restatement-job"))
