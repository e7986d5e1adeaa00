"""Whole batch jobs: read inputs, compute, write results, hand back what was written.

* ``activity_profile_job``: trace text -> lenient parse -> activity profile -> headered CSV.
* ``qualifying_machines_job``: the same profile, kept only for machines active
  at least 300 days that average at least one hour per day.
* ``total_uptime_job``: trace text -> strict parse -> signed totals -> headerless TSV.
  A malformed active line fails the job before anything is committed.
* ``fleet_statistics_job``: delivered profile CSV -> enriched fleet table ->
  statistical report tables written beside it.
* ``fleet_figures_job``: the same tables plus every row as the figures show it.
* ``clean_trace_job``: trace text -> each event once, as a table and as trace text.
* ``merge_profiles_job``: profile CSV of many runs -> each machine's latest report.
* ``trailing_activity_job``: structured events -> daily summaries -> activity of the last 30 days.
* ``machine_timeline_job``: structured events -> one gap-free row of states per machine.
* ``qualifying_restatement_job``: structured events -> what late data changed in each month's qualifying machines.

Inputs are either a table of lines (Parquet with ``file_name, line_no,
line``) or raw text files. Writes replace earlier output at the target, and
reruns produce the same files, so a stopped job is simply run again.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptimekit.operators import activity_summaries, fleet, intervals, restatement, timeline
from uptimekit.plans import reports
from uptimekit.session import reliable_checkpoint
from uptimekit.sources import profile_csv, trace_text

LOG = logging.getLogger(__name__)

LINES_TABLE = "lines"
# Report tables written at the same time by the statistics job.
REPORT_WRITERS = 4
TEXT_FILES = "text"


def load_lines(
    spark: SparkSession, path: str, input_format: str = LINES_TABLE, for_quarantine: bool = False
) -> DataFrame:
    """Lines from a Parquet lines table or from raw text files; a missing input fails clearly.

    Text files are read in one pass without line numbers. For a quarantine,
    lines keep their places, from which rejected ones get their numbers.
    """
    try:
        if input_format == LINES_TABLE:
            lines = spark.read.parquet(path).select("file_name", "line_no", "line")
        elif input_format == TEXT_FILES:
            read = trace_text.read_placed_lines if for_quarantine else trace_text.read_trace_files
            lines = read(spark, path)
        else:
            raise ValueError(f"unknown input format {input_format!r}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(f"input not found: {path}") from err
        raise
    return lines


def load_events(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of structured events; a missing one fails clearly."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(f"input not found: {path}") from err
        raise


def _text_profile_stats(lines: DataFrame) -> DataFrame:
    parsed = trace_text.parse_trace(lines)
    return intervals.text_active_intervals(parsed)


def activity_profile_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = LINES_TABLE,
    num_files: int | None = None,
) -> DataFrame:
    """Profile every machine of the trace text and write it as headered CSV; returns the written rows."""
    lines = load_lines(spark, input_path, input_format)
    profile = intervals.activity_profile(_text_profile_stats(lines))
    profile_csv.write_profile(profile, output_path, num_files)
    return profile_csv.read_profile_files(spark, output_path)


def qualifying_machines_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = LINES_TABLE,
    min_days: float = intervals.MIN_ACTIVE_DAYS,
    min_hours: float = intervals.MIN_HOURS_PER_DAY,
    num_files: int | None = None,
) -> DataFrame:
    """Machines meeting both thresholds (tested before rounding), written as headered CSV."""
    lines = load_lines(spark, input_path, input_format)
    kept = intervals.qualifying_machines(_text_profile_stats(lines), min_days, min_hours)
    profile_csv.write_profile(kept, output_path, num_files)
    return profile_csv.read_profile_files(spark, output_path)


def total_uptime_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = LINES_TABLE,
    num_files: int | None = None,
) -> DataFrame:
    """Signed total active seconds per machine from a strict parse, written as headerless TSV.

    A malformed active line raises during the scan stage, before any task
    output is committed, so a failed run leaves no partial result behind.
    """
    lines = load_lines(spark, input_path, input_format)
    strict = trace_text.parse_trace_strict(lines)
    totals = intervals.total_uptime(intervals.text_active_intervals(strict))
    profile_csv.write_totals(totals, output_path, num_files)
    return profile_csv.read_totals(spark, output_path)


def enrich_fleet(rows: DataFrame) -> DataFrame:
    """Profile rows plus utilization, lifespan quartile and start offset, as the statistics read them."""
    enriched = fleet.with_start_offset(fleet.with_lifespan_quartile(fleet.with_utilization(rows)))
    return enriched.select(
        *intervals.PROFILE_COLUMNS, "utilization_pct", "lifespan_quartile", "start_day_offset"
    )


def _write_fleet_tables(
    spark: SparkSession, input_path: str, out: str, input_format: str
) -> tuple[DataFrame, DataFrame | None]:
    """Write the report tables of delivered profiles; returns the enriched rows and their scores.

    The enriched table is checkpointed once (to the session's checkpoint
    folder) and every report table is computed from that copy. An empty
    fleet writes only its count. PCA and clustering need at least 5 complete
    feature rows.
    """
    lines = load_lines(spark, input_path, input_format)
    rows = enrich_fleet(profile_csv.read_profile_csv(lines))
    enriched = reliable_checkpoint(rows.withColumn("row_id", F.monotonically_increasing_id()))
    n = enriched.count()
    count = enriched.agg(F.count("*").alias("n"))
    count.write.mode("overwrite").parquet(f"{out}/fleet_count")
    if n == 0:
        LOG.warning("empty fleet: no profile rows in %s", input_path)
        return enriched, None

    def write(item: tuple[str, DataFrame]) -> None:
        name, table = item
        table.write.mode("overwrite").parquet(f"{out}/{name}")

    # The summary tables are small jobs over the checkpointed rows: write
    # them concurrently while the models are fitted, then write the models.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        models = pool.submit(reports.fleet_model_tables, enriched)
        list(pool.map(write, reports.fleet_summary_tables(enriched).items()))
        list(pool.map(write, models.result().items()))
    return enriched, models.result().get("cluster_labels")


def fleet_statistics_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = LINES_TABLE,
) -> DataFrame:
    """Load delivered profile CSV, enrich it and write the fleet's report tables; returns the enriched rows."""
    enriched, _ = _write_fleet_tables(spark, input_path, output_path.rstrip("/"), input_format)
    return enriched.drop("row_id")


def fleet_figures_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = LINES_TABLE,
) -> DataFrame:
    """Write every table behind the fleet figures, and ``figure_points`` with one row per delivered row.

    A machine reported twice is two points. Returns the written points.
    """
    out = output_path.rstrip("/")
    enriched, scores = _write_fleet_tables(spark, input_path, out, input_format)
    reports.figure_points(enriched, scores).write.mode("overwrite").parquet(f"{out}/figure_points")
    return spark.read.parquet(f"{out}/figure_points")


def clean_trace_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = LINES_TABLE,
) -> DataFrame:
    """Turn raw trace files into one cleaned trace that the strict parse accepts.

    Writes three folders below ``output_path``: ``quarantine`` (skipped lines
    by reason), ``events`` (each event once, with its number of lines) and
    ``trace`` (the same events as trace text). Returns the written events.
    """
    out = output_path.rstrip("/")
    lines = load_lines(spark, input_path, input_format, for_quarantine=True)
    trace_text.write_quarantine(trace_text.quarantine_trace_lines(lines), f"{out}/quarantine")
    trace_text.distinct_events(lines).write.mode("overwrite").parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    trace_text.write_events(events, f"{out}/trace")
    return events


def merge_profiles_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = LINES_TABLE,
    num_files: int | None = None,
) -> DataFrame:
    """Combine the profile files of all runs into one profile with each machine's latest report.

    Writes ``quarantine`` (rejected lines by reason) and ``profile`` (headered
    CSV) below ``output_path``. Returns the merged rows with their number of
    reports.
    """
    out = output_path.rstrip("/")
    lines = load_lines(spark, input_path, input_format, for_quarantine=True)
    trace_text.write_quarantine(profile_csv.quarantine_profile_lines(lines), f"{out}/quarantine")
    merged = reliable_checkpoint(profile_csv.latest_reports(profile_csv.read_profile_csv(lines)))
    profile_csv.write_profile(merged, f"{out}/profile", num_files)
    return merged


def machine_timeline_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Turn a table of raw events into one timeline per machine: on, off, or not reported.

    Writes ``quarantine`` (events left out, by reason) and ``timeline`` below
    ``output_path``. Returns the written timeline.
    """
    out = output_path.rstrip("/")
    judged = timeline.judge_reports(load_events(spark, input_path))
    rejected = judged.where("reason is not null").drop("start_s", "end_s", "state")
    trace_text.write_quarantine(rejected, f"{out}/quarantine")
    timeline.machine_timeline(judged).write.mode("overwrite").parquet(f"{out}/timeline")
    return spark.read.parquet(f"{out}/timeline")


def trailing_activity_job(spark: SparkSession, input_path: str, output_path: str, batch: str = "all") -> DataFrame:
    """Add the summaries of a batch of events, then answer every trailing 30 days from stored summaries.

    Summaries go to a folder of ``batch`` below ``output_path``/summaries,
    replacing an earlier run of the same batch. Give each delivery of new
    events a name of its own: the events of earlier ones are not read again.
    """
    out = output_path.rstrip("/")
    new = activity_summaries.daily_summaries(load_events(spark, input_path))
    new.coalesce(1).write.mode("overwrite").parquet(f"{out}/summaries/batch={batch}")
    stored = spark.read.schema(new.schema).option("basePath", f"{out}/summaries").parquet(f"{out}/summaries")
    activity_summaries.trailing_activity(stored).write.mode("overwrite").parquet(f"{out}/trailing")
    return spark.read.parquet(f"{out}/trailing")


def qualifying_restatement_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_days: float = intervals.MIN_ACTIVE_DAYS,
    min_hours: float = intervals.MIN_HOURS_PER_DAY,
) -> DataFrame:
    """Compare the machines that qualified on what each month's end knew with those that qualify now.

    Writes ``machines`` (those added, removed or changed, per month) and
    ``months`` (their numbers) below ``output_path``. Returns the written months.
    """
    out = output_path.rstrip("/")
    events = load_events(spark, input_path)
    versions = reliable_checkpoint(restatement.qualifying_versions(events, min_days, min_hours))
    months = reliable_checkpoint(restatement.received_months(events))
    restatement.restated_machines(versions, months).write.mode("overwrite").partitionBy("month").parquet(f"{out}/machines")
    restatement.restatement_counts(versions, months).coalesce(1).write.mode("overwrite").parquet(f"{out}/months")
    return spark.read.parquet(f"{out}/months")
