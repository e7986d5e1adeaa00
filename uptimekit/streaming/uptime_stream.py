"""Per-machine uptime maintained continuously from arriving structured events.

One stateful aggregation, ``groupBy(node_id)`` over active intervals, keeps
each machine's clamped and signed uptime, first start, last end and
interval count in the state store. Nothing is dropped for lateness: no
watermark is set, because a late interval still changes a machine's totals
and span, so state lives as long as the machine does. In update mode each
micro-batch emits only the machines it touched, with their new totals; a
change log (see :mod:`uptimekit.streaming.changelog`) stores them, and the
maintained tables (totals, profile, qualifying set) are views of its latest
row per machine. Progress and state are checkpointed, so a restarted query
resumes without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from uptimekit.functions.formatting import hours_per_day, span_days
from uptimekit.operators import intervals
from uptimekit.streaming.changelog import batch_writer, compact, latest_rows, read_changes

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("start_time", T.DoubleType()),
        T.StructField("end_time", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("uptime_s", T.LongType()),
        T.StructField("total_uptime_s", T.LongType()),
        T.StructField("start_epoch", T.LongType()),
        T.StructField("end_epoch", T.LongType()),
        T.StructField("n_intervals", T.LongType()),
    ]
)


def event_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Structured events arriving as Parquet files in ``folder`` (files matching ``file_glob``)."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def machine_state_updates(events: DataFrame) -> DataFrame:
    """Streaming per-machine totals over active intervals (update mode emits changed machines)."""
    stats = intervals.machine_stats(intervals.active_intervals(events))
    return stats.select(*STATE_SCHEMA.fieldNames())


def start_machine_state(
    events: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining the per-machine state table at ``table_path``."""
    writer = (
        machine_state_updates(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_writer(table_path))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def machine_state(spark: SparkSession, table_path: str) -> DataFrame:
    """Current per-machine state: the latest row of each machine in the change log."""
    return latest_rows(read_changes(spark, table_path, STATE_SCHEMA), "node_id")


def compact_machine_state(spark: SparkSession, table_path: str) -> int | None:
    """Snapshot the per-machine state table so later reads skip the batches it covers."""
    return compact(spark, table_path, STATE_SCHEMA, "node_id")


def maintained_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Signed total uptime per machine: ``node_id, total_uptime_s``."""
    return machine_state(spark, table_path).select("node_id", "total_uptime_s")


def _with_profile(state: DataFrame) -> DataFrame:
    span = F.col("end_epoch") - F.col("start_epoch")
    return (
        state.withColumn("span_s", span)
        .where(F.col("span_s") > 0)
        .withColumn("avg_hours_per_day", hours_per_day(F.col("uptime_s"), F.col("span_s")))
        .withColumn("active_span_days", span_days(F.col("span_s")))
    )


def maintained_profile(spark: SparkSession, table_path: str) -> DataFrame:
    """Activity profile of every machine with a positive span."""
    return _with_profile(machine_state(spark, table_path)).select(*intervals.PROFILE_COLUMNS)


def maintained_qualifying(
    spark: SparkSession,
    table_path: str,
    min_days: float = intervals.MIN_ACTIVE_DAYS,
    min_hours: float = intervals.MIN_HOURS_PER_DAY,
) -> DataFrame:
    """Machines meeting both thresholds now; a machine that falls below them leaves the set."""
    prof = _with_profile(machine_state(spark, table_path))
    keep = intervals.span_ok(F.col("span_s"), min_days) & intervals.hours_ok(
        F.col("uptime_s"), F.col("span_s"), min_hours
    )
    return prof.where(keep).select(*intervals.PROFILE_COLUMNS)
