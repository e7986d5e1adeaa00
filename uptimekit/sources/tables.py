"""Loading the fleet's stored tables from a folder of Parquet files.

A folder holds ``trace_events.parquet`` (structured on/off events),
``trace_lines.parquet`` (trace text, one row per line) and
``profile_lines.parquet`` (delivered profile CSV text, one row per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRACE_EVENTS = "trace_events"
TRACE_LINES = "trace_lines"
PROFILE_LINES = "profile_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """Pattern for streaming a stored table, be it one file or a folder of part files.

    File streams take a folder or a pattern. This pattern matches the table
    itself, so the files inside it count whatever their names are.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def trace_events(spark: SparkSession, folder: str) -> DataFrame:
    """Structured events: event_id, node_id, event_type, start_time, end_time, source_file, received_at."""
    return load_table(spark, folder, TRACE_EVENTS)


def trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Trace text lines: line_id, file_name, line_no, line."""
    return load_table(spark, folder, TRACE_LINES)


def profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Profile CSV text lines: line_id, file_name, line_no, line."""
    return load_table(spark, folder, PROFILE_LINES)
