"""Small input builders for tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = (
    "event_id bigint, node_id bigint, event_type string, start_time double, end_time double, "
    "source_file string, received_at timestamp"
)


def lines_frame(spark: SparkSession, lines: list[str], file_name: str = "a.trace") -> DataFrame:
    rows = [(i + 1, file_name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def events_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (event_id, node_id, event_type, start_time, end_time[, source_file])."""
    t0 = datetime(2019, 1, 1, tzinfo=timezone.utc)
    full = []
    for r in rows:
        source = r[5] if len(r) > 5 else "c1.log"
        start = None if r[3] is None else float(r[3])
        end = None if r[4] is None else float(r[4])
        full.append((r[0], r[1], r[2], start, end, source, t0))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def as_dict(df: DataFrame, key: str = "node_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
