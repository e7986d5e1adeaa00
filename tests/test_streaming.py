"""Streaming uptime and trace parsing: batching, restarts and equality with the batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from uptimekit.operators import intervals
from uptimekit.streaming import uptime_stream


def _split_by_arrival(src: str, dest: str, parts: int, order: str) -> list[str]:
    """Write the table's rows as ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_machine_state_survives_restart(spark, sf0001, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split_by_arrival(f"{sf0001}/trace_events.parquet", str(staged), 4, "received_at")
    src = tmp_path / "src"
    src.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def run():
        events = uptime_stream.event_stream(spark, str(src), max_files_per_trigger=1)
        uptime_stream.start_machine_state(events, table, ckpt).awaitTermination()

    for f in files[:2]:
        os.rename(f, src / os.path.basename(f))
    run()
    seen = spark.read.parquet(*[str(src / os.path.basename(f)) for f in files[:2]])
    seen_iv = intervals.active_intervals(seen)
    assert _sorted(uptime_stream.maintained_qualifying(spark, table)) == _sorted(
        intervals.qualifying_machines(seen_iv))

    first = uptime_stream.compact_machine_state(spark, table)
    assert first is not None
    assert uptime_stream.compact_machine_state(spark, table) == first
    assert _sorted(uptime_stream.maintained_qualifying(spark, table)) == _sorted(
        intervals.qualifying_machines(seen_iv))

    for f in files[2:]:
        os.rename(f, src / os.path.basename(f))
    run()
    run()  # nothing new: no double counting
    batch = intervals.active_intervals(spark.read.parquet(f"{sf0001}/trace_events.parquet"))
    assert _sorted(uptime_stream.maintained_totals(spark, table)) == _sorted(
        intervals.total_uptime(batch))
    assert _sorted(uptime_stream.maintained_profile(spark, table)) == _sorted(
        intervals.activity_profile(batch))
    assert _sorted(uptime_stream.maintained_qualifying(spark, table)) == _sorted(
        intervals.qualifying_machines(batch))
