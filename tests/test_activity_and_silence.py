"""Trailing activity from stored summaries, and silence alerts over restarts, against plain versions."""

from __future__ import annotations

import os
from datetime import date, timedelta

import duckdb

from tests.test_streaming import _split_by_arrival
from uptimekit.plans import jobs, queries
from uptimekit.sources.tables import load_table
from uptimekit.streaming import silence_stream, uptime_stream


def sessions(folder):
    return duckdb.sql(f"""
        SELECT node_id, trunc(end_time)::BIGINT - trunc(start_time)::BIGINT AS length, trunc(end_time)::BIGINT // 86400 AS day
        FROM '{folder}/trace_events.parquet'
        WHERE event_type = '1' AND node_id IS NOT NULL AND trunc(start_time) > 0 AND trunc(end_time) > trunc(start_time)
          AND trunc(end_time) <= epoch(received_at)""").df()


def check_trailing(rows, table):
    days = set(table["day"])
    assert len(rows) == len(days)
    for r in rows:
        day = (r["day"] - date(1970, 1, 1)).days
        window = table[(table["day"] > day - 30) & (table["day"] <= day)]
        assert day in days and r["n_sessions"] == len(window)
        n = window["node_id"].nunique()
        assert abs(r["n_machines"] - n) <= 0.05 * n
        for value, rank in ((r["median_s"], 0.5), (r["p95_s"], 0.95)):
            assert (window["length"] < value).mean() <= rank + 0.01 and (window["length"] <= value).mean() >= rank - 0.01


def test_trailing_activity(spark, sf001):
    check_trailing(queries.trailing_activity_job(spark, sf001).collect(), sessions(sf001))


def test_later_deliveries_add_to_stored_summaries(spark, sf0001, tmp_path):
    events = load_table(spark, sf0001, "trace_events").orderBy("received_at")
    middle = events.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    for name, part in (("a", events.where(events.received_at <= middle)), ("b", events.where(events.received_at > middle))):
        part.write.parquet(f"{tmp_path}/{name}.parquet")
    out = str(tmp_path / "out")
    jobs.trailing_activity_job(spark, f"{tmp_path}/a.parquet", out, "a")
    for _ in range(2):  # running a delivery again changes nothing
        rows = jobs.trailing_activity_job(spark, f"{tmp_path}/b.parquet", out, "b").collect()
    check_trailing(rows, sessions(sf0001))


def plain_silences(table):
    heard, latest = {}, None
    for node, at in table:
        latest = at if latest is None else max(at, latest)
        if node is not None:
            heard.setdefault(node, []).append(at)
    for node, times in heard.items():
        times = sorted(times)
        for a, b in zip(times, times[1:]):
            if b - a > timedelta(days=30):
                yield node, a, b
        if latest - times[-1] > timedelta(days=30):
            yield node, times[-1], None


def test_silences_of_stored_events(spark, sf001):
    table = [tuple(r) for r in load_table(spark, sf001, "trace_events").select("node_id", "received_at").collect()]
    got = [tuple(r) for r in queries.stream_silent_machines(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == set(plain_silences(table))
    assert any(r[2] for r in got) and not all(r[2] for r in got)


def test_alerts_open_close_and_survive_restarts(spark, sf0001, tmp_path):
    for name in ("staged", "src"):
        (tmp_path / name).mkdir()
    files = _split_by_arrival(f"{sf0001}/trace_events.parquet", str(tmp_path / "staged"), 5, "received_at")
    table, seen, open_before = str(tmp_path / "table"), [], set()
    for part in (files[:2], files[2:3], files[3:]):
        for f in part:
            os.rename(f, tmp_path / "src" / os.path.basename(f))
        events = uptime_stream.event_stream(spark, str(tmp_path / "src"), max_files_per_trigger=1)
        silence_stream.start_silence_alerts(events, table, str(tmp_path / "checkpoint")).awaitTermination()
        seen = [tuple(r) for r in spark.read.parquet(str(tmp_path / "src")).select("node_id", "received_at").collect()]
        got = [tuple(r) for r in silence_stream.silences(spark, table).collect()]
        assert sorted(got, key=str) == sorted(plain_silences(seen), key=str)
        assert open_before <= {r[:2] for r in got}  # an alert once raised stays, open or closed
        open_before = {r[:2] for r in got if r[2] is None}
    assert open_before


def test_exactly_thirty_days_are_no_silence(spark):
    rows = [(1, "2018-01-01 00:00:00.000001"), (1, "2018-01-31 00:00:00.000001"), (2, "2018-01-01 00:00:00"), (2, "2018-01-31 00:00:00.000001")]
    arrivals = spark.createDataFrame(rows, "node_id long, received_at string").selectExpr("node_id", "cast(received_at as timestamp) received_at")
    none = spark.createDataFrame([], silence_stream.HEARD_SCHEMA)
    assert [r["node_id"] for r in silence_stream.ended_silences(arrivals, none).collect()] == [2]
