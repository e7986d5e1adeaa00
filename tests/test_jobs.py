"""Batch jobs: command-line runs on text files, failure without partial output, statistics."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from tests.helpers import events_frame, lines_frame
from tests.test_trace_text import EDGE_LINES, SAMPLE_LINES
from uptimekit.functions.formatting import PROFILE_HEADER
from uptimekit.plans import cli, jobs


def _write_traces(folder, files: dict[str, list[str]]) -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder)


def _part_lines(path: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                out.extend(fh.read().splitlines())
    return out


def test_cli_profile_and_qualifying_from_text(spark, tmp_path):
    src = _write_traces(tmp_path / "traces", {"a.trace": EDGE_LINES, "b.trace": SAMPLE_LINES})
    out = str(tmp_path / "profile")
    assert cli.main(["activity-profile", "--input", src, "--output", out]) == 0
    lines = _part_lines(out)
    assert lines.count(PROFILE_HEADER) == len([n for n in os.listdir(out) if n.startswith("part-")])
    data = sorted(x for x in lines if x != PROFILE_HEADER)
    assert "100416828,23.4154,8.63,1211524407,1212269739" in data
    assert "1,1.0000,300.00,0,25920000" in data and len(data) == 8
    assert cli.main(["activity-profile", "--input", src, "--output", out]) == 0
    assert sorted(x for x in _part_lines(out) if x != PROFILE_HEADER) == data
    res = str(tmp_path / "result")
    assert cli.main(["qualifying", "--input", src, "--output", res]) == 0
    assert [x for x in _part_lines(res) if x != PROFILE_HEADER] == ["1,1.0000,300.00,0,25920000"]


def test_total_uptime_job(spark, tmp_path):
    src = _write_traces(tmp_path / "ok", {"a.trace": EDGE_LINES})
    out = str(tmp_path / "totals")
    rows = jobs.total_uptime_job(spark, src, out, jobs.TEXT_FILES, num_files=2)
    assert dict(rows.collect()) == {1: 1080000, 2: 25919999, 3: 1079999, 4: 172800, 5: -350,
                                     6: 0, 8: 43200, 10: 4}
    assert sorted(_part_lines(out)) == sorted(f"{k}\t{v}" for k, v in rows.collect())


def test_total_uptime_job_fails_without_partial_output(spark, tmp_path):
    src = _write_traces(tmp_path / "bad", {"a.trace": EDGE_LINES + ["0 12 1 x 10"]})
    out = tmp_path / "totals"
    with pytest.raises(PySparkException, match="malformed active trace line"):
        jobs.total_uptime_job(spark, src, str(out), jobs.TEXT_FILES)
    assert not out.exists() or _part_lines(str(out)) == []


def test_fleet_statistics_job_empty_and_missing(spark, tmp_path):
    header_only = lines_frame(spark, [PROFILE_HEADER, ""], "p.csv")
    src = str(tmp_path / "empty.parquet")
    header_only.write.parquet(src)
    out = str(tmp_path / "stats")
    assert jobs.fleet_statistics_job(spark, src, out).count() == 0
    assert spark.read.parquet(f"{out}/fleet_count").collect()[0].n == 0
    assert os.listdir(out) == ["fleet_count"]
    with pytest.raises(FileNotFoundError):
        jobs.fleet_statistics_job(spark, str(tmp_path / "nowhere"), out)


def test_quarantine_command_writes_table(spark, tmp_path):
    from tests.test_trace_text import EDGE_LINES

    src = _write_traces(tmp_path / "q", {"a.trace": EDGE_LINES + ["0 abc 1 0 10"]})
    out = str(tmp_path / "quarantine")
    assert cli.main(["quarantine-traces", "--input", src, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    got = sorted((r.line_no, r.reason) for r in rows)
    assert (1, "comment") in got and (len(EDGE_LINES) + 1, "bad_id") in got
    assert sorted(os.listdir(out))[:1] == ["_SUCCESS"] or any(
        n.startswith("reason=") for n in os.listdir(out))


def test_clean_trace_job_keeps_each_event_once(spark, tmp_path):
    # Made-up lines: one event in three notations, a fraction that differs, damaged and odd types.
    first = ["# header", "0 7 1 100.5 200", "1\t7  1 1.005e2 200.0 extra", "2 7 ON 100.5 200", "3 x 1 1 2", ""]
    second = ["0 7 1 100.5 200", "1 7 1 100.2504 200", "2 8 1 50 20", "3 9 -1 0 0"]
    src = _write_traces(tmp_path / "raw", {"a.trace": first, "b.trace": second})
    out = str(tmp_path / "clean")
    for _ in range(2):  # a rerun replaces the output
        assert cli.main(["clean-trace", "--input", src, "--output", out]) == 0
    events = {tuple(r) for r in spark.read.parquet(f"{out}/events").collect()}
    assert events == {(7, "1", 100.5, 200.0, 3), (7, "ON", 100.5, 200.0, 1), (7, "1", 100.2504, 200.0, 1),
                      (8, "1", 50.0, 20.0, 1), (9, "-1", 0.0, 0.0, 1)}
    text = _part_lines(f"{out}/trace")
    assert text[0].startswith("#") and len(text) == 6
    again = jobs.clean_trace_job(spark, f"{out}/trace", str(tmp_path / "again"), jobs.TEXT_FILES)
    assert {tuple(r)[:4] for r in again.collect()} == {e[:4] for e in events}
    totals = jobs.total_uptime_job(spark, f"{out}/trace", str(tmp_path / "totals"), jobs.TEXT_FILES)
    assert dict(totals.collect()) == {7: 200, 8: -30}
    reasons = {r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {"comment", "bad_id", "blank"}


def test_merge_profiles_job_takes_latest_report_whole(spark, tmp_path):
    files = {
        "a.csv": [PROFILE_HEADER, "1,2.0000,10.00,0,900", "2,NaN,5.00,3,800", "3,1.0000,1.00,9,50", "bad"],
        "b.csv": ["1,9.0000,99.00,0,899", "2,0.0000,4.00,1,800", "3,1.0000,1.00,-9,50", "3,1.0000,,-99,50",
                  "4,,1.23456,-5,7"],
    }
    src = _write_traces(tmp_path / "runs", files)
    out = str(tmp_path / "merged")
    want = {(1, 2.0, 10.0, 0, 900), (2, 0.0, 4.0, 1, 800), (3, 1.0, 1.0, -9, 50), (4, None, 1.23456, -5, 7)}
    rows = jobs.merge_profiles_job(spark, src, out, jobs.TEXT_FILES).collect()
    assert {tuple(r)[:5] for r in rows} == want and {r.node_id: r.n_reports for r in rows} == {1: 2, 2: 2, 3: 3, 4: 1}
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["field_count"]
    again = jobs.merge_profiles_job(spark, f"{out}/profile", str(tmp_path / "again"), jobs.TEXT_FILES)
    assert {tuple(r)[:5] for r in again.collect()} == want


def test_fleet_figures_job_scores_every_reported_row(spark, tmp_path):
    data = [f"{1 + i % 4},{2 + i}.0000,{10 * i + 10}.00,{86400 * (i * i % 7)},99" for i in range(8)]
    src = _write_traces(tmp_path / "p", {"a.csv": [PROFILE_HEADER, *data, data[0], "9,NaN,30.00,0,9"]})
    out = str(tmp_path / "figures")
    points = jobs.fleet_figures_job(spark, src, out, jobs.TEXT_FILES).collect()
    assert len(points) == 10
    empty = [p for p in points if p.node_id == 9][0]
    assert empty.is_outlier is None and empty.pc1 is None and empty.cluster is None and empty.lifespan_quartile
    scored = [p for p in points if p.node_id != 9]
    assert {p.cluster for p in scored} == {0, 1, 2} and None not in {p.is_outlier for p in scored}
    ones = [p for p in scored if p.node_id == 1]
    assert len(ones) == 3 and len({round(p.pc1, 9) for p in ones}) == 2
    assert abs(sum(p.pc1 for p in scored)) < 1e-9
    arrows = spark.read.parquet(f"{out}/biplot_arrows").collect()
    assert abs(arrows[0].scale - 0.8 * max(max(abs(p.pc1), abs(p.pc2)) for p in scored)) < 1e-12
    assert spark.read.parquet(f"{out}/box_points").count() == 10
    assert spark.read.parquet(f"{out}/fit_band").count() == 100


def test_fleet_figures_job_of_one_machine_reported_often(spark, tmp_path):
    src = _write_traces(tmp_path / "p", {"a.csv": [PROFILE_HEADER, *["5,2.0000,10.00,0,99"] * 6]})
    points = jobs.fleet_figures_job(spark, src, str(tmp_path / "figures"), jobs.TEXT_FILES).collect()
    assert len(points) == 6 and {p.cluster for p in points} == {0, 1, 2} and {p.pc1 for p in points} == {0.0}


def test_cli_machine_timeline(spark, tmp_path):
    events = events_frame(spark, [(1, 7, "1", 100, 200), (2, 7, "0", 150, 260), (3, 7, "1", 300, 310), (4, None, "1", 1, 2), (5, 7, "2", 1, 2)])
    events.write.parquet(str(tmp_path / "events"))
    out = str(tmp_path / "out")
    for _ in range(2):  # a second run replaces the first
        assert cli.main(["machine-timeline", "--input", str(tmp_path / "events"), "--output", out]) == 0
    rows = spark.read.parquet(f"{out}/timeline").orderBy("start_s").collect()
    assert [tuple(r)[1:] for r in rows] == [("on", 100, 200), ("off", 200, 260), ("unknown", 260, 300), ("on", 300, 310)]
    left_out = spark.read.parquet(f"{out}/quarantine").select("event_id", "reason").collect()
    assert {tuple(r) for r in left_out} == {(4, "no_machine"), (5, "unknown_type")}
    with pytest.raises(FileNotFoundError):
        jobs.machine_timeline_job(spark, str(tmp_path / "missing"), out)
