"""Trace text parsing: edge cases, malformed tokens, strict mode and quarantine."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tests.helpers import as_dict, lines_frame
from uptimekit.operators import intervals
from uptimekit.sources import trace_text

# Made up for the test. Edge cases: thresholds met exactly or missed by one second, duplicate and
# reversed intervals, fractions, mixed separators, short and shifted lines.
EDGE_LINES = [
    "# comment", "", "\t",
    "0 1 1 0 540000", "1 1 1 25380000 25920000",
    "0 2 1 0 25919999",
    "0 3 1 0 540000", "1 3 1 25380001 25920000",
    "0 4 1 0 86400", "1 4 1 0 86400",
    "0 5 1 100 200", "1 5 1 500 50",
    "0 6 1 10.2 10.9",
    "0 7 0 0 100", "1 7 01 0 100", "2 7 1.0 0 100", "3 7 0 x y",
    "0\t8  1\t0.9 43200.1 extra",
    "0 9 1 5 ",
    " 10 1 1 5 9",
    "0,11,1,0,100",
]

# A nine-event trace of one machine, tab-separated, under a header comment,
# alternating on and off and back to back.
SAMPLE_LINES = [
    "#\tcomponent_id\tnode_name\tevent_type\tevent_start_time",
    "0\t100416828\t1\t1211524407.906\t1211524417.922",
    "1\t100416828\t0\t1211524417.922\t1211524440.312",
    "2\t100416828\t1\t1211524440.312\t1211615915.156",
    "3\t100416828\t0\t1211615915.156\t1211616057.031",
    "4\t100416828\t1\t1211616057.031\t1211837707.998",
    "5\t100416828\t0\t1211837707.998\t1211837740.186",
    "6\t100416828\t1\t1211837740.186\t1211849805.748",
    "7\t100416828\t0\t1211849805.748\t1211867762.312",
    "8\t100416828\t1\t1211867762.312\t1212269739.859",
]


def _active(spark, lines):
    return intervals.text_active_intervals(trace_text.parse_trace(lines_frame(spark, lines)))


def test_edge_case_totals_and_profiles(spark):
    iv = _active(spark, EDGE_LINES)
    totals = {k: v["total_uptime_s"] for k, v in as_dict(intervals.total_uptime(iv)).items()}
    assert totals == {1: 1080000, 2: 25919999, 3: 1079999, 4: 172800, 5: -350, 6: 0,
                      8: 43200, 10: 4}
    profile = as_dict(intervals.activity_profile(iv))
    got = {k: (v["avg_hours_per_day"], v["active_span_days"], v["start_epoch"], v["end_epoch"])
           for k, v in profile.items()}
    assert got == {
        1: (1.0, 300.0, 0, 25920000),
        2: (24.0, 300.0, 0, 25919999),
        3: (1.0, 300.0, 0, 25920000),
        4: (48.0, 1.0, 0, 86400),
        5: (24.0, 0.0, 100, 200),
        8: (24.0, 0.5, 0, 43200),
        10: (24.0, 0.0, 1, 5),
    }
    qualifying = intervals.qualifying_machines(iv).collect()
    assert [r.node_id for r in qualifying] == [1]


def test_sample_trace(spark):
    iv = _active(spark, SAMPLE_LINES)
    assert intervals.total_uptime(iv).collect()[0].total_uptime_s == 727177
    row = intervals.activity_profile(iv).collect()[0]
    assert tuple(row) == (100416828, 23.4154, 8.63, 1211524407, 1212269739)
    assert intervals.qualifying_machines(iv).count() == 0


# Deliberately malformed lines, made up for the test, with the reason each gets.
@pytest.mark.parametrize(
    "line,reason",
    [
        ("0 abc 1 0 10", "bad_id"), ("0 12a4 1 0 10", "bad_id"), ("0 0x1F3A 1 0 10", "bad_id"),
        ("0 NULL 1 0 10", "bad_id"), ("0 - 1 0 10", "bad_id"),
        ("0 99999999999999999999 1 0 10", "bad_id"),
        ("0 ٥٠٠ 1 0 10", "bad_id"),
        ("0 12 1 x 10", "bad_start"), ("0 12 1 NaN 10", "bad_start"),
        ("0 12 1 Infinity 10", "bad_start"), ("0 12 1 12:30:00 10", "bad_start"),
        ("0 12 1 1,211,524,407 10", "bad_start"), ("0 12 1 -- 10", "bad_start"),
        ("0 12 1 ? 10", "bad_start"), ("0 12 1 1e400 10", "bad_start"),
        ("0 12 1 1e19 10", "bad_start"),
        ("0 12 1 5 x", "bad_end"), ("0 12 1 5", "short"), ("0 12 1 5 \r", "short"),
        ("0 12 1 5 9", "short"), ("# 0 12 1 5 9", "comment"),
        (" \t\r", "blank"), ("", "blank"),
    ],
)
def test_quarantine_reasons(spark, line, reason):
    rows = trace_text.quarantine_trace_lines(lines_frame(spark, [line])).collect()
    assert [(r.line, r.reason) for r in rows] == [(line, reason)]


def test_number_forms_accepted(spark):
    lines = ["0 +12 1 1.537221517e+09 1537221600\r", "0 -3 0 .5 7.", "0 4 2 1E3 -1.9"]
    rows = trace_text.parse_trace(lines_frame(spark, lines)).orderBy("line_no").collect()
    assert [(r.node_id, r.event_type, r.start_s, r.end_s) for r in rows] == [
        (12, "1", 1537221517, 1537221600), (-3, "0", 0, 7), (4, "2", 1000, -1)
    ]


def test_every_line_parsed_or_quarantined_once(spark):
    lines = lines_frame(spark, EDGE_LINES + SAMPLE_LINES + ["0 abc 1 0 10"])
    kept = trace_text.parse_trace(lines).select("line_no")
    skipped = trace_text.quarantine_trace_lines(lines).select("line_no")
    both = kept.union(skipped)
    assert both.count() == lines.count() == both.distinct().count()


def test_strict_parse_accepts_clean_input(spark):
    lines = lines_frame(spark, EDGE_LINES)
    strict = trace_text.parse_trace_strict(lines)
    lenient = trace_text.parse_trace(lines).where("event_type = '1'")
    assert sorted(strict.collect()) == sorted(lenient.collect())


@pytest.mark.parametrize("bad", ["0 abc 1 0 10", "0 12 1 x 10", "0 12 1 5 NaN"])
def test_strict_parse_fails_on_malformed_active_line(spark, bad):
    lines = lines_frame(spark, EDGE_LINES + [bad])
    with pytest.raises(PySparkException, match="malformed active trace line"):
        trace_text.parse_trace_strict(lines).count()
    assert trace_text.parse_trace(lines).count() == trace_text.parse_trace(
        lines_frame(spark, EDGE_LINES)).count()


def test_strict_parse_ignores_malformed_inactive_line(spark):
    lines = lines_frame(spark, EDGE_LINES + ["0 abc 0 0 10", "0 12 ON x y"])
    assert trace_text.parse_trace_strict(lines).count() > 0


def test_validate_trace_files(spark):
    a = lines_frame(spark, EDGE_LINES, "a.trace")
    b = lines_frame(spark, SAMPLE_LINES + ["0 abc 1 0 10"], "b.trace")
    rows = {r.file_name: r for r in trace_text.validate_trace_files(a.union(b)).collect()}
    for r in rows.values():
        assert r.n_lines == (r.n_comment + r.n_blank + r.n_short + r.n_active + r.n_inactive
                             + r.n_malformed)
    assert rows["a.trace"].strict_ok and not rows["b.trace"].strict_ok
    assert rows["b.trace"].n_malformed_active == 1
    assert rows["a.trace"].n_comment == 1 and rows["a.trace"].n_blank == 2


def test_read_trace_files_numbers_lines(spark, tmp_path):
    (tmp_path / "x.trace").write_text("\n".join(SAMPLE_LINES) + "\n")
    (tmp_path / "y.trace").write_text("\n".join(EDGE_LINES[3:8]) + "\n")
    lines = trace_text.read_trace_files(spark, str(tmp_path), line_numbers=True)
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines.collect())
    want = sorted(
        [("x.trace", i + 1, t) for i, t in enumerate(SAMPLE_LINES)]
        + [("y.trace", i + 1, t) for i, t in enumerate(EDGE_LINES[3:8])]
    )
    assert got == want
    plain = trace_text.read_trace_files(spark, str(tmp_path))
    assert sorted(r.line for r in plain.collect()) == sorted(t for _, _, t in want)


def test_line_numbers_across_many_splits(spark, tmp_path):
    lines = [f"{i} {500000000 + i % 7} {i % 2} {1500000000 + i}.5 {1500000100 + i}.25"
             for i in range(3000)]
    (tmp_path / "big.trace").write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = trace_text.read_trace_files(spark, str(tmp_path), line_numbers=True)
        assert df.rdd.getNumPartitions() > 10
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, t) for i, t in enumerate(lines)]


def test_only_rejected_lines_are_numbered_across_splits(spark, tmp_path):
    kept = "7 500000001 1 1500000000 1500000100"
    lines = [kept if i % 97 else ["# comment", "", "short", kept.replace("1500000100", "x")][i % 4] for i in range(6000)]
    for name in ("a.trace", "b.trace"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    want = [(name, i + 1, t) for name in ("a.trace", "b.trace") for i, t in enumerate(lines) if t != kept]
    found = []
    for size in ("4096", "50000"):
        previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rejected = trace_text.quarantine_trace_lines(trace_text.read_placed_lines(spark, str(tmp_path)))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        # By now the files would be split in another way.
        found.append(sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in rejected.collect()))
        assert rejected.schema["line_no"].dataType.simpleString() == "int"
    assert found == [want, want]


def test_resent_files_found_by_content(spark):
    original = lines_frame(spark, SAMPLE_LINES, "h/1/availability.trace")
    copy = lines_frame(spark, SAMPLE_LINES, "h/9/availability.resent-0.trace")
    shifted = lines_frame(spark, SAMPLE_LINES[1:] + SAMPLE_LINES[:1], "h/2/availability.trace")
    other = lines_frame(spark, EDGE_LINES, "h/3/availability.trace")
    rows = trace_text.resent_trace_files(
        original.union(copy).union(shifted).union(other)).collect()
    assert [tuple(r) for r in rows] == [
        ("h/9/availability.resent-0.trace", "h/1/availability.trace", 10, 5)]
