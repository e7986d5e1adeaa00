"""Timelines, capacity, outages, shared ids, change points and retention against plain versions.

The plain versions look at every second or day in turn.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from tests.helpers import EVENT_SCHEMA
from uptimekit.operators import fleet_capacity, intervals, timeline, usage_changes
from uptimekit.sources.tables import load_table

DAY = 86_400
T0 = 1_500_000_000 // DAY * DAY


def stamp(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc)


def made_up_events(n, seed, span=3 * DAY, longest=DAY // 2, machines=4):
    """Events of few machines and collectors with overlaps, repeats, clock errors and missing values."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        start = T0 + pick.randrange(span)
        end = start + pick.choice([0, -5, 60, 600, pick.randrange(longest), pick.randrange(longest)])
        files = ["/collector-1/a", "/collector-2/a", "/collector-3/b", "elsewhere.log"]
        received = end + pick.choice([-100, 0, 1, 5000])
        row = [i, pick.randrange(machines), pick.choice("1110"), start + 0.5, end + 0.25, pick.choice(files), stamp(received)]
        if pick.random() < 0.05:
            row[pick.choice([1, 2, 3, 4])] = None
        rows += [tuple(row)] * pick.choice([1, 1, 1, 2])
    return [*rows, (n, 1, "1", 0.0, T0 + 50.0, "x", stamp(T0 + DAY)), (n + 1, 1, "ON", T0 + 1.0, T0 + 50.0, "x", stamp(T0 + DAY))]


def used_rows(rows, settled=True):
    """(machine, start, end, collector) of the rows that count."""
    for _, node, kind, start, end, file, received in rows:
        if kind != "1" or None in (node, start, end) or not 0 < int(start) < int(end):
            continue
        if not settled or int(end) <= received.timestamp():
            found = re.search(r"(collector-\d+)/", file)
            yield node, int(start), int(end), found and found[1]


def seconds_on(rows, key):
    on = defaultdict(set)
    for row in rows:
        on[key(row)].update(range(row[1], row[2]))
    return on


@pytest.fixture(scope="module")
def rows():
    return made_up_events(60, 5)


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_timeline_of_every_second(events, rows):
    states = defaultdict(dict)
    for _, node, kind, start, end, _, _ in rows:
        if kind in ("0", "1") and None not in (node, start, end) and 0 < int(start) < int(end):
            for s in range(int(start), int(end)):
                states[node][s] = "on" if kind == "1" or states[node].get(s) == "on" else "off"
    want = set()
    for node, known in states.items():
        first = min(known)
        for state, run in itertools.groupby(range(first, max(known) + 1), lambda s: known.get(s, "unknown")):
            run = list(run)
            want.add((node, state, run[0], run[-1] + 1))
    judged = timeline.judge_reports(events)
    assert {tuple(r) for r in timeline.machine_timeline(judged).collect()} == want
    reasons = {r["reason"] for r in judged.select("reason").distinct().collect()}
    assert reasons == {None, "no_machine", "unknown_type", "no_time", "clock_reset", "no_length"}


def test_fleet_capacity(events, rows):
    on = seconds_on(used_rows(rows), lambda r: r[0])
    levels = np.zeros(5 * DAY, int)
    for seconds in on.values():
        levels[np.array(sorted(seconds)) - T0] += 1
    covered = np.flatnonzero(levels)
    want = set()
    for day in range(covered[0] // DAY, covered[-1] // DAY + 1):
        part = levels[day * DAY : (day + 1) * DAY]
        want.add((date(1970, 1, 1) + timedelta(T0 // DAY + int(day)), part.min(), part.max(), T0 + int(day) * DAY + int(part.argmax())))
    got = fleet_capacity.fleet_capacity_by_day(events).selectExpr("day", "min_on", "max_on", "unix_seconds(peak_at)")
    assert {tuple(r) for r in got.collect()} == want


def test_interval_that_ends_at_midnight_opens_no_day(spark):
    rows = [(1, 1, "1", T0 + 10.0, T0 + DAY + 0.0, "x", stamp(T0 + DAY)), (2, 1, "1", T0 + 3.0 * DAY, T0 + 4.0 * DAY, "x", stamp(T0 + 9 * DAY))]
    got = fleet_capacity.fleet_capacity_by_day(spark.createDataFrame(rows, EVENT_SCHEMA)).orderBy("day").collect()
    assert [(r["min_on"], r["max_on"]) for r in got] == [(0, 1), (0, 0), (0, 0), (1, 1)]


def test_outage_peaks(spark):
    rows = made_up_events(150, 8, span=3000, longest=1500, machines=12)
    used = list(used_rows(rows))
    anywhere = seconds_on(used, lambda r: r[0])
    here = seconds_on(used, lambda r: (r[3], r[0]))
    stops = {(r[3], r[0], r[2]) for r in used if r[2] not in anywhere[r[0]]}
    want = {}
    for collector, _, at in stops:
        n = len({m for c, m, t in stops if c == collector and at <= t < at + 600})
        n_on = sum(at - 1 in seconds for (c, _), seconds in here.items() if c == collector)
        want[collector] = max(want.get(collector, (0, 0, 0)), (n, -at, n_on))
    got = fleet_capacity.collector_outage_peaks(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert {r["collector"]: (r["n_stopped"], -int(r["window_start"].replace(tzinfo=timezone.utc).timestamp()), r["n_on"]) for r in got} == want
    assert {r["month"] for r in got} == {stamp(T0).strftime("%Y-%m")}


def test_shared_ids(events, rows):
    on = seconds_on([r for r in used_rows(rows, settled=False) if r[3]], lambda r: (r[0], r[3]))
    want = set()
    for (node, a), (other, b) in itertools.product(on, on):
        common = on[node, a] & on[other, b]
        if node == other and a < b and common:
            want.add((node, a, b, len(common), min(common), max(common)))
    assert {tuple(r) for r in fleet_capacity.shared_machine_ids(events).collect()} == want


def plain_change(values):
    """(first day of the second part, means, explained) of the best split of a list of seconds."""
    x = np.array(values) / 3600
    if len(x) < 56 or len(set(values)) == 1:
        return None
    loss = {k: ((x[:k] - x[:k].mean()) ** 2).sum() + ((x[k:] - x[k:].mean()) ** 2).sum() for k in range(28, len(x) - 27)}
    k = min(loss, key=lambda k: (round(loss[k], 6), k))
    return k, x[:k].mean(), x[k:].mean(), 1 - loss[k] / ((x - x.mean()) ** 2).sum()


def check_change_points(events, rows):
    daily = defaultdict(lambda: defaultdict(int))
    for node, start, end, _ in used_rows(rows):
        for day in range(start // DAY, (end - 1) // DAY + 1):
            daily[node][day] += min(end, (day + 1) * DAY) - max(start, day * DAY)
    want = {n: (min(d), plain_change([d[k] for k in range(min(d), max(d) + 1)])) for n, d in daily.items()}
    got = {r["node_id"]: r for r in usage_changes.usage_change_points(events).collect()}
    assert got.keys() == {n for n, (_, best) in want.items() if best}
    for node, row in got.items():
        first, best = want[node]
        assert (row["change_day"] - date(1970, 1, 1)).days == first + best[0], node
        assert tuple(row)[2:] == pytest.approx(best[1:], abs=1e-9)


def test_change_points(spark):
    rows = [r for seed in range(6) for r in made_up_events(60, seed, span=(50 + 20 * seed) * DAY, longest=12 * DAY, machines=5)]
    rows = [(i, None if r[1] is None else r[1] + 5 * (i % 6), *r[2:]) for i, r in enumerate(rows)]
    # Machine 900 is on all day for 30 days, then half the day; machine 901 never changes.
    rows += [(0, 900, "1", T0 + d * DAY + 0.0, T0 + d * DAY + (DAY if d < 30 else DAY / 2) + 0.0, "x", stamp(T0 + 99 * DAY)) for d in range(70)]
    rows += [(0, 901, "1", T0 + 0.0, T0 + 80.0 * DAY, "x", stamp(T0 + 99 * DAY))]
    check_change_points(spark.createDataFrame(rows, EVENT_SCHEMA), rows)


def test_change_points_of_stored_events(spark, sf0001):
    events = load_table(spark, sf0001, "trace_events")
    kept = events.selectExpr("event_id", "node_id", "event_type", "start_time", "end_time", "source_file", "unix_micros(received_at) us")
    rows = [(*r[:6], stamp(r[6] / 1e6)) for r in kept.collect()]
    check_change_points(events, rows)


def test_cohort_retention(spark):
    rows = made_up_events(150, 3, span=700 * DAY, longest=90 * DAY, machines=30)
    month = lambda s: stamp(s).year * 12 + stamp(s).month - 1
    active = defaultdict(set)
    for node, start, end, _ in used_rows(rows):
        active[node].update(range(month(start), month(end - 1) + 1))
    last = max(max(m) for m in active.values())
    want = set()
    for cohort in {min(m) for m in active.values()}:
        members = [m for m in active.values() if min(m) == cohort]
        for later in range(last - cohort + 1):
            n = sum(cohort + later in m for m in members)
            want.add((f"{cohort // 12}-{cohort % 12 + 1:02}", later, len(members), n, n / len(members)))
    assert {tuple(r) for r in usage_changes.cohort_retention(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()} == want


def test_empty_events(spark):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    for query in (
        fleet_capacity.fleet_capacity_by_day,
        fleet_capacity.collector_outage_peaks,
        fleet_capacity.shared_machine_ids,
        usage_changes.usage_change_points,
        usage_changes.cohort_retention,
        lambda e: timeline.machine_timeline(timeline.judge_reports(e)),
    ):
        assert query(empty).isEmpty()


def test_far_future_end_stops_no_union(spark):
    far = 10**15
    spells = spark.createDataFrame([(1, T0 + 10, far), (1, T0, T0 + 5), (2, T0, T0 + 2 * DAY)], "node_id long, start_s long, end_s long")
    merged = {r["node_id"]: r["merged_uptime_s"] for r in intervals.overlap_free_uptime(spells).collect()}
    assert merged == {1: far - T0 - 5, 2: 2 * DAY}
    assert {r["node_id"]: r["longest_idle_s"] for r in intervals.idle_spells(spells).collect()} == {1: 5, 2: 0}
    days = intervals.daily_active_fleet(spells)
    last = days.selectExpr("max(day)", "count(*)").first()
    assert tuple(last) == (date(9999, 12, 31), (date(9999, 12, 31) - date(1970, 1, 1)).days - T0 // DAY + 1)
    assert [tuple(r)[1:] for r in days.orderBy("day").limit(3).collect()] == [(2, 48 - 5 / 3600), (2, 48), (1, 24)]


def test_more_rows_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100)
    spells = spark.range(2000).selectExpr("id % 50 as node_id", f"{T0} + id * 9000 as start_s", f"{T0} + id * 9000 + 60 as end_s")
    runs = timeline.covered_runs(spells)
    sizes = runs.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 2000
    assert max(sizes) <= 200


def dealt_by(capsys, df, keys):
    """Numbers of tasks among which the plan deals rows by just these keys, as asked for by the query."""
    df.explain()
    by = ", ".join(rf"{k}#\d+L?" for k in keys)
    return [int(n) for n in re.findall(rf"hashpartitioning\({by}, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]


def test_more_runs_make_more_tasks_for_days(spark, monkeypatch, capsys):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100)
    spells = spark.range(2000).selectExpr("id % 50 as node_id", f"{T0} + id * 9000 as start_s", f"{T0} + id * 9000 + 60 as end_s")
    days = intervals.daily_active_fleet(spells)
    assert dealt_by(capsys, days, ["day", "node_id"]) == [40]
    assert days.selectExpr("sum(active_hours)").first()[0] == pytest.approx(2000 / 60)


def test_more_runs_make_more_tasks_for_shared_ids(spark, monkeypatch, capsys):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100)
    dealt = []
    covered = fleet_capacity.covered_runs

    def noted(spells, keys, **how):
        if how.get("at_least") == 2:
            dealt.extend(dealt_by(capsys, spells, ["node_id", "collector"]))
        return covered(spells, keys, **how)

    monkeypatch.setattr(fleet_capacity, "covered_runs", noted)
    at = lambda i: T0 + i // 2 * 9000
    rows = [(i, i // 2 % 50, "1", at(i) + 0.0, at(i) + 60.0, f"/collector-{i % 2}/a", stamp(T0)) for i in range(2000)]
    got = fleet_capacity.shared_machine_ids(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert {r["node_id"]: r["overlap_s"] for r in got} == dict.fromkeys(range(50), 20 * 60)
    assert dealt and set(dealt) == {40}
