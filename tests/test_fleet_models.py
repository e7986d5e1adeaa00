"""Session models, forecasts, stand-ins and restated months against plain computations."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import as_dict, events_frame
from uptimekit.operators import forecast, restatement, weekly_patterns
from uptimekit.operators.session_models import lognormal_terms, session_length_models
from uptimekit.plans import jobs, queries
from uptimekit.sources.tables import trace_events

HOUR, DAY = 3600, 86400
ACTIVE = """SELECT node_id, trunc(start_time)::BIGINT AS s, trunc(end_time)::BIGINT AS e, floor(epoch(received_at))::BIGINT AS r
    FROM '{}/trace_events.parquet' WHERE event_type = '1' AND node_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL"""


# ---------------------------------------------------------------- session models


def plain_likelihood(model, scale, shape, ended, still_open):
    if model == "exponential":
        return sum(-math.log(scale) - x / scale for x in ended) - sum(x / scale for x in still_open)
    if model == "weibull":
        density = lambda x: math.log(shape / scale) + (shape - 1) * math.log(x / scale) - (x / scale) ** shape
        return sum(map(density, ended)) - sum((x / scale) ** shape for x in still_open)
    z = lambda x: (math.log(x) - math.log(scale)) / shape
    density = lambda x: -math.log(x * shape * math.sqrt(2 * math.pi)) - z(x) ** 2 / 2
    return sum(map(density, ended)) + sum(math.log(math.erfc(z(x) / math.sqrt(2)) / 2) for x in still_open)


@pytest.mark.parametrize("table_set", ["sf0001", "odd"])
def test_models_have_the_greatest_likelihood(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    rows = duckdb.sql(f"""SELECT trunc(coalesce(end_time, floor(epoch(received_at))))::BIGINT - trunc(start_time)::BIGINT AS length, end_time IS NULL AS is_open
        FROM '{folder}/trace_events.parquet' WHERE event_type = '1' AND node_id IS NOT NULL AND start_time > 0""").df()
    rows = rows[rows["length"] > 0]
    ended, still_open = ((rows["length"][rows["is_open"] == x] / HOUR).tolist() for x in (False, True))
    found = as_dict(queries.session_length_models(spark, folder), "model")
    assert set(found) == {"exponential", "weibull", "lognormal"}
    for name, r in found.items():
        best = plain_likelihood(name, r["scale"], r["shape"], ended, still_open)
        assert r["log_likelihood"] == pytest.approx(best, rel=1e-9)
        assert r["aic"] == pytest.approx((2 if name == "exponential" else 4) - 2 * best, rel=1e-9)
        for by_scale, by_shape in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99), (1.01, 1.01), (0.99, 1.01)):
            shape = r["shape"] and r["shape"] * by_shape
            assert plain_likelihood(name, r["scale"] * by_scale, shape, ended, still_open) <= best + 1e-9 * abs(best)
    assert found["weibull"]["log_likelihood"] >= found["exponential"]["log_likelihood"]


def test_models_without_a_greatest_likelihood_have_no_row(spark):
    models = lambda rows: {r["model"] for r in session_length_models(events_frame(spark, rows)).collect()}
    assert models([(1, 1, "1", 100, None), (2, 2, "1", 200, 200)]) == set()
    assert models([(1, 1, "1", 100, 200), (2, 2, "1", 300, 400)]) == {"exponential"}
    assert models([(1, 1, "1", 100, 200), (2, 2, "1", 300, None)]) == {"exponential", "weibull", "lognormal"}


def test_far_tail_continues_the_near_one():
    _, (tail, slope, bend) = lognormal_terms(np.array([29.999999, 30.000001, 1e6]))
    assert tail[0] == pytest.approx(tail[1], rel=1e-6) and slope[0] == pytest.approx(slope[1], rel=1e-6)
    assert np.isfinite([tail, slope, bend]).all() and bend[0] == pytest.approx(bend[1], rel=1e-3)


# ---------------------------------------------------------------- stand-ins


def plain_patterns(folder):
    patterns = {}
    for node, s, e, _ in duckdb.sql(ACTIVE.format(folder)).fetchall():
        if not 0 < s < e:
            continue
        week = patterns.setdefault(node, np.zeros(168))
        first, last = (s + 3 * DAY) // HOUR, (e - 1 + 3 * DAY) // HOUR
        hours = np.arange(first, last + 1)
        covered = np.minimum(e + 3 * DAY, (hours + 1) * HOUR) - np.maximum(s + 3 * DAY, hours * HOUR)
        np.add.at(week, hours % 168, covered)
    return patterns


@pytest.mark.parametrize("block", [weekly_patterns.BLOCK, 48])
def test_stand_ins_equal_a_search_over_all_pairs(spark, sf001, block):
    patterns = plain_patterns(sf001)
    nodes = list(patterns)
    with np.errstate(invalid="ignore"):
        similarity = np.nan_to_num(np.corrcoef(np.array([patterns[n] for n in nodes])), nan=-1)
    np.fill_diagonal(similarity, -1)
    have = {n for n, row in zip(nodes, similarity) if row.max() >= 0.8}
    got = weekly_patterns.stand_in_machines(queries.events_intervals(spark, sf001), block=block).collect()
    assert sorted(r["node_id"] for r in got) == sorted(nodes)
    at = {n: i for i, n in enumerate(nodes)}
    found = [r for r in got if r["stand_in"] is not None]
    for r in found:
        assert r["stand_in"] != r["node_id"] and r["similarity"] >= 0.8
        assert r["similarity"] == pytest.approx(similarity[at[r["node_id"]], at[r["stand_in"]]], abs=1e-9)
    assert len(found) >= (0.95 if block == weekly_patterns.BLOCK else 0.9) * len(have) > 0


def test_stand_ins_of_odd_machines(spark):
    week = 7 * DAY
    rows = [(1, 1, "1", week, 2 * week), (2, 2, "1", week, week + 50), (3, 3, "1", 2 * week, 2 * week + 70), (4, 4, "1", 0, 50), (5, 5, "1", 90, 80)]
    got = as_dict(weekly_patterns.stand_in_machines(queries.intervals.active_intervals(events_frame(spark, rows))))
    assert {n: r["stand_in"] for n, r in got.items()} == {1: None, 2: 3, 3: 2}
    assert weekly_patterns.stand_in_machines(queries.intervals.active_intervals(events_frame(spark, []))).count() == 0


# ---------------------------------------------------------------- forecast


def plain_hours(rows, low, high):
    """Hours of each machine between two times, every second once."""
    hours, reached = {}, {}
    for node, s, e in sorted(rows):
        s = max(s, low, reached.get(node, s))
        if min(e, high) > s:
            hours[node] = hours.get(node, 0) + (min(e, high) - s) / HOUR
            reached[node] = min(e, high)
    return hours


def test_forecast_beats_the_last_hours(spark, sf001):
    at, month = queries.FORECAST_AT, 28 * DAY
    rows = [r for r in duckdb.sql(ACTIVE.format(sf001)).fetchall() if 0 < r[1] < r[2]]
    last = plain_hours([r[:3] for r in rows if r[3] < at], at - month, at)
    actual = plain_hours([r[:3] for r in rows], at, at + month)
    got = as_dict(queries.availability_forecast(spark, sf001))
    assert set(got) == {r[0] for r in rows if r[3] < at}
    for node, r in got.items():
        assert r["last_hours"] == pytest.approx(last.get(node, 0)) and r["actual_hours"] == pytest.approx(actual.get(node, 0))
        assert 0 <= r["predicted_hours"] <= 672
    error = lambda column: np.mean([abs(r[column] - r["actual_hours"]) for r in got.values()])
    assert error("predicted_hours") <= 0.9 * error("last_hours")

    early = trace_events(spark, sf001).where(F.unix_seconds("received_at") < at)
    without = as_dict(forecast.availability_forecast(early, at))
    assert {n: r["predicted_hours"] for n, r in without.items()} == {n: r["predicted_hours"] for n, r in got.items()}


def test_forecast_of_a_new_fleet(spark):
    at = int(datetime(2019, 2, 1, tzinfo=timezone.utc).timestamp())
    rows = [(1, 1, "1", at - 80 * DAY, at - 79 * DAY), (2, 2, "1", at - 10 * DAY, 10**15), (3, 3, "0", at - DAY, at)]
    got = as_dict(forecast.availability_forecast(events_frame(spark, rows), at))
    assert set(got) == {1, 2} and got[2]["last_hours"] == 240 and got[2]["actual_hours"] == 672
    assert forecast.availability_forecast(events_frame(spark, []), at).count() == 0


# ---------------------------------------------------------------- restated months


def plain_months(folder):
    rows = duckdb.sql(ACTIVE.format(folder)).fetchall()
    received = duckdb.sql(f"SELECT DISTINCT year(t), month(t) FROM (SELECT make_timestamp(epoch_us(received_at)) AS t FROM '{folder}/trace_events.parquet')").fetchall()

    def version(kept):
        machines = {}
        for node, s, e in kept:
            m = machines.setdefault(node, [0, s, e])
            machines[node] = [m[0] + max(e - s, 0), min(m[1], s), max(m[2], e)]
        ok = lambda up, s, e: e - s >= 300 * DAY and up * 24 >= e - s
        shown = lambda up, s, e: (math.floor(up * 24 / (e - s) * 1e4 + 0.5), math.floor((e - s) / DAY * 100 + 0.5), s, e)
        return {n: shown(*m) for n, m in machines.items() if ok(*m)}

    for year, month in received:
        end = int(datetime(year + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc).timestamp())
        ended = [r for r in rows if r[2] <= end]
        old, new = version([r[:3] for r in ended if r[3] < end]), version([r[:3] for r in ended])
        changed = {n for n in old.keys() & new.keys() if old[n] != new[n]}
        yield f"{year:04d}-{month:02d}", len(old), len(new), new.keys() - old.keys(), old.keys() - new.keys(), changed


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_restated_months_equal_a_run_per_month(spark, request, tmp_path, table_set):
    folder = request.getfixturevalue(table_set)
    out = str(tmp_path / "out")
    for _ in range(2):  # a second run replaces the first
        months = jobs.qualifying_restatement_job(spark, f"{folder}/trace_events.parquet", out)
    want = list(plain_months(folder))
    assert sorted(map(tuple, months.collect())) == sorted((m, old, new, len(a), len(r), len(c)) for m, old, new, a, r, c in want)
    written = {(str(r["month"]), r["node_id"], r["change"]) for r in spark.read.parquet(f"{out}/machines").collect()} if any(a or r or c for *_, a, r, c in want) else set()
    assert written == {(m, n, kind) for m, _, _, *sets in want for kind, nodes in zip(restatement.CHANGES, sets) for n in nodes}


def test_restatement_of_an_empty_table(spark, tmp_path):
    events_frame(spark, []).write.parquet(f"{tmp_path}/events")
    assert jobs.qualifying_restatement_job(spark, f"{tmp_path}/events", f"{tmp_path}/out").count() == 0
