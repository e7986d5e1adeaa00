"""Fleet statistics against direct NumPy computations on small built inputs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from uptimekit.operators import fleet
from uptimekit.plans import queries


def _values(spark, xs, name="utilization_pct"):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], f"node_id bigint, {name} double")
    return df


def _random(n, seed=7):
    rng = np.random.default_rng(seed)
    xs = np.round(rng.gamma(2.0, 15.0, n), 4)
    xs[:5] = xs[5]  # repeated values
    return xs


def test_lifespan_quartiles(spark):
    small = fleet.with_lifespan_quartile(_values(spark, [1.0, 2.0, 3.0], "active_span_days"))
    assert {r.lifespan_quartile for r in small.collect()} == {"Geral"}
    ties = [1.0] * 6 + [2.0, 3.0]
    rows = fleet.with_lifespan_quartile(_values(spark, ties, "active_span_days")).collect()
    labels = sorted((r.active_span_days, r.quartile_no, r.lifespan_quartile) for r in rows)
    assert labels[0] == (1.0, 1, "Q1 (Curto)") and labels[-1] == (3.0, 4, "Q4 (Muito Longo)")
    assert {r.quartile_no for r in rows if r.active_span_days == 1.0} == {1}
    assert "Q2 (Médio)" == fleet.LIFESPAN_LABELS[1]


def _exact_bounds(xs, p):
    return np.percentile(xs, max(p - 0.01, 0) * 100), np.percentile(xs, min(p + 0.01, 1) * 100)


def test_approximate_quantiles_within_rank_tolerance(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    util = np.array([r.utilization_pct for r in queries.with_utilization(spark, folder).collect()])
    for r in queries.approx_utilization_percentiles(spark, folder).collect():
        lo, hi = _exact_bounds(util, r.p)
        assert lo <= r.value <= hi
    med = queries.approx_median_utilization(spark, folder).collect()[0].median_pct
    assert np.percentile(util, 49) <= med <= np.percentile(util, 51)
    spans = np.array([r.active_span_days for r in queries.activity_profile(spark, folder).collect()])
    edges = queries.approx_lifespan_quartiles(spark, folder).orderBy("p").collect()
    for r in edges:
        lo, hi = _exact_bounds(spans, r.p)
        assert lo <= r.edge <= hi
    assert [r.edge for r in edges] == sorted(r.edge for r in edges)
    exact = {r.node_id for r in queries.active_intervals(spark, folder).select("node_id").distinct().collect()}
    approx = queries.approx_machine_count(spark, folder).collect()[0].machines
    events_ids = {r.node_id for r in spark.read.parquet(f"{folder}/trace_events.parquet")
                  .where("node_id IS NOT NULL").select("node_id").distinct().collect()}
    assert abs(approx - len(events_ids)) <= 0.05 * len(events_ids) and len(exact) <= len(events_ids)


def test_approx_box_stats_within_rank_tolerance(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    enriched = queries.enriched_profile(spark, folder).collect()
    for r in queries.approx_box_stats(spark, folder).collect():
        xs = np.array([e.utilization_pct for e in enriched if e.lifespan_quartile == r.lifespan_quartile])
        assert r.n == len(xs) and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = _exact_bounds(xs, p)
            assert lo <= v <= hi


def test_exact_percentile_paths_agree_with_numpy(spark):
    from pyspark.sql import functions as F

    from uptimekit.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(21)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 400), rng.normal(0, 1, 400))]
    rows += [(0, 0.5)] * 30 + [(3, 7.0)]  # ties, and a group of one
    df = spark.createDataFrame(rows, "g int, v double").withColumn("v", F.round("v", 2))
    ps = [0.1, 0.25, 0.5, 0.75, 0.9]
    fast = {r.g: (r.n, r.q) for r in exact_percentiles(df, "v", ps, ["g"]).collect()}
    wide = {r.g: (r.n, r.q) for r in exact_percentiles(df, "v", ps, ["g"], distributed=True).collect()}
    values = {}
    for g, v in df.collect():
        values.setdefault(g, []).append(v)
    for g, xs in values.items():
        want = np.percentile(xs, [p * 100 for p in ps])
        assert fast[g][0] == wide[g][0] == len(xs)
        assert np.allclose(fast[g][1], want, rtol=1e-12, atol=1e-12)
        assert np.allclose(wide[g][1], want, rtol=1e-12, atol=1e-12)
    empty = exact_percentiles(df.where("g > 10"), "v", ps, distributed=True).collect()
    assert [(r.n, r.q) for r in empty] == [(0, None)]
    whole = exact_percentiles(df, "v", ps, distributed=True).collect()[0]
    every = [v for xs in values.values() for v in xs]
    assert whole.n == len(every)
    assert np.allclose(whole.q, np.percentile(every, [p * 100 for p in ps]), rtol=1e-12)
