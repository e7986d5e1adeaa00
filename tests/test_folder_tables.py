"""Streaming queries, small approximate groups, ties in clustering and line numbers."""

from __future__ import annotations

import pytest

from uptimekit.operators import quantiles
from uptimekit.plans import queries
from uptimekit.sources import tables, trace_text


@pytest.mark.parametrize(
    "stream, batch",
    [("stream_total_uptime", "total_uptime"), ("stream_qualifying_machines", "qualifying_machines")],
)
def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path, stream, batch):
    for name in ("trace_events", "trace_lines"):
        tables.load_table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    want = getattr(queries, batch)(spark, sf0001).count()
    assert want > 0
    assert getattr(queries, stream)(spark, str(tmp_path)).count() == want
    assert getattr(queries, stream)(spark, sf0001).count() == want


@pytest.mark.parametrize("n", [1, 2, 15, 4000])
def test_approximate_percentiles_stay_within_a_hundredth_of_rank(spark, n):
    values = spark.range(n).selectExpr("double(id * id) AS v")
    got = quantiles.approx_percentiles(values, "v", [0.25, 0.5, 0.75]).first()["q"]
    for p, q in zip((0.25, 0.5, 0.75), got):
        low, high = (values.selectExpr(f"percentile(v, {x})").first()[0] for x in (p - 0.01, p + 0.01))
        assert low - 1e-9 <= q <= high + 1e-9


def test_line_numbers_survive_a_new_split_plan(spark, tmp_path):
    (tmp_path / "a.trace").write_text("".join(f"line {i}\n" for i in range(1, 200_001)))
    lines = trace_text.read_trace_files(spark, str(tmp_path), line_numbers=True)
    spark.conf.set("spark.sql.files.minPartitionNum", "37")
    try:
        assert lines.count() == 200_000
        assert lines.where("line != concat('line ', line_no)").isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
