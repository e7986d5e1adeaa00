"""Session helpers: the shared checkpoint folder and fresh scratch locations."""

from __future__ import annotations

from uptimekit.session import checkpoint_root, reliable_checkpoint, scratch_location


def test_checkpoint_root_uses_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    root = checkpoint_root(spark)
    assert configured.split("/")[-1] in root
    assert checkpoint_root(spark) == root


def test_scratch_locations_are_fresh_and_under_the_root(spark):
    a, b = scratch_location(spark, "x"), scratch_location(spark, "x")
    assert a != b
    assert a.startswith(checkpoint_root(spark).rstrip("/") + "/x-")


def test_reliable_checkpoint_cuts_lineage(spark, capsys):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    saved = reliable_checkpoint(df.where("id % 2 = 0"))
    assert saved.count() == 50
    capsys.readouterr()
    saved.explain()
    plan = capsys.readouterr().out
    assert "Filter" not in plan and "Range" not in plan
