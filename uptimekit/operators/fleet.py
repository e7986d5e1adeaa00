"""Fleet-wide enrichment and rankings over an activity profile.

Fleet constants (earliest start, quartile edges) are scalar subqueries:
Catalyst runs each once and substitutes the value, so no row is shuffled or
joined to attach them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptimekit.functions.formatting import HOURS_PER_DAY, SECONDS_PER_DAY

# Lifespan group labels, shortest to longest, and the label used when the
# fleet is too small to cut into quartiles.
LIFESPAN_LABELS = ["Q1 (Curto)", "Q2 (Médio)", "Q3 (Longo)", "Q4 (Muito Longo)"]
SMALL_FLEET_LABEL = "Geral"
MIN_ROWS_FOR_QUARTILES = 4


def with_utilization(profile: DataFrame) -> DataFrame:
    """Add ``utilization_pct = avg_hours_per_day / 24 * 100`` (not capped, not re-rounded)."""
    return profile.withColumn(
        "utilization_pct", F.col("avg_hours_per_day") / HOURS_PER_DAY * 100
    )


def with_start_offset(profile: DataFrame) -> DataFrame:
    """Add ``start_day_offset``: days after the earliest start over all rows."""
    earliest = profile.agg(F.min("start_epoch")).scalar()
    return profile.withColumn(
        "start_day_offset", (F.col("start_epoch") - earliest) / SECONDS_PER_DAY
    )


def with_lifespan_quartile(profile: DataFrame, value: str = "active_span_days") -> DataFrame:
    """Add ``lifespan_quartile`` and ``quartile_no`` cut at the span's quartiles.

    Edges are the interpolated 25th, 50th and 75th percentiles; a value on an
    edge goes to the lower group, so equal edges can leave a group empty.
    Fleets of fewer than 4 rows get the single label 'Geral' (number 0).
    """
    # One pass gives both the row count (null values included) and the edges:
    # rows are first reduced to counts per distinct value, nulls as a group.
    counted = profile.groupBy(value).agg(F.count("*").alias("weight"))
    e = counted.agg(
        F.struct(
            F.sum("weight").alias("n"),
            F.percentile(F.col(value), [0.25, 0.5, 0.75], F.col("weight")).alias("q"),
        )
    ).scalar()
    v = F.col(value)
    number = (
        F.when(e["n"] < MIN_ROWS_FOR_QUARTILES, F.lit(0))
        .when(v.isNull(), F.lit(None))
        .when(v <= e["q"][0], F.lit(1))
        .when(v <= e["q"][1], F.lit(2))
        .when(v <= e["q"][2], F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )
    label = F.element_at(
        F.array(*[F.lit(x) for x in [SMALL_FLEET_LABEL, *LIFESPAN_LABELS]]),
        F.col("quartile_no") + 1,
    )
    return profile.withColumn("quartile_no", number).withColumn("lifespan_quartile", label)


def enriched_profile(profile: DataFrame) -> DataFrame:
    """The profile with utilization and lifespan quartile, as the statistics read it."""
    return with_lifespan_quartile(with_utilization(profile)).drop("quartile_no")


def fleet_count(profile: DataFrame) -> DataFrame:
    """One row: ``n``, the number of profile rows (0 for an empty fleet)."""
    return profile.agg(F.count("*").alias("n"))


def top_machines(df: DataFrame, by: str, columns: list[str], k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties by ascending node_id, ranked 1..k.

    Planned as a bounded top-k (each task keeps k rows); the rank window then
    runs over those k rows only.
    """
    top = df.orderBy(F.col(by).desc_nulls_last(), F.col("node_id").asc()).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.col(by).desc_nulls_last(), F.col("node_id").asc())
    )
    return top.select(rank.cast("int").alias("rank"), "node_id", *columns)


def preview(profile: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest node_id, a quick look at a profile."""
    return profile.orderBy("node_id").limit(n)
