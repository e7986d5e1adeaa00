"""Exact and approximate quantiles, and running counts, that scale with the fleet.

Every exact statistic first reduces a column to ``(value, count)`` pairs
(map-side combine, parallel over values), so later steps see one row per
distinct value instead of one per machine.

``running_counts`` is a distributed prefix sum over those pairs. Values are
cut into ranges at approximate quantiles, and each range takes its running
count in its own window partition. The totals of earlier ranges (one row per
range) are then added. It backs the ECDF and the distributed exact
percentiles, where the value at rank ``k`` is the least value whose running
count exceeds ``k``. Percentiles interpolate linearly between ranks
``floor(p*(n-1))`` and the next. ``approx_percentiles`` is a mergeable
sketch with a bounded rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy for approximate quantiles: relative rank error is about
# 1 / accuracy, so 10,000 keeps answers well inside one percent of rank.
APPROX_ACCURACY = 10_000
APPROX_GRID = 1_000


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., value, weight``: the number of rows holding each non-null value."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count("*").alias("weight"))
    )


# Accuracy of the sketch that places range boundaries for running counts;
# it only balances the ranges, the counts themselves are exact.
RANGE_SKETCH_ACCURACY = 10_000


DEFAULT_SLICES = 200


def default_slices(spark) -> int:
    """Number of value ranges for running counts: the session's shuffle partitions."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_SLICES))
    return int(setting) if str(setting).isdigit() else DEFAULT_SLICES


def running_counts(
    counted: DataFrame, value: str, by: Sequence[str] = (), slices: int | None = None
) -> DataFrame:
    """Add ``n_le`` (rows at or below each value) and ``n`` (group rows) to value counts.

    ``counted`` holds ``by..., value, weight`` with one row per distinct
    value. The prefix sum is distributed over ``slices`` value ranges (by
    default the session's shuffle partitions); only one row per range and
    group is broadcast back.
    """
    if slices is None:
        slices = default_slices(counted.sparkSession)
    slices = max(slices, 1)
    keys = list(by)
    if slices > 1:
        ps = [i / slices for i in range(1, slices)]
        sketch = F.percentile_approx(value, ps, RANGE_SKETCH_ACCURACY)
        if keys:
            # One row of range bounds per group, broadcast: its size is the
            # number of groups times the number of ranges.
            bounds = counted.groupBy(*keys).agg(sketch.alias("_bounds"))
            joined = counted.join(F.broadcast(bounds), keys)
        else:
            joined = counted.withColumn("_bounds", counted.agg(sketch).scalar())
        sliced = joined.withColumn(
            "_slice", F.size(F.filter("_bounds", lambda b: b < F.col(value)))
        ).drop("_bounds")
    else:
        sliced = counted.withColumn("_slice", F.lit(0))
    upto = Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = sliced.withColumn("_local", F.sum("weight").over(upto))
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum("weight").alias("_slice_n"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys,
        "_slice",
        F.coalesce(F.sum("_slice_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_slice_n").over(Window.partitionBy(*keys)).alias("n"),
    )
    return local.join(F.broadcast(offsets), [*keys, "_slice"]).select(
        *keys,
        value,
        "weight",
        (F.col("_local") + F.col("_before")).alias("n_le"),
        "n",
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    ps: Sequence[float],
    by: Sequence[str] = (),
    distributed: bool = False,
) -> DataFrame:
    """Linearly interpolated percentiles (position ``p*(n-1)``) per group.

    Output: ``by..., n, q`` where ``q`` is an array aligned with ``ps`` and
    ``n`` the number of non-null values. Without groups there is exactly one
    row, with a null ``q`` when there are no values.

    By default Spark's ``percentile`` runs over the ``(value, count)`` pairs,
    so its final merge holds one entry per distinct value. That is the fast
    path for rounded profile columns, whose distinct values are bounded by
    the rounding (about 240,000 for 0 to 24 hours at 4 decimals). With
    ``distributed=True`` the ranks come from :func:`running_counts` and a
    conditional minimum instead, so no task holds all distinct values, at
    the price of a few more stages; use it for high-cardinality columns.
    """
    counted = value_counts(df, value, by)
    if not distributed:
        table = counted.groupBy(*by).agg(
            F.sum("weight").alias("n"),
            F.percentile(F.col(value), [float(p) for p in ps], F.col("weight")).alias("q"),
        )
        return table.select(*by, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "q")
    cum = running_counts(counted, value, by)
    n = F.col("n")
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(ps):
        k = F.floor(F.lit(float(p)) * (n - 1))
        aggs.append(F.min(F.when(F.col("n_le") > k, F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("n_le") > k + 1, F.col(value))).alias(f"_hi{i}"))
    table = cum.groupBy(*by).agg(*aggs)
    qs = []
    for i, p in enumerate(ps):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        exact = (frac == 0) | hi.isNull() | (hi == lo)
        qs.append(F.when(exact, lo).otherwise(lo + frac * (hi - lo)))
    q = F.when(F.col("n") > 0, F.array(*qs))
    return table.select(
        *by, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), q.alias("q")
    )


def approx_percentiles(
    df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Approximate percentiles per group from a Greenwald-Khanna sketch: ``by..., n, q``.

    The sketch returns elements, which in a small group lie far from the
    percentile between them. So it is asked for a fixed grid of ranks, and the
    elements around rank ``p * (n - 1)`` are interpolated.
    """
    grid = [i / APPROX_GRID for i in range(1, APPROX_GRID + 1)]
    sketched = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n"),
        F.percentile_approx(F.col(value), grid, APPROX_ACCURACY).alias("_grid"),
    )

    def element(rank):
        at = F.round((rank + 0.5) / F.col("n") * APPROX_GRID).cast("int")
        return F.get("_grid", F.greatest(F.least(at, F.lit(APPROX_GRID)), F.lit(1)) - 1)

    def interpolated(p: float):
        rank = F.lit(float(p)) * (F.col("n") - 1)
        low, high = element(F.floor(rank)), element(F.ceil(rank))
        return low + (high - low) * (rank - F.floor(rank))

    found = F.array(*[interpolated(p) for p in ps])
    return sketched.select(*by, "n", F.when(F.col("n") > 0, found).alias("q"))


def percentile_rows(table: DataFrame, ps: Sequence[float], name: str = "value") -> DataFrame:
    """One row per requested ``p`` from an ``exact_percentiles``/``approx_percentiles`` row."""
    exploded = table.where(F.col("q").isNotNull()).select(
        F.posexplode("q").alias("i", name)
    )
    p_of = F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1)
    return exploded.select(p_of.alias("p"), F.col(name))


def median_of(df: DataFrame, value: str, alias: str) -> DataFrame:
    """One row: the exact median of ``value`` (null when there are no values)."""
    return exact_percentiles(df, value, [0.5]).select(F.col("q")[0].alias(alias))
