"""Report tables: the data behind each figure of the fleet statistics.

Figures themselves are drawn elsewhere; these functions compute every
number they show. Each report is one DataFrame so it can be written or
inspected as a unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.operators import distribution as dist
from uptimekit.operators import fleet
from uptimekit.operators import multivariate as mv
from uptimekit.operators import regression as reg
from uptimekit.operators.quantiles import median_of
from uptimekit.session import reliable_checkpoint

SPAN = "active_span_days"
UTILIZATION = "utilization_pct"

DISTRIBUTION_SCHEMA = "section string, idx int, x double, x2 double, y double, y2 double"
JOINT_SCHEMA = (
    "section string, variable string, idx int, x double, x2 double, y double, y_lo double, "
    "y_hi double"
)
PCA_REPORT_SCHEMA = (
    "section string, node_id bigint, cluster int, feature string, component int, x double, "
    "y double, value double, ratio double"
)


def _null(dtype: str):
    return F.lit(None).cast(dtype)


def utilization_distribution_report(utilization: DataFrame) -> DataFrame:
    """Histogram (30 bins), its density overlay, the ECDF and the median line, stacked.

    Columns: ``section`` ('histogram', 'kde', 'ecdf', 'median'), ``idx``
    (bin or grid point), ``x``/``x2`` (bin edges, grid x, value) and
    ``y``/``y2`` (count, density and scaled count, share and count at or below).
    """
    values = dist.long_values(utilization, [UTILIZATION])
    hist = dist.histogram(values).select(
        F.lit("histogram").alias("section"), F.col("bin").alias("idx"), F.col("bin_lo").alias("x"),
        F.col("bin_hi").alias("x2"), F.col("n").cast("double").alias("y"), _null("double").alias("y2"),
    )
    density = dist.kde(values, overlay_bins=dist.HISTOGRAM_BINS).select(
        F.lit("kde").alias("section"), F.col("point").alias("idx"), "x", _null("double").alias("x2"),
        F.col("density").alias("y"), F.col("scaled_count").alias("y2"),
    )
    cdf = dist.ecdf(values).select(
        F.lit("ecdf").alias("section"), _null("int").alias("idx"), F.col("value").alias("x"),
        _null("double").alias("x2"), F.col("ecdf").alias("y"), F.col("n_le").cast("double").alias("y2"),
    )
    median = median_of(utilization, UTILIZATION, "x").select(
        F.lit("median").alias("section"), _null("int").alias("idx"), "x", _null("double").alias("x2"),
        _null("double").alias("y"), _null("double").alias("y2"),
    )
    return hist.unionByName(density).unionByName(cdf).unionByName(median)


def lifespan_boxplot_report(enriched: DataFrame) -> DataFrame:
    """Every machine's point with its outlier flag, next to its group's box statistics."""
    stats = dist.box_stats(enriched, "lifespan_quartile", UTILIZATION)
    points = dist.box_points(enriched, "lifespan_quartile", UTILIZATION)
    return points.join(F.broadcast(stats), "lifespan_quartile").select(
        "node_id", "lifespan_quartile", UTILIZATION, "is_outlier", "n", "q1", "median", "q3",
        "whisker_lo", "whisker_hi", "n_outliers",
    )


def joint_analysis_report(utilization: DataFrame) -> DataFrame:
    """Fitted line with its analytic band, plus marginal histograms and densities of both axes.

    Columns: ``section`` ('band', 'histogram', 'density'), ``variable``,
    ``idx``, ``x``/``x2`` and ``y``/``y_lo``/``y_hi``.
    """
    band = reg.fit_band_analytic(utilization, SPAN, UTILIZATION).select(
        F.lit("band").alias("section"), _null("string").alias("variable"), F.col("point").alias("idx"),
        "x", _null("double").alias("x2"), F.col("y_fit").alias("y"), "y_lo", "y_hi",
    )
    values = dist.long_values(utilization, [SPAN, UTILIZATION])
    hist = dist.auto_histogram(values).select(
        F.lit("histogram").alias("section"), "variable", F.col("bin").alias("idx"),
        F.col("bin_lo").alias("x"), F.col("bin_hi").alias("x2"), F.col("n").cast("double").alias("y"),
        _null("double").alias("y_lo"), _null("double").alias("y_hi"),
    )
    density = dist.kde(values).select(
        F.lit("density").alias("section"), "variable", F.col("point").alias("idx"), "x",
        _null("double").alias("x2"), F.col("density").alias("y"), _null("double").alias("y_lo"),
        _null("double").alias("y_hi"),
    )
    return band.unionByName(hist).unionByName(density)


def pca_cluster_report(profile: DataFrame) -> DataFrame:
    """Scores with their cluster, loading arrows, and eigenvalues with variance shares.

    Sections: 'score' (node_id, cluster, x = pc1, y = pc2), 'arrow' (feature,
    x/y = arrow end, value = scale) and 'variance' (component, value =
    eigenvalue, ratio = its share, y = cumulative share). Empty under five
    complete feature rows. The z-scores are computed once and checkpointed;
    PCA and k-means are each fitted once.
    """
    spark = profile.sparkSession
    z_cols = [mv.Z_NAMES[f] for f in mv.FEATURES]
    z = reliable_checkpoint(mv.standardize(mv.feature_rows(profile), mv.FEATURES, mv.Z_NAMES))
    model = mv.fit_pca(z, z_cols, mv.FEATURES)
    clusters = mv.kmeans(z, z_cols) if model is not None else None
    if model is None or clusters is None:
        return spark.createDataFrame([], PCA_REPORT_SCHEMA)
    scores = mv.pca_scores(clusters, model, z_cols, keep=("node_id", "cluster"))
    score_rows = scores.select(
        F.lit("score").alias("section"), "node_id", "cluster", _null("string").alias("feature"),
        _null("int").alias("component"), F.col("pc1").alias("x"), F.col("pc2").alias("y"),
        _null("double").alias("value"), _null("double").alias("ratio"),
    )
    scale = scores.agg((0.8 * F.max(F.greatest(F.abs("pc1"), F.abs("pc2"))))).scalar()
    arrow_data = [
        (f, float(model.components[0, j]), float(model.components[1, j]))
        for j, f in enumerate(model.features)
    ]
    arrows = spark.createDataFrame(arrow_data, "feature string, l1 double, l2 double").select(
        F.lit("arrow").alias("section"), _null("bigint").alias("node_id"), _null("int").alias("cluster"),
        "feature", _null("int").alias("component"), (F.col("l1") * scale).alias("x"),
        (F.col("l2") * scale).alias("y"), scale.alias("value"), _null("double").alias("ratio"),
    )
    variance = mv.variance_frame(spark, model).select(
        F.lit("variance").alias("section"), _null("bigint").alias("node_id"), _null("int").alias("cluster"),
        _null("string").alias("feature"), "component", _null("double").alias("x"),
        F.col("cumulative_ratio").alias("y"), F.col("eigenvalue").alias("value"),
        F.col("variance_ratio").alias("ratio"),
    )
    return score_rows.unionByName(arrows).unionByName(variance)


def fleet_summary_tables(enriched: DataFrame) -> dict[str, DataFrame]:
    """The distribution, ranking, box and fit tables of a fleet (all lazy)."""
    values = dist.long_values(enriched, [UTILIZATION])
    both = dist.long_values(enriched, [SPAN, UTILIZATION])
    return {
        "top_utilization": fleet.top_machines(enriched, UTILIZATION, [UTILIZATION, SPAN]),
        "utilization_histogram": dist.histogram(values).drop("variable"),
        "utilization_kde": dist.kde(values, overlay_bins=dist.HISTOGRAM_BINS).drop("variable"),
        "utilization_ecdf": dist.ecdf(values).drop("variable"),
        "median_utilization": median_of(enriched, UTILIZATION, "median_pct"),
        "box_stats": dist.box_stats(enriched, "lifespan_quartile", UTILIZATION),
        "box_points": dist.box_points(enriched, "lifespan_quartile", UTILIZATION),
        "linear_fit": reg.linear_fit(enriched, SPAN, UTILIZATION),
        "marginals": dist.auto_histogram(both),
        "marginal_densities": dist.kde(both),
    }


def fleet_model_tables(enriched: DataFrame) -> dict[str, DataFrame]:
    """Fitted line with its band, PCA tables, and every row's scores with its cluster.

    ``enriched`` has a unique ``row_id``, since a machine may be reported more
    than once. The models are fitted here; the returned tables hold their
    results. Under five complete feature rows only the band is returned.
    """
    spark = enriched.sparkSession
    tables = {"fit_band": reg.fit_band_analytic(enriched, SPAN, UTILIZATION)}
    features = enriched.select("row_id", "node_id", *mv.FEATURES).dropna(subset=mv.FEATURES)
    z = reliable_checkpoint(mv.standardize(features, mv.FEATURES, mv.Z_NAMES))
    model = mv.fit_pca(z, mv.Z_COLUMNS, mv.FEATURES)
    if model is None:
        return tables
    clusters = mv.kmeans(z, mv.Z_COLUMNS, key="row_id")
    scores = mv.pca_scores(clusters, model, mv.Z_COLUMNS, keep=("row_id", "node_id", "cluster"))
    return tables | {
        "pca_variance": mv.variance_frame(spark, model),
        "pca_loadings": mv.loadings_frame(spark, model),
        "cluster_labels": scores,
        "biplot_arrows": mv.biplot_frame(scores, model),
    }


def figure_points(enriched: DataFrame, scores: DataFrame | None) -> DataFrame:
    """Every row as the figures show it: outlier flag, component scores and cluster.

    The flag is null without a utilization or a lifespan group, scores and
    cluster are null for incomplete rows.
    """
    fences = dist.box_fences(enriched, "lifespan_quartile", UTILIZATION)
    points = enriched.join(
        F.broadcast(fences.select("lifespan_quartile", "fence_lo", "fence_hi")), "lifespan_quartile", "left"
    )
    if scores is None:
        points = points.withColumns({"pc1": _null("double"), "pc2": _null("double"), "cluster": _null("int")})
    else:
        points = points.join(scores.drop("node_id"), "row_id", "left")
    value = F.col(UTILIZATION)
    return points.select(
        "node_id", SPAN, UTILIZATION, "start_day_offset", "lifespan_quartile",
        ((value < F.col("fence_lo")) | (value > F.col("fence_hi"))).alias("is_outlier"), "pc1", "pc2", "cluster",
    )
