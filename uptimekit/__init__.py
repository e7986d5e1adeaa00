"""Uptime analytics on Spark.

Turns machine-availability traces (on/off intervals, as structured events or as
whitespace-separated trace text) into per-machine uptime totals and activity
profiles, selects machines that meet lifespan and daily-usage thresholds, and
describes the fleet with rankings, histograms, densities, quartile comparisons,
regression, principal components and clustering.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and is built from
Spark SQL expressions, so Catalyst can push filters into the scan, prune
columns, and plan partial (map-side) aggregation before each shuffle.
"""

__version__ = "0.1.0"
