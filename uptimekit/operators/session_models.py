"""Availability models fitted to how long machines stay on, sessions still open included."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.operators.fleet_trends import SECONDS_PER_HOUR, sessions
from uptimekit.session import reliable_checkpoint

SCHEMA = "model string, scale double, shape double, log_likelihood double, aic double"
# Value, first and second derivative of a log-probability at each z.
Terms = tuple[np.ndarray, np.ndarray, np.ndarray]
SUMS = ("value", "by_a", "by_b", "by_aa", "by_ab", "by_bb")
MAX_STEPS = 100
# A step that can gain less than this share of the log-likelihood is the last one.
LAST_GAIN = 1e-9
FAR = 30.0


def weibull_terms(z: np.ndarray) -> tuple[Terms, Terms]:
    """Ended and open sessions, where z is the log of the cumulative hazard."""
    hazard = np.exp(z)
    return (z - hazard, 1 - hazard, -hazard), (-hazard, -hazard, -hazard)


def lognormal_terms(z: np.ndarray) -> tuple[Terms, Terms]:
    """Ended and open sessions, where z is standard normal."""
    log_density = -z * z / 2 - math.log(2 * math.pi) / 2
    log_tail = np.log(np.frompyfunc(math.erfc, 1, 1)(np.minimum(z, FAR) / math.sqrt(2)).astype(float) / 2)
    # Further out the tail underflows, but the density's ratio to it has a short series.
    far = np.maximum(z, FAR)
    log_tail = np.where(z > FAR, log_density - np.log(far + 1 / far - 2 / far**3), log_tail)
    ratio = np.exp(log_density - log_tail)
    return (log_density, -z, -np.ones_like(z)), (log_tail, -ratio, -ratio * (ratio - z))


def log_likelihood(lengths: DataFrame, terms: Callable[[np.ndarray], tuple[Terms, Terms]], a: float, b: float) -> np.ndarray:
    """Log-likelihood and its derivatives by ``a`` and ``b``, where ``z = a * ln(hours) - b``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(SUMS))
        for batch in batches:
            t, n_ended, n_open = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            with np.errstate(over="ignore"):
                for n, (value, slope, bend) in zip((n_ended, n_open), terms(a * t - b)):
                    some = n > 0
                    n, x, value, slope, bend = (v[some] for v in (n, t, value, slope, bend))
                    parts = (value, slope * x, -slope, bend * x * x, -bend * x, bend)
                    total += [np.sum(n * part) for part in parts]
            total[:4] += np.sum(n_ended) * np.array([math.log(a), 1 / a, 0, -1 / a**2]) - [np.sum(n_ended * t), 0, 0, 0]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in total], names=list(SUMS))

    parts = lengths.mapInArrow(add, ", ".join(f"{name} double" for name in SUMS))
    return np.array(parts.agg(*(F.sum(name) for name in SUMS)).first(), float)


def climb(lengths: DataFrame, terms: Callable, a: float, b: float) -> tuple[float, float, float]:
    """``a``, ``b`` and the greatest log-likelihood, from Newton steps that never lower it.

    In ``a`` and ``b`` the log-likelihood of both models is concave, so there
    is one summit and any start leads to it.
    """
    best = log_likelihood(lengths, terms, a, b)
    for _ in range(MAX_STEPS):
        slope = best[1:3]
        step = -np.linalg.solve(np.array([best[3:5], best[4:6]]), slope)
        last = slope @ step <= LAST_GAIN * max(1.0, abs(best[0]))
        while not (a + step[0] > 0 and (found := log_likelihood(lengths, terms, a + step[0], b + step[1]))[0] >= best[0]):
            if last:
                return a, b, best[0]
            step = step / 2
        a, b, best = a + step[0], b + step[1], found
        if last:
            break
    return a, b, best[0]


def session_length_models(events: DataFrame) -> DataFrame:
    """Exponential, Weibull and log-normal models of session lengths in hours, by greatest likelihood.

    An ended session counts with the model's density at its length, an open one
    with the probability of lasting longer. ``scale`` and ``shape`` are the
    exponential's mean; the Weibull's scale and exponent; and the log-normal's
    median and the standard deviation of its logarithm. Lengths of 0 are left
    out. A model without a greatest likelihood has no row: all of them if no
    session ended, and those with a shape if all ended ones are equally long
    and none was seen to last longer.

    Sessions are counted by length once; each step then adds up one row per
    distinct length, and only sums reach the driver.
    """
    hours = F.col("length") / SECONDS_PER_HOUR
    lengths = reliable_checkpoint(
        sessions(events)
        .where("length > 0")
        .groupBy("length")
        .agg(F.count_if("ended").alias("n_ended"), F.count_if(~F.col("ended")).alias("n_open"))
        .select(F.log(hours).alias("t"), "n_ended", "n_open")
    )
    n = F.col("n_ended") + F.col("n_open")
    all_hours, n_ended, mean, square, shortest, longest = lengths.agg(
        F.sum(n * F.exp("t")),
        F.sum("n_ended"),
        F.sum(n * F.col("t")) / F.sum(n),
        F.sum(n * F.col("t") * F.col("t")) / F.sum(n),
        F.min(F.when(F.col("n_ended") > 0, F.col("t"))),
        F.max("t"),
    ).first()
    rows = []
    if n_ended:
        scale = all_hours / n_ended
        value = float(log_likelihood(lengths, weibull_terms, 1.0, math.log(scale))[0])
        rows.append(("exponential", scale, None, value, 2 - 2 * value))
    if n_ended and shortest < longest:
        spread = math.sqrt(max(square - mean * mean, 1e-12))
        with ThreadPoolExecutor(2) as pool:
            weibull = pool.submit(climb, lengths, weibull_terms, 1.0, math.log(scale))
            lognormal = pool.submit(climb, lengths, lognormal_terms, 1 / spread, mean / spread)
        for name, found in (("weibull", weibull), ("lognormal", lognormal)):
            a, b, value = map(float, found.result())
            rows.append((name, math.exp(b / a), a if name == "weibull" else 1 / a, value, 4 - 2 * value))
    return events.sparkSession.createDataFrame(rows, SCHEMA)
