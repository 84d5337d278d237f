"""Distribution of lifetime feature actions per customer: histogram, kernel
density and approximate quantiles.

Scale notes: statistics (count, min, max, deviation) are one global aggregate
referenced through scalar subqueries. The histogram aggregates to at most 30
rows per task before its shuffle. The density evaluates the 200-point grid
per distinct value inside each task (an ``explode`` of a fixed-size array)
and partially aggregates to 200 rows per task, so nothing grows with the
number of customers except the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 30
POINTS = 200


def _stats(values: DataFrame) -> DataFrame:
    return values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").cast("double").alias("lo"),
        F.max("v").cast("double").alias("hi"),
        F.stddev_samp(F.col("v").cast("double")).alias("s"),
    )


def usage_histogram(totals: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width histogram of ``usage_count`` with all ``bins`` bins.

    Bins are closed below and open above, except the last which holds the
    maximum. A constant sample is widened by 0.5 on each side.
    """
    values = totals.select(F.col("usage_count").alias("v"))
    lo0, hi0 = F.col("lo"), F.col("hi")
    bounds = (
        _stats(values)
        .where(F.col("n") > 0)
        .select(
            F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
            F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
        )
        .select("lo", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w"))
    )
    # One scalar subquery for both bounds, bound to a column once.
    edges = bounds.select(F.struct("lo", "w")).scalar()
    counts = (
        values.withColumn("_e", edges)
        .select(
            F.least(F.floor((F.col("v").cast("double") - F.col("_e.lo")) / F.col("_e.w")) + 1, F.lit(bins))
            .cast("int")
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    grid = bounds.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower_edge"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper_edge"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin",
        "lower_edge",
        "upper_edge",
        F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"),
    )


def usage_density(totals: DataFrame, points: int = POINTS, bins: int = BINS) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points over min..max.

    Bandwidth is Scott's rule, ``s * n^(-1/5)``; ``scaled_count`` rescales the
    density to overlay a ``bins``-bin histogram. Empty when n < 2 or s = 0.
    """
    values = totals.select(F.col("usage_count").cast("double").alias("v"))
    params = (
        _stats(values)
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .select(
            F.struct(
                F.col("n").cast("double").alias("n"),
                "lo",
                "hi",
                (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"),
            )
        )
        .scalar()
    )
    weighted = values.groupBy("v").agg(F.count(F.lit(1)).alias("weight"))
    p = F.col("_p")
    per_value = (
        weighted.withColumn("_p", params)
        .where(p.isNotNull())
        .select("v", "weight", "_p", F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_i"))
    )
    x = p.lo + F.col("point") * (p.hi - p.lo) / F.lit(float(points - 1))
    kernel = F.col("weight") * F.exp(-F.pow(x - F.col("v"), 2) / (F.pow(p.h, 2) * 2.0))
    sums = per_value.groupBy("point", "_p").agg(F.sum(kernel).alias("k"))
    density = F.col("k") / (p.n * p.h * F.lit(math.sqrt(2.0 * math.pi)))
    return sums.select(
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        density.alias("density"),
        (density * p.n * (p.hi - p.lo) / F.lit(float(bins))).alias("scaled_count"),
    )


def customer_usage_quantiles(
    totals: DataFrame, percentiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of ``usage_count``: each answer is a sample
    value whose rank is within ``n / accuracy`` of the exact rank."""
    approx = totals.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("usage_count", list(percentiles), accuracy).alias("q"),
    ).where(F.col("n") > 0)
    probs = F.array(*[F.lit(float(p)) for p in percentiles])
    return approx.select(F.posexplode(probs).alias("i", "percentile"), "q").select(
        "percentile", F.col("q")[F.col("i")].cast("long").alias("value")
    )
