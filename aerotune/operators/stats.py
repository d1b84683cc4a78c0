"""Summaries of monthly delay series: coverage, seasonality, box plots, densities, quantiles.

All of them run on the monthly series of the busiest entities (a few thousand
rows at most) except :func:`approx_quantiles`, which runs on per-flight entries
with a mergeable sketch so that a hot airline's entries are combined map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DENSITY_POINTS = 512


def distinct_years(series: DataFrame) -> DataFrame:
    """Distinct years and rows of the series per record type."""
    return (series.groupBy("record_type")
            .agg(F.countDistinct("year").alias("years"),
                 F.count(F.lit(1)).alias("series_rows")))


def seasonal_profile(series: DataFrame, value: str = "mean_delay") -> DataFrame:
    """Per (record_type, calendar month): rows, unweighted mean (4 decimals) and sample deviation."""
    return (series.groupBy("record_type", "month")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.round(F.avg(value), 4).alias("avg_delay"),
                 F.stddev_samp(value).alias("sd_delay")))


def box_summary(df: DataFrame, by: list[str], value: str = "mean_delay",
                name: str | None = "name") -> DataFrame:
    """Box-plot numbers per group.

    Quartiles interpolate linearly at ``p * (n - 1)``; whiskers are the most
    extreme values inside ``1.5 * IQR`` fences; outliers lie outside the fences.
    """
    extra = [F.min(name).alias(name)] if name else []
    quart = (df.groupBy(*by)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"), *extra)
             .select(*by, *( [name] if name else []), "n",
                     F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    fences = quart.select(*by, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col(value)
    whiskers = (df.join(F.broadcast(fences), by)
                .groupBy(*by)
                .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
                     F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
                     F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), 1)).alias("outliers")))
    return quart.join(whiskers, by)


def density_profile(df: DataFrame, by: list[str], value: str = "mean_delay",
                    points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density curves per group on an even grid of ``points`` values.

    Bandwidth follows Silverman's rule, ``0.9 * min(sd, iqr / 1.34) * n^(-1/5)``;
    groups with fewer than two values or a zero bandwidth are left out. The grid
    spans three bandwidths beyond the smallest and largest value.
    """
    stats = (df.groupBy(*by)
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("sd"),
                  F.percentile(value, [0.25, 0.75]).alias("_q"),
                  F.min(value).alias("_min"), F.max(value).alias("_max")))
    h = (0.9 * F.least(F.col("sd"), (F.col("_q")[1] - F.col("_q")[0]) / 1.34)
         * F.pow(F.col("n").cast("double"), -0.2))
    grid = (stats.filter(F.col("n") >= 2)
            .withColumn("bandwidth", h)
            .filter(F.col("bandwidth") > 0)
            .withColumn("_lo", F.col("_min") - 3 * F.col("bandwidth"))
            .withColumn("_hi", F.col("_max") + 3 * F.col("bandwidth"))
            .select(*by, "bandwidth",
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                    "_lo", "_hi")
            .withColumn("x", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo"))
                        / (points - 1)))
    z = (F.col("x") - F.col(value)) / F.col("bandwidth")
    kernel = F.exp(-(z * z) / 2) / (F.col("bandwidth") * math.sqrt(2 * math.pi))
    return (grid.join(df.select(*by, value), by)
            .groupBy(*by, "point", "x", "bandwidth")
            .agg(F.avg(kernel).alias("density"))
            .select(*by, "point", "x", "density", "bandwidth"))


def linear_trend(series: DataFrame, by: list[str], value: str = "mean_delay") -> DataFrame:
    """Least-squares slope per year of monthly values, and how much of their variance it explains.

    Absent months are left out; groups of one month have no slope, and equal
    values no explained share.
    """
    # Years count from each group's first, which keeps the sums of squares exact.
    start = series.groupBy(*by).agg(F.min("year").alias("_start"))
    t = (F.col("year") - F.col("_start")) + (F.col("month") - 1) / 12.0
    sums = (series.join(start, by).withColumn("_t", t).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("months"), F.covar_samp(value, "_t").alias("_c"),
                 F.var_samp("_t").alias("_vt"), F.var_samp(value).alias("_vd"),
                 (F.min(value) == F.max(value)).alias("_flat")))
    several = F.col("months") > 1
    share = F.least(F.lit(1.0), F.try_divide(F.col("_c") * F.col("_c"), F.col("_vt") * F.col("_vd")))
    return sums.select(*by, "months", F.when(several, F.try_divide("_c", "_vt")).alias("slope_per_year"),
                       F.when(several & ~F.col("_flat"), share).alias("r_squared"))


def approx_quantiles(entries: DataFrame, by: list[str], value: str = "value",
                     probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10000) -> DataFrame:
    """Exact counts and sketch-based quantiles per group.

    ``percentile_approx`` returns observed values whose rank is within
    ``n / accuracy`` of the exact rank, and its sketches merge map-side, so a
    hot group costs no more shuffle than a cold one.
    """
    names = [f"p{int(round(p * 100))}" for p in probs]
    agg = (entries.groupBy(*by)
           .agg(F.count(F.lit(1)).alias("flights"),
                F.percentile_approx(value, list(probs), accuracy).alias("_q")))
    return agg.select(*by, "flights", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
