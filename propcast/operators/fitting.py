"""Distribution fits to weekly player history.

History is large and skewed (some players hold many rows), so every fit first
reduces it with a grouped aggregate, which Spark combines map-side before the
shuffle.  The fits then work on per-group sums only.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propcast import rules
from propcast.session import fresh_dir

GROUP = ["position", "statistic"]

# Gamma location grid: the location is placed below the group's smallest value
# by span * g for each g in a geometric grid, span being mean - minimum.
LOCATION_GRID = [10.0 ** (-4.0 + 6.0 * i / 47.0) for i in range(48)]
NEWTON_STEPS = 12
# Passes of the location search, and steps between the neighbours of the best place in each pass but the first.
SEARCHES, BETWEEN = 3, 24


def history_sample(weekly: DataFrame) -> DataFrame:
    """(position, statistic, value) for every positive value of a fitted
    statistic, for QB, RB, WR and TE rows; QB passing yards also need more
    than ten attempts.  Repeated history rows contribute each time."""
    stats = rules.FIT_STATISTICS
    long = weekly.where(F.col("position").isin(*rules.FIT_POSITIONS)).select(
        "position",
        "attempts",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])
        ).alias("_s"),
    )
    qb_passing = (F.col("position") == "QB") & (F.col("_s.statistic") == "passing_yards")
    keep = (F.col("_s.value") > 0) & (~qb_passing | (F.col("attempts") > rules.QB_MIN_ATTEMPTS))
    return long.where(keep).select("position", "_s.statistic", "_s.value")


def qb_passing_sample(weekly: DataFrame) -> DataFrame:
    """Quarterback passing yards with more than ten attempts, positive only."""
    return weekly.where(
        (F.col("position") == "QB")
        & (F.col("attempts") > rules.QB_MIN_ATTEMPTS)
        & (F.col("passing_yards") > 0)
    ).select(F.col("passing_yards").cast("double").alias("value"))


def normal_fit(weekly: DataFrame) -> DataFrame:
    """One row: mu, population sigma and n of quarterback passing yards."""
    return qb_passing_sample(weekly).agg(
        F.avg("value").alias("mu"),
        F.stddev_pop("value").alias("sigma"),
        F.count("value").alias("n"),
    )


class GammaFit(NamedTuple):
    """A gamma law with a given location, fitted to a sample, and the sample's log-likelihood."""

    location: float
    shape: float
    scale: float
    loglik: float


def _digammas(k: float) -> tuple[float, float]:
    """First and second derivative of the logarithm of the gamma function: recurrence up to 8, then series."""
    first = second = 0.0
    while k < 8:
        first, second, k = first - 1 / k, second + 1 / (k * k), k + 1
    r = 1 / (k * k)
    first += math.log(k) - 0.5 / k - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    second += 1 / k + r / 2 + r / k * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r * (1 / 30 - r * 5 / 66))))
    return first, second


def fit_at(location: float, n: int, total: float, logs: float) -> GammaFit | None:
    """The likeliest gamma law for ``n`` distances from ``location`` with this sum and sum of logarithms.

    None if all distances are equal.  The shape k solves ln k - digamma(k) = s.
    """
    s = math.log(total / n) - logs / n
    if not s > 1e-12:
        return None
    k = (3 - s + math.sqrt((s - 3) ** 2 + 24 * s)) / (12 * s)
    for _ in range(NEWTON_STEPS):
        first, second = _digammas(k)
        step = k - (math.log(k) - first - s) / (1 / k - second)
        k = step if step > 0 else k / 2
    scale = total / n / k
    return GammaFit(location, k, scale, (k - 1) * logs - total / scale - n * k * math.log(scale) - n * math.lgamma(k))


def _fits_at(counts: DataFrame, locations: dict[tuple, list[float]]) -> dict[tuple, list[GammaFit]]:
    """The best fit of each group for each of its locations, by ascending location."""
    rows = [(*group, float(x)) for group, places in locations.items() for x in places]
    tried = counts.sparkSession.createDataFrame(rows, "position string, statistic string, location double")
    y = F.col("value") - F.col("location")
    # At most four positions times three statistics, with a few dozen locations each.
    sums = counts.join(F.broadcast(tried), GROUP).groupBy(*GROUP, "location").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * y).alias("sum_y"), F.sum(F.col("c") * F.log(y)).alias("sum_ln_y")
    )
    found: dict[tuple, list[GammaFit]] = {group: [] for group in locations}
    for row in sorted(sums.collect(), key=lambda r: r.location):
        fit = fit_at(row.location, row.n, row.sum_y, row.sum_ln_y)
        if fit:
            found[row.position, row.statistic].append(fit)
    return found


def gamma_fit(sample: DataFrame) -> DataFrame:
    """Three-parameter gamma maximum-likelihood fit per (position, statistic).

    The location is searched for below the group's smallest value: first on a
    coarse grid, then between the neighbours of the best place so far, a few times
    over.  For each location the shape solves the likelihood equation exactly and
    the scale follows.  A zero-location fit is reported beside it.  If the location
    next to the smallest value wins on the coarse grid, the likelihood has no
    maximum there; the zero-location fit is then taken and ``location_fixed`` is
    true.  Groups with fewer than two distinct values get NULL parameters.

    The sample is reduced to value counts first, so the search does not read it
    again.  Only sums reach the driver: at most twelve groups with a few dozen places each.
    """
    spark, path = sample.sparkSession, fresh_dir(sample.sparkSession, "value_counts")
    sample.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("c")).write.parquet(path)
    counts = spark.read.schema("position string, statistic string, value double, c long").parquet(path)
    groups = counts.groupBy(*GROUP).agg(
        F.sum("c").alias("n"), F.min("value").alias("least"), (F.sum(F.col("c") * F.col("value")) / F.sum("c")).alias("mean"), F.count("*").alias("distinct_values")
    ).collect()
    several = {(g.position, g.statistic): g for g in groups if g.distinct_values >= 2}
    grid = {group: [0.0] + [g.least - (g.mean - g.least) * x for x in LOCATION_GRID] for group, g in several.items()}
    at_zero, best, fixed = {}, {}, {}
    for turn in range(SEARCHES):
        for group, fits in _fits_at(counts, grid).items():
            if not turn:
                at_zero[group] = next((f for f in fits if f.location == 0), None)
                fits = [f for f in fits if f.location != 0]
            if not fits:
                best[group], fixed[group], grid[group] = None, True, []
                continue
            k = max(range(len(fits)), key=lambda i: fits[i].loglik)
            if not turn:
                fixed[group] = k == len(fits) - 1
            best[group] = fits[k]
            low, high = fits[max(k - 1, 0)].location, fits[min(k + 1, len(fits) - 1)].location
            # The best place so far stays among those that are tried.
            grid[group] = sorted({fits[k].location, *(low + (high - low) * i / BETWEEN for i in range(BETWEEN + 1))})
    rows = []
    for g in groups:
        group = (g.position, g.statistic)
        zero = at_zero.get(group)
        fit = zero if fixed.get(group) and zero else best.get(group)
        free = [None] * 4 if fit is None else [fit.shape, fit.location, fit.scale, fit.loglik]
        held = fit is zero if fit is not None else None
        rows.append((*group, g.n, *free, held, *([None] * 2 if zero is None else [zero.shape, zero.scale])))
    doubles = "shape double, location double, scale double, loglik double"
    return spark.createDataFrame(rows, f"position string, statistic string, n bigint, {doubles}, location_fixed boolean, shape_loc0 double, scale_loc0 double")


def gamma_loglik(values, shape: float, location: float, scale: float) -> float:
    """Log-likelihood of plain values under a gamma law, for checking fits."""
    total = 0.0
    for v in values:
        y = v - location
        total += (shape - 1.0) * math.log(y) - y / scale - shape * math.log(scale) - math.lgamma(shape)
    return total
