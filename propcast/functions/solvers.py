"""Implied-mean root finders, vectorised with NumPy and run as a pandas UDF.

Spark SQL has no incomplete gamma function or normal quantile, and inverting
them needs an iterative root finder.  Written as nested higher-order SQL
functions the iteration runs interpreted and the expression tree grows with
every step, so the solvers live here instead: each Arrow batch is solved as a
whole with NumPy array arithmetic (bisection runs all rows of a batch in
lock step).  Callers pass only distinct solver inputs, so the work is bounded
by the number of distinct prices, not by the number of rows.

Notation: P and Q are the regularized lower and upper incomplete gamma
functions, Phi the standard normal CDF, pu the margin-free under probability.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_LN_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)
_FPMIN = 1e-300
_EPS = 1e-15  # a few ulps: a tighter test may never be met in double precision
BISECTION_STEPS = 100

# Ship these kernels with the UDF itself, so executors need NumPy and pandas
# but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lgamma(z: np.ndarray) -> np.ndarray:
    """ln Gamma(z) for z > 0: Stirling's series at z + 6, shifted back."""
    z = np.asarray(z, dtype=float)
    w = z + 6.0
    w2 = w * w
    stirling = (
        (w - 0.5) * np.log(w)
        - w
        + _LN_SQRT_2PI
        + 1.0 / (12.0 * w)
        - 1.0 / (360.0 * w * w2)
        + 1.0 / (1260.0 * w * w2 * w2)
        - 1.0 / (1680.0 * w * w2 * w2 * w2)
    )
    shift = np.log(z * (z + 1.0) * (z + 2.0) * (z + 3.0) * (z + 4.0) * (z + 5.0))
    return stirling - shift


def _prefix(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.exp(a * np.log(x) - x - lgamma(a))


def _terms(a: np.ndarray) -> int:
    """Terms that the series and the fraction below may need; it grows with the root of a."""
    return 2000 + int(20 * math.sqrt(a.max()))


def _lower_series(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """P(a, x) by its power series (x < a + 1); NaN where it does not settle."""
    ap = a.copy()
    term = 1.0 / a
    total = term.copy()
    for _ in range(_terms(a)):
        ap = ap + 1.0
        term = term * x / ap
        total = total + term
        if np.all(np.abs(term) < np.abs(total) * _EPS):
            break
    return np.where(np.abs(term) < np.abs(total) * 1e-12, total * _prefix(a, x), np.nan)


def _upper_fraction(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Q(a, x) by Lentz's continued fraction (x >= a + 1); NaN where it does not settle."""
    b = x + 1.0 - a
    c = np.full_like(a, 1.0 / _FPMIN)
    d = 1.0 / b
    h = d.copy()
    for i in range(1, _terms(a)):
        an = -i * (i - a)
        b = b + 2.0
        d = an * d + b
        d = np.where(np.abs(d) < _FPMIN, _FPMIN, d)
        c = b + an / c
        c = np.where(np.abs(c) < _FPMIN, _FPMIN, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < _EPS):
            break
    return np.where(np.abs(delta - 1.0) < 1e-12, h * _prefix(a, x), np.nan)


def gamma_pq(a, x) -> tuple[np.ndarray, np.ndarray]:
    """(P(a, x), Q(a, x)) elementwise for a > 0, x >= 0."""
    a, x = np.broadcast_arrays(np.asarray(a, dtype=float), np.asarray(x, dtype=float))
    p = np.zeros(a.shape)
    q = np.ones(a.shape)
    pos = x > 0
    series = pos & (x < a + 1.0)
    frac = pos & ~series
    if series.any():
        s = _lower_series(a[series], x[series])
        p[series], q[series] = s, 1.0 - s
    if frac.any():
        f = _upper_fraction(a[frac], x[frac])
        p[frac], q[frac] = 1.0 - f, f
    return p, q


def normal_cdf(z) -> np.ndarray:
    """Phi(z) = erfc(-z / sqrt 2) / 2."""
    z = np.asarray(z, dtype=float)
    erfc = np.frompyfunc(math.erfc, 1, 1)
    return 0.5 * erfc(-z / math.sqrt(2.0)).astype(float)


# Rational approximation of the normal quantile (P. J. Acklam), relative error
# about 1e-9 before refinement: numerator and denominator coefficients of the
# central region (a, b) and of the tails (c, d), and the tail breakpoint.
_ACKLAM_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
             1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_ACKLAM_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
             6.680131188771972e01, -1.328068155288572e01]
_ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
             -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
             3.754408661907416e00]
_ACKLAM_LOW = 0.02425


def normal_quantile(p) -> np.ndarray:
    """Phi^-1(p) for 0 < p < 1 (NaN outside): rational start, two Halley steps."""
    p = np.asarray(p, dtype=float)
    out = np.full(p.shape, np.nan)
    ok = (p > 0.0) & (p < 1.0)
    if not ok.any():
        return out
    pp = p[ok]
    q = pp - 0.5
    r = q * q
    central = q * np.polyval(_ACKLAM_A, r) / (np.polyval(_ACKLAM_B + [1.0], r))
    with np.errstate(invalid="ignore", divide="ignore"):
        ql = np.sqrt(-2.0 * np.log(pp))
        low = np.polyval(_ACKLAM_C, ql) / np.polyval(_ACKLAM_D + [1.0], ql)
        qu = np.sqrt(-2.0 * np.log1p(-pp))
        high = -np.polyval(_ACKLAM_C, qu) / np.polyval(_ACKLAM_D + [1.0], qu)
    z = np.where(pp < _ACKLAM_LOW, low, np.where(pp > 1.0 - _ACKLAM_LOW, high, central))
    for _ in range(2):
        e = normal_cdf(z) - pp
        u = e * math.sqrt(2.0 * math.pi) * np.exp(0.5 * z * z)
        z = z - u / (1.0 + z * u / 2.0)
    out[ok] = z
    return out


def poisson_cdf(n: np.ndarray, lam: np.ndarray) -> np.ndarray:
    """P(N <= n) for N ~ Poisson(lam), integer n >= 0, elementwise: Q(n + 1, lam)."""
    return gamma_pq(n + 1.0, lam)[1]


def poisson_rate(line, pu, max_rate: float) -> np.ndarray:
    """The rate with P(N <= floor(line)) = pu; a whole-number line counts a tie
    as under.  -ln(pu) for 0 <= line < 1; ``max_rate`` when no smaller rate
    reaches pu.  NaN for invalid inputs."""
    line = np.asarray(line, dtype=float)
    pu = np.asarray(pu, dtype=float)
    out = np.full(line.shape, np.nan)
    valid = np.isfinite(line) & np.isfinite(pu) & (line >= 0.0) & (pu > 0.0) & (pu < 1.0)
    closed = valid & (line < 1.0)
    out[closed] = -np.log(pu[closed])
    solve = valid & (line >= 1.0)
    if solve.any():
        n = np.floor(line[solve]).astype(np.int64)
        target = pu[solve]
        lo = np.zeros(n.shape)
        hi = np.full(n.shape, float(max_rate))
        capped = poisson_cdf(n, hi) > target
        for _ in range(BISECTION_STEPS):
            mid = 0.5 * (lo + hi)
            above = poisson_cdf(n, mid) > target
            lo = np.where(above, mid, lo)
            hi = np.where(above, hi, mid)
        out[solve] = np.where(capped, float(max_rate), 0.5 * (lo + hi))
    return out


def gamma_shape(x, pu) -> np.ndarray:
    """The shape a with P(a, x) = pu (location 0, x = line / scale).

    P falls as a grows, so the root is bracketed by (0, hi] with ``hi`` sized
    from x.  NaN for invalid inputs.
    """
    x = np.asarray(x, dtype=float)
    pu = np.asarray(pu, dtype=float)
    out = np.full(x.shape, np.nan)
    valid = np.isfinite(x) & np.isfinite(pu) & (x > 0.0) & (pu > 0.0) & (pu < 1.0)
    if valid.any():
        xv, target = x[valid], pu[valid]
        lo = np.zeros(xv.shape)
        hi = 2.0 * xv + 10.0 * np.sqrt(xv) + 50.0
        for _ in range(BISECTION_STEPS):
            mid = 0.5 * (lo + hi)
            above = gamma_pq(mid, xv)[0] > target
            lo = np.where(above, mid, lo)
            hi = np.where(above, hi, mid)
        out[valid] = 0.5 * (lo + hi)
    return out


def implied(model, line, pu, parameter, threshold, max_rate: float = 50.0) -> pd.DataFrame:
    """Implied mean of each row under its model, plus the bonus chance.

    model 'poisson': mean = the Poisson rate at the line.
    model 'gamma': parameter is the scale; shape solves P(shape, line/scale) =
    pu, mean = shape * scale, bonus = Q(shape, threshold / scale).
    model 'normal': parameter is sigma; mean = line - sigma * PhiInv(pu), bonus
    = 1 - Phi((threshold - mean) / sigma).
    A NULL threshold gives a NULL bonus.  Invalid inputs give NULLs.
    """
    model = np.asarray(model, dtype=object)
    line = np.asarray(line, dtype=float)
    pu = np.asarray(pu, dtype=float)
    par = np.asarray(parameter, dtype=float)
    thr = np.asarray(threshold, dtype=float)
    shape = np.full(line.shape, np.nan)
    mean = np.full(line.shape, np.nan)
    bonus = np.full(line.shape, np.nan)

    m = model == "poisson"
    if m.any():
        mean[m] = poisson_rate(line[m], pu[m], max_rate)

    m = (model == "gamma") & (par > 0)
    if m.any():
        k = gamma_shape(line[m] / par[m], pu[m])
        shape[m] = k
        mean[m] = k * par[m]
        ok = np.isfinite(k) & np.isfinite(thr[m])
        b = np.full(k.shape, np.nan)
        if ok.any():
            b[ok] = gamma_pq(k[ok], thr[m][ok] / par[m][ok])[1]
        bonus[m] = b

    m = (model == "normal") & (par > 0)
    if m.any():
        mu = line[m] - par[m] * normal_quantile(pu[m])
        mean[m] = mu
        ok = np.isfinite(mu) & np.isfinite(thr[m])
        b = np.full(mu.shape, np.nan)
        if ok.any():
            b[ok] = 1.0 - normal_cdf((thr[m][ok] - mu[ok]) / par[m][ok])
        bonus[m] = b

    frame = pd.DataFrame({"shape": shape, "mean_outcome": mean, "prob_bonus": bonus})
    return frame.astype("float64").where(np.isfinite(frame), None)


_IMPLIED_TYPE = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in ("shape", "mean_outcome", "prob_bonus")]
)


@pandas_udf(_IMPLIED_TYPE)
def _implied_udf(model: pd.Series, line: pd.Series, pu: pd.Series, parameter: pd.Series,
                 threshold: pd.Series, max_rate: pd.Series) -> pd.DataFrame:
    cap = float(max_rate.iloc[0]) if len(max_rate) else 50.0
    return implied(model.to_numpy(dtype=object), line.to_numpy(dtype=float, na_value=np.nan),
                   pu.to_numpy(dtype=float, na_value=np.nan), parameter.to_numpy(dtype=float, na_value=np.nan),
                   threshold.to_numpy(dtype=float, na_value=np.nan), cap)


def implied_struct(model: Column, line: Column, pu: Column, parameter: Column, threshold: Column,
                   max_rate: float = 50.0) -> Column:
    """Column of struct(shape, mean_outcome, prob_bonus); see :func:`implied`."""
    return _implied_udf(
        model, line.cast("double"), pu.cast("double"), parameter.cast("double"),
        threshold.cast("double"), F.lit(float(max_rate)),
    )
