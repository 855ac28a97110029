"""Implied-mean solvers: worked values, and the defining equations."""

import math

import numpy as np
import pytest

from propcast.functions import solvers as S


def decimal_odds(o):
    """Decimal odds of an American price."""
    return 1 + o / 100 if o > 0 else 1 + 100 / abs(o)


def fair_under(over, under):
    a, b = 1 / decimal_odds(over), 1 / decimal_odds(under)
    return b / (a + b)


@pytest.mark.parametrize(
    "model,line,over,under,param,thr,mean,bonus",
    [
        ("gamma", 60.5, -110, -110, 25.0, 100.0, 68.629308, 0.194460),
        ("gamma", 85.5, -130, 100, 30.0, 100.0, 99.181884, 0.421015),
        ("normal", 275.5, -130, 100, 75.0, 300.0, 281.260673, 0.401349),
        ("poisson", 1.5, -130, 100, None, None, 1.778090, None),
        ("poisson", 4.0, -110, -110, None, None, 4.670909, None),
        ("poisson", 4.5, -110, -110, None, None, 4.670909, None),
        ("normal", 3600.5, 120, -150, 0.25 * 3600.5, None, 3444.111327, None),
    ],
)
def test_worked_values(model, line, over, under, param, thr, mean, bonus):
    out = S.implied(np.array([model], dtype=object), np.array([line]), np.array([fair_under(over, under)]),
                    np.array([np.nan if param is None else param]), np.array([np.nan if thr is None else thr]))
    assert out.mean_outcome[0] == pytest.approx(mean, abs=1e-6)
    if bonus is None:
        assert out.prob_bonus[0] is None or np.isnan(out.prob_bonus[0])
    else:
        assert out.prob_bonus[0] == pytest.approx(bonus, abs=1e-6)


def test_poisson_root_satisfies_cdf():
    rng = np.random.default_rng(7)
    lines = rng.integers(1, 12, 200) + 0.5
    pu = rng.uniform(0.05, 0.95, 200)
    lam = S.poisson_rate(lines, pu, 50.0)
    for n, p, l in zip(np.floor(lines), pu, lam):
        cdf = sum(math.exp(-l) * l**k / math.factorial(k) for k in range(int(n) + 1))
        assert cdf == pytest.approx(p, abs=1e-9)


def test_poisson_chance_of_very_large_counts():
    n = np.array([1_000_000, 30_000, 1_000_000], dtype=np.int64)
    chance = S.poisson_cdf(n, np.array([50.0, 30_000.0, 1_000_000.0]))
    assert chance[0] == 1.0 and chance[1] == pytest.approx(0.5015, abs=1e-3) and chance[2] == pytest.approx(0.5, abs=1e-3)


def test_poisson_edges():
    lam = S.poisson_rate(np.array([0.5, -1.0, 2.5, 1.5]), np.array([0.4, 0.5, 1e-30, np.nan]), 50.0)
    assert lam[0] == pytest.approx(-math.log(0.4))
    assert np.isnan(lam[1]) and np.isnan(lam[3])
    assert lam[2] == 50.0


def test_gamma_root_and_mean_rises_with_line():
    x = np.linspace(0.5, 12, 40)
    shape = S.gamma_shape(x, np.full(40, 0.5))
    p, _ = S.gamma_pq(shape, x)
    assert np.allclose(p, 0.5, atol=1e-9)
    assert np.all(np.diff(shape) > 0)


def test_normal_quantile_inverts_cdf():
    p = np.linspace(0.001, 0.999, 101)
    assert np.allclose(S.normal_cdf(S.normal_quantile(p)), p, atol=1e-12)


def test_invalid_inputs_give_null():
    out = S.implied(np.array(["gamma", "normal", "poisson"], dtype=object), np.array([50.5, np.nan, 1.5]),
                    np.array([0.5, 0.5, np.nan]), np.array([0.0, 70.0, np.nan]), np.array([100.0, 300.0, np.nan]))
    assert out.mean_outcome.isna().all()
