"""Distribution fits: normal by moments, gamma by profile likelihood."""

import math

import numpy as np
import pytest

from propcast.operators import fitting


def test_gamma_fit_recovers_parameters_and_likelihood(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.gamma(4.0, 20.0, 3000) + 5.0, 1)
    rows = [("RB", "rushing_yards", float(v)) for v in values] + [("WR", "receiving_yards", 7.0)] * 3
    sample = spark.createDataFrame(rows, "position string, statistic string, value double")
    fits = {(r.position, r.statistic): r for r in fitting.gamma_fit(sample).collect()}
    rb = fits[("RB", "rushing_yards")]
    assert rb.n == 3000
    assert rb.location < values.min()
    assert rb.shape == pytest.approx(4.0, rel=0.25)
    assert rb.scale == pytest.approx(20.0, rel=0.25)
    direct = fitting.gamma_loglik(values, rb.shape, rb.location, rb.scale)
    assert rb.loglik == pytest.approx(direct, rel=1e-9)
    zero = fitting.gamma_loglik(values, rb.shape_loc0, 0.0, rb.scale_loc0)
    assert rb.loglik >= zero - 1e-6
    # One distinct value: no fit.
    wr = fits[("WR", "receiving_yards")]
    assert wr.shape is None and wr.scale is None


def test_gamma_fit_without_a_maximum_keeps_the_location_at_zero(spark):
    values = np.random.default_rng(5).gamma(0.5, 30.0, 2000) + 0.5
    sample = spark.createDataFrame([("QB", "rushing_yards", float(v)) for v in values], "position string, statistic string, value double")
    fit = fitting.gamma_fit(sample).first()
    assert fit.location_fixed and fit.location == 0 and fit.shape == fit.shape_loc0 and fit.scale == fit.scale_loc0


@pytest.mark.parametrize("shape, location", [(2.5, 3.0), (6.0, 40.0), (30.0, 1.0)])
def test_no_finer_grid_finds_a_better_location(spark, shape, location):
    values = np.random.default_rng(8).gamma(shape, 12.0, 400).round(1) + location
    sample = spark.createDataFrame([("TE", "receiving_yards", float(v)) for v in values], "position string, statistic string, value double")
    fit = fitting.gamma_fit(sample).first()
    span = values.mean() - values.min()
    places = values.min() - span * np.geomspace(fitting.LOCATION_GRID[0], fitting.LOCATION_GRID[-1], 480)[10:]
    y = values[None, :] - places[:, None]
    mean, logs = y.mean(1), np.log(y).sum(1)
    shapes = np.geomspace(0.1, 1e6, 3000)
    constant = np.array([math.lgamma(k) for k in shapes])
    finer = (shapes - 1) * logs[:, None] - len(values) * (shapes + shapes * np.log(mean[:, None] / shapes) + constant)
    assert not fit.location_fixed and fit.loglik >= finer.max() - 1e-6


def test_normal_fit_is_population_moments(spark):
    # Made-up weekly rows for the test.
    rows = [(1, "QB", 30, 250.0), (2, "QB", 30, 300.0), (3, "QB", 9, 400.0), (4, "QB", 25, 0.0), (5, "RB", 30, 100.0)]
    weekly = spark.createDataFrame(rows, "player_id int, position string, attempts int, passing_yards double")
    r = fitting.normal_fit(weekly).first()
    assert r.n == 2 and r.mu == pytest.approx(275.0) and r.sigma == pytest.approx(25.0)
