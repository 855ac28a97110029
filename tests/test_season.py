"""Season chain against a plain-Python restatement of the price extraction."""

import os
import re

import numpy as np
import pytest

import brute
from propcast.functions import solvers as S
from propcast.plans import season

WEIGHTS = {
    "passing-yards": (0.04, 0.04, 0.04), "passing-tds": (4, 4, 4), "rushing-yards": (0.1, 0.1, 0.1),
    "rushing-tds": (6, 6, 6), "receiving-yards": (0.1, 0.1, 0.1), "receiving-tds": (6, 6, 6),
    "receptions": (1, 0.5, 0), "qb-ints": (-1, -1, -1),
}
POISSON = {"passing-tds", "rushing-tds", "receiving-tds", "qb-ints"}


def odds(t):
    if t is None:
        return None
    t = str(t).strip().replace("−", "-")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def decimal_odds(o):
    """Decimal odds of an American price."""
    return 1 + o / 100 if o > 0 else 1 + 100 / abs(o)


def expected_means(payloads):
    newest = {}
    for f, name, body in zip(payloads.feed, payloads.file_name, payloads.body):
        if f.startswith("season-") and brute.load(body) is not None:
            s = brute.stamp_of(name)
            if f not in newest or s > newest[f][0]:
                newest[f] = (s, name, body)
    first = {}
    for _s, fname, body in newest.values():
        doc = brute.load(body)
        events = {}
        for e in doc["eventGroup"].get("events") or []:
            if e and e.get("eventId") is not None:
                events.setdefault(brute.as_text(e["eventId"]), e.get("name"))
        for k, (_c, d, o) in enumerate(brute.iter_offers(doc)):
            ev = brute.as_text(o.get("eventId"))
            if ev not in events:
                continue
            outs = o.get("outcomes") or []
            over = next((x for x in outs if (x.get("label") or "").startswith("Over ")), None)
            under = next((x for x in outs if (x.get("label") or "").startswith("Under ")), None)
            try:
                line = float(over["label"][5:]) if over else None
            except ValueError:
                line = None
            key = (events[ev], d.get("name"))
            cand = ((k, fname), line, odds(over and over.get("oddsAmerican")), odds(under and under.get("oddsAmerican")))
            if key not in first or cand[0] < first[key][0]:
                first[key] = cand
    out = {}
    for (name, market), (_k, line, o, u) in first.items():
        if market not in WEIGHTS:
            continue
        if None in (line, o, u) or 0 in (o, u):
            out[(name, market)] = None
            continue
        pu = (1 / decimal_odds(u)) / (1 / decimal_odds(o) + 1 / decimal_odds(u))
        if market in POISSON:
            m = S.poisson_rate(np.array([line]), np.array([pu]), 50.0)[0]
        else:
            m = line - 0.25 * line * S.normal_quantile(np.array([pu]))[0]
        out[(name, market)] = None if np.isnan(m) else float(m)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_means_and_totals(spark, data_dir):
    payloads = spark.read.parquet(f"{data_dir}/snapshot_payloads.parquet").toPandas()
    exp = expected_means(payloads)
    got = {(r["name"], r["market"]): r["mean_outcome"] for r in season.season_market_means(spark, data_dir).collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert (got[k] is None) == (v is None), k
        if v is not None:
            assert got[k] == pytest.approx(v, abs=1e-6), k
    totals = {}
    for (name, market), m in exp.items():
        for system, w in zip(("PPR", "Half PPR", "Standard"), WEIGHTS[market]):
            if m is not None:
                totals.setdefault((name, system), []).append(m * w)
    proj = {(r["name"], r["scoring_system"]): (r["market_count"], r["total_points"])
            for r in season.season_projection(spark, data_dir).collect()}
    assert proj.keys() == totals.keys()
    for k, vals in totals.items():
        assert proj[k][0] == len(vals)
        assert proj[k][1] == pytest.approx(round(sum(vals), 1), abs=0.051)


def test_pivot_and_rollup_agree(spark, data_dir):
    pivot = season.season_pivot(spark, data_dir).toPandas().set_index("name")
    roll = season.season_rollup(spark, data_dir).toPandas()
    for _, r in roll.iterrows():
        for m in WEIGHTS:
            col = m.replace("-", "_")
            assert r[f"has_{col}"] == (not np.isnan(pivot.loc[r["name"], f"{col}_mean"]))
    window = season.player_total_window(spark, data_dir).toPandas()
    sums = window.groupby(["name", "scoring_system"]).weighted_score.sum(min_count=1)
    for _, r in window.iterrows():
        t = sums[(r["name"], r["scoring_system"])]
        assert (np.isnan(t) and np.isnan(r["player_total"])) or r["player_total"] == pytest.approx(t)


def test_season_jobs_read_the_payloads_once(spark, data_dir, capsys):
    for job in (season.season_market_means, season.season_weighted_score, season.player_total_window, season.season_pivot, season.season_rollup):
        job(spark, data_dir).explain()
        assert capsys.readouterr().out.count("FileScan parquet") == 1, job.__name__
