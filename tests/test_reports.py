"""Price history, hit rates, feed health and the game projection on small rows that the tests build."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from propcast.plans import forecast, history, ingest

PRICE = "offer_eventId string, subcategory_name string, offer_label string, outcome_label string, participant_name string, outcome_line double, outcome_oddsAmerican string, timestamp timestamp_ntz"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 10, 1, 12) + dt.timedelta(minutes=minute)


def test_prices_are_condensed_to_stretches(spark):
    polls = [(0, "-110"), (1, "-110"), (1, "-110"), (2, "+100"), (2, "-105"), (5, "100"), (6, "−110"), (7, "EVEN"), (8, "0"), (9, "-110"), (10, "+120")]
    rows = [("e", "m", "l", "Over", "p", line, price, at(m)) for line in (None, 2.5) for m, price in polls]
    rows += [("e", "m", "l", "Under", "p", 2.5, None, at(3)), ("e", "m", "l", "Under", "p", 2.5, "-120", at(4))]
    random.Random(1).shuffle(rows)
    got = {tuple(r)[3:] for r in history.price_stretches(spark.createDataFrame(rows, PRICE)).collect()}
    stretches = [(-110, 0, 2, 2), (100, 2, 6, 2), (-110, 6, 10, 2), (120, 10, None, 1)]
    expected = {("Over", "p", line, price, at(a), None if b is None else at(b), n) for line in (None, 2.5) for price, a, b, n in stretches}
    assert got == expected | {("Under", "p", 2.5, -120, at(4), None, 1)}


def test_hit_rates_count_games_once(spark):
    prices = [("Al B", "Receptions", 4.5, -110, -110), ("Al B", "TD Scorer", 0.5, 200, -200), ("No One", "Receptions", 1.5, 100, -120), ("Al B", "FG Made", 1.5, 100, 100)]
    prices = spark.createDataFrame([(*p, at(0)) for p in prices], "participant_name string, subcategory_name string, outcome_line double, over_odds int, under_odds int, timestamp timestamp_ntz")
    positions = spark.createDataFrame([("Al B", "Al Bee", "WR"), ("No One", "No One", None)], "participant_name string, resolved_name string, position string")
    columns = ["receptions", "rushing_tds", "receiving_tds", "passing_tds", "interceptions", "rushing_yards", "receiving_yards", "passing_yards"]
    game = lambda player, week, name, position, *values: (player, 2020, week, name, position, *(list(values) + [None] * 8)[:8])
    games = [game(1, 1, "Al Bee", "WR", 5, 0, 1), game(1, 1, "Al Bee", "WR", 5, 0, 1), game(1, 2, "Al Bee", "WR", 4, None, 1), game(1, 3, "Al Bee", "WR", None, 0, 0)]
    games += [game(2, 1, "Al Bee", "WR", 9, 1, 1), game(3, 1, "Al Bee", "QB", 9, 9, 9), game(4, 1, "No One", None, 9)]
    schema = "player_id long, season int, week int, player_display_name string, position string, " + ", ".join(f"{c} double" for c in columns)
    stats = spark.createDataFrame([tuple(float(v) if i > 4 and v is not None else v for i, v in enumerate(g)) for g in games], schema)
    got = {(r.participant_name, r.subcategory_name): r for r in history.hit_rates(prices, positions, stats).collect()}
    assert {k: (r.games, r.overs, r.hit_rate) for k, r in got.items()} == {
        ("Al B", "Receptions"): (3, 2, pytest.approx(2 / 3)),
        ("Al B", "TD Scorer"): (3, 2, pytest.approx(2 / 3)),
        ("No One", "Receptions"): (0, 0, None),
    }
    assert got["Al B", "Receptions"].edge == pytest.approx(2 / 3 - 0.5) and got["No One", "Receptions"].edge is None


def test_feed_report(spark):
    good = json.dumps({"eventGroup": {}})
    stamps = ["20241001235900", "20241001230000", "20241002000100", "20241005000000", "20241005000000"]
    files = [(f"goals_{s}{'b' * i}.json", "goals", good) for i, s in enumerate(stamps)]
    files += [("goals_20250101000000.json", "goals", "cut"), ("goals_none.json", "goals", good), ("other_20241001000000.json", "other", good)]
    payloads = spark.createDataFrame([(*f, at(0)) for f in files], "file_name string, feed string, body string, landed_at timestamp_ntz")
    digest = ingest.stored_changes(payloads, spark.createDataFrame([], "path string, etag string")).first().digest
    stored = [(f"raw/goals/{files[0][0]}", f'"{digest}"'), (f"raw/goals/{files[1][0]}", "different")]
    routes = [("League", "goals", "x", "weekly"), ("League", "player-stats", "yards", "season"), ("Other", "never", "x", "weekly")]
    routes = spark.createDataFrame(routes, "group_name string, category_name string, subcategory_name string, horizon string")
    got = {r.feed: tuple(r)[1:] for r in ingest.feed_report(payloads, spark.createDataFrame(stored, "path string, etag string"), routes, "League").collect()}
    assert got == {
        "goals": (True, 7, 1, 5, 1, dt.datetime(2024, 10, 5), 3 * 86400 - 60),
        "season-yards": (True, 0, 0, 0, 0, None, None),
        "other": (False, 1, 0, 1, 0, dt.datetime(2024, 10, 1), None),
    }


def season_games(seed: int = 1, seasons=range(2019, 2023)) -> list[tuple]:
    """Made-up games of players who differ in strength."""
    rng = np.random.default_rng(seed)
    strength = {p: rng.gamma(2, 5) for p in range(40)}
    return [(p, ("QB", "WR", None)[p % 3], s, w, round(float(rng.gamma(2, strength[p] / 2)), 2)) for p in strength for s in seasons for w in range(1, 13) if rng.random() < 0.8]


def projected(spark, games):
    rows = forecast.project_newest_season(spark.createDataFrame(games, "player_id long, position string, season int, week int, fpts double")).collect()
    return {(r.player_id, r.season, r.week): (r.actual_points, r.predicted_points) for r in rows}


def test_projection_beats_the_mean_and_never_sees_the_future(spark):
    games = season_games()
    got = projected(spark, games)
    assert got.keys() == {(p, s, w) for p, _, s, w, _ in games if s == 2022}
    actual, predicted = np.array(list(got.values())).T
    usual = np.mean([f for *_, s, _, f in games if s < 2022])
    assert np.sqrt(np.mean((actual - predicted) ** 2)) < 0.95 * np.sqrt(np.mean((actual - usual) ** 2))
    changed = [(p, position, s, w, f + 50 if (s, w) >= (2022, 6) else f) for p, position, s, w, f in games]
    again = projected(spark, changed)
    assert all(again[k][1] == pytest.approx(v[1]) for k, v in got.items() if k[2] <= 6)
    assert any(abs(again[k][1] - v[1]) > 1 for k, v in got.items() if k[2] > 6)


def test_one_season_gives_no_projection(spark):
    assert projected(spark, season_games(seasons=[2022])) == {} == projected(spark, [])
    two = projected(spark, season_games(seasons=[2021, 2022]))
    assert two and all(p is not None and np.isfinite(p) for _, p in two.values())
