"""Past games, stored queries and game states on small rows that the tests build."""

import json
import math

import pytest

from propcast.plans import history
from propcast.sources import payloads as P


def test_game_points(spark):
    columns = "rushing_tds receiving_tds receptions passing_tds interceptions rushing_yards receiving_yards passing_yards"
    schema = "player_id long, player_display_name string, position string, season int, week int, season_type string, "
    schema += ", ".join(f"{c} double" for c in columns.split())
    rows = [
        (1, "A", "RB", 2020, 1, "REG", 1.0, 1.0, 3.0, 0.0, 0.0, 101.0, 100.0, None),
        (1, "A", "RB", 2020, 1, "REG", 1.0, 1.0, 3.0, 0.0, 0.0, 101.0, 100.0, None),
        (2, "B", None, 2020, 1, "REG", None, None, None, 2.0, 3.0, -4.0, None, 301.0),
    ]
    got = {r.player_id: r.fpts for r in history.game_points(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: pytest.approx(12 + 3 + 20.1 + 3), 2: pytest.approx(8 - 3 - 0.4 + 12.04 + 3)}


def test_stored_values_are_summed(spark, sf0001):
    values = [r.value for r in spark.read.parquet(f"{sf0001}/events.parquet").select("value").collect() if r.value is not None]
    got = history.scaled_sum(spark, sf0001).first().sum_values
    assert got == pytest.approx(1.1 * math.fsum(values), rel=1e-6)


def test_overview_counts_every_offer(spark, sf0001):
    rows = history.market_overview(spark, sf0001).collect()
    assert sum(r.offers for r in rows) == spark.read.parquet(f"{sf0001}/price_offers.parquet").count()


def test_game_status_takes_the_newest_appearance(spark):
    def body(*events):
        return json.dumps({"eventGroup": {"events": list(events)}})

    old = {"eventId": 5, "name": "old", "team1": {"name": "X"}, "eventStatus": {"minute": 1}}
    new = {"eventId": "5", "name": "new", "eventStatus": {"minute": 3.0, "second": "2.5", "isClockRunning": True}}
    rows = [("a_20240902000000.json", "a", body(old, new)), ("b_20240901000000.json", "b", body(old, {"name": "no id"}))]
    rows.append(("season-x_20240909000000.json", "season-x", body(old)))
    got = P.game_status(P.parsed_only(spark.createDataFrame(rows, "file_name string, feed string, body string"))).collect()
    assert [tuple(r) for r in got] == [("5", "new", None, None, None, None, 3, None, True, 2, "a_20240902000000.json")]


def test_price_history_shuffles_its_polls_once(spark):
    schema = "offer_eventId string, subcategory_name string, offer_label string, outcome_label string, participant_name string, "
    polls = spark.createDataFrame([], schema + "outcome_line double, outcome_oddsAmerican string, timestamp timestamp_ntz")
    plan = history.price_stretches(polls)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") > plan.rindex("HashAggregate")
