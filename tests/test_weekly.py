"""The weekly projection against its own long report, recomputed in pandas,
and the touchdown market against the closed form."""

import math
import os

import numpy as np
import pytest

from pyspark.sql import functions as F

from propcast import rules
from propcast.operators import board
from propcast.plans import weekly


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def best_price(group):
    """The rules of the current price, tried on every pair of an over and an under."""
    overs, unders = (group[group.outcome_label == side] for side in ("Over", "Under"))
    pairs = [
        ((o.outcome_line == u.outcome_line and o.timestamp == u.timestamp, o.timestamp, u.timestamp, -o.outcome_line, o.odds, u.odds), o, u)
        for o in overs.itertuples()
        if o.outcome_line == o.outcome_line
        for u in unders.itertuples()
    ]
    if pairs:
        _, over, under = max(pairs, key=lambda p: p[0])
        return over.outcome_line, over.odds, under.odds, over.timestamp


def test_current_price_is_the_best_pair(spark, data_dir):
    got = weekly.current_price(spark, data_dir).toPandas()
    sides = weekly.market_side_filter(spark, data_dir).distinct().toPandas()
    sides = sides[sides.odds.notna() & (sides.odds != 0) & (sides.participant_name != "")]
    paired = got[got.subcategory_name != "TD Scorer"].set_index(["participant_name", "subcategory_name"])
    expected = {k: best_price(g) for k, g in sides.groupby(["participant_name", "subcategory_name"])}
    expected = {k: v for k, v in expected.items() if v}
    assert {k: tuple(r) for k, r in zip(paired.index, paired.itertuples(index=False, name=None))} == expected
    assert not got.duplicated(["participant_name", "subcategory_name"]).any()


def test_projection_counts_each_market_once(spark, data_dir):
    long = weekly.weekly_long_report(spark, data_dir).toPandas()
    prices = weekly.current_price(spark, data_dir).toPandas()
    long = long.drop_duplicates().merge(prices, on=list(prices.columns))
    proj = weekly.weekly_projection(spark, data_dir).toPandas().set_index(["resolved_name", "position"])
    positioned = long[long.position.notna()]
    assert len(proj) == positioned.groupby(["resolved_name", "position"]).ngroups
    for (name, pos), g in positioned.groupby(["resolved_name", "position"]):
        row = proj.loc[(name, pos)]
        total = g.fpts.sum(min_count=1)
        assert (np.isnan(row.fpts) and np.isnan(total)) or row.fpts == pytest.approx(round(total, 1), abs=0.051)
        assert row.markets == ", ".join(sorted(set(g.subcategory_name)))
        solved = set(g[g.mean_outcome.notna()].subcategory_name)
        assert row.is_complete == set(rules.REQUIRED_MARKETS.get(pos, ["?"])).issubset(solved)
    export = weekly.optimizer_export(spark, data_dir).toPandas()
    assert len(export) == int(proj.is_complete.sum())


def test_touchdown_rows_use_the_closed_form(spark, data_dir):
    long = weekly.weekly_long_report(spark, data_dir).toPandas()
    td = long[(long.subcategory_name == "TD Scorer") & long.over_odds.notna() & (long.over_odds != 0)]
    assert len(td) > 0
    for _, r in td.iterrows():
        mean = -math.log(r.fair_under) * 0.89
        assert r.mean_outcome == pytest.approx(mean, rel=1e-9)
        assert r.fpts == pytest.approx(round(mean * 6, 1), abs=0.051)


def test_written_reports(spark, data_dir):
    from propcast.session import fresh_dir

    paths = weekly.write_weekly_reports(spark, data_dir, fresh_dir(spark, "weekly-reports"))
    export = spark.read.option("header", "true").csv(paths["export"]).toPandas()
    expected = weekly.optimizer_export(spark, data_dir).toPandas()
    assert sorted(export.Name) == sorted(expected.Name)


@pytest.mark.parametrize("pair,expected", [(board.over_under_pair, 1000 * 1000), (board.distinct_pairs, 1000 * 20)])
def test_pairs_of_one_player_are_made_in_many_tasks(spark, pair, expected):
    sides = spark.range(2000).select(
        F.lit("A").alias("participant_name"), F.lit("Receptions").alias("subcategory_name"),
        F.when(F.col("id") % 2 == 0, "Over").otherwise("Under").alias("outcome_label"), (F.col("id") / 4).alias("outcome_line"),
        (F.col("id") % 40).cast("int").alias("odds"), F.timestamp_seconds("id").alias("timestamp"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r["count"] for r in pair(sides).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == expected
    assert max(sizes) < 0.6 * sum(sizes)
