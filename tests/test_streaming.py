"""Streams over a landing folder against the same work done in one batch."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from propcast.plans import weekly
from propcast.sources import payloads as P
from propcast.streaming import jobs
from propcast.tables import read_table


@pytest.fixture(scope="module")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "odd")


def landings(spark, data_dir, parts=3):
    """Payloads in a few landings; each holds new stamps as well as late ones."""
    rows = read_table(spark, data_dir, "snapshot_payloads").select("file_name", "feed", "landed_at", "body")
    stamp = F.regexp_extract("file_name", r"(\d{14})\.json$", 1)
    order = rows.select("file_name", F.ntile(parts).over(Window.orderBy(stamp, "file_name")).alias("part"))
    late = F.when(F.abs(F.hash("file_name")) % 5 == 0, parts).otherwise(F.col("part"))
    dealt = rows.join(order, "file_name").withColumn("part", late).cache()
    return [dealt.where(F.col("part") == p).drop("part") for p in range(1, parts + 1)]


def equal_bags(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restarted_ingest_equals_one_batch(spark, data_dir, tmp_out):
    landing, table, bad, checkpoint = (f"{tmp_out}/{n}" for n in ("landing", "offers", "corrupt", "checkpoint"))
    parsed = P.parse(read_table(spark, data_dir, "snapshot_payloads"))
    for part in landings(spark, data_dir):
        part.write.mode("append").parquet(landing)
        for query in jobs.stream_ingest(spark, landing, table, bad, checkpoint, max_files_per_trigger=3):
            query.awaitTermination()
    assert equal_bags(jobs.read_offers_table(spark, table), P.offers_flatten(parsed.where("parsed")))
    assert spark.read.parquet(bad).count() == parsed.where("not parsed").count() > 0


def test_refreshed_projection_equals_the_batch_projection(spark, data_dir, tmp_out):
    landing, table, out, checkpoint = (f"{tmp_out}/{n}" for n in ("landing", "offers", "published", "checkpoint"))
    others = [read_table(spark, data_dir, n).cache() for n in ("name_aliases", "roster", "player_weekly")]
    read = []

    def project(prices):
        read.append(prices.inputFiles())
        return weekly.project(prices, *others)

    for turn, part in enumerate(landings(spark, data_dir)):
        part.repartition(2).write.mode("append").parquet(landing)
        jobs.stream_projection_refresh(spark, landing, table, out, checkpoint, project, max_files_per_trigger=1 + turn).awaitTermination()
        whole = P.offers_flatten(P.parse(spark.read.schema(jobs.LANDING_SCHEMA).parquet(landing)).where("parsed"))
        got, expected = jobs.latest_publication(spark, out), weekly.project(whole, *others)
        assert got.count() > 0
        rounded = lambda df: df.select(*(F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes))
        assert equal_bags(rounded(got), rounded(expected))
    assert len(read) >= 4 and all("/offers_prices/batch_id=" in f for files in read for f in files)
    jobs.stream_projection_refresh(spark, landing, table, out, checkpoint, project).awaitTermination()
    assert spark.read.parquet(table).count() == whole.count()


def test_state_holds_the_latest_run_only(spark):
    columns = "participant_name string, subcategory_name string, offer_label string, outcome_label string, outcome_line double, outcome_oddsAmerican string, timestamp timestamp_ntz"
    price = lambda name, minute, odds="-110": (name, "Receptions", "x", "Over", 4.5, odds, f"2024-10-01 12:{minute:02d}:00")
    frame = lambda rows: spark.createDataFrame(rows, columns.replace("timestamp_ntz", "string")).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    before = jobs.newest_prices(frame([price("a", 1), price("a", 1), price("b", 10), price("b", 10, "+100")]))
    assert sorted((r.participant_name, r.outcome_oddsAmerican) for r in before.collect()) == [("a", "-110"), ("b", "+100"), ("b", "-110")]
    after = jobs.newest_prices(frame([price("c", 16), price("late", 0)]), before)
    assert sorted(r.participant_name for r in after.collect()) == ["b", "b", "c"]
