"""Upsert versions, table append and the alias map round trip."""

import os
import pathlib
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from propcast import session
from propcast.sources.keyed import KeyedTable
from propcast.tables import read_table


SCHEMA = T.StructType().add("k", "string").add("v", "integer").add("batch_id", "integer")


def batches_of(count: int) -> list[list[tuple]]:
    """Changes to a few of 3,000 keys each, with repeated and NULL keys."""
    r = random.Random(1)
    first = [(f"k{i}", i, 1) for i in range(3000)]
    return [first] + [[(r.choice([None, f"k{r.randrange(3000)}", "k1"]), r.randrange(9), n) for _ in range(60)] for n in range(2, count + 1)]


def test_batches_equal_plain_upserts_and_write_little(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], buckets=4)
    assert table.read().count() == 0
    expected = []
    for n, batch in enumerate(batches_of(25), 1):
        changed = {k for k, *_ in batch if k is not None}
        expected = [row for row in expected if row[0] not in changed] + batch
        assert table.apply(spark.createDataFrame(batch, SCHEMA), n)
        if n in (1, 2, 12, 25):
            assert Counter(map(tuple, table.read().collect())) == Counter(expected)
    written = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "t" / "rows")).count()
    assert written < 3 * len(expected)
    again = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"])
    assert not again.apply(spark.createDataFrame(batch, SCHEMA), 25)
    assert Counter(map(tuple, again.read().collect())) == Counter(expected)


def test_overgrown_buckets_are_rewritten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("propcast.sources.keyed.PARTS", 2)
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], buckets=2)
    for n in range(1, 9):
        table.apply(spark.createDataFrame([(f"k{i}", n, n) for i in range(20)] + [(None, n, n)], SCHEMA), n)
        assert all(len(parts) <= 3 for parts in table.state["parts"].values())
    rows = table.read().collect()
    assert sorted(r.k for r in rows if r.k) == sorted(f"k{i}" for i in range(20)) and {r.v for r in rows if r.k} == {8}
    assert sorted(r.v for r in rows if not r.k) == list(range(1, 9))


def test_an_unfinished_batch_changes_nothing(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], buckets=2)
    table.apply(spark.createDataFrame([("a", 1, 1)], SCHEMA), 1)
    with monkeypatch.context() as broken:
        broken.setattr("propcast.sources.keyed.write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"]).apply(spark.createDataFrame([("a", 2, 2)], SCHEMA), 2)
    again = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"])
    assert [r.v for r in again.read().collect()] == [1]
    assert again.apply(spark.createDataFrame([("a", 3, 2)], SCHEMA), 2) and [r.v for r in again.read().collect()] == [3]
    assert again.apply(spark.createDataFrame([], SCHEMA), 3) and [r.v for r in again.read().collect()] == [3]


def test_sql_over_stored_tables(spark):
    from propcast.tables import sql_query

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    data_dir = os.path.join(root, "sf0.01")
    n = sql_query(spark, data_dir, "SELECT count(*) FROM roster WHERE position = :pos", {"pos": "QB"}).first()[0]
    expected = spark.read.parquet(f"{data_dir}/roster.parquet").where("position = 'QB'").count()
    assert n == expected


def _part_files(path):
    """Numbers of the tasks that wrote the files below a folder."""
    return {f.name.split("-")[1] for f in pathlib.Path(path).rglob("part-*")}


def test_listing_limit_lasts_only_for_the_block(spark):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    with session.few_listing_tasks(spark):
        assert int(spark.conf.get(name)) == 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(name) == before


def test_shuffles_begin_with_more_partitions_for_larger_tables(spark, tmp_out, monkeypatch):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.range(10_000).write.parquet(f"{tmp_out}/ids.parquet")
    monkeypatch.setattr(session, "STORED_PER_PARTITION", 1000)
    try:
        assert read_table(spark, tmp_out, "ids").count() == 10_000
        assert int(spark.conf.get(name)) > 30
    finally:
        spark.conf.unset(name)
