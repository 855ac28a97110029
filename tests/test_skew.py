"""Counts per key when most rows share one."""

from collections import Counter

from pyspark.sql import functions as F

from propcast.operators.skew import with_key_counts


def test_counts_with_a_key_that_most_rows_have(spark):
    keys = ["hot"] * 9000 + [None] * 5 + [f"k{i % 700}" for i in range(1000)]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string").repartition(8)
    got = with_key_counts(rows, "key", "n")
    expected = Counter(k for k in keys if k is not None)
    assert {r.id: r.n for r in got.collect()} == {i: expected.get(k) for i, k in enumerate(keys)}
    sizes = sorted(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect())
    assert sizes[-1] < 0.5 * len(keys)


def test_counts_of_nothing(spark):
    assert with_key_counts(spark.createDataFrame([], "id long, key string"), "key").count() == 0
