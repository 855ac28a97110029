"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations.

A source's weight gives its share of the mix.  Every document first gets the
whole copies that its source's target implies.  The rest of the target is filled
by a sample without replacement: documents are ranked by their random odds
divided by their inclusion odds and taken in that order until the words that are
still wanted are reached, so the sample has a fixed size in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propcast.llm.stored import kept
from propcast.llm.texts import WORD

#: Slices of the ranking of one source; only one of them is cut inside.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, most: float) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per source (``source``, ``source_size``).  The weights
    are dealt in turn to the sources in code-point order, NULL last.  The mix
    holds ``budget`` times all words, shared by weight.  No source gives more than
    ``most`` times its own words; what it cannot give is shared again among the
    others.  That level is found at once: in the order of limit per weight, the
    sources before some point are at their limit and the others share what is
    left by weight.
    """
    everywhere = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    dealt = sizes.select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double").alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("limit"),
        (F.sum("source_size").over(everywhere) * F.lit(float(budget))).alias("wanted"),
    )
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0))) / (
        F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))
    )
    ranked = dealt.withColumn("limit_per_weight", F.col("limit") / F.col("weight")).withColumn("level", level)
    open_level = F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level"))).over(everywhere)
    share = F.col("weight") * open_level
    return ranked.select("source", "source_size", F.coalesce(F.least(share, F.col("limit")), F.col("limit")).alias("target"))


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    budget: float = 1.5,
    most: float = 2.0,
    preference: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``size`` (words), ``source_size``, ``target`` (words wanted
    from the source), ``copies`` and ``taken`` (words taken, copies counted), one
    row per row of ``docs``.  ``preference`` multiplies a document's inclusion
    odds.  The draw depends on the key and ``seed`` only, so reruns agree; rows
    that share a key share its random number and are ordered by size.  Documents
    without words have size 0 and add nothing.  NULL is a source of its own.
    """
    number = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52))
    rows = kept(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            ((number + 0.5) / float(1 << 52)).alias("draw"),
            (preference if preference is not None else F.lit(1.0)).cast("double").alias("preference"),
    )
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = targets.withColumn("whole", F.floor(expected)).select(
        F.col("source").alias("of_source"),
        "source_size",
        "target",
        "whole",
        (expected - F.col("whole")).alias("inclusion"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"),
    )
    random_odds = F.col("draw") / (1 - F.col("draw"))
    inclusion_odds = F.col("preference") * F.col("inclusion") / (1 - F.col("inclusion"))
    rank = F.when(inclusion_odds > 0, random_odds / inclusion_odds)
    ranked = rows.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("rank", rank)
    sliced = ranked.withColumn("slice", F.coalesce(F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES), F.lit(SLICES)))
    before = Window.partitionBy("of_source").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"))
        .agg(F.sum("size").alias("slice_size"))
        .select("of_source", "of_slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("before"))
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("rank", "size", "key").rowsBetween(Window.unboundedPreceding, -1)
    running = F.col("before") + F.coalesce(F.sum("size").over(in_slice), F.lit(0))
    drawn = F.col("rank").isNotNull() & (running + F.col("size") / 2 <= F.col("rest"))
    return (
        sliced.drop("of_source")
        .join(slices, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("copies", (F.col("whole") + drawn.cast("int")).cast("int"))
        .select(F.col("key").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
    )
