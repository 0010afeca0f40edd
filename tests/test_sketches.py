"""Approximate counts stay close to exact ones."""

from metaforge.operators.sketches import distinct_per_group, heavy_hitters
from pyspark.sql import functions as F


def test_distinct_counts_are_near_and_small_ones_exact(spark):
    sizes = {"a": 40_000, "b": 5_000, "c": 900, "d": 1}
    counts = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    rows = spark.range(80_000).select(F.explode(F.array(*map(F.lit, sizes))).alias("g"), "id")
    rows = rows.select("g", F.concat(F.lit("p"), F.col("id") % counts[F.col("g")]).alias("v"))
    found = {r.g: r.n for r in distinct_per_group(rows, "g", "v").collect()}
    assert all(abs(found[g] - n) <= 0.02 * n for g, n in sizes.items()) and (found["c"], found["d"]) == (900, 1)


def test_heaviest_keys_are_ranked(spark):
    rows = spark.createDataFrame([(k,) for k in "abbcccdd"], "k string")
    assert [tuple(r) for r in heavy_hitters(rows, "k", 3).orderBy("rank").collect()] == [("c", 3, 1, 0), ("b", 2, 2, 0), ("d", 2, 3, 0)]
