"""Shards of equal size, whatever the keys, that keep most rows when shards are added."""

from collections import Counter, defaultdict

import pytest
from metaforge.llm.shards import deal_out, deal_to_shards
from pyspark.sql import functions as F


def test_full_shards_pass_rows_on_clockwise():
    runs = deal_out([5, 0, 4, 1], [0, 1, 0, 2], [4, 3, 3])
    assert runs == [(0, 0, 4, 0, 0), (0, 4, 5, 1, 0), (2, 0, 3, 2, 0), (2, 3, 4, 1, 1), (3, 0, 1, 1, 2)]


@pytest.mark.parametrize("rows, shards", [(0, 3), (1, 3), (1000, 7), (1001, 24)])
def test_shards_are_equal_and_gapless(spark, rows, shards):
    df = spark.range(rows).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), F.lit("x").alias("slot"), F.lit(1).alias("_first_seen"))
    found = deal_to_shards(df, "key", shards).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    sizes = [len(slots[shard]) for shard in range(shards)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1 and max(slots, default=0) < shards
    assert all(sorted(at) == list(range(len(at))) for at in slots.values())
    assert Counter(r.key for r in found) == Counter(r.key for r in df.collect())


def test_few_rows_move_to_a_new_shard(spark):
    df = spark.range(20_000).withColumnRenamed("id", "key")
    before = deal_to_shards(df, "key", 24, slack=0.05)
    assert before.repartition(5).groupBy("shard").count().agg(F.max("count")).first()[0] <= 20_000 / 24 * 1.05 + 1
    assert sorted(before.collect()) == sorted(deal_to_shards(df.repartition(9), "key", 24, slack=0.05).collect())
    after = deal_to_shards(df, "key", 25, slack=0.05).withColumnRenamed("shard", "now")
    assert before.join(after, "key").where("shard <> now").count() < 20_000 * 0.15
