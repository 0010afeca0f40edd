"""Mix the sources of a corpus to target weights.

Every source's texts are laid end to end, in a seeded order, as blocks of equally many
words. The method of Sainte-Laguë allots blocks to sources, and each source's blocks to
its shards, always to the highest quotient of weight and odd number; that gives whole
block quotas that add up. Each shard then takes its quota as a run of blocks from a
seeded start, going round as often as the quota asks, so few documents are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Words in a block. Each source's share is right to about a block for each of its shards.
BLOCK_WORDS = 32

#: Words that a shard holds on average; a shard of one source is ordered in one task.
SHARD_WORDS = 1_000_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, within: list[str], key: list[str], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: the party's share of ``seats`` by highest quotients weight / (2 n + 1).

    ``parties`` has one row per ``within`` and ``key``; ``seats`` is the same for all
    rows of a group. Shares rounded at the mean divisor miss the seats by at most half
    a seat a party, so only the few quotients near the border are ranked. A group
    without any weight gets no seats. Equal quotients go by ``key``.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    total = F.sum(weight).over(group)
    rounded = F.coalesce(F.floor(F.col(weight) * F.col(seats) / F.nullif(total, F.lit(0)) + 0.5), F.lit(0))
    df = parties.withColumns({"_first": rounded, "_total": total, "_parties": F.count(F.lit(1)).over(group)})
    df = df.withColumn("_open", F.when(F.col("_total") > 0, F.col(seats) - F.sum("_first").over(group)).otherwise(0))
    near = F.ceil((F.abs("_open") + F.col("_parties")) * F.col(weight) / F.nullif("_total", F.lit(0))) + 1
    df = df.withColumn("_step", F.explode(F.sequence(F.lit(0), F.coalesce(near, F.lit(0)).cast("int"))))
    adding = F.col("_open") > 0
    odd = F.when(adding, 2 * (F.col("_first") + F.col("_step")) + 1).otherwise(2 * (F.col("_first") - F.col("_step")) - 1)
    quotient = F.when(odd > 0, F.col(weight) / odd)
    order = F.when(adding, -quotient).otherwise(quotient)
    rank = F.row_number().over(group.orderBy(order.asc_nulls_last(), *key))
    moved = F.when(quotient.isNotNull() & (rank <= F.abs("_open")), F.signum("_open")).otherwise(0)
    kept = [F.first(c).alias(c) for c in parties.columns if c not in (*within, *key)]
    moves = df.withColumn("_moved", moved).groupBy(*within, *key)
    return moves.agg(*kept, (F.first("_first") + F.sum("_moved")).cast("long").alias("quota"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of sources with their ``source_size``.

    Sources in code-point order, null last, have the ``weights`` in turn and divide
    ``share`` times all words by them. No target exceeds ``most`` times its source's
    size; what is left over goes to the others by weight. The words per unit of weight
    at which that balances are the largest that any source gives when all sources with
    less room for their weight are full.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    df = sizes.withColumn("_weight", weight).withColumn("_room", F.col("source_size") * float(most))
    fullest = everything.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last())
    full_room = F.coalesce(F.sum("_room").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * float(min(share, most))
    df = df.withColumn("_level", (wanted - full_room) / open_weight)
    level = F.max("_level").over(everything)
    return df.withColumn("target", F.least("_room", level * F.col("_weight"))).drop("_weight", "_room", "_level")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float = 1.0,
    most: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Add to every row of ``docs`` (doc_id, source, text) what the mix takes of it.

    New columns: ``size`` in words, ``source_size`` and ``target`` of its source,
    ``taken`` words, ``passes`` (how often the whole text is taken) and ``parts`` (word
    ranges taken once more, at most two). They replace columns of the same names. A null
    text has no words; a null source is a source of its own; repeated rows count each.
    """
    added = ["size", "source_size", "target", "taken", "passes", "parts"]
    docs = docs.drop(*added).withColumn("size", word_count("text"))
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = -(-words // shard_words) or 1
    shard = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)).alias("_shard")

    goals = source_targets(sources, weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    goals = apportion(goals.select("*", key).withColumn("_seats", blocks), [], ["_source"], "target", "_seats")
    goals = goals.select("_source", "source_size", "target", F.col("quota").alias("_seats"))
    cells = docs.groupBy(key, shard).agg(F.sum("size").alias("_words")).join(goals, "_source")
    cells = apportion(cells, ["_source"], ["_shard"], "_words", "_seats").drop("_seats").withColumnRenamed("quota", "_quota")

    cell = Window.partitionBy("_source", "_shard")
    order = cell.orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    df = docs.select("*", key, shard).withColumn("_from", before).join(cells, ["_source", "_shard"])

    there = F.greatest(F.ceil(F.col("_words") / block_words), F.lit(1))
    quota = F.least("_quota", most * there)
    start = F.pmod(F.xxhash64("_source", "_shard", F.lit(seed)), there)
    df = df.withColumns({"passes": F.floor(quota / there).cast("int"), "_start": start, "_there": there})
    end = F.col("_start") + quota % F.col("_there")

    def overlap(first: Column, last: Column) -> Column:
        cut = lambda at: F.least(F.greatest(at * block_words - F.col("_from"), F.lit(0)), "size")
        return F.struct(cut(first).cast("long").alias("start"), cut(last).cast("long").alias("end"))

    runs = F.array(overlap(F.lit(0), end - F.col("_there")), overlap(F.col("_start"), F.least(end, "_there")))
    df = df.withColumn("parts", F.filter(runs, lambda part: part["end"] > part["start"]))
    partly = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    df = df.withColumn("taken", F.col("passes") * F.col("size") + partly)
    return df.select(*docs.columns, *added[1:])


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """One row for each time that the mix takes a document or a part of it.

    Whole texts stay as they are; of a part, the words are joined by single spaces.
    Documents of which nothing is taken, also those without words, are left out.
    """
    whole = F.transform(F.sequence(F.lit(1), F.col("passes")), lambda _: F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    takes = F.concat(F.when(F.col("passes") > 0, whole).otherwise(F.array()), "parts")
    df = mixed.where("taken > 0").withColumn("_take", F.explode(takes))
    first, last = F.col("_take.start"), F.col("_take.end")
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), (first + 1).cast("int"), (last - first).cast("int"))
    text = F.when((first == 0) & (last == F.col("size")), F.col("text")).otherwise(F.array_join(words, " "))
    return df.withColumn("text", text).drop("_take", "size", "source_size", "target", "taken", "passes", "parts")
