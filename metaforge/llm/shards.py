"""Deal rows out to shards of equal size that stay mostly as they are when shards are added.

Shards own points on a ring, many each, and a row's key hashes to a place on it. The row
belongs to the next point clockwise, or if that point's shard is full, to the next one whose
shard has room. How many rows reach each point is counted first; from these counts alone
follows which rows of a point go where, and at which place in the shard. So no task ever
holds a shard, and numbering needs no order over all rows.
"""

from __future__ import annotations

import json
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The ring has two to this power places. Rows of one place are ordered in one task.
PLACE_BITS = 16


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """The points (place, shard) in clockwise order. Those of a shard don't depend on the others."""
    place = lambda name: int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) >> (64 - PLACE_BITS)
    return sorted((place(f"{shard}/{point}"), shard) for shard in range(shards) for point in range(points))


def deal_out(reached: list[int], owners: list[int], rooms: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs of rows (point, first row, row after the last, shard, first slot there).

    ``reached`` says how many rows reach each point first, ``owners`` whose it is and
    ``rooms`` how many rows each shard holds; together they must hold all."""
    runs, taken = [], [0] * len(rooms)
    for point, rows in enumerate(reached):
        first, at = 0, point
        while first < rows:
            shard = owners[at % len(owners)]
            fit = min(rooms[shard] - taken[shard], rows - first)
            if fit > 0:
                runs.append((point, first, first + fit, shard, taken[shard]))
                taken[shard] += fit
                first += fit
            at += 1
    return runs


def deal_to_shards(df: DataFrame, key: str, shards: int, slack: float = 0.0, points: int = 128) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (its place there, gapless from 0) to every row.

    No shard holds more than its equal part of the rows and ``slack`` times that. Without slack,
    counts differ by one at most; with it, fewer rows move when the number of shards changes.
    Rows with the same key, null included, are dealt out one by one, in the order of all
    their columns. Columns named shard or slot are replaced. An empty table stays empty."""
    df = df.drop("shard", "slot")
    place = F.shiftrightunsigned(F.xxhash64(key), 64 - PLACE_BITS).cast("int")
    ring = ring_points(shards, points)
    placed = df.withColumn("_place", place)
    counts = dict(placed.groupBy("_place").count().collect())  # at most as many as there are places

    starts, reached, point = {}, [0] * len(ring), 0
    for at in sorted(counts):
        while point < len(ring) and ring[point][0] < at:
            point += 1
        owner = point % len(ring)  # past the last point, the ring begins again
        starts[at] = (owner, reached[owner])
        reached[owner] += counts[at]
    room = max(sum(counts.values()), int(sum(counts.values()) * (1 + slack)))
    rooms = [room // shards + (shard < room % shards) for shard in range(shards)]
    runs = deal_out(reached, [shard for _, shard in ring], rooms)

    def table(rows: list, columns: str) -> DataFrame:
        listed = F.from_json(F.lit(json.dumps([dict(zip(columns.split(), row)) for row in rows])), f"array<struct<{', '.join(f'{c}: long' for c in columns.split())}>>")
        return df.sparkSession.range(1).select(F.inline(listed))

    places = table([(at, *start) for at, start in starts.items()], "_place _point _before")
    dealt = table(runs, "_point _first _end _shard _slot")
    order = Window.partitionBy("_place").orderBy(F.xxhash64(key), *[c for c, t in df.dtypes if not t.startswith(("map", "variant"))])
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1).join(F.broadcast(places), "_place")
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    fits = (ranked["_point"] == dealt["_point"]) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return ranked.join(F.broadcast(dealt), fits).select(
        *[df[c] for c in df.columns], F.col("_shard").cast("int").alias("shard"),
        (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"),
    )
