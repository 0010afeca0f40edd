"""Approximate aggregates for dashboards over very large document sets.

Distinct players per month use HyperLogLog sketches, which are merged map-side, so the
shuffle carries one small sketch per month and partition instead of every (month, player)
pair. Months whose estimate
is small are recounted exactly; those months are small by definition, so the exact
pass is cheap and the published figure is exact below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaforge.sources.tables import written

EXACT_BELOW = 1_000
#: A sketch has two to this power registers, which makes its typical error 0.4 %.
SKETCH_BITS, RELATIVE_ERROR = 16, 0.004


def distinct_per_group(
    rows: DataFrame, group: str, value: str, exact_below: int = EXACT_BELOW
) -> DataFrame:
    """``(group, n)`` with ``n`` the distinct ``value`` count: a sketch estimate, exact
    wherever the estimate falls below ``exact_below`` plus a safety margin."""
    approx = rows.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)).alias("est"))
    margin = int(exact_below * (1 + 6 * RELATIVE_ERROR)) + 1
    small = written(approx.where(F.col("est") < margin).select(group), "small_groups")
    exact = (
        rows.join(small, group, "left_semi")
        .select(group, value)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return (
        approx.join(exact, group, "left")
        .select(group, F.coalesce("exact", "est").cast("long").alias("n"))
    )


def heavy_hitters(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` keys with the most rows: ``(key, lines, rank, error_bound)``.

    Counts are combined map-side before the shuffle, so a key that holds a large
    share of the rows costs one partial count per partition. The counts are exact,
    which meets any error bound (``error_bound`` is 0); the top-k cut is a
    per-partition top-k merged on the driver side of the plan (``TakeOrderedAndProject``).
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.desc("lines"), key).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("lines"), key)))
    return ranked.withColumn("error_bound", F.lit(0).cast("long"))
