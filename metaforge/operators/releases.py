"""Release calendar: load, earliest release, and as-of tagging of tournaments.

The calendar is a hand-typed sheet: codes may be padded, counts may read ``TBA``,
dates are day-first and sometimes impossible, and a code may be typed twice (the
later row is the correction).

Tagging is an as-of join: the release in force at a tournament is the latest one
released on or before its date (from midnight). Releases become ``[from, to)``
validity intervals, and each interval is listed under every calendar month it
covers, so tournaments meet their interval through an equi-join on the month plus
a range check, never a cartesian product. The interval table grows with the
calendar, not with the number of tournaments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaforge.functions.casts import day_first_date, digits_int, month_start
from metaforge.functions.text import strip_space

PROMO_CODE = "P-A"

def _sheet_rules():
    """Validity rules of a sheet row, in the order they are reported."""
    return [
        ("null_code", F.col("Code_extension").isNull()),
        ("bad_card_count", digits_int("Nb_carte").isNull()),
        ("bad_date", day_first_date("Date").isNull()),
    ]


def _reason():
    expr = None
    for name, cond in _sheet_rules():
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def release_rejects(sheet: DataFrame) -> DataFrame:
    """Sheet rows skipped by the load, with their ``row_no`` and the first failing rule."""
    return sheet.select("row_no", _reason().alias("reason")).where(F.col("reason").isNotNull())


def load_releases(sheet: DataFrame) -> DataFrame:
    """One row per release code from the valid sheet rows; the greatest row_no wins."""
    valid = sheet.where(_reason().isNull()).select(
        "row_no",
        strip_space("Code_extension").alias("extension_code"),
        F.struct(
            strip_space("Extension").alias("extension_name"),
            digits_int("Nb_carte").alias("extension_nb_card"),
            day_first_date("Date").alias("extension_date_sortie"),
        ).alias("v"),
    )
    return (
        valid.groupBy("extension_code")
        .agg(F.max_by("v", "row_no").alias("v"))
        .select("extension_code", "v.extension_name", "v.extension_nb_card", "v.extension_date_sortie")
    )


def _non_promo(releases: DataFrame) -> DataFrame:
    return releases.where(F.col("extension_code") != PROMO_CODE)


def earliest_release(releases: DataFrame) -> DataFrame:
    """The first non-promo release; on a shared date the greatest code. No row when none."""
    order = F.struct(
        (-F.datediff("extension_date_sortie", F.lit("1970-01-01").cast("date"))).alias("d"),
        F.col("extension_code").alias("c"),
    )
    return (
        _non_promo(releases)
        .groupBy()
        .agg(F.max_by(F.struct("extension_code", "extension_date_sortie"), order).alias("v"))
        .select("v.extension_code", "v.extension_date_sortie")
        .where(F.col("extension_code").isNotNull())
    )


def release_intervals(releases: DataFrame) -> DataFrame:
    """``[valid_from, valid_to)`` per non-promo release date (greatest code on a shared
    date); the last interval is open."""
    per_day = (
        _non_promo(releases)
        .where(F.col("extension_date_sortie").isNotNull())
        .groupBy(F.col("extension_date_sortie").alias("valid_from"))
        .agg(F.max("extension_code").alias("code"))
    )
    return per_day.withColumn("valid_to", F.lead("valid_from").over(Window.orderBy("valid_from")))


def release_asof(tournaments: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``last_extension`` to tournaments: the code of the release in force on
    ``tournament_date``; a null date, or one before every release, gets the earliest."""
    iv = release_intervals(releases)
    last_day = tournaments.select(F.max(F.col("tournament_date").cast("date"))).scalar()
    end_month = F.when(
        F.col("valid_to").isNotNull(), month_start(F.date_sub("valid_to", 1))
    ).otherwise(month_start(F.greatest(F.coalesce(last_day, F.col("valid_from")), F.col("valid_from"))))
    months = iv.select(
        "code",
        F.col("valid_from").cast("timestamp_ntz").alias("ts_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("ts_to"),
        F.explode(
            F.sequence(month_start("valid_from"), F.greatest(end_month, month_start("valid_from")), F.expr("INTERVAL 1 MONTH"))
        ).alias("_month"),
    )
    fallback = earliest_release(releases).select("extension_code").scalar()
    ts = F.col("tournament_date")
    t = tournaments.withColumn("_month", month_start(ts))
    cond = (
        (t["_month"] == months["_month"])
        & (ts >= months["ts_from"])
        & (months["ts_to"].isNull() | (ts < months["ts_to"]))
    )
    return (
        t.join(months, cond, "left")
        .withColumn("last_extension", F.coalesce(F.col("code"), fallback))
        .drop("_month", "code", "ts_from", "ts_to")
    )
