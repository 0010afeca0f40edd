"""Key-based merge of a table with new rows (insert or overwrite, keep the rest)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert_by_key(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``existing`` with the same key entirely; new
    keys are inserted; other existing rows stay. Idempotent for the same ``new``.
    Written as an anti join plus union, so it needs no table format with MERGE."""
    kept = existing.join(new.select(*keys), keys, "left_anti")
    return kept.unionByName(new.select(*existing.columns))
