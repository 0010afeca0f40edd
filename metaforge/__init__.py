"""Tournament warehouse and metagame analytics on Spark DataFrames.

The package turns landed tournament documents, cached site pages and a hand-typed
release calendar into warehouse tables (tournaments, players, cards, decks, matches)
and answers the metagame question that drives it: for every deck archetype, which
other archetype beats it most reliably.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan and
plan joins and aggregations with partial (map-side) aggregation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
