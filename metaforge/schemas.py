"""Declared schemas of the inputs and warehouse tables (Spark DDL strings)."""

DECK_LINE = "STRUCT<type: STRING, url: STRING, name: STRING, count: STRING>"
PLAYER_ENTRY = (
    "STRUCT<id: STRING, name: STRING, placing: STRING, country: STRING, "
    f"decklist: ARRAY<{DECK_LINE}>>"
)
MATCH_RESULT = "STRUCT<player_id: STRING, score: STRING>"
MATCH = f"STRUCT<match_results: ARRAY<{MATCH_RESULT}>>"

# One tournament document: header fields as text, standings and matches nested.
DOCUMENT_FIELDS = (
    "id STRING, name STRING, date STRING, organizer STRING, format STRING, nb_players STRING, "
    f"players ARRAY<{PLAYER_ENTRY}>, matches ARRAY<{MATCH}>"
)
DOCUMENT_COLUMNS = ["id", "name", "date", "organizer", "format", "nb_players", "players", "matches"]

RELEASE_SHEET = "row_no INT, Code_extension STRING, Extension STRING, Nb_carte STRING, Date STRING"
PAGES = "url STRING, html STRING"

EXTENSION = "extension_code STRING, extension_name STRING, extension_nb_card INT, extension_date_sortie DATE"
TOURNAMENT = (
    "tournament_id STRING, tournament_name STRING, tournament_date TIMESTAMP_NTZ, "
    "tournament_organizer STRING, tournament_format STRING, tournament_nb_player INT, last_extension STRING"
)
DECK_COUNTERS = (
    "deck_name STRING, best_counter STRING, best_counter_winrate DOUBLE, nb_match BIGINT, "
    "nb_victoire BIGINT, nb_defaites BIGINT"
)
