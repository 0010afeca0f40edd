"""DuckDB statements stating what the main jobs return, as independent checks.

Each statement reads the stored tables as views named after them (``tourney_docs``,
``card_pages``, ``release_sheet``, ...) and returns the same columns as the Spark job
of the same name. They are written in the plain relational shape of each rule: a
window picks the latest document version, a full outer join builds the head-to-head
table, a ranked window picks the best counter. The Spark jobs use other shapes
(map-side aggregates, inlined final-name sets, a one-pass swap), so agreement
between the two is a real check of both.

The statements are constants assembled from a few shared fragments: the scrub
expression and the common CTEs for current documents, decks, cards, card evolution,
matches and archetypes.
"""

from __future__ import annotations

# ASCII white space as Python's str.strip() sees it: space, tab, newline, vertical tab,
# form feed, carriage return and the separators 0x1c-0x1f.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)"


def _scrub(x: str) -> str:
    return f"trim(regexp_replace({x}, '[^\\x00-\\x7F]', ' ', 'g'), {_WS})"


def _scrub_runs(x: str) -> str:
    return f"trim(regexp_replace({x}, '[^\\x00-\\x7F]+', ' ', 'g'), {_WS})"


def _clean_url(x: str) -> str:
    return f"regexp_replace({x}, '[^\\p{{L}}\\p{{N}}_./:?=&-]', '', 'g')"


def _digits_int(x: str) -> str:
    t = f"trim({x}, {_WS})"
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN try_cast({t} AS INTEGER) END)"


_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$'"


def _iso_timestamp(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, {_ISO}) "
        f"THEN try_cast(substr({x}, 1, 10) || ' ' || substr({x}, 12, 8) AS TIMESTAMP) END)"
    )


CURRENT_DOCS_CTE = """
current_docs AS (
  SELECT * FROM tourney_docs
  WHERE coalesce(id, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_path DESC) = 1
),
all_docs AS (
  SELECT * FROM current_docs
  UNION ALL
  SELECT * FROM tourney_docs WHERE coalesce(id, '') = ''
)"""

TOURNAMENTS_CTE = f"""
tournaments AS (
  SELECT {_scrub('id')} AS tournament_id,
         {_scrub('name')} AS tournament_name,
         {_iso_timestamp('date')} AS tournament_date,
         {_scrub('organizer')} AS tournament_organizer,
         {_scrub('format')} AS tournament_format,
         coalesce({_digits_int('nb_players')}, 0) AS tournament_nb_player
  FROM current_docs
  WHERE {_scrub('id')} <> ''
)"""

CARDS_CTE = f"""
card_lines AS (
  SELECT {_clean_url('l.url')} AS card_id, l.name AS raw_name, l.type AS raw_type,
         d.landed_at, d.file_path, ppos, lpos
  FROM all_docs d,
       unnest(d.players) WITH ORDINALITY AS t(p, ppos),
       unnest(p.decklist) WITH ORDINALITY AS u(l, lpos)
  WHERE coalesce(l.url, '') <> '' AND coalesce(l.name, '') <> '' AND coalesce(l.type, '') <> ''
),
cards AS (
  SELECT card_id, {_scrub('raw_name')} AS card_name, {_scrub('raw_type')} AS card_type
  FROM card_lines
  WHERE card_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY card_id ORDER BY landed_at DESC, file_path DESC, ppos DESC, lpos DESC) = 1
)"""

DECKS_CTE = f"""
deck_entries AS (
  SELECT coalesce({_scrub('p.id')}, '') AS player_id,
         coalesce({_scrub('d.id')}, '') AS tournament_id,
         list_filter(list_transform(p.decklist, lambda l: {_scrub('l.name')}), lambda n: n <> '') AS names,
         d.landed_at, d.file_path, pos
  FROM current_docs d, unnest(d.players) WITH ORDINALITY AS t(p, pos)
),
decks AS (
  SELECT player_id || '_' || tournament_id AS deck_id, player_id, tournament_id,
         array_to_string(list_sort(names), ', ') AS deck_comp
  FROM deck_entries
  WHERE player_id <> '' AND tournament_id <> '' AND len(names) > 0
  QUALIFY row_number() OVER (
    PARTITION BY player_id, tournament_id ORDER BY landed_at DESC, file_path DESC, pos DESC) = 1
)"""

_ROOT = "regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1)"

EVOLVE_CTE = f"""
print_pages AS (
  SELECT url, html, {_ROOT} AS root
  FROM card_pages
  WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+/cards/[^/?#]+/[0-9]+$')
),
type_lines AS (
  SELECT url AS card_id, root,
         regexp_extract(regexp_extract(html, '(?s)<p class="card-text-type">(.*?)</p>', 1), '(?s)Evolves from(.*)', 1) AS said
  FROM print_pages
),
search_links AS (
  SELECT card_id, root || regexp_extract(said, '^[^<]*<a href="([^"]*)"', 1) AS search_url,
         nullif({_scrub_runs("regexp_extract(said, '(?s)<a [^>]*>(.*?)</a>', 1)")}, '') AS link_text
  FROM type_lines
  WHERE regexp_matches(said, '^[^<]*<a href="/cards[?]q=name:')
),
search_prints AS (
  SELECT DISTINCT url AS search_url, root || href AS card_previous_url
  FROM (
    SELECT url, {_ROOT} AS root,
           unnest(regexp_extract_all(html, '<a\\b[^>]*href="(/cards/[A-Za-z0-9]+/[0-9]+[^"]*)"', 1)) AS href
    FROM card_pages
    WHERE contains(url, '?q=name:')
  )
),
creatures AS (SELECT card_id, card_name FROM cards WHERE card_type = 'Cr ature'),
found AS (
  SELECT s.card_id, s.link_text AS card_previous_evolve, p.card_previous_url
  FROM search_links s LEFT JOIN search_prints p ON p.search_url = s.search_url
),
evolve AS (
  SELECT c.card_id, f.card_previous_evolve, f.card_previous_url
  FROM creatures c LEFT JOIN found f ON f.card_id = c.card_id
),
predecessors AS (SELECT DISTINCT card_previous_url AS card_id FROM evolve WHERE card_previous_url IS NOT NULL),
flags AS (
  SELECT DISTINCT e.card_id, CASE WHEN p.card_id IS NULL THEN 1 ELSE 0 END AS card_poke_finale
  FROM evolve e LEFT JOIN predecessors p ON p.card_id = e.card_id
),
final_names AS (
  SELECT DISTINCT c.card_name AS name
  FROM creatures c JOIN flags f ON f.card_id = c.card_id
  WHERE f.card_poke_finale = 1 AND c.card_name IS NOT NULL
)"""

NAMED_DECKS_CTE = """
deck_final_names AS (
  SELECT DISTINCT d.player_id, d.tournament_id, n.name
  FROM decks d, unnest(string_split(d.deck_comp, ', ')) AS n(name)
  WHERE n.name IN (SELECT name FROM final_names)
),
noms AS (
  SELECT player_id, tournament_id, string_agg(name, ', ' ORDER BY name) AS deck_nom
  FROM deck_final_names GROUP BY player_id, tournament_id
),
named_decks AS (
  SELECT d.deck_id, d.player_id, d.tournament_id, d.deck_comp, n.deck_nom
  FROM decks d LEFT JOIN noms n ON n.player_id = d.player_id AND n.tournament_id = d.tournament_id
)"""


def _player(x: str) -> str:
    return f"(CASE WHEN {_scrub(x)} = 'nul' THEN 'joueur_nul' ELSE {_scrub(x)} END)"


MATCHES_CTE = f"""
raw_matches AS (
  SELECT d.file_path, d.landed_at, {_scrub('d.id')} AS tournament_id, mpos, m.match_results AS r
  FROM current_docs d, unnest(d.matches) WITH ORDINALITY AS t(m, mpos)
  WHERE len(m.match_results) = 2
),
sides AS (
  SELECT file_path, landed_at, tournament_id, mpos,
         r[1].player_id AS id1, {_digits_int('r[1].score')} AS s1,
         r[2].player_id AS id2, {_digits_int('r[2].score')} AS s2
  FROM raw_matches
),
match_rows AS (
  SELECT file_path, landed_at, mpos AS match_pos, tournament_id,
         {_player('id1')} AS player1_id, s1 AS player1_score,
         {_player('id2')} AS player2_id, s2 AS player2_score,
         CASE WHEN s1 > s2 THEN {_player('id1')} WHEN s2 > s1 THEN {_player('id2')} END AS match_winner
  FROM sides
  WHERE coalesce(id1, '') <> '' AND coalesce(id2, '') <> '' AND s1 IS NOT NULL AND s2 IS NOT NULL
)"""

WINNERS_LOSERS_CTE = """
decisive AS (
  SELECT tournament_id, match_winner AS winner_id,
         CASE WHEN match_winner = player1_id THEN player2_id ELSE player1_id END AS looser_id
  FROM match_rows
  WHERE match_winner IS NOT NULL AND player1_id <> player2_id
),
winners_losers AS (
  SELECT m.tournament_id, m.winner_id, m.looser_id,
         w.deck_nom AS winner_deck_name, l.deck_nom AS looser_deck_name
  FROM decisive m
  JOIN named_decks w ON w.tournament_id = m.tournament_id AND w.player_id = m.winner_id
  JOIN named_decks l ON l.tournament_id = m.tournament_id AND l.player_id = m.looser_id
),
matchup_wins AS (
  SELECT winner_deck_name, looser_deck_name, count(*) AS wins
  FROM winners_losers
  WHERE winner_deck_name IS NOT NULL AND looser_deck_name IS NOT NULL
    AND winner_deck_name <> looser_deck_name
  GROUP BY winner_deck_name, looser_deck_name
),
head_to_head AS (
  SELECT coalesce(a.winner_deck_name, b.looser_deck_name) AS counter,
         coalesce(a.looser_deck_name, b.winner_deck_name) AS deck_name,
         coalesce(a.wins, 0) AS wins,
         coalesce(b.wins, 0) AS losses,
         coalesce(a.wins, 0) + coalesce(b.wins, 0) AS total_matches
  FROM matchup_wins a
  FULL OUTER JOIN matchup_wins b
    ON a.winner_deck_name = b.looser_deck_name AND a.looser_deck_name = b.winner_deck_name
),
smoothed_winrates AS (
  SELECT counter, deck_name, wins, losses, total_matches,
         CAST((wins + 5) AS DOUBLE) / (total_matches + 10) AS rate
  FROM head_to_head
  WHERE total_matches >= 5 AND wins >= 1
)"""

_METAGAME_CTES = ",".join(
    [CURRENT_DOCS_CTE, CARDS_CTE, DECKS_CTE, EVOLVE_CTE, NAMED_DECKS_CTE, MATCHES_CTE, WINNERS_LOSERS_CTE]
)

BEST_COUNTERS_SQL = f"""
WITH {_METAGAME_CTES}
SELECT deck_name, counter AS best_counter, rate AS best_counter_winrate,
       CAST(total_matches AS BIGINT) AS nb_match, CAST(wins AS BIGINT) AS nb_victoire,
       CAST(losses AS BIGINT) AS nb_defaites
FROM smoothed_winrates
QUALIFY row_number() OVER (PARTITION BY deck_name ORDER BY rate DESC, total_matches DESC, counter) = 1
"""

WINNERS_LOSERS_SQL = f"""
WITH {_METAGAME_CTES}
SELECT tournament_id, winner_id, looser_id, winner_deck_name, looser_deck_name FROM winners_losers
"""

MATCHUP_WINS_SQL = f"""
WITH {_METAGAME_CTES}
SELECT winner_deck_name, looser_deck_name, CAST(wins AS BIGINT) AS wins FROM matchup_wins
"""

HEAD_TO_HEAD_SQL = f"""
WITH {_METAGAME_CTES}
SELECT counter, deck_name, CAST(wins AS BIGINT) AS wins, CAST(losses AS BIGINT) AS losses,
       CAST(total_matches AS BIGINT) AS total_matches
FROM head_to_head
"""

SMOOTHED_WINRATES_SQL = f"""
WITH {_METAGAME_CTES}
SELECT counter, deck_name, CAST(wins AS BIGINT) AS wins, CAST(losses AS BIGINT) AS losses,
       CAST(total_matches AS BIGINT) AS total_matches, rate
FROM smoothed_winrates
"""

DECK_ARCHETYPES_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE, DECKS_CTE, EVOLVE_CTE, NAMED_DECKS_CTE])}
SELECT deck_id, player_id, tournament_id, deck_comp, deck_nom FROM named_decks
"""

FINAL_STAGE_FLAG_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE, EVOLVE_CTE])}
SELECT card_id, card_poke_finale FROM flags
"""

CARD_EVOLUTION_BUILD_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE, EVOLVE_CTE])}
SELECT e.card_id, e.card_previous_evolve, e.card_previous_url, f.card_poke_finale
FROM evolve e JOIN flags f ON f.card_id = e.card_id
"""

CARDS_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE])}
SELECT card_id, card_name, card_type FROM cards
"""

DECK_COMPOSITIONS_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, DECKS_CTE])}
SELECT deck_id, player_id, tournament_id, deck_comp FROM decks
"""

TOURNAMENTS_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, TOURNAMENTS_CTE])}
SELECT * FROM tournaments
"""

ATTENDANCE_SERIES_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, TOURNAMENTS_CTE])}
SELECT tournament_id, tournament_date, tournament_nb_player FROM tournaments
"""

ORGANIZER_ACTIVITY_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, TOURNAMENTS_CTE])}
SELECT tournament_organizer, CAST(date_trunc('month', tournament_date) AS DATE) AS month,
       count(*) AS tournaments, CAST(sum(tournament_nb_player) AS BIGINT) AS players
FROM tournaments
WHERE tournament_date IS NOT NULL
GROUP BY 1, 2
"""

PLAYERS_SQL = f"""
WITH {CURRENT_DOCS_CTE}
SELECT {_scrub('p.id')} AS player_id, {_scrub('p.name')} AS player_name,
       coalesce({_scrub('p.country')}, '') AS player_country
FROM all_docs d, unnest(d.players) WITH ORDINALITY AS t(p, pos)
WHERE coalesce(p.id, '') <> '' AND coalesce(p.name, '') <> ''
QUALIFY row_number() OVER (
  PARTITION BY {_scrub('p.id')} ORDER BY d.landed_at DESC, d.file_path DESC, pos DESC) = 1
"""

MATCHES_SURROGATE_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, MATCHES_CTE])}
SELECT row_number() OVER (ORDER BY landed_at, file_path, match_pos) AS match_id,
       tournament_id, player1_id, player2_id
FROM match_rows
"""

DECK_MATCH_RESULTS_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, MATCHES_CTE])}
SELECT tournament_id, 1 AS match_side, player1_id AS player_id,
       player1_id || '_' || tournament_id AS deck_id,
       CASE WHEN match_winner = player1_id THEN 1 ELSE 0 END AS wins,
       CASE WHEN match_winner IS NULL THEN 1 ELSE 0 END AS draws,
       CASE WHEN match_winner = player2_id THEN 1 ELSE 0 END AS losses
FROM match_rows
UNION ALL
SELECT tournament_id, 2, player2_id, player2_id || '_' || tournament_id,
       CASE WHEN match_winner = player2_id THEN 1 ELSE 0 END,
       CASE WHEN match_winner IS NULL THEN 1 ELSE 0 END,
       CASE WHEN match_winner = player1_id THEN 1 ELSE 0 END
FROM match_rows
"""

ARCHETYPE_SHARE_BY_MONTH_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE, DECKS_CTE, EVOLVE_CTE, NAMED_DECKS_CTE, TOURNAMENTS_CTE])},
monthly AS (
  SELECT CAST(date_trunc('month', t.tournament_date) AS DATE) AS month, d.deck_nom
  FROM named_decks d JOIN tournaments t ON t.tournament_id = d.tournament_id
  WHERE d.deck_nom IS NOT NULL AND t.tournament_date IS NOT NULL
)
SELECT month, deck_nom, count(*) AS decks,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM monthly
GROUP BY month, deck_nom
"""

ARCHETYPE_RECORDS_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE, DECKS_CTE, EVOLVE_CTE, NAMED_DECKS_CTE, MATCHES_CTE])},
side_rows AS (
  SELECT tournament_id, player1_id AS player_id,
         CASE WHEN match_winner = player1_id THEN 1 ELSE 0 END AS wins,
         CASE WHEN match_winner IS NULL THEN 1 ELSE 0 END AS draws,
         CASE WHEN match_winner = player2_id THEN 1 ELSE 0 END AS losses
  FROM match_rows
  UNION ALL
  SELECT tournament_id, player2_id,
         CASE WHEN match_winner = player2_id THEN 1 ELSE 0 END,
         CASE WHEN match_winner IS NULL THEN 1 ELSE 0 END,
         CASE WHEN match_winner = player1_id THEN 1 ELSE 0 END
  FROM match_rows
)
SELECT d.deck_nom, count(*) AS matches, CAST(sum(s.wins) AS BIGINT) AS wins,
       CAST(sum(s.draws) AS BIGINT) AS draws, CAST(sum(s.losses) AS BIGINT) AS losses,
       sum(s.wins) / count(*) AS win_rate
FROM side_rows s
JOIN named_decks d ON d.player_id = s.player_id AND d.tournament_id = s.tournament_id
WHERE d.deck_nom IS NOT NULL
GROUP BY d.deck_nom
"""


def _count_or_one(x: str) -> str:
    return f"(CASE WHEN coalesce({x}, '') = '' THEN 1 WHEN regexp_full_match({x}, '[0-9]+') THEN try_cast({x} AS INTEGER) END)"


DECK_CARDS_CTE = f"""
card_entries AS (
  SELECT coalesce({_scrub('p.id')}, '') AS player_id,
         coalesce({_scrub('d.id')}, '') AS tournament_id,
         d.landed_at, d.file_path, pos,
         list_transform(p.decklist, lambda l, i: struct_pack(
           card_id := {_clean_url('l.url')}, raw_name := l.name,
           n := {_count_or_one('l.count')}, line_pos := i)) AS lines
  FROM current_docs d, unnest(d.players) WITH ORDINALITY AS t(p, pos)
),
latest_lines AS (
  SELECT player_id, tournament_id, lines FROM card_entries
  WHERE player_id <> '' AND tournament_id <> '' AND len(lines) > 0
  QUALIFY row_number() OVER (
    PARTITION BY player_id, tournament_id ORDER BY landed_at DESC, file_path DESC, pos DESC) = 1
),
flat_lines AS (SELECT player_id, tournament_id, unnest(lines) AS l FROM latest_lines),
deck_cards AS (
  SELECT player_id || '_' || tournament_id AS deck_id, player_id, tournament_id, l.card_id AS card_id,
         {_scrub('arg_max(l.raw_name, l.line_pos)')} AS card_name, CAST(max(l.n) AS INTEGER) AS count
  FROM flat_lines
  WHERE coalesce(l.card_id, '') <> '' AND l.n IS NOT NULL
  GROUP BY player_id, tournament_id, l.card_id
)"""

DECK_CARDS_SQL = f"""
WITH {CURRENT_DOCS_CTE}, {DECK_CARDS_CTE}
SELECT * FROM deck_cards
"""

_PARTICIPATIONS_CTE = f"""
part_entries AS (
  SELECT d.file_path, pos,
         coalesce({_scrub('p.id')}, '') AS player_id, coalesce({_scrub('p.name')}, '') AS player_name,
         coalesce({_scrub('d.id')}, '') AS tournament_id, coalesce({_scrub('d.name')}, '') AS tournament_name,
         CASE WHEN regexp_matches(p.placing, '^[0-9]+$') THEN try_cast(p.placing AS INTEGER) END
           AS participation_placing
  FROM current_docs d, unnest(d.players) WITH ORDINALITY AS t(p, pos)
),
participations AS (
  SELECT DISTINCT player_id, player_name, tournament_id, tournament_name, participation_placing
  FROM part_entries
  WHERE player_id <> '' AND tournament_id <> '' AND participation_placing > 0
  QUALIFY row_number() OVER (PARTITION BY file_path, player_id ORDER BY pos) = 1
)"""

_SIDE_ROWS_CTE = """
side_rows AS (
  SELECT tournament_id, player1_id AS player_id,
         CASE WHEN match_winner = player1_id THEN 1 ELSE 0 END AS wins,
         CASE WHEN match_winner IS NULL THEN 1 ELSE 0 END AS draws,
         CASE WHEN match_winner = player2_id THEN 1 ELSE 0 END AS losses
  FROM match_rows
  UNION ALL
  SELECT tournament_id, player2_id,
         CASE WHEN match_winner = player2_id THEN 1 ELSE 0 END,
         CASE WHEN match_winner IS NULL THEN 1 ELSE 0 END,
         CASE WHEN match_winner = player1_id THEN 1 ELSE 0 END
  FROM match_rows
)"""

TOURNAMENT_WINNERS_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE, DECKS_CTE, EVOLVE_CTE, NAMED_DECKS_CTE, _PARTICIPATIONS_CTE])}
SELECT p.tournament_id, p.player_id, n.deck_nom
FROM participations p
LEFT JOIN named_decks n ON n.player_id = p.player_id AND n.tournament_id = p.tournament_id
WHERE p.participation_placing = 1
"""

PLAYER_RECORDS_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, MATCHES_CTE, _PARTICIPATIONS_CTE, _SIDE_ROWS_CTE])},
record AS (
  SELECT player_id, sum(wins) AS wins, sum(draws) AS draws, sum(losses) AS losses
  FROM side_rows GROUP BY player_id
),
best AS (SELECT player_id, min(participation_placing) AS best_placing FROM participations GROUP BY player_id),
entered AS (
  SELECT player_id, count(DISTINCT tournament_id) AS tournaments
  FROM (SELECT player_id, tournament_id FROM participations
        UNION ALL SELECT player_id, tournament_id FROM side_rows)
  GROUP BY player_id
)
SELECT e.player_id, e.tournaments,
       CAST(coalesce(r.wins, 0) AS BIGINT) AS wins, CAST(coalesce(r.draws, 0) AS BIGINT) AS draws,
       CAST(coalesce(r.losses, 0) AS BIGINT) AS losses, b.best_placing
FROM entered e LEFT JOIN record r ON r.player_id = e.player_id LEFT JOIN best b ON b.player_id = e.player_id
"""


def _day_first_date(x: str) -> str:
    t = f"trim({x}, {_WS})"
    pat = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
    ymd = (
        f"printf('%04d-%02d-%02d', CAST(regexp_extract({t}, {pat}, 3) AS INTEGER), "
        f"CAST(regexp_extract({t}, {pat}, 2) AS INTEGER), CAST(regexp_extract({t}, {pat}, 1) AS INTEGER))"
    )
    return f"(CASE WHEN regexp_matches({t}, {pat}) THEN try_cast({ymd} AS DATE) END)"


RELEASES_CTE = f"""
releases AS (
  SELECT trim(Code_extension, {_WS}) AS extension_code, trim(Extension, {_WS}) AS extension_name,
         {_digits_int('Nb_carte')} AS extension_nb_card, {_day_first_date('Date')} AS extension_date_sortie
  FROM release_sheet
  WHERE Code_extension IS NOT NULL AND {_digits_int('Nb_carte')} IS NOT NULL
    AND {_day_first_date('Date')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(Code_extension, {_WS}) ORDER BY row_no DESC) = 1
),
earliest AS (
  SELECT extension_code, extension_date_sortie FROM releases
  WHERE extension_code <> 'P-A'
  ORDER BY extension_date_sortie, extension_code DESC
  LIMIT 1
)"""

RELEASE_CALENDAR_LOAD_SQL = f"""
WITH {RELEASES_CTE}
SELECT extension_code, extension_name, extension_nb_card, extension_date_sortie FROM releases
"""

EARLIEST_RELEASE_SQL = f"""
WITH {RELEASES_CTE}
SELECT extension_code, extension_date_sortie FROM earliest
"""

_ASOF = """
coalesce(
  (SELECT r.extension_code FROM releases r
   WHERE r.extension_code <> 'P-A' AND CAST(r.extension_date_sortie AS TIMESTAMP) <= t.tournament_date
   ORDER BY r.extension_date_sortie DESC, r.extension_code DESC LIMIT 1),
  (SELECT extension_code FROM earliest))"""

RELEASE_ASOF_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, TOURNAMENTS_CTE, RELEASES_CTE])}
SELECT t.tournament_id, t.tournament_date, {_ASOF} AS last_extension
FROM tournaments t
"""

TOURNAMENT_RELEASE_TAGGING_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, TOURNAMENTS_CTE, RELEASES_CTE])}
SELECT t.*, {_ASOF} AS last_extension
FROM tournaments t
"""

CARD_USAGE_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE])},
usage AS (
  SELECT card_id, count(*) AS decks, CAST(sum(count) AS BIGINT) AS copies
  FROM ({DECK_CARDS_SQL}) GROUP BY card_id
)
SELECT u.card_id, c.card_name, u.decks, u.copies, u.copies / u.decks AS avg_copies
FROM usage u LEFT JOIN cards c ON c.card_id = u.card_id
"""

PLAYER_DECK_HISTORY_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE, DECKS_CTE, EVOLVE_CTE, NAMED_DECKS_CTE, TOURNAMENTS_CTE])}
SELECT d.player_id, d.tournament_id, t.tournament_date, d.deck_nom,
       CAST(row_number() OVER (
         PARTITION BY d.player_id ORDER BY t.tournament_date ASC NULLS LAST, d.tournament_id) AS INTEGER) AS seq
FROM named_decks d LEFT JOIN tournaments t ON t.tournament_id = d.tournament_id
"""

CARD_INCLUSION_BY_ARCHETYPE_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE, DECKS_CTE, EVOLVE_CTE, NAMED_DECKS_CTE])},
named AS (SELECT player_id, tournament_id, deck_nom FROM named_decks WHERE deck_nom IS NOT NULL),
per_deck_name AS (
  SELECT dc.player_id, dc.tournament_id, c.card_name, sum(dc.count) AS copies
  FROM ({DECK_CARDS_SQL}) dc JOIN cards c ON c.card_id = dc.card_id
  GROUP BY dc.player_id, dc.tournament_id, c.card_name
),
per_name AS (
  SELECT n.deck_nom, p.card_name, count(*) AS decks_with, sum(p.copies) AS copies
  FROM per_deck_name p JOIN named n ON n.player_id = p.player_id AND n.tournament_id = p.tournament_id
  GROUP BY n.deck_nom, p.card_name
),
totals AS (SELECT deck_nom, count(*) AS n_decks FROM named GROUP BY deck_nom)
SELECT p.deck_nom, p.card_name, p.decks_with, p.decks_with / t.n_decks AS inclusion,
       p.copies / p.decks_with AS avg_copies
FROM per_name p JOIN totals t ON t.deck_nom = p.deck_nom
"""

ARCHETYPE_BY_RELEASE_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, CARDS_CTE, DECKS_CTE, EVOLVE_CTE, NAMED_DECKS_CTE, TOURNAMENTS_CTE,
                RELEASES_CTE, MATCHES_CTE, _SIDE_ROWS_CTE])},
tagged AS (SELECT t.tournament_id, {_ASOF} AS last_extension FROM tournaments t),
per_deck AS (
  SELECT player_id, tournament_id, sum(wins) AS wins, sum(losses) AS losses
  FROM side_rows GROUP BY player_id, tournament_id
)
SELECT g.last_extension, d.deck_nom, count(*) AS decks,
       CAST(coalesce(sum(p.wins), 0) AS BIGINT) AS wins, CAST(coalesce(sum(p.losses), 0) AS BIGINT) AS losses
FROM named_decks d
JOIN tagged g ON g.tournament_id = d.tournament_id
LEFT JOIN per_deck p ON p.player_id = d.player_id AND p.tournament_id = d.tournament_id
WHERE d.deck_nom IS NOT NULL
GROUP BY g.last_extension, d.deck_nom
"""

DECK_CARD_EXPORT_SQL = f"""
SELECT deck_id, card_id, card_name, count FROM ({DECK_CARDS_SQL})
"""

SCRUB_TEXT_SQL = f"""
SELECT d.file_path, CAST(pos AS INTEGER) AS player_pos,
       {_scrub('p.name')} AS per_char, {_scrub_runs('p.name')} AS per_run,
       trim(regexp_replace(p.name, '[^\\x00-\\x7F]', '', 'g'), {_WS}) AS deleted
FROM tourney_docs d, unnest(d.players) WITH ORDINALITY AS t(p, pos)
"""

CLEAN_URLS_SQL = f"""
SELECT url, {_clean_url('url')} AS card_id
FROM (
  SELECT DISTINCT l.url AS url
  FROM tourney_docs d, unnest(d.players) AS t(p), unnest(p.decklist) AS u(l)
  WHERE l.url IS NOT NULL
)
"""

URL_PARTS_SQL = """
WITH parts AS (
  SELECT url,
         list_filter(string_split(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+([^?#]*)', 1), '/'),
                     lambda x: x <> '') AS segs,
         regexp_extract(regexp_extract(url, '[?]([^#]*)', 1), '(^|&)round=([0-9]+)(&|$)', 2) AS rnd
  FROM tourney_pages
)
SELECT url,
       CASE WHEN segs[1] = 'tournament' THEN segs[2] END AS tournament_id,
       CASE WHEN segs[3] = 'player' THEN segs[4] END AS player_id,
       CASE WHEN segs[-1] = 'completed' THEN 'list'
            WHEN segs[-1] IN ('standings', 'decklist', 'pairings') THEN segs[-1]
            ELSE 'other' END AS kind,
       CASE WHEN rnd <> '' THEN try_cast(rnd AS INTEGER) END AS round
FROM parts
"""

ENTITY_KEYS_SQL = f"""
WITH {CURRENT_DOCS_CTE},
raw_keys AS (
  SELECT 'standings' AS source, d.id AS tournament_id, p.id AS raw
  FROM current_docs d, unnest(d.players) AS t(p)
  UNION ALL
  SELECT 'match', d.id, r.player_id
  FROM current_docs d, unnest(d.matches) AS t(m), unnest(m.match_results) AS u(r)
)
SELECT DISTINCT source, tournament_id, player_id, player_id || '_' || tournament_id AS deck_id
FROM (SELECT source, tournament_id, CASE WHEN raw = 'nul' THEN 'joueur_nul' ELSE raw END AS player_id
      FROM raw_keys WHERE coalesce(raw, '') <> '')
"""

LENIENT_CASTS_SQL = f"""
SELECT file_path, {_digits_int('nb_players')} AS nb_players_int, {_iso_timestamp('date')} AS date_ts,
       {_iso_timestamp('date')} IS NOT NULL AS date_valid
FROM tourney_docs
"""

LOAD_SUMMARY_SQL = """
SELECT file_path, id, CAST(coalesce(len(players), 0) AS INTEGER) AS players,
       CAST(coalesce(len(list_filter(players, lambda p: coalesce(len(p.decklist), 0) > 0)), 0) AS INTEGER)
         AS decklists,
       CAST(coalesce(len(matches), 0) AS INTEGER) AS matches, nb_players AS declared
FROM tourney_docs
"""

SPLIT_CARD_NAMES_SQL = f"""
WITH {",".join([CURRENT_DOCS_CTE, DECKS_CTE])}
SELECT deck_id,
       list_filter(
         list_transform(string_split(deck_comp, ','),
                        lambda x: regexp_replace(trim(x, {_WS}), '\\s+x[0-9]+$', '')),
         lambda x: trim(x, {_WS}) <> '') AS names
FROM decks
"""

PLAYER_UPSERT_SQL = f"""
WITH fresh AS ({PLAYERS_SQL})
SELECT player_id, player_name, player_country FROM fresh
UNION ALL
SELECT r.player_id, r.player_name, r.player_country
FROM player_roster r
WHERE r.player_id NOT IN (SELECT player_id FROM fresh WHERE player_id IS NOT NULL)
"""

CLASSIFY_PAIRING_PAGES_SQL = """
SELECT url,
       CASE WHEN regexp_matches(html, '<div\\b[^>]*class="([^"]*\\s)?live-bracket(\\s[^"]*)?"') THEN 'bracket'
            WHEN regexp_matches(html, '(?s)<div\\b[^>]*class="([^"]*\\s)?pairings(\\s[^"]*)?"[^>]*>.*?<table\\b[^>]*data-tournament') THEN 'table'
            ELSE 'unknown' END AS kind
FROM tourney_pages
WHERE regexp_matches(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+([^?#]*)', 1), '/pairings$')
"""

EXTRACT_DECKLISTS_SQL = """
WITH pages AS (
  SELECT url, html FROM tourney_pages
  WHERE regexp_matches(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+([^?#]*)', 1), '/decklist$')
),
secs AS (
  SELECT url, spos, sec FROM pages, unnest(string_split(html, '<div class="heading">')) WITH ORDINALITY AS t(sec, spos)
),
links AS (
  SELECT url, spos, lpos, split_part(trim(regexp_extract(sec, '^([^<]*)</div>', 1)), ' ', 1) AS type, lk
  FROM secs, unnest(regexp_extract_all(sec, '<a href="[^"]*/cards/[^"]*">[^<]*</a>')) WITH ORDINALITY AS u(lk, lpos)
  WHERE spos > 1
)
SELECT regexp_extract(url, '/tournament/([^/]+)/', 1) AS tournament_id,
       regexp_extract(url, '/player/([^/]+)/', 1) AS player_id,
       CAST(row_number() OVER (PARTITION BY url ORDER BY spos, lpos) AS INTEGER) AS pos,
       type,
       regexp_extract(lk, 'href="([^"]*)"', 1) AS url,
       regexp_extract(lk, '>[0-9]+ ([^<]*)</a>', 1) AS name,
       CAST(regexp_extract(lk, '>([0-9]+)', 1) AS INTEGER) AS count
FROM links
"""

EXTRACT_TABLE_MATCHES_SQL = """
WITH pages AS (
  SELECT url, html FROM tourney_pages
  WHERE regexp_matches(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+([^?#]*)', 1), '/pairings$')
    AND NOT regexp_matches(html, '<div\\b[^>]*class="([^"]*\\s)?live-bracket(\\s[^"]*)?"')
    AND regexp_matches(html, '(?s)<div\\b[^>]*class="([^"]*\\s)?pairings(\\s[^"]*)?"[^>]*>.*?<table\\b[^>]*data-tournament')
),
rows AS (
  SELECT url, rpos, tr
  FROM pages, unnest(regexp_extract_all(html, '(?s)<tr\\b[^>]*data-completed="1"[^>]*>.*?</tr>')) WITH ORDINALITY AS t(tr, rpos)
  WHERE regexp_matches(tr, '<td\\b[^>]*class="p1"') AND regexp_matches(tr, '<td\\b[^>]*class="p2"')
)
SELECT url, regexp_extract(url, '/tournament/([^/?#]+)', 1) AS tournament_id,
       CAST(row_number() OVER (PARTITION BY url ORDER BY rpos) AS INTEGER) AS match_pos,
       regexp_extract(tr, '<td\\b[^>]*class="p1"[^>]*data-id="([^"]*)"', 1) AS player1_id,
       regexp_extract(tr, '<td\\b[^>]*class="p1"[^>]*data-count="([^"]*)"', 1) AS player1_score,
       regexp_extract(tr, '<td\\b[^>]*class="p2"[^>]*data-id="([^"]*)"', 1) AS player2_id,
       regexp_extract(tr, '<td\\b[^>]*class="p2"[^>]*data-count="([^"]*)"', 1) AS player2_score
FROM rows
"""

#: Reference statement per job name.
_FIRST_VERSIONS = """
firsts AS (
  SELECT * FROM tourney_docs
  WHERE coalesce(id, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_path) = 1
)"""

INCREMENTAL_DOCUMENT_INGEST_SQL = f"""
WITH {_FIRST_VERSIONS}
SELECT id, file_path, landed_at AT TIME ZONE 'UTC' AS landed_at, CAST(coalesce(len(players), 0) AS INTEGER) AS n_players,
       CAST(coalesce(len(matches), 0) AS INTEGER) AS n_matches
FROM firsts
"""

_DIGITS_SCORE = "(CASE WHEN regexp_matches(trim({x}), '^[0-9]+$') THEN try_cast(trim({x}) AS INTEGER) END)"

STREAMING_MATCH_COUNTS_SQL = f"""
WITH {_FIRST_VERSIONS},
dated AS (
  SELECT CAST(substr(date, 1, 10) AS DATE) AS day, matches
  FROM firsts
  WHERE regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?$')
    AND try_cast(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) IS NOT NULL
)
SELECT day, count(*) AS tournaments,
       CAST(sum(coalesce(len(list_filter(matches, lambda m: len(m.match_results) = 2)), 0)) AS BIGINT) AS matches,
       CAST(sum(coalesce(len(list_filter(matches, lambda m: len(m.match_results) = 2
            AND {_DIGITS_SCORE.format(x="m.match_results[1].score")} = {_DIGITS_SCORE.format(x="m.match_results[2].score")})), 0))
            AS BIGINT) AS draws
FROM dated
GROUP BY day
"""

BY_QUERY = {
    "incremental_document_ingest": INCREMENTAL_DOCUMENT_INGEST_SQL,
    "streaming_match_counts": STREAMING_MATCH_COUNTS_SQL,
    "streaming_best_counters": BEST_COUNTERS_SQL,
    "incremental_warehouse_refresh": BEST_COUNTERS_SQL,
    "best_counters": BEST_COUNTERS_SQL,
    "winners_losers": WINNERS_LOSERS_SQL,
    "matchup_wins": MATCHUP_WINS_SQL,
    "head_to_head": HEAD_TO_HEAD_SQL,
    "smoothed_winrates": SMOOTHED_WINRATES_SQL,
    "deck_archetypes": DECK_ARCHETYPES_SQL,
    "final_stage_flag": FINAL_STAGE_FLAG_SQL,
    "card_evolution_build": CARD_EVOLUTION_BUILD_SQL,
    "cards": CARDS_SQL,
    "deck_compositions": DECK_COMPOSITIONS_SQL,
    "tournaments": TOURNAMENTS_SQL,
    "attendance_series": ATTENDANCE_SERIES_SQL,
    "organizer_activity": ORGANIZER_ACTIVITY_SQL,
    "players": PLAYERS_SQL,
    "surrogate_ids": MATCHES_SURROGATE_SQL,
    "deck_match_results": DECK_MATCH_RESULTS_SQL,
    "archetype_share_by_month": ARCHETYPE_SHARE_BY_MONTH_SQL,
    "archetype_records": ARCHETYPE_RECORDS_SQL,
    "deck_cards": DECK_CARDS_SQL,
    "tournament_winners": TOURNAMENT_WINNERS_SQL,
    "player_records": PLAYER_RECORDS_SQL,
    "release_calendar_load": RELEASE_CALENDAR_LOAD_SQL,
    "earliest_release": EARLIEST_RELEASE_SQL,
    "release_asof": RELEASE_ASOF_SQL,
    "tournament_release_tagging": TOURNAMENT_RELEASE_TAGGING_SQL,
    "card_usage": CARD_USAGE_SQL,
    "player_deck_history": PLAYER_DECK_HISTORY_SQL,
    "card_inclusion_by_archetype": CARD_INCLUSION_BY_ARCHETYPE_SQL,
    "archetype_by_release": ARCHETYPE_BY_RELEASE_SQL,
    "warehouse_build": BEST_COUNTERS_SQL,
    "scrub_text": SCRUB_TEXT_SQL,
    "clean_urls": CLEAN_URLS_SQL,
    "url_parts": URL_PARTS_SQL,
    "entity_keys": ENTITY_KEYS_SQL,
    "lenient_casts": LENIENT_CASTS_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "split_card_names": SPLIT_CARD_NAMES_SQL,
}
