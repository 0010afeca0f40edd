"""Text scrubbing and key building as native column expressions.

The warehouse removes non-ASCII characters from names and ids in three ways:

* ``scrub``: every non-ASCII character becomes one space (the usual mode);
* ``scrub_runs``: every run of non-ASCII characters becomes one space;
* ``scrub_deleted``: non-ASCII characters are deleted.

All three then strip leading and trailing white space. Java regular expressions
work on code points, so a character outside the Basic Multilingual Plane counts as
one character. ``trim`` would leave tabs and newlines, hence ``btrim`` with the
explicit set of ASCII white space. A value whose byte length equals its character
length is pure ASCII and skips the regular expression entirely, which is the
common case for ids and the hot path of every flattening job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_ASCII = r"[^\x00-\x7F]"
NON_ASCII_RUN = r"[^\x00-\x7F]+"
# ASCII white space as Python's str.strip() sees it: space, \t \n \v \f \r and \x1c-\x1f.
EDGE_SPACE_CHARS = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
# Characters a card URL keeps when it becomes a card id: letters, digits, '_' and -./:?=&
URL_DISALLOWED = r"[^\p{L}\p{N}_./:?=&-]"

RESERVED_PLAYER_ID = "nul"
RENAMED_PLAYER_ID = "joueur_nul"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space, tabs and newlines included."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE_CHARS))


def _replace_non_ascii(c: Column, pattern: str, replacement: str) -> Column:
    """``regexp_replace`` run only on values holding a non-ASCII character."""
    return F.when(F.octet_length(c) == F.length(c), c).otherwise(F.regexp_replace(c, pattern, replacement))


def scrub(c: Column | str, null_as_empty: bool = False) -> Column:
    """Each non-ASCII character becomes one space, then outer white space goes.

    Trimming is slow next to a comparison, so ASCII values without outer white space skip it."""
    c = _col(c)
    clean = (c >= "!") & (F.substring(c, -1, 1) >= "!") & (F.octet_length(c) == F.length(c))
    out = F.when(clean, c).otherwise(strip_space(_replace_non_ascii(c, NON_ASCII, " ")))
    return F.coalesce(out, F.lit("")) if null_as_empty else out


def scrub_runs(c: Column | str) -> Column:
    """Each run of non-ASCII characters becomes one space, then outer white space goes."""
    return strip_space(_replace_non_ascii(_col(c), NON_ASCII_RUN, " "))


def scrub_deleted(c: Column | str) -> Column:
    """Non-ASCII characters are deleted, then outer white space goes."""
    return strip_space(_replace_non_ascii(_col(c), NON_ASCII, ""))


def clean_url(c: Column | str) -> Column:
    """Card id from a card URL: delete every character but letters, digits and _-./:?=&."""
    return F.regexp_replace(_col(c), URL_DISALLOWED, "")


def non_empty(c: Column | str) -> Column:
    """True when the value is neither null nor ''. Never null itself."""
    return F.coalesce(_col(c), F.lit("")) != ""


def rename_reserved(c: Column | str) -> Column:
    """The player handle ``nul`` is stored as ``joueur_nul``; other ids pass unchanged."""
    c = _col(c)
    return F.when(c == RESERVED_PLAYER_ID, F.lit(RENAMED_PLAYER_ID)).otherwise(c)


def deck_key(player_id: Column | str, tournament_id: Column | str) -> Column:
    """``player_id + '_' + tournament_id``. Both parts may contain '_', so joins use the
    two id columns rather than parsing this key back."""
    return F.concat(_col(player_id), F.lit("_"), _col(tournament_id))


def split_names(c: Column | str) -> Column:
    """Split a composition back into card names: split on commas, trim each part,
    remove a trailing `` x<digits>`` quantity, drop blank parts, keep order."""
    parts = F.transform(
        F.split(_col(c), ","),
        lambda p: F.regexp_replace(strip_space(p), r"\s+x[0-9]+$", ""),
    )
    return F.filter(parts, lambda p: strip_space(p) != "")
