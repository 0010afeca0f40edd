"""Regular-expression helpers for reading fields out of stored page markup.

Pages are plain text columns, so fields are cut out with ``regexp_extract`` /
``regexp_extract_all`` and ``split`` rather than a DOM. Attribute lookups accept
either quote style and any attribute order; class tests match one class among
several.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metaforge.functions.text import _col, strip_space


def attr(tag: Column | str, name: str) -> Column:
    """Value of attribute ``name`` in an opening tag, entities decoded; null when absent."""
    tag = _col(tag)
    dq = rf'(?i)(?:^|\s){name}\s*=\s*"([^"]*)"'
    sq = rf"(?i)(?:^|\s){name}\s*=\s*'([^']*)'"
    return decode_entities(
        F.when(tag.rlike(dq), F.regexp_extract(tag, dq, 1)).when(tag.rlike(sq), F.regexp_extract(tag, sq, 1))
    )


def class_pattern(cls: str) -> str:
    """Pattern matching a ``class`` attribute that lists ``cls`` among its classes."""
    return rf"""class\s*=\s*["'](?:[^"']*\s)?{cls}(?:\s[^"']*)?["']"""


def open_tag(tag: str, cls: str) -> str:
    """Pattern of an opening ``<tag ... class="... cls ...">``."""
    return rf"<{tag}\b[^>]*{class_pattern(cls)}[^>]*>"


def element_inner(html: Column | str, tag: str, cls: str) -> Column:
    """Inner markup of the first ``<tag class=cls>`` up to its first closing tag."""
    return F.regexp_extract(_col(html), rf"(?s){open_tag(tag, cls)}(.*?)</{tag}>", 1)


def has_element(html: Column | str, tag: str, cls: str) -> Column:
    return _col(html).rlike(open_tag(tag, cls))


def node_text(fragment: Column | str) -> Column:
    """Text of a markup fragment: each text node stripped, empty ones dropped, joined
    by one space; entities decoded."""
    nodes = F.split(_col(fragment), "<[^>]*>")
    kept = F.filter(F.transform(nodes, lambda n: strip_space(n)), lambda n: n != "")
    return decode_entities(F.array_join(kept, " "))


def inner_text(element: Column | str) -> Column:
    """Text inside one element's markup (``<a ...>text</a>``) exactly as written: inner
    tags removed and entities decoded, white space kept."""
    inner = F.regexp_extract(_col(element), r"(?s)^<[A-Za-z][^>]*>(.*)</[A-Za-z]+>$", 1)
    return decode_entities(F.regexp_replace(inner, "<[^>]*>", ""))


def decode_entities(c: Column | str) -> Column:
    """Decode HTML entities (named and numeric) with the JVM's HTML 4 unescaper."""
    c = _col(c)
    return F.when(
        c.contains("&"),
        F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), c),
    ).otherwise(c)


def site_root(url: Column | str) -> Column:
    """``scheme://host`` of an absolute URL."""
    return F.regexp_extract(_col(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)


def absolute(href: Column | str, root: Column | str) -> Column:
    """Root-relative links made absolute on ``root``; absolute links kept."""
    href, root = _col(href), _col(root)
    return F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), href).when(
        href.startswith("/"), F.concat(root, href)
    ).otherwise(F.concat(root, F.lit("/"), href))
