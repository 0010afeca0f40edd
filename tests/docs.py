"""Builders of small tournament documents for tests."""

from __future__ import annotations

import datetime as dt

from metaforge.schemas import DOCUMENT_FIELDS

DOC_TABLE = f"file_path STRING, landed_at TIMESTAMP, {DOCUMENT_FIELDS}"


def line(url, name, count=None, kind="Créature"):
    return {"type": kind, "url": url, "name": name, "count": None if count is None else str(count)}


def player(pid, name, placing, country, decklist):
    return {"id": pid, "name": name, "placing": placing, "country": country, "decklist": decklist}


def match(*sides):
    return {"match_results": [{"player_id": p, "score": None if s is None else str(s)} for p, s in sides]}


def doc(path, landed, id_, players, matches, name="Cup", date="2024-12-17T18:00:00.000Z", nb="4",
        organizer="Club", fmt="STANDARD"):
    return {
        "file_path": path,
        "landed_at": landed,
        "id": id_,
        "name": name,
        "date": date,
        "organizer": organizer,
        "format": fmt,
        "nb_players": nb,
        "players": players,
        "matches": matches,
    }


def frame(spark, docs):
    return spark.createDataFrame(docs, DOC_TABLE)


T0 = dt.datetime(2024, 12, 18, 0, 0, 0)

A1 = "https://example.com/cards/A1/"


def golden(spark):
    """The worked example of one tournament: four players, five match elements.
    Names and ids are invented for the test."""
    players = [
        player("ann", "Zoë A", "1", "FR", [
            line(A1 + "1", "Sprout", 2), line(A1 + "2", "Bloom", 1), line(A1 + "2", "Bloom", 2),
            line("https://example.com/cards/P-A/1", "Tonic", 2, kind="Trainer"),
        ]),
        player("bob", "Bob", "2", None, [line(A1 + "3", "Ember", 2)]),
        player("cy", "Cy", "-1", "US", [line(A1 + "1", "Sprout")]),
        player("dee", "Dee", "3", "DE", []),
    ]
    matches = [
        match(("ann", 2), ("bob", 0)),
        match(("bob", 1), ("ann", 1)),
        match(("cy", 0), ("bob", 2)),
        match(("dee", 2), ("ann", 1)),
        match(("ann", 2)),
    ]
    return frame(spark, [doc("t1.json", T0, "t1", players, matches, name="Café Cup")])
