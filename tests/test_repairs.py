"""Cases of damaged or empty input that must neither fail a job nor lose rows."""

import pytest
from metaforge.sources.landing import land_documents
from metaforge.sources.tables import read_table
from metaforge.streaming import state


def test_files_cut_within_a_character_go_to_quarantine(spark):
    """Damaged on purpose: bytes that do not fit their byte-order mark."""
    good = '{"id": "a😀"}'
    files = {
        "cut16.json": b"\xff\xfe" + good.encode("utf-16-le")[:-1],
        "half.json": b"\xfe\xff" + "{😀".encode("utf-16-be")[:-2],
        "bom8.json": b"\xef\xbb\xbf{\xff}",
        "mark.json": b"\xff\xfe",
        "le.json": b"\xff\xfe" + good.encode("utf-16-le"),
        "be.json": b"\xfe\xff" + good.encode("utf-16-be"),
        "u8.json": b"\xef\xbb\xbf" + good.encode(),
    }
    docs, quarantine = land_documents(spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "path string, content binary"))
    assert {r.path: r.id for r in docs.collect()} == {k: "a😀" for k in ("le.json", "be.json", "u8.json")}
    reasons = {r.path: r.reason for r in quarantine.collect()}
    assert {k for k, v in reasons.items() if v == "undecodable"} == {"cut16.json", "half.json", "bom8.json"}
    assert "mark.json" in reasons


def test_a_failed_append_is_not_taken_for_processed(spark, sf_small, tmp_path, monkeypatch):
    docs = read_table(spark, sf_small, "tourney_docs").limit(5)
    facts = state.document_facts(docs)
    broken = facts | {"card_lines": docs.selectExpr("raise_error('lost') x")}
    monkeypatch.setattr(state, "document_facts", lambda _: broken)
    with pytest.raises(Exception, match="lost"):
        state.append_documents(docs, str(tmp_path), 0)
    assert state.processed_documents(spark, str(tmp_path)) is None
