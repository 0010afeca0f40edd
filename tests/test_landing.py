"""Mixed-encoding document files. The file contents are made up for the test."""

import json

import pytest
from metaforge.sources.documents import current_documents
from metaforge.sources.files import read_json_documents, write_json_documents
from metaforge.sources.landing import inspect_files, land_documents, scan_documents, scan_files
from metaforge.sources.tables import read_table

DOC = {"id": "t1", "name": "Café", "nb_players": 4, "players": [{"id": "a", "placing": 2, "decklist": [{"count": 2}]}], "extra": 1}


def files(spark):
    text = json.dumps(DOC, ensure_ascii=False, indent=2)
    rows = [
        ("out/utf8.json", text.encode("utf-8")),
        ("out/bom.json", b"\xef\xbb\xbf" + text.encode("utf-8")),
        ("out/le.json", text.encode("utf-16")),
        ("out/be.json", b"\xfe\xff" + text.encode("utf-16-be")),
        ("out/latin.json", text.encode("latin-1")),
        ("out/escaped.json", json.dumps(DOC).encode("ascii")),
        ("out/trunc.json", text.encode("utf-8")[:20]),
        ("out/empty.json", b""),
        ("out/array.json", b"[1, 2]"),
        ("out/tmp.json.tmp", text.encode("utf-8")),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_detect(spark):
    got = {r.path: (r.encoding, r.readable, r.is_json_name) for r in inspect_files(files(spark)).collect()}
    assert got["out/utf8.json"] == ("utf-8", True, True)
    assert got["out/bom.json"][0] == "utf-8-bom"
    assert got["out/le.json"][0] == "utf-16le"
    assert got["out/be.json"][0] == "utf-16be"
    assert got["out/latin.json"][0] == "latin-1"
    assert got["out/empty.json"] == ("utf-8", False, True)
    assert got["out/trunc.json"][1] is False
    assert got["out/array.json"][1] is False
    assert got["out/tmp.json.tmp"][2] is False


def test_land(spark):
    docs, quarantine = land_documents(files(spark))
    rows = {r.path: r for r in docs.collect()}
    assert set(rows) == {f"out/{n}.json" for n in ["utf8", "bom", "le", "be", "latin", "escaped"]}
    for r in rows.values():
        assert r.name == "Café"
        assert r.nb_players == "4"
        assert r.players[0].placing == "2" and r.players[0].decklist[0]["count"] == "2"
    reasons = {r.path: r.reason for r in quarantine.collect()}
    assert reasons == {"out/trunc.json": "malformed", "out/empty.json": "empty", "out/array.json": "not_object"}


#: Texts that are not one JSON object, or are one in an unusual form, with the expected reason.
ODD_TEXTS = {
    '{"id":"a"} more': "malformed", '{"id":"a"}{"id":"b"}': "malformed", '{"id":"a"}]': "malformed",
    '{"id":"a"}, {"id":"b"}': "malformed", "{'id':'a'}": "malformed", '{"id":NaN}': "malformed", '{"id":"a"': "malformed",
    " \n": "malformed", '"text"': "not_object", "null": "not_object", "[{}]": "not_object",
    '{"id":"a","id":"b"}': None, ' {"id":"b", "players": 3}\r\n': None,
}


def test_only_one_whole_object_is_a_document(spark, tmp_path):
    for n, text in enumerate(ODD_TEXTS):
        (tmp_path / f"{n}.json").write_text(text, newline="")
    (tmp_path / "0.json.tmp").write_text("{}")
    expected = {f"{n}.json": reason for n, reason in enumerate(ODD_TEXTS.values())}
    for docs, rejects in (land_documents(scan_files(spark, str(tmp_path))), scan_documents(spark, str(tmp_path))):
        found = {r.path.rsplit("/", 1)[1]: r.reason for r in rejects.collect()}
        landed = {r.path.rsplit("/", 1)[1]: r.id for r in docs.collect()}
        assert set(landed.values()) == {"b"}
        assert found | dict.fromkeys(landed) == expected and not found.keys() & landed.keys()


def test_cut_and_marked_encodings(spark):
    """The bytes are broken on purpose for the test."""
    whole = '{"id":"a\U0001f600"}'
    contents = {
        "empty": [b"\xff\xfe", b"\xef\xbb\xbf", b""],
        "undecodable": [b"\xff\xfe" + whole.encode("utf-16-le")[:-1], b"\xff\xfe" + whole.encode("utf-16-le")[:18],
                        b"\xfe\xff" + whole.encode("utf-16-le"), b"\xef\xbb\xbf{\"id\":\"\xc3"],
        None: [b"\xff\xfe" + whole.encode("utf-16-le"), b"\xfe\xff" + whole.encode("utf-16-be")],
    }
    rows = [(f"{reason}/{n}.json", c) for reason, cs in contents.items() for n, c in enumerate(cs)]
    for row in inspect_files(spark.createDataFrame(rows, "path string, content binary")).collect():
        if row.path != "undecodable/2.json":  # swapped bytes may be valid characters, but no JSON
            assert str(row.reason) == row.path.split("/")[0]
        assert row.readable == (row.text == whole)


def test_documents_read_back_by_line(spark, tmp_path):
    docs = land_documents(files(spark))[0].drop("path")
    write_json_documents(docs, f"{tmp_path}/lines")
    good, broken = scan_documents(spark, f"{tmp_path}/lines", lines=True)
    assert sorted(good.drop("path").collect()) == sorted(docs.collect()) and broken.isEmpty()


def test_documents_are_written_compressed_and_unshuffled(spark, sf_small, tmp_path):
    """Also where Spark would not send the list of stale copies to every task by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = current_documents(read_table(spark, sf_small, "tourney_docs"))
        assert "SortMergeJoin" not in docs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    write_json_documents(docs.drop("file_path", "landed_at"), f"{tmp_path}/documents")
    assert {f.suffix for f in (tmp_path / "documents").glob("part-*")} == {".gz"}
    assert read_json_documents(spark, f"{tmp_path}/documents").count() == docs.count()
