"""Tab-separated exports."""

from metaforge.sources import files


def test_exports_are_compressed_and_read_back(spark, tmp_path):
    """Values made up for the test hold what could split a row."""
    rows = spark.createDataFrame([("a\tb", 1), ('c\n"d"', 2)], "name string, n int")
    files.write_tsv(rows, str(tmp_path / "out"))
    assert {p.suffix for p in (tmp_path / "out").glob("part-*")} == {".gz"}
    assert sorted(files.read_tsv(spark, str(tmp_path / "out"), "name string, n int").collect()) == sorted(rows.collect())
