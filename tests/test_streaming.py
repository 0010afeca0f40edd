"""Documents that land in two parts give the same results as all at once."""

from metaforge.plans import metagame
from metaforge.sources.documents import read_documents
from metaforge.sources.tables import read_table
from metaforge.streaming import ingest, state


def parts(docs):
    early = docs.landed_at < docs.selectExpr("percentile_approx(landed_at, 0.5) t").first().t
    return docs.where(early), docs.where(~early)


def test_ingest_goes_on_after_a_restart(spark, sf_small, tmp_path):
    docs = read_documents(spark, sf_small)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for part in parts(docs):
        part.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(docs.schema).parquet(landing)
        ingest.start_first_version_ingest(stream, out, str(tmp_path / "progress")).awaitTermination()
    kept = ingest.kept_documents(spark, out)
    first = docs.where("id <> ''").groupBy("id").agg({"landed_at": "min"}).toDF("id", "landed_at")
    assert sorted(kept.select("id", "landed_at").collect()) == sorted(first.collect())


def test_refresh_adds_only_new_documents(spark, sf_small, tmp_path):
    docs, pages = read_documents(spark, sf_small), read_table(spark, sf_small, "card_pages")
    folder = str(tmp_path / "state")
    early, _ = parts(docs)
    state.refresh_warehouse(spark, folder, early, pages)
    counters = state.refresh_warehouse(spark, folder, docs, pages)
    assert state.processed_documents(spark, folder).count() == docs.count()
    assert sorted(counters.collect()) == sorted(metagame.best_counters(spark, sf_small).collect())


def test_facts_are_stored_where_documents_are_read(spark, sf_small):
    for fact in state.document_facts(read_documents(spark, sf_small)).values():
        assert "Exchange" not in fact._jdf.queryExecution().executedPlan().toString()
