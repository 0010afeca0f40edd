from metaforge.plans.warehouse_tables import card_detail_enrichment
from pyspark.sql import functions as F


def test_a_rerun_keeps_known_details(spark, sf_small, tmp_path):
    whole = {r.card_id: r for r in card_detail_enrichment(spark, sf_small).collect()}
    known = sorted(whole)[::2]
    earlier = spark.createDataFrame([whole[card] for card in known], card_detail_enrichment(spark, sf_small).schema)
    earlier.withColumn("card_hp", F.lit(-1)).write.parquet(f"{tmp_path}/known")
    spark.conf.set("metaforge.card_details", f"{tmp_path}/known")
    try:
        again = {r.card_id: r for r in card_detail_enrichment(spark, sf_small).collect()}
    finally:
        spark.conf.unset("metaforge.card_details")
    assert again.keys() == whole.keys()
    assert all(again[card].card_hp == -1 for card in known)
    assert all(again[card] == whole[card] for card in whole.keys() - set(known))
