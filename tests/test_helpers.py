"""Derived SKUs on made-up values, and the names that SQL finds the serving table under."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.jobs import core
from shoplake.operators.catalogue import expected_sku
from shoplake.plans import serving
from shoplake.session import new_workspace


def test_expected_sku(spark):
    df = spark.createDataFrame([("Pine & Pebble", "Kitchen", "P0000001"), ("acme", "home", "P12345678"),
                                ("Acme", "Home", "PX12"), (None, "Home", "P1")], "b string, c string, p string")
    got = [r[0] for r in df.select(expected_sku(F.col("b"), F.col("c"), F.col("p"))).collect()]
    assert got == ["PIN-KIT-000001", "ACM-HOM-12345678", None, None]


def test_latest_view(spark, sf0001):
    table = f"{new_workspace(spark, 'view-test')}/serving"
    serving.write_clustered(core.gold(spark, sf0001), table)
    serving.register_latest_view(spark, table)
    newest = spark.sql("SELECT max(ingest_date) FROM v_product_metrics_latest").first()[0]
    assert spark.sql("SELECT count(DISTINCT ingest_date) FROM v_product_metrics_latest").first()[0] == 1
    assert newest == core.gold(spark, sf0001).agg(F.max("ingest_date")).first()[0]


def test_published_table_has_a_name_in_sql(spark, sf0001):
    target = new_workspace(spark, "named-test")
    for day in ("2026-03-13", "2026-03-14"):
        core.daily_refresh(spark, sf0001, day, target, table_name="published_metrics")
        days = spark.sql("SELECT DISTINCT ingest_date FROM published_metrics").collect()
        assert [str(r[0]) for r in days] == [day]
    stored = serving.read_serving(spark, f"{target}/serving/product_metrics_p")
    assert spark.table("published_metrics_latest").exceptAll(stored).count() == 0
    assert spark.table("published_metrics_latest").count() == stored.count() > 0
    spark.sql("DROP VIEW published_metrics_latest")
    spark.sql("DROP TABLE published_metrics")
