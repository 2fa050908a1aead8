"""Cases at the edges: shared folders, deep and repeated keys, extreme numbers, repeated publishing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplake.jobs import analytics, core
from shoplake.operators import catalogue, landing
from shoplake.plans import serving
from shoplake.plans.lake import Lake
from shoplake.session import new_workspace

DAY = dt.date(2026, 3, 1)


def test_landed_tables_count_in_full_beside_a_lake(spark, sf0001):
    root = new_workspace(spark, "shared-root")
    for source in ("products", "events", "reviews"):
        spark.read.parquet(f"{sf0001}/bronze_{source}.parquet").write.parquet(f"{root}/bronze_{source}.parquet")
    core.refresh_day(spark, root, Lake(root), DAY)
    assert analytics.daily_kpis(spark, root).count() == 14
    assert analytics.daily_kpis(spark, Lake(root)).count() == 1


def _lines(spark, *values):
    return spark.createDataFrame([("events", DAY, "f", i, v) for i, v in enumerate(values)], "source string, ingest_date date, file_name string, line_no long, value string")


def test_schema_of_deep_objects_and_repeated_keys(spark):
    deep = {}
    for _ in range(39):
        deep = {"k": deep}
    found = {r["field_path"]: r["lines_with_field"] for r in landing.discover_schema(_lines(spark, json.dumps({"k": deep}))).collect()}
    assert len(found) == 40
    found = {r["field_path"]: r["lines_with_field"] for r in landing.discover_schema(_lines(spark, '{"a":1,"a":2,"b":3}')).collect()}
    assert found == {"a": 1, "b": 1}


def test_inventory_changes_beyond_the_range_of_integers(spark):
    rows = [("p", DAY, 2147483647), ("p", DAY + dt.timedelta(1), -3)]
    products = spark.createDataFrame(rows, "product_id string, ingest_date date, inventory int")
    assert [r["delta"] for r in catalogue.inventory_change_log(products).collect()] == [None]


def test_price_check_with_a_base_of_zero(spark):
    products = spark.createDataFrame([("p", DAY, "c", 5.0)], "product_id string, ingest_date date, category string, price double")
    bases = spark.createDataFrame([("c", 0.0)], "category string, base_price double")
    assert [(r["reason"], r["ratio"]) for r in catalogue.price_band_check(products, bases).collect()] == [("out_of_band", None)]


def test_publishing_replaces_all_dates_in_any_session(spark):
    table = new_workspace(spark, "replace")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in (DAY, DAY + dt.timedelta(1)):
            serving.publish_replace(spark.range(3).select(F.col("id").cast("string").alias("product_id"), F.lit(day).alias("ingest_date")), table)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(table).select("ingest_date").distinct().count() == 1


def test_refused_landing_writes_nothing(spark):
    target = new_workspace(spark, "refused")
    day = spark.createDataFrame([("1", DAY)], "event_id string, ingest_date date")
    landing.land_jsonl(spark, {"events": day}, target)
    with pytest.raises(FileExistsError):
        landing.land_jsonl(spark, {"products": day, "events": day}, target)
    landing.land_jsonl(spark, {"products": day}, target)


def test_preview_and_profile_of_any_table(spark, sf0001):
    assert "avg_rating" in analytics.preview_rows(spark, sf0001, 3, "gold").columns
    assert analytics.profile_table(spark, sf0001, "reviews").count() > 0
