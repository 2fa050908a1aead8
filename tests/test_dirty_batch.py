"""A small hand-written dirty batch taken through cleaning and product metrics.

All rows are made up for the test: duplicates with conflicting values, bad
values, missing keys, a metadata field unknown to cleaning and a day without
any experiment field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.contracts import BRONZE_EVENTS_SCHEMA, BRONZE_PRODUCTS_SCHEMA, BRONZE_REVIEWS_SCHEMA, EVENTS, PRODUCTS, REVIEWS
from shoplake.operators.cleaning import clean
from shoplake.operators.metrics import product_metrics

DAY = dt.date(2026, 3, 11)


def _products(spark):
    rows = [
        ("P1", None, "Lamp", None, None, "30.5", None, None, None, "2026-03-11T01:00:00+00:00", DAY),
        ("P1", "ACM-HOM-000001", "Lamp v2", "Acme", "Home", "31.5", "USD", "4", "true",
         "2026-03-11T02:00:00.123456+00:00", DAY),
        ("P2", None, "Kettle", None, None, "n/a", None, "12.7", "yes", "soon", DAY),
        ("P3", None, "Mat", None, None, None, None, "0", "false", None, DAY),
        ("P4", None, "Pen", None, None, None, None, None, None, None, DAY),
        (None, None, "No key", None, None, None, None, None, None, None, DAY),
    ]
    return spark.createDataFrame(rows, BRONZE_PRODUCTS_SCHEMA)


def _events(spark):
    def meta(**kw):
        fields = ["device", "browser", "referrer", "campaign", "experiment_variant", "order_id", "order_value_usd", "coupon"]
        return tuple(kw.get(f) for f in fields)

    rows = [
        ("E1", "U1", "view", "P1", None, None, meta(device="mobile", campaign="none"), DAY),
        ("E1", "U1", "view", "P1", None, None, meta(device="mobile", campaign="none"), DAY),
        ("E2", "U1", "purchase", "P1", None, None, meta(order_id="O1", order_value_usd="20.25"), DAY),
        ("E3", "U1", "purchase", "P1", None, None, meta(order_id="O1", order_value_usd="10.50", coupon="X"), DAY),
        ("E4", "U2", "view", "P2", None, None, meta(order_value_usd="99"), DAY),
        ("E5", "U2", "purchase", "P3", "2026-03-11T23:30:00-07:00", None, meta(), DAY),
        ("E6", "U3", "purchase", "P9", None, None, meta(order_value_usd="50"), DAY),
        ("E7", "U3", "view", None, None, None, None, DAY),
        (None, "U3", "view", "P1", None, None, None, DAY),
    ]
    return spark.createDataFrame(rows, BRONZE_EVENTS_SCHEMA)


def _reviews(spark):
    rows = [
        ("R1", "U1", "P1", "5", "It’s bright", None, None, DAY),
        ("R2", "U1", "P1", "4", None, None, "2026-03-11T01:00:00+00:00", DAY),
        ("R2", "U1", None, "1", None, None, "2026-03-11T02:00:00+00:00", DAY),
        ("R3", "U2", "P2", None, None, None, None, DAY),
        ("R4", "U2", "P4", "9", None, None, None, DAY),
        (None, "U3", "P1", "1", None, None, None, DAY),
    ]
    return spark.createDataFrame(rows, BRONZE_REVIEWS_SCHEMA)


def test_silver_counts_and_values(spark):
    products = clean(_products(spark), PRODUCTS)
    events = clean(_events(spark), EVENTS)
    reviews = clean(_reviews(spark), REVIEWS)
    assert (products.count(), events.count(), reviews.count()) == (4, 7, 4)
    p2 = products.where("product_id = 'P2'").first()
    assert p2.price is None and p2.inventory == 12 and p2.is_active is True and p2.last_updated_utc is None
    assert products.where("product_id = 'P1'").first().name == "Lamp v2"
    e5 = events.where("event_id = 'E5'").first()
    assert e5.event_ts_utc == dt.datetime(2026, 3, 12, 6, 30) and e5.ingest_date == DAY
    assert reviews.where("review_id = 'R2'").first().product_id == "P1"


def test_gold_of_the_dirty_batch(spark):
    gold = product_metrics(
        clean(_products(spark), PRODUCTS), clean(_events(spark), EVENTS), clean(_reviews(spark), REVIEWS)
    )
    got = {
        r.product_id: (r.name, r.total_views, r.total_orders, r.total_revenue, r.avg_rating, r.review_count)
        for r in gold.collect()
    }
    assert got == {
        "P1": ("Lamp v2", 1, 2, 30.75, 4.5, 2),
        "P2": ("Kettle", 1, 0, None, None, 1),
        "P3": ("Mat", 0, 1, None, None, None),
        "P4": ("Pen", None, None, None, 9.0, 1),
    }
    totals = gold.agg(F.count("*"), F.sum("total_views"), F.sum("total_orders"), F.round(F.sum("total_revenue"), 2)).first()
    assert tuple(totals) == (4, 2, 3, 30.75)


def test_cleaning_ignores_input_order_and_partitioning(spark):
    events = _events(spark)
    a = clean(events, EVENTS)
    b = clean(events.repartition(5).orderBy(F.rand(3)), EVENTS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_metadata_as_map_or_partial_struct(spark):
    # Made-up events: metadata arrives as a map, and as a struct lacking most fields.
    as_map = spark.createDataFrame(
        [("E1", "view", {"device": "mobile", "order_value_usd": "1.5"}, DAY), ("E2", "view", None, DAY)],
        "event_id string, event_type string, metadata map<string,string>, ingest_date date",
    )
    partial = spark.createDataFrame(
        [("E1", "view", ("tablet",), DAY)],
        "event_id string, event_type string, metadata struct<device:string>, ingest_date date",
    )
    rows = {r.event_id: r for r in clean(as_map, EVENTS).collect()}
    assert rows["E1"].device == "mobile" and rows["E1"].order_value_usd == 1.5 and rows["E1"].browser is None
    assert rows["E2"].device is None
    row = clean(partial, EVENTS).first()
    assert row.device == "tablet" and row.experiment_variant is None and row.user_id is None
    assert clean(partial, EVENTS).columns == EVENTS.columns
