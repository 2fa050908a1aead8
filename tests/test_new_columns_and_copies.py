"""Lakes that gain event fields, publishing behind a check, and copies for outside analysts."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from shoplake.contracts import BRONZE_EVENTS_SCHEMA, BRONZE_PRODUCTS_SCHEMA, BRONZE_REVIEWS_SCHEMA, SILVER_SCHEMAS
from shoplake.jobs import core
from shoplake.operators.comparisons import metric_changes
from shoplake.operators.privacy import keyed_digest
from shoplake.plans import serving, upkeep
from shoplake.plans.lake import Lake, added_fields, build_silver, read_silver
from shoplake.session import new_workspace

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


def _event(day, event_id, coupon=None, user="U1", kind="purchase", sent="10:00:01", campaign=None):
    meta = {"coupon": coupon, "order_value_usd": "5", "campaign": campaign}
    meta = tuple(meta.get(f.name) for f in BRONZE_EVENTS_SCHEMA["metadata"].dataType.fields)
    return (event_id, user, kind, "P1", f"{day}T10:00:00Z", f"{day}T{sent}Z", meta, day)


def _land(spark, root, events=(), products=(), reviews=()):
    for name, rows, schema in (
        ("events", events, BRONZE_EVENTS_SCHEMA), ("products", products, BRONZE_PRODUCTS_SCHEMA), ("reviews", reviews, BRONZE_REVIEWS_SCHEMA),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(f"{root}/bronze_{name}.parquet")


def _coupons(df):
    return {(r.ingest_date, r.event_id): r.coupon for r in df.collect()}


@pytest.fixture
def coupons(spark):
    """Made-up events of two days, some sent again."""
    root = new_workspace(spark, "coupons")
    first = [
        _event(DAYS[0], "a", "SPRING"),
        _event(DAYS[0], "b", "OLD", sent="10:00:01"),
        _event(DAYS[0], "b", None, sent="10:00:09"),  # the newest copy counts, though it has no coupon
        _event(DAYS[0], "c", "A1"),
        _event(DAYS[0], "c", "a0"),
        _event(DAYS[0], "c", None),
        _event(DAYS[0], "d", " x ", user=None),
    ]
    _land(spark, root, first + [_event(DAYS[1], "a", "")])
    return root


WANTED = {
    (DAYS[0], "a"): "SPRING", (DAYS[0], "b"): None, (DAYS[0], "c"): "a0", (DAYS[0], "d"): " x ", (DAYS[1], "a"): "",
}


def test_a_new_field_is_filled_in_for_past_and_later_days(spark, coupons):
    lake = Lake(new_workspace(spark, "extend"))
    core.gold_product_metrics(spark, coupons, lake.root)
    before = sorted(map(str, read_silver(spark, lake, "events").collect()))
    extended = core.extend_silver_events(spark, coupons, lake.root, ["coupon", "Device"])
    assert extended.columns == [*SILVER_SCHEMAS["events"].fieldNames(), "coupon"]
    assert _coupons(extended) == WANTED
    assert sorted(map(str, extended.drop("coupon").collect())) == before
    _land(spark, coupons, [_event(DAYS[2], "e", "LATE"), _event(DAYS[2], "e", "EARLY")])
    build_silver(spark, coupons, lake, "events", DAYS[2:])
    files = upkeep.data_files(spark, lake.silver("events"))
    again = core.extend_silver_events(spark, coupons, lake.root, ["coupon"])
    assert _coupons(again) == WANTED | {(DAYS[2], "e"): "LATE"}
    assert upkeep.data_files(spark, lake.silver("events")) == files
    upkeep.erase_users(spark, lake, spark.createDataFrame([("U1",)], "user_id string"))
    upkeep.compact(spark, lake)
    assert _coupons(read_silver(spark, lake, "events")) == {(DAYS[0], "d"): " x "}


def test_a_stopped_extension_is_finished_by_the_next_run(spark, coupons, monkeypatch):
    lake = Lake(new_workspace(spark, "extend-stop"))
    core.silver_events(spark, coupons, lake.root)
    swap, calls = upkeep.replace_days, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        swap(*args)

    monkeypatch.setattr(upkeep, "replace_days", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        upkeep.extend_events(spark, coupons, lake, ["coupon"], at_once=1)
    monkeypatch.setattr(upkeep, "replace_days", swap)
    assert added_fields(spark, lake) == {"coupon": False}
    assert _coupons(upkeep.extend_events(spark, coupons, lake, ["coupon"])) == WANTED
    assert added_fields(spark, lake) == {"coupon": True}


def test_complete_days():
    counts = dict(zip(DAYS, [(10, 100, 5), (10, 49, 5), (10, 50, 3)], strict=True))
    assert serving.complete_days(counts, 0.5) == [DAYS[0], DAYS[2]]
    assert serving.complete_days(counts, 0.0) == DAYS
    assert serving.complete_days({DAYS[0]: (1, 0, 1), DAYS[1]: (1, 1, 1)}, 0.5) == [DAYS[1]]


def test_an_incomplete_day_is_held_back_until_its_rows_land(spark):
    root, lake = new_workspace(spark, "held-back"), new_workspace(spark, "held-back-lake")
    product = lambda day: ("P1", "s", "n", "b", "c", "1", "USD", "3", "true", f"{day}T00:00:00Z", day)
    review = lambda day: (f"R{day}", "U1", "P1", "4", "fine", f"{day}T00:00:00Z", f"{day}T00:00:00Z", day)
    _land(spark, root, [_event(d, "a") for d in DAYS if d != DAYS[1]], map(product, DAYS), map(review, DAYS))
    published = lambda: [(r.ingest_date, r.event_rows, r.published, r.serving_rows) for r in core.checked_publish(spark, root, lake).collect()]
    assert published() == [(DAYS[0], 1, True, 1), (DAYS[1], 0, False, 0), (DAYS[2], 1, True, 1)]
    _land(spark, root, [_event(DAYS[1], "a")])
    assert published() == [(d, 1, True, 1) for d in DAYS]


@pytest.mark.parametrize("secret", ["short", "é" * 40, "x" * 64])
def test_user_keys_are_hmacs(spark, secret):
    ids = ["U1", "u1", "", " U1", "ü", None]
    keys = spark.createDataFrame([(i,) for i in ids], "id string").select(keyed_digest(F.col("id"), secret)).collect()
    mac = lambda i: hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest()
    assert [k[0] for k in keys] == [None if i is None else mac(i) for i in ids]


def test_copies_for_outsiders_name_no_user(spark, sf0001):
    target = new_workspace(spark, "outside")
    copy = core.pseudonymised_copy(spark, sf0001, "made up for the test", target)
    events, reviews = (core.silver(spark, sf0001, s) for s in ("events", "reviews"))
    assert copy.count() == events.count() + reviews.count()
    users = events.select("user_id").union(reviews.select("user_id")).distinct().count()
    assert copy.select("user_key").distinct().count() == users
    for source, left_out in (("events", {"user_id"}), ("reviews", {"user_id", "review_text"})):
        written = spark.read.parquet(Lake(target).outside_copy(source))
        assert set(written.columns) == set(SILVER_SCHEMAS[source].fieldNames()) - left_out | {"user_key"}
    with pytest.raises(ValueError, match="secret"):
        core.pseudonymised_copy(spark, sf0001, "")


def test_a_rule_that_changes_nothing_gives_no_rows(spark, sf0001):
    products, events = core.silver(spark, sf0001, "products"), core.silver(spark, sf0001, "events")
    assert metric_changes(products, events, lambda rows: rows).count() == 0
    lost = metric_changes(products, events, lambda rows: rows.withColumn("event_type", F.expr("nullif(event_type, 'view')")))
    assert {r.metric for r in lost.select("metric").distinct().collect()} == {"total_views"}
