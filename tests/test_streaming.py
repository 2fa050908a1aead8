"""Streaming jobs equal their batch tables, across restarts and late files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.contracts import CONTRACTS
from shoplake.jobs import core, streams
from shoplake.operators import landing
from shoplake.session import new_workspace
from shoplake.sources.tables import read_bronze
from shoplake.streaming import incremental as inc


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_with_late_days_equals_batch(spark, sf0001):
    work = new_workspace(spark, "stream-test")
    landing_root = f"{work}/landing"
    store = inc.ChangeStore(f"{work}/state")
    sources = ("products", "events", "reviews")
    frames = {s: read_bronze(spark, sf0001, s) for s in sources}
    days = sorted(r[0] for r in frames["events"].select("ingest_date").distinct().collect())
    early = {s: f.where(F.col("ingest_date") <= days[len(days) // 2]) for s, f in frames.items()}
    late = {s: f.where(F.col("ingest_date") > days[len(days) // 2]) for s, f in frames.items()}
    landing.land_jsonl(spark, early, landing_root)
    inc.start(spark, landing_root, store, sources, inc.refresh_gold, files_per_trigger=3).awaitTermination()
    first = inc.read_gold(spark, store).count()
    assert first > 0
    # A restart with nothing new changes nothing.
    inc.start(spark, landing_root, store, sources, inc.refresh_gold, files_per_trigger=3).awaitTermination()
    assert inc.read_gold(spark, store).count() == first
    landing.land_jsonl(spark, late, landing_root)
    inc.start(spark, landing_root, store, sources, inc.refresh_gold, files_per_trigger=2).awaitTermination()
    assert _same(inc.current_silver(spark, store, "events"), core.silver(spark, sf0001, "events"))
    assert _same(inc.read_gold(spark, store), core.gold(spark, sf0001))


def test_replayed_batch_is_idempotent(spark, sf0001):
    store = inc.ChangeStore(f"{new_workspace(spark, 'replay-test')}/state")
    rows = read_bronze(spark, sf0001, "events")
    batch = rows.select(
        F.lit("events").alias("source"), "ingest_date",
        F.to_json(F.struct(*[c for c in rows.columns if c != "ingest_date"])).alias("record"),
    )
    for _ in range(2):
        inc.append_changes(store, "events", inc._batch_rows(batch, "events"), 0)
    assert _same(inc.current_silver(spark, store, "events"), core.silver(spark, sf0001, "events"))
    assert CONTRACTS["events"].key == "event_id"


def test_newest_copy_wins_whichever_batch_brings_it(spark):
    # Made-up events: two copies of one key for the same day, landed in separate files.
    old = ("E1", "view", "2026-03-02T10:00:00Z")
    new = ("E1", "purchase", "2026-03-02T11:00:00Z")
    for copies in ((old, new), (new, old)):
        work = new_workspace(spark, "copies-test")
        store = inc.ChangeStore(f"{work}/state")
        for event_id, kind, received in copies:
            row = spark.createDataFrame([(event_id, kind, "P1", received)], "event_id string, event_type string, product_id string, ingest_ts_utc string")
            row.write.mode("append").json(f"{work}/landing/source=events/ingest_date=2026-03-02")
            inc.start(spark, f"{work}/landing", store, ("events",)).awaitTermination()
        assert [r.event_type for r in inc.current_silver(spark, store, "events").collect()] == ["purchase"]


def test_stream_job_called_again_on_one_folder_gives_the_same_rows(spark, sf0001):
    target = new_workspace(spark, "stream-again")
    first = streams.streaming_hourly_event_counts(spark, sf0001, target=target).collect()
    again = streams.streaming_hourly_event_counts(spark, sf0001, target=target).collect()
    assert first and sorted(first) == sorted(again)


def test_changes_to_read_stay_few_over_many_batches(spark):
    # Made-up events: every batch brings a new one, and a newer copy of the first.
    store = inc.ChangeStore(f"{new_workspace(spark, 'merge-test')}/state")
    day = dt.date(2026, 3, 2)
    given = "source string, ingest_date date, event_id string, event_type string, product_id string, ingest_ts_utc string"
    for batch_id in range(6):
        stamp = f"2026-03-02T10:00:0{batch_id}Z"
        rows = spark.createDataFrame(
            [("events", day, "E", f"kind{batch_id}", "P1", stamp), ("events", day, f"E{batch_id}", "view", "P1", stamp)], given
        )
        record = F.to_json(F.struct("event_id", "event_type", "product_id", "ingest_ts_utc")).alias("record")
        batch = rows.select("source", "ingest_date", record)
        for _ in range(1 + batch_id % 2):  # every other batch is replayed
            inc.append_changes(store, "events", inc._batch_rows(batch, "events"), batch_id)
            inc.merge_changes(spark, store, "events", [day], batch_id, most=2)
        assert len(inc.change_folders(spark, store, "events")["2026-03-02"]) <= 2
    got = {r.event_id: r.event_type for r in inc.current_silver(spark, store, "events").collect()}
    assert got == {"E": "kind5"} | {f"E{i}": "view" for i in range(6)}


def test_days_are_refreshed_once_for_all_batches_and_again_after_new_changes(spark):
    # Made-up events: three batches for one day, then one more for another day.
    store = inc.ChangeStore(f"{new_workspace(spark, 'refresh-test')}/state")
    given = "ingest_date date, event_id string, event_type string, product_id string, source string"
    calls = []

    def land(batch_id, day):
        rows = spark.createDataFrame([(day, f"E{batch_id}", "view", "P1", "events")], given)
        inc.append_changes(store, "events", inc._batch_rows(rows, "events"), batch_id)

    def refresh(_spark, _store, days):
        calls.append(days)

    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    for batch_id in range(3):
        land(batch_id, first)
    for _ in range(2):
        inc.refresh_changed(spark, store, ("events",), refresh)
    assert calls == [[first]]
    land(3, second)
    inc.refresh_changed(spark, store, ("events",), refresh)
    assert calls == [[first], [second]]


def test_stream_job_refreshes_its_table_once_over_several_batches(spark, sf0001, monkeypatch):
    calls = []
    refresh = inc.refresh_hourly
    monkeypatch.setattr(inc, "refresh_hourly", lambda *given: (calls.append(given[2]), refresh(*given)))
    assert streams.streaming_hourly_event_counts(spark, sf0001, files_per_trigger=5).count() > 0
    assert len(calls) == 1
