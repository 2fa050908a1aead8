"""Upkeep of a lake: changed days, erased users, small files, names in SQL, and stops midway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.contracts import BRONZE_EVENTS_SCHEMA, CONTRACTS
from shoplake.jobs import core, streams
from shoplake.operators.fingerprints import changed_days
from shoplake.plans import serving, upkeep
from shoplake.plans.lake import Lake, landed_days, read_gold, read_silver, run_days
from shoplake.session import new_workspace
from shoplake.sources.storage import overwrite_days
from shoplake.sources.tables import read_bronze


def _rows(df) -> list[str]:
    return sorted(str(tuple(round(v, 6) if isinstance(v, float) else v for v in r)) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark, sf0001) -> str:
    """The last four landed days, so that lakes are quick to build."""
    root, days = new_workspace(spark, "upkeep-landed"), landed_days(spark, sf0001)
    for source, contract in CONTRACTS.items():
        read_bronze(spark, sf0001, source, days[-4]).coalesce(1).write.parquet(f"{root}/{contract.bronze_table}.parquet")
    return root


def _add_event(spark, root: str, day: dt.date, event_id: str) -> None:
    """One more made-up event for a day that has landed before."""
    row = (event_id, "U1", "view", "P0000001", f"{day}T10:00:00Z", f"{day}T10:00:01Z", None, day)
    spark.createDataFrame([row], BRONZE_EVENTS_SCHEMA).write.mode("append").parquet(f"{root}/bronze_events.parquet")


def _copy(spark, root: str) -> str:
    target = new_workspace(spark, "landed-copy")
    for source, contract in CONTRACTS.items():
        read_bronze(spark, root, source).coalesce(1).write.parquet(f"{target}/{contract.bronze_table}.parquet")
    return target


def test_only_changed_days_are_built_again(spark, landed):
    root, lake = _copy(spark, landed), Lake(new_workspace(spark, "catch-up"))
    days = landed_days(spark, root)
    first = upkeep.refresh_changed_days(spark, root, lake, at_once=3)
    assert [(r.ingest_date, r.action) for r in first.collect()] == [(d, "built") for d in days]
    _add_event(spark, root, days[1], "E-late")
    before = upkeep.data_files(spark, lake.silver("events"))
    again = {r.ingest_date: (r.action, r.gold_rows) for r in upkeep.refresh_changed_days(spark, root, lake).collect()}
    assert {d: a for d, (a, _) in again.items()} == {d: "rebuilt" if d == days[1] else "kept" for d in days}
    assert _rows(read_gold(spark, lake)) == _rows(core.gold(spark, root))
    assert sum(n for _, n in again.values()) == core.gold(spark, root).count()
    assert {d: v for d, v in before.items() if d != days[1]} == {
        d: v for d, v in upkeep.data_files(spark, lake.silver("events")).items() if d != days[1]
    }
    assert {r.action for r in upkeep.refresh_changed_days(spark, root, lake).collect()} == {"kept"}


def test_catching_up_goes_on_after_a_stop(spark, landed, monkeypatch):
    lake, days, calls = Lake(new_workspace(spark, "stopped")), landed_days(spark, landed), []

    def stops(spark, root, lake, some, fmt="parquet"):
        if len(calls) == 1:
            raise RuntimeError("stopped")
        calls.append(some)
        run_days(spark, root, lake, some, fmt)

    monkeypatch.setattr(upkeep, "run_days", stops)
    with pytest.raises(RuntimeError):
        upkeep.refresh_changed_days(spark, landed, lake, at_once=2)
    monkeypatch.undo()
    actions = [r.action for r in upkeep.refresh_changed_days(spark, landed, lake).collect()]
    assert actions == ["kept", "kept", "built", "built"] and len(days) == 4
    assert _rows(read_gold(spark, lake)) == _rows(core.gold(spark, landed))


def test_fingerprints_see_repeats_and_moved_values_but_no_order(spark):
    day = dt.date(2026, 3, 1)
    schema = "a string, r struct<x: string, y: string>, ingest_date date"
    rows = [("1", ("p", None), day), ("2", None, day), ("2", None, day)]
    base = spark.createDataFrame(rows, schema)
    assert changed_days(spark.createDataFrame(rows[::-1], schema), base) == []
    for other in (rows[:2], [*rows, rows[0]], [("1", (None, "p"), day), *rows[1:]], [rows[0], ("2", (None, None), day), rows[2]]):
        assert changed_days(spark.createDataFrame(other, schema), base) == [day]


def test_erased_users_stay_out(spark, landed):
    lake, days = Lake(new_workspace(spark, "erase")), landed_days(spark, landed)
    run_days(spark, landed, lake, days)
    counts = read_silver(spark, lake, "events").where("user_id is not null").groupBy("user_id").count()
    users = [r.user_id for r in counts.orderBy("count", "user_id").limit(2).collect()] + [counts.orderBy(F.desc("count")).first().user_id]
    gone = F.coalesce(F.col("user_id").isin(*users), F.lit(False))
    want = {s: core.silver(spark, landed, s).where(~gone) for s in ("events", "reviews")}
    removed = {r.ingest_date: r for r in core.user_erasure(spark, lake.root, users).collect()}
    lost = core.silver(spark, landed, "events").where(gone).groupBy("ingest_date").count().collect()
    assert {r.ingest_date: r["count"] for r in lost} == {d: r.removed_events for d, r in removed.items() if r.removed_events}
    gold = core.gold_frame(core.silver(spark, landed, "products"), want["events"], want["reviews"])
    for _ in range(2):  # as erased, and after building every day again from landed rows
        assert all(_rows(read_silver(spark, lake, s)) == _rows(rows) for s, rows in want.items())
        assert _rows(read_gold(spark, lake)) == _rows(gold)
        run_days(spark, landed, lake, days)
    assert core.user_erasure(spark, lake.root, users).count() == 0


def test_small_files_are_merged_even_after_a_stop(spark, landed, monkeypatch):
    lake, days = Lake(new_workspace(spark, "small-files")), landed_days(spark, landed)
    run_days(spark, landed, lake, days)
    overwrite_days(core.silver(spark, landed, "events").repartition(4), lake.silver("events"), days)
    rows = _rows(read_silver(spark, lake, "events"))

    def stops(df, table, some):
        overwrite_days(df.limit(0), table, some[:2])  # two days are gone when it stops
        raise RuntimeError("stopped")

    monkeypatch.setattr(upkeep, "overwrite_days", stops)
    with pytest.raises(RuntimeError):
        upkeep.compact(spark, lake)
    monkeypatch.undo()
    report = upkeep.compact(spark, lake).where("table_name = 'silver_events'").collect()
    assert [r.ingest_date for r in report] == days and {r.files_after for r in report} == {1}
    assert _rows(read_silver(spark, lake, "events")) == rows
    files = upkeep.data_files(spark, lake.silver("events"))
    again = upkeep.compact(spark, lake).collect()
    assert all(r.files_before == r.files_after == 1 for r in again)
    assert upkeep.data_files(spark, lake.silver("events")) == files
    size = max(size for _, size in files.values())
    assert {r.files_after for r in upkeep.compact(spark, lake, size // 3).collect()} == {1}  # never more files than before


def test_a_name_in_sql_shows_the_day_just_published(spark, landed):
    for day in landed_days(spark, landed)[-2:]:
        core.daily_refresh(spark, landed, str(day), table_name="published")
        for name in ("published", "published_latest"):
            assert [r[0] for r in spark.sql(f"SELECT DISTINCT ingest_date FROM {name}").collect()] == [day]
    spark.sql("CREATE TABLE own_table (a int) USING parquet")
    with pytest.raises(ValueError, match="table of its own"):
        serving.name_table(spark, new_workspace(spark, "x"), "own_table")


def test_rows_that_arrive_late_for_a_landed_day_reach_the_streams(spark, landed):
    root, target = _copy(spark, landed), new_workspace(spark, "late-rows")
    jobs = {"a": streams.streaming_silver_events, "b": streams.streaming_product_metrics}
    for name, job in jobs.items():
        job(spark, root, target=f"{target}/{name}")
    _add_event(spark, root, landed_days(spark, root)[0], "E-late")
    wanted = {"a": core.silver(spark, root, "events"), "b": core.gold(spark, root)}
    for name, job in jobs.items():
        for _ in range(2):
            assert _rows(job(spark, root, target=f"{target}/{name}")) == _rows(wanted[name])
