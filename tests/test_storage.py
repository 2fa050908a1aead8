"""Table layout and rerun laws of the writing jobs."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.contracts import SILVER_SCHEMAS
from shoplake.jobs import analytics, core
from shoplake.plans import serving
from shoplake.plans.lake import Lake, landed_days, read_gold, read_silver, run_days, silver_frame
from shoplake.session import new_workspace
from shoplake.sources.storage import overwrite_day, overwrite_days


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_overwrite_day_replaces_one_day_and_clears_empty_results(spark, sf0001):
    lake = Lake(new_workspace(spark, "storage-test"))
    days = landed_days(spark, sf0001, sources=("events",))
    frame = silver_frame(spark, sf0001, "events")
    overwrite_days(frame, lake.silver("events"), days)
    # A local copy: the overwrites below replace the files it was read from.
    before = spark.createDataFrame(read_silver(spark, lake, "events").collect(), SILVER_SCHEMAS["events"])
    last = days[-1]
    overwrite_day(silver_frame(spark, sf0001, "events", last, last), lake.silver("events"), last)
    after = read_silver(spark, lake, "events")
    assert _same(before, after)
    empty = spark.createDataFrame([], SILVER_SCHEMAS["events"])
    overwrite_day(empty, lake.silver("events"), last)
    cleared = read_silver(spark, lake, "events")
    assert cleared.where(F.col("ingest_date") == last).count() == 0
    assert _same(cleared, before.where(F.col("ingest_date") != last))
    overwrite_days(empty, lake.silver("events"), [days[0]])
    assert read_silver(spark, lake, "events").where(F.col("ingest_date") == days[0]).count() == 0


def test_rerun_and_backfill_equal_daily_runs(spark, sf0001):
    days = landed_days(spark, sf0001)
    daily = Lake(new_workspace(spark, "daily"))
    for day in days[-3:]:
        run_days(spark, sf0001, daily, [day])
    run_days(spark, sf0001, daily, [days[-1]])
    range_lake = Lake(new_workspace(spark, "range"))
    core.backfill(spark, sf0001, range_lake, days[-3], days[-1])
    assert _same(read_gold(spark, daily), read_gold(spark, range_lake))
    assert read_gold(spark, range_lake).select("ingest_date").distinct().count() == 3


def test_clustered_files_hold_one_day_in_product_order(spark, sf0001):
    table = f"{new_workspace(spark, 'clustered-test')}/t"
    serving.write_clustered(core.gold(spark, sf0001), table, partitions=4)
    files = glob.glob(f"{table}/ingest_date=*/*.parquet")
    assert files
    for path in files:
        ids = pq.read_table(path, columns=["product_id"]).column("product_id").to_pylist()
        assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))
    back = serving.read_serving(spark, table)
    assert _same(back, core.gold(spark, sf0001))


def test_publish_replace_versus_single_dates(spark, sf0001):
    lake = Lake(new_workspace(spark, "publish-test"))
    days = landed_days(spark, sf0001)[-2:]
    run_days(spark, sf0001, lake, days)
    for day in days:
        serving.publish_replace(read_gold(spark, lake, day, day), lake.serving)
    assert [r.ingest_date for r in serving.read_serving(spark, lake.serving).select("ingest_date").distinct().collect()] == [days[-1]]
    kept = f"{lake.root}/history"
    for day in days + days:
        serving.publish_dates(read_gold(spark, lake, day, day), kept, [day])
    got = {r.ingest_date: r.row_count for r in core.rows_by_ingest_date(serving.read_serving(spark, kept)).collect()}
    want = {r.ingest_date: r.row_count for r in core.rows_by_ingest_date(read_gold(spark, lake)).collect()}
    assert got == want


def test_latest_snapshot_is_the_newest_day_only(spark, sf0001):
    gold = core.gold(spark, sf0001)
    newest = gold.agg(F.max("ingest_date")).first()[0]
    latest = serving.latest_snapshot(gold)
    assert {r[0] for r in latest.select("ingest_date").distinct().collect()} == {newest}
    assert latest.count() == gold.where(F.col("ingest_date") == newest).count()


def test_profile_table_matches_pandas(spark, sf0001):
    events = core.silver(spark, sf0001, "events")
    pdf = events.toPandas()
    got = {r.column_name: r for r in analytics.profile_table(spark, sf0001).collect()}
    for position, column in enumerate(events.columns, start=1):
        row = got[column]
        values = pdf[column]
        assert row.position == position and row.row_count == len(pdf)
        assert row.null_count == int(values.isna().sum())
        assert row.distinct_count == values.dropna().nunique()


def test_partition_inventory_reports_missing_tables(spark, sf0001):
    rows = analytics.partition_inventory(spark, sf0001).collect()
    missing = [r for r in rows if r.table_name == "missing_table"]
    assert len(missing) == 1 and missing[0].present is False and missing[0].row_count is None
    events = {r.ingest_date: r.row_count for r in rows if r.table_name == "bronze_events"}
    assert sum(events.values()) == spark.read.parquet(f"{sf0001}/bronze_events.parquet").count()


def test_days_are_dates(spark, sf0001):
    assert all(isinstance(d, dt.date) for d in landed_days(spark, sf0001))


def test_jobs_read_a_written_lake_like_the_landed_tables(spark, sf0001):
    lake = Lake(new_workspace(spark, "lake-root"))
    run_days(spark, sf0001, lake, landed_days(spark, sf0001))
    for job in (analytics.conversion_funnel, analytics.category_daily_metrics, analytics.daily_kpis):
        # Sums of doubles depend on the order rows meet in, so doubles compare at 1e-6.
        assert _same(_rounded(job(spark, lake)), _rounded(job(spark, sf0001)))


def test_current_products_resume_after_a_stop(spark, sf0001):
    from shoplake.plans import current

    products = core.silver(spark, sf0001, "products")
    days = landed_days(spark, sf0001, sources=("products",))
    folder = new_workspace(spark, "current-test")
    current.merge_days(spark, products.where(F.col("ingest_date") <= days[4]), folder)
    assert current.merged_versions(spark, folder)[-1] == days[4]
    resumed = current.merge_days(spark, products, folder)
    again = current.merge_days(spark, products, folder)
    once = current.merge_days(spark, products, new_workspace(spark, "current-once"))
    assert _same(resumed, once) and _same(again, once)
    assert current.merged_versions(spark, folder) == [days[4], days[-1]]


def test_silver_build_reports_the_reconciled_counts(spark, sf0001):
    from shoplake.plans.lake import build_silver
    from shoplake.operators.quality import reconcile_counts
    from shoplake.sources.tables import read_bronze

    lake = Lake(new_workspace(spark, "counts-test"))
    days = landed_days(spark, sf0001, sources=("reviews",))
    got = build_silver(spark, sf0001, lake, "reviews", days)
    want = [tuple(r) for r in reconcile_counts({"reviews": read_bronze(spark, sf0001, "reviews")}).orderBy("ingest_date").collect()]
    assert got == want


def test_refresh_from_json_lines_equals_refresh_from_tables(spark, sf0001):
    from shoplake.contracts import CONTRACTS
    from shoplake.operators import landing
    from shoplake.sources.tables import read_bronze

    landing_root = f"{new_workspace(spark, 'jsonl-refresh')}/landing"
    landing.land_jsonl(spark, {s: read_bronze(spark, sf0001, s) for s in CONTRACTS}, landing_root)
    day = landed_days(spark, sf0001)[-1]
    assert landed_days(spark, landing_root, fmt="jsonl")[-1] == day
    from_tables, from_lines = Lake(new_workspace(spark, "t")), Lake(new_workspace(spark, "l"))
    core.refresh_day(spark, sf0001, from_tables, day)
    core.refresh_day(spark, landing_root, from_lines, day, fmt="jsonl")
    assert _same(read_gold(spark, from_tables), read_gold(spark, from_lines))
    assert _same(serving.read_serving(spark, from_tables.serving), serving.read_serving(spark, from_lines.serving))


def test_any_number_of_days_is_replaced_in_one_write(spark):
    table = f"{new_workspace(spark, 'long-range')}/t"
    first = dt.date(2058, 1, 1)
    days = [first + dt.timedelta(n) for n in range(730)]  # spans two bitmaps
    rows = spark.createDataFrame([(n, day) for n, day in enumerate(days)], "n int, ingest_date date").repartition(1)
    assert overwrite_days(rows, table, days) == days
    assert overwrite_days(rows.where("n % 365 != 7"), table, days) == [d for n, d in enumerate(days) if n % 365 != 7]
    left = {r.n for r in spark.read.schema(rows.schema).parquet(table).collect()}
    assert left == set(range(730)) - {7, 372}


def test_jobs_called_again_on_one_folder_give_the_same_rows(spark, sf0001):
    for job in (core.silver_reviews, core.publish_product_metrics, core.backfill_date_range, core.publish_single_date,
                core.clustered_serving_table, analytics.current_products_upsert):
        target = new_workspace(spark, "again")
        first = _rounded(job(spark, sf0001, target=target)).collect()
        assert sorted(map(str, _rounded(job(spark, sf0001, target=target)).collect())) == sorted(map(str, first)), job
        assert first


def test_empty_landed_tables_give_empty_results(spark):
    from shoplake.contracts import CONTRACTS

    root = new_workspace(spark, "empty-tables")
    for contract in CONTRACTS.values():
        spark.createDataFrame([], contract.bronze_schema).write.parquet(f"{root}/{contract.bronze_table}.parquet")
    for job in (core.silver_events, core.gold_product_metrics, core.publish_product_metrics, core.daily_refresh,
                core.backfill_date_range, core.publish_single_date, core.overwrite_day_partition,
                analytics.current_products_upsert):
        result = job(spark, root)
        assert result.columns and result.count() == 0, job


def test_profile_keeps_values_apart_and_does_not_copy_whole_rows(spark):
    rows = [(0.0, "a", b"\xff", [1, None]), (-0.0, "A", b"\xfe", [1]), (float("nan"), "a ", b"\xff", None), (None, None, None, [1])]
    profile = quality.profile_table(spark.createDataFrame(rows, "x double, t string, b binary, l array<int>"))
    got = {r.column_name: (r.position, r.row_count, r.null_count, r.distinct_count) for r in profile.collect()}
    assert got == {"x": (1, 4, 1, 2), "t": (2, 4, 1, 3), "b": (3, 4, 1, 2), "l": (4, 4, 1, 2)}
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    empty = quality.profile_table(spark.createDataFrame([], "x double")).collect()
    assert [tuple(r) for r in empty] == [("x", 1, "double", 0, 0, 0)]
