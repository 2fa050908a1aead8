"""Runnable streaming jobs: landed rows are read as a file stream and merged incrementally.

Each job lands the bronze tables as JSON Lines folders (the shape the stream
reads in production), runs the stream until every landed file is processed
and returns the table it maintains. The folder ``target`` keeps the landed files
and the stream's progress: a later call lands and reads only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.jobs.landing import land_jsonl_folders
from shoplake.session import new_workspace, prepare
from shoplake.streaming import incremental as inc


def _run(
    spark: SparkSession,
    root: str,
    sources: tuple[str, ...],
    refresh: inc.Refresher | None,
    files: int,
    target: str | None,
) -> inc.ChangeStore:
    prepare(spark)
    work = target or new_workspace(spark, "stream")
    landing_root = land_jsonl_folders(spark, root, f"{work}/landing", sources)
    store = inc.ChangeStore(f"{work}/state")
    inc.start(spark, landing_root, store, sources, files_per_trigger=files).awaitTermination()
    if refresh is not None:
        inc.refresh_changed(spark, store, sources, refresh)
    return store


def streaming_silver_events(
    spark: SparkSession, root: str, files_per_trigger: int = 64, target: str | None = None
) -> DataFrame:
    """Silver events kept up to date from a stream of landed event files."""
    store = _run(spark, root, ("events",), None, files_per_trigger, target)
    return inc.current_silver(spark, store, "events")


def streaming_hourly_event_counts(
    spark: SparkSession, root: str, files_per_trigger: int = 64, target: str | None = None
) -> DataFrame:
    """Hourly event counts per product, late rows merged into their windows."""
    store = _run(spark, root, ("events",), inc.refresh_hourly, files_per_trigger, target)
    return inc.read_hourly(spark, store)


def streaming_product_metrics(
    spark: SparkSession, root: str, files_per_trigger: int = 64, target: str | None = None
) -> DataFrame:
    """Per-product daily metrics maintained from catalogue, event and review streams."""
    store = _run(spark, root, ("products", "events", "reviews"), inc.refresh_gold, files_per_trigger, target)
    return inc.read_gold(spark, store)
