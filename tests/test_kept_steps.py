"""Steps that several later ones read are worked out once, and writes by day need no sorting."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.jobs.landing import land_jsonl_folders, read_landed
from shoplake.operators.graph import pagerank
from shoplake.session import prepare
from shoplake.sources.storage import overwrite_days, read_days
from shoplake.sources.tables import read_bronze


def counted(df):
    """The rows, and a counter of how often one has been worked out."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_pagerank_works_its_edges_out_once(spark):
    edges, seen = counted(spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0)], "src string, dst string, weight double"))
    ranks = {r[0]: r[1] for r in pagerank(edges).collect()}
    assert all(abs(rank - 1 / 3) < 1e-6 for rank in ranks.values()) and len(ranks) == 3
    assert seen.value == 3


def test_one_task_writes_more_days_than_it_keeps_files_open(spark, tmp_path):
    most = int(prepare(spark).conf.get("spark.sql.maxConcurrentOutputFileWriters"))
    assert most > 0  # with 0, every task sorts all its rows by day
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(most + 20)]
    rows = spark.range(5 * len(days), numPartitions=1).withColumn("ingest_date", F.date_add(F.lit(days[0]), (F.col("id") % len(days)).cast("int")))
    assert overwrite_days(rows, str(tmp_path / "t"), days) == days
    assert sorted(read_days(spark, str(tmp_path / "t"), rows.schema).collect()) == sorted(rows.collect())


def test_landing_folders_of_streams_are_compressed(spark, sf0001, tmp_path):
    target = land_jsonl_folders(spark, sf0001, str(tmp_path / "landing"), ("events",))
    files = [f.name for f in (tmp_path / "landing").rglob("part-*")]
    assert files and all(name.endswith(".json.gz") for name in files)
    assert read_landed(spark, target, "events").count() == read_bronze(spark, sf0001, "events").count()
