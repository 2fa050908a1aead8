"""Data checks: what cleaning removed, what it could not read, and what gold leaves out.

Every check returns a DataFrame instead of printing, so it can be asserted on,
stored or published like any other table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shoplake.contracts import CONTRACTS, DAY, EVENT_METADATA_FIELDS, SILVER_SCHEMAS, field_or_null
from shoplake.functions.parsing import (
    fails_conversion,
    parse_flag,
    parse_instant,
    parse_number,
    parse_whole_number,
)
from shoplake.operators.metrics import count_events


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def reconcile_counts(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per source and day: rows landed, dropped for missing keys, duplicates removed, clean rows.

    One aggregation per source on (day, key) yields all four counts, since the
    clean rows are exactly the distinct present keys.
    """
    frames = []
    for source, df in bronze.items():
        contract = CONTRACTS[source]
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in contract.required])
        per_key = df.groupBy(DAY, contract.key).agg(
            F.count("*").alias("_n"), F.count_if(complete).alias("_ok")
        )
        kept = F.col("_ok") > 0
        per_day = per_key.groupBy(DAY).agg(
            F.sum("_n").alias("raw_rows"),
            F.sum(F.col("_n") - F.col("_ok")).alias("null_key_rows"),
            F.sum(F.when(kept, F.col("_ok") - 1).otherwise(0)).alias("duplicate_rows"),
            F.count_if(kept).alias("clean_rows"),
        )
        frames.append(per_day.select(F.lit(source).alias("source"), DAY, "raw_rows",
                                     "null_key_rows", "duplicate_rows", "clean_rows"))
    return union_all(frames)


def duplicate_key_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """Keys landed more than once in a day, with copies, distinct versions and a conflict flag.

    Repeated keys are found first with a narrow aggregate on (day, key); only
    their rows are then compared whole.
    """
    frames = []
    for source, df in bronze.items():
        key = CONTRACTS[source].key
        keyed = df.where(F.col(key).isNotNull())
        repeated = keyed.groupBy(DAY, key).agg(F.count("*").alias("copies")).where("copies > 1")
        rows = keyed.join(repeated.select(DAY, key), [DAY, key], "left_semi")
        versions = rows.groupBy(*df.columns).agg(F.count("*").alias("_n")).groupBy(DAY, key).agg(
            F.count("*").alias("versions")
        )
        out = repeated.join(versions, [DAY, key]).select(
            F.lit(source).alias("source"),
            DAY,
            F.col(key).alias("record_id"),
            "copies",
            "versions",
            (F.col("versions") > 1).alias("conflicting"),
        )
        frames.append(out)
    return union_all(frames)


# Checked fields per source in ascending name order: (field name, landed path, conversion).
CHECKED_FIELDS = {
    "products": (
        ("inventory", "inventory", parse_whole_number),
        ("is_active", "is_active", parse_flag),
        ("last_updated_utc", "last_updated_utc", parse_instant),
        ("price", "price", parse_number),
    ),
    "events": (
        ("event_ts_utc", "event_ts_utc", parse_instant),
        ("ingest_ts_utc", "ingest_ts_utc", parse_instant),
        ("order_value_usd", "metadata.order_value_usd", parse_number),
    ),
    "reviews": (
        ("ingest_ts_utc", "ingest_ts_utc", parse_instant),
        ("rating", "rating", parse_number),
        ("review_ts_utc", "review_ts_utc", parse_instant),
    ),
}


def quarantine_bad_values(bronze: dict[str, DataFrame]) -> DataFrame:
    """Landed rows with present values that fail their declared type, naming the fields."""
    frames = []
    for source, df in bronze.items():
        contract = CONTRACTS[source]
        failures = []
        for name, path, convert in CHECKED_FIELDS[source]:
            raw = field_or_null(df, path)
            failures.append(
                F.when(fails_conversion(raw, convert(raw)), F.struct(F.lit(name).alias("f"), raw.alias("v")))
            )
        bad = F.filter(F.array(*failures), lambda x: x.isNotNull())
        flagged = df.select(DAY, F.col(contract.key).alias("record_id"), bad.alias("_bad")).where(
            F.size("_bad") > 0
        )
        frames.append(
            flagged.select(
                F.lit(source).alias("source"),
                DAY,
                "record_id",
                F.transform("_bad", lambda x: x.getField("f")).alias("bad_fields"),
                F.transform("_bad", lambda x: x.getField("v")).alias("bad_values"),
            )
        )
    return union_all(frames)


def orphan_facts(products: DataFrame, events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Cleaned facts whose product is NULL or missing from that day's catalogue, per product."""
    catalogue = products.select(DAY, "product_id")
    frames = []
    for source, facts in (("events", events), ("reviews", reviews)):
        counted = facts.groupBy(DAY, "product_id").agg(F.count("*").alias("fact_rows"))
        orphans = counted.join(catalogue, [DAY, "product_id"], "left_anti")
        frames.append(orphans.select(F.lit(source).alias("source"), DAY, "product_id", "fact_rows"))
    return union_all(frames)


def schema_drift_report(bronze_events: DataFrame) -> DataFrame:
    """Metadata fields that appear or vanish from one arrival day to the next present day."""
    counts = bronze_events.groupBy(DAY).agg(
        *[
            F.count(field_or_null(bronze_events, f"metadata.{f}")).alias(f)
            for f in EVENT_METADATA_FIELDS
        ]
    )
    long = counts.unpivot(DAY, list(EVENT_METADATA_FIELDS), "field", "rows_with_field")
    order = Window.partitionBy("field").orderBy(DAY)
    compared = long.withColumn("_prev_rows", F.lag("rows_with_field").over(order))
    now = F.col("rows_with_field") > 0
    before = F.col("_prev_rows") > 0
    change = F.when(now & ~before, "added").when(~now & before, "removed")
    known = set(SILVER_SCHEMAS["events"].fieldNames())
    return compared.where(F.col("_prev_rows").isNotNull()).select(
        DAY,
        "field",
        change.alias("change"),
        F.col("rows_with_field").cast("long").alias("rows_with_field"),
        F.col("field").isin(*[f for f in EVENT_METADATA_FIELDS if f in known]).alias("known"),
    ).where(F.col("change").isNotNull())


def gold_silver_reconciliation(events: DataFrame, reviews: DataFrame, gold: DataFrame) -> DataFrame:
    """Per day, silver fact totals against gold totals and what the product join lost."""
    ev = events.groupBy(DAY).agg(
        count_events("view").alias("silver_views"), count_events("purchase").alias("silver_orders")
    )
    rv = reviews.groupBy(DAY).agg(F.count("*").alias("silver_reviews"))
    gd = gold.groupBy(DAY).agg(
        F.sum("total_views").alias("gold_views"),
        F.sum("total_orders").alias("gold_orders"),
        F.sum("review_count").alias("gold_reviews"),
    )
    zero = F.lit(0).cast("long")
    out = ev.join(rv, DAY, "full").join(gd, DAY, "left")
    cols = {}
    for name in ("silver_views", "silver_orders", "silver_reviews", "gold_views", "gold_orders", "gold_reviews"):
        cols[name] = F.coalesce(F.col(name), zero)
    return out.select(
        DAY,
        cols["silver_views"].alias("silver_views"),
        cols["gold_views"].alias("gold_views"),
        (cols["silver_views"] - cols["gold_views"]).alias("lost_views"),
        cols["silver_orders"].alias("silver_orders"),
        cols["gold_orders"].alias("gold_orders"),
        (cols["silver_orders"] - cols["gold_orders"]).alias("lost_orders"),
        cols["silver_reviews"].alias("silver_reviews"),
        cols["gold_reviews"].alias("gold_reviews"),
        (cols["silver_reviews"] - cols["gold_reviews"]).alias("lost_reviews"),
    )


GOLD_RULES = (
    "key_unique",
    "matches_catalogue",
    "event_metrics_consistent",
    "revenue_without_orders",
    "negative_metric",
    "rating_out_of_range",
)


def gold_integrity_check(gold: DataFrame, products: DataFrame) -> DataFrame:
    """Violations of the gold table's laws per day and rule."""
    per_key = gold.groupBy(DAY, "product_id").agg(F.count("*").alias("_n"))
    dupes = per_key.groupBy(DAY).agg(F.sum(F.col("_n") - 1).alias("key_unique"))
    views_null = F.col("total_views").isNull()
    orders_null = F.col("total_orders").isNull()
    negative: Column = (
        (F.col("total_views") < 0)
        | (F.col("total_orders") < 0)
        | (F.col("total_revenue") < 0)
        | (F.col("review_count") < 0)
    )
    laws = gold.groupBy(DAY).agg(
        F.count("*").alias("_gold_rows"),
        F.count_if(views_null != orders_null).alias("event_metrics_consistent"),
        F.count_if(
            F.col("total_revenue").isNotNull() & (orders_null | (F.col("total_orders") == 0))
        ).alias("revenue_without_orders"),
        F.count_if(F.coalesce(negative, F.lit(False))).alias("negative_metric"),
        F.count_if((F.col("avg_rating") < 1) | (F.col("avg_rating") > 5)).alias("rating_out_of_range"),
    )
    catalogue = products.groupBy(DAY).agg(F.count("*").alias("_catalogue_rows"))
    joined = laws.join(dupes, DAY, "left").join(catalogue, DAY, "left").withColumn(
        "matches_catalogue",
        F.abs(F.col("_gold_rows") - F.coalesce(F.col("_catalogue_rows"), F.lit(0))),
    )
    long = joined.select(DAY, *[F.col(r).cast("long").alias(r) for r in GOLD_RULES]).unpivot(
        DAY, list(GOLD_RULES), "rule", "violations"
    )
    return long.select(DAY, "rule", "violations", (F.col("violations") == 0).alias("passed"))


def _value_text(field: T.StructField) -> Column:
    """A column's value as text that is the same for equal values only."""
    column, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
    if kind in ("double", "float"):
        # -0.0 and 0.0 are one value; adding 0.0 maps both to 0.0.
        column = column + F.lit(0.0)
    elif kind == "timestamp":
        column = F.unix_micros(column)
    elif kind == "binary":
        column = F.hex(column)
    elif kind in ("struct", "array"):
        column = F.when(column.isNotNull(), F.to_json(F.struct(column)))
    return column.cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: position, type, row count, NULL count and exact distinct count.

    Each value is counted as a row of its own, with its column's position, so what a task
    keeps of a distinct value is that value and not a whole row.
    """
    fields = df.schema.fields
    columns = df.sparkSession.createDataFrame(
        [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(fields, 1)],
        "column_name string, position int, data_type string",
    )
    cells = F.array(*[F.struct(F.lit(i).alias("position"), _value_text(f).alias("value")) for i, f in enumerate(fields, 1)])
    values = df.select(F.inline(cells)).groupBy("position", "value").agg(F.count("*").alias("_n"))
    counts = values.groupBy("position").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    return columns.join(counts, "position", "left").select(
        "column_name",
        "position",
        "data_type",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("row_count", "null_count", "distinct_count")],
    )


def preview_rows(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """The first n rows in a repeatable order; values are never shortened."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def partition_inventory(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows per ingest date for each named table; a missing table is reported, not raised."""
    frames = []
    for name, path in tables.items():
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            frames.append(
                spark.createDataFrame(
                    [(name, None, None, False)],
                    "table_name string, ingest_date date, row_count bigint, present boolean",
                )
            )
            continue
        frames.append(
            df.groupBy(DAY).agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), DAY, "row_count", F.lit(True).alias("present")
            )
        )
    return union_all(frames)
