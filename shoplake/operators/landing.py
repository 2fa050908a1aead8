"""Landed JSON Lines: strict parsing, corrupt-record handling, schema discovery and landing.

Spark's JSON functions accept trailing text after the first object, so lines are
first checked to be one complete object each. Reading fields by the declared schema
and walking nested objects run on Spark's JSON and VARIANT functions too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.contracts import CONTRACTS, DAY

ID_FIELDS = {"events": "event_id", "reviews": "review_id", "products": "product_id"}


def is_json_object(value: str | Column) -> Column:
    """Whether a text is exactly one JSON object, blanks around it allowed.

    The text is read as the first of two array elements. It only leaves the known
    second one in its place if nothing is missing from it or trails behind it.
    """
    value = F.col(value) if isinstance(value, str) else value
    marked = F.from_json(
        F.concat(F.lit("["), value, F.lit(',{"~end":7}]')),
        "array<struct<`~end`:int>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    whole = (F.size(marked) == 2) & (F.get(marked, F.lit(1))["~end"] == 7) & value.rlike(r"^[ \t\r\n]*\{")
    return F.coalesce(whole, F.lit(False))


def json_record_schema(source: str) -> T.StructType:
    """The declared landed schema of a source, without the day (which the folder carries)."""
    schema = CONTRACTS[source].bronze_schema
    return T.StructType([f for f in schema.fields if f.name != DAY])


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """One row per landed line: whether it parsed, its id, product and key count, or the corrupt text."""
    flagged = lines.withColumn("parsed", is_json_object(F.col("value")))
    record = None
    for source, id_field in ID_FIELDS.items():
        parsed_fields = F.from_json(F.col("value"), json_record_schema(source))
        pair = F.struct(parsed_fields[id_field].alias("record_id"), parsed_fields["product_id"].alias("product_id"))
        record = F.when(F.col("source") == source, pair) if record is None else record.when(
            F.col("source") == source, pair
        )
    ok = F.col("parsed")
    return flagged.select(
        "file_name",
        "line_no",
        "source",
        DAY,
        "parsed",
        F.when(ok, record.getField("record_id")).alias("record_id"),
        F.when(ok, record.getField("product_id")).alias("product_id"),
        F.when(ok, F.size(F.json_object_keys("value"))).cast("int").alias("field_count"),
        F.when(~ok, F.col("value")).alias("corrupt"),
    )


def raw_line_stats(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines, unparseable non-blank lines and the last line number."""
    blank = F.col("value").rlike(r"^(?U)\s*$") | (F.col("value") == "")
    bad = ~blank & ~is_json_object(F.col("value"))
    return lines.groupBy("source", DAY, "file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(blank).alias("blank_count"),
        F.count_if(bad).alias("bad_count"),
        F.max("line_no").alias("max_line_no"),
    )


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: string, number, boolean, object, array or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _members(obj: Column) -> Column:
    return F.explode(obj.try_cast("map<string,variant>"))


def discover_schema(lines: DataFrame) -> DataFrame:
    """Every field path seen in valid JSON-object lines, with line counts, JSON types and first day.

    Nested objects are walked one level per pass; passes stop as soon as a
    level holds no objects.
    """
    # Of a repeated key the last value counts, as in the declared schemas.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # try_parse_json: a valid object Spark's parser still refuses must not fail the whole job.
    valid = lines.where(is_json_object(F.col("value"))).select(
        "source", DAY, F.try_parse_json("value").alias("_v")
    )
    level = valid.select("source", DAY, _members(F.col("_v")).alias("path", "_x"))
    levels = []
    while True:
        typed = level.withColumn("_type", json_type(F.col("_x")))
        levels.append(typed.select("source", DAY, "path", "_type"))
        nested = typed.where(F.col("_type") == "object")
        if nested.limit(1).count() == 0:
            break
        level = nested.select(
            "source", DAY, F.col("path").alias("_parent"), _members(F.col("_x")).alias("_key", "_x")
        ).select("source", DAY, F.concat_ws(".", "_parent", "_key").alias("path"), "_x")
    seen = levels[0]
    for more in levels[1:]:
        seen = seen.unionByName(more)
    return seen.groupBy("source", F.col("path").alias("field_path")).agg(
        F.count("*").alias("lines_with_field"),
        F.sort_array(F.collect_set("_type")).alias("json_types"),
        F.min(DAY).alias("first_seen"),
    )


def records_from_lines(lines: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Landed records of one source read by its declared schema, and the corrupt lines set aside."""
    mine = lines.where(F.col("source") == source).withColumn("_ok", is_json_object(F.col("value")))
    schema = json_record_schema(source)
    records = mine.where("_ok").select(F.from_json("value", schema).alias("_r"), DAY).select("_r.*", DAY)
    corrupt = mine.where(~F.col("_ok")).select("source", DAY, "file_name", "line_no", "value")
    return records, corrupt


def landed_already(df: DataFrame, folder: str) -> list[dt.date]:
    """Days of the rows for which the source's landing folder has a day folder."""
    jvm = df.sparkSession.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    days = sorted(r[0] for r in df.select(DAY).distinct().collect())
    return [day for day in days if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{DAY}={day}"))]


def land_jsonl(
    spark: SparkSession, frames: dict[str, DataFrame], target: str, overwrite: bool = False, compression: str = "none"
) -> list[str]:
    """Write landed rows as JSON Lines under ``source=<s>/ingest_date=<d>/``.

    NULL fields are omitted and a record whose fields are all NULL is written
    as ``{}``. Writing a source and day that already exist fails unless
    ``overwrite`` is set; with it, only the written days are replaced.
    Returns the folders written.
    """
    folders = {source: f"{target.rstrip('/')}/source={source}" for source in frames}
    if not overwrite:  # all are checked before any is written
        landed = {source: landed_already(df, folders[source]) for source, df in frames.items()}
        refused = [f"{source} {day}" for source, days in landed.items() for day in days]
        if refused:
            raise FileExistsError(f"already landed: {', '.join(refused)}")
    for source, df in frames.items():
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .json(folders[source], compression=compression)
        )
    return list(folders.values())
