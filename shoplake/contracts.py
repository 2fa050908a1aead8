"""Declarative contracts of the landed (bronze) and cleaned (silver) tables.

A contract names, for one source, the declared landing schema, how each silver
column is derived from the landed text, the key that must be unique per arrival
day, the columns a row cannot lack, and the column that decides which copy of a
key is newest. The cleaning job is one function driven by these contracts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.parsing import parse_flag, parse_instant, parse_number, parse_whole_number

DAY = "ingest_date"

# Fields of the sparse metadata record that events carry.
EVENT_METADATA_FIELDS = (
    "device",
    "browser",
    "referrer",
    "campaign",
    "experiment_variant",
    "order_id",
    "order_value_usd",
    "coupon",
)

BRONZE_PRODUCTS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "product_id", "sku", "name", "brand", "category", "price", "currency",
        "inventory", "is_active", "last_updated_utc",
    )]
    + [T.StructField(DAY, T.DateType())]
)

BRONZE_EVENTS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "event_id", "user_id", "event_type", "product_id", "event_ts_utc", "ingest_ts_utc",
    )]
    + [
        T.StructField(
            "metadata",
            T.StructType([T.StructField(f, T.StringType()) for f in EVENT_METADATA_FIELDS]),
        ),
        T.StructField(DAY, T.DateType()),
    ]
)

BRONZE_REVIEWS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "review_id", "user_id", "product_id", "rating", "review_text", "review_ts_utc",
        "ingest_ts_utc",
    )]
    + [T.StructField(DAY, T.DateType())]
)


def field_or_null(df: DataFrame, path: str, data_type: str = "string") -> Column:
    """A (possibly nested) column, or a typed NULL when the input lacks it.

    Landed batches drift: a metadata field can be missing from a whole day, and
    the parent record can be a struct or a map. Absent fields yield NULL rather
    than an analysis error.
    """
    parts = path.split(".")
    schema: T.DataType = df.schema
    column: Column | None = None
    for part in parts:
        if isinstance(schema, T.StructType):
            names = {f.name: f for f in schema.fields}
            if part not in names:
                return F.lit(None).cast(data_type)
            column = F.col(part) if column is None else column.getField(part)
            schema = names[part].dataType
        elif isinstance(schema, T.MapType):
            column = F.try_element_at(column, F.lit(part))
            schema = schema.valueType
        else:
            return F.lit(None).cast(data_type)
    return column.cast(data_type)


@dataclass(frozen=True)
class SilverContract:
    """How one landed source becomes its silver table."""

    source: str
    bronze_table: str
    bronze_schema: T.StructType
    key: str
    required: tuple[str, ...]
    recency: str
    # Output columns in order, each derived from the landed frame.
    derive: Callable[[DataFrame], list[Column]]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.silver_schema.fields]

    @property
    def silver_schema(self) -> T.StructType:
        return SILVER_SCHEMAS[self.source]


def _products(df: DataFrame) -> list[Column]:
    text = partial(field_or_null, df)
    return [
        text("product_id").alias("product_id"),
        text("sku").alias("sku"),
        text("name").alias("name"),
        text("brand").alias("brand"),
        text("category").alias("category"),
        parse_number(text("price")).alias("price"),
        text("currency").alias("currency"),
        parse_whole_number(text("inventory")).alias("inventory"),
        parse_flag(text("is_active")).alias("is_active"),
        parse_instant(text("last_updated_utc")).alias("last_updated_utc"),
        F.col(DAY).cast("date").alias(DAY),
    ]


def _events(df: DataFrame) -> list[Column]:
    text = partial(field_or_null, df)

    def meta(name: str) -> Column:
        return field_or_null(df, f"metadata.{name}")

    return [
        text("event_id").alias("event_id"),
        parse_instant(text("event_ts_utc")).alias("event_ts_utc"),
        text("event_type").alias("event_type"),
        parse_instant(text("ingest_ts_utc")).alias("ingest_ts_utc"),
        text("product_id").alias("product_id"),
        text("user_id").alias("user_id"),
        meta("browser").alias("browser"),
        meta("campaign").alias("campaign"),
        meta("device").alias("device"),
        meta("experiment_variant").alias("experiment_variant"),
        meta("order_id").alias("order_id"),
        parse_number(meta("order_value_usd")).alias("order_value_usd"),
        meta("referrer").alias("referrer"),
        F.col(DAY).cast("date").alias(DAY),
    ]


def _reviews(df: DataFrame) -> list[Column]:
    text = partial(field_or_null, df)
    return [
        text("review_id").alias("review_id"),
        text("product_id").alias("product_id"),
        text("user_id").alias("user_id"),
        parse_number(text("rating")).alias("rating"),
        text("review_text").alias("review_text"),
        parse_instant(text("review_ts_utc")).alias("review_ts_utc"),
        parse_instant(text("ingest_ts_utc")).alias("ingest_ts_utc"),
        F.col(DAY).cast("date").alias(DAY),
    ]


_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def schema_of(spec: str) -> T.StructType:
    """Schema from 'name type, ...' text, for the flat types of the written tables."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


SILVER_SCHEMAS = {
    "products": schema_of(
        "product_id string, sku string, name string, brand string, category string, "
        "price double, currency string, inventory int, is_active boolean, "
        "last_updated_utc timestamp, ingest_date date"
    ),
    "events": schema_of(
        "event_id string, event_ts_utc timestamp, event_type string, ingest_ts_utc timestamp, "
        "product_id string, user_id string, browser string, campaign string, device string, "
        "experiment_variant string, order_id string, order_value_usd double, referrer string, "
        "ingest_date date"
    ),
    "reviews": schema_of(
        "review_id string, product_id string, user_id string, rating double, review_text string, "
        "review_ts_utc timestamp, ingest_ts_utc timestamp, ingest_date date"
    ),
}

GOLD_SCHEMA = schema_of(
    "product_id string, name string, brand string, category string, total_views bigint, "
    "total_orders bigint, total_revenue double, avg_rating double, review_count bigint, "
    "ingest_date date"
)

PRODUCTS = SilverContract(
    source="products",
    bronze_table="bronze_products",
    bronze_schema=BRONZE_PRODUCTS_SCHEMA,
    key="product_id",
    required=("product_id",),
    recency="last_updated_utc",
    derive=_products,
)

EVENTS = SilverContract(
    source="events",
    bronze_table="bronze_events",
    bronze_schema=BRONZE_EVENTS_SCHEMA,
    key="event_id",
    required=("event_id",),
    recency="ingest_ts_utc",
    derive=_events,
)

REVIEWS = SilverContract(
    source="reviews",
    bronze_table="bronze_reviews",
    bronze_schema=BRONZE_REVIEWS_SCHEMA,
    key="review_id",
    required=("review_id", "product_id"),
    recency="ingest_ts_utc",
    derive=_reviews,
)

CONTRACTS = {c.source: c for c in (PRODUCTS, EVENTS, REVIEWS)}
