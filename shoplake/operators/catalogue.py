"""Catalogue checks and history over the daily product snapshots.

Snapshot-to-snapshot comparisons pair each day with the previous day present
in the data through a day map (one row per day of data), so they need one
equi-join on (day, product) rather than a per-product scan of all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.contracts import DAY

PRODUCT = "product_id"
# Attributes whose change starts a new product version.
TRACKED = ("sku", "name", "brand", "category", "price", "currency", "is_active")


def expected_sku(brand: Column, category: Column, product_id: Column) -> Column:
    """BRAND3-CATEGORY3-NNNNNN derived from brand, category and the product number."""
    digits = F.substring(product_id, 2, 1 << 20)
    number = F.regexp_replace(digits, r"^0+(?=\d)", "")
    padded = F.when(F.length(number) < 6, F.lpad(number, 6, "0")).otherwise(number)
    valid = digits.rlike(r"^\d+$")
    return F.when(
        brand.isNotNull() & category.isNotNull() & valid,
        F.concat_ws(
            "-",
            F.upper(F.substring(brand, 1, 3)),
            F.upper(F.substring(category, 1, 3)),
            padded,
        ),
    )


def sku_consistency(products: DataFrame) -> DataFrame:
    """Catalogue rows whose SKU is missing, underivable or differs from the derived one."""
    rows = products.withColumn(
        "expected_sku", expected_sku(F.col("brand"), F.col("category"), F.col(PRODUCT))
    )
    issue = F.col("sku").isNull() | F.col("expected_sku").isNull() | (F.col("sku") != F.col("expected_sku"))
    return rows.where(issue).select(DAY, PRODUCT, "sku", "expected_sku")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a side for broadcast only after checking that it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def price_band_check(
    products: DataFrame, category_prices: DataFrame, low: float = 0.7, high: float = 2.2
) -> DataFrame:
    """Catalogue rows priced outside [low, high] times their category's base, or lacking either."""
    bases = bounded_broadcast(category_prices.select("category", "base_price"), 100_000)
    rows = products.join(bases, "category", "left")
    price, base = F.col("price"), F.col("base_price")
    reason = (
        F.when(price.isNull(), "no_price")
        .when(base.isNull(), "no_category")
        .when((price < F.lit(low) * base) | (price > F.lit(high) * base), "out_of_band")
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        DAY, PRODUCT, "category", "price", "base_price", "reason", F.try_divide(price, base).alias("ratio")
    )


def stock_status_check(products: DataFrame) -> DataFrame:
    """Rows whose active flag disagrees with stock (active exactly when inventory > 0)."""
    inv, active = F.col("inventory"), F.col("is_active")
    issue = (
        F.when(inv < 0, "negative_stock")
        .when(inv.isNull() | active.isNull(), "missing")
        .when(active != (inv > 0), "mismatch")
    )
    return products.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        DAY, PRODUCT, "inventory", "is_active", "issue"
    )


def day_map(products: DataFrame) -> DataFrame:
    """Days of the data with their position and previous day (one row per day)."""
    days = products.select(DAY).distinct()
    order = Window.orderBy(DAY)
    # Ordering the distinct days needs no partitioning: there is one row per day of data.
    return days.select(
        DAY,
        F.row_number().over(order).alias("_day_index"),
        F.lag(DAY).over(order).alias("_prev_day"),
    )


def product_scd2_history(products: DataFrame) -> DataFrame:
    """One row per product version with its validity interval.

    A version starts on a product's first day, when a tracked attribute
    changes from its previous present day, and when the product comes back
    after days of the data without it.
    """
    days = day_map(products)
    indexed = products.join(F.broadcast(days.select(DAY, "_day_index")), DAY)
    order = Window.partitionBy(PRODUCT).orderBy(DAY)
    changed = F.lit(False)
    for attr in TRACKED:
        changed = changed | ~F.col(attr).eqNullSafe(F.lag(attr).over(order))
    prev_index = F.lag("_day_index").over(order)
    starts = prev_index.isNull() | (F.col("_day_index") - prev_index > 1) | changed
    flagged = indexed.withColumn("_start", starts.cast("int")).withColumn(
        "version", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    versions = flagged.groupBy(PRODUCT, "version").agg(
        F.min_by(F.struct(*TRACKED), F.col(DAY)).alias("_attrs"),
        F.min(DAY).alias("valid_from"),
        F.max(DAY).alias("valid_to"),
    )
    newest = products.select(F.max(DAY)).scalar()
    return versions.select(
        PRODUCT,
        "version",
        *[F.col(f"_attrs.{a}").alias(a) for a in TRACKED],
        "valid_from",
        "valid_to",
        (F.col("valid_to") == newest).alias("is_current"),
    )


CURRENT_COLUMNS = (
    "product_id", "sku", "name", "brand", "category", "price", "currency", "inventory",
    "is_active", "last_updated_utc", "first_seen", "last_seen",
)


def merge_catalogue(current: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert catalogue rows into the current-products table.

    Listed products take their newest row; unlisted ones keep theirs;
    ``first_seen`` and ``last_seen`` span every listing. Merging rows that are
    already merged leaves the table unchanged, so a day can be merged twice.
    """
    attrs = [c for c in CURRENT_COLUMNS if c not in (PRODUCT, "first_seen", "last_seen")]
    incoming = snapshot.select(
        PRODUCT, *attrs, F.col(DAY).alias("first_seen"), F.col(DAY).alias("last_seen")
    )
    rows = incoming if current is None else current.select(*CURRENT_COLUMNS).unionByName(incoming)
    merged = rows.groupBy(PRODUCT).agg(
        F.max_by(F.struct(*attrs), F.col("last_seen")).alias("_row"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select(PRODUCT, *[F.col(f"_row.{a}").alias(a) for a in attrs], "first_seen", "last_seen")


def inventory_change_log(products: DataFrame) -> DataFrame:
    """Inventory changes between a product's consecutive snapshots, with moves out of stock."""
    order = Window.partitionBy(PRODUCT).orderBy(DAY)
    rows = products.select(
        PRODUCT,
        DAY,
        F.lag(DAY).over(order).alias("prev_date"),
        F.lag("inventory").over(order).alias("prev_inventory"),
        "inventory",
    )
    inv, prev = F.col("inventory"), F.col("prev_inventory")
    return rows.where(F.col("prev_date").isNotNull() & ~inv.eqNullSafe(prev)).select(
        PRODUCT,
        DAY,
        "prev_date",
        "prev_inventory",
        "inventory",
        F.try_subtract(inv, prev).alias("delta"),
        F.coalesce((prev > 0) & (inv <= 0), F.lit(False)).alias("went_out_of_stock"),
    )


def catalogue_churn(products: DataFrame) -> DataFrame:
    """Products added, removed or repriced on each day against the previous snapshot."""
    days = F.broadcast(day_map(products))
    current = products.select(DAY, PRODUCT, F.col("price").alias("new_price")).join(
        days.select(DAY, "_prev_day"), DAY
    ).where(F.col("_prev_day").isNotNull())
    # Each snapshot re-keyed to the day that follows it.
    following = days.select(F.col("_prev_day").alias("_from"), F.col(DAY).alias("_next")).where(
        F.col("_from").isNotNull()
    )
    previous = products.select(F.col(DAY).alias("_from"), PRODUCT, F.col("price").alias("old_price")).join(
        following, "_from"
    ).select(F.col("_next").alias(DAY), PRODUCT, "old_price", F.lit(True).alias("_was_listed"))
    both = current.withColumn("_is_listed", F.lit(True)).join(previous, [DAY, PRODUCT], "full")
    status = (
        F.when(F.col("_was_listed").isNull(), "added")
        .when(F.col("_is_listed").isNull(), "removed")
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "repriced")
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        DAY, PRODUCT, "status", "old_price", "new_price"
    )
