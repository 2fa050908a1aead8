"""Roll-ups, rankings and time comparisons over gold and silver rows.

Rankings keep a per-group top-k with ``row_number() <= k``, which Spark runs as
a partial limit before the shuffle and a final one after it. Time comparisons
work on rows already aggregated to one per (entity, day), so per-entity
windows hold at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.contracts import DAY
from shoplake.operators.metrics import count_events, event_metrics, is_event, purchase_revenue

PRODUCT = "product_id"


def category_daily_metrics(gold: DataFrame, reviews: DataFrame) -> DataFrame:
    """Gold rolled up to (day, category), with the mean over all the products' ratings."""
    rating_sums = reviews.groupBy(DAY, PRODUCT).agg(
        F.sum("rating").alias("_rating_sum"), F.count("rating").alias("_rating_n")
    )
    rows = gold.join(rating_sums, [DAY, PRODUCT], "left")
    g = rows.groupBy(DAY, "category").agg(
        F.count("*").alias("products"),
        F.sum("total_views").alias("total_views"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("review_count").alias("reviews"),
        F.sum("_rating_sum").alias("_rating_sum"),
        F.sum("_rating_n").alias("_rating_n"),
    )
    return g.select(
        DAY, "category", "products", "total_views", "total_orders", "total_revenue", "reviews",
        F.when(F.col("_rating_n") > 0, F.col("_rating_sum") / F.col("_rating_n")).alias("avg_rating"),
    )


def brand_category_rollup(gold: DataFrame) -> DataFrame:
    """Per day: (brand, category) groups, brand subtotals and the day total."""
    g = gold.groupingSets(
        [[DAY, "brand", "category"], [DAY, "brand"], [DAY]], DAY, "brand", "category"
    ).agg(
        F.count("*").alias("products"),
        F.sum("total_views").alias("total_views"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_revenue").alias("total_revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "brand_category").when(F.col("_gid") == 1, "brand").otherwise(
        "total"
    )
    return g.select(
        DAY, level.alias("level"), "brand", "category", "products", "total_views", "total_orders",
        "total_revenue",
    )


def top_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    """The first k rows of each group in ``order``, with a 1-based ``rank``."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def top_products_by_revenue(gold: DataFrame, k: int = 10) -> DataFrame:
    """Per day and category, the k products with the highest revenue."""
    ranked = top_per_group(
        gold.where(F.col("total_revenue").isNotNull()),
        [DAY, "category"],
        [F.col("total_revenue").desc(), F.col(PRODUCT).asc()],
        k,
    )
    return ranked.select(DAY, "category", "rank", PRODUCT, "name", "total_revenue", "total_orders")


def newest_catalogue_entry(products: DataFrame) -> DataFrame:
    """Each product's name and category from its newest catalogue day."""
    newest = products.groupBy(PRODUCT).agg(
        F.max(F.struct(DAY, "name", "category")).alias("_newest")
    )
    return newest.select(
        PRODUCT, F.col("_newest.name").alias("name"), F.col("_newest.category").alias("category")
    )


def top_rated_products(
    reviews: DataFrame, products: DataFrame, min_rated: int = 20, k: int = 100
) -> DataFrame:
    """The k best-rated products over all days among those with enough rated reviews."""
    rated = reviews.where(F.col("rating").isNotNull()).groupBy(PRODUCT).agg(
        F.count("*").alias("rated_reviews"), F.avg("rating").alias("avg_rating")
    )
    order = [F.col("avg_rating").desc(), F.col("rated_reviews").desc(), F.col(PRODUCT).asc()]
    top = rated.where(F.col("rated_reviews") >= min_rated).orderBy(*order).limit(k)
    named = top.join(newest_catalogue_entry(products), PRODUCT, "left")
    # Ranking the at most k kept rows needs no partitioning.
    ranked = named.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", PRODUCT, "name", "category", "rated_reviews", "avg_rating")


def day_number(c: str = DAY) -> Column:
    return F.unix_date(F.col(c))


def rolling_7day_product_metrics(events: DataFrame) -> DataFrame:
    """Per product and day with events: views, orders and revenue over the trailing seven days."""
    daily = event_metrics(events)
    window = Window.partitionBy(PRODUCT).orderBy(day_number()).rangeBetween(-6, 0)
    return daily.select(
        PRODUCT,
        DAY,
        F.sum("total_views").over(window).alias("views_7d"),
        F.sum("total_orders").over(window).alias("orders_7d"),
        F.sum("total_revenue").over(window).alias("revenue_7d"),
    )


def day_over_day_change(gold: DataFrame) -> DataFrame:
    """Per gold row, the same product's metrics on the previous calendar day and the change."""
    cur = gold.alias("cur")
    prev = gold.select(
        PRODUCT,
        F.date_add(F.col(DAY), 1).alias(DAY),
        F.col("total_views").alias("prev_views"),
        F.col("total_orders").alias("prev_orders"),
        F.col("total_revenue").alias("prev_revenue"),
    )
    joined = cur.join(prev, [PRODUCT, DAY], "left")
    return joined.select(
        PRODUCT,
        DAY,
        "total_views",
        "prev_views",
        (F.col("total_views") - F.col("prev_views")).alias("views_change"),
        "total_orders",
        "prev_orders",
        (F.col("total_orders") - F.col("prev_orders")).alias("orders_change"),
        "total_revenue",
        "prev_revenue",
        (F.col("total_revenue") - F.col("prev_revenue")).alias("revenue_change"),
    )


def revenue_anomalies(
    events: DataFrame, products: DataFrame, sigmas: float = 3.0, lookback: int = 7, min_days: int = 3
) -> DataFrame:
    """Category-days whose revenue lies more than ``sigmas`` deviations from the previous week."""
    purchases = events.where(is_event("purchase") & F.col(PRODUCT).isNotNull()).groupBy(
        DAY, PRODUCT
    ).agg(F.sum("order_value_usd").alias("_value"))
    by_category = (
        products.select(DAY, PRODUCT, "category")
        .join(purchases, [DAY, PRODUCT])
        .groupBy("category", DAY)
        .agg(F.sum("_value").alias("_revenue"))
    )
    # One row per (category, event day); the day list is one small value per day of data.
    days = events.select(F.sort_array(F.collect_set(DAY))).scalar()
    grid = products.select("category").distinct().select(
        "category", F.explode(days).alias(DAY)
    )
    # NULL is a category of its own, so categories match NULL-safely.
    matched = grid.join(
        by_category.withColumnRenamed("category", "_c").withColumnRenamed(DAY, "_d"),
        F.col("category").eqNullSafe(F.col("_c")) & (F.col(DAY) == F.col("_d")),
        "left",
    )
    series = matched.drop("_c", "_d").withColumn("revenue", F.coalesce(F.col("_revenue"), F.lit(0.0)))
    window = Window.partitionBy("category").orderBy(day_number()).rangeBetween(-lookback, -1)
    stats = series.select(
        "category",
        DAY,
        "revenue",
        F.count("revenue").over(window).alias("_n"),
        F.avg("revenue").over(window).alias("baseline_mean"),
        F.stddev_pop("revenue").over(window).alias("baseline_stddev"),
    )
    flagged = stats.where(
        (F.col("_n") >= min_days)
        & (F.col("baseline_stddev") > 0)
        & (F.abs(F.col("revenue") - F.col("baseline_mean")) > sigmas * F.col("baseline_stddev"))
    )
    return flagged.select(
        "category",
        DAY,
        "revenue",
        "baseline_mean",
        "baseline_stddev",
        ((F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_stddev")).alias("z"),
    )


def order_level_revenue(events: DataFrame) -> DataFrame:
    """Purchase events collapsed into orders per day."""
    orders = events.where(is_event("purchase") & F.col("order_id").isNotNull())
    return orders.groupBy(DAY, "order_id").agg(
        F.count("*").alias("purchase_events"),
        F.count_distinct(PRODUCT).alias("products"),
        F.sum("order_value_usd").alias("order_value"),
        F.min("event_ts_utc").alias("first_event_ts"),
    )


def rating_band(rating: Column) -> Column:
    """positive at 4 or more, negative at 2 or less, otherwise (NULL included) neutral."""
    return F.when(rating >= 4, "positive").when(rating <= 2, "negative").otherwise("neutral")


def rating_band_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per product, day and sentiment band."""
    return reviews.groupBy(DAY, PRODUCT, rating_band(F.col("rating")).alias("band")).agg(
        F.count("*").alias("reviews")
    )


def daily_kpis(products: DataFrame, events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Shop-wide totals per day from cleaned rows, orphan facts included."""
    per_user = events.groupBy(DAY, "user_id").agg(
        F.count("*").alias("_events"),
        count_events("view").alias("_views"),
        count_events("purchase").alias("_purchases"),
        purchase_revenue().alias("_revenue"),
    )
    ev = per_user.groupBy(DAY).agg(
        F.sum("_events").alias("events"),
        F.count("user_id").alias("active_users"),
        F.sum("_views").alias("views"),
        F.sum("_purchases").alias("purchases"),
        F.sum("_revenue").alias("revenue"),
    )
    pr = products.groupBy(DAY).agg(F.count("*").alias("catalogue_products"))
    rv = reviews.groupBy(DAY).agg(
        F.count("*").alias("reviews"), F.avg("rating").alias("mean_rating")
    )
    out = ev.join(pr, DAY, "full").join(rv, DAY, "full")
    zero = F.lit(0).cast("long")
    return out.select(
        DAY,
        F.coalesce("events", zero).alias("events"),
        F.coalesce("active_users", zero).alias("active_users"),
        F.coalesce("views", zero).alias("views"),
        F.coalesce("purchases", zero).alias("purchases"),
        "revenue",
        F.coalesce("catalogue_products", zero).alias("catalogue_products"),
        F.coalesce("reviews", zero).alias("reviews"),
        "mean_rating",
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Events per arrival day by days between event date and arrival day, with shares."""
    lag_days = F.datediff(F.col(DAY), F.to_date(F.col("event_ts_utc"))).cast("int")
    g = events.groupBy(DAY, lag_days.alias("lag_days")).agg(F.count("*").alias("events"))
    total = F.sum("events").over(Window.partitionBy(DAY))
    return g.select(DAY, "lag_days", "events", (F.col("events") / total).alias("share"))


def catalogue_coverage(gold: DataFrame) -> DataFrame:
    """Per day: catalogue size and the share of its products that were viewed and ordered."""
    g = gold.groupBy(DAY).agg(
        F.count("*").alias("catalogue_products"),
        F.count_if(F.col("total_views") > 0).alias("viewed_products"),
        F.count_if(F.col("total_orders") > 0).alias("ordered_products"),
    )
    return g.select(
        DAY, "catalogue_products", "viewed_products", "ordered_products",
        (F.col("viewed_products") / F.col("catalogue_products")).alias("viewed_share"),
        (F.col("ordered_products") / F.col("catalogue_products")).alias("ordered_share"),
    )
