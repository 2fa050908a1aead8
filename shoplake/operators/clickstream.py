"""Clickstream analytics over silver events.

Distinct-user counts are computed in two aggregation levels: first one row per
(group, user) with flags, then counts per group. Both levels combine partial
results map-side, so a hot product, campaign or user never concentrates raw
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.contracts import DAY
from shoplake.operators.metrics import count_events, is_event, purchase_revenue
from shoplake.operators.sequences import latest_marked_at_or_before, time_bucket

USER = "user_id"
PRODUCT = "product_id"
FUNNEL = (("view", "viewers"), ("add_to_cart", "carters"), ("checkout_start", "checkouts"), ("purchase", "buyers"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Distinct users per funnel stage for each product and day, with stage-to-stage rates."""
    stages = [t for t, _ in FUNNEL]
    staged = events.where(
        F.col(USER).isNotNull() & F.col(PRODUCT).isNotNull() & F.col("event_type").isin(*stages)
    )
    per_user = staged.groupBy(DAY, PRODUCT, USER).agg(
        *[F.max(is_event(t).cast("int")).alias(name) for t, name in FUNNEL]
    )
    counts = per_user.groupBy(DAY, PRODUCT).agg(
        *[F.sum(name).cast("long").alias(name) for _, name in FUNNEL]
    )
    return counts.select(
        DAY,
        PRODUCT,
        *[name for _, name in FUNNEL],
        ratio("carters", "viewers").alias("cart_rate"),
        ratio("checkouts", "carters").alias("checkout_rate"),
        ratio("buyers", "checkouts").alias("purchase_rate"),
    )


def _users_then_groups(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per-group counts with distinct users, via one row per (group, user) first."""
    per_user = events.groupBy(*keys, USER).agg(
        F.count("*").alias("_events"),
        count_events("view").alias("_views"),
        count_events("purchase").alias("_purchases"),
        purchase_revenue().alias("_revenue"),
    )
    return per_user.groupBy(*keys).agg(
        F.sum("_events").alias("events"),
        F.count(USER).alias("users"),
        F.sum("_views").alias("views"),
        F.sum("_purchases").alias("purchases"),
        F.sum("_revenue").alias("revenue"),
    )


def campaign_performance(events: DataFrame) -> DataFrame:
    """Traffic, purchases, revenue and conversion per day and campaign (NULL is a group)."""
    g = _users_then_groups(events, [DAY, "campaign"])
    return g.select(
        DAY, "campaign", "events", "users", "views", "purchases", "revenue",
        ratio("purchases", "views").alias("conversion"),
    )


def referrer_device_mix(events: DataFrame) -> DataFrame:
    """Events and distinct users per day for (referrer, device), each alone, and the day.

    NULL referrer or device values are groups of their own; ``level`` tells
    them apart from the subtotal rows.
    """
    per_user = events.groupBy(DAY, "referrer", "device", USER).agg(F.count("*").alias("_events"))
    levels = per_user.groupingSets(
        [[DAY, "referrer", "device"], [DAY, "referrer"], [DAY, "device"], [DAY]],
        DAY, "referrer", "device",
    ).agg(
        F.sum("_events").alias("events"),
        F.count_distinct(USER).alias("users"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "both")
        .when(F.col("_gid") == 1, "referrer")
        .when(F.col("_gid") == 2, "device")
        .otherwise("total")
    )
    return levels.select(DAY, level.alias("level"), "referrer", "device", "events", "users")


def experiment_variant_results(events: DataFrame) -> DataFrame:
    """Users, buyers, conversion and revenue per experiment variant over all days."""
    exposed = events.where(F.col("experiment_variant").isNotNull() & F.col(USER).isNotNull())
    per_user = exposed.groupBy("experiment_variant", USER).agg(
        F.max(is_event("purchase").cast("int")).alias("_bought"),
        purchase_revenue().alias("_revenue"),
    )
    g = per_user.groupBy("experiment_variant").agg(
        F.count("*").alias("users"),
        F.sum("_bought").cast("long").alias("buyers"),
        F.sum("_revenue").alias("revenue"),
    )
    return g.select(
        "experiment_variant", "users", "buyers",
        ratio("buyers", "users").alias("conversion"),
        "revenue",
        ratio("revenue", "users").alias("revenue_per_user"),
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """(day, user, product) groups with an add to cart and no purchase of that product."""
    keyed = events.where(F.col(USER).isNotNull() & F.col(PRODUCT).isNotNull())
    g = keyed.groupBy(DAY, USER, PRODUCT).agg(
        count_events("add_to_cart").alias("adds"),
        count_events("remove_from_cart").alias("removes"),
        count_events("purchase").alias("_purchases"),
        F.max(F.when(is_event("add_to_cart"), F.col("event_ts_utc"))).alias("last_add_ts"),
    )
    return g.where((F.col("adds") > 0) & (F.col("_purchases") == 0)).select(
        DAY, USER, PRODUCT, "adds", "removes", "last_add_ts"
    )


SESSION_GAP_SECONDS = 30 * 60


def session_buckets(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A user's events by half hour, and a summary of each half hour with the number of its session.

    Events are summarised per (user, 30-minute bucket). Two events in one
    bucket are less than thirty minutes apart, so a session can only start at
    a bucket's first event; whether it does depends on the previous non-empty
    bucket's last event. Numbering sessions therefore needs only the small
    bucket summary, ordered per user, never the user's raw events.
    """
    timed = events.where(F.col(USER).isNotNull() & F.col("event_ts_utc").isNotNull()).withColumn(
        "_b", time_bucket("event_ts_utc", SESSION_GAP_SECONDS)
    )
    buckets = timed.groupBy(USER, "_b").agg(
        F.min("event_ts_utc").alias("_first"),
        F.max("event_ts_utc").alias("_last"),
        F.count("*").alias("_events"),
        count_events("view").alias("_views"),
        count_events("purchase").alias("_purchases"),
        F.min(F.when(F.col("device").isNotNull(), F.struct("event_ts_utc", "device"))).alias("_device"),
    )
    order = Window.partitionBy(USER).orderBy("_b")
    gap = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(order))
    starts = buckets.withColumn(
        "_start", F.when(gap.isNull() | (gap > SESSION_GAP_SECONDS * 1_000_000), 1).otherwise(0)
    ).withColumn("session_seq", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return timed, starts


def user_sessions(events: DataFrame) -> DataFrame:
    """Sessions of each user: runs of events with gaps of at most thirty minutes."""
    timed, starts = session_buckets(events)
    sessions = starts.groupBy(USER, "session_seq").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_views").alias("views"),
        F.sum("_purchases").alias("purchases"),
    )
    products = (
        timed.where(F.col(PRODUCT).isNotNull())
        .select(USER, "_b", PRODUCT)
        .distinct()
        .join(starts.select(USER, "_b", "session_seq"), [USER, "_b"])
        .groupBy(USER, "session_seq")
        .agg(F.count_distinct(PRODUCT).alias("products"))
    )
    return sessions.join(products, [USER, "session_seq"], "left").select(
        USER, "session_seq", "session_start", "session_end", "events", "views", "purchases",
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
    )


def distinct_buyers_per_product(events: DataFrame) -> DataFrame:
    """Exact distinct viewers and buyers per product over all days, with its first and last day."""
    keyed = events.where(F.col(PRODUCT).isNotNull())
    per_user = keyed.groupBy(PRODUCT, USER).agg(
        F.max(is_event("view").cast("int")).alias("_viewed"),
        F.max(is_event("purchase").cast("int")).alias("_bought"),
        F.min(DAY).alias("_first"),
        F.max(DAY).alias("_last"),
    )
    known = F.col(USER).isNotNull()
    return per_user.groupBy(PRODUCT).agg(
        F.count_if(known & (F.col("_viewed") == 1)).alias("viewers"),
        F.count_if(known & (F.col("_bought") == 1)).alias("buyers"),
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
    )


def user_purchase_summary(events: DataFrame) -> DataFrame:
    """Lifetime purchases, orders, revenue, first/last purchase time and active days per user."""
    bought = events.where(is_event("purchase") & F.col(USER).isNotNull())
    per_day = bought.groupBy(USER, DAY).agg(
        F.count("*").alias("_purchases"),
        F.sum("order_value_usd").alias("_revenue"),
        F.min("event_ts_utc").alias("_first"),
        F.max("event_ts_utc").alias("_last"),
    )
    totals = per_day.groupBy(USER).agg(
        F.sum("_purchases").alias("purchases"),
        F.sum("_revenue").alias("revenue"),
        F.min("_first").alias("first_purchase_ts"),
        F.max("_last").alias("last_purchase_ts"),
        F.count("*").alias("active_days"),
    )
    orders = (
        bought.where(F.col("order_id").isNotNull())
        .select(USER, "order_id")
        .distinct()
        .groupBy(USER)
        .agg(F.count("*").alias("orders"))
    )
    return totals.join(orders, USER, "left").select(
        USER, "purchases",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        "revenue", "first_purchase_ts", "last_purchase_ts", "active_days",
    )


def bot_traffic_users(events: DataFrame, threshold: float = 0.002) -> DataFrame:
    """Users whose share of a day's events is at least ``threshold``."""
    day_totals = events.groupBy(DAY).agg(F.count("*").alias("_day_events"))
    per_product = events.where(F.col(USER).isNotNull()).groupBy(DAY, USER, PRODUCT).agg(
        F.count("*").alias("_events"), count_events("view").alias("_views")
    )
    per_user = per_product.groupBy(DAY, USER).agg(
        F.sum("_events").alias("events"),
        F.count(PRODUCT).alias("distinct_products"),
        F.sum("_views").alias("views"),
    )
    joined = per_user.join(day_totals, DAY)
    share = F.col("events").cast("double") / F.col("_day_events").cast("double")
    return joined.where(F.col("events") >= F.lit(threshold) * F.col("_day_events")).select(
        DAY, USER, "events", share.alias("share"), "distinct_products", "views"
    )


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Events, views, purchases and distinct users per UTC event hour and device."""
    timed = events.where(F.col("event_ts_utc").isNotNull()).withColumn(
        "event_hour", F.date_trunc("hour", F.col("event_ts_utc"))
    )
    per_user = timed.groupBy("event_hour", "device", USER).agg(
        F.count("*").alias("_events"),
        count_events("view").alias("_views"),
        count_events("purchase").alias("_purchases"),
    )
    return per_user.groupBy("event_hour", "device").agg(
        F.sum("_events").alias("events"),
        F.sum("_views").alias("views"),
        F.sum("_purchases").alias("purchases"),
        F.count(USER).alias("users"),
    )


ATTRIBUTION_HORIZON_SECONDS = 24 * 3600


def last_touch_attribution(events: DataFrame) -> DataFrame:
    """Purchases and revenue per day and channel, by the latest referred event in 24 hours."""
    timed = events.where(F.col(USER).isNotNull() & F.col("event_ts_utc").isNotNull()).select(
        USER, "event_ts_utc", "event_type", "referrer", "order_value_usd", DAY
    )
    touched = latest_marked_at_or_before(
        timed,
        USER,
        "event_ts_utc",
        marked=F.col("referrer").isNotNull(),
        value=F.col("referrer"),
        horizon_seconds=ATTRIBUTION_HORIZON_SECONDS,
    )
    purchases = touched.where(is_event("purchase")).withColumn(
        "channel", F.coalesce(F.col("_touch_value"), F.lit("unattributed"))
    )
    return purchases.groupBy(DAY, "channel").agg(
        F.count("*").alias("purchases"), F.sum("order_value_usd").alias("revenue")
    )


def user_retention_cohorts(events: DataFrame) -> DataFrame:
    """Share of each first-day cohort active on every later day up to the newest day."""
    active = events.where(F.col(USER).isNotNull()).select(USER, DAY).distinct()
    cohorts = active.groupBy(USER).agg(F.min(DAY).alias("cohort_date"))
    offsets = active.join(cohorts, USER).select(
        "cohort_date", F.datediff(F.col(DAY), F.col("cohort_date")).alias("day_offset"), USER
    )
    active_counts = offsets.groupBy("cohort_date", "day_offset").agg(F.count("*").alias("active_users"))
    sizes = cohorts.groupBy("cohort_date").agg(F.count("*").alias("cohort_size"))
    # The newest day as a scalar subquery, evaluated once before the grid is built.
    newest = active.select(F.max(DAY)).scalar()
    # Every (cohort, offset) up to the newest day, so days without activity appear with 0.
    grid = sizes.select(
        "cohort_date",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff(newest, F.col("cohort_date")))).alias("day_offset"),
    )
    out = grid.join(active_counts, ["cohort_date", "day_offset"], "left")
    active_users = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    return out.select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        active_users.alias("active_users"),
        (active_users.cast("double") / F.col("cohort_size").cast("double")).alias("retention"),
    )


def session_purchase_rate(events: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, sessions with a purchase, and their share."""
    sessions = user_sessions(events).withColumn("session_day", F.to_date("session_start"))
    g = sessions.groupBy("session_day").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("purchases") > 0).alias("buying_sessions"),
        F.avg("events").alias("mean_events"),
    )
    return g.select(
        "session_day", "sessions", "buying_sessions",
        ratio("buying_sessions", "sessions").alias("purchase_rate"), "mean_events",
    )


def session_conversion(events: DataFrame) -> DataFrame:
    """Per UTC day of session start and device: sessions, those with a purchase, and their share.

    A session belongs to the device of its earliest event that names one.
    """
    _, starts = session_buckets(events)
    sessions = starts.groupBy(USER, "session_seq").agg(
        F.to_date(F.min("_first")).alias("session_date"),
        F.min("_device").getField("device").alias("device"),
        F.sum("_purchases").alias("_purchases"),
    )
    g = sessions.groupBy("session_date", "device").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("_purchases") > 0).alias("converted")
    )
    return g.withColumn("conversion", ratio("converted", "sessions"))
