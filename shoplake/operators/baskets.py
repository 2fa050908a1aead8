"""Market-basket statistics: products bought together by the same user on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.contracts import DAY
from shoplake.operators.metrics import is_event
from shoplake.operators.pairing import pairs_within

PRODUCT = "product_id"
USER = "user_id"


def co_purchase_pairs(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Unordered product pairs found together in at least ``min_baskets`` baskets, with lift.

    A basket is the set of products one user bought on one arrival day. A pair
    can reach ``min_baskets`` only if each of its products does, so products
    below that support are dropped before baskets are paired (the Apriori
    rule); large baskets are paired in blocks, by many tasks.
    """
    items = events.where(
        is_event("purchase") & F.col(USER).isNotNull() & F.col(PRODUCT).isNotNull()
    ).select(DAY, USER, PRODUCT).distinct()
    total = items.select(DAY, USER).distinct().count()
    support = items.groupBy(PRODUCT).agg(F.count("*").alias("support"))
    frequent = items.join(support.where(F.col("support") >= min_baskets).select(PRODUCT), PRODUCT)
    pairs = (
        pairs_within(frequent, [DAY, USER], PRODUCT)
        .groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b"))
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    sa = support.select(F.col(PRODUCT).alias("product_a"), F.col("support").alias("support_a"))
    sb = support.select(F.col(PRODUCT).alias("product_b"), F.col("support").alias("support_b"))
    out = pairs.join(sa, "product_a").join(sb, "product_b")
    lift = (
        F.col("baskets").cast("double") * F.lit(float(total))
        / (F.col("support_a").cast("double") * F.col("support_b").cast("double"))
    )
    return out.select("product_a", "product_b", "baskets", "support_a", "support_b", lift.alias("lift"))
