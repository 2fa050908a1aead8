"""Per-entity ordered operations that stay balanced when one entity is huge.

A window partitioned by user alone sends all of a user's rows to one task; a
single automated user holding a large share of traffic would then stall the
job. These operators partition by (entity, time bucket) instead: the ordered
work happens inside each bucket, and what crosses a bucket boundary travels
through a small per-bucket summary (one row per entity and bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(ts: str, seconds: int) -> Column:
    """Epoch-aligned bucket number of a timestamp."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def previous_row(
    df: DataFrame,
    entity: str,
    order: list[str],
    carry: list[str],
    bucket_seconds: int = 600,
) -> DataFrame:
    """Adds ``prev_<c>`` for each carried column: the entity's previous row in ``order``.

    ``order`` starts with a non-NULL timestamp column; later columns break ties.
    Rows are ranked inside (entity, bucket); the first row of a bucket takes
    the last row of the entity's nearest earlier non-empty bucket.
    """
    ts = order[0]
    framed = df.withColumn(BUCKET, time_bucket(ts, bucket_seconds))
    inside = Window.partitionBy(entity, BUCKET).orderBy(*order)
    ranked = framed.withColumn("_pos", F.row_number().over(inside))
    for c in carry:
        ranked = ranked.withColumn(f"prev_{c}", F.lag(c).over(inside))

    # The last row of every (entity, bucket), carried to the entity's next bucket.
    last = framed.groupBy(entity, BUCKET).agg(
        F.max(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in carry])).alias("_last")
    )
    across = Window.partitionBy(entity).orderBy(BUCKET)
    handover = last.select(
        entity, BUCKET, F.lag("_last").over(across).alias("_before")
    )
    firsts = ranked.where(F.col("_pos") == 1).drop(*[f"prev_{c}" for c in carry]).join(
        handover, [entity, BUCKET], "left"
    )
    firsts = firsts.select(
        *[c for c in ranked.columns if not c.startswith("prev_")],
        *[F.col("_before").getField(f"v_{c}").alias(f"prev_{c}") for c in carry],
    )
    rest = ranked.where(F.col("_pos") > 1)
    return rest.unionByName(firsts).drop("_pos", BUCKET)


def latest_marked_at_or_before(
    df: DataFrame,
    entity: str,
    ts: str,
    marked: Column,
    value: Column,
    horizon_seconds: int,
    bucket_seconds: int = 600,
) -> DataFrame:
    """For every row, the latest marked row of its entity at or before it, within a horizon.

    Adds ``_touch_ts`` and ``_touch_value``. Among marked rows at the same
    instant the greatest value wins, and marked rows at the same instant as a
    row count as before it. Rows with no marked row within ``horizon_seconds``
    get NULLs.
    """
    framed = df.withColumn("_marked", marked).withColumn("_value", F.when(marked, value)).withColumn(
        BUCKET, time_bucket(ts, bucket_seconds)
    )
    # Inside a bucket: the greatest (instant, value) among marked rows up to and
    # including the row's instant; rows at the same instant are peers of the frame.
    inside = Window.partitionBy(entity, BUCKET).orderBy(F.col(ts)).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stamp = F.struct(F.col(ts).alias("t"), F.col("_value").alias("v"))
    local = framed.withColumn("_local", F.max(F.when(F.col("_marked"), stamp)).over(inside))

    # The latest marked row of each bucket (NULL when it has none), handed to later buckets.
    buckets = framed.groupBy(entity, BUCKET).agg(
        F.max(F.when(F.col("_marked"), stamp)).alias("_bucket_last")
    )
    earlier = Window.partitionBy(entity).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    handover = buckets.select(
        entity, BUCKET, F.max("_bucket_last").over(earlier).alias("_carried")
    )
    joined = local.join(handover, [entity, BUCKET], "left")
    touch = F.coalesce(F.col("_local"), F.col("_carried"))
    within = (F.unix_micros(F.col(ts)) - F.unix_micros(touch.getField("t"))) <= F.lit(
        horizon_seconds * 1_000_000
    )
    return joined.select(
        *[c for c in df.columns],
        F.when(within, touch.getField("t")).alias("_touch_ts"),
        F.when(within, touch.getField("v")).alias("_touch_value"),
    )
