"""Product graphs built from browsing: PageRank and co-view components.

Both are iterative DataFrame jobs. Each iteration is a join and an aggregate
over edge and node tables; lineage is cut with ``checkpoint()`` into the
session's shared checkpoint folder, so a lost executor only repeats the
current iteration and plans stay small however many iterations run.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.contracts import DAY
from shoplake.operators.metrics import is_event
from shoplake.operators.sequences import previous_row
from shoplake.session import checkpoint_root

PRODUCT = "product_id"
USER = "user_id"


def view_transitions(events: DataFrame) -> DataFrame:
    """Weighted directed edges between products viewed consecutively by the same user."""
    views = events.where(
        is_event("view")
        & F.col(USER).isNotNull()
        & F.col(PRODUCT).isNotNull()
        & F.col("event_ts_utc").isNotNull()
    ).select(USER, "event_ts_utc", DAY, "event_id", PRODUCT)
    paired = previous_row(views, USER, ["event_ts_utc", DAY, "event_id"], [PRODUCT])
    steps = paired.where(
        F.col(f"prev_{PRODUCT}").isNotNull() & (F.col(f"prev_{PRODUCT}") != F.col(PRODUCT))
    )
    return steps.groupBy(F.col(f"prev_{PRODUCT}").alias("src"), F.col(PRODUCT).alias("dst")).agg(
        F.count("*").cast("double").alias("weight")
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, check_every: int = 5
) -> DataFrame:
    """PageRank of a weighted directed graph; ranks sum to 1.

    Transitions follow edge weights, the rank of nodes without out-edges is
    spread evenly over all nodes, and teleporting is uniform. Iterates until
    no rank changes by more than ``tolerance`` of itself, which the damping
    brings about for any graph. A graph without edges has no ranks.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint()  # read several times below
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    n = nodes.count()
    if not n:
        return nodes.select(F.col("node").alias(PRODUCT), F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    # Kept by source, so that an iteration only moves ranks and what they pass on, never the edges.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    transitions = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
        .repartition(partitions, "src")
        .persist()
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    ranks = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("_has_out", F.lit(False)).alias("_has_out"), F.lit(1.0 / n).alias("rank")
    ).checkpoint()
    for iteration in count(1):
        # Rank held by nodes without out-edges, as a scalar subquery.
        dangling = ranks.where(~F.col("_has_out")).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        incoming = transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        updated = (
            ranks.join(incoming, "node", "left")
            .select(
                "node",
                "_has_out",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / n)
                ).alias("rank"),
                F.col("rank").alias("_old"),
            )
            .checkpoint()
        )
        ranks = updated.select("node", "_has_out", "rank")
        if iteration % check_every == 0:
            change = updated.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0]
            if change < tolerance:
                break
    transitions.unpersist()
    return ranks.select(F.col("node").alias(PRODUCT), "rank")


def product_pagerank(events: DataFrame) -> DataFrame:
    """PageRank of products over consecutive same-user views."""
    return pagerank(view_transitions(events))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an undirected graph.

    Takes ``src`` and ``dst`` and returns ``node`` and ``component`` for every node on an
    edge. Each round first hangs all larger neighbours of a node on its smallest
    one, then a node's smaller neighbours likewise, so paths shorten by halves and
    the rounds grow with the logarithm of the longest. It ends when every node hangs
    on the smallest of its component.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct().checkpoint()
    # Each edge from its larger to its smaller end.
    links = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        large = both.join(lowest, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(lowest, "src").where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links = small.unionByName(lowest.withColumnRenamed("low", "dst")).distinct().checkpoint()
        now = tuple(
            links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        )
        if now == state:
            break
        state = now
    return nodes.join(links.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )


def co_view_components(events: DataFrame) -> DataFrame:
    """Connected components of products linked by a shared viewer on the same day.

    Each product of a visit (a user's day) is linked to the visit's smallest
    product, which joins the same products as linking all pairs would.
    """
    seen = (
        events.where(is_event("view") & F.col(USER).isNotNull() & F.col(PRODUCT).isNotNull())
        .select(DAY, USER, PRODUCT)
        .distinct()
    )
    lowest = seen.groupBy(DAY, USER).agg(F.min(PRODUCT).alias("_low"))
    links = seen.join(lowest, [DAY, USER]).select(F.col(PRODUCT).alias("src"), F.col("_low").alias("dst")).distinct()
    labels = connected_components(links).withColumnRenamed("node", PRODUCT).checkpoint()
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(PRODUCT, "component", "component_size")
