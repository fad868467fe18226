"""Graph operations for clustering near-duplicates without enumerating all pairs. None require Python workers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.staging import broadcast_if_small, stage
from reelwright.operators.skew import shuffle_partitions, splittable_join
from reelwright.workspace import Staged

LINK_BYTES = 64

_BLOCK_ROWS = 200
_TILE_KEYS = ["bucket", "lead_block", "other_block"]


def find_connected_components(links: DataFrame) -> Staged:
    """Map each non-root ``node`` of a two-column edge list to its ``component``, the smallest reachable node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The edge count
    never grows, and the number of iterations scales with the logarithm of component size rather than with diameter.
    """
    pairs = links.toDF("a", "b").filter("a != b")
    edges = _stage_edges(
        pairs.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
        )
    )
    while edges.count:
        size_bytes = edges.count * LINK_BYTES
        # Large-star: replace each edge's smaller endpoint with that endpoint's minimum neighbour.
        min_neighbours = edges.rows.groupBy(F.col("node").alias("component")).agg(
            F.min("component").alias("lowest")
        )
        large_star = splittable_join(
            edges.rows,
            broadcast_if_small(min_neighbours, size_bytes),
            ["component"],
            "left",
        ).select("node", F.coalesce("lowest", "component").alias("component"))
        # Small-star: keep each node's edge to its minimum neighbour and reconnect its other neighbours to that one.
        min_neighbours = large_star.groupBy("node").agg(
            F.min("component").alias("lowest")
        )
        small_star = splittable_join(
            large_star, broadcast_if_small(min_neighbours, size_bytes), ["node"]
        ).selectExpr(
            "if(component = lowest, node, component) as node", "lowest as component"
        )
        previous, edges = edges, _stage_edges(small_star)
        previous.discard()
        if (edges.count, edges.metrics) == (previous.count, previous.metrics):
            break
    return edges


def with_component(df: DataFrame, components: Staged) -> DataFrame:
    """Add each ``node``'s ``component``, defaulting to the node itself if it is not in ``components``."""
    joined = df.join(
        broadcast_if_small(components.rows, components.count * LINK_BYTES),
        "node",
        "left",
    )
    return joined.withColumn("component", F.coalesce("component", "node"))


def find_cross_component_pairs(
    members: DataFrame, may_lead: Column, may_match: Column
) -> Staged:
    """Return the distinct node pairs ``a`` < ``b`` that share a ``bucket`` but not a ``component``.

    One node must satisfy ``may_lead``, and the pair, exposed as the structs ``lead`` and ``other``, must satisfy
    ``may_match``. Members of a bucket's largest component are never paired with each other, so a large cluster that is
    already connected takes linear time. Skewed buckets are split across tasks in tiles of bounded size.
    """
    # Any member can be the ``other`` side of a pair; only those satisfying ``may_lead`` can be the ``lead``.
    sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("other"), F.count_if(may_lead).alias("lead")
    )
    bucket_stats = sizes.groupBy("bucket").agg(
        F.expr("max(struct(other, lead, component)) as largest"),
        F.expr("struct(sum(other) as other, sum(lead) as lead) as total"),
    )
    has_candidates = "total.other > largest.other and total.lead > 0"
    candidates = stage(
        splittable_join(members, bucket_stats.filter(has_candidates), ["bucket"])
    )

    def assign_tiles(df: DataFrame, side: str, opposite_side: str) -> DataFrame:
        """Assign each row to a block on ``side`` and replicate it for each ``opposite_side`` block it must join."""
        in_largest = F.expr("component = largest.component")
        salt = F.xxhash64("node")
        (outer, inner), (opposite_outer, opposite_inner) = _block_counts(
            side
        ), _block_counts(opposite_side)
        block = F.when(in_largest, outer + F.pmod(salt, inner)).otherwise(
            F.pmod(salt, outer)
        )
        replicas = F.array_repeat(
            F.lit(True),
            opposite_outer + F.when(in_largest, 0).otherwise(opposite_inner),
        )
        tiled = df.select(
            "bucket",
            block.cast("int").alias(f"{side}_block"),
            F.posexplode(replicas).alias(f"{opposite_side}_block", "visits"),
            F.struct(*members.columns).alias(side),
        )
        # An explicit partition count stops AQE from coalescing partitions that are small now but fan out in the join.
        return tiled.drop("visits").repartition(
            shuffle_partitions(df.sparkSession), *_TILE_KEYS
        )

    joined = assign_tiles(candidates.rows.filter(may_lead), "lead", "other").join(
        assign_tiles(candidates.rows, "other", "lead"), _TILE_KEYS
    )
    matches = joined.filter(F.expr("lead.component != other.component") & may_match)
    pairs = matches.selectExpr(
        "least(lead.node, other.node) a", "greatest(lead.node, other.node) b"
    )
    return stage(pairs.distinct()).replacing(candidates)


def _block_counts(side: str) -> list[Column]:
    """Return a bucket's block counts for one join ``side``, outside and inside its largest component."""
    sizes = (f"total.{side} - largest.{side}", f"largest.{side}")
    return [F.expr(f"int(ceil(({size}) / {_BLOCK_ROWS}))") for size in sizes]


def _stage_edges(edges: DataFrame) -> Staged:
    return stage(edges.distinct(), digest=F.bit_xor(F.xxhash64("node", "component")))
