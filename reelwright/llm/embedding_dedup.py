"""Cluster near-duplicate embeddings by cosine similarity using sorted random-projection LSH (Charikar, 2002).

Each pass concatenates a vector's signs against random hyperplanes into a sort key. Similar vectors tend to sort close
together, so each is compared with a sliding window of the following rows. Vectors that share a key prefix form a
bucket. Buckets larger than the window are compared exhaustively: in place if they lie within one tile of the sorted
order, and in dedicated tiles otherwise. Verified pairs from all passes are merged into connected components.
A window can't cover every neighbour in a large cluster, so links are then counted exactly within each component.
Tasks emit only spanning edges and counts, never the full set of pairs.
"""

from collections.abc import Iterator
from functools import reduce
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.graph import find_connected_components, with_component
from reelwright.llm.staging import discard, stage
from reelwright.operators.components import find_component_roots
from reelwright.operators.latest import latest_per_key
from reelwright.operators.ranking import rank_all
from reelwright.operators.skew import splittable_join
from reelwright.session import register_pickle_by_value
from reelwright.workspace import Staged

register_pickle_by_value(__name__)

_KEY_BITS = 63
# Approximate number of rows per matrix when comparing vectors.
_TILE_ROWS = 512
# Number of consecutive tile rows compared with their windows in one matrix multiplication.
_STRIP_ROWS = 64
# Each pass shuffles all vectors once, so this bounds disk usage.
_PASSES_PER_BATCH = 3


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Two ``embedding``s are linked if their double-precision cosine similarity is at least ``threshold``. Enough passes
    run to find a pair exactly at the threshold with probability ``recall``. Identical vectors are always linked.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked, nor are vectors of
    different lengths. Rows with a null id are dropped, and duplicate ids keep the greatest vector.
    Empty input returns an empty result, and other columns are ignored.
    """
    input_df = vectors.selectExpr("bigint(vec_id) as node", "embedding").filter(
        "node is not null"
    )
    is_valid = F.expr(
        "forall(embedding, x -> abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    )
    digest = F.when(
        is_valid, F.struct(*(F.xxhash64(F.lit(salt), "embedding") for salt in range(2)))
    )
    hashed = stage(latest_per_key(input_df, ["node"]).withColumn("digest", digest))
    by_digest = hashed.rows.filter("digest is not null").groupBy("digest")
    distinct = stage(
        by_digest.agg(
            *map(
                F.expr,
                ("min(node) node", "count(*) copies", "first(embedding) embedding"),
            )
        )
    )

    num_passes = compute_required_passes(distinct.count, threshold, window, recall)
    prefix_bits = int(_prefix_bits(distinct.count, window))
    components = _link_in_passes(
        distinct.rows, threshold, window, num_passes, prefix_bits, seed
    )
    assigned = with_component(distinct.rows, components)
    members = splittable_join(
        assigned, components.rows.select("component").distinct(), ["component"]
    )
    link_counts = _count_links(members, threshold)
    digest_results = assigned.join(link_counts, "node", "left").selectExpr(
        "digest", "copies - 1 + coalesce(links, 0) as links", "component"
    )
    return hashed.rows.join(digest_results, "digest", "left").selectExpr(
        "node as vec_id",
        "coalesce(links, 0) as n_links",
        "coalesce(component, node) as component_id",
        "node = coalesce(component, node) as kept",
    )


def compute_required_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the passes needed for ``recall``. A pass finds every pair sharing a key prefix, at any bucket size."""
    if num_vectors <= window + 1 or threshold >= 1:
        return 1
    collision_probability = (1 - acos(threshold) / pi) ** _prefix_bits(
        num_vectors, window
    )
    return ceil(log(1 - recall) / log(1 - collision_probability))


def _prefix_bits(num_vectors: int, window: int) -> float:
    """Return the prefix length that gives buckets of about half a window, assuming uniformly distributed keys."""
    return log2(max(2 * num_vectors / window, 1))


def _link_in_passes(
    vectors: DataFrame,
    threshold: float,
    window: int,
    num_passes: int,
    prefix_bits: int,
    seed: int,
) -> Staged:
    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, normalized in _iter_unit_vectors(batch):
                for pass_id in range(num_passes):
                    planes = np.random.default_rng([seed, pass_id]).standard_normal(
                        (normalized.shape[1], _KEY_BITS)
                    )
                    keys = (normalized @ planes > 0) @ (1 << np.arange(_KEY_BITS))
                    constants = (
                        np.full(len(keys), value)
                        for value in (pass_id, normalized.shape[1])
                    )
                    yield pa.record_batch(
                        [rows["node"], keys, *constants],
                        ["node", "key", "pass", "length"],
                    )

    def link_neighbours(tile: pa.Table) -> pa.Table:
        ((rows, normalized),) = _iter_unit_vectors(tile.sort_by("position"))
        linked, roots = find_component_roots(
            _find_links_in_window(normalized, threshold, window), seed
        )
        component = np.arange(len(normalized))
        component[linked] = roots
        edges = [np.stack([linked, roots])]
        for head, tail in _iter_window_overflows(rows["prefix"].to_numpy(), window):
            edges.append(
                _find_component_edges(normalized, component, head, tail, threshold)
            )
        return pa.table(
            find_component_roots(rows["node"].to_numpy()[np.hstack(edges)], seed),
            ["a", "b"],
        )

    keys = vectors.select("node", "embedding").mapInArrow(
        compute_sort_keys, "node long, key long, pass long, length long"
    )
    # Only relative positions matter, so one global ranking covers all passes and vector lengths. Unlike a per-group
    # ranking, it is materialized as the keys are sorted, so downstream reads don't repeat the sort.
    ranked, key_count = rank_all(keys, ["pass", "length", "key", "node"])
    ranked = ranked.withColumn(
        "prefix", F.shiftright("key", _KEY_BITS - prefix_bits)
    ).drop("key")
    # Each tile overlaps the next by one window of rows.
    stride = max(_TILE_ROWS, 4 * window)
    tile_ids = F.expr(
        f"sequence(greatest(position - {window}, 0) div {stride}, position div {stride})"
    )
    link_batches = []
    for first_pass in range(0, num_passes, _PASSES_PER_BATCH):
        positions = ranked.filter(
            F.col("pass").between(first_pass, first_pass + _PASSES_PER_BATCH - 1)
        )
        tiled = positions.join(vectors.select("node", "embedding"), "node").withColumn(
            "tile", F.explode(tile_ids)
        )
        link_batches.append(
            stage(
                tiled.groupBy("pass", "length", "tile").applyInArrow(
                    link_neighbours, "a long, b long"
                )
            )
        )
    components = find_connected_components(
        reduce(DataFrame.union, (links.rows for links in link_batches))
    )
    discard(*link_batches)

    # Only buckets that extend past the end of their first tile still have pairs to compare.
    bucket_keys = ["pass", "length", "prefix"]
    bucket_spans = ranked.groupBy(*bucket_keys).agg(
        F.min("position").alias("start"), F.count("*").alias("size")
    )
    cross_tile_spans = bucket_spans.filter(
        f"start % {stride} + size > {stride + window}"
    )
    overflow = stage(
        cross_tile_spans,
        visits=F.sum(F.expr(f"size * (ceil(size / {_TILE_ROWS}) + 1)")),
    )
    # Batch passes with little overflow together, up to about the shuffle volume of a batch of full passes above.
    batch_size = _PASSES_PER_BATCH * max(
        key_count // (overflow.metrics["visits"] or 1), 1
    )
    for first_pass in range(0, num_passes if overflow.count else 0, batch_size):
        positions = ranked.filter(
            F.col("pass").between(first_pass, first_pass + batch_size - 1)
        )
        members = splittable_join(positions, overflow.rows, bucket_keys).select(
            "node", F.struct(*bucket_keys).alias("bucket")
        )
        overflow_members = stage(with_component(members, components))
        links = _link_whole_buckets(
            overflow_members.rows, vectors, threshold, seed
        ).replacing(overflow_members)
        if links.count:
            components = find_connected_components(
                components.rows.union(links.rows)
            ).replacing(components)
        links.discard()
    return components.replacing(overflow)


def _find_links_in_window(
    normalized: np.ndarray, threshold: float, window: int
) -> np.ndarray:
    """Return a 2 x n array of linked row pairs at most ``window`` positions apart."""
    pairs = []
    for start in range(0, len(normalized), _STRIP_ROWS):
        candidates = normalized[start : start + _STRIP_ROWS + window]
        is_linked = candidates[:_STRIP_ROWS] @ candidates.T >= threshold
        # NumPy finds sparse nonzero entries several times faster in a flat array than in a matrix.
        a, b = np.unravel_index(np.flatnonzero(is_linked), is_linked.shape)
        in_window = (a < b) & (b <= a + window)
        pairs.append(start + np.stack([a[in_window], b[in_window]]))
    return np.hstack(pairs)


def _iter_window_overflows(
    prefixes: np.ndarray, window: int
) -> Iterator[tuple[slice, slice]]:
    """Yield head and tail slices covering the pairs more than a window apart in each run of equal ``prefixes``."""
    _, starts, sizes = np.unique(prefixes, return_index=True, return_counts=True)
    for start, size in zip(starts, sizes):
        if size > window + 1:
            yield slice(start, start + size - window - 1), slice(
                start + window + 1, start + size
            )


def _find_component_edges(
    normalized: np.ndarray,
    component: np.ndarray,
    left: slice | np.ndarray,
    right: slice | np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a 2 x n array of cross-component edges from the links between the ``left`` and ``right`` rows."""
    is_cross_component = component[left, None] != component[right]
    a, b = np.nonzero(
        (normalized[left] @ normalized[right].T >= threshold) & is_cross_component
    )
    return np.stack([component[left][a], component[right][b]])


def _link_whole_buckets(
    members: DataFrame, vectors: DataFrame, threshold: float, seed: int
) -> Staged:
    """Return edges that merge any two components with linked nodes in the same ``bucket``.

    Members of a bucket's largest component needn't be compared with each other, so one large cluster takes linear time.
    """

    def link_components(tile: pa.Table) -> pa.Table:
        ((rows, normalized),) = _iter_unit_vectors(tile)
        block = rows["block"].to_numpy()
        component = rows["component"].to_numpy()
        edges = _find_component_edges(
            normalized, component, block == block.min(), block == block.max(), threshold
        )
        return pa.table(find_component_roots(edges, seed), ["a", "b"])

    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, component)).component as largest"),
            F.expr(f"ceil((sum(count) - max(count)) / {_TILE_ROWS}) as outer_blocks"),
            F.expr(f"ceil(max(count) / {_TILE_ROWS}) as inner_blocks"),
        )
    )
    with_stats = splittable_join(
        members, bucket_stats.filter("outer_blocks > 0"), ["bucket"]
    )
    salted = with_stats.join(vectors.select("node", "embedding"), "node").withColumn(
        "lot", F.xxhash64("node")
    )
    block = "if(component = largest, outer_blocks + pmod(lot, inner_blocks), pmod(lot, outer_blocks))"
    partner = "explode(sequence(0, outer_blocks + if(component = largest, 0, inner_blocks) - 1))"
    replicated = salted.selectExpr(
        "bucket", "component", "embedding", f"{block} as block", f"{partner} as partner"
    )
    tiles = replicated.withColumn(
        "tile", F.sort_array(F.array("block", "partner"))
    ).groupBy("bucket", "tile")
    return stage(tiles.applyInArrow(link_components, "a long, b long"))


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count each ``node``'s ``links`` to the other vectors in its ``component``, including their duplicates.

    Vectors within half the threshold angle of the component's centroid form its core. The triangle inequality
    guarantees they are all linked to each other, so only pairs involving a non-core (rim) vector need comparing.
    """
    elements = members.select(
        "component", F.posexplode(_normalize(F.col("embedding"))).alias("axis", "value")
    )
    sums = elements.groupBy("component", "axis").agg(F.sum("value").alias("value"))
    centroids = sums.groupBy("component").agg(
        F.expr("sort_array(collect_list(struct(axis, value))).value as mean")
    )
    similarity = _dot(_normalize(F.col("embedding")), _normalize(F.col("mean")))
    is_core = F.coalesce(similarity > cos(acos(threshold) / 2) + 1e-9, F.lit(False))
    flagged = stage(
        splittable_join(members, centroids, ["component"])
        .withColumn("is_core", is_core)
        .drop("mean")
    ).rows

    component_stats = flagged.groupBy("component").agg(
        F.expr(f"ceil(count_if(not is_core) / {_TILE_ROWS}) as rim_blocks"),
        F.expr(f"ceil(count_if(is_core) / {_TILE_ROWS}) as core_blocks"),
        F.expr("sum(if(is_core, copies, 0)) as core_copies"),
    )
    with_stats = splittable_join(flagged, component_stats, ["component"])
    core_link_counts = with_stats.filter("is_core").selectExpr(
        "node", "core_copies - copies as links"
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        ((rows, normalized),) = _iter_unit_vectors(tile)
        is_candidate = rows["block"].to_numpy()[:, None] == rows["partner"].to_numpy()
        is_linked = np.triu((normalized @ normalized.T >= threshold) & is_candidate, 1)
        return pa.table(
            {
                "node": rows["node"],
                "links": (is_linked | is_linked.T) @ rows["copies"].to_numpy(),
            }
        )

    # Non-core blocks are numbered first. Each is compared with every block, including itself.
    block = "if(is_core, rim_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rim_blocks))"
    partner = "explode(sequence(0, rim_blocks + if(is_core, 0, core_blocks) - 1))"
    replicated = with_stats.filter("rim_blocks > 0").selectExpr(
        "component",
        "node",
        "copies",
        "embedding",
        f"{block} as block",
        f"{partner} as partner",
    )
    tiles = replicated.withColumn(
        "tile", F.sort_array(F.array("block", "partner"))
    ).groupBy("component", "tile")
    partial_counts = tiles.applyInArrow(
        count_tile_links, "node long, links long"
    ).union(core_link_counts)
    return partial_counts.groupBy("node").agg(F.sum("links").alias("links"))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _normalize(vector: Column) -> Column:
    """L2-normalize a vector. If it can't be normalized, the resulting elements are null or 0."""
    doubles = vector.cast("array<double>")
    norms = F.array_repeat(F.sqrt(_dot(doubles, doubles)), F.size(doubles))
    return F.zip_with(doubles, norms, F.try_divide)


def _iter_unit_vectors(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table | pa.RecordBatch, np.ndarray]]:
    """Group rows by ``embedding`` length and yield each group with a float64 matrix of its L2-normalized vectors."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    for length in np.unique(lengths):
        group = rows.filter(lengths == length)
        matrix = (
            pc.list_flatten(group["embedding"])
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield group, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
