"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

1. Sketch every text in a single pass, and deduplicate identical shingle sets to one representative.
2. Bucket the representatives by LSH band, and compare each with its bucket's first member rather than pairwise.
3. For buckets that still span several connected components, use prefix filtering to find every remaining pair
   that could reach the threshold. This avoids having to cap the bucket size.

Candidate pairs are filtered by estimated similarity, then verified against their full shingle sets. The false negative
rate is about 1 in 10,000 for pairs right at the threshold, and far lower for more similar pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.batches import (
    Words,
    lengths_to_offsets,
    split_bytes,
    select_id_and_text,
    to_bytes_and_offsets,
    rebatch_by_text_size,
)
from reelwright.llm.graph import (
    LINK_BYTES,
    find_cross_component_pairs,
    find_connected_components,
    with_component,
)
from reelwright.llm.hyperminhash import (
    BUCKETS,
    PARITY_WORDS,
    compute_band_keys,
    estimate_jaccard,
    parities,
    rows_per_band,
    compute_set_digests,
    hash_shingles,
    sketch,
)
from reelwright.llm.staging import discard, broadcast_if_small, stage
from reelwright.operators.latest import latest_per_key
from reelwright.operators.skew import splittable_join
from reelwright.session import register_pickle_by_value
from reelwright.workspace import Staged

register_pickle_by_value(__name__)

_CHUNK_BYTES = 2 * 2**20
_BAND_MISS_RATE = 1e-4
# Pairs whose estimated similarity is up to this many standard errors below the threshold are still verified.
_STANDARD_ERRORS = 5


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. Texts are split
    on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a single shingle,
    and long texts are never truncated.

    Null and empty texts are never linked. Neither are rows with a null id, which are kept with a null component.
    Rows with the same id are treated as one document that can match on any of its texts. Other columns are ignored,
    and empty input produces empty output.
    """
    sizes, components = _find_groups(docs, shingle_words, Fraction(str(threshold)))
    return with_component(sizes.rows, components).selectExpr(
        "node as doc_id",
        "size as n_shingles",
        "component as component_id",
        "node <=> component as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the original rows that ``group_near_duplicates`` keeps: those with the smallest id in each group."""
    sizes, components = _find_groups(docs, shingle_words, Fraction(str(threshold)))
    sizes.discard()
    duplicates = broadcast_if_small(components.rows, components.count * LINK_BYTES)
    return docs.join(duplicates, docs["doc_id"] == duplicates["node"], "left_anti")


def _find_groups(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[Staged, Staged]:
    texts = select_id_and_text(docs).withColumnRenamed("doc_id", "node")
    sketches = stage(
        _compute_sketches(
            texts, shingle_words, rows_per_band(float(threshold), _BAND_MISS_RATE)
        )
    )
    sizes = stage(sketches.rows.select("node", "size", "digest"))
    unique_sets = stage(
        latest_per_key(
            sketches.rows.filter("size > 0 and node is not null"), ["digest"], ["node"]
        )
    )
    sketches.discard()
    exact_edges = sizes.rows.join(
        unique_sets.rows.select("digest", F.col("node").alias("same")), "digest"
    ).select("node", "same")

    members = stage(_find_shared_buckets(unique_sets.rows))
    candidates = stage(_with_texts(unique_sets.rows, members.rows, texts))
    star_pairs = (
        members.rows.filter("node != first")
        .selectExpr("first as a", "node as b")
        .distinct()
    )
    components = find_connected_components(
        exact_edges.union(
            _verify_pairs(star_pairs, candidates.rows, shingle_words, threshold)
        )
    )
    unique_sets.discard()

    unresolved = stage(_find_unresolved_nodes(members.rows, components))
    if unresolved.count:
        unresolved_texts = candidates.rows.join(
            broadcast_if_small(unresolved.rows, unresolved.count * LINK_BYTES), "node"
        )
        prefix_pairs = _find_prefix_candidates(
            unresolved_texts, shingle_words, threshold
        )
        new_edges = stage(
            _verify_pairs(prefix_pairs.rows, candidates.rows, shingle_words, threshold)
        )
        if new_edges.count:
            previous = components
            components = find_connected_components(
                components.rows.union(new_edges.rows)
            )
            previous.discard()
        discard(prefix_pairs, new_edges)
    discard(members, candidates, unresolved)
    return sizes, components


def _compute_sketches(
    texts: DataFrame, shingle_words: int, band_rows: int
) -> DataFrame:
    def to_binary_array(matrix: np.ndarray) -> pa.Array:
        return split_bytes(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].nbytes
        ).cast(pa.binary())

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            hashes, sizes = hash_shingles(Words.of(chunk["text"]), shingle_words)
            registers = sketch(hashes, sizes)
            keys = compute_band_keys(registers, band_rows)
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "size": sizes,
                    "digest": to_binary_array(compute_set_digests(hashes, sizes)),
                    "registers": to_binary_array(registers),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "node long, size long, digest binary, registers binary, buckets array<long>",
    )


def _find_shared_buckets(unique_sets: DataFrame) -> DataFrame:
    """Return each ``node`` of a multi-node ``bucket``, with the bucket's ``first`` node and ``members`` count."""
    entries = unique_sets.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("members")
    )
    shared_buckets = stage(bucket_stats.filter("members > 1"))
    return entries.join(
        broadcast_if_small(shared_buckets.rows, shared_buckets.count * LINK_BYTES),
        "bucket",
    )


def _with_texts(
    unique_sets: DataFrame, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the sketch and text of each node in ``members``."""
    nodes = stage(members.select("node").distinct())
    candidate_ids = broadcast_if_small(nodes.rows, nodes.count * LINK_BYTES)
    sketches = unique_sets.select("node", "size", "registers").join(
        candidate_ids, "node", "left_semi"
    )
    return sketches.join(
        texts.join(candidate_ids, "node", "left_semi").distinct(), "node"
    )


def _find_unresolved_nodes(members: DataFrame, components: Staged) -> DataFrame:
    """Return the nodes of buckets that contain a cross-component pair that hasn't been compared yet."""
    assigned = with_component(members.filter("members > 2"), components)
    buckets = assigned.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_split")
    )
    return (
        splittable_join(assigned, buckets.filter("is_split"), ["bucket"])
        .select("node", "component")
        .distinct()
    )


def _find_prefix_candidates(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> Staged:
    """Find all cross-component pairs that could reach ``threshold``, using two exact upper bounds on their overlap.

    Prefix filter (Xiao et al., 2008): with shingles sorted rarest first, the overlap is at most the number ``left`` in
    either set from the first shared shingle on, so texts that share only boilerplate are never paired. Bitmap filter
    (Sandes et al., 2020): two sets differ in at least as many shingles as the Hamming distance of their ``parities``,
    so near misses are pruned inside the join.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            hashes, sizes = hash_shingles(Words.of(chunk["text"]), shingle_words)
            shingles = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), hashes.view(np.int64)
            )
            shingled = (
                chunk.drop_columns("text")
                .append_column("size", sizes)
                .append_column("shingles", shingles)
            )
            yield shingled.append_column("parities", list(parities(hashes, sizes)))

    versions = texts.select(
        "node", F.xxhash64("text").alias("version"), "component", "text"
    )
    schema = "node long, version long, component long, size long, shingles array<long>, parities array<long>"
    sets = stage(versions.mapInArrow(shingle_batches, schema))
    shingles = sets.rows.select(
        "node", "version", "size", F.explode("shingles").alias("bucket")
    )
    shared = shingles.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("node", "version").orderBy(
        F.desc("count"), "bucket"
    )
    ranked = splittable_join(shingles, shared, ["bucket"]).withColumn(
        "left", F.dense_rank().over(frequency_window)
    )
    numerator, denominator = threshold.as_integer_ratio()
    in_prefix = ranked.filter(f"left * {denominator}L >= size * {numerator}L").select(
        "node", "version", "bucket", "left"
    )
    prefixes = stage(
        in_prefix.join(sets.rows.drop("shingles"), ["node", "version"]).drop("version")
    ).replacing(sets)

    # An overlap o meets the threshold t if o * (1 + t) >= t * (sum of both sizes). The smaller set is ``lead``.
    hamming = " + ".join(
        f"bit_count(lead.parities[{word}] ^ other.parities[{word}])"
        for word in range(PARITY_WORDS)
    )
    max_overlap = (
        f"least(lead.left, other.left, (lead.size + other.size - ({hamming})) div 2)"
    )
    return find_cross_component_pairs(
        prefixes.rows,
        may_lead=F.expr(
            f"left * {denominator + numerator}L >= 2 * size * {numerator}L"
        ),
        may_match=F.expr(
            f"{max_overlap} * {denominator + numerator}L >= (lead.size + other.size) * {numerator}L"
        ),
    ).replacing(prefixes)


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Filter the pairs ``a``, ``b`` by estimated Jaccard similarity, then by the exact similarity of their sets."""
    min_similarity = float(threshold)

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        # ``a`` may be skewed. Joining on it last lets Spark see the true partition sizes and split the large ones.
        for side in "ba":
            pairs = pairs.join(
                candidates.selectExpr(
                    f"node {side}", *(f"{x} {side}_{x}" for x in columns)
                ),
                side,
            )
        return pairs

    def filter_by_estimate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = (
                to_bytes_and_offsets(batch[f"{side}_registers"])[0]
                .view("<u2")
                .reshape(-1, BUCKETS)
                for side in "ab"
            )
            estimate, n_used = estimate_jaccard(
                *registers, batch["a_size"].to_numpy(), batch["b_size"].to_numpy()
            )
            tolerance = (
                _STANDARD_ERRORS
                * np.sqrt(min_similarity * (1 - min_similarity) / n_used)
                + 1 / n_used
            )
            yield batch.select(["a", "b"]).filter(
                estimate + tolerance >= min_similarity
            )

    def to_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        )

    def meets_threshold(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = map(
                meets_threshold,
                map(to_shingles, batch["a_text"]),
                map(to_shingles, batch["b_text"]),
            )
            yield batch.select(["a", "b"]).filter(np.fromiter(is_match, bool))

    numerator, denominator = threshold.as_integer_ratio()
    sketched = join_both_sides(pairs, "size", "registers")
    size_filtered = sketched.filter(
        f"least(a_size, b_size) * {denominator}L >= greatest(a_size, b_size) * {numerator}L"
    )
    return join_both_sides(
        size_filtered.mapInArrow(filter_by_estimate, "a long, b long"), "text"
    ).mapInArrow(verify, "a long, b long")
