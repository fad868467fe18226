"""Remove exact and near-duplicate lines across a corpus. No Python runs on the executors.

Each line is normalized to its lowercase alphanumeric tokens. Two lines match if their normalized forms have an edit
similarity of at least ``min_similarity``. Searches generate candidate pairs, which are then verified against the text.

The first search finds all lines whose SimHashes (Charikar, 2002), the bitwise majority of their distinct word hashes,
differ in at most ``max_bits`` bits. The others find the remaining matches using character n-grams, with the band count
derived from ``min_similarity`` and ``recall``. See ``line_sketches`` for the edit patterns that this recall assumes.

When split into ``max_bits + k`` blocks, two close SimHashes must share at least k blocks, so lines are bucketed by
every combination of k blocks (Manku et al., 2007). Members of a large bucket are first compared with the bucket's
centre, and then only with members of other connected components.
"""

from collections.abc import Callable, Iterable
from fractions import Fraction
from functools import reduce
from itertools import chain, combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import all_of, with_stored
from reelwright.llm.chunk_bounds import build_bit_planes, filter_by_chunk_bound
from reelwright.llm.documents import (
    DOCUMENT_KEY_BYTES,
    document_key,
    apply_text_edits,
    remove_at_positions,
)
from reelwright.llm.edit_bounds import distance, is_within_by_probes, chain_expressions
from reelwright.llm.graph import (
    LINK_BYTES,
    find_cross_component_pairs,
    find_connected_components,
    with_component,
)
from reelwright.llm.line_sketches import (
    GramSearch,
    Search,
    SimHashSearch,
    WindowSearch,
    compute_simhashes,
)
from reelwright.llm.staging import discard, broadcast_if_small, stage
from reelwright.operators.skew import shuffle_partitions, splittable_join
from reelwright.session import preferred_settings
from reelwright.workspace import Staged

_NODE_BYTES = 16
_BUCKET_BYTES = 24
_SKETCH_BYTES = 128
# Mask width is the bit length of the fingerprint count plus spare bits, capped because wider masks need too many masks.
_SPARE_BITS, _WIDEST_MASK = 8, 42
# Each mask or band shuffles its forms once, so this limits disk usage.
_ENTRIES_PER_FORM = 20
_ENTRIES_PER_TASK = 1_000_000
# Up to this length, computing the edit distance directly is cheaper than any shortcut.
_SHORT_FORM_LENGTH = 80
# Above this edit budget, character-level comparison is so expensive that even an unlikely shortcut is worth trying.
_HIGH_EDIT_THRESHOLD = 300
_ANCHOR_STRIDE = 3
# Anchors within a moved passage are still locally ordered, so each is also checked against distant anchors.
_ORDER_STEPS = (1, 8, 64)
# Unrelated texts need more than one edit per this many characters.
_END_LETTERS_PER_EDIT = 1.45
_TEXT_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Hashes rarely repeat, so dictionary encoding only adds overhead.
_HASH_PARQUET_CONF = {"parquet.enable.dictionary": "false"}
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINE_POSITION_SQL = "struct(struct(doc_id, text_hash) as document, line) as place"


def dedup_lines(
    docs: DataFrame,
    max_bits: int = 3,
    min_similarity: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """Return all rows of ``docs`` with the lines reported by ``find_duplicate_lines`` removed from their text.

    Text becomes empty if every line is removed, and null text stays null. Other columns are unchanged,
    and empty input returns an empty DataFrame.
    """
    by_document = _find_duplicate_positions(
        docs, max_bits, min_similarity, recall
    ).groupBy("place.document")
    duplicate_lines = by_document.agg(F.collect_list("place.line").alias("lines"))
    removals = stage(
        duplicate_lines, bytes=F.sum(DOCUMENT_KEY_BYTES + 4 * F.size("lines"))
    )
    edits = broadcast_if_small(removals.rows, removals.metrics["bytes"] or 0)
    return apply_text_edits(
        docs,
        edits,
        F.array_join(
            remove_at_positions(F.split(docs["text"], "\n"), edits["lines"]), "\n"
        ),
    )


def find_duplicate_lines(
    docs: DataFrame,
    max_bits: int = 3,
    min_similarity: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line`` of every line except the first in each connected component.

    ``kept_doc_id`` and ``kept_line`` identify the retained line: the earliest line of the lowest ID, nulls first.
    Edit similarity is 1 - Levenshtein distance / max length. Lines are compared in full, regardless of length. Lines
    with no letters or digits, including null and empty text, are ignored. Rows with the same ID and text count as
    one document.
    """
    return _find_duplicate_positions(docs, max_bits, min_similarity, recall).selectExpr(
        "place.document.doc_id",
        "place.line",
        "kept.document.doc_id as kept_doc_id",
        "kept.line as kept_line",
    )


def compute_line_fingerprints(docs: DataFrame) -> DataFrame:
    """Return the ``place`` and ``node`` (``simhash`` and ``digest`` of the normalized form) of each line with words."""
    return compute_simhashes(_normalize_lines(docs)).selectExpr(
        _LINE_POSITION_SQL, "struct(simhash, node as digest) as node"
    )


def build_block_masks(max_bits: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that any two SimHashes within ``max_bits`` are equal under at least one mask.

    Larger inputs use wider masks, and therefore more of them, to limit bucket collisions between unrelated lines.
    """
    target_width = min(num_fingerprints.bit_length() + _SPARE_BITS, _WIDEST_MASK)
    num_blocks = next(
        max_bits + k for k in count(1) if 64 * k // (max_bits + k) >= target_width
    )
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_bits, num_blocks - max_bits)
    ]


def _normalize_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``line`` containing words, with its normalized ``form`` and that form's hash as ``node``."""
    keyed_docs = (
        docs.select(document_key(docs).alias("key"), "text")
        .select("key.*", "text")
        .repartition(*_DOCUMENT_KEYS)
    )
    distinct_docs = keyed_docs.dropDuplicates(_DOCUMENT_KEYS)
    lines = distinct_docs.select(
        *_DOCUMENT_KEYS, F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z\p{L}\p{N}\p{M}]+"), 0)
    tokenized = with_stored(lines, "words", words).filter("size(words) > 0")
    return tokenized.selectExpr(
        *_DOCUMENT_KEYS,
        "line",
        "xxhash64(words) as node",
        "concat_ws(' ', words) as form",
    )


def _stage_positions_and_forms(docs: DataFrame) -> tuple[Staged, Staged, Staged]:
    """Stage the ``node`` at each ``place``, the nodes with exact duplicates, and each node's ``form`` and ``length``."""
    with preferred_settings(docs.sparkSession, _TEXT_PARQUET_CONF):
        lines = stage(
            _normalize_lines(docs).withColumn("row", F.monotonically_increasing_id())
        )
        node_counts = lines.rows.groupBy("node").agg(
            F.min("row").alias("first"), F.count("*").alias("occurrences")
        )
        exact_duplicates = stage(
            node_counts.filter("occurrences > 1").drop("occurrences")
        )
        flagged_lines = lines.rows.join(
            broadcast_if_small(
                exact_duplicates.rows, exact_duplicates.count * _BUCKET_BYTES
            ),
            "node",
            "left",
        )
        forms = stage(
            flagged_lines.filter("row = nvl(first, row)").selectExpr(
                "node", "char_length(form) as length", "form"
            )
        )
    return (
        stage(lines.rows.selectExpr(_LINE_POSITION_SQL, "node")).replacing(lines),
        exact_duplicates,
        forms,
    )


def _find_duplicate_positions(
    docs: DataFrame, max_bits: int, min_similarity: float, recall: float
) -> DataFrame:
    """Return the ``place`` of each duplicate line, with the position of the retained line as ``kept``."""
    positions, exact_duplicates, forms = _stage_positions_and_forms(docs)
    searches: list[Search] = [
        SimHashSearch(max_bits, build_block_masks(max_bits, forms.count))
    ]
    if min_similarity < 1:
        searches += [
            WindowSearch.of(min_similarity, recall),
            GramSearch.of(min_similarity, recall),
        ]
    with preferred_settings(docs.sparkSession, _HASH_PARQUET_CONF):
        components = _cluster_forms(
            forms, searches, Fraction(str(min_similarity))
        ).replacing(forms)
    self_edges = (
        exact_duplicates.rows.select("node")
        .union(components.rows.select("component"))
        .selectExpr("node", "node as component")
    )
    node_components = (
        components.rows.union(self_edges)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    duplicate_nodes = stage(node_components).replacing(exact_duplicates, components)
    lines = positions.rows.join(
        broadcast_if_small(duplicate_nodes.rows, duplicate_nodes.count * LINK_BYTES),
        "node",
    )
    first_positions = lines.groupBy("component").agg(F.min("place").alias("kept"))
    return splittable_join(lines, first_positions, ["component"]).filter(
        "place != kept"
    )


def _cluster_forms(
    forms: Staged, searches: list[Search], min_similarity: Fraction
) -> Staged:
    """Cluster the distinct normalized forms into connected components.

    Each form is first compared with its lowest-ID candidate and its bucket centres, which connects most other pairs.
    The remaining pairs rarely match and grow quadratically with bucket size, so a cheap bound prefilters them.
    """
    candidates, large_buckets = zip(
        *(
            _find_initial_candidates(forms, search, min_similarity)
            for search in searches
        )
    )
    pairs = stage(_union(chain(*candidates)).distinct()).replacing(*chain(*candidates))
    min_id_pairs = pairs.rows.groupBy("b").agg(F.min("a").alias("a"))
    initial_pairs = stage(
        pairs.rows.filter("is_central")
        .select("a", "b")
        .unionByName(min_id_pairs)
        .distinct()
    )
    is_similar = _is_similar(min_similarity)
    edges = _verified(initial_pairs, forms, is_similar)
    components = find_connected_components(edges.rows).replacing(edges)

    cross_component_pairs = [
        find_cross_component_pairs(
            with_component(members.rows, components),
            F.lit(True),
            _is_candidate_pair(search, min_similarity),
        )
        for search, members in zip(searches, large_buckets)
        if members
    ]
    unresolved_pairs = reduce(
        DataFrame.union,
        (table.rows for table in cross_component_pairs),
        _filter_cross_component_pairs(pairs.rows, components),
    )
    remaining_pairs = stage(unresolved_pairs.subtract(initial_pairs.rows)).replacing(
        pairs, initial_pairs, *large_buckets, *cross_component_pairs
    )
    if not remaining_pairs.count:
        return components.replacing(remaining_pairs)
    paired_forms = _select_paired_forms(remaining_pairs, forms)
    remaining_pairs = _prefilter_pairs(
        remaining_pairs, paired_forms, min_similarity
    ).replacing(remaining_pairs)
    edges = _verified(remaining_pairs, paired_forms, is_similar).replacing(paired_forms)
    if edges.count:
        components = find_connected_components(
            components.rows.union(edges.rows)
        ).replacing(components)
    return components.replacing(remaining_pairs, edges)


def _filter_cross_component_pairs(pairs: DataFrame, components: Staged) -> DataFrame:
    """Keep the pairs ``a``, ``b`` whose endpoints are in different components."""
    for endpoint in "ab":
        labeled_pairs = with_component(
            pairs.withColumn("node", F.col(endpoint)), components
        )
        pairs = labeled_pairs.withColumnRenamed("component", f"{endpoint}_component")
    return pairs.filter("a_component != b_component").select("a", "b")


def _find_initial_candidates(
    forms: Staged, search: Search, min_similarity: Fraction
) -> tuple[list[Staged], Staged | None]:
    """Return the initial candidate pairs and the members of any large buckets.

    Small buckets are self-joined, while members of large buckets are paired only with the bucket centres.
    """
    (sketches, sketch_tables), buckets = search.sketches(forms.rows), search.buckets()
    rows = sum(table.count for table in sketch_tables)
    sketch_lookup = broadcast_if_small(
        sketches.select("node", "gram", "length", "sketch"), rows * _SKETCH_BYTES
    )
    num_batches = min(
        len(buckets),
        1
        + rows * len(buckets) // (_ENTRIES_PER_TASK + forms.count * _ENTRIES_PER_FORM),
    )

    # Flatten sketches into non-nullable columns before the join to avoid unpacking two structs per pair.
    sketch_fields = sketches.select("sketch.*").columns

    def flatten_with_prefix(members: DataFrame, prefix: str) -> DataFrame:
        field_exprs = (
            f"nvl(sketch.{name}, 0) as {prefix}_{name}" for name in sketch_fields
        )
        return members.selectExpr(
            "bucket",
            f"node as {prefix}_node",
            f"length as {prefix}_length",
            *field_exprs,
        )

    def build_struct_sql(prefix: str) -> str:
        sketch = ", ".join(f"{prefix}_{name} as {name}" for name in sketch_fields)
        return f"struct({prefix}_node as node, {prefix}_length as length, struct({sketch}) as sketch) as {prefix}"

    def filter_candidates(joined: DataFrame, is_central: bool = False) -> DataFrame:
        filtered = joined.selectExpr(
            build_struct_sql("lead"), build_struct_sql("other")
        ).filter(_is_candidate_pair(search, min_similarity))
        return filtered.selectExpr(
            "lead.node as a", "other.node as b", f"{is_central} as is_central"
        )

    def with_sketches(members: DataFrame) -> DataFrame:
        return members.join(sketch_lookup, ["node", "gram"]).drop("gram", "members")

    candidates = []
    shared_buckets = []
    large_buckets = None
    for batch in range(num_batches):
        shared_buckets.append(
            _find_shared_buckets(sketches, rows, buckets[batch::num_batches])
        )
        small_buckets = with_sketches(
            shared_buckets[-1].rows.filter(f"members <= {search.few_members}")
        )
        candidates.append(
            stage(
                filter_candidates(
                    flatten_with_prefix(small_buckets, "lead").join(
                        flatten_with_prefix(small_buckets, "other").hint("merge"),
                        "bucket",
                    )
                )
            )
        )
    if any(
        (table.metrics["most"] or 0) > search.few_members for table in shared_buckets
    ):
        large_buckets = stage(
            with_sketches(
                _union(shared_buckets).filter(f"members > {search.few_members}")
            )
        )
        centres = flatten_with_prefix(large_buckets.rows.filter("is_centre"), "lead")
        candidates.append(
            stage(
                filter_candidates(
                    flatten_with_prefix(large_buckets.rows, "other").join(
                        centres, "bucket"
                    ),
                    is_central=True,
                )
            )
        )
    discard(*sketch_tables, *shared_buckets)
    return candidates, large_buckets


def _is_candidate_pair(search: Search, min_similarity: Fraction) -> Column:
    """Check that ``lead`` has a lower node ID than ``other`` and that their lengths and sketches allow a match."""
    max_edits = _allowed_edits(
        F.greatest("lead.length", "other.length"), min_similarity
    )
    is_eligible = F.expr("lead.node < other.node") & (
        F.expr("abs(lead.length - other.length)") <= max_edits
    )
    return is_eligible & search.may_match("lead.sketch", "other.sketch")


def _allowed_edits(max_length: Column, min_similarity: Fraction) -> Column:
    numerator, denominator = (1 - min_similarity).as_integer_ratio()
    return F.floor(max_length.cast("long") * numerator / denominator).cast("int")


def _union(tables: Iterable[Staged]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))


def _find_shared_buckets(
    sketches: DataFrame, rows: int, buckets: list[Column]
) -> Staged:
    """Return each ``node`` and ``gram`` size in a ``bucket`` with multiple ``members``; ``is_centre`` flags the lowest."""
    bucket = F.explode(F.array(*buckets)).alias("bucket")
    # Each form explodes into many entries, so repartition first based on the exploded row count.
    num_partitions = 1 + rows * len(buckets) // _ENTRIES_PER_TASK
    # The upper 32 bits of the hash are enough to pick a centre, since an extra centre from a collision is harmless.
    rank = F.shiftright("node", 32).cast("int")
    entries = (
        sketches.repartition(num_partitions, "node")
        .select(bucket, rank.alias("rank"))
        .dropna()
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("rank").alias("least")
    )
    shared_buckets = stage(bucket_stats.filter("members > 1"))
    bucket_sizes = broadcast_if_small(
        shared_buckets.rows, shared_buckets.count * _BUCKET_BYTES
    )
    members = sketches.select("node", "gram", bucket).join(bucket_sizes, "bucket")
    flagged_members = members.withColumn("is_centre", rank == F.col("least")).drop(
        "least"
    )
    return stage(flagged_members, most=F.max("members")).replacing(shared_buckets)


def _select_paired_forms(pairs: Staged, forms: Staged) -> Staged:
    """Select the ``forms`` that appear as an endpoint in ``pairs``."""
    nodes = stage(
        pairs.rows.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    )
    return stage(
        forms.rows.join(
            broadcast_if_small(nodes.rows, nodes.count * _NODE_BYTES), "node"
        )
    ).replacing(nodes)


def _join_pair_endpoints(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` to both endpoints of each pair, prefixing the added columns with ``a_`` and ``b_``."""
    for endpoint in "ba":
        pairs = pairs.join(
            nodes.toDF(
                *(
                    endpoint if name == "node" else f"{endpoint}_{name}"
                    for name in nodes.columns
                )
            ),
            endpoint,
        )
    # Repartition to avoid skew: one centre can be in many pairs, and comparing a pair costs far more than shuffling it.
    return pairs.repartition(shuffle_partitions(pairs.sparkSession), "a", "b")


def _prefilter_pairs(pairs: Staged, forms: Staged, min_similarity: Fraction) -> Staged:
    """Drop most of the pairs ``a``, ``b`` whose normalized forms are below the similarity threshold."""
    bit_planes = stage(
        build_bit_planes(
            forms.rows.repartition(shuffle_partitions(forms.rows.sparkSession), "node")
        )
    )
    max_edits = _allowed_edits(F.greatest("a_length", "b_length"), min_similarity)
    return stage(
        filter_by_chunk_bound(
            _join_pair_endpoints(pairs.rows, bit_planes.rows).withColumn(
                "allowed", max_edits
            )
        )
    ).replacing(bit_planes)


def _verified(pairs: Staged, forms: Staged, is_similar: Column) -> Staged:
    """Return the pairs ``a``, ``b`` whose normalized forms satisfy ``is_similar``."""
    paired_forms = _select_paired_forms(pairs, forms)
    compared_pairs = with_stored(
        _join_pair_endpoints(pairs.rows, paired_forms.rows), "is_similar", is_similar
    )
    return stage(compared_pairs.filter("is_similar").select("a", "b")).replacing(
        paired_forms
    )


def _is_similar(min_similarity: Fraction) -> Column:
    """Check whether ``a_form`` and ``b_form``, of lengths ``a_length`` and ``b_length``, meet ``min_similarity``."""
    max_length = F.greatest("a_length", "b_length")
    left = F.col("a_form")
    right = F.col("b_form")
    max_edits = _allowed_edits(max_length, min_similarity)
    short_form_match = F.when(
        max_length <= _SHORT_FORM_LENGTH, distance(left, right, max_edits) >= 0
    )
    return short_form_match.otherwise(_is_within_edit_distance(left, right, max_edits))


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two distinct normalized forms have an edit distance of at most ``max_edits``.

    The common prefix and suffix don't affect the edit distance, so they are stripped before computing it.
    The full computation can often be skipped: a word-level or segment-level upper bound may accept the pair,
    and probes or a suffix comparison may reject it.
    """

    def strip_prefix_and_reverse(pair: Column) -> Column:
        def reverse_suffixes(start: Column) -> Column:
            return F.transform(
                pair, lambda words: F.reverse(F.slice(words, start, F.size(words)))
            )

        first_mismatch = F.array_position(
            F.zip_with(pair[0], pair[1], lambda a, b: a.eqNullSafe(b)), False
        ).cast("int")
        return chain_expressions(first_mismatch, reverse_suffixes)

    def is_within_budget(pair: Column) -> Column:
        def matches_by_segment(anchors: Column) -> Column:
            segments = (
                _split_at_positions(pair[side], anchors[f"col{side + 1}"])
                for side in (0, 1)
            )
            return (F.size(anchors) > 0) & _is_within_piecewise_bound(
                *segments, max_edits
            )

        should_compare_words = (F.size(pair[0]) == F.size(pair[1])) | (
            max_edits > _HIGH_EDIT_THRESHOLD
        )
        word_match = should_compare_words & _is_within_piecewise_bound(
            pair[0], pair[1], max_edits
        )
        char_match = F.exists(
            F.array(F.transform(pair, _join_words)),
            lambda texts: _by_letter(texts[0], texts[1], max_edits),
        )
        return (
            word_match
            | F.exists(F.array(_find_anchors(pair[0], pair[1])), matches_by_segment)
            | char_match
        )

    is_left_longer = F.octet_length(left) >= F.octet_length(right)
    longer_first = F.when(is_left_longer, F.array(left, right)).otherwise(
        F.array(right, left)
    )
    probe_result = chain_expressions(
        longer_first, lambda texts: is_within_by_probes(texts[0], texts[1], max_edits)
    )
    words = F.array(F.split(left, " "), F.split(right, " "))
    return F.coalesce(
        probe_result,
        chain_expressions(
            words, strip_prefix_and_reverse, strip_prefix_and_reverse, is_within_budget
        ),
    )


def _is_within_piecewise_bound(
    left_segments: Column, right_segments: Column, max_edits: Column
) -> Column:
    """Check whether a cheap upper bound on edit distance, summed over aligned segments, is at most ``max_edits``.

    Comparing two texts costs the product of their lengths, while rejecting a pair costs only about ``max_edits``
    squared. Segments that would cost more than that fall back to ``_by_letter``.
    """

    def sum_metric(diffs: Column, metric: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(
            diffs,
            F.lit(0).cast("long"),
            lambda acc, texts: acc + metric(texts[0], texts[1]),
        )

    def is_within_budget(diffs: Column) -> Column:
        upper_bound = sum_metric(
            diffs, lambda a, b: F.greatest(F.char_length(a), F.char_length(b))
        )
        cost = sum_metric(
            diffs, lambda a, b: F.char_length(a).cast("long") * F.char_length(b)
        )
        is_cheap = cost <= max_edits.cast("long") * max_edits + _SHORT_FORM_LENGTH**2
        return (upper_bound <= max_edits) | is_cheap & (
            sum_metric(diffs, F.levenshtein) <= max_edits
        )

    texts = F.zip_with(
        left_segments,
        right_segments,
        lambda a, b: F.when(~a.eqNullSafe(b), F.array(_join_words(a), _join_words(b))),
    )
    return F.exists(F.array(F.array_compact(texts)), is_within_budget)


def _by_letter(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the character-level edit distance between two texts is at most ``max_edits``.

    Dropping equal-length prefixes from both texts never increases their distance. Comparing the suffixes first
    therefore rejects most pairs at a fraction of the cost.
    """
    prefix_length = F.greatest(F.char_length(left), F.char_length(right)) - (
        max_edits * _END_LETTERS_PER_EDIT
    ).cast("int")
    suffixes = (F.substr(text, prefix_length + 1) for text in (left, right))
    return ((prefix_length <= 0) | (F.levenshtein(*suffixes) <= max_edits)) & (
        distance(left, right, max_edits) >= 0
    )


def _join_words(words: Column) -> Column:
    return F.concat_ws(" ", words, F.lit(""))


def _find_anchors(left: Column, right: Column) -> Column:
    """Return the first position in each array for a sample of shared words whose next word also matches.

    Out-of-order anchors are dropped, since a single one would misalign every segment between its two positions.
    """

    def find_positions(word: Column) -> Column:
        return F.struct(
            *(F.array_position(words, word).cast("int") for words in (left, right))
        )

    def drop_out_of_order(anchors: Column) -> Column:
        def is_between(anchor: Column, *indices: Column) -> Column:
            return anchor["col2"].between(
                *(
                    F.coalesce(F.get(anchors, index), anchor)["col2"]
                    for index in indices
                )
            )

        return F.filter(
            anchors,
            lambda anchor, n: all_of(
                is_between(anchor, n - step, n + step) for step in _ORDER_STEPS
            ),
        )

    positions = F.transform(
        F.filter(F.array_intersect(left, right), lambda _, n: n % _ANCHOR_STRIDE == 0),
        find_positions,
    )
    candidates = F.filter(
        positions,
        lambda anchor: F.get(left, anchor["col1"]) == F.get(right, anchor["col2"]),
    )
    return chain_expressions(candidates, drop_out_of_order)


def _split_at_positions(words: Column, positions: Column) -> Column:
    """Split ``words`` into subarrays, starting a new one at each of ``positions``."""
    starts, ends = (
        F.sort_array(F.array_append(positions, boundary))
        for boundary in (F.lit(1), F.size(words) + 1)
    )
    return F.zip_with(
        starts, ends, lambda start, end: F.slice(words, start, end - start)
    )
