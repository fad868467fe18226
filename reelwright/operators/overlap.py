"""Exact overlap and set similarity joins: members that share several groups, and sets that share most of their items.

Both use prefix filtering (Bayardo, Ma and Srikant 2007; Xiao, Wang, Lin and Yu 2008) to avoid enumerating all
pairs in a group. Each list is sorted in a global order, and candidates are generated only from its prefix, chosen
so that two lists with enough overlap must share a prefix element. The rest of each list is then verified in full.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import make_struct, with_stored
from reelwright.operators.ranking import top_per_group
from reelwright.operators.skew import block_join, splittable_join
from reelwright.workspace import materialize

_MEMBER = ["role", "member"]


def shared_groups(
    memberships: DataFrame, roles: tuple[str, str], min_shared: int
) -> DataFrame:
    """Return one row per member pair and shared ``group``, for all pairs sharing at least ``min_shared`` groups.

    Some pairs below the threshold are also returned, so callers must filter on the row count per pair.
    ``memberships`` is scanned several times. It holds distinct rows of ``role``, ``member`` and ``group``, a struct
    whose first fields are ``size`` and ``id``. Members ``a`` and ``b`` have the two ``roles``, and ``a_groups`` and
    ``b_groups`` are their group counts. If both roles are the same, ``a`` is less than ``b``.

    A member's ``min_shared - 1`` largest groups (its tail) generate no candidates. They are only checked for pairs
    found through other groups, so the cost of one very large group is linear in its size.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    counts = (
        memberships.groupBy(*_MEMBER)
        .agg(F.count("*").alias("groups"))
        .filter(F.col("groups") >= min_shared)
    )
    largest_groups = top_per_group(
        memberships, _MEMBER, [F.desc("group.size"), F.desc("group.id")], min_shared - 1
    )
    tails = largest_groups.groupBy(*_MEMBER).agg(
        F.sort_array(F.collect_list("group")).alias("tail")
    )
    prefixes = materialize(
        splittable_join(memberships, tails.join(counts, _MEMBER), _MEMBER).filter(
            "group < tail[0]"
        )
    )

    left, right = (
        prefixes.filter(F.col("role") == role).selectExpr(
            "group.id AS group_id",
            "group",
            f"member AS {side}",
            f"groups AS {side}_groups",
            f"tail AS {side}_tail",
        )
        for side, role in zip("ab", roles)
    )
    pair_filter = "a < b" if roles[0] == roles[1] else "a != b"
    candidates = block_join(
        left, right.drop("group"), "group_id", spread_by="a"
    ).filter(pair_filter)

    # Any other shared group is in the tail that starts first, so check that tail against the other member's groups.
    pair_cols = ["a", "b", "a_groups", "b_groups"]
    probe_a = make_struct(role=F.lit(roles[0]), member="a", tail="b_tail")
    probe_b = make_struct(role=F.lit(roles[1]), member="b", tail="a_tail")
    probes = (
        candidates.select(
            *pair_cols,
            F.when(F.expr("a_tail[0] <= b_tail[0]"), probe_b)
            .otherwise(probe_a)
            .alias("ask"),
        )
        .distinct()
        .select(
            *pair_cols, "ask.role", "ask.member", F.explode("ask.tail").alias("group")
        )
        .withColumn("group_id", F.col("group.id"))
    )
    membership_keys = memberships.select(*_MEMBER, F.col("group.id").alias("group_id"))
    tail_matches = probes.join(membership_keys, membership_keys.columns, "left_semi")
    return candidates.select(*pair_cols, "group").union(
        tail_matches.select(*pair_cols, "group")
    )


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of ``sets`` with Jaccard ``similarity`` of at least ``threshold``, with their ``shared`` count.

    ``sets`` must have a unique ``id`` and a non-empty array of distinct ``items``. Identical sets are deduplicated
    before comparison. In the result, ``id_a`` is less than ``id_b``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    normalized = materialize(sets.select("id", F.sort_array("items").alias("items")))
    unique = materialize(
        normalized.groupBy("items").agg(
            F.min("id").alias("set_id"), F.count("*").alias("copies")
        )
    )
    duplicates = unique.filter(F.col("copies") > 1)

    # Rounding the threshold down can only add candidates.
    pairs = _find_candidate_pairs(unique, Fraction(int(threshold * 1000), 1000))
    for side in "ab":
        pairs = pairs.join(
            unique.selectExpr(f"set_id AS {side}", f"items AS {side}_items"), side
        )
    overlaps = with_stored(
        pairs, "shared", F.size(F.array_intersect("a_items", "b_items"))
    )
    similarity = F.col("shared") / (
        F.size("a_items") + F.size("b_items") - F.col("shared")
    )
    scored = overlaps.select("a", "b", "shared", similarity.alias("similarity"))
    self_pairs = duplicates.select("set_id", "set_id", F.size("items"), F.lit(1.0))

    singleton_ids = unique.filter(F.col("copies") == 1).select("set_id", "set_id")
    id_mapping = (
        normalized.join(duplicates, "items").select("set_id", "id").union(singleton_ids)
    )
    return _expand_duplicate_sets(
        scored.filter(F.col("similarity") >= threshold).union(self_pairs), id_mapping
    )


def _find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs ``a``, ``b`` that pass the prefix and positional filters, with items ordered rarest first."""
    items = sets.select(
        "set_id", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    recurring_items = items.groupBy("item").count().filter(F.col("count") > 1)
    # Count positions from the end of each set, so dropping items that occur only once doesn't affect them.
    positions = (
        splittable_join(items, recurring_items, ["item"])
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")), asc=False)[
                "item"
            ].alias("commonest_first")
        )
        .select(
            "set_id", "size", F.posexplode("commonest_first").alias("after", "item")
        )
    )

    def can_overlap(suffix_size: Column, min_ratio: Fraction, size: Column) -> Column:
        return (suffix_size + 1).cast("long") * min_ratio.denominator >= size.cast(
            "long"
        ) * min_ratio.numerator

    # Minimum overlap of two similar sets, as a fraction of the sum of their sizes.
    ratio = threshold / (1 + threshold)
    prefixes = materialize(
        positions.filter(can_overlap(F.col("after"), threshold, F.col("size")))
    )
    left = prefixes.filter(can_overlap(F.col("after"), 2 * ratio, F.col("size"))).toDF(
        "a", "a_size", "a_after", "item"
    )
    pairs = block_join(
        left, prefixes.toDF("b", "b_size", "b_after", "item"), "item", spread_by="a"
    )
    can_match = can_overlap(
        F.least("a_after", "b_after"), ratio, F.col("a_size") + F.col("b_size")
    )
    return (
        pairs.filter(
            F.expr("a_size < b_size OR (a_size = b_size AND a < b)") & can_match
        )
        .select("a", "b")
        .distinct()
    )


def _expand_duplicate_sets(set_pairs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated sets into all pairs of their original ids, using ``id_mapping``."""
    left_expanded = materialize(set_pairs.join(id_mapping.toDF("a", "one"), "a"))
    pairs = block_join(
        left_expanded, id_mapping.toDF("b", "other"), "b", spread_by="one"
    ).filter("a != b OR one < other")
    return pairs.selectExpr(
        "least(one, other) AS id_a",
        "greatest(one, other) AS id_b",
        "shared",
        "similarity",
    )
