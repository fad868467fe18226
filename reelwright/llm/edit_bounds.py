"""Exact edit distance threshold checks that avoid computing the full Levenshtein matrix.

By the pigeonhole principle, ``max_edits`` edits leave at least one of ``max_edits + 1`` consecutive substrings
(probes) intact, and can shift it only so far. If no probe occurs in the other text within that shift range, the
distance exceeds the threshold. If probes match only inside one shared span, the alignment must preserve that span,
so the total distance is the sum of the distances before and after it.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each probe uses the shortest of these lengths at which it has no match in the other text.
_PROBE_LENGTHS = (3, 4, 5, 8, 20)
# Below this range a full comparison is cheap. Above it, shifts are so large that short probes almost always match.
_PROBE_EDIT_RANGE = (30, 600)
_STRIDES = [2**power for power in range(11, -1, -1)]


def chain_expressions(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` in order, evaluating each result once no matter how often the next step references it."""
    return reduce(F.transform, steps, F.array(value))[0]


def distance(first: Column, second: Column, max_edits: Column) -> Column:
    """Return the Levenshtein distance between two texts, or -1 if it exceeds ``max_edits``."""
    return F.call_function("levenshtein", first, second, max_edits)


def is_within_by_probes(first: Column, second: Column, max_edits: Column) -> Column:
    """Return whether the edit distance is at most ``max_edits``, or null if the probes are inconclusive.

    Probes are conclusive for texts of up to a few paragraphs that differ at both ends and share little beyond one span.
    ``first`` should be the longer text.
    """
    length = F.char_length(first)
    seed_length = F.lit(max(_PROBE_LENGTHS))
    length_diff = F.char_length(second) - length
    combined = F.concat(first, second)

    def find_seed(fraction: float) -> Column:
        """Find the substring at ``fraction`` of ``first`` in ``second``. Return its ``place`` and ``shift`` if in range."""

        def validate_match(match_position: Column) -> Column:
            shift = match_position - 1 - position
            is_in_range = (match_position > 0) & (
                F.abs(shift) + F.abs(length_diff - shift) <= max_edits
            )
            return F.when(
                is_in_range, F.struct(position.alias("place"), shift.alias("shift"))
            )

        position = (length * fraction).cast("int")
        return chain_expressions(
            F.instr(second, F.substr(first, position + 1, seed_length)), validate_match
        )

    def encode_texts(char_width: Column) -> Column:
        # A fixed-width encoding allows slicing without scanning from the start. Padding keeps the slices in bounds.
        charset = F.when(char_width == 1, "ISO-8859-1").otherwise("UTF-16LE")
        return F.struct(
            F.call_function("encode", first, charset).alias("first"),
            F.call_function(
                "encode", F.concat(F.repeat(F.lit("-"), max_edits), second), charset
            ).alias("padded"),
            char_width.alias("unit"),
            length.alias("length"),
            F.coalesce(*map(find_seed, (0.5, 0.3, 0.7))).alias("seed"),
        )

    def check_distance(texts: Column) -> Column:
        def check_around_span(span: Column) -> Column:
            start = span[0]
            end = span[1]
            shift = texts["seed"]["shift"]
            prefixes = F.left(first, start), F.left(second, start + shift)
            suffixes = F.substr(first, end + 1), F.substr(second, end + shift + 1)
            is_within = F.when(shift.isNull(), False).when(
                start < length - end,
                _is_total_distance_within(prefixes, suffixes, max_edits),
            )
            is_conclusive = _all_probes_unmatched(texts, span, length_diff, max_edits)
            return F.when(
                is_conclusive,
                is_within.otherwise(
                    _is_total_distance_within(suffixes, prefixes, max_edits)
                ),
            )

        return chain_expressions(
            F.when(texts["seed"].isNotNull(), _find_matching_span(texts, max_edits)),
            check_around_span,
        )

    can_probe = (
        max_edits.between(*_PROBE_EDIT_RANGE)
        & (length > max_edits * min(_PROBE_LENGTHS))
        & (F.abs(length_diff) <= max_edits)
    )
    ends_differ = ~second.startswith(F.left(first, seed_length)) & ~second.endswith(
        F.right(first, seed_length)
    )
    char_width = F.when(combined.rlike(r"^[\x00-\xFF]*+\z"), 1).when(
        ~combined.rlike(r"[\x{10000}-\x{10FFFF}]"), 2
    )
    return chain_expressions(
        F.when(can_probe & ends_differ, char_width),
        lambda n: F.when(
            n.isNotNull(), chain_expressions(n, encode_texts, check_distance)
        ),
    )


def _find_matching_span(texts: Column, max_edits: Column) -> Column:
    """Extend the seed match in both directions at its shift, and return the start and end of the matching span."""
    char_width = texts["unit"]
    shift = texts["seed"]["shift"]

    def find_boundary(direction: int) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            start = position if direction > 0 else position - stride
            first_slice = F.substring(
                texts["first"], char_width * start + 1, char_width * stride
            )
            second_slice = F.substring(
                texts["padded"],
                char_width * (start + shift + max_edits) + 1,
                char_width * stride,
            )
            in_bounds = (F.least(start, start + shift) >= 0) & (
                start + stride <= texts["length"]
            )
            return F.when(
                in_bounds & (first_slice == second_slice), position + direction * stride
            ).otherwise(position)

        return F.aggregate(F.lit(_STRIDES), texts["seed"]["place"], advance)

    return F.array(find_boundary(-1), find_boundary(1))


def _all_probes_unmatched(
    texts: Column, span: Column, length_diff: Column, max_edits: Column
) -> Column:
    """Return whether ``max_edits + 1`` probes have no match in range. Those in ``span`` may match at the seed's shift."""
    char_width = texts["unit"]
    shift = texts["seed"]["shift"]

    def run_probes(byte_params: Column) -> Column:
        def advance_past_probe(start: Column, *search_ranges: Column) -> Column:
            def size_if_unmatched(size: Column) -> Column:
                # Cast to string: string search is also bytewise, and has less overhead per call.
                probe = F.substring(texts["first"], start, size).cast("string")
                windows = (
                    F.substring(texts["padded"], start + r["offset"], r["span"] + size)
                    for r in search_ranges
                )
                return F.when(
                    ~reduce(
                        or_,
                        (window.cast("string").contains(probe) for window in windows),
                    ),
                    size,
                )

            return start + F.coalesce(
                *(
                    size_if_unmatched(byte_params[f"size{length}"])
                    for length in _PROBE_LENGTHS
                )
            )

        def step(start: Column, _: Column) -> Column:
            is_in_span = (start >= byte_params["start"]) & (start <= byte_params["end"])
            next_if_in_span = advance_past_probe(
                start, byte_params["behind"], byte_params["ahead"]
            )
            return (
                F.when(start.isNull(), start)
                .when(is_in_span, next_if_in_span)
                .otherwise(advance_past_probe(start, byte_params["whole"]))
            )

        return F.aggregate(
            F.array_repeat(F.lit(True), max_edits + 1), F.lit(1), step
        ).isNotNull()

    def make_search_range(low: Column, high: Column) -> Column:
        return F.struct(
            (char_width * (max_edits + low)).alias("offset"),
            (char_width * (high - low)).alias("span"),
        )

    # Shifting a probe by n positions costs n edits, plus the edits needed for the remaining length difference.
    min_shift = -F.shiftright(max_edits - length_diff, 1)
    max_shift = F.shiftright(max_edits + length_diff, 1)
    params = F.struct(
        (char_width * span[0] + 1).alias("start"),
        (char_width * span[1] + 1).alias("end"),
        make_search_range(min_shift, max_shift).alias("whole"),
        make_search_range(min_shift, shift - 1).alias("behind"),
        make_search_range(shift + 1, max_shift).alias("ahead"),
        *((char_width * length).alias(f"size{length}") for length in _PROBE_LENGTHS),
    )
    return chain_expressions(params, run_probes)


def _is_total_distance_within(
    short_pair: tuple[Column, Column],
    long_pair: tuple[Column, Column],
    max_edits: Column,
) -> Column:
    """Return whether the two pairs' edit distances sum to at most ``max_edits``.

    The short pair is evaluated first to tighten the threshold for the long pair.
    """
    short_distance = distance(
        *short_pair,
        max_edits - F.abs(F.char_length(long_pair[0]) - F.char_length(long_pair[1])),
    )
    return chain_expressions(
        short_distance,
        lambda edits: (edits >= 0) & (distance(*long_pair, max_edits - edits) >= 0),
    )
