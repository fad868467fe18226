"""Prune candidate text pairs using a lower bound on edit distance. The filter has no false negatives.

An alignment maps each chunk of one text to a substring of the other, and the edit threshold limits how far the chunk
can shift. Summing each chunk's minimum edit distance within that shift range therefore gives a lower bound.
Each chunk is matched against a 64-character window with the bit-parallel Bitap algorithm (Wu and Manber, 1992).
It uses plain column arithmetic, because Spark generates code for that but interprets higher-order array functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters are compared by their low bits only. Collisions can only lower the bound.
_PLANES = range(5)
_CHUNK_LETTERS, _COUNTED_EDITS = 8, 4
# Number of start positions for which the longest match with fewer than _COUNTED_EDITS edits fits in the window.
_STARTS_PER_WINDOW = 64 - (_CHUNK_LETTERS + _COUNTED_EDITS - 1)
_CHUNKS_PER_LONG = 64 // _COUNTED_EDITS
_PAIR = ["a", "b", "excess"]


def build_bit_planes(texts: DataFrame) -> DataFrame:
    """Return ``node``, ``length`` and the bit ``planes`` of ``form``: one long per plane per 64-character block."""
    chars = texts.select(
        "node",
        "length",
        F.posexplode_outer(F.split("form", "")).alias("place", "letter"),
    )
    char_codes = chars.selectExpr(
        "*", "shiftright(place, 6) as block", "bigint(ascii(letter)) as code"
    )
    planes = (
        F.expr(f"bit_or(shiftleft(shiftright(code, {n}) & 1, place & 63)) as bit{n}")
        for n in _PLANES
    )
    blocks = char_codes.groupBy("node", "length", "block").agg(
        F.struct("block", *planes).alias("planes")
    )
    return blocks.groupBy("node", "length").agg(
        F.sort_array(F.collect_list("planes")).alias("planes")
    )


def filter_by_chunk_bound(pairs: DataFrame) -> DataFrame:
    """Filter the distinct pairs ``a``, ``b`` to those whose edit distance lower bound is at most ``allowed``.

    Expects the output of ``build_bit_planes`` for both sides: ``a_length``, ``a_planes``, ``b_length``, ``b_planes``.
    Each chunk initially costs ``_COUNTED_EDITS``. Savings from closer matches must cover the total's ``excess`` over
    ``allowed``.
    """
    lane_sql = f"shiftleft(matches, chunk % {_CHUNKS_PER_LONG} * {_COUNTED_EDITS})"
    chunk_groups = _with_match_bits(_pair_chunks_with_windows(pairs)).groupBy(
        *_PAIR, F.expr(f"chunk div {_CHUNKS_PER_LONG}")
    )
    savings = chunk_groups.agg(F.expr(f"bit_count(bit_or({lane_sql})) as saved"))
    return (
        savings.groupBy(*_PAIR)
        .agg(F.sum("saved").alias("saved"))
        .filter("saved >= excess")
        .select("a", "b")
    )


def _pair_chunks_with_windows(pairs: DataFrame) -> DataFrame:
    """Pair the bit planes of each ``chunk`` of the longer text with those of each candidate window in the shorter.

    ``beyond`` is the number of trailing match end positions in the window that fall outside the chunk's shift range.
    """
    ordered = pairs.selectExpr(
        "*",
        "if(a_length >= b_length, a_planes, b_planes) as longer_planes",
        "if(a_length >= b_length, b_planes, a_planes) as shorter_planes",
        "greatest(a_length, b_length) as longer",
        "least(a_length, b_length) as shorter",
    )
    # Shifting a chunk by n positions costs n edits, plus the edits needed for the remaining length difference.
    chunks = ordered.selectExpr(
        "*",
        f"longer div {_CHUNK_LETTERS} * {_COUNTED_EDITS} - allowed as excess",
        "shiftright(allowed + longer - shorter, 1) as behind",
        "greatest(shiftright(allowed + shorter - longer, 1), 0) as ahead",
        f"explode_outer(sequence(0, greatest(longer - {_CHUNK_LETTERS}, 0), {_CHUNK_LETTERS})) as place",
    )
    starts_sql = (
        f"sequence(greatest(place - behind, 0), place + ahead, {_STARTS_PER_WINDOW})"
    )
    blocks = chunks.selectExpr("*", f"explode_outer({starts_sql}) as start").selectExpr(
        *_PAIR,
        f"int(place div {_CHUNK_LETTERS}) as chunk",
        f"greatest(start + 63 - least(place + {_CHUNK_LETTERS} + ahead, greatest(shorter, start)), 0) as beyond",
        "nvl(place & 63, 0) as place",
        "nvl(start & 63, 0) as start",
        "get(longer_planes, shiftright(place, 6)) as own",
        "get(shorter_planes, shiftright(start, 6)) as low",
        "get(shorter_planes, shiftright(start, 6) + 1) as high",
    )
    window_sql = "shiftrightunsigned(nvl(low.bit{0}, 0), start) | shiftleft(shiftleft(nvl(high.bit{0}, 0), 1), 63 ^ start)"
    return blocks.selectExpr(
        *_PAIR,
        "chunk",
        "beyond",
        *(f"shiftright(nvl(own.bit{n}, 0), place) as chunk{n}" for n in _PLANES),
        *(f"{window_sql.format(n)} as window{n}" for n in _PLANES),
    )


def _with_match_bits(df: DataFrame) -> DataFrame:
    """Add the ``matches`` bitmask, where bit n is set if the chunk occurs in the window with at most n edits.

    After each character, ``ends<n>`` marks the window positions where the chunk prefix can end with at most n edits.
    """
    input_columns = df.columns
    edit_counts = range(_COUNTED_EDITS)
    states = ["-1L"] * _COUNTED_EDITS
    # A generator makes codegen start a new method. A single generated method would be too large to run efficiently.
    df = df.select(F.inline(F.array(F.struct(*input_columns))))
    for char_index in range(_CHUNK_LETTERS):
        mismatch_sql = " | ".join(
            f"(window{n} ^ shiftright(shiftleft(chunk{n}, {63 - char_index}), 63))"
            for n in _PLANES
        )
        next_states = [f"shiftleft({states[0]} & same, 1)"]
        for n in edit_counts[1:]:
            state_sql = f"shiftleft(({states[n]} & same) | {states[n - 1]} | {next_states[-1]}, 1) | {states[n - 1]}"
            next_states.append(state_sql if n <= char_index else "-1L")
        compared = df.selectExpr("*", f"~({mismatch_sql}) as same")
        df = compared.selectExpr(
            *input_columns, *(f"{next_states[n]} as ends{n}" for n in edit_counts)
        )
        states = [f"ends{n}" for n in edit_counts]
    matches_sql = " | ".join(
        f"if(shiftleft(ends{n}, beyond) = 0, 0L, {2**n}L)" for n in edit_counts
    )
    return df.selectExpr(*input_columns, f"{matches_sql} as matches")
