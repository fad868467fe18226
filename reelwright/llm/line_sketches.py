"""Three locality-sensitive hashing (LSH) strategies for finding candidate near-duplicate lines.

Each maps the distinct normalized forms (``node``, ``length``, ``form``) to rows with bands and a ``sketch``. Rows with
the same ``gram`` size and a matching band are candidates, and their sketches determine whether to compare the texts.
Buckets with up to ``few_members`` members get an all-pairs comparison. The limit can be higher for short texts.

The number of MinHash bands (Broder, 1997) is derived from the fraction of character n-grams shared by two lines at the
similarity threshold, assuming edits occur in word-length runs. Single-character edits scattered across a long line
change more n-grams, so such pairs are often missed near the threshold.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import ceil, exp, lgamma, log
from random import Random
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.graph import LINK_BYTES
from reelwright.llm.staging import broadcast_if_small, stage
from reelwright.workspace import Staged

# N-gram size for each range of line lengths. Longer lines share longer n-grams by chance.
_GRAM_SIZES = {3: (0, 24), 6: (24, 64)}
_WINDOW_SIZES = {14: (64, 160), 16: (160, 2**31)}
_EDIT_RUN_LENGTH = 5
# A few single-character edits take a short line to the threshold, so its band count assumes n-grams of this length.
_AFFECTED_LETTERS = 11
_HASH_MASK = 2**31 - 1
# A short line's sketch packs the low bits of each MinHash value into the lanes of a few longs.
_LANE_BITS, _LANES = 7, 9
_LANE_LOW_BITS = sum(1 << _LANE_BITS * lane for lane in range(_LANES))
_LANE_HIGH_BITS = _LANE_LOW_BITS << _LANE_BITS - 1
# Windows are ranked by their prefix hash (``head``). A long line's sketch is a bitmap of its lowest prefix hashes.
_HEAD_LETTERS = 8
_HEADS_PER_BAND = 2.5
_HEADS_PER_LONG = 8
# At or below this count, there are too few low-ranked prefix hashes to estimate a line's total.
_TOO_FEW_HEADS = 4


@dataclass(frozen=True)
class SimHashSearch:
    """Finds all lines within a SimHash Hamming distance of ``max_bits``, provided they match under one of ``masks``."""

    max_bits: int
    masks: list[int]
    few_members = 16

    def sketches(self, forms: DataFrame) -> tuple[DataFrame, list[Staged]]:
        """Return the sketches of ``forms`` and the staged tables backing them."""
        simhashes = stage(compute_simhashes(forms))
        return simhashes.rows.selectExpr(
            "node", "0 as gram", "length", "struct(simhash) as sketch"
        ), [simhashes]

    def buckets(self) -> list[Column]:
        return [
            F.expr(f"xxhash64({mask}L, sketch.simhash & {mask}L)")
            for mask in self.masks
        ]

    def may_match(self, left: str, right: str) -> Column:
        return F.expr(f"bit_count({left}.simhash ^ {right}.simhash) <= {self.max_bits}")


@dataclass(frozen=True)
class GramSearch:
    """MinHash LSH for short lines, with two hashes per band. At least ``least_agreeing`` hashes must match overall."""

    min_similarity: float
    bands: int
    least_agreeing: int
    few_members = 256

    @classmethod
    def of(cls, min_similarity: float, recall: float) -> "GramSearch":
        """Create a search that finds a pair at exactly ``min_similarity`` with a probability of about ``recall``."""
        intact_fraction = _intact_ngram_fraction(min_similarity, _AFFECTED_LETTERS)
        jaccard = intact_fraction / (2 - intact_fraction)
        bands = ceil(log(1 - recall) / log(1 - jaccard**2))

        def binomial_pmf(matches: int) -> float:
            log_combinations = (
                lgamma(2 * bands + 1)
                - lgamma(matches + 1)
                - lgamma(2 * bands - matches + 1)
            )
            return exp(
                log_combinations
                + matches * log(jaccard)
                + (2 * bands - matches) * log(1 - jaccard)
            )

        cdf = accumulate(map(binomial_pmf, range(2 * bands)))
        return cls(
            min_similarity,
            bands,
            sum(probability <= (1 - recall) / 100 for probability in cdf),
        )

    def sketches(self, forms: DataFrame) -> tuple[DataFrame, list[Staged]]:
        """Return the sketches of ``forms`` and the staged tables backing them."""
        rng = Random(0)
        sized_forms = _with_gram_sizes(forms, _GRAM_SIZES, self.min_similarity)
        starts = _explode_ngram_starts(
            sized_forms, "space(gram - 1) || form || space(gram - 1)"
        )
        gram_hash = f"xxhash64(substring(form, start, 2 * gram)) & {_HASH_MASK}"
        hashed = starts.withColumn("hash", F.expr(f"explode_outer(array({gram_hash}))"))
        minhash_cols = [f"min{index}" for index in range(2 * self.bands)]
        minhash_exprs = (
            F.expr(f"min(hash * {rng.getrandbits(31) | 1} & {_HASH_MASK}) as {name}")
            for name in minhash_cols
        )
        bands = (F.hash(*pair) for pair in zip(minhash_cols[::2], minhash_cols[1::2]))
        lanes = [
            f"shiftleft({name} % {2**_LANE_BITS}, {n % _LANES * _LANE_BITS})"
            for n, name in enumerate(minhash_cols)
        ]
        packed_longs = (
            F.expr(" | ".join(lanes[offset : offset + _LANES]))
            for offset in range(0, len(lanes), _LANES)
        )
        signatures = hashed.groupBy("node", "gram", "length").agg(*minhash_exprs)
        table = stage(
            signatures.select(
                "node",
                "gram",
                "length",
                F.struct(*bands).alias("bands"),
                F.struct(*packed_longs).alias("sketch"),
            )
        )
        return table.rows, [table]

    def buckets(self) -> list[Column]:
        return _band_buckets(self.bands)

    def may_match(self, left: str, right: str) -> Column:
        """Check whether two sketch columns match in at least ``least_agreeing`` lanes."""
        low_mask = _LANE_HIGH_BITS - _LANE_LOW_BITS
        xor_exprs = (
            f"({left}.col{n + 1} ^ {right}.col{n + 1})"
            for n in range(ceil(2 * self.bands / _LANES))
        )
        # Adding the mask carries into a lane's top bit if and only if any of its lower bits is set.
        mismatch_count = " + ".join(
            f"bit_count(((({x} & {low_mask}) + {low_mask}) | {x}) & {_LANE_HIGH_BITS})"
            for x in xor_exprs
        )
        return F.expr(f"{mismatch_count} <= {2 * self.bands - self.least_agreeing}")


@dataclass(frozen=True)
class WindowSearch:
    """One-permutation hashing for long lines: character windows are hashed into ``bands``, keeping each band's minimum.

    All bands share one ranking (Li et al., 2012), so each character costs one hash and only low-ranked windows are
    processed further. Sketch overlap may be up to ``deviations`` standard deviations below that expected at the threshold.
    """

    min_similarity: float
    bands: int
    deviations: float
    few_members = 16

    @classmethod
    def of(cls, min_similarity: float, recall: float) -> "WindowSearch":
        """Create a search with a tenth of the miss rate ``recall`` allows, as the intact window fraction varies widely."""
        intact_fraction = _intact_ngram_fraction(min_similarity, max(_WINDOW_SIZES))
        bands = ceil(
            log((1 - recall) / 10)
            / log(1 - min(intact_fraction / (2 - intact_fraction), 0.5))
        )
        return cls(min_similarity, bands, -NormalDist().inv_cdf((1 - recall) / 100))

    def sketches(self, forms: DataFrame) -> tuple[DataFrame, list[Staged]]:
        """Return the sketches of ``forms`` and the staged tables backing them.

        Repetitive lines have few distinct prefix hashes, so their sketches are sparse and get recomputed with a higher
        rank cutoff. Using every prefix hash for all such lines would saturate their bitmaps, which would match anything.
        """
        target_hashes = self.bands * _HEADS_PER_BAND
        sized_forms = _with_gram_sizes(forms, _WINDOW_SIZES, self.min_similarity)
        has_enough_bits = F.col("sketch.ones") >= target_hashes / 2
        max_rank = f"{int(target_hashes * _HASH_MASK)}L div length"
        initial_sketches = stage(
            self._sketch(sized_forms, max_rank), sparse=F.count_if(~has_enough_bits)
        )
        if not initial_sketches.metrics["sparse"]:
            return initial_sketches.rows, [initial_sketches]
        sparse = initial_sketches.rows.filter(~has_enough_bits).select(
            "node", "gram", "sketch.ones"
        )
        sparse_forms = sized_forms.join(
            broadcast_if_small(sparse, initial_sketches.metrics["sparse"] * LINK_BYTES),
            ["node", "gram"],
        )
        adjusted_max_rank = f"if(ones > {_TOO_FEW_HEADS}, {max_rank} * {ceil(target_hashes)} div (ones - 1), {_HASH_MASK}L)"
        recomputed_sketches = stage(self._sketch(sparse_forms, adjusted_max_rank))
        return initial_sketches.rows.filter(has_enough_bits).union(
            recomputed_sketches.rows
        ), [initial_sketches, recomputed_sketches]

    def buckets(self) -> list[Column]:
        return _band_buckets(self.bands)

    def may_match(self, left: str, right: str) -> Column:
        """Check whether enough bits of the sparser sketch are set in the denser one, correcting for chance overlap."""
        intact_fraction = _intact_ngram_fraction(self.min_similarity, _HEAD_LETTERS)
        bit_counts = f"{left}.ones, {right}.ones"
        match_rate = f"({intact_fraction}D + {(1 - intact_fraction) / (64 * self._longs)}D * (greatest({bit_counts}) - 1))"
        min_overlap = f"least({bit_counts}) * {match_rate} - {self.deviations}D * sqrt(least({bit_counts}) * {match_rate} * (1 - {match_rate}))"
        overlap = " + ".join(
            f"bit_count({left}.bits{n} & {right}.bits{n})" for n in range(self._longs)
        )
        return F.expr(f"{overlap} >= {min_overlap}")

    @property
    def _longs(self) -> int:
        return ceil(self.bands * _HEADS_PER_BAND / _HEADS_PER_LONG)

    def _sketch(self, sized_forms: DataFrame, max_rank: str) -> DataFrame:
        """Sketch each row of ``sized_forms`` from its windows ranked up to ``max_rank``. Empty bands are null."""
        # Wrap the line around so that its ends are covered by as many windows as its middle.
        circular_text = "form || ' ' || left(form, gram - 1)"
        starts = _explode_ngram_starts(
            sized_forms.withColumn(
                "highest", F.expr(f"explode_outer(array({max_rank}))")
            ),
            circular_text,
        )
        prefix_hash = f"xxhash64(substring(form, start, {2 * _HEAD_LETTERS}))"
        # Always keep the first window so that every line produces a row.
        sampled_windows = starts.filter(
            f"({prefix_hash} & {_HASH_MASK}) <= highest or start = 1"
        )
        window_hash = f"(xxhash64(substring(form, start, 2 * gram)) & {_HASH_MASK})"
        hashed = sampled_windows.selectExpr(
            "node",
            "gram",
            "length",
            f"{prefix_hash} as head",
            f"{window_hash} as window",
        ).selectExpr(
            "*",
            f"shiftleft(head & {_HASH_MASK}, 31) | window as ranked",
            f"window % {self.bands} as band",
            f"int(shiftrightunsigned(head, 32) % {64 * self._longs}) as bit",
        )
        band_indices = range(self.bands)
        long_indices = range(self._longs)
        sentinel = f"{2**63 - 1}L"
        minhash_exprs = (
            f"min(if(band = {n}, ranked, {sentinel})) as min{n}" for n in band_indices
        )
        bitmap_exprs = (
            f"bit_or(if(shiftright(bit, 6) = {n}, shiftleft(1L, bit & 63), 0L)) as bits{n}"
            for n in long_indices
        )
        popcount = " + ".join(f"bit_count(bits{n})" for n in long_indices)
        return (
            hashed.groupBy("node", "gram", "length")
            .agg(*map(F.expr, (*minhash_exprs, *bitmap_exprs)))
            .select(
                "node",
                "gram",
                "length",
                F.struct(
                    *(
                        F.expr(f"if(min{n} < {sentinel}, hash(min{n}), null)")
                        for n in band_indices
                    )
                ).alias("bands"),
                F.struct(
                    F.expr(f"{popcount} as ones"), *(f"bits{n}" for n in long_indices)
                ).alias("sketch"),
            )
        )


Search = SimHashSearch | GramSearch | WindowSearch


def compute_simhashes(forms: DataFrame) -> DataFrame:
    """Compute the ``simhash`` of each ``form``, keeping the other columns, which must form a unique key.

    Each 64-bit sum packs the vote counts for several bits into separate lanes. Eight sums with 8-bit lanes
    handle up to 127 distinct words. Longer lines need wider lanes and are aggregated in two or four parts.
    """
    keys = [name for name in forms.columns if name != "form"]
    tokenized = forms.select(
        *keys, F.array_distinct(F.split("form", " ")).alias("words")
    )
    layouts = F.coalesce(
        *(
            F.when(F.size("words") < 2 ** (width - 1), _lane_parts(width))
            for width in (8, 16, 32)
        )
    )
    # With a plain explode, Spark would split every line a second time just to check that it has words.
    parts = tokenized.select("*", F.inline(layouts)).withColumn(
        "words", F.explode_outer("words")
    )
    votes = parts.withColumn("bits", F.expr("shiftright(xxhash64(words), first_bit)"))
    sum_exprs = (
        F.expr(f"sum(shiftright(bits, {bit}) & lanes) as ones{bit}") for bit in range(8)
    )
    vote_counts = votes.groupBy(*keys, "first_bit", "lanes", "top").agg(
        F.count("*").alias("votes"), *sum_exprs
    )

    # Subtracting a count from half the votes borrows from the lane's top bit if and only if the count is a majority.
    with_guard_bits = vote_counts.withColumn(
        "guards", F.expr(f"shiftleft(lanes, top) & {2**63 - 1}")
    )
    borrows = (
        f"shiftrightunsigned((votes div 2 * lanes + guards - ones{bit}) ^ guards, top)"
        for bit in range(8)
    )
    majority_bits = " | ".join(
        f"shiftleft({borrow} & lanes, first_bit + {bit})"
        for bit, borrow in enumerate(borrows)
    )
    return with_guard_bits.groupBy(*keys).agg(
        F.expr(f"bit_or({majority_bits}) as simhash")
    )


def _lane_parts(width: int) -> Column:
    """Return each part's bit offset (``first_bit``), mask of lowest lane bits (``lanes``) and ``top`` bit index."""
    lane_mask = sum(1 << bit for bit in range(0, 64, width))
    parts = (
        f"struct({offset} as first_bit, {lane_mask} as lanes, {width - 1} as top)"
        for offset in range(0, width, 8)
    )
    return F.array(*map(F.expr, parts))


def _intact_ngram_fraction(similarity: float, gram_size: int) -> float:
    return similarity ** (1 + gram_size / _EDIT_RUN_LENGTH)


def _with_gram_sizes(
    forms: DataFrame, length_ranges: dict[int, tuple[int, int]], min_similarity: float
) -> DataFrame:
    """Explode each form into one row per ``gram`` size: its own and those of any shorter lines it could match."""
    length = F.col("length")
    sizes = (
        F.when((length >= lower) & (length * min_similarity < upper), size)
        for size, (lower, upper) in length_ranges.items()
    )
    return forms.withColumn("gram", F.explode_outer(F.array(*sizes))).dropna(
        subset="gram"
    )


def _explode_ngram_starts(sized_forms: DataFrame, text_sql: str) -> DataFrame:
    """Replace ``form`` with the encoded result of ``text_sql`` and emit one row per n-gram ``start`` offset."""
    # A fixed-width encoding lets us slice an n-gram without scanning from the start of the line.
    encoded = sized_forms.withColumn("form", F.expr(f"encode({text_sql}, 'UTF-16BE')"))
    return encoded.withColumn(
        "start", F.expr("explode_outer(sequence(1, length(form) - 2 * gram + 1, 2))")
    )


def _band_buckets(num_bands: int) -> list[Column]:
    """Return one bucket key expression per band, which is null if the band is null."""
    band_cols = enumerate(f"bands.col{band + 1}" for band in range(num_bands))
    return [
        F.expr(f"nvl2({band_col}, xxhash64({band}, gram, {band_col}), null)")
        for band, band_col in band_cols
    ]
