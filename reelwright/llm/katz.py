"""An n-gram language model with Katz backoff (Katz, 1987) that trains on and scores a corpus of any size.

    P(w | h) = d(r) * r / c(h)           if w followed the context h r > 0 times,
             = alpha(h) * P(w | h')      otherwise, where h' is h without its first word.

``d`` is the Good-Turing discount. The backoff weight ``alpha(h)`` is the probability mass left over by discounting in
h, divided by the lower-order mass of the words unseen after h, so each context's probabilities sum to exactly 1. For
unigrams, the leftover mass goes to the unknown word. If discounting leaves no mass, c(h) is incremented by one.

Nothing is pruned, and no table is broadcast or collected. The model is a set of hash-partitioned tables: the
vocabulary, plus an n-gram table and a context table per order. Document blocks join to them on their distinct keys.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.batches import (
    Words,
    lengths_to_offsets,
    select_id_and_text,
    rebatch_by_text_size,
)
from reelwright.llm.packed import (
    CELL_SCHEMA,
    ShardedTable,
    sum_by_key,
    cell_table,
    from_cells,
    look_up,
    map_rows,
    pack,
    union_tagged_tables,
    to_cells,
    unpack,
    get_lookup_values,
)
from reelwright.llm.staging import discard, stage
from reelwright.session import register_pickle_by_value
from reelwright.sources.published import publish, read_published
from reelwright.workspace import Staged

register_pickle_by_value(__name__)

# Counts above this are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Additive smoothing constant for the baseline unigram model.
BASE_PSEUDOCOUNT = 0.1

# Word ids: 0 is the unknown word and 1 pads the context at the start of a text. The end token is an ordinary word.
_START, _FIRST_WORD = 1, 2
_END_HASH = 0
# Probabilities are summed in fixed point with this resolution, so the result is independent of summation order.
_MASS_UNIT = 2.0**-62
_BLOCK_SCHEMA = (
    "source long, doc_ids array<long>, lengths array<long>, places binary, words binary"
)
_COUNTED_SCHEMA = f"{CELL_SCHEMA}, count_counts array<long>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class KatzStatistics(NamedTuple):
    """Model statistics whose size is independent of the corpus size."""

    tokens: int
    distinct_tokens: int
    freed_by_words: float
    discounts: tuple[
        np.ndarray, ...
    ]  # d(0) to d(MAX_DISCOUNTED_COUNT + 1) for each order

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return (
            self.discounts[order - 1][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
            * counts
        )


class Block(NamedTuple):
    """Dictionary-encoded tokens for a batch of documents."""

    lengths: np.ndarray  # tokens per document, including the end token
    places: np.ndarray  # index of each token into the block's distinct words
    ids: np.ndarray  # vocabulary id of each distinct word
    counts: np.ndarray  # training count of each distinct word

    @classmethod
    def of(cls, row: dict) -> "Block":
        return cls(
            np.array(row["lengths"]), *unpack(row["places"]), *unpack(row["words"])
        )

    def ngrams(self, order: int) -> np.ndarray:
        """Return the word ids of the n-gram ending at each token, in reverse order."""
        ids = self.ids[self.places]
        position = np.arange(len(ids)) - np.repeat(
            lengths_to_offsets(self.lengths)[:-1], self.lengths
        )
        return np.stack(
            [
                np.where(position < lag, _START, np.roll(ids, lag))
                for lag in range(order)
            ]
        )

    def keys(self, order: int) -> list[np.ndarray]:
        """Return each token's n-gram and context lookup keys for orders 2 through ``order``."""
        ngrams = self.ngrams(order)
        return [keys for n in range(2, order + 1) for keys in (ngrams[:n], ngrams[1:n])]


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``vocabulary`` maps word hashes to id and count. ``tables`` holds two tables per order above 1.

    The first maps n-grams to their counts, and the second maps contexts to c(h) and the bit pattern of alpha(h).
    """

    statistics: KatzStatistics
    vocabulary: ShardedTable
    tables: tuple[ShardedTable, ...]
    block_bytes: int

    def save(self, output: str) -> None:
        """Publish the model as a single Parquet table, with one row per shard of each model table."""
        tables = (self.vocabulary, *self.tables)
        metadata = {
            "statistics": self.statistics._replace(
                discounts=[part.tolist() for part in self.statistics.discounts]
            ),
            "shapes": [(table.shards, table.values) for table in tables],
            "block_bytes": self.block_bytes,
        }
        publish(
            union_tagged_tables(tables).withMetadata(
                "shard", {"katz": json.dumps(metadata)}
            ),
            output,
        )

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> "KatzModel":
        """Load the model most recently saved to ``output``."""
        model_df = read_published(spark, output)
        metadata = json.loads(model_df.schema["shard"].metadata["katz"])
        *totals, discounts = metadata["statistics"]
        tables = tuple(
            ShardedTable(model_df.filter(f"table = {n}"), *shape)
            for n, shape in enumerate(metadata["shapes"])
        )
        return cls(
            KatzStatistics(*totals, tuple(map(np.array, discounts))),
            tables[0],
            tables[1:],
            metadata["block_bytes"],
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

        ``score`` comes from this model, and ``base_score`` from a unigram model smoothed with ``BASE_PSEUDOCOUNT``.
        Texts are scored in full, and a null or empty text is just the end token. Rows are scored independently, so null
        and duplicate ids are allowed and identical texts get identical scores. Empty input returns an empty result,
        and other columns are ignored.
        """
        statistics = self.statistics
        base_total = statistics.tokens + BASE_PSEUDOCOUNT * (
            statistics.distinct_tokens + 1
        )

        def score_documents(
            row: dict, block: Block, probabilities: np.ndarray
        ) -> pa.Table:
            counts = block.counts[block.places]
            starts = lengths_to_offsets(block.lengths)[:-1]
            return pa.table(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(
                        np.log10((counts + BASE_PSEUDOCOUNT) / base_total), starts
                    ),
                    "score": np.add.reduceat(np.log10(probabilities), starts),
                }
            )

        blocks = _with_word_ids(
            _build_hashed_blocks(docs, self.block_bytes), self.vocabulary
        )
        lookups = _look_up_ngrams(self, blocks.rows)
        scores = stage(
            _evaluate_blocks(self, blocks.rows, lookups, score_documents, _SCORE_SCHEMA)
        )
        discard(blocks, *lookups)
        return scores.rows


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    block_bytes: int = 6 * 2**20,
    shard_records: int = 2**20,
) -> KatzModel:
    """Fit a Katz model on all n-grams up to ``order``. Each additional order roughly doubles disk usage.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Rows are not deduplicated,
    and a null text is treated as empty. With empty input, the model assigns all probability to the unknown word.
    A task holds about ``block_bytes`` of text or ``shard_records`` n-grams at a time; neither affects the fitted model.
    """
    hashed = _build_hashed_blocks(docs, block_bytes)
    num_tokens, num_words = (hashed.metrics[name] or 0 for name in ("tokens", "words"))
    model = KatzModel(
        *_count_words(hashed.rows, num_tokens, ceil((num_words + 1) / shard_records)),
        (),
        block_bytes,
    )
    blocks = _with_word_ids(hashed, model.vocabulary)
    for n in range(2, order + 1):
        num_shards = ceil((num_tokens + 1) / shard_records)
        model = _add_order(
            model,
            blocks.rows,
            num_shards,
            model.vocabulary.shards if n == 2 else num_shards,
        )
    blocks.discard()
    return model


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Compute Katz's d(r) from the number of n-grams occurring r times, for r from 0 to ``MAX_DISCOUNTED_COUNT`` + 1.

    Discounts that are undefined or outside (0, 1], as happens with sparse data, fall back to 1.
    """
    counts = np.arange(MAX_DISCOUNTED_COUNT + 1)
    n = np.array(counts_of_counts, float)
    with np.errstate(all="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1]
        discounts = ((counts + 1) * n[1:] / (counts * n[:-1]) - correction) / (
            1 - correction
        )
    return np.append(np.where((discounts > 0) & (discounts <= 1), discounts, 1.0), 1.0)


def _compute_probabilities(
    statistics: KatzStatistics, block: Block, lookup_values: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute each token's probability, backing off recursively through the orders in ``lookup_values``."""
    if not lookup_values:
        leftover = statistics.freed_by_words
        adjusted_counts = np.where(
            block.counts > 0, statistics.discounted(1, block.counts), leftover or 1
        )
        return (adjusted_counts / (statistics.tokens + (leftover == 0)))[block.places]
    *lower_orders, (counts,), (totals, alphas) = lookup_values
    backoff_probs = np.where(
        totals > 0, alphas.view(np.float64), 1
    ) * _compute_probabilities(statistics, block, lower_orders)
    return np.divide(
        statistics.discounted(len(lookup_values) // 2 + 1, counts),
        totals,
        out=backoff_probs,
        where=counts > 0,
    )


def _look_up_ngrams(model: KatzModel, blocks: DataFrame) -> list[Staged]:
    """Look up the keys of ``blocks`` in the n-gram and context tables. Return an empty list for a unigram model."""
    order = len(model.statistics.discounts)
    return (
        [stage(look_up(blocks, lambda row: Block.of(row).keys(order), model.tables))]
        if model.tables
        else []
    )


def _evaluate_blocks(
    model: KatzModel,
    blocks: DataFrame,
    lookups: list[Staged],
    func: Callable[[dict, Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its token probabilities."""
    statistics = model.statistics
    shard_counts = [table.shards for table in model.tables]

    def evaluate(row: dict, lookup_results: pa.Table | None = None) -> pa.Table:
        block = Block.of(row)
        keys = block.keys(len(statistics.discounts))
        lookup_values = [
            get_lookup_values(keys[i], lookup_results, i, shard_counts[i])
            for i in range(len(shard_counts))
        ]
        return func(
            row, block, _compute_probabilities(statistics, block, lookup_values)
        )

    return (
        _cogroup_lookup_results(blocks, lookups[0].rows, evaluate, schema)
        if lookups
        else map_rows(blocks, evaluate, schema)
    )


def _cogroup_lookup_results(
    blocks: DataFrame,
    lookups: DataFrame,
    func: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    cogrouped = blocks.groupBy("source").cogroup(lookups.groupBy("source"))
    return cogrouped.applyInArrow(
        lambda block, lookup_results: func(*block.to_pylist(), lookup_results), schema
    )


def _build_hashed_blocks(docs: DataFrame, block_bytes: int) -> Staged:
    """Tokenize documents into blocks whose ``words`` column holds word hashes."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, block_bytes):
            words = Words.of(chunk["text"])
            hashes = np.append(words.hashes.view(np.int64), _END_HASH)
            word_indices = np.insert(
                words.places, np.cumsum(words.lengths), len(words.hashes)
            )
            # Give frequent words small indices for better compression.
            by_frequency = np.argsort(-np.bincount(word_indices), kind="stable")
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "lengths": [words.lengths + 1],
                    "places": [pack([np.argsort(by_frequency)[word_indices]])],
                    "words": [pack([hashes[by_frequency]])],
                    "n_tokens": [len(word_indices)],
                    "n_words": [len(hashes)],
                }
            )

    schema = (
        f"{_BLOCK_SCHEMA.removeprefix('source long, ')}, n_tokens long, n_words long"
    )
    blocks = (
        select_id_and_text(docs)
        .mapInArrow(tokenize, schema)
        .select(F.monotonically_increasing_id().alias("source"), "*")
    )
    return stage(blocks, tokens=F.sum("n_tokens"), words=F.sum("n_words"))


def _with_word_ids(hashed: Staged, vocabulary: ShardedTable) -> Staged:
    """Replace each block's word hashes with vocabulary ids and counts, then discard ``hashed``."""
    num_shards = vocabulary.shards

    def replace_hashes(row: dict, lookup_results: pa.Table) -> pa.Table:
        words = pack(
            get_lookup_values(unpack(row["words"]), lookup_results, 0, num_shards)
        )
        doc_ids = pa.array([row["doc_ids"]], pa.list_(pa.int64()))
        return pa.table(
            {name: [value] for name, value in row.items()}
            | {"doc_ids": doc_ids, "words": [words]}
        )

    lookups = stage(
        look_up(
            hashed.rows.select("source", "words"),
            lambda row: [unpack(row["words"])],
            [vocabulary],
        )
    )
    blocks = stage(
        _cogroup_lookup_results(
            hashed.rows.drop("n_tokens", "n_words"),
            lookups.rows,
            replace_hashes,
            _BLOCK_SCHEMA,
        )
    )
    discard(hashed, lookups)
    return blocks


def _count_words(
    hashed: DataFrame, num_tokens: int, num_shards: int
) -> tuple[KatzStatistics, ShardedTable]:
    def count_block(row: dict) -> pa.Table:
        return to_cells(
            np.stack([*unpack(row["words"]), np.bincount(*unpack(row["places"]))]),
            1,
            num_shards,
        )

    def assign_word_ids(cells: pa.Table) -> pa.Table:
        shard, (hashes, counts) = cells["shard"][0].as_py(), sum_by_key(
            from_cells(cells), 1
        )
        # Ids are unique across shards, and frequent words get small ids.
        by_frequency = np.argsort(-counts, kind="stable")
        ids = _FIRST_WORD + np.arange(len(counts)) * num_shards + shard
        return _build_counted_shard(
            shard, [hashes[by_frequency], ids, counts[by_frequency]]
        )

    cells = map_rows(hashed.select("places", "words"), count_block, CELL_SCHEMA)
    table = stage(
        cells.groupBy("shard").applyInArrow(assign_word_ids, _COUNTED_SCHEMA),
        count_counts=_sum_counts_of_counts(),
    )
    *counts_of_counts, num_frequent = table.metrics["count_counts"]
    discounts = good_turing_discounts(counts_of_counts)
    leftover = float(
        ((1 - discounts) * np.arange(len(counts_of_counts))) @ counts_of_counts
    )
    return KatzStatistics(
        num_tokens, sum(counts_of_counts) + num_frequent, leftover, (discounts,)
    ), ShardedTable(table.rows, num_shards, 2)


def _add_order(
    model: KatzModel, blocks: DataFrame, num_shards: int, num_context_shards: int
) -> KatzModel:
    """Extend the model by one order. Each n-gram is counted together with its lower-order probability."""
    order = len(model.statistics.discounts) + 1

    def count_block(_: dict, block: Block, lower_order_probs: np.ndarray) -> pa.Table:
        records = np.vstack(
            [
                block.ngrams(order),
                lower_order_probs.view(np.int64),
                np.ones(len(lower_order_probs), np.int64),
            ]
        )
        return to_cells(sum_by_key(records, order, carried_fields=1), order, num_shards)

    def count_shard(cells: pa.Table) -> pa.Table:
        *ngrams, lower_order_probs, counts = sum_by_key(
            from_cells(cells), order, carried_fields=1
        )
        shard = _build_counted_shard(cells["shard"][0].as_py(), [*ngrams, counts])
        return shard.append_column("lower", [[pack([lower_order_probs])]])

    lookups = _look_up_ngrams(model, blocks)
    by_shard = _evaluate_blocks(
        model, blocks, lookups, count_block, CELL_SCHEMA
    ).groupBy("shard")
    merged = by_shard.applyInArrow(count_shard, f"{_COUNTED_SCHEMA}, lower binary")
    ngram_counts = stage(merged, count_counts=_sum_counts_of_counts())
    discounts = good_turing_discounts(ngram_counts.metrics["count_counts"][:-1])
    contexts = stage(
        _compute_backoff_weights(
            ngram_counts.rows, order, discounts, num_context_shards
        )
    )
    ngrams = stage(ngram_counts.rows.select("shard", "records"))
    discard(ngram_counts, *lookups)
    return KatzModel(
        model.statistics._replace(discounts=(*model.statistics.discounts, discounts)),
        model.vocabulary,
        (
            *model.tables,
            ShardedTable(ngrams.rows, num_shards, 1),
            ShardedTable(contexts.rows, num_context_shards, 2),
        ),
        model.block_bytes,
    )


def _compute_backoff_weights(
    ngrams: DataFrame, order: int, discounts: np.ndarray, num_shards: int
) -> DataFrame:
    """Build the context table of c(h) and alpha(h). Each n-gram shard pre-aggregates by context before the shuffle."""
    rare_counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)

    def sum_by_context(row: dict) -> pa.Table:
        _, *context, counts = unpack(row["records"])
        lower_order_mass = np.rint(
            unpack(row["lower"]).view(np.float64) / _MASS_UNIT
        ).astype(np.int64)
        records = np.vstack(
            [*context, counts, lower_order_mass, counts == rare_counts[:, None]]
        )
        return to_cells(sum_by_key(records, order - 1), order - 1, num_shards)

    def compute_shard_weights(cells: pa.Table) -> pa.Table:
        context, (totals, lower_order_mass), counts_of_counts = np.split(
            sum_by_key(from_cells(cells), order - 1), [order - 1, order + 1]
        )
        leftover = sum(
            (1 - discounts[r]) * r * num_ngrams
            for r, num_ngrams in zip(rare_counts, counts_of_counts)
        )
        totals = totals + (leftover == 0)
        leftover = np.where(leftover == 0, 1, leftover)
        alphas = (
            leftover
            / totals
            / ((round(1 / _MASS_UNIT) - lower_order_mass) * _MASS_UNIT)
        )
        return cell_table(
            [cells["shard"][0].as_py()],
            [pack([*context, totals, alphas.view(np.int64)])],
        )

    cells = map_rows(ngrams.select("records", "lower"), sum_by_context, CELL_SCHEMA)
    return cells.groupBy("shard").applyInArrow(compute_shard_weights, CELL_SCHEMA)


def _build_counted_shard(shard: int, records: Sequence[np.ndarray]) -> pa.Table:
    """Pack a shard with a histogram of its last field, a count: one bin per small count, plus an overflow bin."""
    counts_of_counts = np.bincount(
        np.minimum(records[-1], MAX_DISCOUNTED_COUNT + 2),
        minlength=MAX_DISCOUNTED_COUNT + 3,
    )
    return cell_table([shard], [pack(records)]).append_column(
        "count_counts", [[counts_of_counts]]
    )


def _sum_counts_of_counts() -> Column:
    return F.array(
        *(
            F.coalesce(F.sum(F.col("count_counts")[r]), F.lit(0))
            for r in range(MAX_DISCOUNTED_COUNT + 3)
        )
    )
