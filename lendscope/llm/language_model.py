"""Train a hierarchical Pitman-Yor bigram language model by Gibbs sampling.

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose customers are
the tokens that follow it, and whose dishes are their word types. Each table adds one customer to the shared parent
restaurant, whose base distribution is uniform over the vocabulary plus one unknown word. Predictions are averaged,
level by level, over the seating arrangements sampled after burn-in.

Nothing is pruned, and no task holds the full vocabulary or all successors of a frequent word. The bigram count matrix
is partitioned into a square grid of *tiles*, and the vocabulary into the same number of *slices*. In each Gibbs sweep,
the tiles resample their table counts and send per-word totals to the slices, which resample the parent restaurant
and send back weights.

Each word has two *entries*: its hash with the lowest bit clear (as a context) or set (as a dish). Tiles and slices
exchange these keys once, in sorted order. Later messages omit the keys and carry only values, in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendscope.llm.arrays import distinct, mix64
from lendscope.llm.blocks import TextBlock, iter_document_blocks
from lendscope.llm.corpus import Corpus
from lendscope.llm.packets import (
    PACKET_SCHEMA,
    PART_BYTES,
    RecordLayout,
    shuffle_and_apply,
    shuffle_and_apply_batches,
    only,
    partition_for_hash,
    counter_packet,
    totals,
    truncate_hashes,
)
from lendscope.llm.runtime import Workspace, prepare_workers, store
from lendscope.llm.seating import PitmanYor

# Trained model records. Words and bigrams are hash-partitioned, unless they are frequent enough to be broadcast.
WORDS = RecordLayout("words", key=np.uint64, count=np.uint64, score=np.float32)
PAIRS = RecordLayout("pairs", key=np.int64, score=np.float32)
FREQUENT_WORDS = RecordLayout(
    "frequent_words", key=np.uint64, count=np.uint64, score=np.float32
)
FREQUENT_PAIRS = RecordLayout("frequent_pairs", key=np.uint64, score=np.float32)

# Tile inputs and state.
_COUNTS = RecordLayout("counts", context=np.int64, dish=np.uint64, count=np.uint32)
_CELLS = RecordLayout("cells", context=np.int64, dish=np.uint32, customers=np.uint64)
_WEIGHTS = RecordLayout("weights", log_weight=np.float32)
_CELL_SUMS = RecordLayout("cell_sums", tables=np.uint64)
_AVERAGES = RecordLayout("averages", word=np.int64, weight=np.float32)

# Slice inputs and state.
_ENTRIES = RecordLayout("entries", entry=np.int64, customers=np.uint64)
_TABLES = RecordLayout("tables", tables=np.uint64)
_VOCABULARY = RecordLayout("vocabulary", key=np.int64, count=np.uint64)
_ROUTES = RecordLayout("routes", tile=np.int64, slot=np.int64)
_WORD_SUMS = RecordLayout(
    "word_sums", context_tables=np.uint64, seated_share=np.float64
)

# Serves as both the end-of-document token and the initial context of the next document.
_BOUNDARY_KEY = np.uint64(0)
_DISH_FLAG = np.uint64(1)
_COUNTS_BEFORE_MERGING = 2_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Model priors and Gibbs sampler settings.

    Attributes:
        context_prior: Prior for each context word's restaurant.
        parent_prior: Prior for the shared parent restaurant.
        burn_in: Number of sweeps before the first sample.
        n_samples: Number of sweeps whose predictions are averaged.
        seed: Random seed. The same seed and corpus produce the same model, even when tasks are retried.
        broadcast_entries: Maximum number of words, and separately of bigrams, to broadcast. A word or bigram is
            marked frequent if its share of all tokens is at least ``1 / broadcast_entries``.
    """

    context_prior: PitmanYor = PitmanYor(discount=0.8, strength=100.0)
    parent_prior: PitmanYor = PitmanYor(discount=0.6, strength=100.0)
    burn_in: int = 2
    n_samples: int = 3
    seed: int = 0
    broadcast_entries: int = 1 << 21

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.n_samples < 1:
            raise ValueError(
                "burn_in must not be negative, and n_samples must be at least 1"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored so that a text's log10 probability is a sum of score lookups.

    Each token occurs once as a predicted word and once as a context. A word's score is its log probability under
    the parent distribution plus its log backoff weight. A bigram's score is the log of the factor by which its
    own counts raise the backoff probability, and is 0 for an unseen bigram.

    Attributes:
        packets: Persisted word and bigram scores.
        n_parts: Number of hash partitions for the scores.
        n_tokens: Number of training tokens, including one end token per document.
        n_words: Number of distinct tokens.
        unknown_score: Score of an out-of-vocabulary word.
    """

    packets: DataFrame
    n_parts: int
    n_tokens: int
    n_words: int
    unknown_score: float


def tokenize_block(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context keys, the token keys and each text's token count (its words plus one end token)."""
    word_hashes, word_counts = block.word_hashes()
    tokens = np.insert(word_hashes & ~_DISH_FLAG, word_counts.cumsum(), _BOUNDARY_KEY)
    return np.roll(tokens, 1), tokens, word_counts + 1


def hash_bigrams(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each (context, token) pair of word keys."""
    return mix64(mix64(contexts) + tokens)


def train(
    docs: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
    *,
    part_bytes: int = PART_BYTES,
) -> LanguageModel:
    """Train a bigram language model on all tokens in ``docs``.

    Text is split on ASCII whitespace, ignoring the case of A-Z. A null or empty text contributes only an end token.
    Rows with a null id are dropped, and duplicate ids count once. An empty corpus gives every text probability 1.
    Each half-sweep is checkpointed to the shared directory, so executor loss costs at most part of a half-sweep.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    corpus = Corpus.of(docs)
    grid = _TrainingGrid(settings, math.ceil(math.sqrt(corpus.n_parts(part_bytes))))
    parent_prior = settings.parent_prior

    def run_step(step_fn: Callable, *sources: DataFrame) -> DataFrame:
        return shuffle_and_apply(reduce(DataFrame.unionByName, sources), step_fn)

    with Workspace(spark) as workspace:
        counts = corpus.texts.mapInArrow(grid.count_pairs, PACKET_SCHEMA)
        tiles = workspace.store(
            shuffle_and_apply_batches(counts, grid.open_tile), "kind"
        )
        n_tokens, n_cells = totals(tiles, "n_tokens", _CELLS.kind)
        slices = workspace.store(
            run_step(partial(grid.open_slice, n_cells), only(tiles, _ENTRIES, _TABLES)),
            "kind",
        )
        [n_words] = totals(slices, _VOCABULARY.kind)
        cells = only(tiles, _CELLS)
        routes = only(slices, _ROUTES)

        tile_state, slice_state, parent_tables, unknown_prob = (
            tiles,
            slices,
            n_words,
            0.0,
        )
        for sweep in range(1, settings.burn_in + settings.n_samples + 1):
            stale_states = (tile_state, slice_state) if sweep > 1 else ()
            resample = partial(grid.reseat_tile, sweep)
            tile_state = workspace.store(
                run_step(
                    resample,
                    cells,
                    only(slice_state, _WEIGHTS),
                    only(tile_state, _CELL_SUMS),
                ),
                "kind",
            )
            [parent_customers] = totals(tile_state, "n_tables")

            resample = partial(
                grid.reseat_slice,
                sweep,
                _ParentTotals(parent_customers, parent_tables, n_words),
            )
            next_slice_state = run_step(
                resample,
                routes,
                only(tile_state, _TABLES),
                only(slice_state, _WORD_SUMS),
            )
            slice_state = workspace.store(next_slice_state, "kind")
            [parent_tables] = totals(slice_state, "n_tables")
            if sweep > settings.burn_in:
                backoff_weight = parent_prior.new_table_mass(parent_tables) / (
                    parent_prior.strength + parent_customers
                )
                unknown_prob += backoff_weight / (n_words + 1) / settings.n_samples
            for state in stale_states:
                workspace.discard(state)

        score_words = partial(grid.publish_slice, n_tokens, unknown_prob)
        words = workspace.store(
            run_step(
                score_words,
                routes,
                only(slices, _VOCABULARY),
                only(slice_state, _WORD_SUMS),
            ),
            "kind",
        )
        workspace.discard(slices)
        workspace.discard(slice_state)
        bigrams = run_step(
            partial(grid.publish_tile, n_tokens),
            cells,
            only(words, _AVERAGES),
            only(tile_state, _CELL_SUMS),
        )
        packets = store(bigrams.unionByName(only(words, WORDS, FREQUENT_WORDS)), "kind")
    return LanguageModel(
        packets, grid.n_parts, n_tokens, n_words, math.log10(unknown_prob)
    )


@dataclass(frozen=True)
class _ParentTotals:
    """Global counts for the parent restaurant, whose dishes are partitioned across slices."""

    customers: int
    tables: int
    dishes: int


@dataclass(frozen=True)
class _TrainingGrid:
    """Per-tile and per-slice functions for each training step."""

    settings: TrainingConfig
    side: int

    @property
    def n_parts(self) -> int:
        return self.side**2

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, block in iter_document_blocks(batches):
            words, token_ids = distinct(tokenize_block(block)[1])
            bigrams, counts = np.unique(
                np.roll(token_ids, 1) * len(words) + token_ids, return_counts=True
            )
            contexts, dishes = (
                words[index] for index in np.divmod(bigrams, len(words))
            )
            row, column = (
                partition_for_hash(keys, self.n_parts) // self.side
                for keys in (contexts, dishes)
            )
            yield _COUNTS.scatter(
                row * self.side + column, contexts, dishes | _DISH_FLAG, counts
            )

    def open_tile(
        self, tile_id: int, batches: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate the tile's bigram counts and initialize each bigram with one table.

        A frequent word's tiles receive the same bigrams from every block, so counts are merged incrementally.
        """
        buffer = []
        remaining_capacity = _COUNTS_BEFORE_MERGING
        for packets in batches:
            contexts, dishes, counts = _COUNTS.read(packets)
            buffer.append((contexts.view(np.uint64), dishes, counts))
            if (remaining_capacity := remaining_capacity - len(counts)) < 0:
                entries, context_idx, dish_idx, customers = _merge_counts(buffer)
                buffer = [(entries[context_idx], entries[dish_idx], customers)]
                remaining_capacity = max(_COUNTS_BEFORE_MERGING, len(dish_idx))
        entries, context_idx, dish_idx, customers = _merge_counts(buffer)

        slice_ids = partition_for_hash(entries, self.n_parts)
        yield _CELLS.send(tile_id, context_idx, dish_idx, customers)
        yield _ENTRIES.scatter(
            slice_ids,
            entries,
            _sum_by_entry(context_idx, dish_idx, customers),
            sender=tile_id,
        )
        yield _TABLES.scatter(
            slice_ids,
            _sum_by_entry(context_idx, dish_idx, np.ones(len(dish_idx))),
            sender=tile_id,
        )
        yield counter_packet("n_tokens", int(customers.sum()))

    def open_slice(
        self, n_cells: int, slice_id: int, packets: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Initialize the vocabulary, entry-to-tile routes and weights. Word i has slots 2i (context) and 2i + 1 (dish)."""
        entries, customers = _ENTRIES.read(packets)
        entries, slots = distinct(entries.view(np.uint64))
        tile_ids = _ENTRIES.senders(packets)
        tables = np.bincount(slots, *_TABLES.read(packets))
        yield _VOCABULARY.send(
            slice_id, entries[0::2], np.bincount(slots, customers)[0::2]
        )
        yield _ROUTES.send(slice_id, tile_ids, slots)

        weights = _interleave_slots(
            self.settings.context_prior.new_table_mass(tables[0::2]),
            tables[1::2] / n_cells,
        )
        yield _WEIGHTS.scatter(tile_ids, np.log(weights)[slots], sender=slice_id)

    def reseat_tile(
        self, sweep: int, tile_id: int, packets: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        context_idx, dish_idx, customers = _CELLS.read(packets)
        [log_weights] = _WEIGHTS.read(packets)
        rng = np.random.default_rng([self.settings.seed, sweep, 1, tile_id])
        tables = self.settings.context_prior.draw_tables(
            customers, log_weights[context_idx] + log_weights[dish_idx], rng
        )
        yield _TABLES.scatter(
            _WEIGHTS.senders(packets),
            _sum_by_entry(context_idx, dish_idx, tables),
            sender=tile_id,
        )
        yield counter_packet("n_tables", int(tables.sum()))
        if sweep > self.settings.burn_in:
            yield _accumulate(_CELL_SUMS, tile_id, packets, tables)

    def reseat_slice(
        self, sweep: int, parent: _ParentTotals, slice_id: int, packets: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        tile_ids, slots = _ROUTES.read(packets)
        tables = np.bincount(slots, *_TABLES.read(packets))
        context_tables = tables[0::2]
        customers = tables[1::2]

        # All slices share one parent restaurant, so they use the same seed to draw the same scale.
        prior = self.settings.parent_prior
        base_prob = 1 / (parent.dishes + 1)
        scale = prior.draw_scale(
            parent.tables, np.random.default_rng([self.settings.seed, sweep])
        )
        rng = np.random.default_rng([self.settings.seed, sweep, 2, slice_id])
        parent_tables = prior.draw_tables(
            customers, np.full(len(customers), np.log(scale * base_prob)), rng
        )
        discounted_counts = customers - prior.discount * parent_tables
        normalizer = prior.strength + parent.customers
        yield counter_packet("n_tables", int(parent_tables.sum()))
        if sweep > self.settings.burn_in:
            yield _accumulate(
                _WORD_SUMS,
                slice_id,
                packets,
                context_tables,
                discounted_counts / normalizer,
            )

        # Sample the parent distribution given its seating arrangement, as Gamma weights divided by their expected sum.
        probabilities = (
            rng.standard_gamma(
                discounted_counts + prior.new_table_mass(parent.tables) * base_prob
            )
            / normalizer
        )
        weights = _interleave_slots(
            self.settings.context_prior.draw_scale(context_tables, rng), probabilities
        )
        yield _WEIGHTS.scatter(
            tile_ids, np.log(weights.clip(np.finfo(float).tiny))[slots], sender=slice_id
        )

    def publish_slice(
        self, n_tokens: int, unknown_prob: float, slice_id: int, packets: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _VOCABULARY.read(packets)
        context_tables, discounted_probs = (
            sums / self.settings.n_samples for sums in _WORD_SUMS.read(packets)
        )
        prior = self.settings.context_prior
        backoff_mass = prior.new_table_mass(context_tables)
        probabilities = discounted_probs + unknown_prob
        scores = np.log10(probabilities * backoff_mass / (prior.strength + counts))

        is_frequent = counts / n_tokens * self.settings.broadcast_entries >= 1
        yield FREQUENT_WORDS.send(
            slice_id, keys[is_frequent], counts[is_frequent], scores[is_frequent]
        )
        yield WORDS.send(
            slice_id, keys[~is_frequent], counts[~is_frequent], scores[~is_frequent]
        )
        tile_ids, slots = _ROUTES.read(packets)
        yield _AVERAGES.scatter(
            tile_ids,
            keys[slots // 2],
            _interleave_slots(backoff_mass, probabilities)[slots],
            sender=slice_id,
        )

    def publish_tile(
        self, n_tokens: int, tile_id: int, packets: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        context_idx, dish_idx, customers = _CELLS.read(packets)
        words, weights = _AVERAGES.read(packets)
        tables = _CELL_SUMS.read(packets)[0] / self.settings.n_samples
        discounted_counts = customers - self.settings.context_prior.discount * tables
        scores = np.log10(
            1 + discounted_counts / weights[context_idx] / weights[dish_idx]
        )
        keys = hash_bigrams(
            words.view(np.uint64)[context_idx], words.view(np.uint64)[dish_idx]
        )

        is_frequent = customers / n_tokens * self.settings.broadcast_entries >= 1
        yield FREQUENT_PAIRS.send(tile_id, keys[is_frequent], scores[is_frequent])
        rare_idx = np.flatnonzero(~is_frequent)
        rare_idx = rare_idx[np.argsort(truncate_hashes(keys[rare_idx]))]
        yield PAIRS.scatter(
            partition_for_hash(keys[rare_idx], self.n_parts),
            truncate_hashes(keys[rare_idx]),
            scores[rare_idx],
            sender=tile_id,
        )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return the sorted entries and each distinct bigram's context index, dish index and total count."""
    contexts, dishes, counts = map(np.concatenate, zip(*partial_counts))
    entries, entry_idx = distinct(np.concatenate([contexts, dishes]))
    bigrams, bigram_idx = np.unique(
        entry_idx[: len(counts)] * len(entries) + entry_idx[len(counts) :],
        return_inverse=True,
    )
    return entries, *np.divmod(bigrams, len(entries)), np.bincount(bigram_idx, counts)


def _sum_by_entry(
    context_idx: np.ndarray, dish_idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum a tile's per-bigram values by context entry and by dish entry."""
    return np.bincount(np.concatenate([context_idx, dish_idx]), np.tile(values, 2))


def _interleave_slots(
    context_values: np.ndarray, dish_values: np.ndarray
) -> np.ndarray:
    return np.column_stack([context_values, dish_values]).ravel()


def _accumulate(
    layout: RecordLayout, partition_id: int, packets: pa.Table, *sample: np.ndarray
) -> pa.RecordBatch:
    sums = [
        values + running_sum if len(running_sum) else values
        for values, running_sum in zip(sample, layout.read(packets))
    ]
    return layout.send(partition_id, *sums)
