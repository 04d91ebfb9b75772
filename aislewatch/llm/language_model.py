"""Hierarchical Pitman-Yor bigram language model (Teh, 2006), trained on every token in a corpus.

Each context word has a Chinese restaurant process whose customers are the words that follow it. Each of its tables
adds a customer to the shared parent restaurant, whose base distribution is uniform over the vocabulary plus one
unknown word. A blocked Gibbs sampler (see ``seating``) alternates between the context restaurants, partitioned by
cell, and the parent, partitioned by stripe (see ``bigrams``). A token's probability is its predictive probability
averaged over the post-burn-in samples.

Nothing is pruned or broadcast. The model is stored as a folder of Parquet tables, and only a few aggregates per
stripe are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch import storage
from aislewatch.llm import bigrams, packets
from aislewatch.llm.arrays import lengths_to_offsets
from aislewatch.llm.bigrams import (
    Chunk,
    PacketKind,
    filter_by_kind,
    pack_bigrams,
    encode_bigram_keys,
)
from aislewatch.llm.packets import PacketReader, Packet, per_key, checkpoint_to_parquet
from aislewatch.llm.seating import sample_new_table_factor, sample_table_counts
from aislewatch.workspace import materialize, scratch_folder

_BYTES_PER_TOKEN = 6
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Priors, burn-in and sample counts, and the approximate number of tokens per chunk or cell."""

    discount: float = 0.85
    strength: float = 1.0
    root_discount: float = 0.65
    root_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    block_tokens: int = 2_000_000
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and 0 < self.root_discount < 1
            and self.strength > 0
            and self.root_strength > 0
        ):
            raise ValueError(
                "Discounts must lie between 0 and 1, and strengths above 0"
            )
        if self.samples < 1 or self.burn_in < 0:
            raise ValueError("At least one seating must be sampled")


class ModelTotals(NamedTuple):
    """Training token count, vocabulary size, and the parent restaurant's customer and table counts."""

    tokens: int = 0
    words: int = 0
    customers: int = 0
    tables: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model: its location, config, grid dimension, and totals for each retained sweep."""

    folder: str
    settings: LanguageModelConfig
    stripes: int
    seatings: dict[int, ModelTotals]

    @property
    def totals(self) -> ModelTotals:
        """The totals from the final sweep."""
        return self.seatings[max(self.seatings)]


def fit_language_model(
    docs: DataFrame, folder: str, settings: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train a model on every token in ``docs`` and write it to a new folder.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or empty text has
    only the end token, and rows are not deduplicated. The result depends on the seed, but not on row order or
    partitioning. Empty input produces a model that treats every word as unknown.
    """
    spark = docs.sparkSession
    corpus_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_TOKEN)
        ).first()[0]
        or 1
    )
    stripes = math.ceil(
        math.sqrt(corpus_bytes / _BYTES_PER_TOKEN / settings.block_tokens)
    )
    with scratch_folder(spark, "numbered") as encoded_path:
        with scratch_folder(spark, "chunks") as chunks_path:
            chunks_df = checkpoint_to_parquet(
                bigrams.chunk_documents(docs, stripes, settings.block_tokens),
                chunks_path,
            )
            vocabulary_df = checkpoint_to_parquet(
                bigrams.count_words(chunks_df), f"{folder}/vocabulary"
            )
            encoded_df = checkpoint_to_parquet(
                bigrams.assign_word_ids(chunks_df, vocabulary_df), encoded_path
            )
        bigrams_df = checkpoint_to_parquet(
            bigrams.count_bigrams(encoded_df, stripes), f"{folder}/pairs"
        )

    totals_by_sweep, totals, state_df, extra_table_dfs = {}, ModelTotals(), None, []
    with scratch_folder(spark, "seatings") as scratch:
        # Every bigram has at least one table. Only repeated bigrams can have more, so only those are resampled.
        initial_df = checkpoint_to_parquet(
            per_key(partial(_init_tables, stripes), bigrams_df), f"{scratch}/start"
        )
        fixed_counts_df = checkpoint_to_parquet(
            per_key(_merge_table_counts, _filter_table_counts(initial_df)),
            f"{scratch}/fixed",
        )
        for sweep in range(settings.burn_in + settings.samples + 1):
            sampler, past_burn_in = (
                _GibbsSampler(settings, stripes, sweep, totals),
                sweep > settings.burn_in,
            )
            if state_df is not None:
                resampled_df = per_key(
                    sampler.seat_contexts,
                    filter_by_kind(initial_df, PacketKind.PAIRS),
                    _replicate_to_cells(state_df, stripes),
                )
                extra_table_dfs = [
                    _filter_table_counts(
                        checkpoint_to_parquet(resampled_df, f"{folder}/cells-{sweep}")
                        if past_burn_in
                        else resampled_df
                    )
                ]
            state_df = per_key(
                sampler.seat_root, vocabulary_df, fixed_counts_df, *extra_table_dfs
            )
            state_df = checkpoint_to_parquet(
                state_df, f"{folder if past_burn_in else scratch}/stripes-{sweep}"
            )
            stripe_totals = [
                Packet(*row).arrays()[0]
                for row in filter_by_kind(state_df, PacketKind.TOTALS).collect()
            ]
            totals = ModelTotals(
                *sum(stripe_totals, np.zeros(len(totals), np.int64)).tolist()
            )
            if past_burn_in:
                totals_by_sweep[sweep] = totals
    metadata = {
        "settings": asdict(settings),
        "stripes": stripes,
        "seatings": totals_by_sweep,
    }
    storage.write_json(spark, f"{folder}/model.json", metadata)
    return load_language_model(spark, folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model written to ``folder`` by a completed ``fit_language_model`` run."""
    metadata = storage.read_json(spark, f"{folder}/model.json")
    totals_by_sweep = {
        int(sweep): ModelTotals(*totals)
        for sweep, totals in metadata["seatings"].items()
    }
    return LanguageModel(
        folder,
        LanguageModelConfig(**metadata["settings"]),
        metadata["stripes"],
        totals_by_sweep,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the log10 probability of its full text) and ``perplexity``.

    ``n_tokens`` includes the end token, ``n_known`` counts in-vocabulary tokens, and ``base_score`` is the log10
    probability under a unigram baseline with add-one smoothing. A null or empty text has only the end token. Rows
    with null or duplicate ids are scored independently. Other columns are ignored; empty input returns no rows.
    """
    spark, stripes = docs.sparkSession, model.stripes
    sample_dfs = [
        filter_by_kind(_table(spark, model, f"cells-{sweep}"), PacketKind.PAIR_TABLES)
        for sweep in model.seatings
    ]
    state_dfs = [
        _replicate_to_cells(_table(spark, model, f"stripes-{sweep}"), stripes)
        for sweep in model.seatings
    ]
    with scratch_folder(spark, "scoring") as scratch:
        with scratch_folder(spark, "chunks") as chunks_path:
            chunks_df = checkpoint_to_parquet(
                bigrams.chunk_documents(docs, stripes, model.settings.block_tokens),
                chunks_path,
            )
            encoded_df = checkpoint_to_parquet(
                bigrams.assign_word_ids(chunks_df, _table(spark, model, "vocabulary")),
                f"{scratch}/numbered",
            )
        occurrences_df = bigrams.map_chunks(
            encoded_df, partial(_route_bigrams_to_cells, stripes)
        )
        partial_scores_df = per_key(
            partial(_score_cell, model),
            _table(spark, model, "pairs"),
            *sample_dfs,
            *state_dfs,
            occurrences_df,
        )
        unigram_scores_df = bigrams.map_chunks(
            encoded_df, partial(_score_unigrams, model.totals)
        )
        scores_df = checkpoint_to_parquet(
            per_key(
                _aggregate_scores,
                unigram_scores_df,
                partial_scores_df,
                schema=_SCORE_SCHEMA,
            ),
            f"{scratch}/scores",
        )
        return materialize(
            scores_df.withColumn(
                "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
            )
        )


def _table(spark: SparkSession, model: LanguageModel, name: str) -> DataFrame:
    return storage.read_parquet(spark, f"{model.folder}/{name}", packets.PACKET_SCHEMA)


def _filter_table_counts(df: DataFrame) -> DataFrame:
    return filter_by_kind(df, PacketKind.CONTEXT_TALLY, PacketKind.WORD_TALLY)


def _replicate_to_cells(state_df: DataFrame, stripes: int) -> DataFrame:
    """Replicate each stripe's context totals across its grid row, and its parent counts across its grid column."""
    stripe_index = F.explode(F.sequence(F.lit(0), F.lit(stripes - 1)))
    row_cell = F.col("key") * stripes + F.col("at")
    column_cell = F.col("at") * stripes + F.col("key")
    cell = F.when(F.col("kind") == int(PacketKind.CONTEXTS), row_cell).otherwise(
        column_cell
    )
    return (
        filter_by_kind(state_df, PacketKind.CONTEXTS, PacketKind.ROOT)
        .withColumn("at", stripe_index)
        .withColumn("key", cell)
        .drop("at")
    )


def _build_table_count_packets(
    cell: int,
    stripes: int,
    contexts: np.ndarray,
    words: np.ndarray,
    tables: np.ndarray | None,
) -> list[Packet]:
    """Aggregate a cell's table counts by context and by word into packets for its row and column stripes."""
    groupings = zip(
        divmod(cell, stripes),
        (PacketKind.CONTEXT_TALLY, PacketKind.WORD_TALLY),
        (contexts, words),
        strict=True,
    )
    return [
        Packet.of(stripe, kind, cell, np.bincount(group_ids, tables).astype(np.int64))
        for stripe, kind, group_ids in groupings
    ]


def _sum_table_counts(
    inbox: PacketReader, kind: PacketKind, min_length: int = 0
) -> np.ndarray:
    total = np.zeros(min_length, np.int64)
    for packet in inbox.each(kind):
        (counts,) = packet.arrays()
        total = (
            np.pad(total, (0, len(counts) - len(total)))
            if len(counts) > len(total)
            else total
        )
        total[: len(counts)] += counts
    return total


def _merge_table_counts(stripe: int, inbox: PacketReader) -> list[Packet]:
    return [
        Packet.of(stripe, kind, 0, _sum_table_counts(inbox, kind))
        for kind in (PacketKind.CONTEXT_TALLY, PacketKind.WORD_TALLY)
    ]


def _init_tables(stripes: int, cell: int, inbox: PacketReader) -> Iterator[Packet]:
    context_deltas, words, counts = inbox.only(PacketKind.PAIRS, 3)
    contexts = context_deltas.cumsum(dtype=np.int64)
    is_repeated = counts > 1
    yield from _build_table_count_packets(cell, stripes, contexts, words, None)
    yield Packet.of(
        cell,
        PacketKind.PAIRS,
        0,
        *pack_bigrams(encode_bigram_keys(contexts[is_repeated], words[is_repeated])),
        counts[is_repeated],
    )


def _compute_parent_weights(
    customers: np.ndarray,
    tables: np.ndarray,
    totals: ModelTotals,
    settings: LanguageModelConfig,
) -> np.ndarray:
    """Return the parent's predictive probability for each word, scaled by ``root_strength + totals.customers``."""
    uniform_weight = (
        settings.root_strength + settings.root_discount * totals.tables
    ) / (totals.words + 1)
    return customers - settings.root_discount * tables + uniform_weight


@dataclass(frozen=True)
class _GibbsSampler:
    """Sampler for one Gibbs sweep. Tasks that share a random variable draw it from the same seed."""

    settings: LanguageModelConfig
    stripes: int
    sweep: int
    totals: ModelTotals

    def _random(self, kind: PacketKind, key: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed, self.sweep, int(kind), key])

    def seat_contexts(self, cell: int, inbox: PacketReader) -> Iterator[Packet]:
        """Resample table counts for a cell's repeated bigrams, conditioned on a draw of the parent distribution."""
        context_deltas, words, counts = inbox.only(PacketKind.PAIRS, 3)
        contexts, (row, column), settings = (
            context_deltas.cumsum(dtype=np.int64),
            divmod(cell, self.stripes),
            self.settings,
        )
        _, context_tables = inbox.only(PacketKind.CONTEXTS, 2)
        new_table_factors = sample_new_table_factor(
            context_tables,
            settings.discount,
            settings.strength,
            self._random(PacketKind.CONTEXTS, row),
        )
        parent_weights = _compute_parent_weights(
            *inbox.only(PacketKind.ROOT, 2), self.totals, settings
        )
        parent_sample = self._random(PacketKind.ROOT, column).standard_gamma(
            parent_weights
        )
        new_table_weights = (
            new_table_factors[contexts]
            * parent_sample[words]
            / (settings.root_strength + self.totals.customers)
        )
        extra_tables = (
            sample_table_counts(
                counts,
                new_table_weights,
                settings.discount,
                self._random(PacketKind.PAIR_TABLES, cell),
            )
            - 1
        )
        yield Packet.of(cell, PacketKind.PAIR_TABLES, self.sweep, extra_tables)
        yield from _build_table_count_packets(
            cell, self.stripes, contexts, words, extra_tables
        )

    def seat_root(self, stripe: int, inbox: PacketReader) -> Iterator[Packet]:
        """Resample the parent restaurant's table counts for a stripe. Sweep 0 initializes each word with one table."""
        counts = np.r_[0, inbox.only(PacketKind.VOCABULARY, 2)[1]]
        context_tables = _sum_table_counts(inbox, PacketKind.CONTEXT_TALLY, len(counts))
        customers = _sum_table_counts(inbox, PacketKind.WORD_TALLY, len(counts))
        discount = self.settings.root_discount
        strength = self.settings.root_strength
        new_table_factor = sample_new_table_factor(
            self.totals.tables, discount, strength, self._random(PacketKind.TOTALS, 0)
        )
        new_table_weights = np.full(
            len(counts),
            new_table_factor / (self.totals.words + 1) if self.sweep else 0.0,
        )
        tables = sample_table_counts(
            customers,
            new_table_weights,
            discount,
            self._random(PacketKind.WORD_TALLY, stripe),
        )
        totals = ModelTotals(
            counts.sum(), len(counts) - 1, customers.sum(), tables.sum()
        )
        yield Packet.of(stripe, PacketKind.CONTEXTS, self.sweep, counts, context_tables)
        yield Packet.of(stripe, PacketKind.ROOT, self.sweep, customers, tables)
        yield Packet.of(stripe, PacketKind.TOTALS, self.sweep, np.array(totals))


def _route_bigrams_to_cells(
    stripes: int, number: int, chunk: Chunk
) -> Iterator[Packet]:
    """Route each bigram occurrence, with its document index, to the cell that scores it."""
    doc_indices = np.repeat(
        np.arange(len(chunk.lengths), dtype=np.int32), chunk.lengths
    )
    for cell, keys, positions in chunk.pairs_by_cell(stripes):
        order = np.argsort(keys)
        yield Packet.of(
            cell,
            PacketKind.OCCURRENCES,
            number,
            *pack_bigrams(keys[order]),
            doc_indices[positions[order]],
        )


def _score_cell(
    model: LanguageModel, cell: int, inbox: PacketReader
) -> Iterator[Packet]:
    """Average each token's predictive probability over the samples, then sum the log10 values by document.

    For one sample, the probability is ``(c - discount * t + (strength + discount * T) * parent) / (strength + C)``
    for a bigram with ``c`` customers at ``t`` tables, in a restaurant with ``C`` customers at ``T`` tables.
    """
    settings = model.settings
    empty_restaurants = [[np.zeros(1), np.zeros(1)]] * len(model.seatings)
    context_deltas, words, counts = inbox.only(PacketKind.PAIRS, 3)
    keys = np.append(encode_bigram_keys(context_deltas.cumsum(), words), -1)
    discounted_counts = np.append(counts - settings.discount, 0.0)
    repeated_indices = np.flatnonzero(counts > 1)
    del context_deltas, words, counts
    for packet in inbox.each(PacketKind.PAIR_TABLES):
        discounted_counts[repeated_indices] -= (
            settings.discount * packet.arrays()[0] / len(model.seatings)
        )
    restaurants = [
        packet.arrays() for packet in inbox.each(PacketKind.CONTEXTS)
    ] or empty_restaurants
    normalizers = settings.strength + restaurants[0][0]
    backoff_weights = np.column_stack(
        [settings.strength + settings.discount * tables for _, tables in restaurants]
    )
    restaurants = [
        packet.arrays() for packet in inbox.each(PacketKind.ROOT)
    ] or empty_restaurants
    parent_probs = np.column_stack(
        [
            _compute_parent_weights(*root, totals, settings)
            / (settings.root_strength + totals.customers)
            for root, totals in zip(restaurants, model.seatings.values(), strict=True)
        ]
    )
    for packet in inbox.each(PacketKind.OCCURRENCES):
        context_deltas, words, doc_indices = packet.arrays()
        contexts = context_deltas.cumsum(dtype=np.int64)
        lookup_keys = encode_bigram_keys(contexts, words)
        key_indices = np.searchsorted(keys[:-1], lookup_keys)
        backoff_mass = np.einsum(
            "ij,ij->i",
            backoff_weights.take(contexts, axis=0),
            parent_probs.take(words, axis=0),
        )
        probs = (
            discounted_counts[key_indices] * (keys[key_indices] == lookup_keys)
            + backoff_mass / len(model.seatings)
        ) / normalizers[contexts]
        partial_scores = np.bincount(doc_indices, np.log10(probs))
        scored_indices = np.flatnonzero(partial_scores)
        yield Packet.of(
            packet.sender,
            PacketKind.SCORES,
            cell,
            np.diff(scored_indices, prepend=0),
            partial_scores[scored_indices],
        )


def _score_unigrams(totals: ModelTotals, number: int, chunk: Chunk) -> Iterator[Packet]:
    doc_offsets = lengths_to_offsets(chunk.lengths)[:-1]
    n_known = np.add.reduceat(
        (chunk.counts > 0)[chunk.tokens], doc_offsets, dtype=np.int64
    )
    base_scores = np.add.reduceat(
        np.log10((chunk.counts + 1) / (totals.tokens + totals.words + 1))[chunk.tokens],
        doc_offsets,
    )
    yield Packet.of(
        number,
        PacketKind.CHUNK,
        0,
        chunk.doc_ids,
        chunk.has_id,
        chunk.lengths,
        n_known,
        base_scores,
    )


def _aggregate_scores(_: int, inbox: PacketReader) -> Iterator[pa.RecordBatch]:
    doc_ids, has_id, lengths, n_known, base_scores = inbox.only(PacketKind.CHUNK, 5)
    scores = np.zeros(len(doc_ids))
    for packet in inbox.each(PacketKind.SCORES):
        index_deltas, partial_scores = packet.arrays()
        scores[index_deltas.cumsum()] += partial_scores
    columns = {
        "n_tokens": lengths,
        "n_known": n_known,
        "base_score": base_scores,
        "score": scores,
    }
    yield pa.record_batch({"doc_id": pa.array(doc_ids, mask=~has_id)} | columns)
