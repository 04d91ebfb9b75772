"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

In addition to fixed word lists, a lexicon of words and stems is learned from the labels. Training is cross-fitted:
each training document's features use an out-of-fold lexicon, and calibration uses only out-of-fold tree scores.
Scoring a corpus is a single scan without a shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.llm.arrays import iter_texts
from aislewatch.llm.boosting import BoostedTrees, fit_boosted_trees
from aislewatch.llm.calibration import Isotonic
from aislewatch.llm.toxicity_features import (
    FEATURE_NAMES,
    TermStats,
    normalize_and_tokenize,
    extract_stems,
    extract_toxicity_features,
)
from aislewatch.llm.training import collect_feature_matrix, sample_labelled_documents

NUM_FOLDS = 5
MIN_TOXIC_DOCUMENTS = 2
MIN_LOG_LIKELIHOOD_RATIO = 4.0

_COUNT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a learned lexicon, boosted trees and a margin-to-probability calibration."""

    lexicon: Mapping[bytes, TermStats]
    trees: BoostedTrees
    calibration: Isotonic

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = np.array(
            [extract_toxicity_features(text, self.lexicon) for text in texts]
        ).reshape(-1, len(FEATURE_NAMES))
        return self.calibration(self.trees.margins(features))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents; ``labels`` has a ``doc_id`` and a 0/1 ``label_col``.

    The lexicon has at most ``max_terms`` entries. Null labels are ignored. If only one class is present, the model
    always predicts that class. If there are no labels, it always scores zero.
    """
    sample = sample_labelled_documents(docs, labels, label_col, max_rows).withColumn(
        "fold", F.pmod("draw", F.lit(NUM_FOLDS))
    )
    terms, term_counts, doc_counts = _count_terms(sample, max_terms)
    train_masks = [np.arange(NUM_FOLDS) != fold for fold in range(NUM_FOLDS)]
    lexicons = [
        _build_lexicon(
            terms, term_counts[:, mask].sum(axis=1), doc_counts[mask].sum(axis=0)
        )
        for mask in train_masks
    ]
    matrix, targets = collect_feature_matrix(
        sample, _fold_and_features(sample, lexicons), 1 + len(FEATURE_NAMES)
    )
    folds, features = matrix[:, 0], matrix[:, 1:]

    def fit_trees(train_rows: np.ndarray | slice) -> BoostedTrees:
        return fit_boosted_trees(
            features[train_rows], targets[train_rows], trees=60, depth=3, rate=0.2
        )

    margins = np.zeros(len(targets))
    for fold in range(NUM_FOLDS):
        margins[folds == fold] = fit_trees(folds != fold).margins(
            features[folds == fold]
        )
    lexicon = _build_lexicon(terms, term_counts.sum(axis=1), doc_counts.sum(axis=0))
    return ToxicityModel(
        lexicon, fit_trees(slice(None)), Isotonic.fit(margins, targets)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Each row is scored independently on its full text, regardless of its id or any duplicates. Null text is treated
    as empty. Existing columns with these names are replaced, and empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(iter_texts(texts)))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when a caller filters on the result.
    scored = docs.withColumn("score", score_texts.asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _count_terms(
    sample: DataFrame, max_terms: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the top terms by toxic-to-clean ratio, plus document frequencies and totals by fold and label."""
    grouped = sample.select((2 * F.col("fold") + F.col("label")).alias("group"), "text")
    group_sums = [
        F.sum(F.when(F.col("group") == group, F.col("n")).otherwise(0))
        for group in range(2 * NUM_FOLDS)
    ]
    n_toxic = sum(group_sums[1::2])
    n_clean = sum(group_sums[::2])
    table = (
        grouped.mapInArrow(
            _count_document_frequencies, "group long, term binary, n long"
        )
        .groupBy("term")
        .agg(
            F.array(*group_sums).alias("counts"),
            n_toxic.alias("toxic"),
            (n_toxic / (n_clean + 1)).alias("lean"),
        )
        .filter(F.col("toxic") >= MIN_TOXIC_DOCUMENTS)
        .orderBy(F.desc("lean"), "term")
        .limit(max_terms)
        .toArrow()
    )
    doc_counts = dict(grouped.groupBy("group").count().collect())
    term_counts = (
        table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FOLDS, 2)
    )
    return (
        table["term"].to_pylist(),
        term_counts,
        np.reshape(
            [doc_counts.get(group, 0) for group in range(2 * NUM_FOLDS)], (NUM_FOLDS, 2)
        ),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["group"].to_numpy()
        for group in np.unique(groups):
            texts = batch["text"].filter(groups == group)
            for start in range(0, len(texts), _COUNT_BATCH_SIZE):
                counts = Counter()
                for text in iter_texts(texts.slice(start, _COUNT_BATCH_SIZE)):
                    words = set(normalize_and_tokenize(text)[0])
                    counts.update(words.union(extract_stems(words)))
                terms = pa.array(list(counts), pa.binary())
                doc_freqs = pa.array(list(counts.values()), pa.int64())
                yield pa.record_batch(
                    {
                        "group": np.full(len(counts), group),
                        "term": terms,
                        "n": doc_freqs,
                    }
                )


def _build_lexicon(
    terms: Sequence[bytes], term_counts: np.ndarray, doc_counts: np.ndarray
) -> dict[bytes, TermStats]:
    """Build a lexicon of the terms whose toxic document rate is significantly above the base rate."""
    n_clean, n_toxic = term_counts.T
    base_rate = (doc_counts[1] + 0.5) / (doc_counts.sum() + 1)
    rate = (n_toxic + 0.01) / (n_toxic + n_clean + 0.02)
    llr = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate) / (1 - base_rate)
    )
    smoothed_rate = (n_toxic + 3 * base_rate) / (n_toxic + n_clean + 3)
    is_selected = (
        (n_toxic >= MIN_TOXIC_DOCUMENTS)
        & (rate > np.sqrt(base_rate))
        & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
    )
    return {
        terms[i]: TermStats(float(smoothed_rate[i]), float(llr[i]))
        for i in np.flatnonzero(is_selected)
    }


def _fold_and_features(
    sample: DataFrame, lexicons: Sequence[Mapping[bytes, TermStats]]
) -> Column:
    broadcast_lexicons = sample.sparkSession.sparkContext.broadcast(lexicons)

    @F.arrow_udf("array<double>")
    def extract_features(folds: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(folds.to_pylist(), iter_texts(texts), strict=True)
        rows = [
            [fold, *extract_toxicity_features(text, broadcast_lexicons.value[fold])]
            for fold, text in pairs
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    return extract_features("fold", "text")
