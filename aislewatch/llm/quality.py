"""Interpretable quality classifier based on a sparse ensemble of rules over text statistics.

Implements RuleFit (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). Each path in a boosted
tree ensemble becomes a conjunctive rule, lasso logistic regression selects a sparse subset, and the selected rules
are compiled into one Spark expression. Scoring a corpus takes a single scan with no shuffle.
"""

import operator
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.llm.arrays import iter_texts, sigmoid
from aislewatch.llm.boosting import Condition, fit_boosted_trees, prior_log_odds
from aislewatch.llm.characters import count_characters
from aislewatch.llm.training import collect_feature_matrix, sample_labelled_documents

MIN_QUALITY_SCORE = 0.3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to a in is that it for with be "
    "der die und den von zu das mit ist nicht "
    "de la le et les des en un du une "
    "el que y los del se las por".split()
)
SENTENCE_TERMINATORS = (".", "?", "!", '"', "”", "。")


class TextStatistics(NamedTuple):
    """Text features available to the rules. A ratio is zero when its denominator is zero."""

    words: float
    word_length: float
    words_per_line: float
    letter_share: float
    capital_share: float
    digit_share: float
    punctuation_share: float
    exclamation_share: float
    symbol_share: float
    stop_word_share: float
    distinct_word_share: float
    top_word_share: float
    stutter_share: float
    repeated_trigram_share: float
    repeated_line_share: float
    finished_line_share: float


def compute_text_statistics(text: str) -> TextStatistics:
    """Compute quality features over the full text."""
    char_counts = count_characters(text)
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_trigrams = max(len(words) - 2, 0)
    n_chars = len(text) or 1
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    return TextStatistics(
        words=len(words),
        word_length=(len(text) - char_counts.spaces) / n_words,
        words_per_line=len(words) / n_lines,
        letter_share=char_counts.letters / n_chars,
        capital_share=char_counts.capitals / (char_counts.letters or 1),
        digit_share=char_counts.digits / n_chars,
        punctuation_share=char_counts.punctuation / n_chars,
        exclamation_share=char_counts.exclamations / n_chars,
        symbol_share=char_counts.symbols / n_chars,
        stop_word_share=sum(
            word_counts[word] for word in STOP_WORDS & word_counts.keys()
        )
        / n_words,
        distinct_word_share=len(word_counts) / n_words,
        top_word_share=max(word_counts.values(), default=0) / n_words,
        stutter_share=sum(map(operator.eq, words, words[1:])) / n_words,
        repeated_trigram_share=(n_trigrams - len(set(zip(words, words[1:], words[2:]))))
        / (n_trigrams or 1),
        repeated_line_share=(len(lines) - len(set(lines))) / n_lines,
        finished_line_share=sum(line.endswith(SENTENCE_TERMINATORS) for line in lines)
        / n_lines,
    )


def statistics_column(text: Column | str) -> Column:
    """Return the ``TextStatistics`` of a text column as an array column."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_statistics(text) for text in iter_texts(texts)],
            pa.list_(pa.float64()),
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into every condition of a filter on the score.
    return extract_features.asNondeterministic()(text)


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``weight`` to the log-odds of any text that meets all its conditions."""

    conditions: tuple[Condition, ...]
    weight: float

    def column(self, statistics: Column) -> Column:
        """Return the rule's contribution to the log-odds as a Spark expression."""
        predicates = [
            (
                statistics[feature] > threshold
                if above
                else statistics[feature] <= threshold
            )
            for feature, above, threshold in self.conditions
        ]
        return F.when(reduce(operator.and_, predicates), self.weight).otherwise(0.0)

    def __str__(self) -> str:
        feature_names = TextStatistics._fields
        predicates = [
            f"{feature_names[feature]} {'>' if above else '<='} {threshold:.4g}"
            for feature, above, threshold in self.conditions
        ]
        return f"{self.weight:+.3f} if {' and '.join(predicates)}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model over rules, sorted by descending absolute weight."""

    intercept: float
    rules: tuple[Rule, ...]

    def column(self, statistics: Column) -> Column:
        """Return the probability of good quality as a Spark expression over a ``statistics_column``."""
        terms = [
            F.lit(self.intercept),
            *[rule.column(statistics) for rule in self.rules],
        ]
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + F.exp(-terms[0]))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    penalty: float = 0.02,
) -> RuleEnsemble:
    """Fit rules on at most ``max_rows`` labelled documents; ``labels`` has a ``doc_id`` and a 0/1 label column.

    The L1 regularization strength is ``penalty`` times the square root of the row count. Null labels are ignored.
    With a single class the model has no rules and predicts that class; with no labels it always scores 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, label_col, max_rows)
    features, targets = collect_feature_matrix(
        sample_df, statistics_column("text"), len(TextStatistics._fields)
    )
    trees = fit_boosted_trees(
        features, targets, trees=60, depth=3, rate=0.15, share=0.5
    )
    candidates = _deduplicate_rules(
        sorted({_simplify_conditions(path) for path in trees.paths()}), features
    )
    if not candidates:
        return RuleEnsemble(prior_log_odds(targets), ())
    matches = np.column_stack(
        [_matches(conditions, features) for conditions in candidates]
    )
    intercept, weights = fit_lasso_logistic(
        matches, targets, penalty * np.sqrt(len(targets))
    )
    rules = [
        Rule(conditions, float(weight))
        for conditions, weight in zip(candidates, weights, strict=True)
        if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Each row is scored independently on its full text, regardless of its id or any duplicates. Null text is treated
    as empty. Existing output columns are overwritten, and empty input returns no rows.
    """
    scored_df = docs.withColumn("score", statistics_column("text")).withColumn(
        "score", model.column(F.col("score"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, with their original columns."""
    scored_df = score_quality(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored_df.filter(F.col("predicted") == 1).select("row.*")


def _simplify_conditions(path: tuple[Condition, ...]) -> tuple[Condition, ...]:
    """Return a path's conditions in canonical order, dropping any implied by a later condition."""
    return tuple(
        sorted(
            (*key, threshold)
            for key, threshold in {
                (feature, above): threshold for feature, above, threshold in path
            }.items()
        )
    )


def _matches(conditions: tuple[Condition, ...], features: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [
            (features[:, feature] > threshold) == above
            for feature, above, threshold in conditions
        ]
    )


def _deduplicate_rules(
    rules: list[tuple[Condition, ...]], features: np.ndarray
) -> list[tuple[Condition, ...]]:
    """Deduplicate rules that split the sample the same way, keeping the shortest."""
    rules_by_split = {}
    for conditions in sorted(rules, key=len):
        matches = _matches(conditions, features)
        rules_by_split.setdefault(
            np.packbits(matches ^ matches[0]).tobytes(), conditions
        )
    return list(rules_by_split.values())


def fit_lasso_logistic(
    matches: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the logistic loss plus ``penalty`` times the weights' L1 norm.

    Each Newton step is solved by coordinate descent. Rows matching the same rules are merged into one weighted row.
    """
    _, unique_indices, pattern_ids = np.unique(
        np.packbits(matches, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = np.column_stack(
        [np.ones(len(unique_indices), bool), matches[unique_indices]]
    ).astype(np.float32)
    row_counts = np.bincount(pattern_ids)
    positive_counts = np.bincount(pattern_ids, labels)
    weights = np.r_[prior_log_odds(labels), np.zeros(matches.shape[1])]
    penalties = np.r_[0.0, np.full(matches.shape[1], penalty)]
    for _ in range(25):
        previous_weights = weights.copy()
        probs = sigmoid(design @ weights.astype(np.float32)).astype(np.float64)
        neg_gradient = (
            design.T @ (positive_counts - row_counts * probs).astype(np.float32)
        ).astype(np.float64)
        active_set = np.flatnonzero(
            (weights != 0) | (np.abs(neg_gradient) >= penalties)
        )
        row_scales = np.sqrt(
            row_counts * np.maximum(probs * (1 - probs), 1e-4), dtype=np.float32
        )
        scaled_design = design[:, active_set] * row_scales[:, None]
        hessian = (scaled_design.T @ scaled_design).astype(np.float64)
        neg_gradient = neg_gradient[active_set]
        for _ in range(30):
            for i, column in enumerate(active_set):
                residual_correlation = neg_gradient[i] + hessian[i, i] * weights[column]
                soft_thresholded = max(
                    residual_correlation - penalties[column], 0
                ) + min(residual_correlation + penalties[column], 0)
                if delta := soft_thresholded / hessian[i, i] - weights[column]:
                    neg_gradient -= delta * hessian[i]
                    weights[column] += delta
        if np.abs(weights - previous_weights).max() < 1e-3:
            break
    return float(weights[0]), weights[1:]
