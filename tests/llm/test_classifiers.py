"""Tests for the quality and toxicity classifiers on held-out documents and edge cases."""

import zlib

import numpy as np
import pandas as pd
import pytest

from aislewatch.llm import jobs, quality, toxicity
from aislewatch.llm.arrays import sigmoid
from aislewatch.llm.boosting import fit_boosted_trees
from aislewatch.llm.calibration import Isotonic
from aislewatch.llm.toxicity_features import (
    FEATURE_NAMES,
    normalize_and_tokenize,
    extract_toxicity_features,
)
from aislewatch.llm.training import sample_labelled_documents
from tests.llm import corpus
from tests.llm.corpus import collect_row_counts, edge_case_documents, generate_text

# Synthetic test data: spam, and abusive slang that is not in any predefined lexicon.
SPAM_DOCS = [
    (doc_id, f"BUY!! {generate_text(doc_id, 3).upper()} $$$ " * 15)
    for doc_id in range(100, 130)
]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 30)} zorgle {generate_text(-doc_id, 20)} blarg")
    for doc_id in range(200, 240)
]
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 30 + doc_id)) for doc_id in range(100)]
LABELS = (
    [(n, 1, 0) for n, _ in CLEAN_DOCS]
    + [(n, 0, 0) for n, _ in SPAM_DOCS]
    + [(n, 1, 1) for n, _ in TOXIC_DOCS]
)
EDGE_CASE_LABELS = [
    (None, 0, 1),
    (900, None, None),
    (906, 1, 0),
    (906, 1, 0),
    (907, 0, 1),
    (907, 1, 0),
    (12345, 0, 1),
]
LABEL_COLUMNS = "doc_id quality toxic"


@pytest.fixture(scope="module")
def docs(load):
    return load(CLEAN_DOCS + SPAM_DOCS + TOXIC_DOCS + edge_case_documents())


@pytest.fixture(scope="module")
def labels(load):
    return load(LABELS + EDGE_CASE_LABELS, LABEL_COLUMNS)


@pytest.mark.parametrize(
    ("job", "label", "least_recall"),
    [(jobs.quality_scores, "quality", 0.98), (jobs.toxicity_scores, "toxic", 0.9)],
)
def test_classifies_held_out_documents_of_both_classes(
    spark, data_root, job, label, least_recall
):
    scores = job(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert scores.score.between(0, 1).all() and scores.doc_id.is_unique
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    assert held_out[held_out[label] == 1].predicted.mean() >= least_recall
    assert held_out[held_out[label] == 0].predicted.mean() <= 0.02
    assert held_out.score.mean() == pytest.approx(held_out[label].mean(), abs=0.02)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [
        (n, is_good ^ (zlib.crc32(str(n).encode()) % 5 == 0), is_toxic)
        for n, is_good, is_toxic in LABELS
    ]
    for name, rows in (("true", LABELS), ("flipped", flipped_labels)):
        corpus.write(
            tmp_path / name, "documents", corpus.make_table(CLEAN_DOCS + SPAM_DOCS)
        )
        corpus.write(tmp_path / name, "labels", corpus.make_table(rows, LABEL_COLUMNS))
    assert jobs.quality_model(spark, f"{tmp_path}/true") == jobs.quality_model(
        spark, f"{tmp_path}/flipped"
    )


def test_sampling_respects_limit_and_skips_invalid_labels(docs, labels):
    assert (
        sample_labelled_documents(docs, labels, "quality", 1000).count()
        == len(LABELS) + 1
    )
    assert sample_labelled_documents(docs, labels, "quality", 25).count() == 25


def test_compiled_rules_match_python_evaluation_on_edge_cases(docs, labels):
    model = quality.fit_quality(docs, labels)
    assert 0 < len(model.rules) < 20 and " if " in str(model.rules[0])
    scored = quality.score_quality(docs, model).collect()
    assert len(scored) == docs.count()
    for row in scored:
        stats = quality.compute_text_statistics(row.text or "")
        matched_weights = [
            r.weight
            for r in model.rules
            if all(
                (stats[index] > threshold) == above
                for index, above, threshold in r.conditions
            )
        ]
        assert row.score == pytest.approx(
            sigmoid(model.intercept + sum(matched_weights))
        )
        assert (row.predicted, row.key) == (row.score >= 0.3, "extra")
    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.schema == docs.schema
    ids = {doc_id for (doc_id,) in collect_row_counts(filtered_df, "doc_id")}
    assert ids >= {n for n, _ in CLEAN_DOCS} and not ids & {n for n, _ in SPAM_DOCS}


def test_toxicity_learns_unknown_slang_and_scores_edge_cases(docs, labels, load):
    model = toxicity.fit_toxicity(docs, labels)
    assert {b"zorgle", b"blarg"} <= model.lexicon.keys()
    eval_docs = [
        (1, f"{generate_text('new', 40)} Z0RGLE, b l a r g"),
        (2, generate_text("new", 40)),
        *edge_case_documents(),
    ]
    scored = toxicity.score_toxicity(load(eval_docs), model).collect()
    assert len(scored) == len(eval_docs) and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.predicted] == [1]


def test_handles_empty_inputs_and_single_class_labels(docs, load):
    empty_labels = load([], LABEL_COLUMNS)
    single_class_labels = load(LABELS[:50], LABEL_COLUMNS)
    assert collect_row_counts(
        quality.score_quality(docs, quality.fit_quality(docs, empty_labels)), "score"
    ).keys() == {(0.5,)}
    assert sigmoid(quality.fit_quality(docs, single_class_labels).intercept) > 0.95
    assert list(
        toxicity.fit_toxicity(docs, single_class_labels).scores(["", "anything"])
    ) == [0, 0]
    assert quality.score_quality(load([]), quality.RuleEnsemble(0.0, ())).isEmpty()
    assert toxicity.score_toxicity(
        load([]), toxicity.fit_toxicity(load([]), empty_labels)
    ).isEmpty()


def test_normalizes_obfuscated_words_and_detects_targeted_abuse():
    # Synthetic test data.
    assert normalize_and_tokenize("«ID10T», s.c.u.m looooser! 1984") == (
        [b"idiot", b"scum", b"loser", b"1984"],
        (1, 1, 2),
    )
    features = dict(
        zip(
            FEATURE_NAMES,
            extract_toxicity_features("YOU are an idiot!", {}),
            strict=True,
        )
    )
    assert (
        features["insult_density"],
        features["aimed_abuse_density"],
        features["exclamation_rate"],
    ) == (0.25,) * 3
    assert (features["second_person_proximity"], features["capital_share"]) == (
        1 / 3,
        3 / 13,
    )
    assert not any(extract_toxicity_features("", {}))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((1500, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    model = fit_boosted_trees(
        features[:1000], labels[:1000], trees=40, depth=3, rate=0.3
    )
    assert ((model.margins(features[1000:]) > 0) == labels[1000:]).mean() > 0.96


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(2)
    matches = rng.random((2000, 20)) < 0.4
    labels = (
        rng.random(2000) < sigmoid(2.0 * matches[:, 0] - 3.0 * matches[:, 1])
    ).astype(float)
    intercept, weights = quality.fit_lasso_logistic(matches, labels, penalty=30.0)
    residuals = labels - sigmoid(intercept + matches @ weights)
    assert list(np.flatnonzero(weights)) == [0, 1] and residuals.sum() == pytest.approx(
        0, abs=0.05
    )
    assert (residuals @ matches)[:2] == pytest.approx([30, -30], abs=0.05) and np.abs(
        residuals @ matches
    ).max() < 30.05


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 12, 150).astype(float)
    labels = (rng.random(150) < scores / 12).astype(float)

    def mean_label(low, high):
        return labels[(scores >= low) & (scores <= high)].mean()

    expected = [
        max(
            min(mean_label(low, high) for high in range(score, 12))
            for low in range(score + 1)
        )
        for score in range(12)
    ]
    assert Isotonic.fit(scores, labels)(np.arange(12.0)) == pytest.approx(expected)
