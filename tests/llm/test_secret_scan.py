"""Test the secret scanner. All credentials in this file are fake."""

import random
import re
import string
import uuid

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewatch.llm import char_cnn, jobs, secret_scan
from aislewatch.llm.calibration import Platt, recall_threshold
from tests.llm.corpus import collect_row_counts, edge_case_documents, generate_text

FINDING_COLUMNS = "text kind start end label"


def find_expected_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſwd",
    "AKIA",
    "X" * 8,
    "0a" * 6,
    "1" * 11,
    "abcde",
    *'=:" \n.🛒',
]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_matches_agree_with_reference_regexes(text):
    assert [
        span
        for span in secret_scan.find_candidates(text)
        if span.kind in secret_scan.BASE_KINDS
    ] == find_expected_spans(text)


def make_labeled_examples(seed, count):
    """Yield (text, label) pairs. Whether a hex value is a secret depends on the key name that precedes it."""
    rng = random.Random(seed)
    for _ in range(count):
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=30))
        hex_value = rng.randbytes(8).hex()
        non_secrets = [f"build = {hex_value}", str(uuid.UUID(int=rng.getrandbits(128)))]
        label = rng.randrange(2)
        candidate = rng.choice([f"pwd = {hex_value}", key] if label else non_secrets)
        yield f"{generate_text(rng.random(), 6)} {candidate} {generate_text(rng.random(), 4)}", label


@pytest.fixture(scope="module")
def model(load):
    findings = [
        (text, *span, label)
        for text, label in make_labeled_examples(1, 900)
        for span in secret_scan.find_candidates(text)
    ]
    invalid = [
        (None, "value", 0, 3, 1),
        ("abc", None, 0, 3, 1),
        ("abc", "value", 2, 9, 1),
        ("abc", "hex", 0, 3, None),
    ]
    return secret_scan.fit_secret_model(
        load(findings + findings[:5] + invalid, FINDING_COLUMNS)
    )


def test_model_classifies_held_out_candidates_by_value_and_context(model):
    texts, labels = zip(*make_labeled_examples(2, 400), strict=True)
    predictions = np.array([bool(spans) for spans in model.findings(texts)])
    labels = np.array(labels)
    assert (
        predictions[labels == 1].mean() >= 0.97
        and predictions[labels == 0].mean() <= 0.03
    )


def test_scans_edge_case_texts_in_full_and_always_reports_base_matches(model, load):
    long_text = f'{generate_text("long", 30_000)} 🛒 token = "{"0a" * 20}" pwd = 3fa9c1d07be24a58'
    rows = [(1, long_text), (2, "password: changeme"), *edge_case_documents()]
    result = secret_scan.scan_secrets(load(rows), model).collect()
    assert len(result) == len(rows)
    for row in result:
        model_spans = (
            [("value", len(long_text) - 16, len(long_text))] if row.doc_id == 1 else []
        )
        assert [span[:3] for span in row.secrets] == find_expected_spans(
            row.text or ""
        ) + model_spans
    assert secret_scan.scan_secrets(load([]), model).isEmpty()


def test_detects_secret_at_end_of_long_candidate(model):
    filler = "-".join(
        str(uuid.UUID(int=random.Random(seed).getrandbits(128))) for seed in range(100)
    )
    key = "".join(random.Random(0).choices(string.ascii_letters + string.digits, k=300))
    assert [
        len(spans)
        for spans in model.findings([f"see {filler} now", f"see {filler}{key} now"])
    ] == [0, 1]


def test_reports_only_base_matches_without_training_data(load):
    docs = load([(1, f"é secret={'ab' * 12} pwd = 3fa9c1d07be24a58"), (2, None)])
    report = jobs.build_secret_report(docs, load([], FINDING_COLUMNS))
    assert collect_row_counts(report.drop("base_sha256")).keys() == {
        (1, 1, 0, 1, "assign:2:33,hex:9:33"),
        (2, 0, 0, 0, ""),
    }
    assert report.filter("base_sha256 != sha2(spans, 256)").isEmpty()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0])
    network = char_cnn.Network(
        *(weights.astype(float) for weights in char_cnn.init_network(rng))
    )
    excerpts = [
        char_cnn.Excerpt("key: ", "aaaaaaaaaaB3x", " é"),
        char_cnn.Excerpt("", "z", ""),
    ]

    def loss(perturbed_network):
        margins = perturbed_network.margins(excerpts)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    for name, gradient in network.gradients(excerpts, labels)._asdict().items():
        step, weights = 1e-7 * rng.normal(size=gradient.shape), getattr(network, name)
        loss_delta = loss(network._replace(**{name: weights + step})) - loss(
            network._replace(**{name: weights - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_calibration_and_thresholds():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 4, 20_000)
    calibrator = Platt.fit(
        scores, (rng.random(20_000) < Platt(0.5, -1.0)(scores)).astype(float)
    )
    assert (calibrator.slope, calibrator.intercept) == pytest.approx(
        (0.5, -1.0), abs=0.06
    )
    probs = np.array([0.05, 0.2, *[0.9] * 8])
    assert [recall_threshold(probs, recall) for recall in (0.8, 0.9, 1.0)] == [
        0.5,
        0.2,
        0.05,
    ]
