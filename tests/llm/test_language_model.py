"""Test the Pitman-Yor model against raw token counts, an enumerated posterior and held-out text."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pytest

from aislewatch.llm import seating
from aislewatch.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_texts,
)
from aislewatch.llm.packets import Packet
from tests.llm.corpus import WORDS, edge_case_documents

# A small block size forces multiple chunks per task and a multi-cell grid.
SMALL_SETTINGS = LanguageModelConfig(burn_in=1, samples=2, block_tokens=3000)


def tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def generate_markov_text(seed):
    """Generate text in which each word has only three possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(50):
        state = (7 * state + rng.randint(1, 3)) % 60
        words.append(WORDS[state])
    return " ".join(words)


TRAINING_DOCS = [
    (i, generate_markov_text(i)) for i in range(150)
] + edge_case_documents()


@pytest.fixture(scope="module")
def model(load, tmp_path_factory):
    return fit_language_model(
        load(TRAINING_DOCS), str(tmp_path_factory.mktemp("model")), SMALL_SETTINGS
    )


def test_counts_all_tokens_and_context_lowers_held_out_perplexity(model, load):
    counts = Counter(token for _, text in TRAINING_DOCS for token in tokenize(text))
    assert model.stripes > 2 and model.totals[:2] == (counts.total(), len(counts))
    reversed_text = " ".join(reversed(generate_markov_text("new").split()))
    rows = [
        (1, generate_markov_text("new")),
        (2, reversed_text),
        (3, "never seen before"),
        *edge_case_documents(),
    ]
    scored = score_texts(load(rows), model).collect()

    def build_expected_row(doc_id, text):
        tokens = tokenize(text)
        base_score = sum(math.log10(counts[token] + 1) for token in tokens) - len(
            tokens
        ) * math.log10(smoothed_total)
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            round(base_score, 5),
        )

    smoothed_total = counts.total() + len(counts) + 1
    assert Counter((*row[:3], round(row.base_score, 5)) for row in scored) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    perplexity = {row.doc_id: row.perplexity for row in scored}
    assert perplexity[1] < 30 and perplexity[2] > 4 * perplexity[1]


def test_text_probabilities_sum_to_one(load, tmp_path):
    """Two-word texts determine all transitions, so the infinite sum over longer texts has a closed form."""
    training_rows = [
        (i, " ".join(random.Random(i).choices("aaabbc", k=i % 7))) for i in range(900)
    ]
    model = fit_language_model(
        load(training_rows),
        str(tmp_path),
        LanguageModelConfig(burn_in=0, samples=2, block_tokens=500),
    )
    words = ["a", "b", "c", "unknown"]
    texts = [
        "",
        *words,
        *(f"{first} {second}" for first, second in product(words, words)),
    ]
    probs = {
        texts[row.doc_id]: 10**row.score
        for row in score_texts(load(list(enumerate(texts))), model).collect()
    }
    transitions = np.array(
        [
            [probs[f"{first} {second}"] / probs[first] for second in words]
            for first in words
        ]
    )
    nonempty_probs = np.array([probs[word] for word in words]) @ np.linalg.inv(
        np.eye(4) - transitions
    )
    assert probs[""] + nonempty_probs.sum() == pytest.approx(1, abs=1e-9)
    assert len({totals.customers for totals in model.seatings.values()}) == 2


def test_empty_corpus_has_empty_vocabulary(load, tmp_path):
    model = fit_language_model(
        load([]), str(tmp_path), LanguageModelConfig(burn_in=0, samples=1)
    )
    assert [
        tuple(row) for row in score_texts(load([(1, "two words")]), model).collect()
    ] == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert score_texts(load([]), model).isEmpty()


@cache
def stirling(customers, tables, discount):
    if not 0 < tables <= customers:
        return float(customers == tables)
    existing_table_term = (customers - 1 - discount * tables) * stirling(
        customers - 1, tables, discount
    )
    return stirling(customers - 1, tables - 1, discount) + existing_table_term


def test_gibbs_sweeps_converge_to_exact_table_count_posterior():
    customers = (1, 3, 9)
    parent_probs = (0.5, 0.3, 0.2)
    discount = 0.6
    strength = 2.0
    seatings = list(product(*[range(1, count + 1) for count in customers]))
    weights = [
        math.prod(strength + discount * table for table in range(sum(tables)))
        * math.prod(
            stirling(c, t, discount) * p**t
            for c, t, p in zip(customers, tables, parent_probs, strict=True)
        )
        for tables in seatings
    ]
    num_chains, rng = 20_000, np.random.default_rng(0)
    tables = np.ones((num_chains, 3), int)
    for _ in range(6):
        new_table_weights = np.outer(
            seating.sample_new_table_factor(
                tables.sum(axis=1), discount, strength, rng
            ),
            parent_probs,
        )
        tables = seating.sample_table_counts(
            np.tile(customers, num_chains), new_table_weights.ravel(), discount, rng
        )
        tables = tables.reshape(num_chains, 3)
    assert tables.mean(axis=0) == pytest.approx(
        np.average(seatings, axis=0, weights=weights), abs=0.03
    )


@pytest.mark.parametrize("appeal", [0.5, 30.0, 500.0, 1e4])
def test_large_count_approximation_matches_exact_distribution_at_cutoff(appeal):
    exact, asymptotic = (
        seating.sample_table_counts(
            np.full(3000, customers),
            np.full(3000, appeal),
            0.8,
            np.random.default_rng(customers),
        )
        for customers in (seating.MAX_EXACT_CUSTOMERS, seating.MAX_EXACT_CUSTOMERS + 1)
    )
    assert asymptotic.mean() == pytest.approx(
        exact.mean(), rel=0.04
    ) and asymptotic.std() == pytest.approx(exact.std(), rel=0.08)


def test_packet_arrays_round_trip():
    arrays = [
        np.array([-1, 2**62]),
        np.zeros(3, np.uint32),
        np.array([], np.int64),
        np.array([-0.5]),
        np.array([True]),
    ]
    for expected, actual in zip(
        arrays, Packet.of(1, 2, 3, *arrays).arrays(), strict=True
    ):
        assert expected.dtype == actual.dtype and np.array_equal(expected, actual)
