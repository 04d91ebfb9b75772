"""Detect credentials in text with three fixed patterns and a character CNN that scores a much wider candidate set.

Matches of the fixed patterns are always reported. The network assigns a calibrated probability to every candidate
in its context, and the remaining candidates are reported if they reach a threshold chosen to meet a target recall
on known secrets. Scanning a corpus takes a single pass with no shuffle.
"""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewatch.llm import char_cnn
from aislewatch.llm.arrays import iter_texts, lengths_to_offsets
from aislewatch.llm.calibration import Platt, recall_threshold
from aislewatch.llm.char_cnn import Excerpt

BASE_KINDS = ("assign", "access", "hex")
LEARNED_KINDS = ("value", "opaque")
KINDS = BASE_KINDS + LEARNED_KINDS

CONTEXT_BEFORE = 28
CONTEXT_AFTER = 12
PIECE_CHARS = 256
MIN_ASSIGNED_CHARS = 6
MIN_POSITIVES_PER_KIND = 20

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# A value follows a separator or an authentication scheme. An opaque token is a long string that is not just words.
_VALUE_PATTERN = re.compile(
    r"""(?::|=|Bearer |Basic ) *["']?(?!//)([^\s"'`,;:<>(){}\[\]]{6,})"""
)
_OPAQUE_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WORDS_PATTERN = re.compile(
    r"(?:[A-Z]?[a-z]++|[A-Z]++)(?:[-_/](?:[A-Z]?[a-z]++|[A-Z]++))*+"
)
_HOST_PATTERN = re.compile(r"@[\w-]+\.[\w./-]+$")

_FINDING_STRUCT = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)


class Span(NamedTuple):
    """A candidate's kind and code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_candidates(text: str) -> list[Span]:
    """Return all base pattern matches and any other candidates not already covered, sorted by start, then ``KINDS``.

    An ``assign`` span extends from the keyword to the end of the value.
    """
    assignments = (
        _ASSIGNMENT_PATTERN.finditer(text) if ":" in text or "=" in text else ()
    )
    spans = [
        Span("assign", *match.span())
        for match in assignments
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    ]
    tokens = list(_OPAQUE_TOKEN_PATTERN.finditer(text))
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        spans += [
            Span(kind, *match.span())
            for token in tokens
            for match in pattern.finditer(text, *token.span())
        ]
    values = [
        (match.start(1), _HOST_PATTERN.sub("", match[1]))
        for match in _VALUE_PATTERN.finditer(text)
    ]
    extra_spans = [Span("value", start, start + len(value)) for start, value in values]
    extra_spans += [
        Span("opaque", *token.span())
        for token in tokens
        if not _WORDS_PATTERN.fullmatch(token[0])
    ]
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    for span in extra_spans:
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            spans.append(span)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _extract_excerpts(text: str, start: int, end: int) -> list[Excerpt]:
    """Extract a span with its context. Long spans are split into several excerpts rather than truncated."""
    bounds = [
        (offset, min(offset + PIECE_CHARS, end))
        for offset in range(start, end, PIECE_CHARS)
    ]
    return [
        Excerpt(
            text[max(a - CONTEXT_BEFORE, 0) : a], text[a:b], text[b : b + CONTEXT_AFTER]
        )
        for a, b in bounds
    ]


def _predict_span_margins(
    network: char_cnn.Network, span_excerpts: Sequence[list[Excerpt]]
) -> np.ndarray:
    """Return the maximum margin over each span's excerpts."""
    margins = network.margins(
        [excerpt for excerpts in span_excerpts for excerpt in excerpts]
    )
    return np.maximum.reduceat(
        margins, lengths_to_offsets([len(excerpts) for excerpts in span_excerpts])[:-1]
    )


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its calibration and the probability threshold for reporting each learned kind."""

    network: char_cnn.Network
    calibration: Platt
    thresholds: Mapping[str, float]

    def findings(self, texts: Sequence[str]) -> Iterator[list[tuple]]:
        """Yield the findings for each text as a list of ``(kind, start, end, probability)`` tuples."""
        candidates = [find_candidates(text) for text in texts]
        excerpts = [
            _extract_excerpts(text, *span[1:])
            for text, spans in zip(texts, candidates, strict=True)
            for span in spans
        ]
        probs = iter(
            self.calibration(_predict_span_margins(self.network, excerpts)).tolist()
        )
        for spans in candidates:
            scored_spans = zip(spans, islice(probs, len(spans)), strict=True)
            yield [
                (*span, prob)
                for span, prob in scored_spans
                if prob >= self.thresholds.get(span.kind, 0.0)
            ]


def fit_secret_model(
    findings: DataFrame, recall: float = 0.98, max_rows: int = 20_000, epochs: int = 5
) -> SecretModel:
    """Train a model on at most ``max_rows`` labeled findings.

    Each finding has a ``text``, a span (``kind``, ``start``, ``end``) and a ``label``: 1 for a secret and 0 for a
    false positive. A quarter of the span values are held out to calibrate the network and set each learned kind's
    threshold, which is 0.5, or lower if needed to reach the target ``recall``. Kinds with too few positives fall
    back to the positives of all kinds.

    Rows are deduplicated, and those with a null or an out-of-bounds span are ignored. If the training or calibration
    split lacks either class, the model reports only base pattern matches.
    """
    start = F.col("start").cast("int")
    end = F.col("end").cast("int")
    offset = F.greatest(start - CONTEXT_BEFORE, F.lit(0))
    rows = (
        findings.filter(
            F.col("label").isin(0, 1)
            & (start >= 0)
            & (start < end)
            & (end <= F.length("text"))
        )
        .select(
            F.substr("text", offset + 1, end + CONTEXT_AFTER - offset),
            start - offset,
            end - offset,
            "kind",
            "label",
        )
        .toDF("text", "start", "end", "kind", "label")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("text", "start", "end", "kind", "label"))
        .limit(max_rows)
        .collect()
    )
    span_excerpts = [_extract_excerpts(row.text, row.start, row.end) for row in rows]
    labels = np.array([row.label for row in rows], float)
    kinds = np.array([row.kind for row in rows], str)
    is_holdout = np.array(
        [zlib.crc32(row.text[row.start : row.end].encode()) % 4 == 0 for row in rows],
        bool,
    )
    examples = [
        (excerpt, labels[i])
        for i in np.flatnonzero(~is_holdout)
        for excerpt in span_excerpts[i]
    ]
    network = char_cnn.train(
        [excerpt for excerpt, _ in examples],
        np.array([label for _, label in examples]),
        epochs,
    )

    margins = _predict_span_margins(
        network, [span_excerpts[i] for i in np.flatnonzero(is_holdout)]
    )
    calibration = Platt.fit(margins, labels[is_holdout])
    if len(set(zip(labels, is_holdout, strict=True))) < 4:
        return SecretModel(network, calibration, dict.fromkeys(LEARNED_KINDS, np.inf))
    is_secret = labels[is_holdout] == 1
    positive_probs = calibration(margins)[is_secret]
    thresholds = {}
    for kind in LEARNED_KINDS:
        kind_probs = positive_probs[kinds[is_holdout][is_secret] == kind]
        thresholds[kind] = recall_threshold(
            kind_probs if len(kind_probs) >= MIN_POSITIVES_PER_KIND else positive_probs,
            recall,
        )
    return SecretModel(network, calibration, thresholds)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``probability`` of each finding.

    Findings are ordered as in ``find_candidates``. Every row is scanned in full, including duplicates and regardless
    of its id. Null and empty texts have no findings. An existing ``secrets`` column is replaced, and empty input
    produces an empty result.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, probability: double>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        findings = [
            spans
            for batch in batched(iter_texts(texts), 256)
            for spans in model.findings(batch)
        ]
        return pa.array(findings, pa.list_(_FINDING_STRUCT))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when a caller filters on the result.
    return docs.withColumn("secrets", scan.asNondeterministic()("text"))
