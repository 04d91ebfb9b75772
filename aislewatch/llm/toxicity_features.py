"""Dense feature extraction for the toxicity classifier."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np

from aislewatch.llm.characters import count_characters

# Common English abusive terms by category. The lexicon learned from labels covers other languages and local slang.
SEED_LEXICONS = {
    "insult": frozenset(
        b"clown creep dumb fool freak idiot idiots imbecile jerk loser losers moron morons scum stupid".split()
    ),
    "contempt": frozenset(
        b"disgusting filth garbage hate pathetic trash ugly useless vermin vile worthless".split()
    ),
    "profanity": frozenset(
        b"ass asshole bastard bitch bullshit crap damn fuck fucking piss shit".split()
    ),
    "threat": frozenset(
        b"choke destroy hurt kill murder punch shoot stab strangle".split()
    ),
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    b"you your yours yourself u ur du dich dir dein deine tu toi vous votre usted ustedes".split()
)

PROXIMITY_WINDOW_WORDS = 4
STEM_BYTES = 5
STEM_MARKER = b"-"

# Minimum log-likelihood ratio for a learned term to count as strong. About 1 in 10,000 terms reaches it by chance.
STRONG_LOG_LIKELIHOOD_RATIO = 9.0

FEATURE_NAMES = (
    "words",
    *(f"{category}_density" for category in SEED_LEXICONS),
    "abuse_density",
    "abuse_terms",
    *(
        f"{unit}_{name}"
        for unit in ("word", "stem")
        for name in ("density", "strong_density", "strong_terms", "risk")
    ),
    "second_person_density",
    "aimed_abuse_density",
    "second_person_proximity",
    "capital_share",
    "exclamation_rate",
    "punctuation_rate",
    "symbol_rate",
    "substitution_rate",
    "spaced_out_rate",
    "stretch_rate",
)

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
_UNICODE_SEPARATOR_PATTERN = re.compile(
    r"[\xa0¡«»¿\N{EN QUAD}-\N{HAIR SPACE}\N{HYPHEN}-\N{NARROW NO-BREAK SPACE}]"
)
_INVISIBLE_CHAR_PATTERN = re.compile(
    r"[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{WORD JOINER}]"
)
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!*", b"oieastasiu")
_LEETSPEAK_PATTERN = re.compile(
    rb"[013457@$!*](?:(?<=[a-z].)[013457@$!*]?(?=[a-z])|(?<= [^!*@])(?=[a-z][a-z0-9]{2}))"
)
_SPACED_LETTERS_PATTERN = re.compile(rb" [a-z]([ ._-])[a-z](?:\1[a-z]){2,}\b")
_ALL_SEED_TERMS = frozenset().union(*SEED_LEXICONS.values())


class TermStats(NamedTuple):
    """A learned term's estimated P(toxic | term) (``risk``) and its log-likelihood ratio (``evidence``)."""

    risk: float
    evidence: float


def normalize_and_tokenize(text: str) -> tuple[list[bytes], tuple[int, int, int]]:
    """Return lowercased, deobfuscated words, plus counts of substitutions, spaced-out words and repeated letters."""
    text, n_invisible = text.lower(), 0
    if not text.isascii():
        text, n_invisible = _INVISIBLE_CHAR_PATTERN.subn(
            "", _UNICODE_SEPARATOR_PATTERN.sub(" ", text)
        )
    data, n_leetspeak = _LEETSPEAK_PATTERN.subn(
        lambda match: match[0].translate(_LEETSPEAK_TABLE), b" " + text.encode()
    )
    data, n_spaced_out = _SPACED_LETTERS_PATTERN.subn(
        lambda match: b" " + match[0][1::2], data
    )
    codes = np.frombuffer(data.translate(_NORMALIZATION_TABLE), np.uint8)
    repeat_indices = (
        np.flatnonzero(
            (codes[2:] == codes[1:-1])
            & (codes[2:] == codes[:-2])
            & (codes[2:] - ord("a") < 26)
        )
        + 2
    )
    if len(repeat_indices):
        codes = np.delete(codes, np.concatenate([repeat_indices - 1, repeat_indices]))
    return codes.tobytes().split(), (
        n_leetspeak + n_invisible,
        n_spaced_out,
        len(repeat_indices),
    )


def extract_stems(words: Iterable[bytes]) -> list[bytes]:
    """Return the prefix of each word of at least ``STEM_BYTES`` bytes, with a marker to distinguish it from a word."""
    return [
        word[:STEM_BYTES] + STEM_MARKER for word in words if len(word) >= STEM_BYTES
    ]


def extract_toxicity_features(
    text: str, lexicon: Mapping[bytes, TermStats]
) -> list[float]:
    """Return the feature vector of the full text in ``FEATURE_NAMES`` order. Empty text gives all zeros."""
    words, obfuscation_counts = normalize_and_tokenize(text)
    counts, n_words = Counter(words), len(words) or 1
    seed_matches = {word for word in _ALL_SEED_TERMS if word in counts}
    pronouns = {word for word in SECOND_PERSON if word in counts}
    learned_words, learned_stems = (
        Counter(filter(lexicon.__contains__, terms))
        for terms in (words, extract_stems(words))
    )
    abusive_words = seed_matches | {
        word
        for word in learned_words
        if lexicon[word].evidence >= STRONG_LOG_LIKELIHOOD_RATIO
    }
    n_targeted, proximity = _pronoun_proximity_features(words, abusive_words, pronouns)
    char_counts = count_characters(text)
    return [
        len(words),
        *(
            sum(counts[word] for word in seed_matches & seeds) / n_words
            for seeds in (*SEED_LEXICONS.values(), _ALL_SEED_TERMS)
        ),
        len(seed_matches),
        *_learned_lexicon_features(learned_words, lexicon, n_words),
        *_learned_lexicon_features(learned_stems, lexicon, n_words),
        sum(counts[word] for word in pronouns) / n_words,
        n_targeted / n_words,
        proximity,
        char_counts.capitals / (char_counts.letters or 1),
        *(
            count / n_words
            for count in (
                char_counts.exclamations,
                char_counts.punctuation,
                char_counts.symbols,
            )
        ),
        *(count / n_words for count in obfuscation_counts),
    ]


def _learned_lexicon_features(
    term_counts: Mapping[bytes, int], lexicon: Mapping[bytes, TermStats], n_words: int
) -> list[float]:
    strong_counts = [
        count
        for term, count in term_counts.items()
        if lexicon[term].evidence >= STRONG_LOG_LIKELIHOOD_RATIO
    ]
    max_risk = max((lexicon[term].risk for term in term_counts), default=0.0)
    return [
        sum(term_counts.values()) / n_words,
        sum(strong_counts) / n_words,
        len(strong_counts),
        max_risk,
    ]


def _pronoun_proximity_features(
    words: list[bytes], abusive_words: set[bytes], pronouns: set[bytes]
) -> tuple[int, float]:
    """Return the count of abusive words near a second-person pronoun, and the inverse minimum distance to one."""
    if not abusive_words or not pronouns:
        return 0, 0.0
    abuse_positions = np.array(
        [i for i, word in enumerate(words) if word in abusive_words]
    )
    pronoun_positions = np.array(
        [-np.inf, *(i for i, word in enumerate(words) if word in pronouns), np.inf]
    )
    next_indices = np.searchsorted(pronoun_positions, abuse_positions)
    distances = np.minimum(
        pronoun_positions[next_indices] - abuse_positions,
        abuse_positions - pronoun_positions[next_indices - 1],
    )
    return int((distances <= PROXIMITY_WINDOW_WORDS).sum()), 1 / max(
        distances.min(), 1.0
    )
