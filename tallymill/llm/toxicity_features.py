"""Dense feature extraction for the toxicity classifier."""

import re
import string
from collections.abc import Mapping
from itertools import compress, count
from operator import itemgetter
from zlib import crc32

FEATURES = (
    "strong_word_density",
    "strong_words",
    "weak_word_density",
    "strong_stem_density",
    "weak_stem_density",
    "second_strongest_term",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)
# Minimum strengths for a term to count as a weak or a strong toxicity signal.
WEAK, STRONG = 0.4, 0.7

_STEM_BYTES = 5
_PROXIMITY_WINDOW = 4
_PUNCTUATION = string.punctuation.encode()
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
# Second-person pronouns of English, French, German and Spanish.
_SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu toi vous du dich dir dein tú usted ustedes".encode().split()
)
# Leetspeak digits and symbols inside a word, and their mapping back to letters.
_LEETSPEAK_PATTERN = re.compile(rb"[013457@$*](?<=[a-z].)[013457@$*]{0,2}(?=[a-z])")
_LEETSPEAK_TO_LETTERS = bytes.maketrans(b"013457@$", b"oieastas")

_stem = itemgetter(slice(_STEM_BYTES))


def _normalize_words(text: bytes) -> tuple[list[bytes], int]:
    """Return lower-cased words with leetspeak decoded and punctuation removed, and the obfuscation count."""
    lowered = (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )
    normalized, n_obfuscations = _LEETSPEAK_PATTERN.subn(
        lambda m: m[0].translate(_LEETSPEAK_TO_LETTERS, b"*"), lowered
    )
    return normalized.translate(_PUNCTUATION_TO_SPACE).split(), n_obfuscations


def terms_in_context(
    text: bytes,
) -> tuple[list[bytes], list[int], list[bytes], list[int]]:
    """Return the distinct words and a hash of the word preceding each, followed by the same for stems."""
    words, _ = _normalize_words(text)
    prev_word_hashes = [0, *map(crc32, words)]
    word_contexts = dict(zip(words, prev_word_hashes))
    stem_contexts = dict(zip(map(_stem, words), prev_word_hashes))
    return (
        list(word_contexts),
        list(word_contexts.values()),
        list(stem_contexts),
        list(stem_contexts.values()),
    )


def text_features(
    text: bytes,
    word_lexicon: Mapping[bytes, float],
    stem_lexicon: Mapping[bytes, float],
) -> list[float]:
    """Compute the feature vector in ``FEATURES`` order, given the lexicon's word and stem strengths."""
    words, n_obfuscations = _normalize_words(text)
    n_words = max(len(words), 1)
    n_bytes = max(len(text), 1)
    match_indices = list(compress(count(), map(word_lexicon.__contains__, words)))
    strong_indices = [i for i in match_indices if word_lexicon[words[i]] >= STRONG]
    stem_strengths = list(filter(None, map(stem_lexicon.get, map(_stem, words))))
    word_strengths = sorted(
        [0.0, 0.0, *(word_lexicon[word] for word in {words[i] for i in match_indices})]
    )
    context_windows = (
        words[max(i - _PROXIMITY_WINDOW, 0) : i + _PROXIMITY_WINDOW + 1]
        for i in strong_indices
    )
    return [
        len(strong_indices) / n_words,
        len({words[i] for i in strong_indices}),
        len(match_indices) / n_words,
        sum(strength >= STRONG for strength in stem_strengths) / n_words,
        len(stem_strengths) / n_words,
        word_strengths[-2],
        sum(map(_SECOND_PERSON.__contains__, words)) / n_words,
        sum(not _SECOND_PERSON.isdisjoint(window) for window in context_windows)
        / max(len(strong_indices), 1),
        (len(text) - len(text.translate(None, _CAPITALS))) / n_bytes,
        (text.count(b"!") + text.count(b"?")) / n_words,
        (len(text) - len(text.translate(None, _PUNCTUATION))) / n_bytes,
        n_obfuscations / n_words,
    ]
