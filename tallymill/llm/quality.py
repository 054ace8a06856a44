"""Quality filtering: remove lines that fail a rule, then reject documents that lose too many words.

The rules follow those published for C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023).
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import eq

from pyspark.sql import DataFrame

from tallymill.llm.rows import expand_struct
from tallymill.llm.text import coalesce_empty, apply_text_udf

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_MARK = re.compile("[.!?:;]|…|。|！|？|।|؟".encode())
_MENU_SEPARATORS = tuple(
    mark.encode() for mark in ("|", " > ", " » ", " · ", " • ", " / ")
)
# Navigation menu entries, matched against the whole line.
_MENU_ENTRIES = frozenset(
    b"home,menu,search,about,about us,contact,contact us,log in,login,sign in,sign up,next,previous,"
    b"share,read more,back to top,skip to content".split(b",")
)
# Phrases that mark a short line as a legal or technical notice.
_BOILERPLATE_NOTICES = re.compile(
    "all rights reserved|©|copyright [0-9(]|licensed under|released under the|terms of (?:use|service)|"
    "privacy policy|cookie policy|uses? cookies|enable javascript|our newsletter|lorem ipsum".encode()
)
_LINE_RULES = ("punctuation", "navigation", "boilerplate")
_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, lost_share double, "
    + "".join(f"n_{rule}_lines bigint, " for rule in _LINE_RULES)
    + "cleaned_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5
    # Lines with at most this many words are checked for notices and must contain sentence punctuation.
    short_line_words: int = 20
    max_symbols_per_word: float = 0.5
    max_exclamations_per_word: float = 1.0
    max_separators_per_word: float = 0.2
    # Limits consecutive duplicate words, which are typical of filler and keyword stuffing.
    max_echoes_per_word: float = 0.5


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``cleaned_text``, a ``kept`` flag and the underlying quality metrics to ``docs``.

    Metrics on the original text are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words covered by
    a repeated n-gram). ``base_failed`` flags too few words or too much repetition. Cleaning metrics
    are the number of lines removed by each rule and ``lost_share``, the fraction of words removed.
    ``kept`` is true unless ``base_failed`` is set or ``lost_share`` exceeds ``rules.max_lost_share``.

    Null text is treated as empty and fails. Rows are evaluated independently, without a shuffle.
    """
    return expand_struct(
        docs,
        apply_text_udf(
            partial(_evaluate_quality, rules=rules), _RESULT_SCHEMA, coalesce_empty()
        ),
    )


def first_failed_rule(
    line: bytes, line_words: list[bytes], rules: QualityRules
) -> str | None:
    """Return the name of the first rule the line fails, or None if it passes."""
    n_words = len(line_words)
    is_short = n_words <= rules.short_line_words
    n_separators = sum(map(line.count, _MENU_SEPARATORS))
    if n_separators > rules.max_separators_per_word * n_words or (
        is_short and line.strip().lower() in _MENU_ENTRIES
    ):
        return "navigation"
    n_repeats = sum(map(eq, line_words, line_words[1:]))
    if n_repeats > rules.max_echoes_per_word * n_words or (
        is_short and _BOILERPLATE_NOTICES.search(line.lower())
    ):
        return "boilerplate"
    if (
        _count_symbols(line) > rules.max_symbols_per_word * n_words
        or line.count(b"!") + line.count(b"?")
        > rules.max_exclamations_per_word * n_words
        or (is_short and not _SENTENCE_MARK.search(line))
    ):
        return "punctuation"
    return None


def _evaluate_quality(text: bytes, rules: QualityRules) -> tuple:
    words, retained_lines, seen_lines = [], [], set()
    removed_by_rule = dict.fromkeys(_LINE_RULES, 0)
    n_dup_lines = 0
    n_removed_words = 0
    for line in text.split(b"\n"):
        line_words = line.split()
        is_duplicate = line in seen_lines
        if line_words:
            words += line_words
            seen_lines.add(line)
            n_dup_lines += is_duplicate
        if line_words and (
            rule := (
                "boilerplate"
                if is_duplicate
                else first_failed_rule(line, line_words, rules)
            )
        ):
            removed_by_rule[rule] += 1
            n_removed_words += len(line_words)
        else:
            retained_lines.append(line)
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)
    base_failed = len(
        words
    ) < rules.min_words or 100 * n_repeat_words > rules.max_repeat_percent * len(words)
    lost_share = n_removed_words / max(len(words), 1)
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        _count_symbols(text),
        n_dup_lines,
        n_repeat_words,
        base_failed,
        not base_failed and lost_share <= rules.max_lost_share,
        lost_share,
        *removed_by_rule.values(),
        b"\n".join(retained_lines).decode(errors="replace"),
    )


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, _SYMBOLS))


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(zip(*(islice(words, offset, None) for offset in range(ngram_size))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    n_covered = end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + ngram_size - max(start, end)
            end = start + ngram_size
    return n_covered
