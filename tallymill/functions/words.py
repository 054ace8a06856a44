"""Text tokenization and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# Delimiters and stop words used when no override file is provided.
DEFAULT_DELIMITERS = " \t,.;?!-_:[]@(){}*/"
DEFAULT_STOP_WORDS = (
    "the",
    "a",
    "an",
    "and",
    "of",
    "to",
    "in",
    "am",
    "is",
    "are",
    "at",
    "not",
)

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def tokens(text: Column, delimiters: str) -> Column:
    """Split ``text`` into non-empty tokens on line breaks and the literal characters in ``delimiters``."""
    escaped = "".join(
        rf"\x{{{ord(char):x}}}" for char in sorted(set(delimiters + "\r\n"))
    )
    return regexp_extract_all(text, lit(f"[^{escaped}]+"), 0)


def normalize_title(text: Column, delimiters: str, separator: str = " ") -> Column:
    """Lowercase the tokens of ``text`` and join them with ``separator``, keeping stop words."""
    return array_join(transform(tokens(text, delimiters), lower), separator)


def trim_word(word: Column) -> Column:
    """Strip leading and trailing spaces and control characters (U+0000 to U+0020) from ``word``."""
    return btrim(word, lit(_SPACE_AND_CONTROLS))
