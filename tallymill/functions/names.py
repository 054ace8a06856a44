"""Name normalization for matching regardless of case, accents, spacing and punctuation."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, upper

_LATIN_LETTERS = range(0xC0, 0x250)


def _build_accent_map() -> dict[str, str]:
    """Map accented uppercase Latin letters to their base letters using Unicode character names."""
    pattern = re.compile(r"LATIN CAPITAL LETTER (\w) WITH")
    matches = {
        chr(code_point): pattern.match(unicodedata.name(chr(code_point)))
        for code_point in _LATIN_LETTERS
    }
    return {letter: match[1] for letter, match in matches.items() if match}


def normalize_name(name: Column) -> Column:
    """Uppercase ``name`` and strip accents, spaces and punctuation."""
    accent_map = _build_accent_map()
    unaccented = translate(
        upper(name), "".join(accent_map), "".join(accent_map.values())
    )
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")
