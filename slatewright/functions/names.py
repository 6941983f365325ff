"""Normalize player names into a join key that matches across spelling variants."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hangul syllables decompose algorithmically into a leading, a vowel and an optional trailing jamo.
_HANGUL = range(0xAC00, 0xD7A4)
_LEADING_JAMO = "".join(map(chr, range(0x1100, 0x1113)))
_VOWEL_JAMO = "".join(map(chr, range(0x1161, 0x1176)))
_TRAILING_JAMO = "".join(map(chr, range(0x11A8, 0x11C3)))
# Ranges where one letter can decompose into several: Indic scripts, and Hangul and above.
_MULTI_LETTER_CANDIDATES = r"[\x{900}-\x{1BFF}\x{AC00}-\x{10FFFF}]"
# No character beyond the first three Unicode planes has a decomposition.
_DECOMPOSABLE = range(0x80, 0x30000)


def strip_accents(text: Column) -> Column:
    """Decompose text in any script to Unicode NFD and drop non-spacing marks.

    Letters without a decomposition, such as ø and ł, are unchanged. Spark has no normalization
    function, so this uses lookup tables built from `unicodedata`.
    """
    single_char_map, _ = _build_decomposition_maps()
    letters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    decomposed = F.when(
        text.rlike(_MULTI_LETTER_CANDIDATES),
        F.array_join(F.transform(letters, _decompose_letter), ""),
    ).otherwise(text)
    translated = F.translate(
        decomposed, "".join(single_char_map), "".join(single_char_map.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(F.regexp_replace(translated, r"\p{Mn}", ""))


def name_key(name: Column) -> Column:
    """Build a join key from the first two space-separated tokens of a name.

    Strips accents from both tokens and periods from the first: `A.J. Núñez Jr.` becomes
    `AJ Nunez`. Case is preserved, and a single-token name gives a single-token key.
    """
    tokens = F.substring_index(name, " ", 2)
    without_periods = F.regexp_replace(tokens, r"\G([^ .]*+)\.", "$1")
    return strip_accents(
        F.when(tokens.contains("."), without_periods).otherwise(tokens)
    )


@cache
def _build_decomposition_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Map composed characters to base letters, split into single- and multi-character results."""
    single_char_map, multi_char_map = {}, {}
    for letter in filter(unicodedata.decomposition, map(chr, _DECOMPOSABLE)):
        decomposed = unicodedata.normalize("NFD", letter)
        base = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        if base and base != letter:
            (single_char_map if len(base) == 1 else multi_char_map)[letter] = base
    return single_char_map, multi_char_map


def _decompose_letter(letter: Column) -> Column:
    _, multi_char_map = _build_decomposition_maps()
    lookup = F.str_to_map(
        F.lit(",".join(f"{char}:{base}" for char, base in multi_char_map.items()))
    )
    syllable_idx = F.ascii(letter) - _HANGUL.start
    n_trailing = len(_TRAILING_JAMO) + 1
    jamo_pairs = F.lit(
        "".join(lead + vowel for lead in _LEADING_JAMO for vowel in _VOWEL_JAMO)
    )
    jamo = F.concat(
        F.substring(jamo_pairs, (syllable_idx / n_trailing).cast("int") * 2 + 1, 2),
        F.trim(
            F.substring(F.lit(" " + _TRAILING_JAMO), syllable_idx % n_trailing + 1, 1)
        ),
    )
    is_syllable = syllable_idx.between(0, len(_HANGUL) - 1)
    return F.coalesce(
        F.when(is_syllable, jamo), F.try_element_at(lookup, letter), letter
    )
