"""Tokenisers and character counts as regular-expression built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review tokens, matched on lower-cased text: one punctuation mark, or a word of ASCII
# letters, digits, '_' or '-' with an optional '#'/'@' prefix and an optional apostrophe
# suffix of one to three letters ("don't", "we're").
REVIEW_TOKEN_PATTERN = r"""[.,!?;"]|[#@]?[a-z0-9_-]+(?:'[a-z]{1,3})?"""

# A white-space word: a maximal run of characters that are neither Unicode White_Space
# nor the separators U+001C..U+001F. U+200B (zero-width space) is not white space.
WHITESPACE_WORD_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_tokens(text: Column | str) -> Column:
    """Array of review tokens of the lower-cased text, in text order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(REVIEW_TOKEN_PATTERN), F.lit(0))


def whitespace_words(text: Column | str) -> Column:
    """Array of lower-cased white-space-separated words, punctuation attached, in text order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WHITESPACE_WORD_PATTERN), F.lit(0))


def char_count(text: Column | str, char: str) -> Column:
    """Occurrences of a single character in the text, as bigint."""
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(char), F.lit("")))).cast("bigint")
