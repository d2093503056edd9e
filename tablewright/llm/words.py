"""Splitting texts into words with built-in functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

# Once A-Z are lower-cased, every ASCII character but a letter or digit separates words.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z and nothing else, so that the result depends on no locale or Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def tokenize_words(text: Column | str) -> Column:
    """The lower-cased words of a text, without ASCII punctuation. A null has none."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0
    )
