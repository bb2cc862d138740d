"""Column expressions for free text: title normalization, tokenization and id extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_title(text: Column | str) -> Column:
    """Lowercase the text, collapse runs of ASCII whitespace to one space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def tokenize_title(text: Column | str) -> Column:
    """Split text into lowercase alphabetic tokens, in order. Null yields an empty array."""
    word_pattern = F.lit(r"[\p{L}\p{M}]+")
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), word_pattern, 0)


def extract_id_tokens(text: Column | str) -> Column:
    """Extract distinct id-like tokens: maximal runs of ASCII letters, digits and hyphens."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[A-Za-z0-9-]+"), 0))
