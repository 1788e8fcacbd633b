"""Column functions for plain text. A word is a maximal run of characters other than ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def count_ascii(text: Column, character_class: str) -> Column:
    """Count the characters in `text` that match an ASCII-only regex character class."""
    return octet_length(text) - octet_length(regexp_replace(text, character_class, ""))


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for each array element."""
    return transform(array(value), lambda x: func(x))[0]
