"""The standard analyzer, and the functions that must use the same token boundaries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    when,
    zip_with,
)

# The first range avoids the script lookup for most characters. The others add ideographs that
# are newer than the JVM's Unicode tables.
HAN = r"[\x{2E80}-\x{323AF}&&[\x{4E00}-\x{9FFF}\x{20000}-\x{2FA1F}\x{30000}-\x{323AF}\p{IsHan}]]"
_WORD_CHARACTER = rf"[[^ {HAN}]&&[\p{{L}}\p{{N}}\p{{M}}_]]"
_JOINER = "['’.]"
# The first alternative is only a fast path for plain words. Possessive quantifiers keep matching
# linear and prevent stack overflows, regardless of token length.
_TOKEN = f"[a-z]++(?= )|{HAN}|{_WORD_CHARACTER}++(?:{_JOINER}{_WORD_CHARACTER}++)*+"

# Zero-width characters that delimit a highlighted match.
MARK_START = "\N{ZERO WIDTH SPACE}"
MARK_END = "\N{ZERO WIDTH NON-JOINER}"


def tokens(text: Column) -> Column:
    """Split text into lowercased words and single Han characters. One apostrophe or period does not split a word."""
    return regexp_extract_all(lower(text), lit(_TOKEN), 0)


def tokenize_all(*texts: Column) -> Column:
    """Tokenize several text columns, in order, into one array. Nulls are skipped, and no token spans two columns."""
    return tokens(concat_ws(" ", *texts))


def extract_han_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit(HAN), 0)


def highlight_terms(text: Column, terms: Column) -> Column:
    """Wrap each whole token found in the `terms` array in highlight markers, preserving the original case."""
    segment_pattern = lit(f"{_TOKEN}|[^{_WORD_CHARACTER}{HAN}]++")

    def highlight_segment(original: Column, lowercased: Column) -> Column:
        highlighted = concat(lit(MARK_START), original, lit(MARK_END))
        return when(array_contains(terms, lowercased), highlighted).otherwise(original)

    # Lowercasing is context-sensitive, so lowercase the whole text, as the analyzer does, and split it the same way.
    segments = zip_with(
        regexp_extract_all(text, segment_pattern, 0),
        regexp_extract_all(lower(text), segment_pattern, 0),
        highlight_segment,
    )
    return array_join(segments, "")


def split_passages(text: Column, length: int) -> Column:
    """Split text into passages of about `length` characters without splitting any token."""
    passage_pattern = rf"(?s)\S.{{0,{length - 1}}}+[{_WORD_CHARACTER}{_JOINER}]*+"
    return regexp_extract_all(text, lit(passage_pattern), 0)
