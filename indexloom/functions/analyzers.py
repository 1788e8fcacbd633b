"""Analyzers available for TEXT fields."""

from pyspark.sql import Column
from pyspark.sql.functions import lower

from indexloom.functions.pinyin import to_pinyin_key, to_pinyin_tokens
from indexloom.functions.text import tokens
from indexloom.readings import Readings
from indexloom.spec import Analyzer, MappingError


def analyze(
    text: Column, analyzer: Analyzer, readings: Readings | None = None
) -> Column:
    """Apply an analyzer, returning a single value for RAW_LOWER and PINYIN_RAW, or an array of tokens otherwise."""
    if analyzer.needs_readings and readings is None:
        raise MappingError(f"the analyzer {analyzer} needs a dictionary of readings")
    match analyzer:
        case Analyzer.RAW_LOWER:
            return lower(text)
        case Analyzer.PINYIN_RAW:
            return to_pinyin_key(text, readings)
        case Analyzer.PINYIN:
            return to_pinyin_tokens(tokens(text), readings)
        case _:
            return tokens(text)
