"""Transliteration of Han characters using a user-supplied dictionary, without a join or a shuffle."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    from_json,
    get,
    lit,
    lower,
    split,
    transform,
    try_element_at,
)

from indexloom.readings import Readings

_ENTRIES_PER_BUCKET = 4


def to_pinyin_tokens(tokens: Column, readings: Readings) -> Column:
    """Replace each token found in the dictionary with its primary reading."""
    primary_readings = {
        character: char_readings[0]
        for character, char_readings in readings.by_character.items()
    }
    return transform(
        tokens,
        lambda token: coalesce(
            _lookup_character(primary_readings, "string", token), token
        ),
    )


def to_pinyin_key(text: Column, readings: Readings) -> Column:
    """Lowercase and transliterate the text into a single key for sorting and grouping."""
    return array_join(to_pinyin_tokens(split(lower(text), ""), readings), "")


def get_token_readings(token: Column, readings: Readings) -> Column:
    """Return all readings of a token, primary first. Fall back to the token itself if it is not in the dictionary."""
    return coalesce(
        _lookup_character(readings.by_character, "array<string>", token), array(token)
    )


def _lookup_character(entries: dict, value_type: str, character: Column) -> Column:
    """Look up a character in a constant lookup table.

    Spark map lookups are linear scans, so the table is an array of small maps bucketed by code
    point. It is embedded in the plan as a single JSON literal, which the optimizer parses once.
    """
    buckets: list[dict] = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[ord(key) % len(buckets)][key] = value
    lookup_table = from_json(
        lit(json.dumps(buckets, ensure_ascii=False)), f"array<map<string,{value_type}>>"
    )
    return try_element_at(
        get(lookup_table, F.ascii(character) % len(buckets)), character
    )
