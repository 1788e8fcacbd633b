"""User-supplied transliteration dictionary that maps Han characters to romanized readings."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

# Exceeds the number of Han characters in Unicode, so dictionary size is bounded regardless of data volume.
MAX_CHARACTERS = 120_000


@dataclass(frozen=True)
class Readings:
    """Readings keyed by character, with the primary reading first."""

    by_character: dict[str, list[str]] = field(repr=False, hash=False)

    @classmethod
    def load(cls, df: DataFrame) -> "Readings":
        """Load from a DataFrame of `ch`, `latin` and optional `other_readings`, with one row per character."""
        alternates_col = (
            col("other_readings") if "other_readings" in df.columns else lit(None)
        )
        rows = df.select("ch", "latin", alternates_col).take(MAX_CHARACTERS + 1)
        if len(rows) > MAX_CHARACTERS:
            raise ValueError(
                f"a dictionary of readings holds at most {MAX_CHARACTERS} characters"
            )
        for character, primary, _ in rows:
            if len(character or "") != 1 or primary is None:
                raise ValueError(
                    f"a dictionary entry needs one character and its reading, not {character!r}: {primary!r}"
                )
        by_character = {
            character: [
                reading
                for reading in dict.fromkeys([primary, *(alternates or [])])
                if reading is not None
            ]
            for character, primary, alternates in rows
        }
        if len(by_character) < len(rows):
            raise ValueError("a dictionary of readings must list each character once")
        return cls(by_character)
