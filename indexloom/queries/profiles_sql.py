"""DuckDB reference queries for `profiles`, including the exact values to check its estimates against."""

from indexloom.queries.listings_sql import (
    CHANGES,
    TEXT_COLUMNS,
    TYPED_COLUMNS,
    doc_id,
    is_invalid,
    epoch_millis,
)

FIELD_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count(*) - count({name}) AS n_null, count(*) FILTER ({name} = '') AS n_empty,
               count(*) FILTER ({is_invalid(name) if name in TYPED_COLUMNS else "false"}) AS n_bad,
               count(DISTINCT {name}) AS n_distinct, max(strlen({name}))::INTEGER AS max_bytes
        FROM source_records"""
    for name in TEXT_COLUMNS
)

MISSING_CHARACTERS = r"""
SELECT ch, count(*) AS n_occurrences, count(DISTINCT pos) AS n_records, min(pos) AS first_pos
FROM (SELECT pos, unnest(regexp_extract_all(concat(item_name, shop.address.city), '\p{Han}')) AS ch FROM source_records)
ANTI JOIN char_readings USING (ch) GROUP BY ch"""

EXACT_CARDINALITIES = " UNION ALL ".join(
    f"""SELECT '{path}' AS field_name, count(value) AS n_values, count(DISTINCT value) AS n_distinct
        FROM (SELECT {"unnest(tags)" if path == "tags" else path} AS value FROM source_records)"""
    for path in (
        "record_id",
        "item_name",
        "title",
        "brand",
        "category",
        "tags",
        "shop.address.zip",
    )
)

EXACT_CHANGES_PER_DOCUMENT = f"""
SELECT {doc_id("record_id")} AS doc_id, count(*) AS n_changes FROM change_log WHERE record_id IS NOT NULL
GROUP BY ALL"""

EXACT_DAILY_LAGS = f"""
WITH {CHANGES} SELECT arrived_at::DATE AS day, list_sort(list({epoch_millis("arrived_at")} - version_ms)) AS lags FROM writes
GROUP BY ALL"""

EXACT_DAILY_DISTINCT_COUNTS = f"""
WITH {CHANGES}, touched AS (SELECT DISTINCT arrived_at::DATE AS day, record_id FROM changes)
SELECT days.day, count(DISTINCT record_id) FILTER (touched.day = days.day) AS n_day,
       count(DISTINCT record_id) FILTER (touched.day > days.day - 7) AS n_week, count(DISTINCT record_id) AS n_so_far
FROM (SELECT DISTINCT day FROM touched) days JOIN touched ON touched.day <= days.day GROUP BY ALL"""
