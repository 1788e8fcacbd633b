"""DuckDB reference queries for `maintenance`."""

from indexloom.queries.listings_sql import (
    CHANGES,
    DOCUMENTS,
    READINGS,
    TEXT_COLUMNS,
    index_after,
    epoch_millis,
    join_with_spaces,
    tokens,
    transliterated,
    rebuild_ctes,
)

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM d.{name} THEN '{name}' END"
    for name in TEXT_COLUMNS[1:]
)

DRIFTED_DOCUMENTS = f"""
WITH {rebuild_ctes()}, {DOCUMENTS}
SELECT doc_id, CASE WHEN version_ms IS NULL THEN 'missing' WHEN pos IS NULL THEN 'orphan' ELSE 'changed' END AS status,
       pos, version_ms,
       CASE WHEN status = 'changed' THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields
FROM winners w FULL JOIN documents d USING (doc_id) WHERE changed_fields IS DISTINCT FROM ''"""

REPAIR_ACTIONS = f"""
WITH {rebuild_ctes()}, actions AS (
    SELECT doc_id, pos, version_ms AS stored, coalesce({epoch_millis("updated_at")}, 0) AS edited, CASE
        WHEN stored IS NULL THEN 'inserted' WHEN pos IS NOT NULL AND edited > stored THEN 'updated'
        WHEN doc_id IN (SELECT doc_id FROM records) THEN 'kept' ELSE 'deleted' END AS action
    FROM winners FULL JOIN index_docs USING (doc_id)
)
SELECT doc_id, action, CASE action WHEN 'kept' THEN stored WHEN 'deleted' THEN NULL ELSE edited END AS version_ms,
       CASE WHEN action IN ('inserted', 'updated') THEN pos END AS pos
FROM actions"""

REMAPPED_DOCUMENTS = f"""
WITH {DOCUMENTS}
SELECT doc_id, version_ms, TRY_CAST(sort_no AS INTEGER) AS sort_no,
       {join_with_spaces(transliterated(tokens("title")))} AS title_pinyin
FROM documents, {READINGS}
WHERE body IS NOT NULL
  AND (sort_no IS NULL OR regexp_full_match(sort_no, '[+-]?[0-9]+') AND TRY_CAST(sort_no AS INTEGER) IS NOT NULL)"""

ROLLED_BACK_CHANGES = f"""
WITH {CHANGES}, first_week AS (FROM changes WHERE arrived_at < TIMESTAMP '2024-03-08 00:00:00')
SELECT doc_id,
       CASE WHEN past.version_ms IS NULL THEN 'removed'
            WHEN now.version_ms IS NULL THEN 'revived'
            ELSE 'reverted' END AS effect,
       now.version_ms AS current_version, past.version_ms AS restored_version
FROM {index_after("changes")} now FULL JOIN {index_after("first_week")} past USING (doc_id)
WHERE now.version_ms IS DISTINCT FROM past.version_ms OR now.source_json IS DISTINCT FROM past.source_json"""
