"""DuckDB SQL equivalents of the `syncing` queries."""

from indexloom.queries.listings_sql import (
    CHANGES,
    FIRST_INVALID_VALUE_REASON,
    doc_id,
    index_after,
    epoch_millis,
)

_CALLS = f"""
    calls AS (SELECT DISTINCT * FROM sync_calls),
    removals AS (
        SELECT call_id, call_type, place, record_id, {doc_id("record_id")} AS doc_id FROM (
            SELECT call_id, call_type, 1 AS place, record_id FROM calls WHERE call_type = 'delete'
            UNION ALL SELECT call_id, call_type, generate_subscripts(record_ids, 1), unnest(record_ids)
            FROM calls WHERE call_type = 'batch_delete'
        )
    ),
    call_writes AS (
        SELECT doc_id, version_ms, NULL AS call_id, NULL AS pos FROM index_docs
        UNION ALL SELECT doc_id, {epoch_millis("called_at")}, call_id, pos
        FROM calls JOIN (
            SELECT lookup_id, pos, {doc_id("record_id")} AS doc_id FROM source_records
            WHERE record_id IS NOT NULL AND {FIRST_INVALID_VALUE_REASON} IS NULL
        ) USING (lookup_id) WHERE call_type = 'index'
    )"""
_QUALIFY_LATEST_VERSION = "QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version_ms DESC, call_id NULLS FIRST, pos) = 1"

# Replay each document's changes sequentially, as the index applies them.
_REPLAY = f"""
    {CHANGES},
    numbered AS MATERIALIZED (
        SELECT doc_id, seq, op, version_ms, row_number() OVER (PARTITION BY doc_id ORDER BY seq) AS step FROM changes
    ),
    states(doc_id, step, version) AS (
        SELECT doc_id, 0::BIGINT, index_docs.version_ms FROM numbered LEFT JOIN index_docs USING (doc_id) WHERE step = 1
        UNION ALL
        SELECT n.doc_id, n.step, CASE WHEN n.op = 'index' THEN greatest(s.version, n.version_ms) END
        FROM states s JOIN numbered n ON n.doc_id = s.doc_id AND n.step = s.step + 1
    ),
    outcomes AS (
        SELECT n.seq, s.version AS version_before, CASE
            WHEN n.op = 'delete' THEN CASE WHEN s.version IS NULL THEN 'not_found' ELSE 'deleted' END
            WHEN s.version IS NULL THEN 'created'
            WHEN n.version_ms > s.version THEN 'updated'
            ELSE 'stale_version' END AS outcome
        FROM states s JOIN numbered n ON n.doc_id = s.doc_id AND n.step = s.step + 1
    )"""

REQUESTED_RECORDS = """
SELECT lookup_id, pos, record_id, title, pos IS NOT NULL AS found, n_calls FROM (
    SELECT lookup_id, count(DISTINCT call_id) AS n_calls FROM sync_calls
    WHERE call_type = 'index' AND lookup_id IS NOT NULL GROUP BY ALL
) LEFT JOIN source_records USING (lookup_id)"""

INDEX_AFTER_LOOKUPS = (
    f"WITH {_CALLS} SELECT * FROM call_writes {_QUALIFY_LATEST_VERSION}"
)

INDEX_AFTER_DELETES = f"""
WITH {_CALLS} SELECT * FROM index_docs ANTI JOIN (FROM removals WHERE call_type = 'delete') USING (doc_id)"""

BATCH_OUTCOMES = f"""
WITH {_CALLS}, elements AS (
    SELECT *, doc_id IN (SELECT doc_id FROM index_docs)
        AND row_number() OVER (PARTITION BY doc_id ORDER BY call_id, place) = 1 AS removes
    FROM removals WHERE call_type = 'batch_delete'
)
SELECT call_id, count(place) AS n_ids, count(place) FILTER (doc_id IS NULL) AS n_null,
       count(*) FILTER (removes) AS n_deleted,
       count(doc_id) FILTER (NOT removes) AS n_not_found
FROM calls LEFT JOIN elements USING (call_id) WHERE calls.call_type = 'batch_delete' GROUP BY call_id"""

INDEX_AFTER_CALLS = f"""
WITH {_CALLS} SELECT * FROM call_writes w
WHERE NOT EXISTS (SELECT 1 FROM removals r WHERE r.doc_id = w.doc_id AND (w.call_id IS NULL OR r.call_id > w.call_id))
{_QUALIFY_LATEST_VERSION}"""

INDEX_AFTER_WRITES = f"WITH {CHANGES} SELECT * FROM {index_after('writes')}"

INDEX_AFTER_CHANGES = f"WITH {CHANGES} SELECT * FROM {index_after('changes')}"

CHANGE_OUTCOMES = f"""
WITH RECURSIVE {_REPLAY}
SELECT seq, {doc_id("record_id")} AS doc_id, version_before,
       CASE WHEN outcome IS NOT NULL THEN outcome
            WHEN record_id IS NULL THEN 'null_id'
            WHEN op = 'index' THEN 'incomplete'
            ELSE 'unknown_op' END AS outcome
FROM (SELECT DISTINCT * FROM change_log) LEFT JOIN outcomes USING (seq)"""

DOCUMENT_HISTORY = f"""
WITH RECURSIVE {_REPLAY}, effective AS (
    SELECT doc_id, version_ms, seq, arrived_at, op FROM changes JOIN outcomes USING (seq)
    WHERE outcome IN ('created', 'updated', 'deleted')
    UNION ALL SELECT doc_id, version_ms, NULL, NULL, 'index' FROM index_docs
)
SELECT doc_id, count(*) FILTER (op = 'index') OVER in_order AS state_no, version_ms, seq AS from_seq,
       arrived_at AS valid_from,
       lead(seq) OVER in_order AS to_seq, lead(arrived_at) OVER in_order AS valid_to, lead(op) OVER in_order AS ended_by
FROM effective WINDOW in_order AS (PARTITION BY doc_id ORDER BY seq NULLS FIRST) QUALIFY op = 'index'"""

COMPACTED_LOG = f"""
WITH {CHANGES}
SELECT seq, doc_id, 'index' AS op, version_ms, source_json AS payload
FROM {index_after("changes", "(FROM index_docs LIMIT 0)")}
UNION ALL SELECT max(seq), doc_id, 'delete', NULL, NULL FROM changes WHERE op = 'delete' GROUP BY doc_id"""

CHANGE_REQUESTS = f"""
SELECT doc_id, op AS action, version_ms, translate(payload, chr(10) || chr(13), '  ') AS source_json
FROM ({COMPACTED_LOG})"""

LOOKUP_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT lookup_id, record_id FROM source_records WHERE lookup_id IS NOT NULL AND record_id IS NOT NULL
),
links AS MATERIALIZED (SELECT DISTINCT a.lookup_id AS a, b.lookup_id AS b FROM pairs a JOIN pairs b USING (record_id)),
reached(lookup_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT b, origin FROM reached JOIN links ON a = lookup_id
),
members AS (SELECT lookup_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT lookup_id, group_id, n_lookups, n_records FROM members JOIN (
    SELECT group_id, count(DISTINCT lookup_id) AS n_lookups, count(DISTINCT record_id) AS n_records
    FROM members JOIN pairs USING (lookup_id) GROUP BY ALL
) USING (group_id)"""

_ITEM_COUNTS = ", ".join(
    f"count(*) FILTER (outcome = '{outcome}') AS n_{outcome}"
    for outcome in ("created", "updated", "stale", "rejected", "deleted", "not_found")
)

CALL_OUTCOMES = f"""
WITH {_CALLS},
items AS (
    SELECT call_id, pos AS place, {doc_id("source.record_id")} AS doc_id, {epoch_millis("called_at")} AS version_ms,
           source.record_id IS NULL OR {FIRST_INVALID_VALUE_REASON} IS NOT NULL AS is_rejected
    FROM calls JOIN source_records source USING (lookup_id) WHERE call_type = 'index'
    UNION ALL SELECT call_id, place, doc_id, NULL, doc_id IS NULL FROM removals
    UNION ALL SELECT NULL, NULL, doc_id, version_ms, false FROM index_docs
),
lives AS (
    SELECT *, count(*) FILTER (version_ms IS NULL) OVER (
        PARTITION BY doc_id ORDER BY call_id NULLS FIRST, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS life FROM items WHERE NOT is_rejected
),
outcomes AS (
    SELECT call_id, CASE
        WHEN version_ms IS NULL THEN if(held IS NULL, 'not_found', 'deleted')
        WHEN held IS NULL THEN 'created' WHEN version_ms > held THEN 'updated' ELSE 'stale' END AS outcome
    FROM (SELECT *, max(version_ms) OVER (
        PARTITION BY doc_id, life ORDER BY call_id NULLS FIRST, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS held FROM lives)
    UNION ALL SELECT call_id, 'rejected' FROM items WHERE is_rejected
)
SELECT call_id, called_at, call_type, {_ITEM_COUNTS}, CASE
    WHEN count(outcome) = 0 THEN if(call_type = 'index', 'unknown_id', 'no_op')
    WHEN n_stale + n_rejected > 0 THEN 'failed' ELSE 'ok' END AS status
FROM calls LEFT JOIN outcomes USING (call_id) GROUP BY call_id, called_at, call_type"""
