"""DuckDB SQL for the final results of `streams`. Queries shared with a batch job are in `syncing_sql`."""

from indexloom.queries.hits_sql import VALIDATED_HITS, highlighted_columns
from indexloom.queries.listings_sql import (
    CHANGES,
    FIRST_INVALID_VALUE_REASON,
    index_after,
    is_malformed,
    json_object,
    members,
    epoch_millis,
    typed_value,
)

LATEST_WRITES = (
    f"WITH {CHANGES} SELECT * FROM {index_after('writes', '(FROM index_docs LIMIT 0)')}"
)

DOCUMENTS_PER_CATEGORY = f"""
WITH {CHANGES}
SELECT {json_object("source_json")} ->> '$.category' AS category, count(*) AS n_docs FROM {index_after("changes")}
GROUP BY ALL"""

LATE_WRITES_PER_HOUR = f"""
WITH {CHANGES}, judged AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, {epoch_millis("arrived_at")} - version_ms > 1000 AS is_late,
           EXISTS (
               SELECT 1 FROM writes e WHERE e.record_id = w.record_id AND e.seq < w.seq AND e.version_ms >= w.version_ms
           ) AS is_overtaken
    FROM writes w
)
SELECT hour_start, count(*) AS n_changes, count(*) FILTER (is_late) AS n_late,
       count(*) FILTER (is_overtaken) AS n_overtaken,
       count(*) FILTER (is_late AND NOT is_overtaken) AS n_late_kept
FROM judged GROUP BY ALL"""

REFRESHES = f"""
WITH {CHANGES}
SELECT visible_at, sum(n)::BIGINT AS n_changes, count(*) AS n_docs, count(*) FILTER (last_op = 'delete') AS n_deleted
FROM (
    SELECT date_trunc('second', arrived_at) + INTERVAL 1 SECOND AS visible_at, record_id, count(*) AS n,
           arg_max(op, seq) AS last_op
    FROM changes GROUP BY ALL
) GROUP BY ALL"""

_OUTPUT_COLUMNS = ["listed", "active", "stock", "price"]

PAYLOAD_VALIDATION_RESULTS = f"""
WITH {CHANGES},
parsed AS (SELECT seq, doc_id, body, {members("body")} FROM (SELECT *, {json_object("payload")} AS body FROM writes)),
judged AS (
    SELECT *, CASE WHEN {is_malformed("body")} THEN 'malformed' ELSE coalesce({FIRST_INVALID_VALUE_REASON}, 'ok') END AS status
    FROM parsed
)
SELECT seq, doc_id, status,
       {", ".join(f"CASE WHEN status = 'ok' THEN {typed_value(name)} END AS {name}" for name in _OUTPUT_COLUMNS)}
FROM judged"""

STREAMED_RECORDS = f"""
WITH {VALIDATED_HITS}
SELECT response_id, hit_no, searched_at, doc_id, {highlighted_columns("item_name", "title")} FROM judged
WHERE NOT is_malformed AND failing_field IS NULL"""

PRUNED_JOURNAL = f"""
WITH {CHANGES}
SELECT seq, doc_id, op, if(op = 'index', version_ms, NULL) AS version_ms, if(op = 'index', payload, NULL) AS payload
FROM changes own WHERE NOT EXISTS (
    SELECT 1 FROM changes later WHERE later.doc_id = own.doc_id AND later.seq > own.seq
    AND (later.op = 'delete' OR own.op = 'index' AND later.version_ms > own.version_ms)
)"""
