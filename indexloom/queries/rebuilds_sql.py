"""DuckDB reference queries for `rebuilds`."""

from indexloom.queries.listings_sql import (
    CHANGES,
    DOCUMENTS,
    READINGS,
    TEXT_COLUMNS,
    TYPED_COLUMNS,
    doc_id,
    index_after,
    epoch_millis,
    pinyin_form,
    tokens,
    typed_value,
    rebuild_ctes,
)

REBUILT_LISTINGS = f"""
WITH {rebuild_ctes()}
SELECT doc_id, pos, category, sort_no::VARCHAR AS sort_no,
       {", ".join(f"{typed_value(name)} AS {name}" for name in TYPED_COLUMNS)},
       lower(brand) AS brand_lower, {pinyin_form("item_name")} AS name_pinyin
FROM winners, {READINGS}"""

EXCLUDED_ROWS = f"""
WITH {rebuild_ctes()}
SELECT r.pos, r.page, r.doc_id, w.pos AS winner_pos, CASE
    WHEN r.doc_id IS NULL THEN 'null_id' WHEN NOT r.is_sent THEN 'duplicate_in_page'
    ELSE coalesce(r.rejection, 'superseded') END AS reason
FROM records r LEFT JOIN winners w ON r.doc_id = w.doc_id WHERE r.pos IS DISTINCT FROM w.pos"""

FAILURES_PER_RANGE = f"""
SELECT floor(pos / 150000)::BIGINT AS range_no, reason, count(*) AS n_rows, count(DISTINCT page) AS n_pages,
       min(pos) AS first_pos
FROM ({EXCLUDED_ROWS}) GROUP BY ALL"""

INTERRUPTED_REBUILD_DOCUMENTS = f"""
WITH {rebuild_ctes()}
SELECT 'finished' AS stage, doc_id, pos FROM winners UNION ALL SELECT 'stopped', doc_id, NULL FROM index_docs"""

CAUGHT_UP_DOCUMENTS = f"""
WITH {rebuild_ctes()}, {CHANGES}, rebuilt AS (SELECT doc_id, 1709251200000 AS version_ms, '' AS source_json FROM winners)
SELECT doc_id, version_ms, CASE WHEN seq IS NULL THEN pos END AS pos, seq
FROM {index_after("changes", "rebuilt")} LEFT JOIN winners USING (doc_id)"""

LISTINGS_BY_LOOKUP = f"""
WITH {rebuild_ctes("(lookup_id || ':' || record_id)")}
SELECT doc_id, pos, lookup_id, record_id, title FROM winners"""

ORDER_DOCUMENTS = f"""
SELECT o_orderkey::VARCHAR AS doc_id, {epoch_millis("o_orderdate")} AS order_ms, c_name AS customer_name,
       n_name AS nation_name,
       count(l_orderkey) AS n_lines,
       coalesce(string_agg(l_partkey, ',' ORDER BY l_linenumber NULLS LAST, l_partkey NULLS LAST), '') AS line_parts
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN lineitem ON o_orderkey = l_orderkey
GROUP BY o_orderkey, o_orderdate, c_name, n_name"""

CUTOVERS = f"""
SELECT index_name, kind_before,
       CASE WHEN kind_before <> 'absent' THEN (SELECT count(*) FROM index_docs) END AS docs_before,
       index_name || '_v2' AS target_after,
       (SELECT count(DISTINCT {doc_id("record_id")}) FROM source_records) AS docs_after, retired
FROM (VALUES ('fresh', 'absent', NULL), ('plain', 'index', 'plain'), ('aliased', 'alias', 'aliased_v1'))
    names(index_name, kind_before, retired)"""


def _json_object_sql(field_exprs: dict[str, str], parent_expr: str) -> str:
    pairs = ", ".join(
        f"""'"{key}":' || {expr}""" for key, expr in sorted(field_exprs.items())
    )
    return f"CASE WHEN {parent_expr} IS NOT NULL THEN '{{' || concat_ws(',', {pairs}) || '}}' END"


def _json_field_exprs(prefix: str, *keys: str) -> dict[str, str]:
    return {key: f"to_json({prefix}{key})::VARCHAR" for key in keys}


_ADDRESS = _json_object_sql(
    _json_field_exprs("shop.address.", "city", "zip"), "shop.address"
)
_VARIANT = _json_object_sql(_json_field_exprs("element.", "color", "qty"), "element")
_VARIANTS = f"array_to_string(list_transform(variants, lambda element: coalesce({_VARIANT}, 'null')), ',')"
_LISTING = _json_field_exprs("", *TEXT_COLUMNS, "sort_no", "tags", "note") | {
    "shop": _json_object_sql(
        _json_field_exprs("shop.", "shop_name") | {"address": _ADDRESS}, "shop"
    ),
    "variants": f"CASE WHEN variants IS NOT NULL THEN '[' || coalesce({_VARIANTS}, '') || ']' END",
    "updated_at": epoch_millis("updated_at"),
}

SENT_DOCUMENTS = f"""
WITH {rebuild_ctes()}
SELECT page, doc_id, {_json_object_sql(_LISTING, "pos")} AS source_json FROM records WHERE doc_id IS NOT NULL AND is_sent"""

PAGE_MANIFEST = """
SELECT floor(pos / 500)::BIGINT AS page, floor(pos / 150000)::BIGINT AS range_no, min(pos) AS first_pos,
       max(pos) AS last_pos,
       count(*) AS n_rows, count(*) FILTER (record_id IS NULL) AS n_null_ids, count(DISTINCT record_id) AS n_sent,
       count(record_id) - count(DISTINCT record_id) AS n_repeats
FROM source_records GROUP BY ALL"""

ID_TABLE = f"""
SELECT record_id, strlen(record_id)::INTEGER AS n_bytes, strlen(record_id) > 512 AS hashed,
       {doc_id("record_id")} AS doc_id,
       count(*) AS n_rows
FROM source_records WHERE record_id IS NOT NULL GROUP BY record_id"""

_SEARCHABLE_TOKENS = tokens("concat_ws(' ', title, summary)")

SEARCH_MATCH_DIFFS = f"""
WITH {DOCUMENTS}, {rebuild_ctes()},
searches AS (SELECT search_id, {tokens("query_text")} AS terms FROM saved_searches WHERE search_type = 'text'),
both_indexes AS MATERIALIZED (
    SELECT *, doc_id IN (SELECT doc_id FROM records WHERE doc_id IS NOT NULL) AS in_source
    FROM (SELECT doc_id, {_SEARCHABLE_TOKENS} AS old_tokens FROM documents)
    FULL JOIN (SELECT doc_id, {_SEARCHABLE_TOKENS} AS new_tokens FROM winners) USING (doc_id)
),
judged AS (
    SELECT search_id, in_source, new_tokens IS NOT NULL AS is_held,
           coalesce(list_has_any(old_tokens, terms), false) AS was,
           coalesce(list_has_any(new_tokens, terms), false) AS will
    FROM searches LEFT JOIN both_indexes ON true
)
SELECT search_id, count(*) FILTER (was) AS n_live, count(*) FILTER (will) AS n_candidate,
       count(*) FILTER (will AND NOT was) AS n_gained, count(*) FILTER (was AND NOT will AND is_held) AS n_lost_changed,
       count(*) FILTER (was AND NOT is_held AND in_source) AS n_lost_rejected,
       count(*) FILTER (was AND NOT in_source) AS n_lost_removed
FROM judged GROUP BY search_id"""
