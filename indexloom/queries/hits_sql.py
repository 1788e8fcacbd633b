"""DuckDB reference queries for the `hits` jobs."""

from indexloom.queries.listings_sql import CHANGES, is_malformed, json_object, members

VALIDATED_HITS = f"""
    unpacked AS (
        SELECT response_id, searched_at, highlight_fields, n_hits, hit_no::INTEGER AS hit_no, hit.* FROM (
            SELECT *, len(hits) AS n_hits, generate_subscripts(hits, 1) AS hit_no, unnest(hits) AS hit
            FROM search_responses
        )
    ),
    judged AS (
        SELECT *, {members("body")}, {is_malformed("body")} AS is_malformed, list_filter(
            highlight_fields,
            lambda name: map_contains(highlight, name)
                AND (highlight[name][1] IS NULL OR name IN ('sort_no', 'shop', 'tags', 'variants', 'updated_at'))
        )[1] AS failing_field
        FROM (SELECT *, {json_object("source_json")} AS body FROM unpacked)
    )"""


def highlighted_columns(*field_names: str) -> str:
    fragment_template = (
        "CASE WHEN list_contains(highlight_fields, '{0}') THEN highlight['{0}'][1] END"
    )
    return ", ".join(
        f"coalesce({fragment_template.format(name)}, {name}) AS {name}"
        for name in field_names
    )


UNPACKED_HITS = f"""
WITH {VALIDATED_HITS}
SELECT response_id, hit_no, searched_at, doc_id, version_ms, source_json,
       coalesce(array_to_string(list_sort(map_keys(highlight)), ','), '') AS highlighted,
       coalesce(list_sum(list_transform(map_values(highlight), lambda fragments: len(fragments))), 0)::INTEGER
           AS n_fragments
FROM unpacked"""

STRICT_RECORDS = f"""
WITH {VALIDATED_HITS}
SELECT response_id, hit_no, record_id, item_name, title, TRY_CAST(sort_no AS INTEGER) AS sort_no, price,
       body ->> '$.shop.address.city' AS city,
       json_array_length(body ->> '$.tags')::INTEGER AS n_tags,
       epoch_ms(TRY_CAST(body ->> '$.updated_at' AS BIGINT)) AS updated_at
FROM judged WHERE response_id NOT IN (SELECT response_id FROM judged WHERE is_malformed)"""

HIGHLIGHTED_RECORDS = f"""
WITH {VALIDATED_HITS}
SELECT response_id, hit_no, doc_id, {highlighted_columns("item_name", "title", "summary", "brand")},
       TRY_CAST(sort_no AS INTEGER) AS sort_no
FROM judged WHERE NOT is_malformed AND failing_field IS NULL"""

FAILED_HITS = f"""
WITH {VALIDATED_HITS}
SELECT response_id, hit_no, doc_id,
       CASE WHEN is_malformed THEN 'malformed'
            WHEN highlight[failing_field][1] IS NULL THEN 'no_fragment'
            ELSE 'not_text' END AS reason,
       CASE WHEN NOT is_malformed THEN failing_field END AS field_name,
       CASE WHEN is_malformed THEN n_hits ELSE 0 END::INTEGER AS n_lost_strict
FROM judged WHERE is_malformed OR failing_field IS NOT NULL"""

STALE_HITS = f"""
WITH {VALIDATED_HITS}, {CHANGES}
SELECT * FROM (
    SELECT response_id, hit_no, h.doc_id, seq,
           CASE WHEN op = 'delete' THEN 'deleted' WHEN c.version_ms > h.version_ms THEN 'outdated' END AS reason
    FROM unpacked h JOIN changes c ON h.doc_id = c.doc_id AND arrived_at <= searched_at - INTERVAL 1 SECOND
    QUALIFY seq = max(seq) OVER (PARTITION BY response_id, hit_no)
) WHERE reason IS NOT NULL"""
