"""DuckDB reference queries for the `declarations` jobs."""

from indexloom.queries.listings_sql import CHANGES, TEXT_COLUMNS, json_object

_ANCESTORS = """
    ancestors(type_id, declarer, next, line) AS (
        SELECT type_id, type_id, parent_id, [type_id] FROM record_types
        UNION ALL SELECT a.type_id, p.type_id, p.parent_id, line || [p.type_id]
        FROM ancestors a JOIN record_types p ON p.type_id = a.next WHERE NOT list_contains(line, p.type_id)
    ),
    mapped AS (
        SELECT * REPLACE (coalesce(analyzer, 'DEFAULT') AS analyzer, nullif(copy_to, '') AS copy_to) FROM field_specs
        WHERE field_type IS NOT NULL AND type_id IN (SELECT type_id FROM record_types)
    )"""

FLAT_MAPPINGS = f"""
WITH RECURSIVE {_ANCESTORS},
placed(type_id, path, field_id, expanded) AS (
    SELECT a.type_id, field_name, field_id, []::BIGINT[]
    FROM ancestors a JOIN record_types USING (type_id) JOIN mapped ON mapped.type_id = declarer
    WHERE index_name IS NOT NULL
    UNION ALL SELECT p.type_id, path || '.' || member.field_name, member.field_id, expanded || [embedded.type_id]
    FROM placed p JOIN mapped holder USING (field_id)
    JOIN record_types embedded ON embedded.type_id = holder.ref_type_id
    JOIN mapped member ON member.type_id = embedded.type_id
        OR (holder.field_type = 'LIST' AND member.type_id = embedded.parent_id)
    WHERE holder.field_type IN ('OBJECT', 'LIST') AND NOT list_contains(expanded, embedded.type_id)
),
leaves AS (
    SELECT DISTINCT placed.type_id, path, field_id, field_type, analyzer, copy_to
    FROM placed JOIN mapped USING (field_id)
    WHERE field_type <> 'OBJECT' AND (field_type <> 'LIST' OR ref_type_id IS NULL)
)
SELECT type_id, path, field_id, CASE field_type WHEN 'LIST' THEN 'keyword' ELSE lower(field_type) END AS mapped_type,
       CASE WHEN field_type NOT IN ('TEXT', 'LIST', 'DATE') AND analyzer <> 'DEFAULT'
            THEN lower(analyzer) END AS analyzer,
       CASE WHEN field_type = 'TEXT' AND analyzer = 'DEFAULT' THEN copy_to END AS copy_to
FROM leaves
UNION ALL SELECT type_id, path || '.raw', field_id, 'keyword', NULL, NULL FROM leaves WHERE field_type = 'TEXT'
UNION ALL SELECT type_id, path || '.text', field_id, 'text',
                 CASE analyzer WHEN 'PINYIN' THEN 'standard' ELSE lower(analyzer) END, NULL
FROM leaves WHERE field_type = 'TEXT' AND analyzer <> 'DEFAULT'
UNION ALL SELECT type_id, path || '.' || name, field_id, 'text', name, NULL
FROM (SELECT *, unnest(['pinyin', 'pinyin_raw', 'raw_lower']) AS name FROM leaves)
WHERE field_type = 'TEXT' AND analyzer = 'PINYIN'"""

MAPPING_CONFLICTS = f"""
SELECT type_id, path, count(*) AS n_fields, count(DISTINCT (mapped_type, analyzer, copy_to)) AS n_definitions,
       min(field_id) AS first_field_id, count(DISTINCT mapped_type) > 1 AS types_differ
FROM ({FLAT_MAPPINGS}) GROUP BY ALL HAVING n_definitions > 1"""

INHERITED_FIELDS = f"""
WITH RECURSIVE {_ANCESTORS}, placed AS (
    SELECT a.type_id, field_id, field_name, is_id, (len(line) - 1)::INTEGER AS depth,
           row_number() OVER (PARTITION BY a.type_id ORDER BY len(line), field_id)::INTEGER AS place
    FROM ancestors a JOIN field_specs f ON f.type_id = declarer
)
SELECT * EXCLUDE (is_id), place > min(place) OVER (PARTITION BY type_id, field_name) AS hidden,
       is_id AND place = min(place) OVER (PARTITION BY type_id, is_id) AS chosen_id
FROM placed"""

DECLARATION_PROBLEMS = f"""
WITH RECURSIVE {_ANCESTORS}
SELECT type_id, field_id, 'bad_list' AS problem FROM mapped
WHERE field_type = 'LIST' AND declared_as NOT IN ('List', 'Set')
UNION SELECT type_id, field_id, 'analyzer_on_non_text' FROM mapped
WHERE analyzer <> 'DEFAULT' AND field_type NOT IN ('TEXT', 'LIST', 'OBJECT')
UNION SELECT type_id, field_id, 'copy_ignored' FROM mapped
WHERE copy_to IS NOT NULL AND (field_type <> 'TEXT' OR analyzer <> 'DEFAULT')
UNION SELECT own.type_id, own.field_id, 'duplicate_name' FROM mapped own JOIN ancestors USING (type_id)
JOIN mapped other ON other.type_id = declarer AND other.field_name = own.field_name AND other.field_id <> own.field_id
UNION SELECT type_id, NULL, 'no_id' FROM record_types WHERE index_name IS NOT NULL
AND type_id NOT IN (SELECT a.type_id FROM ancestors a JOIN field_specs f ON f.type_id = declarer WHERE is_id)"""

TYPE_DEPENDENCIES = """
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT * FROM (
        SELECT type_id, parent_id AS used FROM record_types UNION SELECT type_id, ref_type_id FROM field_specs
        WHERE field_type IN ('OBJECT', 'LIST')
    ) WHERE used IN (SELECT type_id FROM record_types)
),
reached(type_id, used, distance) USING KEY (type_id, used) AS (
    SELECT type_id, type_id, 0 FROM record_types
    UNION ALL SELECT DISTINCT r.type_id, u.used, distance + 1 FROM reached r JOIN uses u ON u.type_id = r.used
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached known WHERE known.type_id = r.type_id AND known.used = u.used)
)
SELECT type_id, index_name, used AS used_type_id, distance,
       used IN (SELECT r.type_id FROM reached r JOIN uses u ON u.type_id = r.used AND u.used = r.type_id) AS in_loop
FROM reached JOIN record_types USING (type_id) WHERE index_name IS NOT NULL"""

_DECLARED_FIELDS = ", ".join(
    f"'{name}'"
    for name in [
        *TEXT_COLUMNS,
        "sort_no",
        "shop",
        "tags",
        "variants",
        "note",
        "updated_at",
    ]
)

DYNAMIC_FIELDS = f"""
WITH {CHANGES}, undeclared AS (
    SELECT seq, member.key, arg_max(member.value, member.id) AS value
    FROM writes, json_each({json_object("payload")}) member WHERE member.key NOT IN ({_DECLARED_FIELDS}) GROUP BY ALL
),
kinds AS (
    SELECT seq, undeclared.key, CASE arg_min(node.type, node.id)
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'text'
        WHEN 'OBJECT' THEN 'object' ELSE 'long' END AS kind
    FROM undeclared, json_tree(undeclared.value) node WHERE node.type NOT IN ('NULL', 'ARRAY') GROUP BY ALL
)
SELECT key AS field_name, inferred_type, min(seq) AS first_seq, count(*) AS n_values,
       count(*) FILTER (kind <> inferred_type) AS n_conflicts
FROM (SELECT *, arg_min(kind, seq) OVER (PARTITION BY key) AS inferred_type FROM kinds) GROUP BY ALL"""
