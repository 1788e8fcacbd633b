"""Shared DuckDB SQL fragments for the reference queries used to test the listing jobs.

They favour a straightforward implementation of each rule over speed, and are independent of the Spark code.
"""

TEXT_COLUMNS = [
    "record_id",
    "item_name",
    "title",
    "summary",
    "brand",
    "category",
    "listed",
    "active",
    "stock",
    "rating",
    "price",
]
TYPED_COLUMNS = ["listed", "active", "stock", "rating", "price"]

# RE2 has no character class intersection, so define word characters by excluding all other categories.
_WORD = r"(?:[^\p{Han}\p{P}\p{S}\p{Z}\p{C}]|_)+"
TOKEN = rf"\p{{Han}}|{_WORD}(?:[''’.]{_WORD})*"
_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def doc_id(record_id: str) -> str:
    return f"CASE WHEN strlen({record_id}) > 512 THEN md5({record_id}) ELSE {record_id} END"


def epoch_millis(timestamp: str) -> str:
    return f"CAST(floor(epoch_us({timestamp})::DECIMAL(25, 3) * 0.001) AS BIGINT)"


def tokens(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '{TOKEN}')"


def join_with_spaces(items: str) -> str:
    return f"CASE WHEN {items} IS NOT NULL THEN coalesce(array_to_string({items}, ' '), '') END"


def transliterated(items: str) -> str:
    """Return SQL that transliterates each list item to pinyin. Requires `READINGS` in the FROM clause."""
    return (
        f"list_transform({items}, lambda item: coalesce(readings.latin_of[item], item))"
    )


def pinyin_form(text: str) -> str:
    characters = f"string_split(lower({text}), '')"
    return f"array_to_string({transliterated(characters)}, '')"


def typed_value(column: str) -> str:
    """Return SQL that casts one of `TYPED_COLUMNS` to its mapped type, or to null if the value is invalid."""
    if column == "listed":
        return """CASE
            WHEN regexp_full_match(listed, '-?[0-9]{1,13}') THEN epoch_ms(CAST(listed AS BIGINT))
            WHEN regexp_full_match(listed, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN try_strptime(listed, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"""
    if column == "active":
        return "CASE active WHEN 'true' THEN true WHEN 'false' THEN false END"
    if column == "stock":
        return "CASE WHEN regexp_full_match(stock, '[+-]?[0-9]+') THEN TRY_CAST(stock AS INTEGER) END"
    number = f"TRY_CAST({column} AS {'FLOAT' if column == 'rating' else 'DOUBLE'})"
    return f"CASE WHEN regexp_full_match({column}, '{_DECIMAL}') AND isfinite({number}) THEN {number} END"


def is_invalid(column: str) -> str:
    return f"({column} IS NOT NULL AND {typed_value(column)} IS NULL)"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def is_malformed(body: str) -> str:
    """Return a SQL predicate that is true if `body`, a `json_object` result, is null or violates the schema."""

    def is_invalid_integer(path: str, sql_type: str) -> str:
        is_integer = f"json_type({body}, '{path}') IN ('BIGINT', 'UBIGINT')"
        is_in_range = f"TRY_CAST({body} ->> '{path}' AS {sql_type}) IS NOT NULL"
        return f"(({body} ->> '{path}') IS NOT NULL AND NOT ({is_integer} AND {is_in_range}))"

    expected_types = {
        "$.shop": "OBJECT",
        "$.shop.address": "OBJECT",
        "$.tags": "ARRAY",
        "$.variants": "ARRAY",
    }
    type_mismatches = [
        f"coalesce(json_type({body}, '{path}'), 'NULL') NOT IN ('NULL', '{json_type}')"
        for path, json_type in expected_types.items()
    ]
    violations = [
        f"{body} IS NULL",
        is_invalid_integer("$.sort_no", "INTEGER"),
        is_invalid_integer("$.updated_at", "BIGINT"),
        *type_mismatches,
    ]
    return f"({' OR '.join(violations)})"


def members(body: str) -> str:
    return ", ".join(
        f"{body} ->> '$.{name}' AS {name}" for name in [*TEXT_COLUMNS, "sort_no"]
    )


def rebuild_ctes(id_expr: str = "record_id") -> str:
    """Return the CTEs `records` (source rows with `rejection` and `is_sent`) and `winners` (rows a rebuild keeps)."""
    return f"""
    records AS (
        SELECT *, {FIRST_INVALID_VALUE_REASON} AS rejection, pos = min(pos) OVER (PARTITION BY page, doc_id) AS is_sent
        FROM (SELECT *, {doc_id(id_expr)} AS doc_id, CAST(floor(pos / 500) AS BIGINT) AS page FROM source_records)
    ),
    winners AS (
        SELECT * FROM records WHERE doc_id IS NOT NULL AND is_sent AND rejection IS NULL
        QUALIFY page = max(page) OVER (PARTITION BY doc_id)
    )"""


def index_after(changes: str, base_table: str = "index_docs") -> str:
    """Return a subquery for the index state after applying `changes` to `base_table`.

    For each document, discard writes followed by a delete, then keep the earliest write with the highest version.
    """
    return f"""(
        SELECT doc_id, version_ms, seq, source_json FROM (
            SELECT doc_id, version_ms, NULL AS seq, source_json FROM {base_table}
            UNION ALL SELECT doc_id, version_ms, seq, payload FROM {changes} WHERE op = 'index'
        ) write
        WHERE NOT EXISTS (
            SELECT 1 FROM {changes} later
            WHERE later.op = 'delete' AND later.doc_id = write.doc_id AND (write.seq IS NULL OR later.seq > write.seq)
        )
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version_ms DESC, seq NULLS FIRST) = 1
    )"""


FIRST_INVALID_VALUE_REASON = (
    "CASE "
    + " ".join(
        f"WHEN {is_invalid(name)} THEN 'bad_value:{name}'" for name in TYPED_COLUMNS
    )
    + " END"
)

READINGS = "(SELECT map(list(ch), list(latin)) AS latin_of FROM char_readings) readings"

DOCUMENTS = f"""
    documents AS (
        SELECT doc_id, version_ms, body, {members("body")}
        FROM (SELECT *, {json_object("source_json")} AS body FROM index_docs)
    )"""

CHANGES = f"""
    changes AS (
        SELECT DISTINCT *, {doc_id("record_id")} AS doc_id FROM change_log
        WHERE record_id IS NOT NULL
            AND (op = 'delete' OR op = 'index' AND version_ms IS NOT NULL AND payload IS NOT NULL)
    ),
    writes AS (SELECT * FROM changes WHERE op = 'index')"""
