"""DuckDB reference queries for `mapping`."""

from indexloom.queries.listings_sql import (
    READINGS,
    is_invalid,
    pinyin_form,
    join_with_spaces,
    tokens,
    transliterated,
    typed_value,
)

_SCALARS = ["active", "stock", "rating", "price"]

KEYWORDS = "SELECT pos, category, CAST(sort_no AS VARCHAR) AS sort_no, note, updated_at FROM source_records"

DEFAULT_TEXTS = f"""
SELECT pos, field_name, raw, {join_with_spaces(tokens("raw"))} AS tokens, len({tokens("raw")})::INTEGER AS n_tokens
FROM (
    SELECT pos, 'title' AS field_name, title AS raw FROM source_records
    UNION ALL SELECT pos, 'summary', summary FROM source_records
)
WHERE raw IS NOT NULL"""

CATCH_ALL_TEXTS = f"""
SELECT pos, {join_with_spaces("words")} AS all_text, len(words)::INTEGER AS n_tokens,
       (title IS NOT NULL)::INTEGER + (summary IS NOT NULL)::INTEGER AS n_sources
FROM (SELECT *, coalesce({tokens("title")}, []) || coalesce({tokens("summary")}, []) AS words FROM source_records)"""

BRAND_VARIANTS = f"""
SELECT pos, {join_with_spaces(tokens("brand"))} AS brand_tokens, lower(brand) AS brand_text, brand AS brand_raw
FROM source_records"""

NAME_VARIANTS = f"""
SELECT pos, {join_with_spaces("words")} AS name_main, {join_with_spaces("words")} AS name_text,
       {join_with_spaces(transliterated("words"))} AS name_pinyin,
       item_name AS name_raw, lower(item_name) AS name_raw_lower, {pinyin_form("item_name")} AS name_pinyin_raw
FROM (SELECT *, {tokens("item_name")} AS words FROM source_records), {READINGS}"""

LISTING_DATES = f"""
SELECT pos, listed_at, CASE
    WHEN listed IS NULL THEN 'missing' WHEN listed_at IS NULL THEN 'bad' WHEN listed LIKE '%:%' THEN 'datetime'
    WHEN listed LIKE '____-__-__' THEN 'date' ELSE 'epoch_millis' END AS form
FROM (SELECT *, {typed_value("listed")} AS listed_at FROM source_records)"""

SCALAR_VALUES = f"""
SELECT pos, {", ".join(f"{typed_value(name)} AS {name}" for name in _SCALARS)},
       concat_ws(',', {", ".join(f"CASE WHEN {is_invalid(name)} THEN '{name}' END" for name in _SCALARS)}) AS bad_fields
FROM source_records"""

SHOP_FIELDS = f"""
SELECT pos, shop IS NOT NULL AS has_shop, shop.address IS NOT NULL AS has_address,
       {join_with_spaces(tokens("shop.shop_name"))} AS shop_tokens, shop.shop_name AS shop_raw,
       {pinyin_form("shop.address.city")} AS city_pinyin, shop.address.city AS city_raw, shop.address.zip AS zip
FROM source_records, {READINGS}"""

DISTINCT_TAGS = """
SELECT pos, tag, min(place)::INTEGER AS first_place, count(*)::INTEGER AS n_times
FROM (SELECT pos, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM source_records)
WHERE tag IS NOT NULL GROUP BY ALL"""

VARIANT_VALUES = """
WITH elements AS (
    SELECT pos, unnest(variants) AS element, generate_subscripts(variants, 1) AS place FROM source_records
)
SELECT pos, path, row_number() OVER (PARTITION BY pos, path ORDER BY place)::INTEGER AS value_no, value_text FROM (
    SELECT pos, place, 'variants.color' AS path, element.color AS value_text FROM elements
    UNION ALL SELECT pos, place, 'variants.qty', element.qty::VARCHAR FROM elements
) WHERE value_text IS NOT NULL"""

RED_IN_STOCK_MATCHES = """
SELECT pos, record_id, coalesce(bool_or(element.color = 'red' AND element.qty >= 10), false) AS same_element
FROM (SELECT pos, record_id, unnest(variants) AS element FROM source_records)
GROUP BY pos, record_id HAVING bool_or(element.color = 'red') AND bool_or(element.qty >= 10)"""
