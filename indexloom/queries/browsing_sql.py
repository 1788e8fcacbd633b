"""DuckDB reference queries for the `browsing` jobs."""

from indexloom.queries.listings_sql import (
    DOCUMENTS,
    READINGS,
    pinyin_form,
    tokens,
    typed_value,
)

_FIELDS = ["item_name", "title", "summary", "brand"]
_FIELD_SOURCES = [(name, name) for name in _FIELDS] + [
    ("all_text", "title"),
    ("all_text", "summary"),
]
_OCCURRENCES = " UNION ALL ".join(
    f"SELECT doc_id, '{field}' AS field_name, unnest({tokens(source_col)}) AS token FROM documents"
    for field, source_col in _FIELD_SOURCES
)

DEFAULT_ORDER = f"""
WITH {DOCUMENTS}
SELECT doc_id, sort_no AS sort_key, row_number() OVER (ORDER BY sort_no NULLS LAST, doc_id) AS place FROM documents"""

PINYIN_DIRECTORY = f"""
WITH {DOCUMENTS}
SELECT *, row_number() OVER (PARTITION BY category ORDER BY name_pinyin NULLS LAST, doc_id) AS place
FROM (SELECT doc_id, category, item_name, {pinyin_form("item_name")} AS name_pinyin FROM documents, {READINGS})"""

SPELLINGS_BY_PINYIN = f"""
WITH {DOCUMENTS}
SELECT {pinyin_form("item_name")} AS name_pinyin, sum(n)::BIGINT AS n_docs, count(*) AS n_spellings,
       first(item_name ORDER BY n DESC, item_name) AS top_spelling
FROM (SELECT item_name, count(*) AS n FROM documents WHERE item_name IS NOT NULL GROUP BY ALL), {READINGS} GROUP BY 1"""

VOCABULARY = f"""
WITH {DOCUMENTS}
SELECT field_name, token, count(DISTINCT doc_id) AS n_docs, count(*) AS n_occurrences FROM ({_OCCURRENCES})
GROUP BY ALL"""

MONTHLY_STOCK_AND_PRICES = f"""
WITH {DOCUMENTS}, listings AS (
    SELECT category, {typed_value("listed")} AS listed, {typed_value("stock")} AS stock, {typed_value("price")} AS price FROM documents
    WHERE active = 'true'
)
SELECT date_trunc('month', listed)::DATE AS listed_month, category, count(*) AS n_docs,
       sum(stock)::BIGINT AS total_stock,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM listings WHERE listed IS NOT NULL GROUP BY ALL"""
