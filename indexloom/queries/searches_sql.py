"""Brute-force DuckDB reference queries for `searches` that evaluate every search against every document."""

from indexloom.queries.listings_sql import (
    DOCUMENTS,
    READINGS,
    TOKEN,
    pinyin_form,
    tokens,
)

_ANALYSED = f"""
    {DOCUMENTS},
    analysed AS (
        SELECT *, coalesce({tokens("title")}, []) AS title_words, coalesce({tokens("summary")}, []) AS summary_words,
               title_words || summary_words AS words
        FROM documents
    ),
    queries AS (
        SELECT search_id, search_type, {tokens("query_text")} AS terms FROM saved_searches WHERE len(terms) > 0
    )"""

TOP_RANKED_DOCUMENTS = f"""
WITH {_ANALYSED},
corpus AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean_length FROM analysed WHERE len(words) > 0),
postings AS (
    SELECT doc_id, length, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT doc_id, len(words) AS length, unnest(words) AS term FROM analysed) GROUP BY doc_id, length, term
),
scores AS (
    SELECT search_id, doc_id, sum(
        ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))
    ) AS score
    FROM (SELECT DISTINCT search_id, unnest(terms) AS term FROM queries WHERE search_type = 'text')
    JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc_id)::INTEGER AS place FROM scores
QUALIFY place <= 10"""

PHRASE_MATCHES = f"""
WITH {_ANALYSED}, places AS (
    SELECT doc_id, field, generate_subscripts(field, 1) AS place
    FROM (SELECT doc_id, unnest([title_words, summary_words]) AS field FROM analysed)
)
SELECT search_id, doc_id, count(*) AS n_matches FROM queries JOIN places ON field[place] = terms[1]
WHERE search_type = 'phrase' AND field[place:place + len(terms) - 1] = terms GROUP BY ALL"""

BRAND_MATCHES = f"""
WITH {DOCUMENTS}
SELECT search_id, doc_id, brand, brand = query_text AS same_case
FROM saved_searches JOIN documents ON lower(brand) = lower(query_text) WHERE search_type = 'brand'"""

PHONETIC_MATCHES = f"""
WITH {_ANALYSED},
dictionary AS (SELECT ch AS token, unnest([latin] || coalesce(other_readings, [])) AS reading FROM char_readings),
asked AS (
    SELECT *, coalesce(reading, token) AS sound
    FROM (SELECT search_id, terms, unnest(terms) AS token FROM queries WHERE search_type = 'pinyin')
    LEFT JOIN (FROM dictionary WHERE reading IS NOT NULL) USING (token)
),
named AS (
    SELECT *, coalesce(reading, token) AS sound
    FROM (SELECT doc_id, item_name, unnest({tokens("item_name")}) AS token FROM documents)
    LEFT JOIN (FROM dictionary WHERE reading IS NOT NULL) USING (token)
)
SELECT search_id, doc_id, item_name, list_has_all({tokens("item_name")}, terms) AS same_spelling
FROM asked JOIN named USING (sound)
GROUP BY search_id, doc_id, item_name, terms HAVING count(DISTINCT asked.token) = len(list_distinct(terms))"""

SUGGESTIONS = f"""
WITH {DOCUMENTS},
names AS (
    SELECT *, {pinyin_form("item_name")} AS form
    FROM (SELECT item_name, count(*) AS n_docs FROM documents GROUP BY ALL), {READINGS}
),
typed AS (
    SELECT search_id, {pinyin_form("query_text")} AS prefix FROM saved_searches, {READINGS}
    WHERE search_type = 'prefix' AND query_text <> ''
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY n_docs DESC, item_name)::INTEGER AS place,
       item_name, n_docs
FROM typed JOIN names ON starts_with(form, prefix) QUALIFY place <= 10"""

HIGHLIGHTED_TITLES = f"""
WITH {_ANALYSED}
SELECT search_id, doc_id, item_name, array_to_string(list_transform(
    regexp_extract_all(title, '(?s){TOKEN}|.'),
    lambda piece: CASE WHEN list_contains(terms, lower(piece)) THEN chr(8203) || piece || chr(8204) ELSE piece END
), '') AS title
FROM queries JOIN analysed ON list_has_all(title_words, terms) WHERE search_type = 'text'"""

FACET_COUNTS = f"""
WITH {_ANALYSED}, facet_values AS (
    SELECT doc_id, 'category' AS facet, category AS facet_value FROM documents
    UNION SELECT doc_id, 'tags', unnest(body ->> '$.tags[*]') FROM documents
    UNION SELECT doc_id, 'variants.color', unnest(body ->> '$.variants[*].color') FROM documents
    UNION SELECT doc_id, 'shop.address.zip', body ->> '$.shop.address.zip' FROM documents
),
matches AS (
    SELECT search_id, doc_id FROM queries JOIN analysed ON list_has_any(words, terms) WHERE search_type = 'text'
)
SELECT search_id, facet, facet_value, count(*) AS n_docs,
       row_number() OVER (PARTITION BY search_id, facet ORDER BY count(*) DESC, facet_value)::INTEGER AS place
FROM matches JOIN facet_values USING (doc_id) WHERE facet_value IS NOT NULL GROUP BY search_id, facet, facet_value
QUALIFY place <= 10"""
