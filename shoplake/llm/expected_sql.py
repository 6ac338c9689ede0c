"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS_PER_DOCUMENT = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[place:place + size - 1], ' ') AS passage
    FROM items, unnest(generate_series(1, len(words) - size + 1)) AS places(place)
    WHERE size > 0
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, doc_id, {_WORDS_SQL} AS words FROM documents
), placed AS (
    SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), following AS (
    SELECT text_id, place, list(word) OVER (
        PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), passages AS (
    SELECT text_id, place, array_to_string(words[1:size], ' ') AS passage
    FROM following, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT text_id, item_id, unnest(range(place, place + size)) AS hit
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT text_id, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (text_id)
GROUP BY text_id, doc_id, n_words
"""
