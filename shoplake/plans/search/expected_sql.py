"""Expected results of the search queries, expressed in DuckDB SQL."""

from shoplake.plans.clickstream.expected_sql import PARSED_LOGS
from shoplake.plans.expected_sql import json_object, tokens

SEARCH_BASE_CTES = f"""
words AS (
    SELECT log_id, ingest_ts, len(tokens) AS dl, unnest(tokens) AS term,
           generate_subscripts(tokens, 1) AS place
    FROM (SELECT *, {tokens("message")} AS tokens FROM log_messages)
), lemmas AS (
    SELECT words.* REPLACE (coalesce(lemma, term) AS term), term AS spelling
    FROM words LEFT JOIN lemma_forms ON term = form
), postings AS (
    SELECT field, term, log_id, count(*) AS tf, dl, count(*) OVER (PARTITION BY field, term) AS df
    FROM (
        SELECT 'message' AS field, term, log_id, dl FROM words
        UNION ALL SELECT 'processed', term, log_id, dl FROM lemmas
    )
    GROUP BY field, term, log_id, dl
), query_tokens AS (
    SELECT DISTINCT query_id, coalesce(lemma, word) AS token
    FROM (SELECT query_id, unnest({tokens("query_text")}) AS word FROM search_requests)
    LEFT JOIN lemma_forms ON word = form
)"""


def _build_fuzzy_match_ctes(token_table: str, term_table: str) -> str:
    """Build CTEs ending in ``near(token, term, distance)``, using exhaustive edit alignment."""
    return f"""
    alignments(token, term, allowance, a, b, cost) AS (
        SELECT token, term, allowance, token, term, 0
        FROM (
            SELECT DISTINCT token, (length(token) > 2)::INT + (length(token) > 5)::INT AS allowance
            FROM {token_table}
        )
        JOIN (SELECT DISTINCT term FROM {term_table})
            ON abs(length(token) - length(term)) <= allowance
            AND length(translate(token, term, '')) <= allowance
        UNION
        SELECT token, term, allowance, a[from_a + 1:], b[from_b + 1:],
               cost + (a[:from_a] <> b[:from_b])::INT AS new_cost
        FROM alignments JOIN (VALUES (1, 1), (1, 0), (0, 1), (2, 2)) AS edits(from_a, from_b)
            ON length(a) >= from_a AND length(b) >= from_b
        WHERE (from_a < 2 OR (a[1] = b[2] AND a[2] = b[1])) AND new_cost <= allowance
    ), near AS (
        SELECT token, term, min(cost) AS distance FROM alignments WHERE a = '' AND b = ''
        GROUP BY ALL
    )"""


_HITS_CTE = (
    "hits AS (FROM query_tokens JOIN near USING (token) JOIN postings USING (term))"
)
_FUZZY_MATCH_CTES = f"WITH RECURSIVE {SEARCH_BASE_CTES}, {_build_fuzzy_match_ctes('query_tokens', 'postings')}, {_HITS_CTE}"
_EXACT_MATCH_CTES = f"""WITH {SEARCH_BASE_CTES},
    near AS (SELECT DISTINCT token, token AS term, 0 AS distance FROM query_tokens), {_HITS_CTE}"""

_FIELD_SCORE_CTES = """
lengths AS (SELECT DISTINCT log_id, dl FROM words), token_scores AS (
    SELECT query_id, log_id, field, max(
        (1 - distance / least(length(token), length(term)))
        * ln(1 + ((SELECT count(*) FROM lengths) - token_df + 0.5) / (token_df + 0.5))
        * 2.2 * tf / (tf + 0.3 + 0.9 * dl / (SELECT avg(dl) FROM lengths))
    ) AS score
    FROM (SELECT *, max(df) OVER (PARTITION BY field, token) AS token_df FROM hits)
    GROUP BY query_id, log_id, field, token
), field_scores AS (
    SELECT query_id, log_id, field, sum(score) AS score FROM token_scores GROUP BY ALL
)
"""

_HIT_RANK = """row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, log_id)::INT
    AS hit_rank"""

_MULTI_FIELD_RANKING = f"""
SELECT query_id, {_HIT_RANK}, * EXCLUDE (query_id)
FROM (
    SELECT query_id, log_id, max(score) AS score,
           max(if(field = 'message', score, 0)) AS message_score,
           max(if(field = 'processed', score, 0)) AS processed_score
    FROM field_scores GROUP BY query_id, log_id
)
QUALIFY hit_rank <= 10
"""


def _build_top_hits_sql(fields: str) -> str:
    return f"""{_FUZZY_MATCH_CTES}, {_FIELD_SCORE_CTES}
    SELECT query_id, {_HIT_RANK}, log_id, score,
           count(*) OVER (PARTITION BY query_id) AS total_hits, message
    FROM (
        SELECT query_id, log_id, max(score) AS score FROM field_scores WHERE field IN ({fields})
        GROUP BY ALL
    )
    JOIN log_messages USING (log_id)
    QUALIFY hit_rank <= 10
    """


TOP_HITS_WITH_TOTALS = _build_top_hits_sql("'message'")
TOP_HITS = f"SELECT * EXCLUDE (total_hits) FROM ({TOP_HITS_WITH_TOTALS})"

MULTI_FIELD_TOP_HITS = (
    f"{_EXACT_MATCH_CTES}, {_FIELD_SCORE_CTES} {_MULTI_FIELD_RANKING}"
)
FUZZY_MULTI_FIELD_TOP_HITS = _build_top_hits_sql("'message', 'processed'")

INDEX_ENTRIES = f"""WITH {SEARCH_BASE_CTES}
SELECT term, log_id, tf, dl, df FROM postings WHERE field = 'message'
"""

LEMMATISED_MESSAGES = f"""WITH {SEARCH_BASE_CTES}
SELECT log_id, coalesce(string_agg(term, ' ' ORDER BY place), '') AS processed_message,
       count(term) AS token_count, count(*) FILTER (term <> spelling) AS changed_count
FROM log_messages LEFT JOIN lemmas USING (log_id) GROUP BY log_id
"""

MATCHING_TERMS = f"""{_FUZZY_MATCH_CTES}
SELECT DISTINCT query_id, token, term, distance, df FROM hits WHERE field = 'message'
"""

LOGS_MATCHING_ALL_TOKENS = f"""{_FUZZY_MATCH_CTES}
SELECT query_id, log_id, sum(distance)::BIGINT AS total_distance
FROM (
    SELECT query_id, log_id, token, min(distance) AS distance FROM hits WHERE field = 'message'
    GROUP BY ALL
)
JOIN (SELECT query_id, count(*) AS needed FROM query_tokens GROUP BY ALL) USING (query_id)
GROUP BY query_id, log_id, needed HAVING count(*) = needed
"""

HIT_TOTALS = f"""{_FUZZY_MATCH_CTES}
SELECT query_id, count(DISTINCT log_id) AS total_hits,
       count(DISTINCT log_id) FILTER (distance = 0) AS exact_hits
FROM search_requests LEFT JOIN (FROM hits WHERE field = 'message') USING (query_id) GROUP BY ALL
"""

HIT_FACETS = f"""{_EXACT_MATCH_CTES}
SELECT *, hits / sum(hits) OVER (PARTITION BY query_id) AS share
FROM (
    SELECT query_id, ingest_ts::DATE AS ingest_date, event, count(DISTINCT log_id) AS hits
    FROM hits JOIN {PARSED_LOGS} USING (log_id) WHERE field = 'message' GROUP BY ALL
)
"""

SAFARI_LOGOUT_FIELDS = f"""
SELECT log_id, field_name, (generate_subscripts(elements, 1) - (NOT is_list)::INT)::INT
           AS element_number,
       unnest(elements) AS field_value
FROM (
    SELECT log_id, field.key AS field_name,
           field.type = 'ARRAY' AND json_array_length(field.value) > 0 AS is_list,
           CASE WHEN is_list THEN field.value ->> '$[*]' WHEN field.type = 'ARRAY' THEN [NULL]
                ELSE [field.value ->> '$'] END AS elements
    FROM (
        SELECT log_id, {json_object("message")} AS document FROM log_messages
        WHERE list_has_all({tokens("message")}, ['safari', 'logout'])
    ), json_each(document) AS field
)
"""

PRODUCTS_PER_KEYWORD = f"""
WITH RECURSIVE keywords AS (
    SELECT keyword, count(*) AS searches
    FROM (
        SELECT string_agg(coalesce(lemma, word), ' ' ORDER BY place) AS keyword
        FROM site_logs, unnest({tokens("search_keywords")}) WITH ORDINALITY AS typed(word, place)
        LEFT JOIN lemma_forms ON word = form
        WHERE event = 'search' GROUP BY log_id
    )
    GROUP BY ALL
), typed AS (
    SELECT DISTINCT keyword, unnest(string_split(keyword, ' ')) AS token FROM keywords
), product_terms AS (
    SELECT product, sale_count, unnest({tokens("product")}) AS term
    FROM (SELECT product, count(*) AS sale_count FROM warehouse_sales GROUP BY ALL)
), {_build_fuzzy_match_ctes("typed", "product_terms")}, fits AS (
    SELECT keyword, product, sale_count
    FROM typed JOIN near USING (token) JOIN product_terms USING (term)
    GROUP BY keyword, product, sale_count
    HAVING count(DISTINCT token) = list_unique(string_split(keyword, ' '))
)
SELECT keyword, searches, count(product) AS product_count,
       first(product ORDER BY sale_count DESC, product) AS top_product
FROM keywords LEFT JOIN fits USING (keyword) GROUP BY ALL
"""
