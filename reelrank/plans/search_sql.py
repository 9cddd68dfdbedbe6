"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.search`."""

from reelrank.plans.dataset_sql import COMMON_CTES, build_top_k_subquery

ALL_FIELDS_EXPR = "concat_ws(' ', title, array_to_string(genres, ' '), release_year)"

SEARCH_TERMS_CTES = rf"""{COMMON_CTES},
search_words AS (
    SELECT search_id, user_id, coalesce(num, 10) AS k,
           unnest(list_distinct(regexp_extract_all(lower(query_text), '[\pL\pN]+'))) AS word
    FROM search_requests
)"""


def build_bm25_ctes(text_expr: str) -> str:
    """Build CTEs ending in ``matches``: BM25 scores over ``text_expr`` per search and matching movie."""
    return rf"""{SEARCH_TERMS_CTES},
texts AS (
    SELECT movie_id, regexp_extract_all(lower({text_expr}), '[\pL\pN]+') AS terms, len(terms) AS dl
    FROM catalog WHERE dl > 0
),
postings AS (
    SELECT movie_id, dl, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT movie_id, dl, unnest(terms) AS word FROM texts) GROUP BY 1, 2, 3
),
matches AS (
    SELECT search_id, k, movie_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
               / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM search_words JOIN postings USING (word),
         (SELECT count(*) AS n, avg(dl) AS avgdl FROM texts)
    GROUP BY 1, 2, 3
)"""


SEARCH_TITLE = f"{build_bm25_ctes('title')} FROM {build_top_k_subquery('matches', 'search_id', 'movie_id', 'k')}"

SEARCH_ALL_FIELDS = f"{build_bm25_ctes(ALL_FIELDS_EXPR)} FROM {build_top_k_subquery('matches', 'search_id', 'movie_id', 'k')}"

SEARCH_THEN_SIMILAR = f"""{build_bm25_ctes(ALL_FIELDS_EXPR)},
seeds AS (SELECT search_id, movie_id AS seed_id FROM {build_top_k_subquery("matches", "search_id", "movie_id", 1)}),
pairs AS (FROM seeds JOIN similarities USING (seed_id))
SELECT search_id, rank, seed_id, movie_id, score
FROM {build_top_k_subquery("pairs", "search_id, seed_id", "movie_id", 5)}"""

PERSONALIZED_SEARCH = f"""{SEARCH_TERMS_CTES},
matches AS (
    SELECT DISTINCT search_id, k, movie_id, score
    FROM search_words
    JOIN (SELECT movie_id, unnest(words) AS word FROM candidates) USING (word)
    JOIN predictions USING (user_id, movie_id)
)
FROM {build_top_k_subquery("matches", "search_id", "movie_id", "k")}"""
