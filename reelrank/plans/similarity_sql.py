"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.similarity`."""

from reelrank.plans.dataset_sql import COMMON_CTES, build_top_k_subquery

SIMILAR_MOVIES = f"{COMMON_CTES} FROM {build_top_k_subquery('similarities', 'seed_id', 'movie_id', 10)}"

SIMILAR_WITHIN_GENRE = f"""{COMMON_CTES},
allowed AS (
    FROM similarities JOIN candidates USING (movie_id) WHERE list_contains(genres, 'children')
)
FROM {build_top_k_subquery("allowed", "seed_id", "movie_id", 5)}"""

SIMILAR_WITHOUT_TERM = f"""{COMMON_CTES},
allowed AS (
    FROM similarities JOIN candidates USING (movie_id) WHERE NOT list_contains(words, 'matrix')
)
FROM {build_top_k_subquery("allowed", "seed_id", "movie_id", 5)}"""

SIMILAR_USERS = f"""{COMMON_CTES},
pairs AS (
    SELECT a.user_id, b.user_id AS similar_user_id, list_dot_product(a.unit, b.unit) AS score
    FROM user_vectors a JOIN user_vectors b ON a.user_id <> b.user_id
)
FROM {build_top_k_subquery("pairs", "user_id", "similar_user_id", 10)}"""

SIMILAR_MOVIE_GROUPS = f"""{COMMON_CTES},
joined AS MATERIALIZED (FROM similarities WHERE round(score, 6) >= 0.985),
reached AS (
    SELECT movie_id, movie_id AS other FROM candidates
    UNION
    SELECT r.movie_id, j.movie_id FROM reached r JOIN joined j ON j.seed_id = r.other
)
SELECT movie_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1"""
