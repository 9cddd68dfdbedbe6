"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.recommendations`."""

from reelrank.plans.dataset_sql import COMMON_CTES, build_top_k_subquery

RECOMMEND_ALL_USERS = f"{COMMON_CTES} FROM {build_top_k_subquery('predictions', 'user_id', 'movie_id', 10)}"

MOVIE_AUDIENCE = f"{COMMON_CTES} FROM {build_top_k_subquery('predictions', 'movie_id', 'user_id', 10)}"

RECOMMEND_RECENT_RELEASES = f"""{COMMON_CTES},
recent AS (FROM predictions WHERE release_year >= 2012)
FROM {build_top_k_subquery("recent", "user_id", "movie_id", 5, ", release_year")}"""

RECOMMEND_UNSEEN = f"""{COMMON_CTES},
unseen AS (FROM predictions ANTI JOIN ratings USING (user_id, movie_id))
FROM {build_top_k_subquery("unseen", "user_id", "movie_id", 10)}"""

RECOMMEND_BY_GENRE = f"""{COMMON_CTES},
shelves AS (SELECT movie_id, unnest(list_distinct(genres)) AS genre FROM candidates),
shelved AS (FROM predictions JOIN shelves USING (movie_id) WHERE genre <> '')
FROM {build_top_k_subquery("shelved", "user_id, genre", "movie_id", 5)}"""

RECOMMEND_WITH_FALLBACK = f"""{COMMON_CTES},
popularity AS (
    SELECT movie_id, count(rating)::DOUBLE AS score
    FROM candidates LEFT JOIN valid_events USING (movie_id) GROUP BY 1
),
offers AS (
    SELECT user_id, movie_id, score, 'model' AS basis FROM predictions
    UNION ALL
    SELECT user_id, movie_id, score, 'popular'
    FROM (FROM known_users ANTI JOIN user_vectors USING (user_id)), popularity
)
FROM {build_top_k_subquery("offers", "user_id", "movie_id", 10, ", basis")}"""

BECAUSE_YOU_LIKED = f"""{COMMON_CTES},
seeds AS (
    SELECT user_id, arg_min(movie_id, rank) AS seed_id
    FROM ranked_events SEMI JOIN candidates USING (movie_id) GROUP BY 1
),
unseen AS (FROM seeds JOIN similarities USING (seed_id) ANTI JOIN ratings USING (user_id, movie_id))
SELECT user_id, rank, seed_id, movie_id, score
FROM {build_top_k_subquery("unseen", "user_id, seed_id", "movie_id", 5)}"""

EXPLAIN_RECOMMENDATIONS = f"""{COMMON_CTES},
lists AS MATERIALIZED {build_top_k_subquery("predictions", "user_id", "movie_id", 5)},
compared AS MATERIALIZED (
    SELECT l.user_id, s.* FROM lists l
    JOIN similarities s ON s.seed_id = l.movie_id
    JOIN likes ON likes.user_id = l.user_id AND likes.movie_id = s.movie_id
),
closest AS MATERIALIZED {build_top_k_subquery("compared", "user_id, seed_id", "movie_id", 1)}
SELECT l.user_id, l.rank, l.movie_id, c.movie_id AS liked_movie_id, c.score AS similarity
FROM lists l LEFT JOIN closest c ON c.user_id = l.user_id AND c.seed_id = l.movie_id"""
