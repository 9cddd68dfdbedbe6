"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.evaluation`."""

from reelrank.plans.dataset_sql import COMMON_CTES, build_top_k_subquery

TOP_TEN_CTES = f"{COMMON_CTES}, lists AS {build_top_k_subquery('predictions', 'user_id', 'movie_id', 10)}"

PREDICT_RATINGS = f"""{COMMON_CTES}
SELECT user_id, movie_id, list_dot_product(u.v, m.v) AS score,
       list_dot_product(u.unit, m.unit) AS cosine
FROM (SELECT DISTINCT user_id, movie_id FROM ratings)
LEFT JOIN user_vectors u USING (user_id) LEFT JOIN movie_vectors m USING (movie_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""

STORED_MODEL_ERROR = f"""{COMMON_CTES}
SELECT user_version, movie_version, count(*) AS n_ratings, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, avg(error) AS mean_error
FROM scored_events WHERE error IS NOT NULL GROUP BY 1, 2"""

SORTED_ABSOLUTE_ERRORS = f"""{COMMON_CTES}
SELECT abs(error) AS abs_error FROM scored_events WHERE error IS NOT NULL ORDER BY 1"""

RANKING_QUALITY = f"""{TOP_TEN_CTES},
relevant AS (
    SELECT DISTINCT user_id, movie_id
    FROM valid_events JOIN user_vectors USING (user_id) SEMI JOIN candidates USING (movie_id)
    WHERE rating >= 4 AND rated_at <= 253402300799 AND rated_at > epoch(model.trained_at)
),
totals AS (
    SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM relevant LEFT JOIN lists USING (user_id, movie_id) GROUP BY 1
)
SELECT user_id, n_relevant, n_hits, n_hits / 10 AS precision_at_10,
       n_hits / n_relevant AS recall_at_10,
       gain / list_sum([1 / log2(r + 2) FOR r IN range(least(n_relevant, 10))]) AS ndcg
FROM totals"""

RECOMMENDATION_EXPOSURE = f"""{TOP_TEN_CTES}
SELECT movie_id, count(rank) AS n_users, min(rank) AS best_rank,
       count(rank) / greatest((SELECT count(*) FROM user_vectors), 1) AS user_share
FROM candidates LEFT JOIN lists USING (movie_id) GROUP BY 1"""

RECOMMENDATION_CHURN = f"""{TOP_TEN_CTES},
new_users AS MATERIALIZED (
    SELECT id AS user_id, factor::DOUBLE[] AS v FROM imported WHERE side = 'user'
),
new_movies AS MATERIALIZED (
    SELECT id AS movie_id, factor::DOUBLE[] AS v FROM imported
    WHERE side = 'movie' AND id IN (SELECT movie_id FROM catalog)
),
new_predictions AS (
    SELECT user_id, movie_id, list_dot_product(u.v, m.v) AS score FROM new_users u, new_movies m
),
new_lists AS {build_top_k_subquery("new_predictions", "user_id", "movie_id", 10)}
SELECT user_id,
       (SELECT movie_id FROM lists l WHERE l.user_id = u.user_id AND rank = 1) AS old_first,
       (SELECT movie_id FROM new_lists l WHERE l.user_id = u.user_id AND rank = 1) AS new_first,
       (SELECT count(*) FROM lists l SEMI JOIN new_lists USING (user_id, movie_id)
        WHERE l.user_id = u.user_id)::INT AS n_shared,
       (SELECT count(*) FROM lists l ANTI JOIN new_movies USING (movie_id)
        WHERE l.user_id = u.user_id)::INT AS n_unscored
FROM user_vectors u SEMI JOIN new_users USING (user_id)"""

SIMILAR_MOVIE_EVIDENCE = f"""{COMMON_CTES}
SELECT seed_id, rank, movie_id,
       (SELECT count(*) FROM likes WHERE movie_id = p.seed_id) AS n_seed_fans,
       (SELECT count(*) FROM likes WHERE movie_id = p.movie_id) AS n_movie_fans,
       (SELECT count(*) FROM likes a JOIN likes b USING (user_id)
        WHERE a.movie_id = p.seed_id AND b.movie_id = p.movie_id) AS n_both
FROM {build_top_k_subquery("similarities", "seed_id", "movie_id", 5)} p"""
