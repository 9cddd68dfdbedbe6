"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.serving`."""

from reelrank.plans.dataset_sql import COMMON_CTES, build_top_k_subquery

_OTHER_USERS_CTES = f"""{COMMON_CTES},
other_users AS (
    SELECT request_id, k, u.user_id, list_dot_product(q, u.unit) AS score
    FROM asked a JOIN user_vectors u ON u.user_id <> a.user_id
    WHERE kind = 'similar_users' AND q IS NOT NULL
)"""

ANSWER_REQUESTS = f"""{_OTHER_USERS_CTES},
lists AS (
    SELECT request_id, list(id ORDER BY rank) AS hit_ids, list(score ORDER BY rank) AS scores
    FROM (SELECT request_id, rank, movie_id AS id, score FROM movie_hits
          UNION ALL FROM {build_top_k_subquery("other_users", "request_id", "user_id", "k")})
    GROUP BY 1
)
SELECT request_id,
       CASE WHEN q IS NOT NULL THEN 'ok'
            WHEN kind IN ('user_recs', 'similar_movies', 'similar_users', 'vector') THEN 'no_vector'
            ELSE 'bad_kind' END AS status,
       coalesce(hit_ids, []) AS hit_ids, coalesce(scores, []) AS scores
FROM asked LEFT JOIN lists USING (request_id)"""

SERVE_HIT_RECORDS = f"""{_OTHER_USERS_CTES},
entries AS (
    SELECT request_id, rank, movie_id AS id, score, 'movie' AS side FROM movie_hits
    UNION ALL SELECT *, 'user' FROM {build_top_k_subquery("other_users", "request_id", "user_id", "k")}
    UNION ALL SELECT request_id, 0, movie_id, NULL, 'movie' FROM asked
              WHERE kind = 'similar_movies' AND q IS NOT NULL
    UNION ALL SELECT request_id, 0, user_id, NULL, 'user' FROM asked
              WHERE kind IN ('user_recs', 'similar_users') AND q IS NOT NULL
),
records AS (
    SELECT 'movie' AS side, movie_id AS id, * FROM catalog
    UNION ALL BY NAME SELECT 'user' AS side, user_id AS id, model FROM user_models
)
SELECT request_id, rank, side, id, score, title, release_year, genres, tmdb_id, model.*
FROM entries JOIN records USING (side, id)"""

FETCH_STORED_RECORDS = f"""{COMMON_CTES},
calls AS (
    SELECT 'movie' AS side, lookup_id AS call_id, list_pos, movie_id AS id FROM lookup_requests
    UNION ALL SELECT 'user', request_id, 1, user_id FROM rec_requests
              WHERE kind IN ('user_recs', 'similar_users')
)
SELECT side, call_id, list_pos, id, s.id IS NOT NULL AS found, title, release_year, genres, tmdb_id,
       if(side = 'user', model.factor, NULL) AS factor, model.version_id,
       if(side = 'user', model.trained_at, NULL) AS trained_at
FROM calls LEFT JOIN after_changes s USING (side, id)"""

COUNT_REQUEST_CANDIDATES = f"""{COMMON_CTES}
SELECT request_id, coalesce(n, 0) AS n_candidates
FROM rec_requests
LEFT JOIN (SELECT request_id, count(*) AS n FROM passing GROUP BY 1) USING (request_id)"""

SCORE_VECTOR_REQUESTS = f"""{COMMON_CTES}
SELECT request_id, rank, movie_id, score FROM movie_hits WHERE kind = 'vector'"""

USER_REQUEST_HITS = f"""{COMMON_CTES}
SELECT request_id, rank, movie_id, score FROM movie_hits WHERE kind = 'user_recs'"""

SIMILAR_REPORT = f"""{COMMON_CTES}
SELECT request_id, rank, s.title AS seed_title, s.poster_url AS seed_poster_url,
       c.movie_id, c.title, c.poster_url, round(score, 3) AS score
FROM movie_hits h JOIN catalog s ON s.movie_id = h.seed_id JOIN catalog c ON c.movie_id = h.movie_id
WHERE kind = 'similar_movies'"""

USER_REPORT = f"""{COMMON_CTES},
entries AS (
    SELECT request_id, 'recommended' AS section, rank, movie_id, round(score, 3) AS score
    FROM movie_hits WHERE kind = 'user_recs'
    UNION ALL
    SELECT request_id, 'rated', rank, e.movie_id, NULL
    FROM rec_requests JOIN ranked_events e USING (user_id)
    WHERE kind = 'user_recs' AND rank <= coalesce(num_last, 10)
)
SELECT request_id, section, rank, movie_id, title, poster_url, score
FROM entries JOIN catalog USING (movie_id)"""
