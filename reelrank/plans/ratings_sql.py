"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.ratings`."""

from reelrank.plans.dataset_sql import COMMON_CTES

RATINGS_WITH_TIMES = (
    f"{COMMON_CTES} SELECT user_id, movie_id, rating, rated_time FROM events"
)

RATINGS_IN_PERIOD = f"""{RATINGS_WITH_TIMES}
WHERE rated_time >= TIMESTAMP '2016-01-01' AND rated_time < TIMESTAMP '2016-02-01'"""

RATINGS_OF_REQUESTED_USERS = f"""{RATINGS_WITH_TIMES}
WHERE user_id IN (SELECT user_id FROM rec_requests WHERE kind = 'user_recs')"""

COUNT_RATINGS_BY_MONTH = f"""{COMMON_CTES}
SELECT coalesce(strftime(rated_time, '%Y-%m'), 'unknown') AS period, count(*) AS n_ratings
FROM events GROUP BY 1
UNION ALL SELECT 'all', count(*) FROM events"""

USER_TOP_RATED = f"""{COMMON_CTES}
SELECT e.*, title, tmdb_id FROM ranked_events e JOIN catalog USING (movie_id) WHERE rank <= 10"""

MOVIE_RATING_STATS = f"""{COMMON_CTES}
SELECT movie_id, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, max(rated_time) AS last_rated
FROM catalog LEFT JOIN valid_events USING (movie_id) GROUP BY 1"""

UNPUBLISHABLE_MOVIES = f"""{COMMON_CTES}
SELECT movie_id,
       CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'no_link'
            WHEN movie_id IN (SELECT movie_id FROM links) THEN 'no_movie'
            ELSE 'neither' END AS reason,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM valid_events ANTI JOIN catalog USING (movie_id) GROUP BY 1"""

EXACT_DISTINCT_RATERS = f"""{COMMON_CTES}
SELECT genre, release_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM (SELECT movie_id, release_year, unnest(list_distinct(genres)) AS genre FROM catalog)
JOIN valid_events USING (movie_id) WHERE genre <> '' GROUP BY 1, 2"""

INFER_FILE_SCHEMAS = rf"""{COMMON_CTES},
cells AS (
    SELECT file_name, unnest(['userId', 'movieId', 'rating', 'timestamp']) AS field,
           nullif(regexp_replace(unnest(fields), '(?s)^"(.*)"$', '\1'), '') AS cell
    FROM checked_lines WHERE len(fields) = 4
    UNION ALL
    SELECT file_name, unnest(['userId', 'movieId', 'rating', 'timestamp']), NULL FROM rating_lines
)
SELECT file_name, field, count(cell) AS n_values,
       CASE WHEN bool_and(regexp_full_match(cell, '-?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, 'NaN|-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       inferred_type = 'bigint' OR (inferred_type = 'double' AND field = 'rating') AS fits
FROM cells GROUP BY 1, 2"""

REJECTED_RATING_LINES = f"""{COMMON_CTES}
SELECT line_id, file_name, line_text, reason FROM checked_lines WHERE reason IS NOT NULL"""

APPEND_RATING_FILES = f"""{COMMON_CTES}
SELECT *, NULL::VARCHAR AS file_name FROM timed_events
UNION ALL SELECT user_id, movie_id, rating, rated_time, file_name FROM good_lines"""

MERGE_LATEST_RATINGS = f"""
SELECT user_id, movie_id, rating, rated_time FROM ({APPEND_RATING_FILES})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_time DESC, rating DESC) = 1"""
