"""Common table expressions (CTEs) shared by this package's DuckDB reference queries.

The queries run against views named after the input tables. They deliberately score every pair by
brute force, so they validate the Spark plans without relying on the same optimizations.
"""

COMMON_CTES = r"""
WITH RECURSIVE
cleaned AS (
    SELECT movie_id, change_id, changed_at, tmdb_id::VARCHAR AS tmdb_id,
           coalesce(nullif(rtrim(regexp_extract(title, '(?s)^(.*?)\([0-9]{4}\)', 1), ' '), ''),
                    title) AS title,
           coalesce(try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT), 1970)
               AS release_year,
           string_split(lower(genres), '|') AS genres
    FROM (FROM movies UNION ALL BY NAME FROM movie_changes)
),
clean_movies AS (
    SELECT movie_id, title, release_year, genres FROM cleaned WHERE change_id IS NULL
),
latest_changes AS (
    FROM cleaned WHERE change_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1
),
catalog AS (
    SELECT m.*, l.tmdb_id::VARCHAR AS tmdb_id, model,
           regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{N}]+') AS words,
           coalesce('https://image.example.org/t/p/w500' || poster_path, '') AS poster_url
    FROM clean_movies m JOIN links l USING (movie_id)
    LEFT JOIN movie_models USING (movie_id) LEFT JOIN posters p ON p.tmdb_id = l.tmdb_id
),
models AS (
    SELECT *, coalesce(len(model.factor) = 20
                       AND len([x FOR x IN model.factor IF isfinite(x)]) = 20, false) AS usable
    FROM (SELECT 'user' AS side, user_id AS id, model FROM user_models
          UNION ALL SELECT 'movie', movie_id, model FROM movie_models)
),
vectors AS (
    SELECT *, [CASE WHEN norm = 0 THEN 0 ELSE x / norm END FOR x IN v] AS unit
    FROM (SELECT *, model.factor::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
          FROM models WHERE usable)
),
user_vectors AS MATERIALIZED (
    SELECT id AS user_id, model, v, unit FROM vectors WHERE side = 'user'
),
movie_vectors AS MATERIALIZED (
    SELECT id AS movie_id, model, v, unit FROM vectors WHERE side = 'movie'
),
candidates AS MATERIALIZED (SELECT c.*, v, unit FROM catalog c JOIN movie_vectors USING (movie_id)),
in_service AS (
    SELECT 'user' AS side, user_id AS id, NULL::VARCHAR AS title, model FROM user_models
    UNION ALL SELECT 'movie', movie_id, title, model FROM catalog
),
after_changes AS (
    SELECT 'movie' AS side, movie_id AS id, title, release_year, genres, tmdb_id, change_id, model
    FROM (FROM latest_changes
          UNION ALL BY NAME FROM catalog ANTI JOIN latest_changes USING (movie_id))
    UNION ALL BY NAME SELECT 'user' AS side, user_id AS id, model FROM user_models
),
predictions AS NOT MATERIALIZED (
    SELECT user_id, movie_id, release_year, list_dot_product(u.v, c.v) AS score
    FROM user_vectors u, candidates c
),
similarities AS NOT MATERIALIZED (
    SELECT s.movie_id AS seed_id, c.movie_id, list_dot_product(s.unit, c.unit) AS score
    FROM candidates s JOIN candidates c ON s.movie_id <> c.movie_id
),
events AS (
    SELECT *, CASE WHEN rated_at BETWEEN 0 AND 253402300799
                   THEN make_timestamp(rated_at * 1000000) END AS rated_time
    FROM ratings
),
valid_events AS (
    FROM events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
timed_events AS (
    SELECT user_id, movie_id, rating, rated_time FROM valid_events WHERE rated_time IS NOT NULL
),
ranked_events AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT
               AS rank, movie_id, rating
    FROM valid_events
),
scored_events AS (
    SELECT e.*, list_dot_product(u.v, m.v) - rating AS error,
           coalesce(u.model.version_id, '') AS user_version,
           coalesce(m.model.version_id, '') AS movie_version
    FROM valid_events e
    LEFT JOIN user_vectors u USING (user_id) LEFT JOIN movie_vectors m USING (movie_id)
),
likes AS (SELECT DISTINCT user_id, movie_id FROM valid_events WHERE rating >= 4),
known_users AS (
    SELECT user_id FROM ratings WHERE user_id IS NOT NULL UNION SELECT user_id FROM user_models
),
checked_lines AS (
    SELECT *, string_split(line_text, ',') AS fields,
           CASE WHEN line_text = '' THEN 'blank'
                WHEN len(fields) <> 4 THEN 'field_count'
                WHEN NOT regexp_full_match(fields[1], '\d{1,18}|"\d{1,18}"') THEN 'user_id'
                WHEN NOT regexp_full_match(fields[2], '\d{1,18}|"\d{1,18}"') THEN 'movie_id'
                WHEN NOT regexp_full_match(fields[3], '\d{1,18}(\.\d+)?|"\d{1,18}(\.\d+)?"')
                    THEN 'rating'
                WHEN NOT regexp_full_match(fields[4], '\d{1,11}|"\d{1,11}"') THEN 'timestamp'
           END AS reason
    FROM rating_lines WHERE line_text <> 'userId,movieId,rating,timestamp'
),
good_lines AS (
    SELECT line_id, file_name, try_cast(trim(fields[1], '"') AS BIGINT) AS user_id,
           try_cast(trim(fields[2], '"') AS BIGINT) AS movie_id,
           try_cast(trim(fields[3], '"') AS DOUBLE) AS rating,
           make_timestamp(try_cast(trim(fields[4], '"') AS BIGINT) * 1000000) AS rated_time
    FROM checked_lines WHERE reason IS NULL
),
parsed_exports AS (
    SELECT export_id, user_id, movie_id, version_id,
           [try_cast(split_part(t, '|', 2) AS FLOAT) FOR t IN string_split(factor_text, ' ')]
               AS factor,
           CASE WHEN regexp_full_match(trained_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(trained_at, '%Y-%m-%d %H:%M:%S') END AS trained_at
    FROM factor_exports
    WHERE regexp_full_match(factor_text || ' ', '(\d+\|-?\d+(\.\d+)?([eE][+-]?\d+)? ){20}')
),
imported AS (
    SELECT side, id, export_id, factor, version_id, trained_at
    FROM (SELECT 'user' AS side, user_id AS id, * FROM parsed_exports
          UNION ALL SELECT 'movie', movie_id, * FROM parsed_exports)
    WHERE id IS NOT NULL AND len([x FOR x IN factor IF isfinite(x)]) = 20
    QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY export_id DESC) = 1
),
published AS (
    SELECT side, id, title, export_id,
           if(export_id IS NULL, model.factor, factor) AS factor,
           if(export_id IS NULL, model.version_id, version_id) AS version_id,
           if(export_id IS NULL, model.trained_at, trained_at) AS trained_at
    FROM in_service FULL JOIN imported USING (side, id)
    WHERE side = 'user' OR id IN (SELECT movie_id FROM catalog)
),
asked AS MATERIALIZED (
    SELECT *, [CASE WHEN NOT by_cosine OR norm = 0 THEN x ELSE x / norm END FOR x IN v] AS q
    FROM (SELECT r.*, coalesce(num, 10) AS k,
                 kind <> 'user_recs' AND (kind <> 'vector' OR cosine IS TRUE) AS by_cosine,
                 CASE WHEN kind = 'similar_movies' THEN c.v
                      WHEN kind IN ('user_recs', 'similar_users') THEN u.v
                      WHEN kind = 'vector' AND len(query_vec) = 20
                           AND len([x FOR x IN query_vec IF isfinite(x)]) = 20 THEN query_vec
                 END AS own, own AS v, sqrt(list_sum([x * x FOR x IN own])) AS norm
          FROM rec_requests r
          LEFT JOIN candidates c USING (movie_id) LEFT JOIN user_vectors u USING (user_id))
),
passing AS NOT MATERIALIZED (
    SELECT request_id, kind, k, a.movie_id AS seed_id, c.movie_id,
           list_dot_product(q, if(by_cosine, c.unit, c.v)) AS score
    FROM asked a, candidates c
    WHERE (genre IS NULL OR list_contains(genres, genre))
      AND (year_from IS NULL OR release_year >= year_from)
      AND (year_to IS NULL OR release_year <= year_to)
      AND (title_has IS NULL OR list_contains(words, lower(title_has)))
      AND (title_lacks IS NULL OR NOT list_contains(words, lower(title_lacks)))
),
movie_hits AS NOT MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY kind, request_id
                                 ORDER BY round(score, 6) DESC, movie_id)::INT AS rank
    FROM passing
    WHERE score IS NOT NULL AND kind <> 'similar_users'
      AND (kind <> 'similar_movies' OR movie_id <> seed_id)
    QUALIFY rank <= k
)
"""


def build_top_k_subquery(
    source: str, group_by: str, item_col: str, k: int | str, extra: str = ""
) -> str:
    """Build a subquery that ranks ``source`` by score and keeps the top ``k`` items per group."""
    return f"""(
    SELECT {group_by}, row_number() OVER (PARTITION BY {group_by} ORDER BY round(score, 6) DESC, {item_col})::INT
               AS rank, {item_col}, score {extra}
    FROM {source} QUALIFY rank <= {k})"""
