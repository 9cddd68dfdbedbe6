"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.models`."""

from reelrank.plans.dataset_sql import COMMON_CTES

FLATTEN_MODELS = f"""{COMMON_CTES}
SELECT side, id, model.*, len(model.factor)::INT AS n_values, usable
FROM models WHERE model.factor IS NOT NULL"""

MODEL_COVERAGE = f"""{COMMON_CTES}
SELECT side,
       CASE WHEN model.factor IS NULL THEN 'missing'
            WHEN NOT usable THEN 'unusable'
            WHEN len([x FOR x IN model.factor IF x <> 0]) = 0 THEN 'zero'
            ELSE 'usable' END AS state,
       coalesce(model.version_id, '') AS version_id,
       count(*) AS n_ids, max(model.trained_at) AS last_trained_at
FROM (SELECT 'user' AS side, user_id AS id FROM known_users
      UNION ALL SELECT 'movie', movie_id FROM catalog)
LEFT JOIN models USING (side, id) GROUP BY 1, 2, 3"""

ATTACH_MOVIE_MODELS = f"""{COMMON_CTES}
SELECT movie_id, title, release_year, genres, tmdb_id, model.* FROM catalog"""

IMPORT_FACTORS = f"{COMMON_CTES} FROM imported"

PUBLISH_EXPORTED_MODEL = f"""{COMMON_CTES}
SELECT side, id, title, export_id IS NOT NULL AS updated, factor, version_id, trained_at
FROM published"""

MAINTAINED_STORE = f"""{COMMON_CTES},
stored_ratings AS (
    SELECT user_id, movie_id FROM timed_events UNION ALL SELECT user_id, movie_id FROM good_lines
),
counts AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM stored_ratings GROUP BY 2
    UNION ALL SELECT 'movie', movie_id, count(*) FROM stored_ratings GROUP BY 2
),
records AS (
    FROM after_changes s FULL JOIN imported USING (side, id) WHERE side = 'user' OR s.id IS NOT NULL
)
SELECT side, id, title, release_year, genres, tmdb_id, change_id, export_id,
       if(export_id IS NULL, model.factor, factor) AS factor,
       if(export_id IS NULL, model.version_id, version_id) AS version_id,
       if(export_id IS NULL, model.trained_at, trained_at) AS trained_at,
       coalesce(n, 0) AS n_ratings
FROM records LEFT JOIN counts USING (side, id)"""
