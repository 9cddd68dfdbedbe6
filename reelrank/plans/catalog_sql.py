"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.catalog`."""

from reelrank.plans.dataset_sql import COMMON_CTES

CLEAN_CATALOG = f"{COMMON_CTES} FROM clean_movies"

LINKED_MOVIES = (
    f"{COMMON_CTES} SELECT movie_id, title, release_year, genres, tmdb_id FROM catalog"
)

MOVIES_IN_YEAR_RANGE = f"""{COMMON_CTES}
SELECT movie_id, title, release_year FROM catalog WHERE release_year >= 2012"""

MOVIES_IN_GENRE = f"""{COMMON_CTES}
SELECT movie_id, title, genres FROM catalog WHERE list_contains(genres, 'children')"""

MOVIES_WITH_TITLE_TERM = f"""{COMMON_CTES}
SELECT movie_id, title, release_year FROM catalog WHERE list_contains(words, 'matrix')"""

MOVIES_WITHOUT_TITLE_TERM = f"""{COMMON_CTES}
SELECT movie_id, title, release_year FROM catalog WHERE NOT list_contains(words, 'matrix')"""

MOVIES_WITH_MODEL = f"""{COMMON_CTES}
SELECT movie_id, title, model.version_id FROM catalog WHERE model.factor IS NOT NULL"""

LOOKUP_MOVIES = f"""{COMMON_CTES}
SELECT r.*, title, tmdb_id FROM lookup_requests r JOIN catalog USING (movie_id)"""

ATTACH_POSTER_URLS = f"{COMMON_CTES} SELECT movie_id, tmdb_id, poster_url FROM catalog"

UPSERT_CATALOG = f"""{COMMON_CTES}
SELECT movie_id, title, release_year, genres, tmdb_id, model.version_id, 'kept' AS action
FROM catalog ANTI JOIN latest_changes USING (movie_id)
UNION ALL
SELECT movie_id, title, release_year, genres, tmdb_id, NULL,
       if(movie_id IN (SELECT movie_id FROM catalog), 'replaced', 'inserted')
FROM latest_changes"""
