"""Generate batch recommendations for tables of users and movies.

``users`` have ``user_id`` and a valid ``vector``; ``movies`` have ``movie_id``, a valid ``vector``
and catalog columns. To restrict the users or candidate movies, filter the input: this happens
before top-k selection, so lists keep their full length. Every list is ranked from 1 by score
rounded to six decimal places, then by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import distinct_genres
from reelrank.functions.vectors import VECTOR_DIM, cosine, dot, is_valid_vector, norm
from reelrank.operators.ranking import by_score, number_rows, top_k_per_group
from reelrank.operators.ratings import (
    get_rating_sort_order,
    get_liked_pairs,
    filter_valid_ratings,
)
from reelrank.operators.skew import HotKeys, salted_join
from reelrank.operators.vector_search import COSINE, DOT, EXACT, build_index
from reelrank.scratch import materialize

# Up to this many genre labels are broadcast.
MAX_BROADCAST_GENRES = 10_000


def recommend(
    users: DataFrame,
    movies: DataFrame,
    k: int,
    seen: DataFrame | None = None,
    effort: float = EXACT,
) -> DataFrame:
    """Return each user's ``k`` highest predicted ratings as ``user_id, rank, movie_id, score``.

    User-movie pairs in ``seen`` are excluded. An ``effort`` below 1 makes the search approximate,
    trading recall for speed on large catalogs; see :mod:`reelrank.operators.vector_search`.
    """
    queries = users.select("user_id", "vector")
    return _find_nearest_neighbors(queries, movies, "movie_id", DOT, k, seen, effort)


def recommend_users_for_movies(
    movies: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Return each movie's ``k`` highest predicted ratings as ``movie_id, rank, user_id, score``."""
    return _find_nearest_neighbors(
        movies.select("movie_id", "vector"), users, "user_id", DOT, k
    )


def find_similar(
    seeds: DataFrame,
    candidates: DataFrame,
    id_column: str,
    k: int,
    effort: float = EXACT,
) -> DataFrame:
    """Find each seed's ``k`` nearest candidates by cosine similarity.

    Returns ``seed_id, rank, <id_column>, score`` and works for both movies and users. The seed is
    excluded by id, so another candidate with an identical vector is retained, and a seed that is
    not in ``candidates`` keeps its best match.
    """
    seed_id = F.col(id_column)
    queries = seeds.select(seed_id.alias("seed_id"), "vector", seed_id.alias("not_id"))
    return _find_nearest_neighbors(
        queries, candidates, id_column, COSINE, k, effort=effort
    )


def match_vectors(
    queries: DataFrame,
    movies: DataFrame,
    k: int,
    by_cosine: bool = False,
    width: int = VECTOR_DIM,
) -> DataFrame:
    """Return the top ``k`` movies per valid query vector as ``query_id, rank, movie_id, score``."""
    valid_queries = queries.select("query_id", "vector").filter(
        is_valid_vector(F.col("vector"), width)
    )
    return _find_nearest_neighbors(
        valid_queries, movies, "movie_id", COSINE if by_cosine else DOT, k
    )


def _find_nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    id_column: str,
    metric: str,
    k: int,
    seen: DataFrame | None = None,
    effort: float = EXACT,
) -> DataFrame:
    key_columns = [name for name in queries.columns if name not in ("vector", "not_id")]
    items = items.select(F.col(id_column).alias("item_id"), "vector")
    if seen is None:
        index = build_index(
            items, metric, k + ("not_id" in queries.columns), askers=queries
        )
    else:
        index = build_index(items, metric, askers=queries)
        seen = (
            seen.select("user_id", "movie_id")
            .dropna()
            .withColumnRenamed(id_column, "item_id")
        )
    search_queries = queries.withColumns(
        {"k": F.lit(k), "effort": F.lit(float(effort))}
    )
    hits = index.top_k(search_queries, key_columns, seen)
    return hits.withColumnRenamed("item_id", id_column)


def recommend_per_genre(users: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` movies per user and genre: ``user_id, genre, rank, movie_id, score``."""
    tags = F.coalesce(distinct_genres("genres"), F.array().cast("array<string>")).alias(
        "tags"
    )
    items = materialize(
        movies.select(F.col("movie_id").alias("item_id"), "vector", tags)
    )
    genres, n_genres = number_rows(
        items.select(F.explode("tags").alias("shelf")).distinct(), "shelf"
    )
    genre_number = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(max(n_genres - 1, 0)))
    )
    user_genre_pairs = users.select(
        "user_id", "vector", F.lit(k).alias("k"), genre_number.alias("number")
    )
    if n_genres <= MAX_BROADCAST_GENRES:
        queries = user_genre_pairs.join(F.broadcast(genres), "number")
    else:
        queries = salted_join(user_genre_pairs, genres, "number")
    index = build_index(
        items, DOT, useful_copies=k, askers=users.select("user_id", "vector")
    )
    hits = index.top_k(queries.drop("number"), ["user_id", "shelf"])
    return hits.withColumnsRenamed({"shelf": "genre", "item_id": "movie_id"})


def recommend_most_rated(
    user_ids: DataFrame, movies: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Recommend the same ``k`` most rated movies to every user, scored by valid rating count."""
    rating_counts = filter_valid_ratings(ratings).groupBy("movie_id").count()
    top_movies = (
        movies.join(rating_counts, "movie_id", "left")
        .select("movie_id", F.coalesce("count", F.lit(0)).cast("double").alias("score"))
        .orderBy(*by_score("movie_id"))
        .limit(k)
    )
    entry = F.struct((-F.col("score")).alias("order"), "movie_id", "score")
    ranked_entries = top_movies.agg(F.sort_array(F.collect_list(entry))).scalar()
    user_lists = user_ids.select("user_id", ranked_entries.alias("chart"))
    return user_lists.select(
        "user_id", F.posexplode("chart").alias("place", "entry")
    ).select(
        "user_id", (F.col("place") + 1).alias("rank"), "entry.movie_id", "entry.score"
    )


def recommend_similar_to_favourite(
    ratings: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Recommend the ``k`` unrated movies nearest to each user's top-rated movie, ``seed_id``."""
    movies = materialize(movies.select("movie_id", "vector"))
    scorable_ratings = salted_join(
        filter_valid_ratings(ratings), movies.select("movie_id"), "movie_id"
    )
    favourites = top_k_per_group(
        scorable_ratings, ["user_id"], get_rating_sort_order(), 1
    ).select("user_id", "movie_id")
    seeds = salted_join(materialize(favourites), movies, "movie_id")
    queries = seeds.select("user_id", F.col("movie_id").alias("seed_id"), "vector")
    hits = _find_nearest_neighbors(queries, movies, "movie_id", COSINE, k, seen=ratings)
    return hits.select("user_id", "rank", "seed_id", "movie_id", "score")


def explain(
    recommendations: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    width: int = VECTOR_DIM,
) -> DataFrame:
    """Annotate each recommendation with the most similar other movie the user likes, if any.

    Each like is compared only with that user's few recommendations, and hot users are salted.
    """
    recommendations = materialize(recommendations.select("user_id", "rank", "movie_id"))
    movies_with_norms = materialize(
        movies.select("movie_id", "vector", norm("vector", width).alias("norm"))
    )
    hot_movies, hot_users = (
        HotKeys.of(ratings, key) for key in ("movie_id", "user_id")
    )
    likes = salted_join(
        get_liked_pairs(ratings), movies_with_norms, "movie_id", hot=hot_movies
    )
    likes = likes.withColumnsRenamed(
        {name: f"liked_{name}" for name in movies_with_norms.columns}
    )
    similarity = cosine(
        dot("vector", "liked_vector", width), F.col("norm"), F.col("liked_norm")
    )
    scored_pairs = (
        salted_join(
            likes,
            salted_join(recommendations, movies_with_norms, "movie_id"),
            "user_id",
            hot=hot_users,
        )
        .filter(F.col("liked_movie_id") != F.col("movie_id"))
        .select("user_id", "movie_id", "liked_movie_id", similarity.alias("similarity"))
    )
    key_columns = ["user_id", "movie_id"]
    best_matches = top_k_per_group(
        scored_pairs, key_columns, by_score("liked_movie_id", "similarity"), 1
    ).drop("rank")
    return recommendations.join(best_matches, key_columns, "left").select(
        *recommendations.columns, "liked_movie_id", "similarity"
    )
