"""Count the movies matching each request's filters without joining requests to movies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.requests import genre_tag, movie_tags, word_tag
from reelrank.operators.skew import salted_join
from reelrank.scratch import materialize

# Wildcard tag added to every movie, so that a set of required tags is never empty.
ANY_MOVIE = "any"


def count_candidates(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the ``movies`` matching each request's filters, as ``request_id, n_candidates``.

    Counts the movies with the required tags and subtracts those that also have the excluded word.
    Each distinct tag set is counted once per year, regardless of how many requests use it.
    """
    required_tags = [
        F.lit(ANY_MOVIE),
        genre_tag(F.col("genre")),
        word_tag(F.col("title_has")),
    ]
    excluded_tag = word_tag(F.col("title_lacks"))
    terms = F.array(
        _signed_term(required_tags, 1),
        F.when(
            excluded_tag.isNotNull(), _signed_term([*required_tags, excluded_tag], -1)
        ),
    )
    request_terms = requests.select("request_id", F.inline(F.array_compact(terms)))
    distinct_terms = materialize(request_terms.select("term").distinct()).select(
        "term", "term.*"
    )
    year = F.col("release_year")
    term_counts = (
        salted_join(
            distinct_terms,
            _count_by_year(distinct_terms.select("tag_set"), movies),
            "tag_set",
        )
        .filter(
            year.between(F.coalesce("year_from", year), F.coalesce("year_to", year))
        )
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
    )
    return (
        salted_join(request_terms, term_counts, "term", "left")
        .groupBy("request_id")
        .agg(F.sum(F.col("sign") * F.coalesce("count", F.lit(0))).alias("n_candidates"))
    )


def _signed_term(tags: list[Column], sign: int) -> Column:
    tag_set = F.sort_array(F.array_distinct(F.array_compact(F.array(*tags))))
    term = F.struct(tag_set.alias("tag_set"), "year_from", "year_to")
    return F.struct(term.alias("term"), F.lit(sign).alias("sign"))


def _count_by_year(tag_sets: DataFrame, movies: DataFrame) -> DataFrame:
    """Count movies per tag set and four-digit year, reading only those with its rarest tag."""
    tags = F.array_append(movie_tags(), ANY_MOVIE).alias("tags")
    tagged_movies = materialize(movies.select("movie_id", "release_year", tags))
    postings = tagged_movies.select("movie_id", F.explode("tags").alias("tag"))
    exploded_tags = (
        tag_sets.distinct()
        .withColumn("tag", F.explode("tag_set"))
        .filter((F.col("tag") != ANY_MOVIE) | (F.size("tag_set") == 1))
    )
    rarest_tags = (
        salted_join(exploded_tags, postings.groupBy("tag").count(), "tag")
        .groupBy("tag_set")
        .agg(F.min_by("tag", F.struct("count", "tag")).alias("tag"))
    )
    return (
        salted_join(postings, rarest_tags, "tag")
        .join(tagged_movies, "movie_id")
        .filter(F.forall("tag_set", lambda tag: F.array_contains("tags", tag)))
        .groupBy("tag_set", "release_year")
        .count()
    )
