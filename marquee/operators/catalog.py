"""Catalog lookups: title resolution, membership filters, descriptions and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.stats import UNRATED_DISPLAY_RATING, movie_avg_rating
from marquee.sources.movies_feed import IMPORT_MOVIES_SQL, SCAN_CATALOG_SQL, first_in_file_order
from marquee.sources.ratings_feed import IMPORT_RATINGS_SQL

DEFAULT_MOVIE_ID = 1
UNKNOWN = "unknown"
BRIEF_GENRES = 3


def resolve_title(requests: DataFrame, movies: DataFrame,
                  default_id: int = DEFAULT_MOVIE_ID) -> DataFrame:
    """``(request_id, movie_id, matched)``: the lowest-id movie whose name starts with the prefix.

    Matching is literal and case-sensitive; a null prefix matches nothing
    and an empty one matches every name.  Unmatched requests get
    ``default_id``.

    A prefix test is a theta join.  Instead of testing every request
    against every name, each name is expanded into its prefixes (one row
    per character position, so the index grows with the catalog text) and
    only the prefixes some request asked for survive a semi join.  The
    lowest id per prefix is then an ordinary partial aggregation and the
    requests meet it through an equi-join.
    """
    asked = (requests.select(F.col("title_prefix").alias("prefix"))
             .where(F.col("prefix").isNotNull()).distinct())
    return look_up_title(requests, title_index(movies, asked), default_id)


def title_index(movies: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """``(prefix, hit)``: the lowest movie id per name prefix, for the ``asked`` prefixes or for all."""
    names = movies.select("movie_id", "name").where(F.col("name").isNotNull())
    prefixes = names.select(
        "movie_id",
        F.explode(F.sequence(F.lit(0), F.length("name"))).alias("_len"),
        "name")
    index = prefixes.select("movie_id", F.expr("substring(name, 1, _len)").alias("prefix"))
    if asked is not None:
        index = index.join(asked, "prefix", "left_semi")
    return index.groupBy("prefix").agg(F.min("movie_id").alias("hit"))


def look_up_title(requests: DataFrame, index: DataFrame, default_id: int = DEFAULT_MOVIE_ID) -> DataFrame:
    """Resolve each request's title prefix with an index made by :func:`title_index`."""
    resolved = requests.select("request_id", F.col("title_prefix").alias("prefix"))
    return (resolved.join(index, "prefix", "left")
            .select("request_id",
                    F.coalesce("hit", F.lit(default_id)).cast("int").alias("movie_id"),
                    F.col("hit").isNotNull().alias("matched")))


def lookup_movies(table: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Rows of ``table`` (movies, details, ratings, ...) whose ``movie_id`` is in ``movie_ids``.

    A semi join against the id table, so a whole batch of lookups is one plan.
    """
    return table.join(movie_ids.select("movie_id").distinct(), "movie_id", "left_semi")


def known_users(user_ids: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct ``user_id`` of ``user_ids`` that have at least one rating.

    The rating side is filtered by the (small) set of asked users and then
    deduplicated, so the ratings are never shuffled whole.
    """
    asked = user_ids.select("user_id").distinct()
    return ratings.select("user_id").join(asked, "user_id", "left_semi").distinct()


def known_movies(movie_ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct ``movie_id`` of ``movie_ids`` listed in the catalog."""
    return (movie_ids.select("movie_id").distinct()
            .join(catalog.select("movie_id"), "movie_id", "left_semi"))


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """``(movie_id, title)``: the title of each movie's first catalog line."""
    return first_in_file_order(catalog.select("movie_id", "line_id", "title"))


def rated_movie_titles(movie_ids: DataFrame, ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movies of ``movie_ids`` with at least one rating, with their catalog title (or null)."""
    rated = (ratings.select("movie_id")
             .join(movie_ids.select("movie_id").distinct(), "movie_id", "left_semi").distinct())
    return rated.join(catalog_titles(catalog), "movie_id", "left").select("movie_id", "title")


def first_ratings(ratings: DataFrame) -> DataFrame:
    """``(movie_id, first_rating)``: the rating on each movie's earliest line."""
    return ratings.groupBy("movie_id").agg(F.min_by("rating", "line_id").alias("first_rating"))


def label_with_first_rating(ranked: DataFrame, catalog: DataFrame, ratings: DataFrame,
                            item: str = "movie_id") -> DataFrame:
    """Attach catalog title and first rating to ranked movies; unrated movies drop out.

    Ranks are kept as they were, so gaps show where movies dropped.
    """
    wanted = ranked.select(F.col(item).alias("movie_id")).distinct()
    firsts = (first_ratings(ratings.join(wanted, "movie_id", "left_semi"))
              .withColumnRenamed("movie_id", item))
    titles = catalog_titles(catalog).withColumnRenamed("movie_id", item)
    return ranked.join(firsts, item, "inner").join(titles, item, "left")


def movie_brief(movie_ids: DataFrame, movies: DataFrame, ratings: DataFrame,
                details: DataFrame) -> DataFrame:
    """Describe movies: title, first three genres, mean rating, director and cast.

    Missing parts read ``'unknown'`` (``['unknown']`` for lists); an unrated
    movie shows the display default.  Each side is reduced to one row per
    movie before the joins, so the output has exactly one row per id.
    """
    ids = movie_ids.select("movie_id").distinct()
    firsts = first_in_file_order(movies.select("movie_id", "line_id", "name", "genres"))
    crew = first_in_file_order(details.select("movie_id", "line_id", "director", "cast_names"))
    shown = movie_avg_rating(ids, ratings.join(ids, "movie_id", "left_semi"))
    unknown_list = F.array(F.lit(UNKNOWN))
    return (ids.join(firsts, "movie_id", "left")
            .join(shown, "movie_id", "left")
            .join(crew, "movie_id", "left")
            .select("movie_id",
                    F.coalesce("name", F.lit(UNKNOWN)).alias("title"),
                    F.coalesce(F.slice("genres", 1, BRIEF_GENRES), unknown_list).alias("genres"),
                    F.coalesce("rating", F.lit(UNRATED_DISPLAY_RATING)).alias("rating"),
                    F.coalesce("director", F.lit(UNKNOWN)).alias("director"),
                    F.coalesce("cast_names", unknown_list).alias("cast_names")))


# Reference SQL (DuckDB).

RESOLVE_TITLE_SQL = f"""
WITH movies AS ({IMPORT_MOVIES_SQL}),
hits AS (
  SELECT r.request_id, min(m.movie_id) AS movie_id
  FROM rating_requests r JOIN movies m ON starts_with(m.name, r.title_prefix)
  GROUP BY r.request_id
)
SELECT r.request_id, CAST(coalesce(h.movie_id, 1) AS INTEGER) AS movie_id,
       h.movie_id IS NOT NULL AS matched
FROM rating_requests r LEFT JOIN hits h USING (request_id)
"""

KNOWN_USERS_SQL = f"""
WITH ratings AS ({IMPORT_RATINGS_SQL})
SELECT DISTINCT user_id FROM rating_requests
WHERE user_id IN (SELECT user_id FROM ratings)
"""

KNOWN_MOVIES_SQL = f"""
WITH catalog AS ({SCAN_CATALOG_SQL})
SELECT movie_id FROM (SELECT movie_id FROM als_item_factors UNION SELECT movie_id FROM svd_item_factors)
WHERE movie_id IN (SELECT movie_id FROM catalog)
"""

RATED_MOVIE_TITLES_SQL = f"""
WITH ratings AS ({IMPORT_RATINGS_SQL}),
catalog AS ({SCAN_CATALOG_SQL}),
titles AS (SELECT movie_id, arg_min(title, line_id) AS title FROM catalog GROUP BY movie_id)
SELECT s.movie_id, t.title
FROM (SELECT DISTINCT movie_id FROM svd_item_factors) s LEFT JOIN titles t USING (movie_id)
WHERE s.movie_id IN (SELECT movie_id FROM ratings)
"""
