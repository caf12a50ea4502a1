"""Rating statistics: profiles, per-movie and per-user summaries, breakdowns.

Every aggregate here is a ``groupBy().agg()`` with map-side partial
aggregation, so a movie holding a large share of all ratings is combined
inside each task before the shuffle.  Breakdowns by genre or director join
*per-movie* summaries (one row per movie) rather than raw rating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.movies_feed import IMPORT_MOVIES_SQL, SCAN_CATALOG_SQL, first_in_file_order
from marquee.sources.ratings_feed import IMPORT_RATINGS_SQL

UNRATED_DISPLAY_RATING = 4.6
MIN_SUPPORT = 20
TOP_RATED_N = 20
SKETCH_BITS = 14        # 16,384 registers: a standard error under 1%


def dataset_profile(ratings: DataFrame) -> DataFrame:
    """One row: ``n_ratings``, exact ``n_movies`` and ``n_users``."""
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.countDistinct("movie_id").alias("n_movies"),
                       F.countDistinct("user_id").alias("n_users"))


def approx_dataset_profile(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact ``n_ratings`` and HyperLogLog++ estimates of distinct movies and users.

    One pass, no shuffle of distinct values: each task keeps a fixed-size
    sketch.  ``rsd`` = 0.01 keeps estimates well within 5% of the truth.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("n_movies_est"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"))


def rating_sketches(ratings: DataFrame) -> DataFrame:
    """One row ``(n_ratings, movies, users)`` that stands for these ratings in a profile: a count and two sketches.

    Rows of several imports add up (see :func:`profile_of_sketches`), so a
    profile of all ratings never reads the old ones again.
    """
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.hll_sketch_agg("movie_id", F.lit(SKETCH_BITS)).alias("movies"),
                       F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def profile_of_sketches(sketches: DataFrame) -> DataFrame:
    """One row: ``n_ratings`` and estimates of the distinct movies and users behind all ``sketches``."""
    def distinct(column: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(column)), F.lit(0)).cast("double")

    return sketches.agg(F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"),
                        distinct("movies").alias("n_movies_est"), distinct("users").alias("n_users_est"))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """``(movie_id, n_ratings, avg_rating)`` for every rated movie."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                           F.avg("rating").alias("avg_rating"))


def movie_avg_rating(movie_ids: DataFrame, ratings: DataFrame,
                     default: float = UNRATED_DISPLAY_RATING) -> DataFrame:
    """``(movie_id, rating)``: mean rating of each given movie, ``default`` when unrated."""
    ids = movie_ids.select("movie_id").distinct()
    stats = movie_rating_stats(ratings).select("movie_id", "avg_rating")
    return (ids.join(stats, "movie_id", "left")
            .select("movie_id", F.coalesce("avg_rating", F.lit(default)).alias("rating")))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: count, mean, distinct movies, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``(rating, n_ratings, share)`` for each rating value present.

    The total comes from a window over the aggregated histogram, which has
    one row per distinct rating value.
    """
    hist = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = F.sum("n_ratings").over(Window.partitionBy())
    return hist.select("rating", "n_ratings", (F.col("n_ratings") / total).alias("share"))


def movie_sums(ratings: DataFrame) -> DataFrame:
    """``(movie_id, n_ratings, sum_rating)``: mergeable per-movie partials."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                           F.sum("rating").alias("sum_rating"))


def top_rated_movies(ratings: DataFrame, catalog: DataFrame, min_count: int = MIN_SUPPORT,
                     n: int = TOP_RATED_N) -> DataFrame:
    """The ``n`` best-rated movies among those with ``min_count`` ratings or more.

    Ties go to more ratings, then the smaller id.  ``orderBy().limit()``
    plans as a per-partition top-n merged on one node, so only ``n`` rows
    per partition ever move.
    """
    stats = movie_rating_stats(ratings).where(F.col("n_ratings") >= min_count)
    top = stats.orderBy(F.col("avg_rating").desc(), F.col("n_ratings").desc(),
                        F.col("movie_id").asc()).limit(n)
    titles = first_in_file_order(catalog.select("movie_id", "line_id", "title"))
    w = Window.orderBy(F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc())
    return (top.join(titles, "movie_id", "left")
            .select(F.row_number().over(w).alias("rank"), "movie_id", "title",
                    "n_ratings", "avg_rating"))


def genre_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies listing it, their rating count and mean rating.

    Each movie counts once, from its first line in file order.
    """
    first = first_in_file_order(movies.select("movie_id", "line_id", "genres"))
    genres = first.select("movie_id", F.explode("genres").alias("genre")).distinct()
    sums = movie_sums(ratings)
    joined = genres.join(sums, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.countDistinct("movie_id").alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"))


def director_rating_stats(details: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per director: rated movies, their ratings and the mean rating."""
    first = first_in_file_order(details.select("movie_id", "line_id", "director"))
    joined = first.join(movie_sums(ratings), "movie_id", "inner")
    return joined.groupBy("director").agg(
        F.countDistinct("movie_id").alias("n_movies"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"))


def orphan_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings of movies missing from the catalog: count and first line per movie."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                F.min("line_id").alias("first_line_id"))
    return per_movie.join(catalog.select("movie_id"), "movie_id", "left_anti")


# Reference SQL (DuckDB).
def with_ratings(body: str) -> str:
    return f"WITH ratings AS ({IMPORT_RATINGS_SQL})\n{body}"


DATASET_PROFILE_SQL = with_ratings("""
SELECT count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users
FROM ratings
""")

MOVIE_RATING_STATS_SQL = with_ratings("""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings GROUP BY movie_id
""")

MOVIE_AVG_RATING_SQL = with_ratings(f"""
, movies AS ({IMPORT_MOVIES_SQL})
, stats AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id)
SELECT m.movie_id, coalesce(s.avg_rating, 4.6) AS rating
FROM (SELECT DISTINCT movie_id FROM movies) m LEFT JOIN stats s USING (movie_id)
""")

USER_RATING_STATS_SQL = with_ratings("""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
""")

RATING_HISTOGRAM_SQL = with_ratings("""
SELECT rating, count(*) AS n_ratings,
       count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
""")

TOP_RATED_MOVIES_SQL = with_ratings(f"""
, catalog AS ({SCAN_CATALOG_SQL})
, titles AS (SELECT movie_id, arg_min(title, line_id) AS title FROM catalog GROUP BY movie_id)
, stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
            FROM ratings GROUP BY movie_id HAVING count(*) >= 20)
, ranked AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id)
                    AS rank FROM stats)
SELECT CAST(rank AS INTEGER) AS rank, r.movie_id, t.title, r.n_ratings, r.avg_rating
FROM ranked r LEFT JOIN titles t USING (movie_id)
WHERE rank <= 20
""")

GENRE_RATING_STATS_SQL = with_ratings(f"""
, movies AS ({IMPORT_MOVIES_SQL})
, first AS (SELECT movie_id, arg_min(genres, line_id) AS genres FROM movies GROUP BY movie_id)
, g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM first)
SELECT g.genre, count(DISTINCT g.movie_id) AS n_movies, count(r.rating) AS n_ratings,
       avg(r.rating) AS avg_rating
FROM g LEFT JOIN ratings r USING (movie_id)
GROUP BY g.genre
""")

ORPHAN_RATINGS_SQL = with_ratings(f"""
, catalog AS ({SCAN_CATALOG_SQL})
SELECT movie_id, count(*) AS n_ratings, min(line_id) AS first_line_id
FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM catalog)
GROUP BY movie_id
""")
