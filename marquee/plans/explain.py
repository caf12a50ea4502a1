"""Say why a movie is recommended: the movie its user likes that resembles it most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import as_double_array, cosine, is_zero_vector
from marquee.operators.catalog import catalog_titles
from marquee.operators.cells import latest_ratings
from marquee.plans import reference_sql as ref
from marquee.session import reuse
from marquee.sources.movies_feed import SCAN_CATALOG_SQL

LIKED_FROM = 4.0


def explain_picks(picks: DataFrame, ratings: DataFrame, items: DataFrame, catalog: DataFrame,
                  liked_from: float = LIKED_FROM) -> DataFrame:
    """``(user_id, rank, movie_id, title, because_id, because_title, because_rating, similarity)`` per pick.

    A user likes a movie when their latest rating of it reaches
    ``liked_from``; resemblance is the cosine of the movie vectors, ties to the
    smaller id.  Picks of users who like nothing, and picks with an all-zero
    vector, stay without a reason.

    Many users like the same movies and get the same picks, so the cosine is
    computed once per pair of movies.  The best reason is a maximum that every
    task takes for its own rows first, so an active user is never gathered.
    """
    picks = reuse(picks.select("user_id", "rank", "movie_id"))
    vectors = reuse(items.select("movie_id", as_double_array("features").alias("v")).where(~is_zero_vector("v")))
    users = picks.select("user_id").distinct()
    liked = (latest_ratings(ratings.join(users, "user_id", "left_semi")).where(F.col("rating") >= liked_from)
             .join(vectors, "movie_id", "left_semi")
             .select("user_id", F.col("movie_id").alias("because_id"), F.col("rating").alias("because_rating")))
    pairs = reuse(picks.join(liked, "user_id"))
    alike = (pairs.select("movie_id", "because_id").distinct().join(vectors, "movie_id")
             .join(vectors.select(F.col("movie_id").alias("because_id"), F.col("v").alias("w")), "because_id")
             .select("movie_id", "because_id", cosine("v", "w").alias("similarity")))
    best = F.max(F.struct("similarity", (-F.col("because_id")).alias("smaller"), "because_rating")).alias("best")
    reasons = (pairs.join(alike, ["movie_id", "because_id"]).groupBy("user_id", "rank", "movie_id").agg(best)
               .select("user_id", "rank", "movie_id", (-F.col("best.smaller")).alias("because_id"),
                       "best.because_rating", "best.similarity"))
    titles = reuse(catalog_titles(catalog))
    return (picks.join(reasons, ["user_id", "rank", "movie_id"], "left").join(titles, "movie_id", "left")
            .join(titles.select(F.col("movie_id").alias("because_id"), F.col("title").alias("because_title")),
                  "because_id", "left")
            .select("user_id", "rank", "movie_id", "title", "because_id", "because_title", "because_rating", "similarity"))


EXPLAIN_PICKS_SQL = ref.with_ctes(f"""
, liked AS (SELECT c.user_id, c.movie_id, c.rating, i.features
            FROM latest c JOIN svd_item_factors i USING (movie_id)
            WHERE c.rating >= 4 AND {ref.nonzero('i.features')})
, reasons AS (
  SELECT p.user_id, p.rank, l.movie_id AS because_id, l.rating AS because_rating,
         {ref.dot('i.features', 'l.features')} / ({ref.norm('i.features')} * {ref.norm('l.features')}) AS similarity
  FROM picks p JOIN svd_item_factors i USING (movie_id) JOIN liked l ON l.user_id = p.user_id
  WHERE {ref.nonzero('i.features')})
, best AS (SELECT * FROM reasons
           QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY similarity DESC, because_id) = 1)
SELECT p.user_id, p.rank, p.movie_id, t.title, b.because_id, s.title AS because_title, b.because_rating, b.similarity
FROM picks p LEFT JOIN best b USING (user_id, rank) LEFT JOIN titles t USING (movie_id)
LEFT JOIN titles s ON s.movie_id = b.because_id
""", picks=ref.SVD_RECOMMEND_UNSEEN_SQL, latest=ref.UPSERT_LATEST_RATINGS_SQL,
    titles=f"SELECT movie_id, arg_min(title, line_id) AS title FROM ({SCAN_CATALOG_SQL}) GROUP BY movie_id")
