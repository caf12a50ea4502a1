"""Answer requests from all ratings that have landed so far.

Two streams work together.  The ratings stream appends accepted ratings, with
the time they landed, to a table that is cut into slices by user.  Every batch
of the requests stream first lets the ratings stream catch up and then reads
the slices of its own users.  A request counts the ratings that had landed when
it was made and no later ones, so how the streams are cut into batches, stopped
and restarted does not change an answer.

A user's vector is fitted to their ratings while the request is answered (see
:func:`marquee.operators.als.fold_in`): a new rating and a new user count at
once, without a new fit of the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.vectors import as_double_array
from marquee.operators.als import fold_in
from marquee.operators.scoring import top_n_scores
from marquee.plans.recommend import TOP_N
from marquee.session import job_caches, reuse
from marquee.sources.ratings_feed import import_ratings
from marquee.streaming.ratings import StreamPaths
from marquee.streaming.sinks import read_batches, run_to_completion, start, write_batch

SLICES = 64
LANDED_SCHEMA = "user_id int, movie_id int, rating double, loaded_at timestamp, slice int"
PICKS_SCHEMA = "request_id bigint, rank int, user_id int, movie_id int, score double, n_ratings bigint"


def _slice():
    return F.pmod(F.hash(F.col("user_id").cast("int")), F.lit(SLICES))


def start_landed_ratings(lines: DataFrame, paths: StreamPaths, **trigger) -> StreamingQuery:
    """Append the accepted ratings of every batch to the table ``landed``, by slice."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ratings = import_ratings(batch, "loaded_at").select("user_id", "movie_id", "rating", "loaded_at",
                                                            _slice().alias("slice"))
        (ratings.hint("rebalance", "slice").write.mode("overwrite").partitionBy("slice")
         .parquet(f"{paths.table('landed')}/batch_id={batch_id}"))

    return start(lines, handle, f"{paths.root}/ratings-checkpoint", **trigger)


def ratings_by_request(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(request_id, movie_id, n, total)``: what each request's user had rated when it was made.

    Ratings are first added up per user, movie and the earliest request that
    counts them, so that a user with many requests does not multiply them.
    """
    times = requests.groupBy("user_id").agg(F.array_sort(F.collect_set("requested_at")).alias("times"))
    sums = (ratings.join(times, "user_id")
            .withColumn("since", F.size(F.filter("times", lambda t: t < F.col("loaded_at"))))
            .where(F.col("since") < F.size("times")).groupBy("user_id", "movie_id", "since")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    numbered = requests.join(times, "user_id").select(
        "request_id", "user_id", (F.array_position("times", F.col("requested_at")) - 1).alias("at"))
    return (numbered.join(sums, "user_id").where("since <= at").groupBy("request_id", "movie_id")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))


def fresh_picks(requests: DataFrame, ratings: DataFrame, als_users: DataFrame, als_items: DataFrame,
                n: int = TOP_N) -> DataFrame:
    """``(request_id, rank, user_id, movie_id, score, n_ratings)``: the ``n`` best unrated movies per request.

    ``ratings`` holds ``(user_id, movie_id, rating, loaded_at)``.  Users
    without a rating of a movie that the model knows keep their saved vector
    (``n_ratings`` is then 0) or, if there is none, get no rows.
    """
    rated = reuse(ratings_by_request(requests, ratings.join(als_items, "movie_id", "left_semi")))
    fitted = reuse(fold_in(rated, als_items, "request_id"))
    saved = (requests.join(fitted, "request_id", "left_anti").join(als_users, "user_id")
             .select("request_id", as_double_array("features").alias("features"), F.lit(0).cast("bigint").alias("n")))
    queries = reuse(fitted.select("request_id", "features", "n").unionByName(saved))
    picks = top_n_scores(queries, als_items, n, query_id="request_id", cand_id="movie_id", exclude=rated,
                         id_type="bigint")
    return (picks.join(queries.select("request_id", F.col("n").alias("n_ratings")), "request_id")
            .join(requests.select("request_id", "user_id"), "request_id")
            .select("request_id", "rank", "user_id", "movie_id", "score", "n_ratings"))


def start_fresh_picks(requests: DataFrame, lines: DataFrame, als_users: DataFrame, als_items: DataFrame,
                      paths: StreamPaths, **trigger) -> StreamingQuery:
    """Answer the stream ``requests`` from the stream ``lines`` of ratings."""
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_to_completion(start_landed_ratings(lines, paths))
        asked = batch.groupBy("request_id").agg(F.min(F.struct("requested_at", "user_id")).alias("r")).select(
            "request_id", "r.*")
        slices = [r[0] for r in asked.select(_slice()).distinct().collect()]
        landed = read_batches(spark, paths.table("landed"), LANDED_SCHEMA).where(F.col("slice").isin(slices))
        with job_caches():
            write_batch(fresh_picks(asked, landed, als_users, als_items), paths.table("picks"), batch_id)

    return start(requests, handle, paths.checkpoint, **trigger)


def picks(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths.table("picks"), PICKS_SCHEMA).drop("batch_id")
