"""Recommendation lists from saved factor models, and the three-list request answer.

Every function takes whole tables of users, movies or requests: a batch of
requests is answered by one plan, and requests sharing a user or a title
share the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.als import fold_in_users
from marquee.operators.catalog import known_movies, known_users, movie_brief
from marquee.operators.scoring import top_n_scores
from marquee.operators.stats import MIN_SUPPORT
from marquee.session import reuse, saved, side_by_side

TOP_N = 10
LIST_SIZE = 5
POPULAR_N = 20


def _rated_pairs(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return ratings.select("user_id", "movie_id").join(users.select("user_id").distinct(),
                                                      "user_id", "left_semi")


def svd_recommend(users: DataFrame, ratings: DataFrame, svd_users: DataFrame,
                  svd_items: DataFrame, n: int = TOP_N, unseen: bool = False) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: top ``n`` SVD reconstructed ratings per user.

    Users need at least one rating and SVD factors.  With ``unseen`` the
    movies a user has rated are excluded before the cut.
    """
    known = known_users(users, ratings)
    queries = svd_users.join(known, "user_id", "left_semi")
    exclude = _rated_pairs(ratings, known) if unseen else None
    return top_n_scores(queries, svd_items, n, query_id="user_id", cand_id="movie_id",
                        cand_offset="offset", exclude=exclude)


def svd_recommend_all_users(ratings: DataFrame, svd_users: DataFrame, svd_items: DataFrame,
                            n: int = TOP_N) -> DataFrame:
    """Top ``n`` unrated SVD picks for every user of the model (rated or not)."""
    exclude = ratings.select("user_id", "movie_id").join(svd_users.select("user_id"),
                                                         "user_id", "left_semi")
    return top_n_scores(svd_users, svd_items, n, query_id="user_id", cand_id="movie_id",
                        cand_offset="offset", exclude=exclude)


def svd_audience(movie_ids: DataFrame, ratings: DataFrame, svd_users: DataFrame,
                 svd_items: DataFrame, n: int = TOP_N) -> DataFrame:
    """``(movie_id, rank, user_id, score)``: the ``n`` users who have not rated a movie
    and whom the model expects to rate it highest."""
    queries = svd_items.join(movie_ids.select("movie_id").distinct(), "movie_id", "left_semi")
    exclude = ratings.select("movie_id", "user_id").join(queries.select("movie_id"),
                                                         "movie_id", "left_semi")
    return top_n_scores(queries, svd_users, n, query_id="movie_id", cand_id="user_id",
                        query_offset="offset", exclude=exclude)


def svd_similar(seeds: DataFrame, svd_items: DataFrame, n: int = TOP_N,
                normalize: bool = True, include_self: bool = False) -> DataFrame:
    """``(seed_id, rank, movie_id, score)``: the ``n`` movies most similar to each seed.

    Similarity is the cosine of the movie vectors (all-zero vectors take no
    part), or their plain dot product with ``normalize=False``.  A seed is
    not its own neighbour unless ``include_self``.
    """
    queries = (svd_items.join(seeds.select(F.col("seed_id").alias("movie_id")).distinct(),
                              "movie_id", "left_semi")
               .withColumnRenamed("movie_id", "seed_id"))
    return top_n_scores(queries, svd_items, n, query_id="seed_id", cand_id="movie_id",
                        metric="cosine" if normalize else "dot",
                        exclude_self=not include_self)


def als_recommend(users: DataFrame, als_users: DataFrame, als_items: DataFrame,
                  n: int = TOP_N) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: top ``n`` ALS scores, rated movies included."""
    queries = als_users.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return top_n_scores(queries, als_items, n, query_id="user_id", cand_id="movie_id")


def als_recommend_all_users(ratings: DataFrame, als_users: DataFrame, als_items: DataFrame,
                            n: int = TOP_N) -> DataFrame:
    """Top ``n`` ALS scores among unrated movies for every user of the model."""
    exclude = ratings.select("user_id", "movie_id").join(als_users.select("user_id"),
                                                         "user_id", "left_semi")
    return top_n_scores(als_users, als_items, n, query_id="user_id", cand_id="movie_id",
                        exclude=exclude)


def als_recommend_new_users(ratings: DataFrame, als_users: DataFrame, als_items: DataFrame,
                            n: int = TOP_N) -> DataFrame:
    """Top ``n`` unrated movies for users with ratings but without a row in the model."""
    theirs = reuse(ratings.select("user_id", "movie_id", "rating").join(als_users, "user_id", "left_anti"))
    return top_n_scores(fold_in_users(theirs, als_items), als_items, n, query_id="user_id", cand_id="movie_id",
                        exclude=theirs)


def supported_movies(ratings: DataFrame, catalog: DataFrame, min_count: int = MIN_SUPPORT) -> DataFrame:
    """``(movie_id, n_ratings)``: catalogued movies with at least ``min_count`` ratings."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return (counts.where(F.col("n_ratings") >= min_count)
            .join(catalog.select("movie_id"), "movie_id", "left_semi"))


def scores_with_support(users: DataFrame, ratings: DataFrame, catalog: DataFrame,
                        als_users: DataFrame, als_items: DataFrame,
                        min_count: int = MIN_SUPPORT) -> DataFrame:
    """ALS scores of every unrated, well-supported catalogued movie for each user.

    The support filter runs before the pairs are formed, so unsupported
    movies are never paired or scored.  Pairs are scored block by block
    (every pair kept, exact scores) rather than one array expression per row.
    They are not stored but scored while the result is read.
    """
    spark = ratings.sparkSession
    support = saved(lambda: supported_movies(ratings, catalog, min_count), "supported-movies", spark)
    asked = users.select("user_id").distinct()
    rated = saved(lambda: _rated_pairs(ratings, asked).distinct(), "rated-movies", spark)
    queries = als_users.join(asked, "user_id", "left_semi")
    candidates = als_items.join(support, "movie_id", "left_semi")
    scored = top_n_scores(queries, candidates, 0, query_id="user_id", cand_id="movie_id",
                          exclude=rated, keep_all=True)
    return scored.join(F.broadcast(support), "movie_id").select("user_id", "movie_id", "score", "n_ratings")


def als_recommend_popular_unseen(users: DataFrame, ratings: DataFrame, catalog: DataFrame,
                                 als_users: DataFrame, als_items: DataFrame,
                                 min_count: int = MIN_SUPPORT, n: int = POPULAR_N) -> DataFrame:
    """Top ``n`` unrated, well-supported catalogued movies per user by ALS score."""
    support = supported_movies(ratings, catalog, min_count)
    candidates = als_items.join(support, "movie_id", "left_semi")
    asked = users.select("user_id").distinct()
    queries = als_users.join(asked, "user_id", "left_semi")
    top = top_n_scores(queries, candidates, n, query_id="user_id", cand_id="movie_id",
                       exclude=_rated_pairs(ratings, asked))
    return top.join(support, "movie_id").select("user_id", "rank", "movie_id", "score",
                                                "n_ratings")


def brief_lists(ranked: DataFrame, key: str, briefs: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Walk each ranking, skip movies with an unknown title, keep the first ``size``.

    Filtering happens before the cut, so a list may hold fewer rows.
    """
    described = ranked.join(briefs, "movie_id").where(F.col("title") != "unknown")
    w = Window.partitionBy(key).orderBy("rank")
    return (described.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= size))


BRIEF_COLUMNS = ["movie_id", "title", "genres", "rating", "director", "cast_names"]


def described_lists(users: DataFrame, seeds: DataFrame, *, ratings: DataFrame, movies: DataFrame,
                    details: DataFrame, als_users: DataFrame, als_items: DataFrame,
                    svd_users: DataFrame, svd_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lists of up to five described movies: by ``user_id`` (0 and 2) and by ``seed_id`` (1).

    Both tables hold ``list_no``, ``position``, the ranking ``score`` and the
    description of each movie.
    """
    # Each ranking feeds both the candidate set and its own list.  Saved as tables (at
    # most ten rows per key), they are made once, and later plans start from a plain scan.
    spark = ratings.sparkSession
    picks, similar, als = side_by_side(
        lambda: saved(lambda: svd_recommend(users, ratings, svd_users, svd_items, unseen=True), "svd-picks", spark),
        lambda: saved(lambda: svd_similar(seeds, svd_items), "svd-similar", spark),
        lambda: saved(lambda: als_recommend(users, als_users, als_items), "als-picks", spark))
    ids = (picks.select("movie_id").unionByName(similar.select("movie_id"))
           .unionByName(als.select("movie_id")).distinct())
    briefs = saved(lambda: movie_brief(ids, movies, ratings, details), "movie-briefs", spark)

    def lists(ranked: DataFrame, key: str, list_no: int) -> DataFrame:
        return brief_lists(ranked, key, briefs).select(
            key, F.lit(list_no).alias("list_no"), F.col("position").cast("int").alias("position"),
            "score", *BRIEF_COLUMNS)

    return (lists(picks, "user_id", 0).unionByName(lists(als, "user_id", 2)), lists(similar, "seed_id", 1))


def answer_requests(requests: DataFrame, resolved: DataFrame, by_user: DataFrame, by_seed: DataFrame,
                    with_score: bool = False) -> DataFrame:
    """Join requests to the lists of their user and of the title their prefix resolves to."""
    cols = ["request_id", "list_no", "position", *(["score"] if with_score else []), *BRIEF_COLUMNS]
    user_rows = requests.select("request_id", "user_id").join(by_user, "user_id")
    seed_rows = (resolved.select("request_id", F.col("movie_id").alias("seed_id"))
                 .join(by_seed, "seed_id"))
    return user_rows.select(*cols).unionByName(seed_rows.select(*cols))


def recommend_all(requests: DataFrame, *, catalog: DataFrame, resolved: DataFrame,
                  with_score: bool = False, **tables: DataFrame) -> DataFrame:
    """Answer requests with three described lists of up to five movies.

    ``list_no`` 0 is the SVD unseen picks for the user, 1 the SVD titles most
    similar to the resolved title (when it is catalogued), 2 the ALS picks
    for the user.  Lists are computed once per distinct user or title and
    joined back to every request; an unknown user or title empties only
    its own lists.  ``resolved`` is the title resolution of ``requests``;
    ``tables`` are those of :func:`described_lists`.
    """
    seeds = known_movies(resolved.select("movie_id"), catalog).select(F.col("movie_id").alias("seed_id"))
    by_user, by_seed = described_lists(requests.select("user_id").distinct(), seeds, **tables)
    return answer_requests(requests, resolved, by_user, by_seed, with_score)


_ELEMENT_TYPE = ("array<struct<movieid:int,title:string,genres:array<string>,rating:double,"
                 "director:string,cast:array<string>>>")


def recommendations_json(bundle: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, json)``: ``{"data": [list0, list1, list2]}`` per request.

    Each list holds at most five elements, so collecting a list per
    (request, list) is bounded; requests without any list get empty ones.
    """
    element = F.struct(F.col("movie_id").alias("movieid"), "title", "genres", "rating",
                       "director", F.col("cast_names").alias("cast"))
    lists = (bundle.groupBy("request_id", "list_no")
             .agg(F.array_sort(F.collect_list(F.struct("position", element.alias("e"))))
                  .alias("_l"))
             .select("request_id", "list_no", F.transform("_l", lambda x: x["e"]).alias("items")))
    empty = F.array().cast(_ELEMENT_TYPE)
    per_request = lists.groupBy("request_id").agg(
        *[F.max(F.when(F.col("list_no") == i, F.col("items"))).alias(f"l{i}") for i in range(3)])
    doc = F.to_json(F.struct(F.array(*[F.coalesce(F.col(f"l{i}"), empty) for i in range(3)])
                             .alias("data")))
    return (requests.select("request_id").join(per_request, "request_id", "left")
            .select("request_id", doc.alias("json")))
