"""One function per named query: ``fn(spark, folder) -> DataFrame``.

``folder`` holds the input tables (see :mod:`marquee.sources.tables`).
Queries whose job saves a table, a file or a model write it below a fresh
run folder inside the shared work folder (``spark.checkpoint.dir``) and
return what they saved, read back from storage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from marquee.operators import catalog as cat
from marquee.operators import stats
from marquee.operators.credits import enrich_details, first_director as _first_director
from marquee.operators.credits import top_cast as _top_cast
from marquee.operators.scoring import candidate_pairs, predict_pairs
from marquee.plans import ingest, recommend
from marquee.plans.explain import explain_picks
from marquee.plans.validate import run_validate_ratings
from marquee.session import ensure_checkpoint_dir, job_caches, reuse, run_folder, saves_result, side_by_side
from marquee.sources.details_feed import details_lines, import_details
from marquee.sources.links_feed import import_links, scan_links_csv
from marquee.sources.movies_feed import import_movies, scan_catalog
from marquee.sources.ratings_feed import import_ratings, scan_rating_triples
from marquee.sources.sinks import write_and_read
from marquee.sources.tables import Feeds


class Inputs:
    """Parsed tables of one input folder, built lazily and shared by a query."""

    def __init__(self, spark: SparkSession, folder: str, reuse: bool = False):
        self.spark = spark
        self.feeds = Feeds(spark, folder)
        self.reuse = reuse

    @cached_property
    def ratings(self) -> DataFrame:
        """Parsed ratings; with ``reuse`` they are parsed once and cached for the job."""
        parsed = import_ratings(self.feeds.rating_lines)
        return reuse(parsed) if self.reuse else parsed

    @cached_property
    def triples(self) -> DataFrame:
        return scan_rating_triples(self.feeds.rating_lines)

    @cached_property
    def movies(self) -> DataFrame:
        return import_movies(self.feeds.movie_lines)

    @cached_property
    def catalog(self) -> DataFrame:
        return scan_catalog(self.feeds.movie_lines)

    @cached_property
    def links(self) -> DataFrame:
        return import_links(self.feeds.link_lines)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_details(scan_links_csv(self.feeds.link_lines), self.feeds.credits)

    @cached_property
    def details(self) -> DataFrame:
        return import_details(details_lines(self.enriched))

    @cached_property
    def requests(self) -> DataFrame:
        return self.feeds.rating_requests

    @cached_property
    def resolved(self) -> DataFrame:
        return cat.resolve_title(self.requests, self.movies)

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self.feeds, name)


def _work(spark: SparkSession, job: str) -> str:
    ensure_checkpoint_dir(spark)
    return run_folder(spark, job)


# ---- ingest -------------------------------------------------------------------------

def import_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ratings feed, save and publish the ratings table."""
    return ingest.run_import_ratings(Feeds(spark, folder).rating_lines,
                                     _work(spark, "import_ratings")).table


def import_ratings_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Save the rejected ratings lines to the quarantine table."""
    return ingest.run_quarantine_ratings(Feeds(spark, folder).rating_lines,
                                         _work(spark, "ratings_quarantine")).table


def validate_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the rating lines into good ones and faulty ones; save ratings, quarantine and report."""
    inp = Inputs(spark, folder)
    return run_validate_ratings(inp.rating_lines, inp.catalog, _work(spark, "validate_ratings"))


def import_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.run_import_movies(Feeds(spark, folder).movie_lines,
                                    _work(spark, "import_movies")).table


def import_links_query(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.run_import_links(Feeds(spark, folder).link_lines,
                                   _work(spark, "import_links")).table


def scan_links_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    return scan_links_csv(Feeds(spark, folder).link_lines)


def scan_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    return scan_catalog(Feeds(spark, folder).movie_lines)


def scan_rating_triples_query(spark: SparkSession, folder: str) -> DataFrame:
    return scan_rating_triples(Feeds(spark, folder).rating_lines)


def enrich_details_export_query(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich links with director and cast, save them and export the details CSV."""
    f = Feeds(spark, folder)
    return ingest.run_enrich_details(f.link_lines, f.credits, _work(spark, "details_export")).table


def import_details_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the details lines built from the enrichment and save the details table."""
    inp = Inputs(spark, folder)
    return ingest.run_import_details(inp.enriched, _work(spark, "import_details")).table


def ingest_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return ingest.ingest_counts(inp.ratings, inp.movies, inp.links, inp.details)


# ---- statistics ---------------------------------------------------------------------

def dataset_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.dataset_profile(Inputs(spark, folder).ratings)


def approx_dataset_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_dataset_profile(Inputs(spark, folder).ratings)


def movie_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.movie_rating_stats(Inputs(spark, folder).ratings)


def movie_avg_rating_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return stats.movie_avg_rating(inp.movies, inp.ratings)


def user_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_rating_stats(Inputs(spark, folder).ratings)


def rating_histogram_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rating_histogram(Inputs(spark, folder).ratings)


@saves_result
def top_rated_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    return stats.top_rated_movies(inp.ratings, inp.catalog)


@saves_result
def genre_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    return stats.genre_rating_stats(inp.movies, inp.ratings)


@saves_result
def director_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    return stats.director_rating_stats(inp.details, inp.ratings)


@saves_result
def orphan_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    return stats.orphan_ratings(inp.ratings, inp.catalog)


# ---- catalog and credits ------------------------------------------------------------

def resolve_title_query(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).resolved


def known_users_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return cat.known_users(inp.requests, inp.ratings)


def known_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    ids = (inp.als_item_factors.select("movie_id")
           .unionByName(inp.svd_item_factors.select("movie_id")))
    return cat.known_movies(ids, inp.catalog)


@saves_result
def rated_movie_titles_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    return cat.rated_movie_titles(inp.svd_item_factors, inp.ratings, inp.catalog)


def first_director_query(spark: SparkSession, folder: str) -> DataFrame:
    return _first_director(Feeds(spark, folder).credits)


def top_cast_query(spark: SparkSession, folder: str) -> DataFrame:
    return _top_cast(Feeds(spark, folder).credits)


@saves_result
def movie_brief_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    ids = (inp.als_item_factors.select("movie_id")
           .unionByName(inp.svd_item_factors.select("movie_id")))
    return cat.movie_brief(ids, inp.movies, inp.ratings, inp.details)


# ---- rating cells and the SVD matrix ------------------------------------------------


def normalize_factors_query(spark: SparkSession, folder: str) -> DataFrame:
    from marquee.functions.vectors import as_double_array, is_zero_vector, norm, scale
    items = Feeds(spark, folder).svd_item_factors.select(
        "movie_id", as_double_array("features").alias("features"))
    nonzero = items.where(~is_zero_vector("features"))
    return nonzero.select("movie_id", scale("features", F.lit(1.0) / norm("features")).alias("features"))


# ---- ALS ----------------------------------------------------------------------------

def als_predict_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    pairs = inp.ratings.select("user_id", "movie_id").distinct()
    return predict_pairs(pairs, inp.als_user_factors, inp.als_item_factors).select(
        "user_id", "movie_id", "prediction")


def als_predict_one_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    pairs = inp.resolved.join(inp.requests.select("request_id", "user_id"), "request_id")
    return predict_pairs(pairs, inp.als_user_factors, inp.als_item_factors).select(
        "request_id", "user_id", "movie_id", "prediction")


@saves_result
def als_recommend_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return recommend.als_recommend(inp.requests, inp.als_user_factors, inp.als_item_factors)


@job_caches()
def unseen_candidates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every unrated catalogued movie for each requesting user; the pairs arise while the result is read."""
    inp = Inputs(spark, folder, reuse=True)
    users = inp.requests.select("user_id").distinct()
    rated = inp.ratings.select("user_id", "movie_id").join(users, "user_id", "left_semi")
    return candidate_pairs(users, inp.catalog.select("movie_id"), exclude=rated)


@job_caches()
def scores_with_support_query(spark: SparkSession, folder: str) -> DataFrame:
    """ALS scores of unrated, well-supported movies; the pairs are scored while the result is read."""
    inp = Inputs(spark, folder, reuse=True)
    return recommend.scores_with_support(inp.requests, inp.ratings, inp.catalog,
                                         inp.als_user_factors, inp.als_item_factors)


@saves_result
def als_recommend_popular_unseen_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    return recommend.als_recommend_popular_unseen(inp.requests, inp.ratings, inp.catalog,
                                                  inp.als_user_factors, inp.als_item_factors)


@job_caches()
def als_recommend_all_users_query(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ALS recommendations for every model user, saved as a table."""
    work = _work(spark, "als_recommendations")
    inp = Inputs(spark, folder)
    recs = recommend.als_recommend_all_users(inp.ratings, inp.als_user_factors,
                                             inp.als_item_factors)
    return write_and_read(recs, f"{work}/recommendations")


# ---- SVD ----------------------------------------------------------------------------

@saves_result
def svd_recommend_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    return recommend.svd_recommend(inp.requests, inp.ratings, inp.svd_user_factors,
                                   inp.svd_item_factors)


@saves_result
def svd_recommend_unseen_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    return recommend.svd_recommend(inp.requests, inp.ratings, inp.svd_user_factors,
                                   inp.svd_item_factors, unseen=True)


@job_caches()
def svd_recommend_unseen_all_users_query(spark: SparkSession, folder: str) -> DataFrame:
    """Batch unrated SVD picks for every model user, saved as a table."""
    work = _work(spark, "svd_recommendations")
    inp = Inputs(spark, folder)
    recs = recommend.svd_recommend_all_users(inp.ratings, inp.svd_user_factors,
                                             inp.svd_item_factors)
    return write_and_read(recs, f"{work}/recommendations")


@saves_result
def svd_audience_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    return recommend.svd_audience(inp.resolved, inp.ratings, inp.svd_user_factors,
                                  inp.svd_item_factors)


def _seeds(inp: Inputs) -> DataFrame:
    return cat.known_movies(inp.resolved.select("movie_id"), inp.catalog).select(
        F.col("movie_id").alias("seed_id"))


@saves_result
def svd_similar_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return recommend.svd_similar(_seeds(inp), inp.svd_item_factors)


@job_caches()
def svd_similar_all_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest movies by cosine for every model movie, saved as a table."""
    work = _work(spark, "svd_neighbours")
    items = Feeds(spark, folder).svd_item_factors
    table = recommend.svd_similar(items.select(F.col("movie_id").alias("seed_id")), items)
    return write_and_read(table, f"{work}/neighbours")


@saves_result
def svd_picks_report_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    recs = recommend.svd_recommend(inp.requests, inp.ratings, inp.svd_user_factors,
                                   inp.svd_item_factors)
    return cat.label_with_first_rating(recs, inp.catalog, inp.ratings).select(
        "user_id", "rank", "movie_id", "title", "first_rating")


@saves_result
def svd_unseen_report_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    recs = recommend.svd_recommend(inp.requests, inp.ratings, inp.svd_user_factors,
                                   inp.svd_item_factors, unseen=True)
    return cat.label_with_first_rating(recs, inp.catalog, inp.ratings).select(
        "user_id", "rank", "movie_id", "title", "first_rating")


@saves_result
def svd_similar_report_query(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder, reuse=True)
    rated = inp.ratings.select(F.col("movie_id").alias("seed_id")).distinct()
    seeds = _seeds(inp).join(rated, "seed_id", "left_semi")
    similar = recommend.svd_similar(seeds, inp.svd_item_factors)
    return cat.label_with_first_rating(similar, inp.catalog, inp.ratings).select(
        "seed_id", "rank", "movie_id", "title", "first_rating")


# ---- the request answer -------------------------------------------------------------

def _bundle(inp: Inputs) -> DataFrame:
    return recommend.recommend_all(
        inp.requests, ratings=inp.ratings, movies=inp.movies, catalog=inp.catalog,
        details=inp.details, als_users=inp.als_user_factors, als_items=inp.als_item_factors,
        svd_users=inp.svd_user_factors, svd_items=inp.svd_item_factors, resolved=inp.resolved)


@saves_result
def recommend_all_query(spark: SparkSession, folder: str) -> DataFrame:
    return _bundle(Inputs(spark, folder, reuse=True))


@job_caches()
def recommendations_json_query(spark: SparkSession, folder: str) -> DataFrame:
    """Answer all requests and write one JSON document per request as text."""
    work = _work(spark, "recommendations_json")
    inp = Inputs(spark, folder, reuse=True)
    docs = recommend.recommendations_json(_bundle(inp), inp.requests)
    saved = write_and_read(docs, f"{work}/documents")
    saved.select("json").write.text(f"{work}/json")
    return saved


# ---- streaming ----------------------------------------------------------------------

def _stream_paths(spark: SparkSession, job: str):
    from marquee.streaming.ratings import StreamPaths
    return StreamPaths(_work(spark, job))


def stream_import_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ratings feed into the ratings table and the quarantine."""
    from marquee.streaming import ratings as rs
    from marquee.streaming.sinks import run_to_completion, table_source
    paths = _stream_paths(spark, "stream_import_ratings")
    lines = rs.rating_lines_stream(spark, table_source(folder, "rating_lines"))
    run_to_completion(rs.start_import_ratings(lines, paths))
    return rs.imported_ratings(spark, paths)


def stream_dataset_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ratings feed in and profile it from the sketches of its batches."""
    from marquee.streaming import ratings as rs
    from marquee.streaming.sinks import run_to_completion, table_source
    paths = _stream_paths(spark, "stream_dataset_profile")
    run_to_completion(rs.start_import_ratings(rs.rating_lines_stream(spark, table_source(folder, "rating_lines")), paths))
    return rs.imported_profile(spark, paths)


def stream_movie_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    from marquee.streaming import ratings as rs
    from marquee.streaming.sinks import run_to_completion, table_source
    paths = _stream_paths(spark, "stream_movie_rating_stats")
    lines = rs.rating_lines_stream(spark, table_source(folder, "rating_lines"))
    run_to_completion(rs.start_movie_rating_stats(lines, paths))
    return rs.movie_rating_stats(spark, paths)


def stream_monthly_rating_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    from marquee.streaming import ratings as rs
    from marquee.streaming.sinks import run_to_completion, table_source
    paths = _stream_paths(spark, "stream_monthly_rating_counts")
    lines = rs.rating_lines_stream(spark, table_source(folder, "rating_lines"))
    run_to_completion(rs.start_monthly_rating_counts(lines, paths))
    return rs.monthly_rating_counts(spark, paths)


def stream_upsert_latest_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    from marquee.streaming import ratings as rs
    from marquee.streaming.sinks import run_to_completion, table_source
    paths = _stream_paths(spark, "stream_upsert_latest_ratings")
    lines = rs.rating_lines_stream(spark, table_source(folder, "rating_lines"))
    run_to_completion(rs.start_upsert_latest_ratings(lines, paths))
    return rs.current_ratings(spark, paths)


def serving_tables(spark: SparkSession, folder: str, work: str):
    """Prepare the tables that streamed requests are answered from."""
    from marquee.streaming.requests import prepare_serving
    inp = Inputs(spark, folder, reuse=True)
    return prepare_serving(work, ratings=inp.ratings, movies=inp.movies, catalog=inp.catalog, details=inp.details,
                           als_users=inp.als_user_factors, als_items=inp.als_item_factors,
                           svd_users=inp.svd_user_factors, svd_items=inp.svd_item_factors)


def stream_recommend_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the request feed in micro-batches with the three described lists."""
    from marquee.streaming import requests as rq
    from marquee.streaming.sinks import run_to_completion, table_source
    paths = _stream_paths(spark, "stream_recommend_requests")
    tables = serving_tables(spark, folder, paths.table("static"))
    stream = rq.requests_stream(spark, table_source(folder, "rating_requests"))
    run_to_completion(rq.start_recommend_requests(stream, tables, paths))
    return rq.answers(spark, paths)


@saves_result
def explain_picks_query(spark: SparkSession, folder: str) -> DataFrame:
    """For each unseen SVD pick, the liked movie that resembles it most."""
    inp = Inputs(spark, folder, reuse=True)
    picks = recommend.svd_recommend(inp.requests, inp.ratings, inp.svd_user_factors, inp.svd_item_factors, unseen=True)
    return explain_picks(picks, inp.ratings, inp.svd_item_factors, inp.catalog)


def stream_recommend_fresh_query(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the request feed with ALS picks from all ratings that had landed at the time."""
    from marquee.streaming import fresh
    from marquee.streaming.ratings import rating_lines_stream
    from marquee.streaming.requests import requests_stream
    from marquee.streaming.sinks import run_to_completion, table_source
    paths, feeds = _stream_paths(spark, "stream_recommend_fresh"), Feeds(spark, folder)
    run_to_completion(fresh.start_fresh_picks(
        requests_stream(spark, table_source(folder, "rating_requests")),
        rating_lines_stream(spark, table_source(folder, "rating_lines")),
        feeds.als_user_factors, feeds.als_item_factors, paths))
    return fresh.picks(spark, paths)


@saves_result
def approx_similar_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ten nearest movies by cosine for every SVD movie vector."""
    from marquee.plans.neighbours import approx_similar
    return approx_similar(Feeds(spark, folder).svd_item_factors)


@saves_result
def als_fold_in_recommend_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten unrated movies for users who have rated but are missing from the ALS model."""
    inp = Inputs(spark, folder, reuse=True)
    return recommend.als_recommend_new_users(inp.ratings, inp.als_user_factors, inp.als_item_factors)
