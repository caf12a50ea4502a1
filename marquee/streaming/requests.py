"""Answer recommendation requests as they arrive, in micro-batches.

Models and catalog tables are static, so the work on them is done once,
before the stream starts: the lists of every user and title of the models
and an index of title prefixes are saved as tables.  A micro-batch only
joins its requests to them.  Answers are written under the batch id, so a
replayed batch replaces its own answers and every request is answered
exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.catalog import known_movies, look_up_title, title_index
from marquee.plans.recommend import answer_requests, described_lists
from marquee.session import job_caches
from marquee.sources.sinks import write_and_read
from marquee.streaming.ratings import StreamPaths
from marquee.streaming.sinks import REQUESTS_SCHEMA, read_batches, read_landing, start, write_batch

ANSWER_SCHEMA = ("request_id bigint, list_no int, position int, movie_id int, title string, "
                 "genres array<string>, rating double, director string, cast_names array<string>")


@dataclass
class ServingTables:
    """Everything a request is answered from."""
    titles: DataFrame     # prefix, hit
    by_user: DataFrame    # user_id, list_no, position, score and the movie's description
    by_seed: DataFrame    # seed_id, likewise


@job_caches()
def prepare_serving(path: str, *, movies: DataFrame, catalog: DataFrame, als_users: DataFrame,
                    svd_users: DataFrame, svd_items: DataFrame, **tables: DataFrame) -> ServingTables:
    """Save the lists of all users and titles of the models, and the title index, below ``path``."""
    users = als_users.select("user_id").union(svd_users.select("user_id")).distinct()
    seeds = known_movies(svd_items.select("movie_id"), catalog).select(F.col("movie_id").alias("seed_id"))
    by_user, by_seed = described_lists(users, seeds, movies=movies, als_users=als_users, svd_users=svd_users,
                                       svd_items=svd_items, **tables)
    return ServingTables(titles=write_and_read(title_index(movies), f"{path}/titles"),
                         by_user=write_and_read(by_user, f"{path}/by-user"),
                         by_seed=write_and_read(by_seed, f"{path}/by-seed"))


def requests_stream(spark: SparkSession, landing: str, pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landing(spark, landing, REQUESTS_SCHEMA, pattern, max_files_per_trigger)


def start_recommend_requests(requests: DataFrame, tables: ServingTables, paths: StreamPaths,
                             **trigger) -> StreamingQuery:
    out = paths.table("answers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = look_up_title(batch, tables.titles)
        write_batch(answer_requests(batch, resolved, tables.by_user, tables.by_seed), out, batch_id)

    return start(requests, handle, paths.checkpoint, **trigger)


def answers(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths.table("answers"), ANSWER_SCHEMA).drop("batch_id")
