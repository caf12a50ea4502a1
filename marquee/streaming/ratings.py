"""Continuous ingest and aggregation of the ratings feed.

* :func:`start_import_ratings` appends accepted rows to the ratings table
  and rejected lines to the quarantine, both from one scan per micro-batch.
  It also leaves a small sketch of each batch, from which
  :func:`imported_profile` counts ratings, movies and users.
* :func:`start_movie_rating_stats`, :func:`start_monthly_rating_counts` and
  :func:`start_upsert_latest_ratings` are streaming aggregations.  Spark keeps
  one row per movie, month or (user, movie) pair in its state store, and the
  current table is read from there, so reading costs one row per group however
  many batches ran.  Month keys come from the rating's own time, and no
  watermark is set, so late lines still count in their month.  The latest
  rating of a pair is the one with the largest ``(ts, line_id)``: a late line
  with an older time never replaces a newer one.

All jobs resume from their checkpoint after a stop without loss or double
counting (see :mod:`marquee.streaming.sinks`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.stats import profile_of_sketches, rating_sketches
from marquee.sources.ratings_feed import import_ratings, import_ratings_rejects
from marquee.streaming.sinks import (RATING_LINES_SCHEMA, keep_state, read_batches, read_landing, read_state,
                                     start, write_batch)

RATINGS_SCHEMA = "line_id bigint, user_id int, movie_id int, rating double, ts bigint"
SKETCH_SCHEMA = "n_ratings bigint, movies binary, users binary"
REJECTS_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its output."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def rating_lines_stream(spark: SparkSession, landing: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landing(spark, landing, RATING_LINES_SCHEMA, pattern, max_files_per_trigger)


def start_import_ratings(lines: DataFrame, paths: StreamPaths, **trigger) -> StreamingQuery:
    """Append accepted rows and quarantined lines for every micro-batch."""
    ratings_path, rejects_path, sketches = paths.table("ratings"), paths.table("quarantine"), paths.table("sketches")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(import_ratings(batch), ratings_path, batch_id)
        write_batch(import_ratings_rejects(batch), rejects_path, batch_id)
        write_batch(rating_sketches(import_ratings(batch)), sketches, batch_id)
        batch.unpersist()

    return start(lines, handle, paths.checkpoint, **trigger)


def imported_ratings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths.table("ratings"), RATINGS_SCHEMA).drop("batch_id")


def imported_profile(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Count of ratings and estimates of distinct movies and users, from one small row per batch."""
    return profile_of_sketches(read_batches(spark, paths.table("sketches"), SKETCH_SCHEMA))


def quarantined_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths.table("quarantine"), REJECTS_SCHEMA).drop("batch_id")


def _start_running_totals(groups: DataFrame, key: str, paths: StreamPaths, **trigger) -> StreamingQuery:
    totals = groups.groupBy(key).agg(F.count(F.lit(1)), F.sum("rating"))
    return keep_state(totals, paths.checkpoint, **trigger)


def _current_totals(spark: SparkSession, paths: StreamPaths, key: str) -> DataFrame:
    """``(key, n_ratings, avg_rating)`` from the totals that the stream keeps."""
    totals = read_state(spark, paths.checkpoint, key, "count bigint, sum double")
    return totals.select("key.*", F.col("value.count").alias("n_ratings"),
                         (F.col("value.sum") / F.col("value.count")).alias("avg_rating"))


def start_movie_rating_stats(lines: DataFrame, paths: StreamPaths, **trigger) -> StreamingQuery:
    """Keep per-movie rating count and sum current as lines stream in."""
    return _start_running_totals(import_ratings(lines), "movie_id", paths, **trigger)


def movie_rating_stats(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _current_totals(spark, paths, "movie_id int")


def rating_month(ts: str = "ts"):
    """Calendar month ``YYYY-MM`` of epoch seconds in UTC, independent of the session zone.

    The calendar repeats every 146,097 days (400 years), so a time beyond the
    range of dates is looked up within its period and keeps its own year.
    """
    days = F.expr(f"{ts} div 86400 - if({ts} % 86400 < 0, 1, 0)")
    day = F.date_from_unix_date(F.pmod(days, F.lit(146_097)).cast("int"))
    year = F.year(day) + F.floor(days / 146_097) * 400
    return F.concat_ws("-", F.when(year.between(0, 9999), F.lpad(year.cast("string"), 4, "0"))
                       .otherwise(year.cast("string")), F.date_format(day, "MM"))


def start_monthly_rating_counts(lines: DataFrame, paths: StreamPaths, **trigger) -> StreamingQuery:
    """Keep count and sum of ratings per month of the rating time."""
    months = import_ratings(lines).withColumn("month", rating_month())
    return _start_running_totals(months, "month", paths, **trigger)


def monthly_rating_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _current_totals(spark, paths, "month string")


def start_upsert_latest_ratings(lines: DataFrame, paths: StreamPaths, **trigger) -> StreamingQuery:
    """Keep the latest rating of every (user, movie) pair as lines stream in."""
    latest = import_ratings(lines).groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "line_id", "rating")))
    return keep_state(latest, paths.checkpoint, **trigger)


def current_ratings(spark: SparkSession, paths: StreamPaths, upto: int | None = None) -> DataFrame:
    """The current-rating table, as of batch ``upto`` (default: the last one that ended).

    Spark keeps the state of the latest hundred batches.
    """
    latest = read_state(spark, paths.checkpoint, "user_id int, movie_id int",
                        "max struct<ts:bigint,line_id:bigint,rating:double>", upto)
    return latest.select("key.*", "value.max.rating", "value.max.ts", "value.max.line_id")
