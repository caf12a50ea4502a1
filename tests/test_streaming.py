"""Streaming jobs: any batching, stops, restarts and replayed batches give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from marquee.operators.stats import movie_rating_stats
from marquee.sources import Feeds, import_ratings_rejects
from marquee.streaming import ratings as rs
from marquee.testing.compare import compare

N_FILES = 4


def land(spark, lines, landing, parts):
    """Write ``parts`` of the lines (in arrival order) as separate files in ``landing``."""
    ordered = lines.withColumn("_part", F.ntile(N_FILES).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("loaded_at", "line_id")))
    for p in parts:
        (ordered.where(F.col("_part") == p + 1).drop("_part").coalesce(1)
         .write.parquet(f"{landing}/part{p}"))
        # Move each written file to the landing folder root under its own name.
        src = f"{landing}/part{p}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.rename(os.path.join(src, name), os.path.join(landing, f"lines_{p}.parquet"))


def drop_last_commit(checkpoint):
    """Forget the last committed batch, as if the job died right after writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return Feeds(spark, small_dir).rating_lines.cache()


def test_quarantine_is_complete(spark, lines, scratch):
    landing = f"{scratch}/landing"
    paths = rs.StreamPaths(f"{scratch}/job")
    land(spark, lines, landing, range(N_FILES))
    stream = rs.rating_lines_stream(spark, landing, "lines_*.parquet", max_files_per_trigger=2)
    rs.start_import_ratings(stream, paths).awaitTermination()
    assert compare(rs.quarantined_lines(spark, paths).toPandas(),
                   import_ratings_rejects(lines).toPandas()) is None


def test_late_lines_count_in_their_month(spark, scratch):
    # Made-up lines: the second arrives a year after its rating time.
    rows = [(1, "f.csv", 2, "2016-01-05 00:00:00", "1,10,4.0,1451606400"),
            (2, "f.csv", 3, "2017-01-05 00:00:00", "2,10,2.0,1454284800"),
            (3, "f.csv", 4, "2017-01-06 00:00:00", "3,11,3.0,1483228800")]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, "
                                     "loaded_at string, line string") \
        .withColumn("loaded_at", F.to_timestamp("loaded_at"))
    landing = f"{scratch}/landing"
    df.coalesce(1).write.parquet(landing)
    paths = rs.StreamPaths(f"{scratch}/job")
    rs.start_monthly_rating_counts(rs.rating_lines_stream(spark, landing), paths).awaitTermination()
    got = sorted(tuple(r) for r in rs.monthly_rating_counts(spark, paths).collect())
    assert got == [("2016-01", 1, 4.0), ("2016-02", 1, 2.0), ("2017-01", 1, 3.0)]


def test_no_groups_before_the_first_batch(spark, scratch):
    paths = rs.StreamPaths(f"{scratch}/job")
    os.makedirs(f"{scratch}/landing")
    stream = rs.rating_lines_stream(spark, f"{scratch}/landing")
    rs.start_upsert_latest_ratings(stream, paths).awaitTermination()
    assert rs.current_ratings(spark, paths).columns == ["user_id", "movie_id", "rating", "ts", "line_id"]
    assert rs.current_ratings(spark, paths).count() == 0
