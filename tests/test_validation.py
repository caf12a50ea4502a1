"""Verdicts on rating lines, their saved tables, and profiles from sketches; expected values are written by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.stats import profile_of_sketches, rating_sketches
from marquee.plans.validate import run_validate_ratings
from marquee.streaming.sinks import RATING_LINES_SCHEMA

# Made-up lines with one fault each.
LINES = ["userId,movieId,rating,timestamp", "1,10,4.0,100", "1,10,4.0,100,again", "1,10,3.5,100", "1,10,9.9,100",
         "1,10,4.2,100", "1,99,4.0,100", "2,10,0.5,7", "1,10,4.0,100"]
VERDICTS = ["unreadable", "good", "repeated", "good", "bad_rating", "bad_rating", "unknown_movie", "good", "repeated"]


def test_each_line_gets_its_first_fault(spark, scratch):
    lines = spark.createDataFrame([(i, f"f{i % 2}.csv", i, None, line) for i, line in enumerate(LINES)], RATING_LINES_SCHEMA)
    catalog = spark.createDataFrame([(10,), (10,), (None,)], "movie_id int")
    judged = run_validate_ratings(lines, catalog, f"{scratch}/job")
    assert [r.verdict for r in judged.orderBy("line_id").collect()] == VERDICTS
    good = spark.read.parquet(f"{scratch}/job/ratings").orderBy("line_id").collect()
    assert [tuple(r) for r in good] == [(1, 1, 10, 4.0, 100), (3, 1, 10, 3.5, 100), (7, 2, 10, 0.5, 7)]
    bad = spark.read.parquet(f"{scratch}/job/quarantine")
    assert {(r.line_no, r.line) for r in bad.collect()} == {
        (i, line) for i, line in enumerate(LINES) if VERDICTS[i] != "good"}
    report = {(r.file_name, r.verdict): r.n_lines for r in spark.read.parquet(f"{scratch}/job/report").collect()}
    assert report[("f1.csv", "good")] == 3 and report[("f0.csv", "repeated")] == 2 and sum(report.values()) == len(LINES)


def test_sketches_of_imports_add_up(spark):
    ratings = spark.range(60_000).select((F.col("id") % 20_000).cast("int").alias("user_id"),
                                         (F.col("id") % 3_000).cast("int").alias("movie_id"))
    parts = [rating_sketches(ratings.where(F.col("user_id") % 3 == k)) for k in range(3)]
    row = profile_of_sketches(parts[0].union(parts[1]).union(parts[2])).first()
    assert row.n_ratings == 60_000
    assert abs(row.n_users_est / 20_000 - 1) < 0.05 and abs(row.n_movies_est / 3_000 - 1) < 0.05
    nothing = profile_of_sketches(rating_sketches(ratings.limit(0))).first()
    assert tuple(nothing) == (0, 0.0, 0.0)
    assert tuple(profile_of_sketches(parts[0].limit(0)).first()) == (0, 0.0, 0.0)
