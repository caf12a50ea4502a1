"""Streams read tables of part files in full; rare lines keep their values."""

from __future__ import annotations
from marquee.plans import queries as q
from marquee.sources.movies_feed import scan_catalog
from marquee.streaming.ratings import rating_month


def test_stream_reads_every_part_file(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/rating_lines.parquet").repartition(3).write.parquet(
        f"{scratch}/rating_lines.parquet")
    rows = q.stream_import_ratings_query(spark, scratch).count()
    assert rows == q.import_ratings_query(spark, small_dir).count() > 0


def test_months_of_very_large_times(spark):
    times = spark.createDataFrame([(0,), (1451606400,), (-1,), (1451606400000000,)], "ts bigint")
    assert [r[0] for r in times.select(rating_month()).collect()] == [
        "1970-01", "2016-01", "1969-12", "46001545-08"]


def test_empty_titles_stay_empty(spark):
    lines = spark.createDataFrame([(1, 2, "5,,Drama"), (2, 3, '6,"",Drama'), (3, 4, "7")],
                                  "line_id bigint, line_no bigint, line string")
    assert {r.movie_id: r.title for r in scan_catalog(lines).collect()} == {5: "", 6: "", 7: None}
