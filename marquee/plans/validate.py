"""Sort the delivered rating lines into good ones and faulty ones.

Models and averages can then use ratings without unreadable values, unknown
movies or lines that were delivered twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.movies_feed import SCAN_CATALOG_SQL
from marquee.sources.ratings_feed import IMPORT_RATINGS_SQL, with_rating_values
from marquee.sources.sinks import write_and_read, write_table

VALUES = ["user_id", "movie_id", "rating", "ts"]
GOOD = "good"


def judge_ratings(rating_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The lines with their ``user_id``, ``movie_id``, ``rating``, ``ts`` and ``verdict``.

    The verdict is the first fault: ``unreadable`` (the ratings import drops
    the line), ``bad_rating`` (not a half star from 0.5 to 5.0),
    ``unknown_movie`` (not in the catalog) or ``repeated`` (a line with a
    smaller ``line_id`` holds the same four values, nulls being alike).  Only
    values that occur more than once are joined to the lines.
    """
    lines = with_rating_values(rating_lines)
    repeated = (lines.where("rating is not null").groupBy(*VALUES)
                .agg(F.min("line_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
                .select(*[F.col(c).alias(f"same_{c}") for c in VALUES], "first_id"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in VALUES])
    known = catalog.select(F.col("movie_id").alias("known_id")).where("known_id is not null").distinct()
    verdict = (F.when(F.col("rating").isNull(), "unreadable")
               .when(~F.col("rating").between(0.5, 5.0) | (F.col("rating") * 2 % 1 != 0), "bad_rating")
               .when(F.col("known_id").isNull(), "unknown_movie")
               .when(F.col("first_id") < F.col("line_id"), "repeated").otherwise(GOOD))
    return (lines.join(known, F.col("movie_id") == F.col("known_id"), "left").join(repeated, same, "left")
            .select(*lines.columns, verdict.alias("verdict")))


def run_validate_ratings(rating_lines: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Judge all lines once and save what follows from it below ``folder``.

    ``verdicts`` holds every line, ``ratings`` the good ratings, ``quarantine``
    the other lines with verdict, file and line number, and ``report`` the
    number of lines per file and verdict.  Returns the verdicts.
    """
    judged = write_and_read(judge_ratings(rating_lines, catalog), f"{folder}/verdicts")
    write_table(judged.where(F.col("verdict") == GOOD).select("line_id", *VALUES), f"{folder}/ratings")
    write_table(judged.where(F.col("verdict") != GOOD).select("line_id", "file_name", "line_no", "line", "verdict"),
                f"{folder}/quarantine")
    write_table(judged.groupBy("file_name", "verdict").agg(F.count(F.lit(1)).alias("n_lines")), f"{folder}/report")
    return judged.select("line_id", *VALUES, "verdict")


VALIDATE_RATINGS_SQL = f"""
WITH ratings AS ({IMPORT_RATINGS_SQL}), catalog AS ({SCAN_CATALOG_SQL})
, numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, ts ORDER BY line_id) AS nth
               FROM ratings)
SELECT l.line_id, r.user_id, r.movie_id, r.rating, r.ts,
       CASE WHEN r.line_id IS NULL THEN 'unreadable'
            WHEN r.rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'bad_rating'
            WHEN r.movie_id IS NULL OR r.movie_id NOT IN (SELECT movie_id FROM catalog) THEN 'unknown_movie'
            WHEN r.nth > 1 THEN 'repeated' ELSE 'good' END AS verdict
FROM rating_lines l LEFT JOIN numbered r USING (line_id)
"""
