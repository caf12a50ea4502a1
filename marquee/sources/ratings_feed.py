"""Parsers of the ratings feed.

``import_ratings`` keeps the lines that follow the strict ratings grammar
(``user,movie,d.d,seconds`` from the first character, anything after the
timestamp ignored); ``import_ratings_rejects`` keeps every other line with
its file position, so the two partition the feed.  ``scan_rating_triples``
is the lenient positional reader used for model training: any number is a
rating and lines that do not parse are skipped.

All three are narrow projections over a scan of ``rating_lines``: one
regular-expression test per line and no shuffle, so they scale with the
number of input files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.grammar import (DECIMAL_NUMBER, EDGE_SPACE, RATING_LINE, RATING_TRIPLE,
                                      SIGNED_INTEGER)

RATINGS_COLUMNS = ["line_id", "user_id", "movie_id", "rating", "ts"]


def _matches(col: str = "line"):
    return F.col(col).rlike(RATING_LINE)


def _values():
    """The four values of a line that matches the grammar."""
    parts = F.split(F.col("line"), ",", 4)
    return [parts.getItem(0).try_cast("int").alias("user_id"),
            parts.getItem(1).try_cast("int").alias("movie_id"),
            parts.getItem(2).cast("double").alias("rating"),
            F.regexp_extract(parts.getItem(3), "^[0-9]+", 0).try_cast("bigint").alias("ts")]


def import_ratings(rating_lines: DataFrame, *also: str) -> DataFrame:
    """Typed rating rows ``(line_id, user_id, movie_id, rating, ts)``, with other columns of the lines if named.

    A line that matches the grammar has plain ``digits,digits,d.d,digits``
    as its first four comma-separated fields, so after the one regex test
    the values are cut out with ``split`` instead of a regex per field.
    No range check is made: out-of-scale values such as 9.9 are kept.
    """
    return rating_lines.where(_matches()).select("line_id", *_values(), *also)


def with_rating_values(rating_lines: DataFrame) -> DataFrame:
    """All lines with their ``user_id``, ``movie_id``, ``rating`` and ``ts``; null where the import drops a line."""
    read = F.when(_matches(), F.struct(*_values()))
    return rating_lines.withColumn("_read", read).select("*", "_read.*").drop("_read")


def import_ratings_rejects(rating_lines: DataFrame) -> DataFrame:
    """Lines the ratings import rejects, unchanged, with their file position."""
    return (rating_lines.where(~_matches())
            .select("line_id", "file_name", "line_no", "line"))


def scan_rating_triples(rating_lines: DataFrame, sep: str = ",") -> DataFrame:
    """Lenient positional read: ``(line_id, user_id, movie_id, rating)``.

    Fields are split on ``sep`` (a comma by default) and trimmed; a line counts when it has at
    least three fields, the first two are integers in int range and the
    third is a decimal number.  Further fields are ignored.  One pattern
    (:data:`~marquee.functions.grammar.RATING_TRIPLE`) tests a line, after
    which its fields can be cut out with ``split``.  Only a separator that
    numbers or the white space around them may contain needs the pattern again.
    """
    pattern = RATING_TRIPLE if sep == "," else RATING_TRIPLE.replace(",", re.escape(sep))
    triple = F.split(F.col("line"), re.escape(sep), 4)
    if re.search(r"[\s0-9+.-]", sep):
        triple = F.split(F.regexp_replace(F.col("line"), "(?s)" + pattern + ".*", "$1,$2,$3"), ",")
    typed = (rating_lines.where(F.col("line").rlike(pattern))
             .select("line_id",
                     triple.getItem(0).try_cast("int").alias("user_id"),
                     triple.getItem(1).try_cast("int").alias("movie_id"),
                     triple.getItem(2).cast("double").alias("rating")))
    return typed.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())


# Reference SQL (DuckDB, tables registered as views under their names).
IMPORT_RATINGS_SQL = f"""
SELECT line_id,
       TRY_CAST(regexp_extract(line, '{RATING_LINE}', 1) AS INTEGER) AS user_id,
       TRY_CAST(regexp_extract(line, '{RATING_LINE}', 2) AS INTEGER) AS movie_id,
       CAST(regexp_extract(line, '{RATING_LINE}', 3) AS DOUBLE) AS rating,
       TRY_CAST(regexp_extract(line, '{RATING_LINE}', 4) AS BIGINT) AS ts
FROM rating_lines
WHERE regexp_matches(line, '{RATING_LINE}')
"""

IMPORT_RATINGS_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, line
FROM rating_lines
WHERE NOT regexp_matches(line, '{RATING_LINE}')
"""

SCAN_RATING_TRIPLES_SQL = f"""
WITH f AS (
  SELECT line_id, string_split(line, ',') AS parts FROM rating_lines
), t AS (
  SELECT line_id, len(parts) AS n,
         regexp_replace(parts[1], '{EDGE_SPACE}', '', 'g') AS u,
         regexp_replace(parts[2], '{EDGE_SPACE}', '', 'g') AS m,
         regexp_replace(parts[3], '{EDGE_SPACE}', '', 'g') AS r
  FROM f
)
SELECT line_id, TRY_CAST(u AS INTEGER) AS user_id, TRY_CAST(m AS INTEGER) AS movie_id,
       CAST(r AS DOUBLE) AS rating
FROM t
WHERE n >= 3 AND regexp_matches(u, '{SIGNED_INTEGER}') AND regexp_matches(m, '{SIGNED_INTEGER}')
  AND regexp_matches(r, '{DECIMAL_NUMBER}')
  AND TRY_CAST(u AS INTEGER) IS NOT NULL AND TRY_CAST(m AS INTEGER) IS NOT NULL
"""
