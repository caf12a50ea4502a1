"""Parsers of the movies feed.

``import_movies`` applies the strict movies grammar: the name keeps its
trailing space, earlier parentheses and doubled quotes, the year must be a
closed ``(digits)`` group and genres become an array.  ``scan_catalog`` is a
real CSV read of id and full title that keeps every movie, with or without
a year; later jobs call its rows the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.grammar import MOVIE_LINE, PIPE


def import_movies(movie_lines: DataFrame) -> DataFrame:
    """Movie rows ``(line_id, movie_id, name, year, genres)``."""
    def group(i: int):
        return F.regexp_extract(F.col("line"), MOVIE_LINE, i)

    return (movie_lines.where(F.col("line").rlike(MOVIE_LINE))
            .select(
                "line_id",
                group(1).try_cast("int").alias("movie_id"),
                group(2).alias("name"),
                group(3).try_cast("int").alias("year"),
                F.split(group(4), PIPE, -1).alias("genres")))


def scan_catalog(movie_lines: DataFrame) -> DataFrame:
    """Catalog rows ``(line_id, movie_id, title)`` from a real CSV parse.

    Quoted fields may hold commas and doubled quotes; the title keeps its
    year text and spacing.  Rows whose first field is not an integer (the
    header) are skipped.
    """
    fields = F.from_csv(F.col("line"), "c0 STRING, c1 STRING",
                        {"escape": '"', "mode": "PERMISSIVE"})
    return (movie_lines.select("line_id", "line", fields.alias("f"))
            .select("line_id",
                    F.col("f.c0").try_cast("int").alias("movie_id"),
                    # The parser gives null for an empty field; only a missing one has no title.
                    F.coalesce("f.c1", F.when(F.contains("line", F.lit(",")), "")).alias("title"))
            .where(F.col("movie_id").isNotNull()))


def first_in_file_order(df: DataFrame, key: str = "movie_id") -> DataFrame:
    """One row per ``key``: the one with the smallest ``line_id``."""
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.min_by(F.col(c), F.col("line_id")).alias(c) for c in cols])


IMPORT_MOVIES_SQL = f"""
SELECT line_id,
       TRY_CAST(regexp_extract(line, '{MOVIE_LINE}', 1) AS INTEGER) AS movie_id,
       regexp_extract(line, '{MOVIE_LINE}', 2) AS name,
       TRY_CAST(regexp_extract(line, '{MOVIE_LINE}', 3) AS INTEGER) AS year,
       string_split(regexp_extract(line, '{MOVIE_LINE}', 4), '|') AS genres
FROM movie_lines
WHERE regexp_matches(line, '{MOVIE_LINE}')
"""

# The second CSV field: quoted (doubled quotes inside) or plain.
_QUOTED_TITLE = r'^[^,]*,"((?:[^"]|"")*)"'
_PLAIN_TITLE = r'^[^,]*,([^,]*)'

SCAN_CATALOG_SQL = f"""
SELECT line_id,
       TRY_CAST(split_part(line, ',', 1) AS INTEGER) AS movie_id,
       CASE WHEN NOT contains(line, ',') THEN NULL
            WHEN regexp_matches(line, '^[^,]*,"')
            THEN replace(regexp_extract(line, '{_QUOTED_TITLE}', 1), '""', '"')
            ELSE regexp_extract(line, '{_PLAIN_TITLE}', 1) END AS title
FROM movie_lines
WHERE TRY_CAST(split_part(line, ',', 1) AS INTEGER) IS NOT NULL
"""
