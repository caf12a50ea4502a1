"""Parsers of the links feed.

``import_links`` types the ids (the IMDb id loses its leading zeros, a
missing TMDb id becomes -1).  ``scan_links_csv`` keeps the ids exactly as
written, which the credit enrichment needs to write them back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.grammar import LINK_LINE

MISSING_TMDB_ID = -1


def import_links(link_lines: DataFrame) -> DataFrame:
    """Link rows ``(line_id, movie_id, imdb_id, tmdb_id)``."""
    def group(i: int):
        return F.regexp_extract(F.col("line"), LINK_LINE, i)

    tmdb = group(3)
    return (link_lines.where(F.col("line").rlike(LINK_LINE))
            .select(
                "line_id",
                group(1).try_cast("int").alias("movie_id"),
                group(2).try_cast("bigint").alias("imdb_id"),
                F.when(tmdb == "", F.lit(MISSING_TMDB_ID).cast("bigint"))
                 .otherwise(tmdb.try_cast("bigint")).alias("tmdb_id")))


def scan_links_csv(link_lines: DataFrame) -> DataFrame:
    """Text fields ``(line_id, movie_id, imdb_id, tmdb_id)`` of every line but the header.

    One trailing carriage return is dropped, the line is split on commas, a
    missing field is null and an empty one the empty string.
    """
    fields = F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), ",", -1)
    return (link_lines.where(F.col("line_no") > 1)
            .select("line_id",
                    F.try_element_at(fields, F.lit(1)).alias("movie_id"),
                    F.try_element_at(fields, F.lit(2)).alias("imdb_id"),
                    F.try_element_at(fields, F.lit(3)).alias("tmdb_id")))


IMPORT_LINKS_SQL = f"""
SELECT line_id,
       TRY_CAST(regexp_extract(line, '{LINK_LINE}', 1) AS INTEGER) AS movie_id,
       TRY_CAST(regexp_extract(line, '{LINK_LINE}', 2) AS BIGINT) AS imdb_id,
       CASE WHEN regexp_extract(line, '{LINK_LINE}', 3) = '' THEN -1
            ELSE TRY_CAST(regexp_extract(line, '{LINK_LINE}', 3) AS BIGINT) END AS tmdb_id
FROM link_lines
WHERE regexp_matches(line, '{LINK_LINE}')
"""

SCAN_LINKS_CSV_SQL = r"""
WITH s AS (
  SELECT line_id, string_split(regexp_replace(line, '\r\z', ''), ',') AS f
  FROM link_lines WHERE line_no > 1
)
SELECT line_id, f[1] AS movie_id,
       CASE WHEN len(f) >= 2 THEN f[2] END AS imdb_id,
       CASE WHEN len(f) >= 3 THEN f[3] END AS tmdb_id
FROM s
"""
