"""Director and leading cast per title, from the credits table.

A credits table (one row per credited person) replaces per-title lookups
against a remote service: the enrichment becomes two grouped aggregations
and a left join, with no per-row network call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAST_LIMIT = 9


def first_director(credits: DataFrame) -> DataFrame:
    """``(imdb_id, director)``: the director credit with the lowest position.

    Ties on position go to the smallest name.  ``min`` over a struct is a
    partial aggregation, so a title with many credits does not skew it.
    """
    directors = credits.where((F.col("role") == "director") & F.col("person").isNotNull())
    return (directors.groupBy("imdb_id")
            .agg(F.min(F.struct("position", "person")).alias("_first"))
            .select("imdb_id", F.col("_first.person").alias("director")))


def top_cast(credits: DataFrame, n: int = CAST_LIMIT) -> DataFrame:
    """``(imdb_id, cast_names)``: the first ``n`` cast names in billing order.

    Identical credit rows count once; ties on position go to the smaller
    name.  The per-title limit is applied by a ranking window before the
    names are collected, so no title ever gathers more than ``n`` rows.
    """
    cast = (credits.where((F.col("role") == "cast") & F.col("person").isNotNull())
            .select("imdb_id", "position", "person").distinct())
    w = Window.partitionBy("imdb_id").orderBy("position", "person")
    leading = cast.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return (leading.groupBy("imdb_id")
            .agg(F.array_sort(F.collect_list(F.struct("position", "person"))).alias("_c"))
            .select("imdb_id", F.transform("_c", lambda s: s["person"]).alias("cast_names")))


def enrich_details(links_text: DataFrame, credits: DataFrame, n_cast: int = CAST_LIMIT) -> DataFrame:
    """Add director and leading cast to every scanned link row.

    ``links_text`` is :func:`marquee.sources.links_feed.scan_links_csv`
    output.  Rows are matched on the IMDb id as a number; a title without
    credits gets ``''`` and an empty cast.  Both credit summaries hold one
    row per title and grow with the catalog, not with the ratings.
    """
    keyed = links_text.withColumn("_imdb", F.col("imdb_id").try_cast("bigint"))
    directors = first_director(credits).withColumnRenamed("imdb_id", "_imdb")
    casts = top_cast(credits, n_cast).withColumnRenamed("imdb_id", "_imdb")
    return (keyed.join(directors, "_imdb", "left").join(casts, "_imdb", "left")
            .select("line_id", "movie_id", "imdb_id",
                    F.coalesce(F.col("tmdb_id"), F.lit("")).alias("tmdb_id"),
                    F.coalesce(F.col("director"), F.lit("")).alias("director"),
                    F.coalesce(F.col("cast_names"), F.array().cast("array<string>"))
                     .alias("cast_names")))


FIRST_DIRECTOR_SQL = """
SELECT imdb_id, arg_min(person, (position, person)) AS director
FROM credits
WHERE role = 'director' AND person IS NOT NULL
GROUP BY imdb_id
"""

TOP_CAST_SQL = """
WITH c AS (
  SELECT DISTINCT imdb_id, position, person FROM credits
  WHERE role = 'cast' AND person IS NOT NULL
), r AS (
  SELECT imdb_id, position, person,
         row_number() OVER (PARTITION BY imdb_id ORDER BY position, person) AS rn
  FROM c
)
SELECT imdb_id, list(person ORDER BY position, person) AS cast_names
FROM r WHERE rn <= 9
GROUP BY imdb_id
"""
