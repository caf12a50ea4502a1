"""The details file: links with director and cast, written and parsed back.

The enrichment writes one unquoted line per link row,
``movie_id,imdb_id,tmdb_id,director,cast1|cast2|...``, under a header.  The
details import reads such lines with the strict details grammar: the
director is the longest text that fits, so a comma inside a cast name moves
text into the director, and an empty TMDb id, director or cast drops the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.grammar import DETAIL_LINE, PIPE

DETAILS_HEADER = "movieId,imdbId,tmdbId,director,cast"


def details_lines(enriched: DataFrame) -> DataFrame:
    """``(line_id, line)``: the text line written for each enriched link row."""
    def text(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    line = F.concat_ws(",", text("movie_id"), text("imdb_id"), text("tmdb_id"),
                       text("director"), F.array_join(F.col("cast_names"), "|"))
    return enriched.select("line_id", line.alias("line"))


def export_details_csv(enriched: DataFrame, path: str, mode: str = "error") -> None:
    """Write the details lines as UTF-8 text files, each under a header line.

    Fields are joined by commas and never quoted, the layout the details
    import expects.  The CSV writer is used only for its header; its
    separator and quote are set to characters that never occur in a line.
    """
    lines = details_lines(enriched).select(F.col("line").alias(DETAILS_HEADER))
    (lines.write.mode(mode)
     .option("header", True).option("sep", "\u0001").option("quote", "")
     .option("escapeQuotes", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
     .csv(path))


def read_details_lines(spark, path: str) -> DataFrame:
    """Read exported details files back as ``(line_id, line)``.

    ``line_id`` is unique and increases along each file; header lines are
    kept and fail the details grammar like any malformed line.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def import_details(lines: DataFrame) -> DataFrame:
    """Details rows ``(line_id, movie_id, imdb_id, tmdb_id, director, cast_names)``."""
    def group(i: int):
        return F.regexp_extract(F.col("line"), DETAIL_LINE, i)

    return (lines.where(F.col("line").rlike(DETAIL_LINE))
            .select("line_id",
                    group(1).try_cast("int").alias("movie_id"),
                    group(2).try_cast("bigint").alias("imdb_id"),
                    group(3).try_cast("bigint").alias("tmdb_id"),
                    group(4).alias("director"),
                    F.split(group(5), PIPE, -1).alias("cast_names")))
