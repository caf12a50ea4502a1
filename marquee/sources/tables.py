"""The input tables and how to load them.

Feeds arrive as Parquet tables of raw lines (one row per physical line) plus
the credits table, the request table and two saved factor models.  Loaders
take the folder as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "rating_lines", "movie_lines", "link_lines", "credits", "rating_requests",
    "als_user_factors", "als_item_factors", "svd_user_factors", "svd_item_factors",
)

# Declared schemas of the input tables.  Reading with a schema skips the
# footer scan Spark otherwise runs to infer one, and prunes to these columns.
FEED_SCHEMAS = {
    "rating_lines": "line_id bigint, file_name string, line_no bigint, loaded_at timestamp, "
                    "line string",
    "movie_lines": "line_id bigint, line_no bigint, line string",
    "link_lines": "line_id bigint, line_no bigint, line string",
    "credits": "imdb_id bigint, role string, position int, person string",
    "rating_requests": "request_id bigint, user_id int, title_prefix string, "
                       "requested_at timestamp",
    "als_user_factors": "user_id bigint, features array<float>",
    "als_item_factors": "movie_id int, features array<float>",
    "svd_user_factors": "user_id bigint, features array<double>",
    "svd_item_factors": "movie_id int, features array<double>, offset double",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one input table from ``folder`` with its declared schema."""
    schema = FEED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


class Feeds:
    """Lazy access to the input tables of one folder: ``Feeds(spark, d).rating_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_TABLES:
            return read_feed(self.spark, self.folder, name)
        raise AttributeError(name)
