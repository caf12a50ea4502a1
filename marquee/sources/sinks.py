"""Saving, loading and publishing parsed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "error",
                sort_within: list[str] | None = None) -> None:
    """Save a table as Parquet.

    ``sort_within`` clusters rows inside each file (for example by
    ``movie_id``) so that later scans skip row groups by their statistics.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Load a table saved by :func:`write_table` (with its schema, if known, to skip inference)."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Save ``df`` and return the saved table, read back with the schema it was written with."""
    write_table(df, path, mode=mode)
    return read_table(df.sparkSession, path, df.schema)


def register_views(**tables: DataFrame) -> None:
    """Expose tables to SQL under the given names, e.g. ``register_views(ratings=df)``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def save_and_count(df: DataFrame, path: str, view: str | None = None,
                   mode: str = "overwrite") -> tuple[DataFrame, int]:
    """Write ``df``, read it back, optionally publish it as a view, and count its rows.

    The count is taken from the written files, so it reports exactly what
    later jobs will read.
    """
    saved = write_and_read(df, path, mode=mode)
    if view:
        saved.createOrReplaceTempView(view)
    return saved, saved.count()
