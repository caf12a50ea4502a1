"""Top-n per key with a total order.

Scores are ranked descending and ties go to the smaller id, so a ranking is
the same whatever the partitioning.  Filtering ``row_number`` on a literal
lets Spark plan a ``WindowGroupLimit`` that trims rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, key: str | list[str], score: str, item: str, n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the ``n`` highest ``score`` rows per ``key``, numbered from 1."""
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(item).asc())
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def ranked_ids(ranked: DataFrame, key: str, item: str = "movie_id") -> DataFrame:
    """``(key, rank, item)``: a ranking without its scores, order kept in ``rank``."""
    return ranked.select(key, "rank", item)


def first_by_order(df: DataFrame, key: str, order: str, value_cols: list[str]) -> DataFrame:
    """One row per ``key``: the values of its row with the smallest ``order``.

    Uses ``min_by`` so the work is a partial (map-side) aggregation, which a
    key holding a large share of the rows does not skew.
    """
    aggs = [F.min_by(F.col(c), F.col(order)).alias(c) for c in value_cols]
    return df.groupBy(key).agg(*aggs)


def dense_index(ids: DataFrame, col: str, index_col: str, checkpoint: bool = True) -> DataFrame:
    """Number the distinct values of ``col`` from 0 in ascending order, without gaps.

    A global ``row_number`` would sort everything in one task.  Instead the
    values are range-partitioned and sorted inside each partition; each row
    gets its position inside its partition (from the documented layout of
    ``monotonically_increasing_id``), and a table with one row per partition
    turns positions into global numbers.  That table holds as many rows as
    there are partitions, so broadcasting it is safe.  The numbered
    partitions are cached so both uses read the same rows (the numbering is
    deterministic, so a recomputed block gets the same numbers).
    """
    distinct = ids.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = (distinct.repartitionByRange(col).sortWithinPartitions(col)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    if checkpoint:
        from marquee.session import reuse
        ranged = reuse(ranged)
    local = ranged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .select(col, (F.col("_offset") + F.col("_local")).cast("bigint").alias(index_col)))
