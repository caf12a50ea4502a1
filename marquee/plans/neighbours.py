"""Approximate nearest movies by cosine, from the leading coordinates of their vectors.

The coordinates of a truncated SVD come in order of weight: the first few hold
most of the length of a movie vector.  Movies are compared on as many of them
as hold ``SHARE`` of the squared length, in single precision, and only the best
few of each movie are compared again in full.  What a movie loses by this is at
most what the remaining coordinates could add, so little is missed; the scores
returned are exact cosines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.ranking import top_n
from marquee.functions.vectors import as_double_array, is_zero_vector
from marquee.operators.scoring import BROADCAST_LIMIT
from marquee.session import held, run_folder
from marquee.sources.sinks import write_and_read

N_NEIGHBOURS = 10
SHARE = 0.98            # of the squared length that the compared coordinates hold
SECOND_LOOK = 3         # movies compared in full, as a multiple of the neighbours wanted
SLICE = 512             # movies that a task compares at once

_SCHEMA = "seed_id int, movie_id int, rank int, score double"


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leading_coordinates(unit: np.ndarray, share: float = SHARE) -> int:
    """How many first coordinates hold ``share`` of the squared length of unit vectors, on average."""
    held_by = np.cumsum((unit ** 2).mean(axis=0))
    return min(unit.shape[1], int(np.searchsorted(held_by, share * held_by[-1])) + 1)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def approx_similar(items: DataFrame, n: int = N_NEIGHBOURS, share: float = SHARE,
                   most_bytes: int = BROADCAST_LIMIT) -> DataFrame:
    """``(seed_id, movie_id, rank, score)``: approximate ``n`` nearest movies by cosine.

    All-zero vectors take no part.  The movies compared with are broadcast, in
    as many portions as it takes to keep each below ``most_bytes``.
    """
    spark = items.sparkSession
    vectors = (items.select(F.col("movie_id").cast("int").alias("movie_id"), as_double_array("features").alias("features"))
               .where(~is_zero_vector("features")))
    first = vectors.first()
    if first is None:
        return spark.createDataFrame([], _SCHEMA)
    portions = math.ceil(items.count() * 8 * (len(first["features"]) + 1) / most_bytes)

    def nearest(portion: int) -> DataFrame:
        others = vectors.where(F.pmod(F.xxhash64("movie_id"), F.lit(portions)) == portion).toArrow()
        if not len(others):
            return spark.createDataFrame([], _SCHEMA)
        ids, full = others["movie_id"].to_numpy(), _unit(_vectors(others["features"].combine_chunks()))
        lead = leading_coordinates(full, share)
        known = held(spark.sparkContext.broadcast((ids, full, full[:, :lead].astype(np.float32))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, full, short = known.value
            look = min(len(ids), SECOND_LOOK * n)
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE):
                    part = batch.slice(start, SLICE)
                    seeds, unit = part.column(0).to_numpy(), _unit(_vectors(part.column(1)))
                    close = unit[:, :lead].astype(np.float32) @ short.T
                    close[seeds[:, None] == ids] = -2
                    best = np.argpartition(-close, look - 1, axis=1)[:, :look]
                    scores = np.einsum("qd,qcd->qc", unit, full[best])
                    order = np.lexsort((ids[best], -scores))
                    best, scores = np.take_along_axis(best, order, 1), np.take_along_axis(scores, order, 1)
                    other = ids[best] != seeds[:, None]
                    rank = np.cumsum(other, axis=1)
                    rows, at = np.nonzero(other & (rank <= n))
                    yield pa.RecordBatch.from_pydict({"seed_id": seeds[rows], "movie_id": ids[best[rows, at]],
                                                      "rank": rank[rows, at].astype(np.int32), "score": scores[rows, at]})

        # Few rows can be much work: every core gets its share.
        spread = vectors.repartition(max(spark.sparkContext.defaultParallelism, vectors.rdd.getNumPartitions()))
        return spread.mapInArrow(run, _SCHEMA)

    if portions == 1:
        return nearest(0)
    found = [write_and_read(nearest(k), run_folder(spark, "similar-portion")) for k in range(portions)]
    together = found[0]
    for table in found[1:]:
        together = together.unionByName(table)
    return top_n(together.drop("rank"), "seed_id", "score", "movie_id", n).select(
        "seed_id", "movie_id", F.col("rank").cast("int").alias("rank"), "score")
