"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (random signs and fast Hadamard transforms) turns a
unit vector.  The nearest signed axes of its two halves together name its
bucket, so a table has as many buckets as the square of the vectors' length.
A query looks into the likeliest buckets of each of several tables; what it
finds is ranked by the exact inner product of the original vectors.

A query opens the same buckets however many vectors there are, so whether it
finds a vector does not depend on what else is in the index.  Among more
vectors the nearest are nearer and their buckets likelier, so recall grows.

Vectors meet queries in blocks: a bucket of any size is split into blocks of
bounded size, so one very common vector costs more blocks, not a larger task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from marquee.functions.ranking import top_n
from marquee.session import run_folder
from marquee.sources.sinks import write_and_read
from marquee.sources.tables import read_feed

NEIGHBOURS = 20
TABLES = 4
OPENED = 0.7            # share of all buckets, tables together, that a query opens
RANKED = 1 << 22        # most buckets that are ranked at once
BLOCK_ROWS = 4_096      # most vectors, and most queries, of one block (about)
SEED = 11


def rotate(x: np.ndarray, table: int, seed: int = SEED) -> np.ndarray:
    """Pseudo-rotation ``table`` of the rows of ``x``, padded to a power of two, 2 at least."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    y = np.zeros((len(x), width))
    y[:, :x.shape[1]] = x
    rng = np.random.default_rng([seed, table, width])
    for _ in range(3):
        y *= rng.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            pairs = y.reshape(len(x), -1, 2, step)
            y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                         axis=2).reshape(len(x), width)
            step *= 2
        y /= np.sqrt(width)
    return y


def signed_halves(x: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """How near each row comes to every signed axis of its first and of its second half."""
    y = rotate(x, table)
    first, second = y[:, :y.shape[1] // 2], y[:, y.shape[1] // 2:]
    return np.concatenate([first, -first], axis=1), np.concatenate([second, -second], axis=1)


def likely_buckets(first: np.ndarray, second: np.ndarray, share: float) -> Iterator[tuple[int, np.ndarray]]:
    """``(start, opened)`` for some rows at a time: whether each opens a bucket ``(axis, other axis)``."""
    width = first.shape[1]
    count = min(width * width, max(1, math.ceil(share * width * width)))
    step = max(1, RANKED // (width * width))
    for start in range(0, len(first), step):
        near = (first[start:start + step, :, None] + second[start:start + step, None, :]).reshape(-1, width * width)
        opened = np.zeros(near.shape, bool)
        np.put_along_axis(opened, np.argpartition(-near, count - 1, axis=1)[:, :count], True, axis=1)
        yield start, opened.reshape(-1, width, width)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector, width)``, one row per id, without vectors that are null, zero or not finite throughout.

    Rows that repeat an id would crowd others out of the best of a block.
    Of different vectors with one id the smallest counts, by components in order.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    single = (vectors.where("vec_id is not null and size(embedding) > 0").where(~bad)
              .where(F.exists("embedding", lambda v: v != 0))
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    return (write_and_read(single, run_folder(vectors.sparkSession, "vectors"))
            .select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("width")))


def _stored(vectors: DataFrame) -> str:
    """How components travel: as single-precision numbers if that is what they are."""
    return "float32" if vectors.schema["vector"].dataType.elementType == FloatType() else "float64"


def _placed(vectors: DataFrame, tables: int, share: float | None = None) -> DataFrame:
    """``(vec_id, vector, place, cells)``: where vectors lie, or with a ``share`` where queries look.

    ``place`` stands for a table and the axis of the first half, ``cells`` for
    the axes of the second half: one for a vector, all that it opens there for
    a query.  A query is so copied once per axis, not once per bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for width, same in rows.groupby("width"):
                x, ids = np.stack(same["vector"].to_list()).astype(float), same["vec_id"].to_numpy()
                for table in range(tables):
                    first, second = signed_halves(x, table)
                    base = (width * tables + table) * 2 ** 24
                    if share is None:
                        yield placed(ids, x, base + first.argmax(axis=1), second.argmax(axis=1)[:, None])
                        continue
                    for start, opened in likely_buckets(first, second, share):
                        row, axis = np.nonzero(opened.any(axis=2))
                        yield placed(ids[start + row], x[start + row], base + axis,
                                     [np.flatnonzero(cells) for cells in opened[row, axis]])

    def placed(ids: np.ndarray, x: np.ndarray, place: np.ndarray, cells) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(pd.DataFrame({
            "vec_id": ids, "vector": [v.tobytes() for v in x.astype(stored)], "place": place,
            "cells": [np.asarray(c, np.int32).tobytes() for c in cells]}), schema=schema, preserve_index=False)

    stored = _stored(vectors)
    schema = pa.schema([("vec_id", pa.int64()), ("vector", pa.binary()), ("place", pa.int64()), ("cells", pa.binary())])
    return vectors.mapInArrow(run, "vec_id bigint, vector binary, place bigint, cells binary")


def scores_by_cell(q: np.ndarray, opened: list[bytes], v: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Inner products of queries and the vectors in the cells they open; minus infinity elsewhere."""
    scores = np.full((len(q), len(v)), -np.inf)
    wanted = [np.frombuffer(cell, np.int32) for cell in opened]
    rows, wanted = np.repeat(np.arange(len(q)), [len(w) for w in wanted]), np.concatenate(wanted)
    for cell in np.unique(cells):
        looking, there = rows[wanted == cell], np.flatnonzero(cells == cell)
        scores[np.ix_(looking, there)] = q[looking] @ v[there].T
    return scores


def _nearest_in_block(k: int, stored: str):
    """Rank the vectors of a block for each of its queries, keeping what may be among the ``k`` best."""
    def rank(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        q = np.frombuffer(b"".join(queries["vector"]), stored).reshape(len(queries), -1).astype(float)
        v = np.frombuffer(b"".join(vectors["vector"]), stored).reshape(len(vectors), -1).astype(float)
        query_ids, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        if not len(q) or not len(v):
            return pd.DataFrame({"query_id": query_ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
        scores = scores_by_cell(q, queries["cells"].to_list(), v, np.frombuffer(b"".join(vectors["cells"]), np.int32))
        scores[query_ids[:, None] == ids] = -np.inf
        met = scores > -np.inf
        many = np.flatnonzero(met.sum(axis=1) > k)
        if len(many):       # the others return all that they met
            least = np.partition(scores[many], len(v) - k, axis=1)[:, len(v) - k]
            met[many] = scores[many] >= (least - 1e-9 * np.abs(least))[:, None]
        rows, near = np.nonzero(met)
        tied = many[met[many].sum(axis=1) > k]
        if len(tied):
            clear = ~np.isin(rows, tied)
            rows, near = rows[clear], near[clear]
            for row in tied:        # equal scores: the smaller ids count
                among = np.flatnonzero(met[row])
                among = among[np.lexsort((ids[among], -(v[among] * q[row]).sum(axis=1)))[:k]]
                rows, near = np.append(rows, np.full(len(among), row)), np.append(near, among)
        return pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[near],
                             "score": (v[near] * q[rows]).sum(axis=1)})    # alike wherever a pair meets

    return rank


def _search(vectors: DataFrame, queries: DataFrame, k: int, tables: int, share: float) -> DataFrame:
    """``(query_id, vec_id, score)``: the ``k`` best of each query among what it finds in ``share`` of the buckets."""
    index, probing = _placed(vectors, tables), _placed(queries, tables, share)

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / BLOCK_ROWS).cast("int")

    # One row per place: at most two for each dimension and table, so it can be broadcast.
    sizes = (index.groupBy("place").agg(F.count(F.lit(1)).alias("n"))
             .join(probing.groupBy("place").agg(F.count(F.lit(1)).alias("m")), "place")
             .select("place", blocks("n").alias("n"), blocks("m").alias("m")))
    sizes = F.broadcast(write_and_read(sizes, run_folder(vectors.sparkSession, "bucket-sizes")))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row into one block of its side and repeat it for every block of the other."""
        return (rows.join(sizes, "place")
                .withColumn(own + "_at", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(other + "_at", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("place", "n_at", "m_at", "vec_id", "vector", "cells"))

    keys = ("place", "n_at", "m_at")
    found = (dealt(probing, "m", "n").groupBy(*keys).cogroup(dealt(index, "n", "m").groupBy(*keys))
             .applyInPandas(_nearest_in_block(k, _stored(vectors)), "query_id bigint, vec_id bigint, score double"))
    # A pair may meet in several tables, always with the same score.
    return top_n(found.repartition("query_id").dropDuplicates(["query_id", "vec_id"]),
                 "query_id", "score", "vec_id", k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, tables: int = TABLES,
                       share: float | None = None) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` nearest other vectors found.

    ``is_query`` picks the queries by ``vec_id``.  Nearness is the inner
    product in double precision, ties go to the smaller id.  ``share`` is the
    part of each table's buckets that a query opens.  Vectors that are null,
    zero or hold null or non-finite components take no part, and only
    vectors of one length are compared.  Rows that repeat an id count once.
    Queries whose buckets hold fewer than ``k`` vectors look into every bucket
    of one table, which is an exact search.
    """
    spark = vectors.sparkSession
    vectors = usable_vectors(vectors)
    queries = vectors.where(is_query)
    share = min(1.0, OPENED / tables) if share is None else share
    found = write_and_read(_search(vectors, queries, k, tables, share), run_folder(spark, "neighbours"))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = write_and_read(queries.join(full, "vec_id", "left_anti"), run_folder(spark, "short-queries"))
    if not short.isEmpty():
        rest = _search(vectors, short, k, 1, 1.0)
        found = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def neighbours_query(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_feed(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
