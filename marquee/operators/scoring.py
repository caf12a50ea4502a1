"""Scoring with factor models: pair predictions and top-n.

Both model families share one layout: *query* vectors ``(id, features)``
and *candidate* vectors ``(id, features, offset)``.  A score is
``offset + dot(query, candidate)`` (offset 0 for ALS) or, for similarity,
the cosine of the two vectors.

Top-n over every query and every candidate is the expensive step.  It never
writes out all pairs, and takes one of two ways:

* Candidates up to a checked size are broadcast, the strongest (long vectors,
  high offsets) first and cut into blocks.  Queries stay in their task, which
  goes from block to block.  The lengths of the vectors bound what a query can
  still find in a block, so once its ``n``-th best score is out of reach for
  the rest, they are skipped.
* Beyond that size both sides are cut into hash blocks of bounded size, and
  every pair of blocks meets through an equi-join on both block numbers.  A
  ranking window merges the winners of each pair.

Either way a vectorised NumPy task multiplies two blocks with BLAS, keeps every
candidate that could reach a row's top ``n`` and recomputes those scores
exactly, summing left to right in double as the Spark expression
:func:`marquee.functions.vectors.dot` does, so rankings and tie-breaks
(ascending candidate id) agree with it bit for bit.

With a ``group`` column (a genre, a cluster) queries only meet candidates of
their own group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marquee.functions.ranking import top_n
from marquee.functions.vectors import as_double_array, dot, is_zero_vector, norm
from marquee.session import held, reuse, saved

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
STRONG_BLOCK = 512        # candidates that are skipped or scored together
# Largest candidate side (bytes of vectors) that is broadcast; every Python worker holds a copy.
BROADCAST_LIMIT = 64 * 1024 * 1024
# Most shuffle partitions; beyond it each task scores several block pairs, one after the other.
MAX_TASKS = 20000
PAIRS_PER_TASK = 1 << 26  # pairs that one task hands out, about

SCORED_SCHEMA = "qid bigint, cid bigint, score double, rank int"


def _persist_and_size(groups: list[str], *frames: DataFrame) -> list[tuple[DataFrame, Row]]:
    """Cache each frame; return it with its rows, groups, largest group, vector length and mean norm (one job)."""
    cached = [reuse(df) for df in frames]
    sizes = None
    for i, df in enumerate(cached):
        one = (df.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("_f")).alias("k"),
                                       F.sum(norm("_f")).alias("norms"))
               .agg(F.lit(i).alias("i"), F.coalesce(F.sum("rows"), F.lit(0)).alias("n"),
                    F.count(F.lit(1)).alias("groups"), F.max("rows").alias("largest"),
                    F.coalesce(F.max("k"), F.lit(0)).alias("length"), (F.sum("norms") / F.sum("rows")).alias("norm")))
        sizes = one if sizes is None else sizes.unionByName(one)
    found = {r["i"]: r for r in sizes.collect()}
    return [(df, found[i]) for i, df in enumerate(cached)]


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                  score_col: str = "prediction") -> DataFrame:
    """Score ``(user_id, movie_id, ...)`` rows with ``dot(user, item)``.

    Pairs whose user or movie has no factors drop out (inner joins).  The
    item side grows with the catalog, so Spark can broadcast it; the user
    side is joined on ``user_id`` with a shuffle that adaptive execution
    splits when one user holds many pairs.
    """
    users = user_factors.select(F.col("user_id").cast("int").alias("user_id"),
                                as_double_array("features").alias("_uf"))
    items = item_factors.select(F.col("movie_id").cast("int").alias("movie_id"),
                                as_double_array("features").alias("_if"))
    return (pairs.join(items, "movie_id").join(users, "user_id")
            .withColumn(score_col, dot("_uf", "_if")).drop("_uf", "_if"))


def _sequential_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise dot products summed left to right from 0.0 (bit-exact with ``dot``)."""
    acc = np.zeros(a.shape[0], dtype=np.float64)
    for j in range(a.shape[1]):
        acc = acc + a[:, j] * b[:, j]
    return acc


def _allowed(q_ids, c_ids, ex_q, ex_c, exclude_self) -> np.ndarray:
    """Which pairs of queries and candidates may be returned."""
    nq, nc = len(q_ids), len(c_ids)
    valid = np.ones((nq, nc), dtype=bool)
    if ex_q is not None and len(ex_q):
        ri = np.searchsorted(q_ids, ex_q)
        ci = np.searchsorted(c_ids, ex_c)
        ri = np.minimum(ri, nq - 1)
        ci = np.minimum(ci, nc - 1)
        hit = (q_ids[ri] == ex_q) & (c_ids[ci] == ex_c)
        valid[ri[hit], ci[hit]] = False
    if exclude_self:
        common, qi, ci = np.intersect1d(q_ids, c_ids, assume_unique=True, return_indices=True)
        valid[qi, ci] = False
    return valid


def _block_scores(q_ids, q_mat, q_off, c_ids, c_mat, c_off, ex_q, ex_c, metric, exclude_self):
    """Every allowed pair of one block pair with its exact score, as :func:`_block_top_n` returns them; ranks are 0."""
    exact = np.zeros((len(q_ids), len(c_ids)))
    for q, c in zip(q_mat.T, c_mat.T):
        exact += q[:, None] * c
    if metric == "cosine":
        exact /= (np.sqrt(_sequential_dot(q_mat, q_mat))[:, None] * np.sqrt(_sequential_dot(c_mat, c_mat)))
    if c_off is not None:
        exact = c_off + exact
    if q_off is not None:
        exact = q_off[:, None] + exact
    rows, cols = np.nonzero(_allowed(q_ids, c_ids, ex_q, ex_c, exclude_self))
    return rows, c_ids[cols], exact[rows, cols], np.zeros(len(rows), dtype=np.int32)


def _block_top_n(q_ids, q_mat, q_off, c_ids, c_mat, c_off, ex_q, ex_c, n, metric,
                 exclude_self):
    """Top ``n`` candidates of each query row of one block pair; ids must rise on both sides.

    Returns ``(row, cid, score, local_rank)`` arrays, ``row`` being the query's position.
    """
    nq, nc = q_mat.shape[0], c_mat.shape[0]
    if n is None:
        return _block_scores(q_ids, q_mat, q_off, c_ids, c_mat, c_off, ex_q, ex_c, metric, exclude_self)
    if metric == "cosine":
        q_norm = np.sqrt(_sequential_dot(q_mat, q_mat))
        c_norm = np.sqrt(_sequential_dot(c_mat, c_mat))
        approx = (q_mat / q_norm[:, None]) @ (c_mat / c_norm[:, None]).T
        scale = np.ones(nq)
    else:
        approx = q_mat @ c_mat.T
        scale = np.linalg.norm(q_mat, axis=1) * (np.linalg.norm(c_mat, axis=1).max() if nc else 0.0)
        if c_off is not None:
            approx += c_off[None, :]
            scale = scale + np.abs(c_off).max()
        if q_off is not None:
            approx += q_off[:, None]
            scale = scale + np.abs(q_off)
    valid = _allowed(q_ids, c_ids, ex_q, ex_c, exclude_self)
    approx[~valid] = -np.inf
    if n < nc:
        kth = np.partition(approx, nc - n, axis=1)[:, nc - n]
    else:
        kth = np.full(nq, -np.inf)
    # Any candidate whose exact score can reach a row's n-th best lies above
    # this cut: BLAS rounding error is far below the tolerance.
    finite = np.isfinite(kth)
    tol = 1e-9 * (1.0 + np.abs(np.where(finite, kth, 0.0)) + scale)
    cut = np.where(finite, kth - tol, -np.inf)
    rows, cols = np.nonzero(valid & (approx >= cut[:, None]))
    exact = _sequential_dot(q_mat[rows], c_mat[cols])
    if metric == "cosine":
        exact = exact / (q_norm[rows] * c_norm[cols])
    else:
        if c_off is not None:
            exact = c_off[cols] + exact
        if q_off is not None:
            exact = q_off[rows] + exact
    cids = c_ids[cols]
    return _ranked(rows, cids, exact, n)


def _ranked(rows: np.ndarray, cids: np.ndarray, scores: np.ndarray, n: int):
    """The ``n`` highest scores of each row with their ranks, ties to the smaller candidate id."""
    order = np.lexsort((cids, -scores, rows))
    rows, cids, scores = rows[order], cids[order], scores[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    keep = rank < n
    return rows[keep], cids[keep], scores[keep], (rank[keep] + 1).astype(np.int32)


@dataclass
class Block:
    """Some candidates by rising id, with the longest vector and the highest offset among them."""
    ids: np.ndarray
    vectors: np.ndarray
    offsets: np.ndarray | None
    longest: float
    highest: float


def strong_first(ids: np.ndarray, vectors: np.ndarray, offsets: np.ndarray | None, query_norm: float,
                 size: int = STRONG_BLOCK) -> list[Block]:
    """Cut candidates into blocks, beginning with those that score high for a query of usual length."""
    lengths = np.linalg.norm(vectors, axis=1)
    lift = np.zeros(len(ids)) if offsets is None else offsets
    order = np.argsort(-(lengths * query_norm + lift), kind="stable")
    blocks = []
    for start in range(0, len(ids), size):
        at = order[start:start + size]
        at = at[np.argsort(ids[at])]
        blocks.append(Block(ids[at], vectors[at], None if offsets is None else offsets[at],
                            lengths[at].max(), lift[at].max()))
    return blocks


def rank_over_blocks(q_ids: np.ndarray, q_mat: np.ndarray, q_off: np.ndarray | None, blocks: list[Block],
                     seen: tuple[np.ndarray, np.ndarray] | None, n: int | None, metric: str, exclude_self: bool):
    """Rank all candidates for some queries (by rising id), block after block.

    ``seen`` holds pairs of query and candidate ids that may not be returned.
    Returns ``(row, cid, score, rank)`` arrays and the number of pairs scored.
    """
    lengths = np.linalg.norm(q_mat, axis=1)
    own = np.zeros(len(q_ids)) if q_off is None else q_off
    best = np.full((len(q_ids), n or 1), -np.inf)       # falling scores found so far
    parts, scored = [], 0
    for block in blocks:
        reach = lengths * block.longest + block.highest + own
        slack = 1e-9 * (1 + np.abs(reach) + lengths * block.longest)
        open_ = np.arange(len(q_ids)) if n is None or metric == "cosine" else np.flatnonzero(reach + slack >= best[:, -1])
        if not len(open_):
            continue
        scored += len(open_) * len(block.ids)
        rows, cids, scores, ranks = _block_top_n(
            q_ids[open_], q_mat[open_], None if q_off is None else q_off[open_], block.ids, block.vectors,
            block.offsets, *(seen or (None, None)), n, metric, exclude_self)
        rows = open_[rows]
        parts.append((rows, cids, scores, ranks))
        if n is not None:
            fresh = np.full((len(q_ids), n), -np.inf)
            fresh[rows, ranks - 1] = scores
            best = -np.sort(-np.hstack([best, fresh]), axis=1)[:, :n]
    rows, cids, scores, ranks = (np.concatenate(column) for column in zip(*parts)) if parts else [np.zeros(0, int)] * 4
    return ((rows, cids, scores, ranks) if n is None else _ranked(rows, cids, scores, n)), scored


def _make_block_scorer(n: int, metric: str, exclude_self: bool, q_has_off: bool,
                       c_has_off: bool, grouped: bool):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                q_ids = np.asarray(row.q_ids, dtype=np.int64)
                c_ids = np.asarray(row.c_ids, dtype=np.int64)
                if len(q_ids) == 0 or len(c_ids) == 0:
                    continue
                q_mat = np.asarray(row.q_flat, dtype=np.float64).reshape(len(q_ids), -1)
                c_mat = np.asarray(row.c_flat, dtype=np.float64).reshape(len(c_ids), -1)
                if q_mat.shape[1] != c_mat.shape[1]:
                    raise ValueError("query and candidate vectors differ in length")
                q_off = np.asarray(row.q_off, dtype=np.float64) if q_has_off else None
                c_off = np.asarray(row.c_off, dtype=np.float64) if c_has_off else None
                ex_q = ex_c = None
                if row.ex_q is not None:
                    ex_q = np.asarray(row.ex_q, dtype=np.int64)
                    ex_c = np.asarray(row.ex_c, dtype=np.int64)
                rows, cid, sc, rk = _block_top_n(q_ids, q_mat, q_off, c_ids, c_mat, c_off,
                                                 ex_q, ex_c, n, metric, exclude_self)
                found = pd.DataFrame({"qid": q_ids[rows], "cid": cid, "score": sc, "rank": rk})
                out.append(found.assign(grp=row.grp) if grouped else found)
            if out:
                yield pd.concat(out, ignore_index=True)
    return score


def _blocks(df: DataFrame, n_blocks: int, prefix: str, with_offset: bool, groups: list[str]) -> DataFrame:
    """Group ``(_id, _f[, _o])`` rows into hash blocks of sorted ids and a flat matrix."""
    fields = ["_id", "_f"] + (["_o"] if with_offset else [])
    grouped = (df.withColumn("_blk", F.pmod(F.xxhash64("_id"), F.lit(n_blocks)))
               .groupBy(*groups, "_blk")
               .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_rows")))
    cols = [*groups, F.col("_blk").alias(f"{prefix}blk"),
            F.transform("_rows", lambda r: r["_id"]).alias(f"{prefix}_ids"),
            F.flatten(F.transform("_rows", lambda r: r["_f"])).alias(f"{prefix}_flat")]
    if with_offset:
        cols.append(F.transform("_rows", lambda r: r["_o"]).alias(f"{prefix}_off"))
    else:
        cols.append(F.lit(None).cast("array<double>").alias(f"{prefix}_off"))
    return grouped.select(*cols)


def _prepare(df: DataFrame, id_col: str, offset_col: str | None, drop_zero: bool,
             group: str | None) -> DataFrame:
    cols = [F.col(id_col).cast("bigint").alias("_id"), as_double_array("features").alias("_f")]
    if offset_col:
        cols.append(F.col(offset_col).cast("double").alias("_o"))
    if group:
        cols.append(F.col(group).cast("string").alias("grp"))
    out = df.select(*cols).where(F.col("_id").isNotNull())
    if group:
        out = out.where("grp is not null")
    if drop_zero:
        out = out.where(~is_zero_vector("_f"))
    return out


def top_n_scores(queries: DataFrame, candidates: DataFrame, n: int, *,
                 query_id: str, cand_id: str,
                 query_offset: str | None = None, cand_offset: str | None = None,
                 exclude: DataFrame | None = None, metric: str = "dot",
                 exclude_self: bool = False, keep_all: bool = False, group: str | None = None,
                 id_type: str = "int", query_block: int = QUERY_BLOCK, cand_block: int = CANDIDATE_BLOCK,
                 broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Top ``n`` candidates per query: ``(query_id, rank, cand_id, score)``.

    ``queries`` has ``query_id`` and ``features``; ``candidates`` has
    ``cand_id``, ``features`` and optionally an offset column.  ``exclude``
    holds ``(query_id, cand_id)`` pairs that may not be returned.  For
    ``metric='cosine'`` all-zero vectors are dropped from both sides.
    Ranks run from 1 by descending score, ties by ascending candidate id.
    Ids must be unique on each side (factor tables are keyed by id).
    ``id_type`` is the type in which query ids are returned.

    With ``keep_all`` nothing is cut: every non-excluded pair is returned
    with its exact score (``rank`` is then 0), which scores a whole pair
    list with vectorised block products instead of per-row array functions.

    With ``group``, the name of a column of ``queries``, ``candidates`` and
    ``exclude``, a query row is ranked against the candidates of its own
    group only and the result starts with that column (as a string).  Ids
    then need to be unique within a group.
    """
    spark = queries.sparkSession
    cosine = metric == "cosine"
    groups = ["grp"] if group else []
    (q, q_size), (c, c_size) = _persist_and_size(
        groups, _prepare(queries, query_id, query_offset, cosine, group),
        _prepare(candidates, cand_id, cand_offset, cosine, group))
    n_q, n_c = q_size["n"], c_size["n"]
    out_schema = (f"{group} string, " if group else "") + f"{query_id} {id_type}, rank int, {cand_id} int, score double"
    if n_q == 0 or n_c == 0:
        return spark.createDataFrame([], out_schema)

    if exclude is not None:
        exclude = (exclude.select(F.col(query_id).cast("bigint").alias("_q"), F.col(cand_id).cast("bigint").alias("_c"),
                                  *([F.col(group).cast("string").alias("grp")] if group else []))
                   .where(F.col("_q").isNotNull() & F.col("_c").isNotNull()))
    kept = None if keep_all else n
    if n_c * (c_size["length"] + 2) * 8 <= broadcast_limit:
        scored = _rank_in_tasks(q, n_q, c, q_size["norm"], exclude, groups, kept, metric, exclude_self, query_block,
                                min(cand_block, STRONG_BLOCK), query_offset is not None)
    else:
        scored = _rank_block_pairs(q, q_size, c, c_size, exclude, groups, kept, metric, exclude_self, query_block,
                                   cand_block, query_offset is not None, cand_offset is not None)
    return scored.select(*([F.col("grp").alias(group)] if group else []), F.col("qid").cast(id_type).alias(query_id),
                         F.col("rank").cast("int"), F.col("cid").cast("int").alias(cand_id), "score")


def _rank_in_tasks(q: DataFrame, n_q: int, c: DataFrame, query_norm: float, exclude: DataFrame | None,
                   groups: list[str], n: int | None, metric: str, exclude_self: bool, query_block: int,
                   cand_block: int, q_has_off: bool) -> DataFrame:
    """Rank with broadcast candidates: each task goes through all of them for its own queries."""
    rows = c.toArrow()
    blocks: dict[str | None, list[Block]] = {}
    names = np.array(rows["grp"].to_pylist(), dtype=object) if groups else np.full(len(rows), None)
    ids = rows["_id"].to_numpy()
    vectors = rows["_f"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    offsets = rows["_o"].to_numpy() if "_o" in rows.column_names else None
    for name in set(names):
        at = np.flatnonzero(names == name) if groups else np.arange(len(rows))
        blocks[name] = strong_first(ids[at], vectors[at], None if offsets is None else offsets[at], query_norm, cand_block)
    spark = q.sparkSession
    shared = held(spark.sparkContext.broadcast(blocks))
    width = vectors.shape[1]

    key = [*groups, "_id"]
    tasks = max(math.ceil(n_q / query_block), min(2 * spark.sparkContext.defaultParallelism, math.ceil(n_q / 64)))
    q = q.repartition(min(tasks, MAX_TASKS), *key)
    if exclude is None:
        q = q.withColumn("_seen", F.lit(None).cast("array<bigint>"))
    else:       # at most one entry per candidate and query, put together before the shuffle
        seen = exclude.withColumnRenamed("_q", "_id").groupBy(*key).agg(F.collect_set("_c").alias("_seen"))
        q = q.join(seen.repartition(min(tasks, MAX_TASKS), *key), key, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            groups_of = np.array(batch.column("grp").to_pylist(), dtype=object) if groups else np.full(batch.num_rows, None)
            for name in set(groups_of) & known.keys():
                same = np.flatnonzero(groups_of == name) if groups else np.arange(batch.num_rows)
                same = same[np.argsort(batch.column("_id").to_numpy()[same])]
                for start in range(0, len(same), query_block):
                    part = batch.take(pa.array(same[start:start + query_block]))
                    q_ids, values = part.column("_id").to_numpy(), part.column("_f").flatten().to_numpy()
                    if len(values) != len(q_ids) * width:
                        raise ValueError("query and candidate vectors differ in length")
                    lists = part.column("_seen").fill_null([])
                    pairs = (np.repeat(q_ids, lists.value_lengths().to_numpy()), lists.flatten().to_numpy())
                    # Without a cut a block of candidates is handed out at a time, since nothing is dropped.
                    for some in [known[name]] if n is not None else ([block] for block in known[name]):
                        (rows, cids, scores, ranks), _ = rank_over_blocks(
                            q_ids, values.reshape(len(q_ids), -1), part.column("_o").to_numpy() if q_has_off else None,
                            some, pairs, n, metric, exclude_self)
                        yield pa.RecordBatch.from_pydict(
                            {"qid": q_ids[rows], "cid": pa.array(cids, pa.int64()), "score": pa.array(scores, pa.float64()),
                             "rank": pa.array(ranks, pa.int32())} | ({"grp": pa.array([name] * len(rows), pa.string())} if groups else {}))

    return q.mapInArrow(run, SCORED_SCHEMA + (", grp string" if groups else ""))


def _rank_block_pairs(q: DataFrame, q_size: Row, c: DataFrame, c_size: Row, exclude: DataFrame | None,
                      groups: list[str], n: int | None, metric: str, exclude_self: bool, query_block: int,
                      cand_block: int, q_has_off: bool, c_has_off: bool) -> DataFrame:
    """Rank with both sides cut into blocks: a task holds one pair of blocks at a time."""
    b_q, b_c = (math.ceil(size["largest"] / block) for size, block in ((q_size, query_block), (c_size, cand_block)))
    n_pairs = min(b_q * b_c * q_size["groups"], MAX_TASKS)
    pair_key = [*groups, "qblk", "cblk"]

    def every(n_blocks: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint")))

    pairs = (_blocks(q, b_q, "q", q_has_off, groups).withColumn("cblk", every(b_c)).repartition(n_pairs, *pair_key)
             .join(_blocks(c, b_c, "c", c_has_off, groups).withColumn("qblk", every(b_q)).repartition(n_pairs, *pair_key),
                   pair_key))
    if exclude is None:
        pairs = pairs.withColumns({name: F.lit(None).cast("array<bigint>") for name in ("ex_q", "ex_c")})
    else:
        seen = (exclude.withColumn("qblk", F.pmod(F.xxhash64("_q"), F.lit(b_q)))
                .withColumn("cblk", F.pmod(F.xxhash64("_c"), F.lit(b_c)))
                .groupBy(*pair_key).agg(F.collect_set(F.struct("_q", "_c")).alias("_ex"))
                .select(*pair_key, F.col("_ex._q").alias("ex_q"), F.col("_ex._c").alias("ex_c")))
        pairs = pairs.join(seen.repartition(n_pairs, *pair_key), pair_key, "left")
    scorer = _make_block_scorer(n, metric, exclude_self, q_has_off, c_has_off, bool(groups))
    scored = pairs.select(*groups, "q_ids", "q_flat", "q_off", "c_ids", "c_flat", "c_off", "ex_q", "ex_c").mapInPandas(
        scorer, SCORED_SCHEMA + (", grp string" if groups else ""))
    return scored if n is None or b_c == 1 else top_n(scored.drop("rank"), [*groups, "qid"], "score", "cid", n)


def candidate_pairs(users: DataFrame, movies: DataFrame, exclude: DataFrame | None = None,
                    block: int = CANDIDATE_BLOCK) -> DataFrame:
    """Every ``(user_id, movie_id)`` pairing of the two id sets, minus ``exclude``.

    The result is the full product by definition, so its pairs are not stored:
    they arise while the result is read.  Stored are the blocks of movies and,
    per user and block, the movies that the user may not get; both grow with
    the ids and with ``exclude``, and a block holds a bounded number of movies.
    """
    spark = users.sparkSession
    m = saved(lambda: movies.select(F.col("movie_id").cast("int").alias("movie_id")).where("movie_id is not null").distinct(),
              "paired-movies", spark)
    u = saved(lambda: users.select(F.col("user_id").cast("int").alias("user_id")).distinct(), "paired-users", spark)
    n_m, n_u = m.count(), u.count()
    if n_m == 0:
        return spark.createDataFrame([], "user_id int, movie_id int")
    blocks = math.ceil(n_m / block)
    number = F.pmod(F.xxhash64("movie_id"), F.lit(blocks))
    m_blocks = saved(lambda: m.groupBy(number.alias("_blk")).agg(F.collect_list("movie_id").alias("_ids")),
                     "movie-blocks", spark)
    tasks = min(MAX_TASKS, max(spark.sparkContext.defaultParallelism, math.ceil(n_u * n_m / PAIRS_PER_TASK)))
    u = (u.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
         .repartition(tasks, "user_id", "_blk"))
    left = F.col("_ids")
    if exclude is not None:
        barred = saved(
            lambda: exclude.select(F.col("user_id").cast("int").alias("user_id"), F.col("movie_id").cast("int").alias("movie_id"))
            .groupBy("user_id", number.alias("_blk")).agg(F.collect_set("movie_id").alias("_barred")), "barred-movies", spark)
        u = u.join(barred.repartition(tasks, "user_id", "_blk"), ["user_id", "_blk"], "left")
        left = F.array_except("_ids", F.coalesce("_barred", F.array().cast("array<int>")))
    return (u.join(F.broadcast(m_blocks) if n_m * 4 <= BROADCAST_LIMIT else m_blocks, "_blk")
            .select("user_id", F.explode(left).alias("movie_id")))
