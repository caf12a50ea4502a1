"""The blocked top-n scorer against a brute-force NumPy ranking."""

from __future__ import annotations

import glob

import numpy as np
import pytest

from marquee.functions.ranking import dense_index
from marquee.operators.scoring import candidate_pairs, top_n_scores
from marquee.plans.queries import scores_with_support_query, unseen_candidates_query
from marquee.session import checkpoint_root


def fold(a, b):
    """Left-to-right sum of products (``sum()`` would compensate rounding)."""
    acc = 0.0
    for x, y in zip(a, b):
        acc = acc + float(x) * float(y)
    return acc


def brute_force(q_ids, q, c_ids, c, n, offsets=None, q_offsets=None, exclude=(), cosine=False,
                exclude_self=False):
    out = []
    for i, qid in enumerate(q_ids):
        if cosine and not q[i].any():
            continue
        scored = []
        for j, cid in enumerate(c_ids):
            if (qid, cid) in exclude or (exclude_self and qid == cid):
                continue
            if cosine:
                if not c[j].any():
                    continue
                acc = 0.0
                for x, y in zip(q[i], c[j]):
                    acc = acc + x * y
                na = np.sqrt(fold(q[i], q[i]))
                nb = np.sqrt(fold(c[j], c[j]))
                s = acc / (na * nb)
            else:
                acc = 0.0
                for x, y in zip(q[i], c[j]):
                    acc = acc + x * y
                s = acc
                if offsets is not None:
                    s = offsets[j] + s
                if q_offsets is not None:
                    s = q_offsets[i] + s
            scored.append((-s, cid))
        scored.sort()
        out += [(int(qid), r + 1, int(cid), -ns) for r, (ns, cid) in enumerate(scored[:n])]
    return sorted(out)


def frame(spark, ids, vecs, id_col, offsets=None):
    rows = [(int(i), [float(x) for x in v]) + ((float(offsets[k]),) if offsets is not None else ())
            for k, (i, v) in enumerate(zip(ids, vecs))]
    schema = f"{id_col} int, features array<double>" + (", offset double" if offsets is not None else "")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    q = np.round(rng.normal(size=(37, 6)), 2)
    c = np.round(rng.normal(size=(53, 6)), 2)
    c[5] = c[9]          # identical vectors tie exactly
    c[11] = 0.0          # an all-zero vector
    q[3] = 0.0
    return np.arange(100, 137), q, np.arange(1, 54), c


# Broadcast limits (bytes) that select each way of pairing blocks for these inputs
# (37 query and 53 candidate vectors of length 6): candidate blocks broadcast,
# query blocks broadcast, or both sides shuffled.
PAIRING = {"broadcast candidates": 1 << 30, "broadcast queries": 37 * 64 + 1, "shuffle both": 1}


@pytest.mark.parametrize("blocks", [(1024, 4096), (5, 7)])
@pytest.mark.parametrize("pairing", sorted(PAIRING))
def test_dot_top_n_with_exclusions(spark, vectors, blocks, pairing):
    q_ids, q, c_ids, c = vectors
    exclude = {(int(q_ids[i]), int(c_ids[j])) for i in range(0, 37, 3) for j in range(0, 53, 4)}
    ex = spark.createDataFrame(sorted(exclude), "user_id int, movie_id int")
    got = top_n_scores(frame(spark, q_ids, q, "user_id"), frame(spark, c_ids, c, "movie_id"), 10,
                       query_id="user_id", cand_id="movie_id", exclude=ex,
                       query_block=blocks[0], cand_block=blocks[1],
                       broadcast_limit=PAIRING[pairing])
    rows = sorted(tuple(r) for r in got.select("user_id", "rank", "movie_id", "score").collect())
    assert rows == brute_force(q_ids, q, c_ids, c, 10, exclude=exclude)


def test_offsets_and_query_side_offsets(spark, vectors):
    q_ids, q, c_ids, c = vectors
    offs = np.round(np.linspace(-1, 1, len(c_ids)), 3)
    got = top_n_scores(frame(spark, q_ids, q, "user_id"),
                       frame(spark, c_ids, c, "movie_id", offsets=offs), 4,
                       query_id="user_id", cand_id="movie_id", cand_offset="offset",
                       cand_block=9)
    rows = sorted(tuple(r) for r in got.select("user_id", "rank", "movie_id", "score").collect())
    assert rows == brute_force(q_ids, q, c_ids, c, 4, offsets=offs)
    q_offs = np.round(np.linspace(2, 3, len(q_ids)), 3)
    got = top_n_scores(frame(spark, q_ids, q, "movie_id", offsets=q_offs),
                       frame(spark, c_ids, c, "user_id"), 3, query_id="movie_id",
                       cand_id="user_id", query_offset="offset", query_block=4)
    rows = sorted(tuple(r) for r in got.select("movie_id", "rank", "user_id", "score").collect())
    assert rows == brute_force(q_ids, q, c_ids, c, 3, q_offsets=q_offs)


def test_cosine_skips_zero_vectors_and_self(spark, vectors):
    _, _, c_ids, c = vectors
    items = frame(spark, c_ids, c, "movie_id")
    seeds = items.withColumnRenamed("movie_id", "seed_id")
    got = top_n_scores(seeds, items, 5, query_id="seed_id", cand_id="movie_id",
                       metric="cosine", exclude_self=True, cand_block=8, query_block=6)
    rows = sorted(tuple(r) for r in got.select("seed_id", "rank", "movie_id", "score").collect())
    assert rows == brute_force(c_ids, c, c_ids, c, 5, cosine=True, exclude_self=True)
    # Cosine is symmetric: a pair scored from either side has the same value.
    scores = {(s, m): v for s, _, m, v in rows}
    for (s, m), v in scores.items():
        if (m, s) in scores:
            assert scores[(m, s)] == v


def test_fewer_candidates_than_n(spark):
    q = frame(spark, [1], [[1.0, 0.0]], "user_id")
    c = frame(spark, [5, 6], [[1.0, 1.0], [2.0, 0.0]], "movie_id")
    ex = spark.createDataFrame([(1, 6)], "user_id int, movie_id int")
    rows = top_n_scores(q, c, 10, query_id="user_id", cand_id="movie_id", exclude=ex).collect()
    assert [(r.user_id, r.rank, r.movie_id, r.score) for r in rows] == [(1, 1, 5, 1.0)]


def test_candidate_pairs_is_the_product_minus_exclusions(spark):
    users = spark.createDataFrame([(u,) for u in [1, 2, 3, 3]], "user_id int")
    movies = spark.createDataFrame([(m,) for m in range(10, 30)], "movie_id int")
    ex = spark.createDataFrame([(1, 10), (2, 11), (9, 12)], "user_id int, movie_id int")
    got = sorted(tuple(r) for r in candidate_pairs(users, movies, ex, block=6).collect())
    want = sorted((u, m) for u in [1, 2, 3] for m in range(10, 30) if (u, m) not in {(1, 10), (2, 11)})
    assert got == want


def test_dense_index_numbers_without_gaps(spark):
    ids = spark.createDataFrame([(x,) for x in [50, 7, 7, 300, 12, 99, 1000, 3]], "k int")
    got = sorted((r.k, r.idx) for r in dense_index(ids.repartition(5), "k", "idx").collect())
    assert got == list(zip([3, 7, 12, 50, 99, 300, 1000], range(7)))


def test_keep_all_scores_every_pair(spark, vectors):
    q_ids, q, c_ids, c = vectors
    exclude = {(int(q_ids[i]), int(c_ids[j])) for i in range(0, 37, 2) for j in range(0, 53, 5)}
    ex = spark.createDataFrame(sorted(exclude), "user_id int, movie_id int")
    got = top_n_scores(frame(spark, q_ids, q, "user_id"), frame(spark, c_ids, c, "movie_id"), 0,
                       query_id="user_id", cand_id="movie_id", exclude=ex, keep_all=True,
                       query_block=7, cand_block=11)
    rows = sorted((r.user_id, r.movie_id, r.score) for r in got.collect())
    want = sorted((int(qi), int(ci), fold(q[i], c[j]))
                  for i, qi in enumerate(q_ids) for j, ci in enumerate(c_ids)
                  if (int(qi), int(ci)) not in exclude)
    assert rows == want


def test_similarity_by_dot_product_with_self(spark, vectors):
    from marquee.plans.recommend import svd_similar
    _, _, c_ids, c = vectors
    items = frame(spark, c_ids, c, "movie_id")
    seeds = spark.createDataFrame([(int(i),) for i in c_ids[:6]], "seed_id int")
    got = svd_similar(seeds, items, 4, normalize=False, include_self=True)
    rows = sorted(tuple(r) for r in got.select("seed_id", "rank", "movie_id", "score").collect())
    assert rows == brute_force(c_ids[:6], c[:6], c_ids, c, 4)


def written_rows(spark, make) -> int:
    """How many rows ``make`` leaves in the shared work folder."""
    before = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/runs/*/*"))
    make()
    new = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/runs/*/*")) - before
    return sum(spark.read.parquet(folder).count() for folder in new)


@pytest.mark.parametrize("query", [unseen_candidates_query, scores_with_support_query])
def test_pairs_are_not_stored(spark, medium_dir, query):
    found = []
    stored = written_rows(spark, lambda: found.append(query(spark, medium_dir)))
    assert 0 < stored < found[0].count() / 2
