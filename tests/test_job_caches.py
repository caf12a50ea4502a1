"""Caches end with the job that made them, and answers do not drag their history along."""

from __future__ import annotations

import numpy as np

from marquee.operators.scoring import rank_over_blocks, strong_first
from marquee.plans.queries import recommend_all_query
from marquee.session import job_caches, reuse, saved, side_by_side
from marquee.sources import Feeds


def n_cached(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_a_job_frees_its_own_caches_only(spark):
    before = n_cached(spark)
    with job_caches():
        outer = reuse(spark.range(10).selectExpr("id + 1 as a"))
        outer.count()
        with job_caches():
            side_by_side(lambda: reuse(spark.range(20).selectExpr("id + 2 as a")).count(),
                         lambda: reuse(spark.range(30).selectExpr("id + 3 as a")).count())
            assert n_cached(spark) == before + 3
        assert n_cached(spark) == before + 1 and outer.is_cached
    assert n_cached(spark) == before


def test_saved_results_outlive_their_caches(spark):
    table = saved(lambda: reuse(spark.range(5).selectExpr("id * 2 as a")), "doubled", spark)
    assert sorted(r.a for r in table.collect()) == [0, 2, 4, 6, 8]


def test_ten_answers_leave_no_caches_and_short_plans(spark, small_dir):
    before = n_cached(spark)
    for _ in range(10):
        answer = recommend_all_query(spark, small_dir)
        assert n_cached(spark) == before
    assert len(answer._jdf.queryExecution().toString()) < 100_000
    assert answer.count() > 0


def test_weak_candidates_are_skipped(spark, medium_dir):
    """The saved SVD factors: the same lists as over one block of all movies, with fewer pairs scored."""
    feeds = Feeds(spark, medium_dir)
    users, items = (np.array(t.orderBy(key).select(key).collect()).ravel() for t, key in (
        (feeds.svd_user_factors, "user_id"), (feeds.svd_item_factors, "movie_id")))
    q = np.array([r.features for r in feeds.svd_user_factors.orderBy("user_id").collect()])
    rows = feeds.svd_item_factors.orderBy("movie_id").collect()
    c, offsets = np.array([r.features for r in rows]), np.array([r.offset for r in rows])
    usual = np.linalg.norm(q, axis=1).mean()
    found, pairs = {}, {}
    for size in (64, len(items)):
        blocks = strong_first(items, c, offsets, usual, size)
        found[size], pairs[size] = rank_over_blocks(users, q, None, blocks, None, 10, "dot", False)
    assert all((a == b).all() for a, b in zip(found[64], found[len(items)]))
    assert pairs[len(items)] == len(users) * len(items)
    assert pairs[64] < 0.8 * pairs[len(items)]
