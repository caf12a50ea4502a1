"""Approximate neighbours: recall against the exact search, exact scores, at most n per seed."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.plans.neighbours import approx_similar, leading_coordinates
from marquee.plans.recommend import svd_similar
from marquee.sources import Feeds


@pytest.mark.parametrize("most_bytes", [1 << 26, 100_000])
def test_recall_and_scores(spark, medium_dir, most_bytes):
    items = Feeds(spark, medium_dir).svd_item_factors
    got = approx_similar(items, most_bytes=most_bytes).toPandas()
    exact = svd_similar(items.select(items.movie_id.alias("seed_id")), items).toPandas()
    assert set(got.seed_id) == set(exact.seed_id) and (got.seed_id != got.movie_id).all()
    merged = got.merge(exact, on=["seed_id", "movie_id"], suffixes=("", "_exact"))
    assert len(merged) >= 0.9 * len(exact)
    np.testing.assert_allclose(merged.score, merged.score_exact, atol=1e-12)
    for _, g in got.sort_values(["seed_id", "rank"]).groupby("seed_id"):
        assert list(g["rank"]) == list(range(1, 11))
        assert list(g["score"]) == sorted(g["score"], reverse=True)


def test_fewer_coordinates_where_they_fall_off():
    rows = np.random.default_rng(1).standard_normal((500, 100)) / np.arange(1, 101)
    assert leading_coordinates(rows / np.linalg.norm(rows, axis=1, keepdims=True)) < 40


def test_few_or_zero_vectors(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 1.0])], "movie_id int, features array<double>")
    assert sorted((r.seed_id, r.rank, r.movie_id, round(r.score, 6)) for r in approx_similar(items).collect()) == [
        (1, 1, 3, 0.707107), (3, 1, 1, 0.707107)]
    assert approx_similar(items.where("movie_id = 2")).count() == 0
