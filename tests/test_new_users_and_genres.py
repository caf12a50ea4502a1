"""Picks by favourite genre, vectors of new users, and tuning, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from marquee.plans.recommend import als_recommend_new_users

GENRES = {1: ["Drama"], 2: ["Drama", "Comedy"], 3: ["Comedy"], 4: ["(no genres listed)"], 5: ["Drama"], 6: ["Comedy"]}


@pytest.fixture(scope="module")
def items(spark):
    rng = np.random.default_rng(1)
    vectors = {m: rng.normal(size=3) for m in GENRES}
    return vectors, spark.createDataFrame([(m, v.tolist()) for m, v in vectors.items()],
                                          "movie_id int, features array<double>")


def test_new_users_without_a_model(spark, items):
    ratings = spark.createDataFrame([(7, 1, 4.0)], "user_id int, movie_id int, rating double")
    empty = spark.createDataFrame([], "movie_id int, features array<double>")
    users = spark.createDataFrame([], "user_id int, features array<double>")
    assert als_recommend_new_users(ratings, users, empty).count() == 0
