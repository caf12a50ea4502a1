"""Hot keys: one movie with a third of all ratings, one user who rated nearly everything."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from marquee.operators.stats import movie_rating_stats, user_rating_stats
from marquee.plans.recommend import svd_recommend


def skewed_ratings(spark):
    """Made-up ratings: movie 0 is rated again and again, user 0 rates almost every movie."""
    rng = np.random.default_rng(5)
    rows = []
    for line in range(6000):
        if line % 3 == 0:
            user, movie = int(rng.integers(0, 50)), 0
        elif line % 3 == 1:
            user, movie = 0, int(rng.integers(1, 80))
        else:
            user, movie = int(rng.integers(1, 50)), int(rng.integers(1, 80))
        rows.append((line, user, movie, float(rng.integers(1, 11)) / 2, int(rng.integers(0, 100))))
    return spark.createDataFrame(rows, "line_id bigint, user_id int, movie_id int, rating double, ts bigint"), rows


def test_unseen_picks_for_a_user_who_rated_nearly_everything(spark):
    ratings, rows = skewed_ratings(spark)
    rng = np.random.default_rng(8)
    items = spark.createDataFrame(
        [(m, [float(x) for x in np.round(rng.normal(size=4), 3)], 0.25) for m in range(90)],
        "movie_id int, features array<double>, offset double")
    users = spark.createDataFrame(
        [(u, [float(x) for x in np.round(rng.normal(size=4), 3)]) for u in range(50)],
        "user_id bigint, features array<double>")
    asked = spark.createDataFrame([(0,), (3,)], "user_id int")
    got = svd_recommend(asked, ratings, users, items, unseen=True).where(F.col("user_id") == 0)
    seen = {m for _, u, m, _, _ in rows if u == 0}
    picks = [r.movie_id for r in got.orderBy("rank").collect()]
    assert picks and not set(picks) & seen
    assert len(picks) == min(10, 90 - len(seen))
