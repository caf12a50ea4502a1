"""Picks from all ratings landed so far, against a plain NumPy version; stops and restarts change nothing."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from marquee.streaming import fresh
from marquee.streaming.ratings import StreamPaths, rating_lines_stream
from marquee.streaming.requests import requests_stream
from marquee.streaming.sinks import RATING_LINES_SCHEMA, REQUESTS_SCHEMA

MOVIES, RANK = 15, 3
RNG = np.random.default_rng(7)
ITEMS = RNG.standard_normal((MOVIES, RANK))
SAVED = {1: RNG.standard_normal(RANK), 3: RNG.standard_normal(RANK)}
# Made-up ratings (user, movie, stars, minute of landing): a repeated movie, one unknown to the model, late ones.
RATED = [(1, 0, 4.0, 1), (1, 0, 2.0, 2), (1, 5, 5.0, 6), (2, 3, 3.5, 1), (2, 99, 5.0, 1), (2, 4, 1.0, 7), (3, 99, 5.0, 2)]
# Requests (user, minute): two moments of one user, one at a landing time, a known and an unknown user without ratings.
ASKED = [(1, 0), (1, 2), (1, 9), (2, 1), (2, 8), (3, 9), (4, 9), (1, 2)]


def minute(m: int) -> dt.datetime:
    return dt.datetime(2018, 1, 1, 0, m, tzinfo=dt.timezone.utc)


def expected() -> dict[int, tuple[int, list[int]]]:
    found = {}
    for request, (user, at) in enumerate(ASKED):
        theirs = [(m, r) for u, m, r, t in RATED if u == user and t <= at and m < MOVIES]
        if theirs:
            y, r = ITEMS[[m for m, _ in theirs]], np.array([r for _, r in theirs])
            x = np.linalg.solve(y.T @ y + 0.01 * len(r) * np.eye(RANK), y.T @ r)
        elif user in SAVED:
            x = SAVED[user]
        else:
            continue
        order = [m for m in np.argsort(-(ITEMS @ x)) if m not in {m for m, _ in theirs}]
        found[request] = (len(theirs), [int(m) for m in order[:10]])
    return found


def land(rows, schema, spark, folder, name):
    out = f"{folder}/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
    part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
    os.rename(f"{out}/{part}", f"{folder}/{name}.parquet")


def test_ratings_count_once_they_have_landed(spark, scratch):
    landing, paths = f"{scratch}/landing", StreamPaths(f"{scratch}/job")
    os.makedirs(landing)
    users = spark.createDataFrame([(u, v.tolist()) for u, v in SAVED.items()], "user_id bigint, features array<double>")
    items = spark.createDataFrame([(m, v.tolist()) for m, v in enumerate(ITEMS)], "movie_id int, features array<double>")

    def run():
        query = fresh.start_fresh_picks(requests_stream(spark, landing, "requests*.parquet", 1),
                                        rating_lines_stream(spark, landing, "ratings*.parquet"), users, items, paths)
        query.awaitTermination()
        assert query.exception() is None

    requests = [(i, user, "", minute(at)) for i, (user, at) in enumerate(ASKED)]
    lines = [(i, "f.csv", i, minute(t), f"{u},{m},{r},100") for i, (u, m, r, t) in enumerate(RATED)]
    land(lines[::2], RATING_LINES_SCHEMA, spark, landing, "ratings_a")
    land(lines[1::2], RATING_LINES_SCHEMA, spark, landing, "ratings_b")
    land(requests[:3], REQUESTS_SCHEMA, spark, landing, "requests_a")
    land(requests[3:5], REQUESTS_SCHEMA, spark, landing, "requests_b")
    run()
    land(requests[5:], REQUESTS_SCHEMA, spark, landing, "requests_c")
    run()
    run()       # nothing new: no further answers
    found: dict[int, list] = {}
    for row in fresh.picks(spark, paths).orderBy("request_id", "rank").collect():
        assert row.user_id == ASKED[row.request_id][0]
        assert row.rank == len(found.setdefault(row.request_id, [])) + 1
        found[row.request_id].append(row)
    assert {k: (rows[0].n_ratings, [r.movie_id for r in rows]) for k, rows in found.items()} == expected()
    x = SAVED[1]
    assert [r.score for r in found[0]] == pytest.approx(sorted(ITEMS @ x, reverse=True)[:10])
