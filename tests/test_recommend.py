"""Edge cases of title resolution, briefs and the three-list answer, on rows built here."""

from __future__ import annotations

import json

import pytest

from marquee.operators.catalog import label_with_first_rating, movie_brief, resolve_title
from marquee.operators.stats import movie_avg_rating
from marquee.plans.recommend import (als_recommend, als_recommend_popular_unseen, recommend_all,
                                     recommendations_json, svd_recommend)


@pytest.fixture(scope="module")
def movies(spark):
    rows = [(0, 1, "Paper Kite ", 1995, ["A", "B", "C", "D"]),
            (1, 2, "Harbour, The ", 2001, ["Drama"]),
            (2, 3, "Harbour Lights ", 1990, ["Drama"]),
            (3, 4, "Spaced ", 1999, ["(no genres listed)"])]
    return spark.createDataFrame(rows, "line_id bigint, movie_id int, name string, year int, "
                                       "genres array<string>")


def test_resolve_title(spark, movies):
    reqs = spark.createDataFrame(
        [(1, 7, "Harbour"), (2, 7, "harbour"), (3, 7, "Spaced (1999)"), (4, 7, "%"),
         (5, 7, None), (6, 7, ""), (7, 7, "Harbour,")],
        "request_id bigint, user_id int, title_prefix string")
    got = {r.request_id: (r.movie_id, r.matched) for r in resolve_title(reqs, movies).collect()}
    assert got == {1: (2, True), 2: (1, False), 3: (1, False), 4: (1, False), 5: (1, False),
                   6: (1, True), 7: (2, True)}


def test_brief_defaults_and_first_rating(spark, movies):
    ratings = spark.createDataFrame([(5, 1, 2, 5.0, 9), (3, 1, 2, 2.0, 1)],
                                    "line_id bigint, user_id int, movie_id int, rating double, ts bigint")
    details = spark.createDataFrame([(0, 1, 7, 8, "Ann", ["Bo"])],
                                    "line_id bigint, movie_id int, imdb_id bigint, tmdb_id bigint, "
                                    "director string, cast_names array<string>")
    ids = spark.createDataFrame([(1,), (2,), (9,)], "movie_id int")
    got = {r.movie_id: r for r in movie_brief(ids, movies, ratings, details).collect()}
    assert list(got[1].genres) == ["A", "B", "C"] and got[1].director == "Ann"
    assert got[2].director == "unknown" and list(got[2].cast_names) == ["unknown"]
    assert got[9].title == "unknown" and list(got[9].genres) == ["unknown"] and got[9].rating == 4.6
    catalog = spark.createDataFrame([(0, 2, "Harbour, The (2001)")], "line_id bigint, movie_id int, title string")
    ranked = spark.createDataFrame([(1, 1, 2), (1, 2, 4)], "user_id int, rank int, movie_id int")
    labelled = [tuple(r) for r in label_with_first_rating(ranked, catalog, ratings)
                .select("user_id", "rank", "movie_id", "title", "first_rating").collect()]
    assert labelled == [(1, 1, 2, "Harbour, The (2001)", 2.0)]


@pytest.fixture(scope="module")
def world(spark, movies):
    """Twelve made-up movies with two-element factors; ids 5 and 6 are missing from the catalog."""
    ids = list(range(1, 13))
    items = spark.createDataFrame([(m, [float(m), 1.0]) for m in ids], "movie_id int, features array<float>")
    svd_items = spark.createDataFrame([(m, [float(m), 1.0], 0.5) for m in ids],
                                      "movie_id int, features array<double>, offset double")
    users = spark.createDataFrame([(1, [1.0, 0.0])], "user_id bigint, features array<float>")
    svd_users = spark.createDataFrame([(1, [1.0, 0.0])], "user_id bigint, features array<double>")
    cat_rows = [(i, m, f"Title {m}") for i, m in enumerate(ids) if m not in (5, 6)]
    catalog = spark.createDataFrame(cat_rows, "line_id bigint, movie_id int, title string")
    mv = spark.createDataFrame([(i, m, f"Title {m} ", 2000, ["Drama"]) for i, m, _ in cat_rows],
                               "line_id bigint, movie_id int, name string, year int, genres array<string>")
    ratings = spark.createDataFrame([(0, 1, 12, 4.0, 1)] + [(k + 1, 50 + k, 11, 3.0, 1) for k in range(20)],
                                    "line_id bigint, user_id int, movie_id int, rating double, ts bigint")
    details = spark.createDataFrame([], "line_id bigint, movie_id int, imdb_id bigint, tmdb_id bigint, "
                                        "director string, cast_names array<string>")
    return dict(items=items, svd_items=svd_items, users=users, svd_users=svd_users, catalog=catalog,
                movies=mv, ratings=ratings, details=details)


def test_seen_movies_and_support(spark, world):
    reqs = spark.createDataFrame([(1,)], "user_id int")
    als = [r.movie_id for r in als_recommend(reqs, world["users"], world["items"]).orderBy("rank").collect()]
    assert als[0] == 12  # already rated, still listed
    unseen = [r.movie_id for r in svd_recommend(reqs, world["ratings"], world["svd_users"],
                                                world["svd_items"], unseen=True).orderBy("rank").collect()]
    assert 12 not in unseen and unseen[0] == 11
    popular = als_recommend_popular_unseen(reqs, world["ratings"], world["catalog"], world["users"],
                                           world["items"]).collect()
    assert [(r.movie_id, r.n_ratings) for r in popular] == [(11, 20)]


def test_three_lists(spark, world):
    reqs = spark.createDataFrame([(1, 1, "Title 3"), (2, 999, "Title 4"), (3, 1, "nothing"),
                                  (4, 1, "Title 3")],
                                 "request_id bigint, user_id int, title_prefix string")
    resolved = resolve_title(reqs, world["movies"])
    out = recommend_all(reqs, ratings=world["ratings"], movies=world["movies"],
                        catalog=world["catalog"], details=world["details"],
                        als_users=world["users"], als_items=world["items"],
                        svd_users=world["svd_users"], svd_items=world["svd_items"],
                        resolved=resolved)
    rows = {}
    for r in out.collect():
        rows.setdefault((r.request_id, r.list_no), []).append((r.position, r.movie_id))
    # Unknown titles (5, 6) are skipped before the cut to five.
    assert sorted(rows[(1, 2)]) == [(1, 12), (2, 11), (3, 10), (4, 9), (5, 8)]
    assert sorted(rows[(1, 0)]) == [(1, 11), (2, 10), (3, 9), (4, 8), (5, 7)]
    assert sorted(rows[(1, 1)])[0][1] != 3 and len(rows[(1, 1)]) == 5
    # An unknown user keeps its title list only; an unmatched title falls back to movie 1.
    assert {k[1] for k in rows if k[0] == 2} == {1}
    assert (3, 1) in rows
    assert rows[(1, 0)] == rows[(4, 0)] and rows[(1, 1)] == rows[(4, 1)]
    docs = {r.request_id: json.loads(r.json) for r in recommendations_json(out, reqs).collect()}
    assert [len(x) for x in docs[2]["data"]] == [0, 5, 0]
    assert set(docs[1]["data"][0][0]) == {"movieid", "title", "genres", "rating", "director", "cast"}
