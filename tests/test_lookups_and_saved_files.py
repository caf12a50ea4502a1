"""Lookups, predictions, counts, published views and the exported file, against values worked out by hand."""

from __future__ import annotations

import glob

import pytest

from marquee.operators import catalog as cat
from marquee.operators.stats import dataset_profile
from marquee.plans import ingest
from marquee.plans.queries import als_predict_one_query, normalize_factors_query
from marquee.sources.sinks import register_views

RATINGS = [(0, 1, 10, 4.0, 5), (1, 1, 11, 2.0, 6), (2, 2, 10, 3.0, 7), (3, 1, 10, 5.0, 8)]


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "line_id bigint, user_id int, movie_id int, rating double, ts bigint")


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(2, 10, "Later"), (1, 10, "First (1999)"), (3, 12, "Unrated"), (4, None, "No id")],
                                 "line_id bigint, movie_id int, title string")


def ids(spark, name, *values):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_membership_and_titles(spark, ratings, catalog):
    assert rows(cat.known_users(ids(spark, "user_id", 1, 1, 3, 2), ratings)) == [(1,), (2,)]
    assert rows(cat.known_movies(ids(spark, "movie_id", 10, 10, 11, 12), catalog)) == [(10,), (12,)]
    titled = cat.rated_movie_titles(ids(spark, "movie_id", 10, 11, 12), ratings, catalog)
    assert {r.movie_id: r.title for r in titled.collect()} == {10: "First (1999)", 11: None}
    assert rows(cat.lookup_movies(catalog, ids(spark, "movie_id", 12, 12))) == [(12, 3, "Unrated")]


def test_queries_on_saved_models(spark, scratch):
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    save("rating_requests", [(7, 1, "Fi", None), (8, 1, "?", None), (9, 5, "Fi", None)],
         "request_id bigint, user_id int, title_prefix string, requested_at timestamp")
    save("movie_lines", [(1, 2, "10,First (1999),Drama")], "line_id bigint, line_no bigint, line string")
    save("als_user_factors", [(1, [1.0, 2.0])], "user_id bigint, features array<float>")
    save("als_item_factors", [(10, [0.5, 1.5]), (1, [2.0, 0.0])], "movie_id int, features array<float>")
    save("svd_item_factors", [(10, [3.0, 4.0], 1.0), (11, [0.0, 0.0], 1.0)],
         "movie_id int, features array<double>, offset double")
    # An unknown title stands for movie 1; user 5 is not in the model.
    assert rows(als_predict_one_query(spark, scratch)) == [(7, 1, 10, 3.5), (8, 1, 1, 2.0)]
    scaled = normalize_factors_query(spark, scratch).collect()
    assert [(r.movie_id, r.features) for r in scaled] == [(10, pytest.approx([0.6, 0.8]))]


def test_views_and_exported_file(spark, ratings, scratch):
    register_views(some_ratings=ratings)
    assert spark.sql("SELECT sum(rating) AS s FROM some_ratings WHERE movie_id = 10").first().s == 12.0
    links = spark.createDataFrame([(0, 1, "movieId,imdbId,tmdbId"), (1, 2, "10,0000042,5")],
                                  "line_id bigint, line_no bigint, line string")
    credits = spark.createDataFrame([(42, "director", 1, "Ann Lee"), (42, "cast", 2, "Bo"), (42, "cast", 1, "Cy")],
                                    "imdb_id bigint, role string, position int, person string")
    ingest.run_enrich_details(links, credits, f"{scratch}/details")
    files = [f for f in glob.glob(f"{scratch}/details/**/*", recursive=True) if f.endswith((".csv", ".txt"))]
    text = "".join(open(f).read() for f in files)
    assert [line for line in text.splitlines() if line.startswith("10,")] == ["10,0000042,5,Ann Lee,Cy|Bo"]
