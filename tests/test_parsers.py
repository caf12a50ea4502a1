"""Line grammars of the four feeds on hand-written lines, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.credits import enrich_details
from marquee.sources import (details_lines, import_details, import_links, import_movies,
                             import_ratings, import_ratings_rejects, scan_catalog,
                             scan_links_csv, scan_rating_triples)


def lines(spark, texts, with_file=False):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    if with_file:
        df = df.select("line_id", F.lit("ratings_2016_07_003.csv").alias("file_name"),
                       (F.col("line_id") + 1).alias("line_no"), "line")
    else:
        df = df.withColumn("line_no", F.col("line_id") + 1)
    return df


def test_ratings_grammar(spark):
    texts = ["userId,movieId,rating,timestamp", "1,16,4.0,1200000000", "1,17,9.9,5junk",
             "1,18,4,1200000000", "1,19,3.75,1200000000", "1,20,4.0", "1,21,10.0,12",
             "1,22,0.0,12.000", " 1,23,4.0,12", "1,24,4.0,12\r", "", '"1",25,4.0,12',
             "1;26;4.0;12", "1,27,4.5,99,extra"]
    df = lines(spark, texts, with_file=True)
    got = {r.line_id: (r.user_id, r.movie_id, r.rating, r.ts) for r in import_ratings(df).collect()}
    assert got == {1: (1, 16, 4.0, 1200000000), 2: (1, 17, 9.9, 5), 7: (1, 22, 0.0, 12),
                   9: (1, 24, 4.0, 12), 13: (1, 27, 4.5, 99)}
    rejected = {r.line_id: r.line for r in import_ratings_rejects(df).collect()}
    assert set(rejected) | set(got) == set(range(len(texts)))
    assert not set(rejected) & set(got)
    assert rejected[8] == " 1,23,4.0,12"


def test_rating_triples_are_lenient(spark):
    texts = ["userId,movieId,rating,timestamp", "1,16,4,1", "1,17,3.75", " 2 , 18 ,10.0,x",
             "1,19", "", "a,1,2", "1;2;3", "3,4,-1.5,7", "99999999999,1,1.0"]
    got = {r.line_id: (r.user_id, r.movie_id, r.rating)
           for r in scan_rating_triples(lines(spark, texts)).collect()}
    assert got == {1: (1, 16, 4.0), 2: (1, 17, 3.75), 3: (2, 18, 10.0), 8: (3, 4, -1.5)}


def test_movies_grammar(spark):
    texts = ["movieId,title,genres", "1,Paper Kite (1995),A|B|C|D",
             '2,"Harbour, The (2001)",Drama', "3,Night (Nuit) (1984),Drama",
             "4,Spaced (1999) ,(no genres listed)", '5,"Say ""Hi"" (2003)",Comedy',
             "6,No Year,Drama", "7,Serial (2007-),Drama"]
    got = {r.movie_id: (r.name, r.year, list(r.genres))
           for r in import_movies(lines(spark, texts)).collect()}
    assert got == {1: ("Paper Kite ", 1995, ["A", "B", "C", "D"]),
                   2: ("Harbour, The ", 2001, ["Drama"]),
                   3: ("Night (Nuit) ", 1984, ["Drama"]),
                   4: ("Spaced ", 1999, ["(no genres listed)"]),
                   5: ('Say ""Hi"" ', 2003, ["Comedy"])}


def test_catalog_keeps_every_movie(spark):
    texts = ["movieId,title,genres", '2,"Harbour, The (2001)",Drama', "6,No Year,Drama",
             "7,Serial (2007-),Drama", '5,"Say ""Hi"" (2003)",Comedy']
    got = {r.movie_id: r.title for r in scan_catalog(lines(spark, texts)).collect()}
    assert got == {2: "Harbour, The (2001)", 6: "No Year", 7: "Serial (2007-)",
                   5: 'Say "Hi" (2003)'}


def test_links_grammar_and_text_scan(spark):
    texts = ["movieId,imdbId,tmdbId", "1,0012345,862", "2,0012346,", "3,0012347",
             "4,0012348,9\r"]
    df = lines(spark, texts)
    got = {r.movie_id: (r.imdb_id, r.tmdb_id) for r in import_links(df).collect()}
    assert got == {1: (12345, 862), 2: (12346, -1), 4: (12348, 9)}
    text = {r.line_id: (r.movie_id, r.imdb_id, r.tmdb_id) for r in scan_links_csv(df).collect()}
    assert text == {1: ("1", "0012345", "862"), 2: ("2", "0012346", ""),
                    3: ("3", "0012347", None), 4: ("4", "0012348", "9")}


def test_details_grammar(spark):
    texts = ["1,0012345,862,Ann Lee,Bo|Cy", "2,0012346,,Ann Lee,Bo", "3,0012347,9,,Bo",
             "4,0012348,9,Ann Lee,", "5,0012349,9,Ann Lee,Bo, Jr.|Cy"]
    got = {r.movie_id: (r.imdb_id, r.tmdb_id, r.director, list(r.cast_names))
           for r in import_details(lines(spark, texts)).collect()}
    assert got == {1: (12345, 862, "Ann Lee", ["Bo", "Cy"]),
                   5: (12349, 9, "Ann Lee,Bo", [" Jr.", "Cy"])}


def test_enrichment_round_trip(spark):
    links = lines(spark, ["movieId,imdbId,tmdbId", "1,0000007,5", "2,0000008,", "3,0000009,4"])
    # Made-up credits: a cast of twelve for title 7, one of nine for title 9, none for 8.
    credits = ([(7, "director", 2, "Zed"), (7, "director", 1, "Amy"), (7, "director", 1, None)]
               + [(7, "cast", p, f"P{p:02d}") for p in range(12, 0, -1)]
               + [(7, "cast", 3, "P03"), (9, "cast", 1, "Solo"), (9, "writer", 1, "Wri")]
               + [(9, "cast", p, f"Q{p}") for p in range(2, 10)])
    cdf = spark.createDataFrame(credits, "imdb_id bigint, role string, position int, person string")
    enriched = {r.movie_id: r for r in enrich_details(scan_links_csv(links), cdf).collect()}
    assert enriched["1"].director == "Amy"
    assert list(enriched["1"].cast_names) == [f"P{p:02d}" for p in range(1, 10)]
    assert enriched["2"].director == "" and list(enriched["2"].cast_names) == []
    assert enriched["2"].tmdb_id == ""
    assert enriched["3"].director == "" and len(enriched["3"].cast_names) == 9
    parsed = import_details(details_lines(enrich_details(scan_links_csv(links), cdf)))
    assert {r.movie_id for r in parsed.collect()} == {1}


def test_rating_triples_with_another_separator(spark):
    texts = ["1;16;4;1", "2;17;3.5", "3,18,4.0,1", " 4 ; 19 ; 2.5 ;x"]
    got = {r.line_id: (r.user_id, r.movie_id, r.rating)
           for r in scan_rating_triples(lines(spark, texts), sep=";").collect()}
    assert got == {0: (1, 16, 4.0), 1: (2, 17, 3.5), 3: (4, 19, 2.5)}


def test_triples_are_cut_out_without_matching_the_pattern_again(spark):
    texts = [" 1 ,\t+2, 3.5 ,9", "4,5,6", "7,8,9,10,11", "1 2,3,4", "1,2", "99999999999,1,2", "1,2,3.", "-1,2,-0.5\r"]
    triples = scan_rating_triples(lines(spark, texts))
    assert sorted(tuple(r)[1:] for r in triples.collect()) == [(-1, 2, -0.5), (1, 2, 3.5), (4, 5, 6.0), (7, 8, 9.0)]
    plan = triples._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and "regexp_replace" not in plan
    # A separator that may also stand around a number.
    assert [tuple(r)[1:] for r in scan_rating_triples(lines(spark, [" 1  2 3"]), sep=" ").collect()] == [(1, 2, 3.0)]
