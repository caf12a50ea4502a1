"""URL filter: parsing, rules, and trees on addresses made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.url_filter import deciding_rule, filter_urls, measured, split_url, train_urls


def parts(spark, *urls):
    host, path = split_url(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(host.alias("host"), path.alias("path"))
    return [tuple(r) for r in rows.collect()]


def test_host_and_path(spark):
    assert parts(spark, "http://A.Example.COM/En/x?y=/z#t", "https://a.b#/c", "x://y", "a/b", None, "", "p://É/q\n/r", "://?x",
                 "http://a/b://c/d") == [
        ("a.example.com", "/En/x"), ("a.b", ""), ("y", ""), ("", ""), ("", ""), ("", ""), ("É", "/q\n/r"), ("", ""),
        ("a", "/b://c/d")]


def test_the_longest_fitting_rule_decides(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")]
    rows = spark.createDataFrame([("a.com", "/x"), ("com", "/"), ("bcom", "/"), ("a.com", ""), ("m.example.com", "/en/1"),
                                  ("myexample.com", "/en/"), ("www.example.com", "/en/"), ("www.example.com", "/en")],
                                 "host string, path string")
    got = rows.select(deciding_rule(F.col("host"), F.col("path"), rules).alias("r")).select("r.*").collect()
    assert [tuple(r) for r in got] == [
        ("com/", "allow"), ("com/", "allow"), (None, None), (None, None), ("example.com/en/", "block"), ("com/", "allow"),
        ("www.example.com/en/", "allow"), ("com/", "allow")]


def test_entropy_and_counts(spark):
    rows = spark.createDataFrame([("aabb", "", ""), ("", "", ""), ("s://h.i/a/b?c=1&d=2#e=3", "h.i", "/a/b")],
                                 "url string, host string, path string")
    a, b, c = measured(rows).collect()
    assert (a["entropy"], b["entropy"], b["digits"]) == (1.0, 0.0, 0.0)
    assert (c["host_depth"], c["path_depth"], c["suffix"], c["folder"]) == (1.0, 2.0, "i", "a")
    assert c["parameters"] == 3.0 and abs(c["digits"] - 3 / 23) < 1e-12


def test_trees_judge_unseen_addresses(spark):
    rng = np.random.default_rng(1)

    def address(blocked):       # blocked ones carry long numbers and more parameters
        digits = "".join(map(str, rng.integers(0, 10, 14 if blocked else 2)))
        query = "&".join(f"k{i}={i}" for i in range(rng.integers(3, 6) if blocked else rng.integers(0, 3)))
        return f"http://site{rng.integers(50)}.test/{digits}?{query}"

    rows = [(address(k % 2 == 1), "block" if k % 2 else "allow") for k in range(800)]
    host, path = split_url(F.col("url"))
    table = spark.createDataFrame(rows, "url string, verdict string").withColumns({"host": host, "path": path})
    seen, unseen = table.where(F.crc32("url") % 5 != 0), table.where(F.crc32("url") % 5 == 0)
    judged = train_urls(seen).judge(unseen)
    assert judged.where("learnt = verdict").count() > 0.95 * unseen.count() > 0


def test_one_verdict_or_none(spark):
    pages = spark.createDataFrame([(1, "http://a.net/es/1", "x"), (2, "http://b.org/", "x"), (2, "http://b.org/", "x"), (None, None, None)],
                                  "page_id bigint, url string, features string")
    rows = [tuple(r)[3:] for r in filter_urls(pages).orderBy(F.col("page_id").asc_nulls_last()).collect()]
    assert rows == [("net/es/", "block"), (None, "block"), (None, "block"), (None, "block")]
    assert {r["verdict"] for r in filter_urls(pages, rules=[]).collect()} == {"allow"}
    assert filter_urls(pages.limit(0)).count() == 0
