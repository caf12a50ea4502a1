"""Ranked lexical search against scores worked out document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from marquee.llm.lexical_search import index_documents, search, sketch, terms_of

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_terms(text):
    return [t.translate(_LOWER) for t in _TERM.findall(text or "")]


def brute_force(docs, queries, n):
    bags = [(doc, plain_terms(text)) for doc, text in docs]
    filled = [terms for _, terms in bags if terms]
    length = sum(map(len, filled))
    rows = []
    for query, text in queries:
        best = {}
        for doc, terms in bags:
            if doc is None or not terms:
                continue
            burden = 100 - 90 + (90 * len(terms) * len(filled)) // length
            score = 0
            for term in set(plain_terms(text)):
                held = sum(term in other for other in filled)
                weight = math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * held + 1)))
                count = terms.count(term)
                score += weight * ((1_000_000_000 * count) // (1000 * count + 8 * burden))
            if score > 0:
                best[doc] = max(score, best.get(doc, 0))
        ranked = sorted(best.items(), key=lambda pair: (-pair[1], pair[0]))[:n]
        rows += [(query, rank, doc, score) for rank, (doc, score) in enumerate(ranked, 1)]
    return sorted(rows)


def found(spark, docs, queries, n=10):
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as score", "2 as query")
    asked = spark.createDataFrame(queries, "item_id bigint, text string").selectExpr("*", "3 as doc_id")
    return sorted(tuple(r) for r in search(table, index_documents(table), asked, n).collect())


def test_terms_are_runs_of_letters_and_digits():
    text = "Ab-c1_dé, ÉTÉ\u00a0x\tz\x7fq"
    assert [t.decode() for t in terms_of(text)] == plain_terms(text)


def test_sketch_never_holds_less_than_a_count():
    counts = Counter({f"w{i}".encode(): 1 + i * 7 for i in range(60)})
    cells = np.frombuffer(sketch(counts), np.uint8)
    assert cells.max() == 255 and (cells > 0).sum() <= 4 * 60


def test_equals_brute_force_on_random_texts(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    chance = 1 / np.arange(1, 301)
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 80), p=chance / chance.sum()))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)]          # copies tie, the smaller ids come first
    docs += [(500, " ".join(words * 40)), (501, "w250 " * 5000)]
    queries = [(i, " ".join(rng.choice(words, 12))) for i in range(20)] + [(90, docs[7][1])]
    assert found(spark, docs, queries, 5) == brute_force(docs, queries, 5)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "...") , (4, "alpha beta"), (4, "alpha"), (None, "alpha alpha"), (5, "gamma")]
    queries = [(1, "Alpha!"), (2, None), (3, ""), (4, "missing"), (None, "alpha")]
    assert found(spark, docs, queries) == brute_force(docs, [(1, "alpha"), (4, "missing")], 10)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "alpha")]) == []
    assert found(spark, [(1, None)], [(1, "alpha")]) == []
    assert found(spark, [(1, "alpha")], []) == []
