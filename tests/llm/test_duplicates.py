"""Near duplicates and contamination against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from marquee.llm.components import component_labels
from marquee.llm.decontaminate import contained_items, without_contaminated
from marquee.llm.simhash import fingerprint, keep_one_per_group, near_duplicates, near_links


def groups(nodes, linked):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_links_are_complete(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1}
    for base in list(prints):
        for n in (1, 2, 3, 4, 5):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), n)))
    prints = sorted(prints)
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p, i) for i, p in enumerate(prints)],
                                  "bits bigint, first_id bigint")
    for limit in (3, 1):
        want = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints)
                if i < j and (a ^ b).bit_count() <= limit}
        got = {tuple(sorted(r)) for r in near_links(table, limit).collect()}
        assert got == want
    with pytest.raises(ValueError):
        near_links(table, 4)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, n) for n in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    rows = spark.createDataFrame([*links, (None, 3)], "src bigint, dst bigint")
    got = {r.node: r.component for r in component_labels(rows).collect()}
    assert got == groups({n for link in links for n in link}, links)
    assert component_labels(rows.where("false")).count() == 0


def test_near_duplicates_of_odd_texts(make_docs):
    long = " ".join(f"w{i * 7919 % 10007}" for i in range(4000))
    texts = [None, "", "  \n ", "one", "ONE", "two words", long, long + " x", long.upper(), "quite another text here"]
    docs = make_docs(*texts, start=5)
    docs = docs.union(docs.where("doc_id = 8"))                      # a repeated row
    prints = [fingerprint(t) for t in texts]
    want = groups(range(10), [(i, j) for i in range(10) for j in range(10)
                              if (prints[i] ^ prints[j]).bit_count() <= 3])
    rows = near_duplicates(docs).collect()
    assert len(rows) == 11
    assert {r.doc_id - 5: r.component_id - 5 for r in rows} == want
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id - 5 for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates(docs.where("false")).count() == 0


def test_a_copy_of_every_text_stays_where_ids_repeat(make_docs):
    a, b, c, d = ("first text about rivers and lakes", "a second one on trains", "third: bread", "fourth of all, on stars")
    docs = make_docs(a, start=5).union(make_docs(a, b, start=7).where("doc_id = 7")).union(make_docs(b, b, start=7))
    docs = docs.union(make_docs(c, start=9)).union(make_docs(d, start=9)).union(make_docs(d, start=9))
    kept = sorted((r.doc_id, r.text) for r in keep_one_per_group(docs).collect())
    assert kept == [(5, a), (7, b), (9, d), (9, c)]


def test_fingerprint_bits_are_majorities():
    import xxhash
    words = "A b c D e".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    assert fingerprint("A b c D\te") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert fingerprint(None) == fingerprint(" ") == 0


def shingle_set(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_contained_items_match_brute_force(spark, make_docs):
    rng = random.Random(9)
    word = lambda: rng.choice(["alpha", "beta", "gamma", "delta", "étude", "42", "omega", "pi"]) + str(rng.randint(0, 30))
    items = {i: " ".join(word() for _ in range(rng.randint(5, 40))) for i in range(30)}
    items[30], items[31], items[32] = "too short an item", None, ""
    texts = []
    for i in range(60):
        words = items[i % 30].split()
        cut = words[:max(5, int(len(words) * rng.choice([1, 0.9, 0.8, 0.6])))]
        texts.append(" ".join([word() for _ in range(rng.randint(0, 300))] + [" ".join(cut).upper() + "!"]
                              + [word() for _ in range(20)]))
    texts += [None, "", "short"]
    docs = make_docs(*texts)
    bench = spark.createDataFrame([*items.items(), (0, items[0]), (None, items[1])], "item_id bigint, text string")
    want = {}
    for d, text in enumerate(texts):
        for i, item in items.items():
            if (parts := shingle_set(item)) and (share := len(parts & shingle_set(text)) / len(parts)) >= 0.8:
                want[d, i] = share
    got = {(r.doc_id, r.item_id): r.containment for r in contained_items(docs.union(docs), bench).collect()}
    assert got.keys() == want.keys() and len(want) > 20
    assert np.allclose([got[k] for k in want], list(want.values()))
    clean = without_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}
    assert contained_items(docs, bench.where("false")).count() == 0
    assert contained_items(docs.where("false"), bench).count() == 0


def test_items_without_spaces_and_short_items(spark, make_docs):
    """Made-up items inside long texts: Chinese, Thai, and of fewer words than a shingle has."""
    chinese, thai, short = "水在标准大气压下的沸点是多少度", "น้ำเดือดที่อุณหภูมิเท่าใด", "Boiling point of water"
    long_text = "stone river cloud " * 3000
    docs = make_docs(long_text + "说明：" + chinese + "。完。 " + long_text, "อ่าน" + thai + "จบ", long_text + short.lower() + "! " + long_text,
                     "boiling of point water", chinese[:7], long_text, "Paris, France")
    bench = spark.createDataFrame([(1, chinese), (2, thai), (3, short), (4, "paris"), (5, "..."), (6, "river cloud stone river cloud stone")],
                                  "item_id bigint, text string")
    got = sorted((r.doc_id, r.item_id) for r in contained_items(docs, bench).collect())
    assert got == [(0, 1), (0, 6), (1, 2), (2, 3), (2, 6), (5, 6), (6, 4)]


def test_many_items_in_one_document(spark, make_docs):
    """A document that holds every item is compared without a copy of it per item."""
    items = [f"item {k} asks what {k} and {k + 1} make when put together" for k in range(2000)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = make_docs(" ".join(items) + " filler" * 200_000, "nothing here")
    rows = contained_items(docs, bench).collect()
    assert len(rows) == 2000 and {(r.doc_id, r.containment) for r in rows} == {(0, 1.0)}
