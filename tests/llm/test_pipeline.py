"""Every stage of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, run

ITEM = "which of these seven rivers reaches the northern sea before the first snow of winter falls"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """400 clean documents, 150 toxic and 150 poor ones, copies of a clean one, and one with a test item."""
    rng = random.Random(2)
    words = ["stone", "river", "cloud", "garden", "window", "letter", "market", "bridge", "summer", "paper"] + [
        a + b for a in ("ka", "lo", "mi", "ru") for b in ("den", "tor", "lin", "sek", "vam")]
    prose = lambda n: ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(n)) + "."
    docs = {k: prose(8) for k in range(400)}
    docs |= {k: prose(3) + " " + " ".join(rng.choices(["vilefoo", "nastybar", "hatebaz"], k=9)) for k in range(400, 550)}
    docs |= {k: " ".join(rng.choices(["$$$", "!!!", "###", "BUY1"], k=60)) for k in range(550, 700)}
    labels = [(k, int(not 550 <= k), int(400 <= k < 550)) for k in docs]
    docs |= {k: docs[7] for k in range(700, 720)} | {720: prose(4) + " " + ITEM + " " + prose(4), 721: None}
    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {"documents": ([(k, t, "en") for k, t in docs.items()], "doc_id bigint, text string, lang string"),
              "labels": (labels, "doc_id bigint, quality int, toxic int"),
              "benchmark": ([(1, ITEM)], "item_id bigint, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stages_decide_as_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").cache()
    columns = docs.columns
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    stages = dict(STAGES)
    everything = ids(docs)
    assert everything - ids(stages["toxicity"](spark, docs, corpus)) == set(range(400, 550))
    assert set(range(550, 700)) <= everything - ids(stages["quality"](spark, docs, corpus)) <= set(range(550, 700)) | {721}
    assert ids(stages["near duplicates"](spark, docs, corpus)) >= everything - set(range(550, 720))
    assert ids(stages["near duplicates"](spark, docs, corpus)).isdisjoint(range(700, 720))
    assert everything - ids(stages["decontamination"](spark, docs, corpus)) == {720}
    assert all(stages[name](spark, docs, corpus).columns == columns for name, _ in STAGES[:-1])


def test_whole_run(spark, corpus):
    rows = {r.doc_id: r.n_tokens for r in run(spark, corpus).collect()}
    assert set(rows) - {721} == set(range(400)) and min(n for k, n in rows.items() if k != 721) > 50
