"""Classifiers on held-out documents, and on texts without content."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marquee.llm.quality import WIDTH, QualityModel, held_out, score_quality, train_quality
from marquee.llm.toxicity import score_toxicity, train_severity


def test_quality_of_held_out_documents(labelled, make_docs):
    docs, labels = labelled
    model = train_quality(docs, labels, usable=~held_out(F.col("doc_id")))
    rows = (score_quality(docs.where(held_out(F.col("doc_id"))), model)
            .join(labels.select("doc_id", "quality"), "doc_id").toPandas())
    assert len(rows) > 50 and (rows.predicted == rows.quality).mean() > 0.95
    odd = score_quality(make_docs(None, "", " ", "word " * 20000), model).toPandas()
    assert odd.score.between(0, 1).all() and odd.score[0] == odd.score[1]
    assert score_quality(docs.where("false"), model).count() == 0
    assert 0 <= train_quality(docs, labels.where("false")).scores(pd.Series(["text"]))[0] <= 1


def test_pairwise_terms_equal_their_definition():
    rng = np.random.default_rng(2)
    x, linear, factors = rng.normal(size=WIDTH), rng.normal(size=WIDTH), rng.normal(size=(WIDTH, 3))
    x[30:] = 0
    pairs = sum(factors[i] @ factors[j] * x[i] * x[j] for i in range(30) for j in range(i + 1, 30))
    assert np.isclose(QualityModel(0.5, linear, factors).margins(x[None])[0], 0.5 + x @ linear + pairs)


def test_severity_of_held_out_documents(spark, make_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_severity(docs, labels.where(~apart))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 3
    rows = (score_toxicity(docs.where(apart), model)
            .join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id").toPandas())
    toxic = rows.label == 1
    assert toxic.sum() > 50 and rows.toxic[toxic].mean() > 0.85 and rows.toxic[~toxic].mean() < 0.01
    odd = score_toxicity(make_docs(None, "", "123 !!"), model).toPandas()
    assert not odd.toxic.any() and (odd.grade == 0).all()
    assert score_toxicity(docs.where("false"), model).count() == 0
    silent = train_severity(docs, labels.where("toxic = 0"))
    assert not score_toxicity(docs, silent).where("toxic").count()
