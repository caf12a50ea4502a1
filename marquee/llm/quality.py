"""Document quality by a factorisation machine.

A document is a vector x of hashed words, structure statistics and metadata.
The machine adds pairwise interactions of rank ``k`` to a linear score and
evaluates them in linear time:
``sum_{i<j} <v_i, v_j> x_i x_j = (|V'x|² - sum_i |v_i|² x_i²) / 2``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.samples import labelled_sample
from marquee.sources.tables import read_feed

SAMPLE_ROWS = 6_000     # most labelled documents that a fit reads
WORD_BUCKETS = 2_048
RANK = 8
KEEP_AT = 0.3           # score from which a document counts as good
METADATA = 16           # one feature per power of four of the text's length in characters
STATISTICS = ("upper", "digit", "symbol", "space", "wide", "distinct", "repeated", "word_length",
              "line_length", "ends_in_symbol", "words")
WIDTH = WORD_BUCKETS + METADATA + len(STATISTICS)

_KINDS = np.zeros((256, 5))
_KINDS[65:91, 0] = 1                                            # A-Z
_KINDS[48:58, 1] = 1                                            # 0-9
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"], 2] = 1
_KINDS[[9, 10, 13, 32], 3] = 1
_KINDS[128:, 4] = 1                                             # bytes of non-ASCII letters


def features(text: str | None) -> np.ndarray:
    """The feature vector of one whole text; an empty text has no words and zero statistics."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    out = np.zeros(WIDTH, dtype=np.float32)
    out[WORD_BUCKETS + min(METADATA - 1, len(text or "").bit_length() // 2)] = 1
    if not words:
        return out
    crc = zlib.crc32
    bag = np.sqrt(np.bincount(np.fromiter((crc(w) for w in words), np.int64, len(words)) % WORD_BUCKETS,
                              minlength=WORD_BUCKETS))
    out[:WORD_BUCKETS] = bag / np.linalg.norm(bag)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KINDS / len(raw)
    distinct = len(set(words)) / len(words)
    repeated = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    odd_ends = sum(w[-1] in b"!#$%&*@^~" for w in words) / len(words)
    out[-len(STATISTICS):] = [*shares, distinct, repeated, len(raw) / len(words) / 20,
                              min(1, len(raw) / (1 + raw.count(b"\n")) / 1000), odd_ends,
                              np.log1p(len(words)) / 10]
    return out


@dataclass(frozen=True)
class QualityModel:
    """Bias, linear weights and rank-``k`` factors of the machine."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2).sum(axis=1) - (x ** 2) @ (self.factors ** 2).sum(axis=1)
        return self.bias + x @ self.linear + 0.5 * pairs

    def scores(self, texts: pd.Series) -> pd.Series:
        """Probability that each text is good, from 0 to 1."""
        out = np.zeros(len(texts))
        for start in range(0, len(texts), 512):
            x = np.stack([features(t) for t in texts.iloc[start:start + 512]])
            out[start:start + 512] = 1 / (1 + np.exp(-np.clip(self.margins(x), -40, 40)))
        return pd.Series(out)

    def column(self, text: Column) -> Column:
        """The score as a column expression."""
        model = self

        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield model.scores(texts)

        score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(score, "double")(text)


def fit_quality(x: np.ndarray, good: np.ndarray, rank: int = RANK, epochs: int = 30,
                rate: float = 0.05, penalty: float = 1e-4, seed: int = 7) -> QualityModel:
    """Fit by mini-batch AdaGrad on the logistic loss; rows in an order fixed by ``seed``.

    Without any example the score is 0.5 everywhere; with one class only it
    follows that class.
    """
    rng = np.random.default_rng(seed)
    bias, linear = np.zeros(1, np.float32), np.zeros(WIDTH, np.float32)
    factors = rng.normal(0, 0.05, (WIDTH, rank)).astype(np.float32)
    seen = [np.full_like(p, 1e-3) for p in (bias, linear, factors)]
    for _ in range(epochs if len(good) else 0):
        order = rng.permutation(len(good))
        for start in range(0, len(order), 64):
            rows = order[start:start + 64]
            xs = x[rows]
            error = (1 / (1 + np.exp(-np.clip(
                QualityModel(bias[0], linear, factors).margins(xs), -40, 40))) - good[rows]).astype(np.float32)
            pull = xs.T @ (error[:, None] * (xs @ factors)) - ((xs ** 2).T @ error)[:, None] * factors
            for p, g, s in zip((bias, linear, factors),
                               (error.sum(keepdims=True), xs.T @ error, pull), seen):
                g = g / len(rows) + penalty * p
                s += g * g
                p -= rate * g / np.sqrt(s)
    return QualityModel(float(bias[0]), linear, factors)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS,
                  usable: Column | None = None) -> QualityModel:
    """Fit on at most about ``max_rows`` labelled documents (``labels.quality``, 1 is good).

    ``usable`` restricts the labels, for example to keep a held-out part.
    Feature vectors are made in the tasks; the driver gathers only those of
    the bounded sample.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t).astype(np.float16).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"x": pa.array(x, pa.binary()), "good": batch.column(1)})

    rows = (labelled_sample(docs, labels, "quality", max_rows, usable).select("text", "label")
            .mapInArrow(vectors, "x binary, good int").toArrow())
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, WIDTH).astype(np.float32)
    good = rows["good"].to_numpy().astype(np.float32)
    order = np.lexsort((x[:, -1], x[:, -2], x[:, -3], good))    # the order must not depend on scheduling
    return fit_quality(x[order], good[order])


def score_quality(docs: DataFrame, model: QualityModel, keep_at: float = KEEP_AT) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document row; null texts score as empty ones."""
    return (docs.select("doc_id", model.column(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= keep_at).cast("int")))


def held_out(doc_id: Column) -> Column:
    """Whether an id is in the held-out fifth, by the CRC-32 of its decimal text."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the model never sees labels of the held-out fifth."""
    docs, labels = read_feed(spark, folder, "documents"), read_feed(spark, folder, "labels")
    apart = held_out(F.col("doc_id"))
    model = train_quality(docs, labels, usable=~apart)
    return score_quality(docs, model).select("doc_id", apart.alias("held_out"), "score", "predicted")
