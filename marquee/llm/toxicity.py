"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

Severity has ordered grades 0 (clean) to K.  One weight per hashed word is
shared by all grades; K ordered thresholds cut the common score, so
``P(grade >= k) = sigmoid(score - threshold_k)`` and the expected severity is
the sum of these probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.samples import labelled_sample
from marquee.sources.tables import read_feed

SAMPLE_ROWS = 12_000    # most labelled documents that a fit reads
BUCKETS = 1 << 20
EVIDENCE = 12.0         # least G statistic of a word that carries a weight
GRADES = 3              # grades above clean
REJECT_AT = 0.3         # expected severity from which a document is rejected
_WORD = re.compile(r"[^\W\d_]+")


def word_counts(text: str | None) -> dict[int, float]:
    """Hashed lower-case words of a whole text with their dampened counts."""
    counts: Counter[int] = Counter()
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        counts[zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS] += n
    return {bucket: float(np.log1p(n)) for bucket, n in counts.items()}


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the words that matter and the ordered thresholds between grades."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def severity(self, texts: pd.Series) -> pd.Series:
        """Expected severity of each text, from 0 to the highest grade."""
        known = self.weights
        scores = np.zeros(len(texts))
        buckets: dict[str, int | None] = {}     # words seen in this batch that carry weight
        for row, text in enumerate(texts):
            found: Counter[int] = Counter()
            for word, n in Counter(_WORD.findall((text or "").lower())).items():
                if word not in buckets:
                    bucket = zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
                    buckets[word] = bucket if bucket in known else None
                if (bucket := buckets[word]) is not None:
                    found[bucket] += n
            scores[row] = sum(known[b] * np.log1p(n) for b, n in found.items())
        margins = scores[:, None] - np.array(self.thresholds)
        return pd.Series((1 / (1 + np.exp(-np.clip(margins, -40, 40)))).sum(axis=1))

    def column(self, text: Column) -> Column:
        """Expected severity as a column expression."""
        model = self

        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield model.severity(texts)

        score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(score, "double")(text)


def severity_grades(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, toxic: np.ndarray,
                    grades: int = GRADES) -> np.ndarray:
    """Turn yes/no labels into ordered grades.

    Words at least ten times as frequent among toxic documents as among clean
    ones mark toxicity.  Toxic documents are graded by how much of this
    vocabulary they hold, in equal parts from grade 1 up; clean ones are 0.
    """
    size = int(buckets.max(initial=0)) + 1
    n_toxic, n_clean = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    in_toxic = np.bincount(buckets[toxic[rows]], minlength=size)
    in_clean = np.bincount(buckets[~toxic[rows]], minlength=size)
    marks = (in_toxic >= max(3, 0.02 * n_toxic)) & (
        in_toxic / n_toxic > 10 * (in_clean + 0.5) / n_clean)
    held = np.bincount(rows, weights=values * marks[buckets], minlength=len(toxic))
    out = np.zeros(len(toxic), dtype=int)
    if toxic.any():
        cuts = np.quantile(held[toxic], np.arange(1, grades) / grades)
        out[toxic] = 1 + np.searchsorted(cuts, held[toxic], side="left")
    return out


def telling_words(buckets: np.ndarray, rows: np.ndarray, toxic: np.ndarray, least: float = EVIDENCE) -> np.ndarray:
    """Hashed words whose presence depends on toxicity, by the likelihood-ratio statistic G.

    Most words of a corpus are rare; given a weight each, they would let the
    model learn its sample by heart.
    """
    kept, columns = np.unique(buckets, return_inverse=True)
    with_word = np.bincount(columns, minlength=len(kept)).astype(float)
    both = np.bincount(columns, weights=toxic[rows], minlength=len(kept))
    n, n_toxic = len(toxic), toxic.sum()
    g = np.zeros(len(kept))
    for seen, total, share in ((both, with_word, n_toxic / n), (with_word - both, with_word, 1 - n_toxic / n),
                               (n_toxic - both, n - with_word, n_toxic / n),
                               (n - n_toxic - with_word + both, n - with_word, 1 - n_toxic / n)):
        expected = total * share
        g += 2 * np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)
    return kept[g >= least]


def fit_severity(bags: pa.Table, grades: int = GRADES, steps: int = 300,
                 shrink: float = 5e-3) -> SeverityModel:
    """Fit the shared weights and thresholds to a bounded sample.

    ``bags`` has one row per text: ``buckets`` and ``counts`` (lists, as
    :func:`word_counts` makes them) and ``toxic``, 0 or 1.  Only words that
    tell toxic from clean texts carry a weight.  Without any toxic (or any clean)
    example nothing can be learnt, and every text gets severity 0.
    """
    flags = bags["toxic"].to_numpy().astype(bool)
    if flags.all() or not flags.any():
        return SeverityModel({}, (40.0,) * grades)
    sizes = pa.compute.list_value_length(bags["buckets"]).to_numpy()
    rows = np.repeat(np.arange(len(flags), dtype=np.int32), sizes)
    buckets = pa.compute.list_flatten(bags["buckets"]).to_numpy()
    values = pa.compute.list_flatten(bags["counts"]).to_numpy()
    target = severity_grades(rows, buckets, values, flags, grades)
    kept = telling_words(buckets, rows, flags)
    telling = np.isin(buckets, kept)
    rows, columns, values = rows[telling], np.searchsorted(kept, buckets[telling]), values[telling]

    weights, cuts = np.zeros(len(kept)), np.linspace(2.0, 4.0, grades)
    above = (target[:, None] >= np.arange(1, grades + 1)).astype(float)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, cuts)]
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights=values * weights[columns], minlength=len(flags))
        error = 1 / (1 + np.exp(-np.clip(score[:, None] - cuts, -40, 40))) - above
        slope = np.bincount(columns, weights=values * error.sum(axis=1)[rows], minlength=len(kept))
        for x, gradient, (first, second) in ((weights, slope / len(flags), state[0]),
                                             (cuts, -error.mean(axis=0), state[1])):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            x -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - shrink, 0)
        cuts.sort()
    heavy = np.abs(weights) > 0.05
    return SeverityModel({int(k): float(w) for k, w in zip(kept[heavy], weights[heavy])},
                         tuple(float(c) for c in cuts))


def train_severity(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on at most about ``max_rows`` labelled documents (``labels.toxic``, 0 or 1).

    Texts become word counts in the tasks; the driver gathers only those of
    the bounded sample.
    """
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [word_counts(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "buckets": pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                "counts": pa.array([list(c.values()) for c in counts], pa.list_(pa.float32())),
                "toxic": batch.column(2)})

    rows = (labelled_sample(docs, labels, "toxic", max_rows).select("doc_id", "text", "label")
            .mapInArrow(bags, "doc_id bigint, buckets array<int>, counts array<float>, toxic int").toArrow())
    return fit_severity(rows.sort_by("doc_id"))     # the fit must not depend on scheduling


def score_toxicity(docs: DataFrame, model: SeverityModel, reject_at: float = REJECT_AT) -> DataFrame:
    """``(doc_id, expected_severity, grade, toxic)`` for every document row.

    ``grade`` is the expected severity rounded, ``toxic`` whether it reaches
    ``reject_at``.  Null and empty texts have no words and score as clean.
    """
    return (docs.select("doc_id", model.column(F.col("text")).alias("expected_severity"))
            .withColumn("grade", F.round("expected_severity").cast("int"))
            .withColumn("toxic", F.col("expected_severity") >= reject_at))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document, learnt from the labelled ones."""
    docs = read_feed(spark, folder, "documents")
    return score_toxicity(docs, train_severity(docs, read_feed(spark, folder, "labels")))
