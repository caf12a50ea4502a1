"""Bounded labelled samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASHES = 1 << 62


def share_limit(rows: int, max_rows: int) -> int:
    """The hash, of ``2**62`` equally likely ones, below which about ``max_rows`` of ``rows`` rows lie."""
    return _HASHES if rows <= max_rows else _HASHES * max_rows // rows


def drawn(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` rows, drawn by a hash of ``key``: the same keys every time."""
    return rows.where(F.shiftrightunsigned(F.xxhash64(key), 2) < share_limit(rows.count(), max_rows))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    usable: Column | None = None) -> DataFrame:
    """``(doc_id, text, label)`` for at most about ``max_rows`` labelled documents.

    The drawn labels are bounded and therefore broadcast: documents are
    scanned once and never shuffled.  Labels without an id or a value are left
    out; where an id has several labels the largest counts.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        "doc_id is not null and label is not null")
    if usable is not None:
        rows = rows.where(usable)
    sample = drawn(rows, "doc_id", max_rows).groupBy("doc_id").agg(F.max("label").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
