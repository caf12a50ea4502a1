"""Ranked lexical search by hashed max-sketches.

The index holds one sketch per document: its terms are hashed to the cells of
a few rows, and a cell keeps the largest count of the terms that fell there.
The least of a term's cells is never below its count, and a term's impact
rises with its count, so sums over sketches bound every score from above.  An
index is made once, grows by appending, and serves any batch of queries.

A batch is answered in two rounds.  The documents with the highest bounds are
scored exactly, which gives each query the score that a document has to reach.
Then every document whose bound reaches it is scored; the others cannot be
among the best.

A score sums, over the distinct terms of a query, a weight that falls with
the number of documents holding the term times an impact that rises with its
count and falls with the length of the document.  All of it is integer
arithmetic after the logarithm, so equal documents score the same everywhere.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ranking import top_n
from marquee.llm.joins import broadcast_if_small
from marquee.session import run_folder
from marquee.sources.sinks import write_and_read
from marquee.sources.tables import read_feed

BEST = 10
OPENING = 5             # documents of the first round, as a multiple of those wanted
ROWS = 4                # hashed rows of a sketch
ROOM = 2                # least cells of a row per distinct term
BATCH_BYTES = 1 << 17   # query text that one pass over the sketches answers (about)
SLICE = 1 << 22         # most cells that a task looks up at once
FULL = 255              # a cell's highest count; it stands for any count from there on
UNIT = 1_000_000        # impact that no count exceeds

# ASCII letters and digits and all bytes of other characters make up terms; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in order: runs of letters and digits, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _cells(terms: list[bytes]) -> np.ndarray:
    """One 32-bit place per sketch row and term, still to be taken modulo the row's width."""
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))
    step = digests >> np.uint64(32) | np.uint64(1)
    return (digests + np.arange(ROWS, dtype=np.uint64)[:, None] * step) & np.uint64(0xFFFFFFFF)


def sketch(counts: Counter[bytes]) -> bytes:
    """Coordinatewise maxima of the counts of a document's terms, ``ROWS`` rows one after the other."""
    width = 1 << (ROOM * max(len(counts), 8) - 1).bit_length()
    rows = np.zeros((ROWS, width), np.uint8)
    held = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), FULL).astype(np.uint8)
    for row, places in zip(rows, _cells(list(counts))):
        np.maximum.at(row, (places % np.uint64(width)).astype(np.int64), held)
    return rows.tobytes()


def index_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_terms, sketch)`` for every document that has a term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                rows = [(doc, len(terms), sketch(Counter(terms)))
                        for doc, terms in zip(part.column(0).to_pylist(), map(terms_of, part.column(1).to_pylist()))
                        if terms]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "n_terms", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_terms bigint, sketch binary")


@dataclass
class QueryBatch:
    """Some queries with their distinct terms; ``weights`` and ``least`` are filled in as they become known."""

    ids: list[int]
    terms: dict[bytes, int]     # number of each distinct term of the batch
    members: np.ndarray         # term numbers, query after query
    starts: np.ndarray          # where each query's terms begin
    documents: int              # documents with terms
    length: int                 # all their terms
    weights: np.ndarray | None = None
    least: np.ndarray | None = None

    def burden(self, n_terms: np.ndarray) -> np.ndarray:
        """What the length of a document costs its terms: 100 for an average one."""
        return 10 + (90 * n_terms * self.documents) // self.length

    def bounds(self, n_terms: np.ndarray, sketches: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(positions, bounds)``: upper bounds of the scores of some documents for every query."""
        cells = _cells(list(self.terms))
        sizes = np.array([len(s) for s in sketches])
        burden = 0.008 * self.burden(n_terms)
        weights = (self.weights * (1 + 1e-5))[self.members].astype(np.float32)
        step = max(1, SLICE // len(self.members))
        for size in np.unique(sizes):
            alike = np.flatnonzero(sizes == size)
            places = (cells % np.uint64(size // ROWS)).astype(np.int64)
            for start in range(0, len(alike), step):
                at = alike[start:start + step]
                rows = np.frombuffer(b"".join([sketches[i] for i in at]), np.uint8).reshape(len(at), ROWS, -1)
                counts = rows[:, 0, places[0]]
                for k in range(1, ROWS):
                    np.minimum(counts, rows[:, k, places[k]], out=counts)
                held = counts.astype(np.float32)
                impacts = UNIT * held / (held + burden[at, None].astype(np.float32))
                impacts[counts == FULL] = UNIT
                yield at, np.add.reduceat(impacts[:, self.members] * weights, self.starts, axis=1)

    def scores(self, text: str | None) -> np.ndarray:
        """The exact scores of one whole text for every query."""
        terms = terms_of(text)
        held = Counter(terms)
        shared = list(self.terms.keys() & held.keys())
        impacts = np.zeros(len(self.terms), np.int64)
        if shared:
            at = np.array([self.terms[t] for t in shared])
            n = np.array([held[t] for t in shared], np.int64)
            impacts[at] = self.weights[at] * (1_000_000_000 * n // (1_000 * n + 8 * self.burden(np.int64(len(terms)))))
        return np.add.reduceat(impacts[self.members], self.starts)


def _weigh(docs: DataFrame, batch: QueryBatch) -> None:
    """Count the documents that hold each term of the batch, and weigh the terms."""
    known = batch.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter[bytes] = Counter()
        for part in batches:
            for text in part.column(0).to_pylist():
                holding.update(known.keys() & set(terms_of(text)))
        yield pa.RecordBatch.from_pydict({"term": pa.array([known[t] for t in holding], pa.int32()),
                                          "n": pa.array(list(holding.values()), pa.int64())})

    held = np.zeros(len(known))
    for row in docs.select("text").mapInArrow(run, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row["term"]] = row["n"]
    batch.weights = np.array([math.floor(1000 * math.log((2 * batch.documents + 2) / (2 * n + 1))) for n in held], np.int64)


def _highest_bounds(index: DataFrame, batch: QueryBatch, n: int) -> DataFrame:
    """``(query, doc_id, bound)``: the documents with the ``n`` highest bounds of each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, best = np.zeros((0, len(batch.ids)), np.int64), np.zeros((0, len(batch.ids)), np.float32)
        for part in batches:
            ids = part.column(0).to_numpy()
            for at, bounds in batch.bounds(part.column(1).to_numpy(), part.column(2).to_pylist()):
                best = np.concatenate([best, bounds])
                docs = np.concatenate([docs, np.broadcast_to(ids[at, None], bounds.shape)])
                if len(best) > n:
                    top = np.argpartition(-best, n - 1, axis=0)[:n]
                    best, docs = np.take_along_axis(best, top, axis=0), np.take_along_axis(docs, top, axis=0)
        rows, queries = np.nonzero(best > 0)
        yield pa.RecordBatch.from_pydict({"query": pa.array(queries, pa.int32()), "doc_id": docs[rows, queries],
                                          "bound": best[rows, queries].astype(float)})

    return top_n(index.mapInArrow(run, "query int, doc_id bigint, bound double"), "query", "bound", "doc_id", n)


def _within_reach(index: DataFrame, batch: QueryBatch) -> DataFrame:
    """``(doc_id)``: documents whose bound for some query reaches the least score it takes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            reach = np.zeros(part.num_rows, bool)
            for at, bounds in batch.bounds(part.column(1).to_numpy(), part.column(2).to_pylist()):
                reach[at] = (bounds >= batch.least).any(axis=1)
            yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(reach))], names=["doc_id"])

    return index.mapInArrow(run, "doc_id bigint").distinct()


def _scored(docs: DataFrame, some: DataFrame, batch: QueryBatch) -> DataFrame:
    """``(query, doc_id, score)``: exact scores of some documents, where they reach the least score it takes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.maximum(1, batch.least)
        for part in batches:
            for start in range(0, part.num_rows, 1_000):
                ids, texts = (column.to_pylist() for column in part.slice(start, 1_000).columns)
                scores = np.stack([batch.scores(text) for text in texts])
                rows, queries = np.nonzero(scores >= least)
                yield pa.RecordBatch.from_pydict({"query": pa.array(queries, pa.int32()), "doc_id": np.array(ids)[rows],
                                                  "score": scores[rows, queries]})

    return (docs.select("doc_id", "text").join(broadcast_if_small(some), "doc_id", "left_semi")
            .mapInArrow(run, "query int, doc_id bigint, score bigint")
            .groupBy("query", "doc_id").agg(F.max("score").alias("score")))


def _read_batch(queries: DataFrame, documents: int, length: int) -> QueryBatch | None:
    """Gather a batch of queries; those without terms find nothing and are left out."""
    wanted: dict[int, set[bytes]] = {}
    for row in queries.collect():
        wanted.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
    wanted = {query: terms for query, terms in sorted(wanted.items()) if terms}
    if not wanted:
        return None
    known = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    members = [sorted(known[t] for t in terms) for terms in wanted.values()]
    return QueryBatch(list(wanted), known, np.concatenate(members).astype(np.int64),
                      np.cumsum([0, *map(len, members[:-1])]), documents, length)


def search(docs: DataFrame, index: DataFrame, queries: DataFrame, n: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``n`` best documents of each query ``(item_id, text)``.

    ``index`` is that of :func:`index_documents` over the same ``docs``,
    written as a table.  Only scores above 0 count, ties go to the smaller
    id, and no document that belongs to a list is missed.  Null and empty
    texts have no terms and are not found.  Rows that share an id count as
    documents of their own, and the best of them is listed once; rows without
    an id count but are not listed.  Queries that share an id are one query
    with the terms of all; those without an id are left out.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").where("item_id is not null and text is not null")
    held = index.agg(F.count(F.lit(1)).alias("documents"), F.sum("n_terms").alias("length")).first()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0]
    index = index.where("doc_id is not null")
    found = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    batches = -(-size // BATCH_BYTES) if size and held["documents"] else 0
    for k in range(batches):
        batch = _read_batch(queries.where(F.pmod(F.xxhash64("item_id"), F.lit(batches)) == k), *held)
        if batch is None:
            continue
        _weigh(docs, batch)
        batch.least = np.zeros(len(batch.ids), np.int64)
        first = write_and_read(_highest_bounds(index, batch, OPENING * n).select("doc_id").distinct(),
                               run_folder(spark, "search-opening"))
        nth = top_n(_scored(docs, first, batch), "query", "score", "doc_id", n).where(F.col("rank") == n)
        for row in nth.collect():
            batch.least[row["query"]] = row["score"]
        rest = write_and_read(_within_reach(index, batch), run_folder(spark, "search-candidates"))
        best = top_n(_scored(docs, rest, batch), "query", "score", "doc_id", n)
        names = spark.createDataFrame(list(enumerate(batch.ids)), "query int, item_id bigint")
        found = found.unionByName(write_and_read(best.join(F.broadcast(names), "query").select(*found.columns),
                                                 run_folder(spark, "search-results")))
    return found


def ranked_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs = read_feed(spark, folder, "documents")
    index = write_and_read(index_documents(docs), run_folder(spark, "search-index"))
    return search(docs, index, read_feed(spark, folder, "benchmark"))
