"""Token counts of whole texts, kept in a digest cache.

The cache is a Parquet table with one count per content digest and tokenizer
version.  A run joins the digests of its texts to it, encodes each distinct
missing text once, and appends the new counts, so texts that come back are
never encoded again.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.vocabulary import PLAIN_WORD, in_byte_alphabet, tokenizer_path
from marquee.session import checkpoint_root, run_folder
from marquee.sources.sinks import write_and_read
from marquee.sources.tables import read_feed

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1_024
MEMO_PIECES = 400_000           # most pieces that one worker remembers
BROADCAST_DIGESTS = 200_000     # most missing digests (32 bytes each) that are broadcast
CACHE_SCHEMA = "digest binary, n_tokens bigint, tokenizer string"
# Between a character and a single space before the next one, a byte-level vocabulary
# always starts a new word, which takes the space along.
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
# A space inside or at the end of a run of white space, which may be one word.
_INNER_SPACE = re.compile(r" (?!\S)(?<=\s )")


def tokenizer_version(path: str) -> str:
    """Digest of the vocabulary file: another file, or another version of it, counts anew."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


class TokenCounter:
    """Counts tokens as the tokenizers library does, remembering the words seen."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._memo: dict[str, int] = {}

    def _count_piece(self, piece: str) -> int:
        if plain := PLAIN_WORD.fullmatch(piece):
            return sum(len(self._model.tokenize(in_byte_alphabet(w))) for w in plain.groups() if w)
        return len(self._tokenizer.encode(piece, add_special_tokens=False))

    def count(self, text: str) -> int:
        pieces = _WORD_START.split(text) if _INNER_SPACE.search(text) else _split_at_spaces(text)
        memo = self._memo
        fresh = {piece: self._count_piece(piece) for piece in set(pieces).difference(memo)}
        if len(memo) < MEMO_PIECES:
            memo.update(fresh)
        elif fresh:
            return sum(memo[p] if p in memo else fresh[p] for p in pieces)
        return sum(map(memo.__getitem__, pieces))


def _split_at_spaces(text: str) -> list[str]:
    """Faster cuts for a text without inner spaces: every space starts a piece."""
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    """One counter per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, cache_path: str, path: str | None = None) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` per document row, through the cache at ``cache_path``.

    Null texts are empty and have no tokens.  Strings of special tokens
    inside a text count as the library takes them by default.  The cache
    folder is made if it does not exist.
    """
    spark, path = docs.sparkSession, path or tokenizer_path(VOCABULARY)
    version = tokenizer_version(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "digest": batch.column(0),
                "n_tokens": pa.array([counter.count(t) for t in batch.column(1).to_pylist()], pa.int64())})

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    def cached() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    marks = write_and_read(texts.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), digest),
                           run_folder(spark, "text-digests"))
    missing = write_and_read(marks.select("digest").distinct().join(cached(), "digest", "left_anti"),
                             run_folder(spark, "missing-digests"))
    distinct = texts.select(digest, "text")
    if missing.count() <= BROADCAST_DIGESTS:    # known texts then stay where they are
        distinct = distinct.join(F.broadcast(missing), "digest", "left_semi").dropDuplicates(["digest"])
    else:                                       # copies are folded before the shuffle
        distinct = distinct.dropDuplicates(["digest"]).join(missing, "digest", "left_semi")
    (distinct.select("digest", "text").mapInArrow(run, "digest binary, n_tokens bigint")
     .withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_path))
    # Written, so that the last join is one of two plain scans: Spark then splits a hot text's digest.
    counts = write_and_read(cached().join(marks.select("digest").distinct(), "digest", "left_semi"),
                            run_folder(spark, "token-counts"))
    return marks.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the token limit.

    All runs share one cache in the shared work folder, so only new texts are encoded.
    """
    counts = count_tokens(read_feed(spark, folder, "documents"), f"{checkpoint_root(spark)}/token-cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
