"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

A merge can only join two neighbouring bytes that stand side by side inside
some vocabulary token.  Wherever a pair occurs in no token, the text can be
cut: the pieces are encoded on their own and their ids concatenated, and the
result is the encoding of the whole text.  White space occurs in no token of
the vocabularies served here, so every gap between words is such a cut, and
most pieces have been seen before and come from a memo.

Serves vocabularies that mark word ends and drop white space.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from marquee.llm.vocabulary import PLAIN_WORD, in_byte_alphabet, tokenizer_path
from marquee.sources.tables import read_feed

VOCABULARY = "word_bpe_49k.json"
MEMO_PIECES = 200_000       # most pieces that one worker remembers
# Control characters that Python's split() takes for white space and Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")


class ForcedBoundaryEncoder:
    """Encodes and decodes as the vocabulary's own library does, without special tokens added."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self._end = model["end_of_word_suffix"]
        if not self._end:
            raise ValueError("the vocabulary does not mark word ends")
        self._whole = Tokenizer.from_file(path)
        self._whole.no_truncation()
        self._whole.no_padding()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._final = BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=self._end)
        self._inner = BPE(vocab=model["vocab"], merges=merges)
        self._joined = {token[i:i + 2] for token in (t.removesuffix(self._end) for t in model["vocab"])
                        for i in range(len(token) - 1)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._special_ids = special
        self.tokens = {i: t for t, i in (model["vocab"] | special).items()}
        self._memo: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """Cut one word (in the vocabulary's byte alphabet) at every forced boundary."""
        joined = self._joined
        cuts = [i for i, pair in enumerate(map(str.__add__, word, word[1:]), 1) if pair not in joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def _word_ids(self, word: str) -> list[int]:
        *inner, last = self.fragments(word)
        ids = [t.id for fragment in inner for t in self._inner.tokenize(fragment)]
        return ids + [t.id for t in self._final.tokenize(last)]

    def _piece_ids(self, piece: str) -> list[int]:
        """Ids of a piece of text without white space."""
        if plain := PLAIN_WORD.fullmatch(piece):
            return [i for w in plain.groups() if w for i in self._word_ids(in_byte_alphabet(w.lower()))]
        ids: list[int] = []
        for part in self._special.split(piece) if self._special else [piece]:
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            elif part:
                clean = self._whole.normalizer.normalize_str(part)
                for word, _ in self._whole.pre_tokenizer.pre_tokenize_str(clean):
                    ids += self._word_ids(word)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        text = text or ""
        if any(c in text for c in _SEPARATORS):
            pieces = [p for p in _SPACES.split(text) if p]
        else:
            pieces = text.split()
        memo = self._memo
        fresh = {piece: array("I", self._piece_ids(piece)).tobytes() for piece in set(pieces).difference(memo)}
        if len(memo) < MEMO_PIECES:
            memo.update(fresh)
        elif fresh:
            return b"".join([memo[p] if p in memo else fresh[p] for p in pieces])
        return b"".join(map(memo.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The decoded text: this kind of vocabulary has no decoder, so tokens are spaced out."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> ForcedBoundaryEncoder:
    """One encoder per Python worker."""
    return ForcedBoundaryEncoder(path)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, token_ids, n_tokens, ids_sha256, decoded_sha256)`` per document row.

    ``token_ids`` are the ids of the whole text, ``ids_sha256`` the digest of
    their little-endian 32-bit form and ``decoded_sha256`` that of the text
    they decode to.  Null texts are empty and give no tokens.
    """
    path = path or tokenizer_path(VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sha = _encoder(path), hashlib.sha256
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                ids = [encoder.encode(t) for t in part.column(1).to_pylist()]
                counts = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends), values),
                    pa.array(counts), pa.array([sha(i).hexdigest() for i in ids]),
                    pa.array([sha(encoder.decode(i).encode()).hexdigest() for i in ids])],
                    names=["doc_id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, token_ids array<int>, n_tokens bigint, ids_sha256 string, "
             "decoded_sha256 string")


def encode_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return (encode_documents(read_feed(spark, folder, "documents"))
            .select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"))
