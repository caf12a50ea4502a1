"""Token ids and counts equal those of the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import bpe, token_counts
from marquee.llm.vocabulary import tokenizer_path

ODD = [None, "", "  ", " a  b   c\n\n d\t\te ", "it's we'LL don't'd '", "x<|endoftext|> y<|startoftext|>z <|ENDOFTEXT|>",
       "a\x1cb\x1d c\x85d\xa0e f", "É́é ΑΣ ΣΑΣ ﬁ İstanbul ẞ", "漢字かな 한글 ก็ 🤷🏽‍♀️", "a" * 5000, "1234567 12,5%% $$$a_b_c",
       "\x00\x01 z​"]


def random_texts(n):
    rng = random.Random(1)
    return ["".join(rng.choices(" \n\t'abstqxAÉé.,1²<|>endoftxrm\x1f\xa0漢ſK", k=rng.randint(0, 40))) for _ in range(n)]


def test_encoding_equals_the_library():
    path = tokenizer_path(bpe.VOCABULARY)
    own, library = bpe.ForcedBoundaryEncoder(path), Tokenizer.from_file(path)
    for text in ODD + random_texts(3000):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_fragments_join_to_the_word():
    own = bpe.ForcedBoundaryEncoder(tokenizer_path(bpe.VOCABULARY))
    cut = own.fragments("qxzqjxhello")
    assert "".join(cut) == "qxzqjxhello" and len(cut) > 1


def test_counting_equals_the_library_even_with_a_full_memo(monkeypatch):
    path = tokenizer_path(token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    monkeypatch.setattr(token_counts, "MEMO_PIECES", 50)
    own = token_counts.TokenCounter(path)
    for text in ODD[1:] + random_texts(3000):
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_runs_of_mixed_white_space_stay_whole():
    path = tokenizer_path(token_counts.VOCABULARY)
    own, library = token_counts.TokenCounter(path), Tokenizer.from_file(path)
    rng = random.Random(2)
    runs = [" \xa0" * n + end for n in range(1, 9) for end in ("", " ")]
    runs += ["".join(rng.choices(" \xa0\n\t\r\u3000", k=rng.randint(1, 12))) for _ in range(2000)]
    for run in runs:
        for text in (f"a{run}b", f"a{run}", f"{run}b c"):
            assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_documents_and_cache(spark, make_docs, scratch):
    docs = make_docs(*ODD, "again", "again")
    rows = {r.doc_id: r for r in bpe.encode_documents(docs).collect()}
    assert len(rows) == len(ODD) + 2 and rows[0].n_tokens == 0
    for r in rows.values():
        assert r.ids_sha256 == hashlib.sha256(np.array(r.token_ids, "<u4").tobytes()).hexdigest()

    cache = f"{scratch}/cache"
    first = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, cache).collect()}
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len(ODD)     # null and "" are one text
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, cache).collect()} == first
    assert spark.read.parquet(cache).count() == len(ODD)                                 # nothing encoded again
    token_counts.count_tokens(make_docs("new text", "again"), cache)
    assert spark.read.parquet(cache).count() == len(ODD) + 1
    assert token_counts.count_tokens(docs.where("false"), cache).count() == 0


@pytest.mark.parametrize("limit", [0, 10**6])
def test_both_ways_to_find_missing_texts(make_docs, scratch, monkeypatch, limit):
    monkeypatch.setattr(token_counts, "BROADCAST_DIGESTS", limit)
    rows = token_counts.count_tokens(make_docs("one two", "one two", None), f"{scratch}/cache").collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == [(0, 7, 2), (1, 7, 2), (2, 0, 0)]
