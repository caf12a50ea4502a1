"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

A fingerprint has 64 bits.  Two fingerprints within three bits of each other
differ in at most one bit of one of their 32-bit halves, so each half is
searched with threshold one.  The anchors of a half are the words of a
covering code of radius one: a perfect Hamming code on 31 bits times the free
32nd bit.  A fingerprint lives at the anchor nearest to its half and visits
the other anchors within radius plus threshold (two bits); fingerprints are
compared only where one lives and the other lives or visits.  No link is
missed, and each of the 2^27 anchors of a half stays small however many
documents there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import component_labels, spanning_links
from marquee.llm.joins import broadcast_if_small
from marquee.session import run_folder
from marquee.sources.sinks import write_and_read
from marquee.sources.tables import read_feed

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3          # the two-halves argument above holds for up to three bits
_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_CODE_BITS = 31
_TOP = 1 << _CODE_BITS
# Mask k selects the code positions whose number has bit k set; the parities
# under the five masks spell the number of the position to flip (0: none).
_CHECKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]
_FLIP = [0] + [1 << (p - 1) for p in range(1, 32)]
# Bits to flip to reach each visited anchor, by that number.
_VISITS = [[_FLIP[i] ^ _FLIP[i ^ s] for i in range(1, 32) if i < i ^ s and s and i != s]
           + [_FLIP[s] ^ _TOP] for s in range(32)]


def fingerprint(text: str | None, words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The unsigned 64-bit SimHash of a whole text; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_TO_LOWER).split()
    if not tokens:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.array([digest(b" ".join(s), seed) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):     # a very long text in bounded memory
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> DataFrame:
    """``(doc_id, bits)``: one row per document row, the fingerprint as a signed bigint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, words, seed) for t in batch.column(1).to_pylist()],
                            dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(bits.view(np.int64))],
                names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, bits bigint")


def _places(half: Column) -> tuple[Column, Column]:
    """The home anchor of a 32-bit half and the anchors that it visits."""
    number = sum(((F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
                  for k, mask in enumerate(_CHECKS)), F.lit(0)).cast("int") + 1
    flips = F.array(*(F.lit(v).cast("bigint") for v in _FLIP))
    visits = F.array(*(F.array(*(F.lit(v).cast("bigint") for v in row)) for row in _VISITS))
    return (half.bitwiseXOR(F.element_at(flips, number)),
            F.transform(F.element_at(visits, number), lambda flip: half.bitwiseXOR(flip)))


def near_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` for distinct fingerprints ``(bits, first_id)`` within ``max_bits`` bits.

    Of two neighbouring homes only the fingerprint with the larger one
    visits, which halves the replicas without losing a pair.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    low_half = F.lit((1 << 32) - 1)
    halves = classes.select("bits", "first_id", F.explode(F.array(
        F.struct(F.lit(0).cast("bigint").alias("side"), F.col("bits").bitwiseAND(low_half).alias("half")),
        F.struct(F.lit(1 << 32).alias("side"), F.shiftrightunsigned("bits", 32).alias("half")),
    )).alias("h")).select("bits", "first_id", "h.side", "h.half")
    home, visits = _places(F.col("half"))
    placed = halves.select("bits", "first_id", "side", home.alias("own"), visits.alias("visits"))
    lives = placed.select((F.col("side") + F.col("own")).alias("anchor"), "bits", "first_id")
    calls = (placed.select("bits", "first_id", "side", "own", F.explode(F.concat(
                 F.array("own"), F.filter("visits", lambda at: at < F.col("own")))).alias("at"))
             .select((F.col("side") + F.col("at")).alias("anchor"),
                     (F.col("side") + F.col("own")).alias("home"),
                     F.col("bits").alias("bits2"), F.col("first_id").alias("id2")))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("bits2"))) <= max_bits
    once = (F.col("home") != F.col("anchor")) | (F.col("bits") < F.col("bits2"))
    return (lives.join(calls, "anchor").where(near & once)
            .select(F.col("first_id").alias("src"), F.col("id2").alias("dst")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    seed: int = HASH_SEED) -> DataFrame:
    """``(doc_id, bits, component_id)``: each document with the smallest id it is linked to.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits, and components are the transitive closure.  Copies share one
    fingerprint and are folded into one row before the search, so a text that
    makes up much of the corpus costs no more than any other.  Null and empty
    texts have fingerprint 0 and link like any other; repeated rows give
    repeated results; a row without an id gets the component of its
    fingerprint (null if no row of it has an id) and joins no others.
    """
    spark = docs.sparkSession
    marks = write_and_read(fingerprints(docs, words, seed), run_folder(spark, "fingerprints"))
    classes = write_and_read(marks.groupBy("bits").agg(F.min("doc_id").alias("first_id")),
                             run_folder(spark, "fingerprint-classes"))
    labels = component_labels(spanning_links(near_links(classes.where("first_id is not null"), max_bits)))
    # Written, so that the last join is one of two plain scans: Spark then splits a hot fingerprint.
    named = write_and_read(classes.join(labels, F.col("first_id") == F.col("node"), "left")
                           .select("bits", F.coalesce("component", "first_id").alias("component_id")),
                           run_folder(spark, "fingerprint-groups"))
    return marks.join(named, "bits").select("doc_id", "bits", "component_id")


def _signed_fingerprint(words: int) -> Callable[[Column], Column]:
    """The fingerprint of a text column as a signed bigint."""
    return F.udf(lambda text: (fingerprint(text, words) ^ 1 << 63) - (1 << 63), "bigint")


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row, the one with the smallest id, of each near-duplicate group.

    Groups are those of texts: different texts that share an id stay apart,
    and a row goes only if another row of its own group stays.  Rows without
    an id are kept.
    """
    spark = docs.sparkSession
    marks = write_and_read(fingerprints(docs.where("doc_id is not null"), words), run_folder(spark, "fingerprints"))
    classes = write_and_read(marks.groupBy("bits").agg(F.min("doc_id").alias("first_id")),
                             run_folder(spark, "fingerprint-classes"))
    # Fingerprints are the nodes here, as ids would tie the different texts of an id together.
    nodes = classes.select("bits", F.col("bits").alias("first_id"))
    labels = component_labels(spanning_links(near_links(nodes, max_bits)))
    best = write_and_read(classes.join(labels, F.col("bits") == F.col("node"), "left")
                          .groupBy(F.coalesce("component", "bits").alias("group"))
                          .agg(F.min(F.struct("first_id", "bits")).alias("best"))
                          .select(F.col("best.first_id").alias("doc_id"), "best.bits"),
                          run_folder(spark, "near-duplicates"))
    ids = write_and_read(marks.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))
                         .join(best.select("doc_id", F.lit(True).alias("stays")).distinct(), "doc_id", "left")
                         .where("copies > 1 or stays is null"), run_folder(spark, "near-duplicate-ids"))
    kept = docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
    repeated = ids.where("copies > 1 and stays").select("doc_id")
    if repeated.isEmpty():
        return kept
    # Only where an id has several rows does it take the fingerprint to tell which of them stay.
    rows = (docs.join(repeated, "doc_id", "left_semi")
            .select("doc_id", _signed_fingerprint(words)("text").alias("bits"), F.struct(*docs.columns).alias("doc")))
    return kept.union(rows.join(best, ["doc_id", "bits"], "left_semi").dropDuplicates(["doc_id", "bits"])
                      .select("doc.*"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_feed(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        "component_id")
