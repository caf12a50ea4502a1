"""Benchmark decontamination: test items contained in documents.

Containment is the share of an item's distinct five-word shingles that a
document holds; an item of fewer words has one shingle, itself.  The search is
by MinHash sketches, partitioned by size: an item with m shingles can only be
contained at threshold t if at most ``m - ceil(t m)`` of them are missing, so
at least one of its ``m - ceil(t m) + 1`` smallest shingle hashes is among
those of the document.  These hashes are the item's sketch, and its length
follows the item's size, not the document's: a short item is found inside a
text of any length and none is missed.  The documents that meet an item in a
sketch hash are then compared with the items shingle by shingle.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.joins import broadcast_if_small
from marquee.session import run_folder
from marquee.sources.sinks import write_and_read
from marquee.sources.tables import read_feed

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Scripts that do not put spaces between words.
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def text_words(text: Column) -> Column:
    """Lower-case words of a text: runs of letters, marks and digits.

    In scripts without spaces between words every character is a word.
    """
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"([{_UNSPACED}])", " $1 ")
    return F.array_remove(F.split(apart, r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles(words: Column, size: int = SHINGLE_WORDS, hashed: bool = False) -> Column:
    """All runs of ``size`` words (null for a shorter text), as 64-bit hashes or as text."""
    def at(_: Column, i: Column) -> Column:
        run = [F.get(words, i + k) for k in range(size)]
        return F.xxhash64(*run) if hashed else F.concat_ws(" ", *run)

    count = F.size(words) - (size - 1)
    return F.when(count > 0, F.transform(F.slice(words, 1, F.greatest(count, F.lit(0))), at))


def item_shingles(words: Column, size: int = SHINGLE_WORDS, hashed: bool = False) -> Column:
    """The distinct shingles of an item's words: of ``size`` words, or the whole shorter item."""
    own = F.when(F.size(words) >= size, shingles(words, size, hashed))
    for n in range(1, size):
        own = own.when(F.size(words) == n, shingles(words, n, hashed))
    return F.array_distinct(own)


def item_sketches(items: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(item_id, n_words, hash)``: the MinHash sketch of each item and the length of its shingles."""
    hashes = (items.select("item_id", text_words(F.col("text")).alias("words")).where("size(words) > 0")
              .select("item_id", F.least(F.size("words"), F.lit(size)).alias("n_words"),
                      F.array_sort(item_shingles(F.col("words"), size, True)).alias("hashes")))
    needed = F.ceil(F.size("hashes") * F.lit(threshold)).cast("int")
    return hashes.select("item_id", "n_words", F.explode(F.slice("hashes", 1, F.size("hashes") - needed + 1)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                    size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item contained in a document.

    Null texts are empty.  An item without any word is never found, one of a
    single word wherever that word stands; rows without an id are left out.
    Items that share an id or repeat are judged as the best of them; repeated
    documents give one row.  Texts are compared in lower case and without
    punctuation.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("item_id is not null").distinct()
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = write_and_read(item_sketches(items, threshold, size), run_folder(spark, "item-sketches"))
    highest = sketches.agg(F.max("hash")).first()[0]
    if highest is None:
        return spark.createDataFrame([], "doc_id bigint, item_id bigint, containment double")
    # Usually the one size; shorter runs are needed only if there are items as short.
    lengths = sorted(r["n_words"] for r in sketches.select("n_words").distinct().collect())

    def runs(words: Column, hashed: bool = False) -> Column:
        none = F.array().cast("array<bigint>" if hashed else "array<string>")
        return F.concat(*[F.coalesce(shingles(words, n, hashed), none) for n in lengths])

    # One pass over the texts: their hashes up to the highest sketch hash meet the sketches.
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    hashes = words.select("doc_id", F.explode(F.filter(runs(F.col("words"), True), lambda h: h <= highest)).alias("hash"))
    candidates = write_and_read(hashes.join(broadcast_if_small(sketches.select("hash").distinct()), "hash", "left_semi")
                                .select("doc_id").distinct(), run_folder(spark, "contained-candidates"))

    # Exact check: every shingle that a candidate shares with an item is one row, counted per pair.
    wanted = write_and_read(
        items.select("item_id", F.xxhash64("text").alias("item"), item_shingles(text_words(F.col("text")), size).alias("own"))
        .select("item_id", "item", F.size("own").alias("n"), F.explode("own").alias("shingle")), run_folder(spark, "wanted-shingles"))
    held = (docs.join(broadcast_if_small(candidates), "doc_id", "left_semi")
            .select("doc_id", F.xxhash64("text").alias("doc"), text_words(F.col("text")).alias("words"))
            .select("doc_id", "doc", F.explode(F.array_distinct(runs(F.col("words")))).alias("shingle")))
    return (held.join(broadcast_if_small(wanted), "shingle")
            .groupBy("doc_id", "doc", "item_id", "item", "n").agg(F.countDistinct("shingle").alias("shared"))
            .select("doc_id", "item_id", (F.col("shared") / F.col("n")).alias("containment"))
            .where(F.col("containment") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a test item; rows without an id stay."""
    found = write_and_read(contained_items(docs, items).select("doc_id").distinct(),
                           run_folder(docs.sparkSession, "contaminated"))
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti").select(*docs.columns)


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return contained_items(read_feed(spark, folder, "documents"), read_feed(spark, folder, "benchmark"))
