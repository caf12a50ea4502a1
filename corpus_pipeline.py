"""From raw documents to token ids: screen, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before kept and ``folder`` holds the other input tables, and returns a
DataFrame.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import encode_documents
from marquee.llm.decontaminate import without_contaminated
from marquee.llm.quality import KEEP_AT, train_quality
from marquee.llm.simhash import keep_one_per_group
from marquee.llm.toxicity import REJECT_AT, train_severity
from marquee.session import run_folder
from marquee.sources.sinks import write_and_read
from marquee.sources.tables import read_feed


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose expected severity stays below the rejection level."""
    model = train_severity(read_feed(spark, folder, "documents"), read_feed(spark, folder, "labels"))
    return docs.where(model.column(F.col("text")) < REJECT_AT)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model takes for good ones."""
    model = train_quality(read_feed(spark, folder, "documents"), read_feed(spark, folder, "labels"))
    return docs.where(model.column(F.col("text")) >= KEEP_AT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return without_contaminated(docs, read_feed(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left, with digests of the ids and the decoded text."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    docs = read_feed(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), run_folder(spark, name.replace(" ", "-")))
    return docs
