"""Fixity audit of web archives (WARC) by Merkle trees.

Each record of an archive is hashed; ordered ranges of the archive are hashed
over their records, then ranges of ranges, up to one root per archive.  Two
replicas are compared root first, and only ranges whose hashes differ are
opened, down to the damaged records.

A lost or shortened record shifts all later ones, so ranges do not end at fixed
offsets.  They end at records whose hash meets a condition, rarer from level to
level.  Both replicas then cut alike but for the ranges around the damage, and
a range is known by the record that it follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import run_folder
from marquee.sources.sinks import write_and_read

ARCHIVE_BYTES = 64 << 20    # size that archives are filled to (about)
FANOUT = 16                 # records of a lowest range, and ranges below one node, on average
LEVELS = 5                  # the top one is the root, a whole archive


def warc_records(pages: DataFrame) -> DataFrame:
    """``(record_id, record)``: each page as a WARC/1.1 response record.

    The payload digest is the SHA-256 of the page.  Null pages are empty and
    null addresses blank.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(html).cast("string"), F.lit("\r\n\r\n"), html)
    return (pages.select("page_id", url.alias("url"), http.alias("http"), F.sha2(html, 256).alias("digest"))
            .select(F.col("page_id").alias("record_id"), F.concat(
                F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
                F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                F.lit(">\r\nWARC-Target-URI: "), F.col("url"),
                F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
                F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
                F.octet_length("http").cast("string"), F.lit("\r\n\r\n"), F.col("http"),
                F.lit("\r\n\r\n")).alias("record")))


def hash_records(records: DataFrame) -> DataFrame:
    """``(record_id, length, digest)``: all that the audit needs to move."""
    return records.select("record_id", F.octet_length("record").cast("bigint").alias("length"),
                          F.sha2("record", 256).alias("digest"))


def archive_count(hashes: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """How many archives a collection fills; all its replicas must be laid out over as many."""
    return -(-(hashes.agg(F.sum("length")).first()[0] or 0) // archive_bytes) or 1


def lay_out(hashes: DataFrame, archives: int) -> DataFrame:
    """Add ``archive`` and ``offset``: where each record lies.

    Records are dealt to archives by a hash of their id and lie in id order.
    """
    before = (Window.partitionBy("archive").orderBy("record_id", "digest")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (hashes.withColumn("archive", F.pmod(F.xxhash64("record_id"), F.lit(archives)))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))


def in_ranges(records: DataFrame) -> DataFrame:
    """Add ``ranges``, for each level below the root the record that its range follows (empty at the start)."""
    before = Window.partitionBy("archive").orderBy("offset", "record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    draw = F.xxhash64("record_id", "digest")
    ends = [F.when(F.pmod(draw, F.lit(FANOUT ** (k + 1))) == 0, F.coalesce(F.col("record_id").cast("string"), F.lit("")))
            for k in range(LEVELS - 1)]
    return records.withColumn("ranges", F.array(*[F.coalesce(F.last(end, ignorenulls=True).over(before), F.lit(""))
                                                  for end in ends], F.lit("")))


def merkle_tree(ranged: DataFrame) -> DataFrame:
    """``(level, archive, node, above, digest)`` over records of :func:`in_ranges`, level 0 lowest.

    ``above`` is the node's parent.  Records that repeat count as one with its number of copies.
    """
    def nodes(rows: DataFrame, level: int, *parts: str) -> DataFrame:
        held = F.array_sort(F.collect_list(F.struct("at", *parts)))
        return (rows.groupBy("archive", F.col("ranges")[level].alias("node"))
                .agg(F.first("ranges").alias("ranges"), F.min("at").alias("at"),
                     F.sha2(F.to_json(F.transform(held, lambda r: F.struct(*[r[p] for p in parts]))), 256).alias("digest")))

    single = ranged.groupBy("archive", "ranges", "record_id", "digest").agg(
        F.min("offset").alias("at"), F.count(F.lit(1)).alias("copies"))
    # Written, as every level above is made from it.
    levels = [write_and_read(nodes(single, 0, "record_id", "digest", "copies"), run_folder(ranged.sparkSession, "merkle-leaves"))]
    for level in range(1, LEVELS):
        levels.append(nodes(levels[-1], level, "digest"))
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(k).alias("level"), "archive", "node", F.col("ranges")[min(k + 1, LEVELS - 1)].alias("above"), "digest")
        for k, rows in enumerate(levels)])


def opened_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records of the lowest ranges that differ: ``(record_id, digest, at, own)``, ``own`` for the first replica.

    All others are known to be equal without looking at them.
    """
    spark = first.sparkSession
    first, second = (write_and_read(in_ranges(side), run_folder(spark, "ranged-records")) for side in (first, second))
    trees = [write_and_read(merkle_tree(side), run_folder(spark, "merkle-tree")) for side in (first, second)]
    suspects = None
    for level in reversed(range(LEVELS)):
        a, b = (tree.where(F.col("level") == level) for tree in trees)
        if suspects is not None:
            parent = suspects.select("archive", F.col("node").alias("above"))
            a, b = (side.join(parent, ["archive", "above"], "left_semi") for side in (a, b))
        a, b = a.select("archive", "node", "digest"), b.select("archive", "node", F.col("digest").alias("other"))
        suspects = write_and_read(a.join(b, ["archive", "node"], "full")
                                  .where(~F.col("digest").eqNullSafe(F.col("other"))).select("archive", "node"),
                                  run_folder(spark, "suspect-ranges"))
    a, b = (side.withColumn("node", F.col("ranges")[0]).join(suspects, ["archive", "node"], "left_semi")
            .select("record_id", "digest", F.struct("archive", "offset").alias("at"), F.lit(own).alias("own"))
            for side, own in ((first, True), (second, False)))
    return a.unionByName(b)


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas of placed record hashes.

    Inputs have ``(archive, offset, length, record_id, digest)``.  Returns
    ``(archive, offset, record_id, status)``; ``status`` is ``changed``,
    ``missing`` (only the first replica has it) or ``extra``.  The place is
    that in the first replica, for extra records that in the second.  Records
    that only moved are intact.  Two empty or equal replicas give no rows.
    """
    def numbered(rows: DataFrame, *key: str) -> DataFrame:
        """Number the copies of a key on each side, so that they pair up one to one."""
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy("own", *key).orderBy("at")))

    alone = (numbered(opened_records(first, second).repartition("record_id"), "record_id", "digest")
             .groupBy("record_id", "digest", "copy")
             .agg(F.count(F.lit(1)).alias("sides"), F.min("at").alias("at"), F.min("own").alias("own"))
             .where("sides = 1").select("record_id", "at", "own"))
    pairs = (numbered(alone, "record_id").groupBy("record_id", "copy")
             .agg(F.min(F.when(F.col("own"), F.col("at"))).alias("here"),
                  F.min(F.when(~F.col("own"), F.col("at"))).alias("there"))
             .withColumn("at", F.coalesce("here", "there")))
    return pairs.select("at.archive", "at.offset", "record_id",
                        F.when(F.col("there").isNull(), "missing").when(F.col("here").isNull(), "extra")
                        .otherwise("changed").alias("status"))
