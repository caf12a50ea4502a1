"""URL filter: hand-written rules first, gradient-boosted trees for the rest.

A rule names a host, which stands for its subdomains too, and the beginning of
a path.  Of the rules that fit an address the longest decides.  The addresses
on which a rule decides are the labelled ones: trees learn from how they are
written (length, depth, digits, entropy, parameters, and how often addresses
with the same host suffix or first folder are blocked) and judge all others.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.samples import drawn
from marquee.session import run_folder
from marquee.sources.sinks import write_and_read
from marquee.sources.tables import read_feed

ALLOW, BLOCK = "allow", "block"
SAMPLE_ROWS = 20_000    # most labelled addresses that a fit reads
TREES, DEPTH = 20, 4
PRIOR = 10              # addresses of the average kind added to the count of every suffix and folder
SEED = 5

# Host, path and verdict of each rule.
RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
         ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]

MEASURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digits", "entropy",
            "parameters", "suffix_blocked", "folder_blocked"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    part = lambda k: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def deciding_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits (the longer host, if several), else null."""
    fitting = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                      F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
               for name, start, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0])))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def measured(urls: DataFrame) -> DataFrame:
    """Add what the trees look at, but for the shares blocked, to rows with ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    # Sum of n log n over the characters, each n times in the address.
    spread = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total + F.when(
        c != "", (size - F.length(F.replace(url, c, F.lit("")))) * F.log2(size - F.length(F.replace(url, c, F.lit("")))))
        .otherwise(0.0))
    return urls.select(
        "*", size.cast("double").alias("url_length"), F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"), count(F.col("host"), r"\.").alias("host_depth"),
        count(F.col("path"), "/").alias("path_depth"), (count(url, "[0-9]") / F.greatest(size, F.lit(1))).alias("digits"),
        F.when(size > 0, F.log2(size) - spread / size).otherwise(0.0).alias("entropy"),
        count(F.regexp_extract(url, r"(?s)\?(.*)", 1), "[^&#=]+=").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"), F.regexp_extract("path", "^/([^/]*)/", 1).alias("folder"))


@dataclass(frozen=True)
class UrlModel:
    """Trees with the shares they were fitted on; without trees every address gets ``usual``."""

    trees: GBTClassificationModel | None
    usual: str
    average: float = 0.0
    suffixes: DataFrame | None = None
    folders: DataFrame | None = None

    def _vectors(self, rows: DataFrame) -> DataFrame:
        """Add the shares blocked, from tables that hold at most a row per address of the sample."""
        for table, key in ((self.suffixes, "suffix"), (self.folders, "folder")):
            rows = rows.join(F.broadcast(table), key, "left").fillna(self.average, [f"{key}_blocked"])
        return VectorAssembler(inputCols=MEASURES, outputCol="features").transform(rows)

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``learnt``, the verdict of the trees, to rows with ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls.withColumn("learnt", F.lit(self.usual))
        return (self.trees.transform(self._vectors(measured(urls)))
                .select(*urls.columns, F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW).alias("learnt")))


def train_urls(labelled: DataFrame, max_rows: int = SAMPLE_ROWS) -> UrlModel:
    """Fit trees on at most about ``max_rows`` distinct addresses ``(url, host, path, verdict)``.

    With one verdict only, that is what every address gets; without any
    labelled address all are allowed.
    """
    spark = labelled.sparkSession
    known = labelled.where("url is not null").groupBy("url", "host", "path").agg(
        F.max((F.col("verdict") == BLOCK).cast("double")).alias("label"))
    rows = write_and_read(measured(drawn(write_and_read(known, run_folder(spark, "labelled-urls")), "url", max_rows)),
                          run_folder(spark, "url-sample"))
    kinds = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("blocked")).first()
    if not kinds["n"] or kinds["blocked"] in (0.0, 1.0):
        return UrlModel(None, BLOCK if kinds["blocked"] else ALLOW)

    def shares(key: str) -> DataFrame:
        found = rows.groupBy(key).agg(((F.sum("label") + PRIOR * kinds["blocked"]) / (F.count(F.lit(1)) + PRIOR))
                                      .alias(f"{key}_blocked"))
        return write_and_read(found, run_folder(spark, f"{key}-shares"))

    model = UrlModel(None, ALLOW, kinds["blocked"], shares("suffix"), shares("folder"))
    # One ordered partition: the sample is small, and the fit does not depend on scheduling.
    sample = model._vectors(rows).select("url", "label", "features").repartition(1).sortWithinPartitions("url")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(sample)
    return UrlModel(trees, ALLOW, model.average, model.suffixes, model.folders)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None,
                max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rule`` is null where no rule fits; the trees then decide.  Null and
    malformed addresses have an empty host and path and are judged like any
    other; repeated rows repeat their result.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("decided", deciding_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    model = train_urls(urls.where("decided is not null").select("url", "host", "path", "decided.verdict"), max_rows)
    return model.judge(urls).select("page_id", "host", "path", F.col("decided.rule").alias("rule"),
                                    F.coalesce("decided.verdict", "learnt").alias("verdict"))


def url_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every page."""
    return filter_urls(read_feed(spark, folder, "pages"))
