"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import reliable

_LINKS = "src bigint, dst bigint"


def spanning_links(links: DataFrame) -> DataFrame:
    """Reduce each partition's links to a spanning forest before they are shuffled.

    A group of n mutually linked nodes has about n²/2 links; n - 1 of them
    connect it.  Memory per task is one dictionary entry per node seen.
    """
    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            top = node
            while (up := parent.get(top, top)) != top:
                top = up
            while (up := parent.get(node, node)) != top:
                parent[node] = top
                node = up
            return top

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x, y = root(a), root(b)
                if x != y:
                    parent[max(x, y)] = min(x, y)
        nodes = list(parent)
        yield pa.RecordBatch.from_pydict(
            {"src": pa.array(nodes, pa.int64()),
             "dst": pa.array([root(n) for n in nodes], pa.int64())})

    return links.select("src", "dst").mapInArrow(forest, _LINKS)


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``(node, other, low)``: every pair with the smallest node of its neighbourhood.

    The minimum is a partial aggregation joined back on the node, so a node
    with very many neighbours is split by the adaptive skew join instead of
    being gathered in one window.
    """
    low = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return (pairs.join(low, "node")
            .select("node", "other", F.least("node", "low").alias("low")))


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    Links ``(src, dst)`` may repeat and point either way; links with a null
    end or from a node to itself are ignored, and an empty table gives an
    empty result.  Each pass attaches all larger neighbours, then all smaller
    ones, to the smallest node around (large star, small star), until the
    links form one star per component.  Every pass is checkpointed to the
    shared folder, which cuts the lineage and survives lost executors.
    """
    links = (links.where("src <> dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")))
    links = reliable(spanning_links(links).where("src <> dst").distinct())
    before = None
    while True:
        both = links.select(F.col("src").alias("node"), F.col("dst").alias("other")).union(
            links.select("dst", "src"))
        large = (_with_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        small = _with_smallest(large)
        links = reliable(small.select(F.col("node").alias("src"), F.col("low").alias("dst"))
                         .union(small.select("other", "low"))
                         .where("src <> dst").distinct())
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if after == before:
            return (links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
                    .union(links.select("dst", "dst").distinct()))
        before = after
