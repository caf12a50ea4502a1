"""Request answering: micro-batches and restarts give the batch answer; JSON round-trips."""

from __future__ import annotations

import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.plans import queries as q
from marquee.plans.recommend import recommendations_json
from marquee.sources import Feeds
from marquee.streaming import requests as rq
from marquee.streaming.ratings import StreamPaths
from marquee.testing.compare import compare


def land_requests(requests, landing, parts, n_files=3):
    ordered = requests.withColumn(
        "_part", F.ntile(n_files).over(Window.orderBy("requested_at", "request_id")))
    for p in parts:
        out = f"{landing}/part{p}"
        ordered.where(F.col("_part") == p + 1).drop("_part").coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                os.rename(os.path.join(out, name), os.path.join(landing, f"requests_{p}.parquet"))


def test_micro_batches_and_restart_match_the_batch_answer(spark, small_dir, scratch):
    paths = StreamPaths(f"{scratch}/job")
    tables = q.serving_tables(spark, small_dir, f"{scratch}/static")
    requests = Feeds(spark, small_dir).rating_requests
    landing = f"{scratch}/landing"
    land_requests(requests, landing, [0, 1])
    stream = rq.requests_stream(spark, landing, "requests_*.parquet", max_files_per_trigger=1)
    rq.start_recommend_requests(stream, tables, paths).awaitTermination()
    land_requests(requests, landing, [2])
    stream = rq.requests_stream(spark, landing, "requests_*.parquet", max_files_per_trigger=1)
    query = rq.start_recommend_requests(stream, tables, paths)
    query.awaitTermination()
    assert query.exception() is None
    batch = q.recommend_all_query(spark, small_dir).toPandas()
    assert compare(rq.answers(spark, paths).toPandas(), batch) is None


def test_json_round_trip(spark, small_dir):
    bundle = q.recommend_all_query(spark, small_dir)
    requests = Feeds(spark, small_dir).rating_requests
    docs = {r.request_id: json.loads(r.json) for r in recommendations_json(bundle, requests).collect()}
    assert set(docs) == {r.request_id for r in requests.collect()}
    rows = {}
    for r in bundle.collect():
        rows.setdefault((r.request_id, r.list_no), []).append(r)
    for request_id, doc in docs.items():
        assert len(doc["data"]) == 3
        for list_no, items in enumerate(doc["data"]):
            want = sorted(rows.get((request_id, list_no), []), key=lambda r: r.position)
            assert [(e["movieid"], e["title"], e["genres"], e["rating"], e["director"], e["cast"])
                    for e in items] == \
                [(r.movie_id, r.title, list(r.genres), r.rating, r.director, list(r.cast_names))
                 for r in want]
