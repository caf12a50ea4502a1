"""Session settings and the shared work folder.

Jobs that cut lineage, save models or keep streaming progress write below
the folder the cluster names in ``spark.checkpoint.dir``: it is shared by
all executors, so the files survive the loss of any one machine.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the package relies on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.  In
    local mode (one machine, so any folder is shared by every executor) a
    fresh temporary folder is used when neither is set; on a cluster the
    setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared work folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{checkpoint_root(spark)}/runs/{job}/{uuid.uuid4().hex}"


def reliable(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The rows are cached first, so computing them (for the count that makes
    the checkpoint eager) and writing them to the checkpoint folder happen
    in one pass instead of two.
    """
    from pyspark import StorageLevel
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


# What the job at hand has cached; None outside of any job.
_HELD: ContextVar[list | None] = ContextVar("held", default=None)


@contextmanager
def job_caches() -> Iterator[None]:
    """Free on leaving what :func:`reuse` and :func:`held` cached inside.

    Write results before leaving: what is computed later finds the caches
    gone and starts from the input again.  Jobs may nest and run side by side;
    each frees its own caches only.  Also serves as a decorator.
    """
    held: list = []
    outer = _HELD.set(held)
    try:
        yield
    finally:
        _HELD.reset(outer)
        for cached in reversed(held):
            cached.unpersist()


def held(cached):
    """Leave a cached DataFrame or a broadcast to the job at hand, which frees it when it ends."""
    job = _HELD.get()
    if job is not None:
        job.append(cached)
    return cached


def reuse(df):
    """Cache ``df`` for several uses within one job (recomputed from lineage if a block is lost)."""
    from pyspark import StorageLevel
    return held(df.persist(StorageLevel.MEMORY_AND_DISK))


def side_by_side(*tasks: Callable[[], object]) -> list:
    """Run independent parts of a job at the same time, so that their Spark jobs overlap."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        running = [pool.submit(copy_context().run, task) for task in tasks]
        return [part.result() for part in running]


def saved(make: Callable[[], DataFrame], name: str, spark: SparkSession) -> DataFrame:
    """The table that ``make`` describes, written to the shared work folder; its caches are freed.

    What builds on it reads a plain table and does not repeat its plan.
    """
    from marquee.sources.sinks import write_and_read
    with job_caches():
        return write_and_read(make(), run_folder(spark, name))


def saves_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a query ``(spark, folder)`` a job that returns its result as a written table."""
    @functools.wraps(query)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return saved(lambda: query(spark, folder), query.__name__.removesuffix("_query"), spark)

    return run
