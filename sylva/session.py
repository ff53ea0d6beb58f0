"""Where jobs keep their own files: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder that every
executor and the driver can reach; jobs cut lineage with tables written there
(:func:`stored`) and derive folders for model versions, stream checkpoints and
sinks from it.  Only a local-mode session without the setting gets a fresh folder
of its own; a cluster session without it is an error.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

#: Folders written by ``stored`` in the current ``passing_tables`` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, configured on the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sylva jobs")
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    return ensure_checkpoint_dir(spark).rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Later steps start from files that every executor can reach.  Unlike
    ``checkpoint()``, which carries the size estimate of the old plan along,
    this gives the optimizer the real size, so estimates do not multiply from
    one join to the next.
    """
    folder = fresh_folder(df.sparkSession, name)
    passing = _passing.get()
    if passing is not None:
        passing.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def side_by_side(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions at the same time; returns when all are done.

    Small jobs are mostly planning, which then overlaps.  The first failure is
    raised after the others have ended.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]
    for action in running:
        action.result()


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` writes inside this block at its end.

    An endless stream would otherwise fill the disk with the steps of old
    micro-batches.  Everything that reads such a table must run inside the block.
    """
    folders: list[str] = []
    before = _passing.set(folders)
    try:
        yield
    finally:
        _passing.reset(before)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for folder in folders:
            path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path(folder), True)


def job(fn):
    """Mark a ``(spark, folder, ...)`` job: make sure it has a checkpoint folder."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        ensure_checkpoint_dir(spark)
        return fn(spark, *args, **kwargs)

    return run
