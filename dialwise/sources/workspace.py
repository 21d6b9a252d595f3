"""Where jobs keep the tables they write and the lineage cuts they make.

Intermediate and output tables go under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent and Spark runs in
local mode (the machine is the whole cluster) is a fresh local folder set.

Results are read lazily, so the tables behind them stay until their reader is
done with them.  ``materialize_result`` writes a step's result and deletes the
tables that the step wrote on the way.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


# Paths written by ``materialize`` within the innermost ``materialize_result``.
_on_the_way: ContextVar[list[str] | None] = ContextVar("tables_on_the_way", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for local sessions if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="dialwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "dialwise", f"{job}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared folder.

    The table is computed once (a reliable ``checkpoint()`` would compute its
    input a second time while writing), it survives the loss of the executors
    that wrote it, its values of non-deterministic columns are fixed for every
    consumer, and later plans read it with column pruning and real size
    statistics.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    written = _on_the_way.get()
    if written is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def materialize_result(spark: SparkSession, step: Callable[[], DataFrame], name: str = "result") -> DataFrame:
    """``materialize(step())``, then delete every table that ``materialize`` wrote for it.

    Only those tables are deleted, also when the step fails.  The step must not
    keep DataFrames for later use.
    """
    written: list[str] = []
    outer = _on_the_way.set(written)
    try:
        path = new_run_dir(spark, name)
        step().write.mode("errorifexists").parquet(path)
    finally:
        _on_the_way.reset(outer)
        for table in written:
            _delete_table(spark, table)
    enclosing = _on_the_way.get()
    if enclosing is not None:
        enclosing.append(path)
    return spark.read.parquet(path)


def _delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table of this run through Hadoop's file system, which reaches every shared folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
