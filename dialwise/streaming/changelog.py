"""An idempotent sink for micro-batches: one partition per batch id.

``foreachBatch`` may replay a batch after a failure.  Each batch overwrites
only its own ``epoch`` partition (dynamic partition overwrite), so a replay
replaces rather than duplicates.  Readers reduce the log to the newest row
per key, which is an aggregate with a map-side step (no key has to fit in one
task).

A log that is written with its keys is also folded from time to time: the newest
row per key goes to a table of its own, and readers take that table and the
batches after it.  What a reader sees then grows with the keys, not with the batches.

Such a log can also be a stream's state: ``earlier_rows`` gives the newest rows of a
batch's keys from before that batch, so a replayed batch starts from the same rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialwise.operators.joins import broadcast_checked

EPOCH = "epoch"
FOLD_EVERY = 20
# Most keys of a batch whose hashes, one number each, are broadcast to find their earlier rows.
BROADCAST_KEYS = 10_000_000


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_epoch(
    batch: DataFrame, epoch_id: int, path: str, keys: Sequence[str] | None = None, fold_every: int = FOLD_EVERY
) -> None:
    """Store a batch under its id; with ``keys``, fold the log before every ``fold_every``-th batch."""
    if keys is not None and epoch_id and epoch_id % fold_every == 0:
        _fold(batch.sparkSession, path, epoch_id - 1, keys)
    (
        batch.withColumn(EPOCH, F.lit(int(epoch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def _fold(spark: SparkSession, path: str, epoch_id: int, keys: Sequence[str]) -> None:
    """Write the newest row per key up to a batch as a table; the record that makes it count comes last."""
    log = read_log(spark, path, epoch_id)
    if log is None:
        return
    folder = f"upto-{epoch_id}-{uuid.uuid4().hex}"
    newest_by_key(log, keys).write.parquet(os.path.join(path, "_folded", folder))
    record = spark.createDataFrame([(int(epoch_id), folder)], "upto bigint, folder string")
    record.coalesce(1).write.mode("append").parquet(os.path.join(path, "_folds"))


def read_log(spark: SparkSession, path: str, upto_epoch: int | None = None) -> DataFrame | None:
    """The log's rows since its last fold, and the folded ones; None before the first batch.

    With ``upto_epoch``, batches after that one are left out.
    """
    log, folds = _read(spark, path), _read(spark, os.path.join(path, "_folds"))
    if log is not None and upto_epoch is not None:
        log = log.where(F.col(EPOCH) <= upto_epoch)
    if log is None or folds is None:
        return log
    upto, folder = folds.agg(F.max(F.struct("upto", "folder")).alias("f")).first()["f"]
    folded = spark.read.parquet(os.path.join(path, "_folded", folder))
    return log.where(F.col(EPOCH) > upto).select(folded.columns).unionByName(folded)


def newest_by_key(log: DataFrame, keys: Sequence[str], order: Sequence[str] = (EPOCH,)) -> DataFrame:
    """The whole row with the greatest ``order`` values for each key (keys null-safe)."""
    others = [c for c in log.columns if c not in keys]
    newest = F.max(F.struct(*[F.col(c).alias(f"_o_{c}") for c in order], *others)).alias("_n")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in others])


def latest_by_key(log: DataFrame, keys: Sequence[str], order: Sequence[str] = (EPOCH,)) -> DataFrame:
    """``newest_by_key`` without the batch id."""
    return newest_by_key(log, keys, order).drop(EPOCH)


def earlier_rows(part: DataFrame, epoch_id: int, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row of each key of ``part`` from before the batch; None before the first batch.

    ``part`` has one row per key.  The log is only scanned: the rows of other keys are
    left out before anything is shuffled.
    """
    log = read_log(part.sparkSession, path, epoch_id - 1)
    if log is None:
        return None
    key = F.xxhash64(*keys).alias("_key")
    wanted = broadcast_checked(part.select(key), BROADCAST_KEYS)
    # A key that shares its hash with one of the batch comes along; its row stays as it is.
    found = log.select("*", key).join(wanted, "_key", "left_semi").drop("_key")
    return latest_by_key(found, keys)
