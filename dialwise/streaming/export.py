"""Apply the dialler's export files to the call log as they land.

Each batch of landed lines is validated; invalid lines go to a quarantine log
and valid ones to a corrections log, both written per batch id so a replayed
batch replaces its own output.  The batch's call ids, each with its newest correction by
export time, are then merged into the stored call log as one committed version that
rewrites only the days they touch.  A correction exported later therefore wins even
when it lands first, and a file landed twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialwise.operators.export import export_calls, quarantine, validate_export
from dialwise.plans.publishing import merge_into_log, read_call_log
from dialwise.sources.schemas import DIALER_EXPORT_SCHEMA
from dialwise.sources.sinks import current_version
from dialwise.sources.workspace import materialize
from dialwise.streaming.changelog import latest_by_key, read_log, write_epoch


def export_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(DIALER_EXPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _apply_batch(batch: DataFrame, epoch: int, calls: DataFrame, state_dir: str) -> None:
    spark = batch.sparkSession
    validated = materialize(validate_export(batch), "export_batch")
    write_epoch(quarantine(validated), epoch, f"{state_dir}/quarantine")
    lines = export_calls(validated)
    corrections = f"{state_dir}/corrections"
    write_epoch(lines, epoch, corrections)
    log = read_log(spark, corrections)
    if log is None:
        log = lines
    earlier = read_log(spark, corrections, epoch - 1) if epoch else None
    if earlier is not None:
        # Lines of a file that landed before are merged already.
        lines = materialize(lines.subtract(earlier.select(lines.columns)), "new_lines")
        if lines.isEmpty():
            return
    touched = log.join(lines.select("call_id").distinct(), "call_id", "left_semi")
    winners = latest_by_key(touched, ["call_id"], order=("exported_at", "source_file", "line_no"))
    merge_into_log(spark, f"{state_dir}/call_log", f"batch-{epoch:010d}", calls, winners)


def start_export_upsert(
    stream: DataFrame, calls: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Merge every batch of export lines into the call log under ``state_dir``, which starts as ``calls``."""
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: _apply_batch(batch, epoch, calls, state_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merged_call_log(calls: DataFrame, state_dir: str) -> DataFrame:
    """The call log with all batches merged in; ``calls`` itself before the first one."""
    root = f"{state_dir}/call_log"
    spark = calls.sparkSession
    return calls if current_version(spark, root) is None else read_call_log(spark, root)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame | None:
    log = read_log(spark, f"{state_dir}/quarantine")
    return None if log is None else latest_by_key(log, ["source_file", "line_no"])
