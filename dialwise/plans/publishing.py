"""Jobs that write tables: the curated call log, score snapshots, dial queues,
backfills, the merged call log and the daily run that chains them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialwise.config import DEFAULT_CONFIG, ScoreConfig, as_text
from dialwise.functions.columns import ntz, rtrim_spaces
from dialwise.operators import queues
from dialwise.operators.export import (
    CALL_VALUE_COLUMNS,
    export_calls,
    file_report,
    quarantine,
    upsert_by_day,
    upsert_calls,
    validate_export,
    winning_lines,
)
from dialwise.operators.metrics import phone_metrics_at, with_client_metrics
from dialwise.operators.ranking import rank_phones
from dialwise.operators.scope import CALL_COLUMNS, label_calls, scope_between
from dialwise.operators.scoring import with_factors, with_scores
from dialwise.plans.scoring import CONTACT_SCORE_COLUMNS, attach_client_code, contact_scores, with_as_of
from dialwise.operators.joins import broadcast_checked
from dialwise.sources.schemas import CALLS_SCHEMA
from dialwise.sources.sinks import (
    DAY,
    current_days,
    day_key,
    is_committed,
    publish_dates,
    publish_days,
    published_dates,
    read_dates,
    read_days,
)
from dialwise.sources.workspace import materialize


def _date_of(as_of) -> dt.date:
    return dt.datetime.fromisoformat(as_text(as_of)).date()


def _schema(columns: str) -> T.StructType:
    return T.StructType.fromDDL(columns)


def curate_call_log(calls: DataFrame) -> DataFrame:
    """The call log with phones right-trimmed and a call_date partition column."""
    return calls.select(
        *[rtrim_spaces("phone").alias("phone") if c == "phone" else F.col(c) for c in CALL_COLUMNS],
        F.to_date("called_at").alias("call_date"),
    )


def load_call_log(calls: DataFrame, target: str) -> DataFrame:
    """Write the curated log partitioned by call_date, replacing any earlier load.

    Rows are range-partitioned on (call_date, call_id) before the write: each
    task then writes a contiguous run of dates (few files per date instead of
    one per task and date), and a date holding a large share of the calls is
    split over several tasks rather than landing in one.
    """
    curated = curate_call_log(calls)
    laid_out = curated.repartitionByRange("call_date", "call_id").sortWithinPartitions("call_date", "call_id")
    laid_out.write.mode("overwrite").partitionBy("call_date").parquet(target)
    spark = calls.sparkSession
    return spark.read.schema(curated.schema).parquet(target).select(*CALL_COLUMNS, "call_date")


SNAPSHOT_SCHEMA = (
    "as_of_date date, as_of timestamp_ntz, client_id bigint, client_code string, phone string, phone_rank int, "
    "is_best_phone int, phone_attempts bigint, phone_answered bigint, phone_right_party bigint, "
    "phone_answer_rate double, phone_right_party_rate double, phone_first_call timestamp_ntz, "
    "phone_last_call timestamp_ntz, phone_days_idle int, phone_recent_attempts bigint, phone_recent_answered bigint, "
    "phone_campaigns bigint, phone_mailings bigint, phone_avg_talk_seconds bigint, client_attempts bigint, "
    "client_answered bigint, client_right_party bigint, client_answer_rate double, client_days_idle int, "
    "client_recent_attempts bigint, client_recent_answered bigint, client_phones bigint, phone_score double, "
    "client_score double, final_score double, grade string"
)
QUEUE_SCHEMA = (
    "as_of_date date, client_id bigint, queue_position bigint, phone string, client_code string, "
    "final_score double, grade string"
)


def snapshot_scores(scores: DataFrame, as_of, target: str) -> DataFrame:
    """Store one scoring run as the current snapshot of its date."""
    publish_dates(with_as_of(scores, as_of), target, "as_of_date", [_date_of(as_of)])
    return read_snapshot(scores.sparkSession, target, as_of)


def read_snapshot(spark: SparkSession, target: str, as_of) -> DataFrame:
    """The snapshot of the date of ``as_of``; no rows when there is none."""
    return read_dates(spark, target, "as_of_date", _schema(SNAPSHOT_SCHEMA), [_date_of(as_of)])


def export_queue(queue: DataFrame, as_of, target: str) -> DataFrame:
    """Publish a dial queue for the dialler as the current one of the date of ``as_of``."""
    day = _date_of(as_of)
    columns = _schema(QUEUE_SCHEMA).fieldNames()
    publish_dates(queue.withColumn("as_of_date", F.lit(day)).select(columns), target, "as_of_date", [day])
    return read_queue(queue.sparkSession, target, as_of)


def read_queue(spark: SparkSession, target: str, as_of) -> DataFrame:
    """The published dial queue of the date of ``as_of``; no rows when there is none."""
    return read_dates(spark, target, "as_of_date", _schema(QUEUE_SCHEMA), [_date_of(as_of)])


def score_instants(
    calls: DataFrame,
    outcome_flags: DataFrame,
    clients: DataFrame,
    instants,
    cfg: ScoreConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Score tables at several instants in one job, with as_of_date and as_of columns.

    The calls are scanned and aggregated once into per-pair partials that
    know which instants see them (no instant sees a later call); pairs,
    client roll-ups and ranks are then keyed by the instant.  The result per
    instant equals a separate scoring at it.
    """

    # Each instant once, in order.
    stamps = [ntz(t) for t in sorted({as_text(t) for t in instants})]
    keys = ("as_of",)
    scoped = scope_between(calls, ntz(cfg.since), stamps[-1])
    labelled = label_calls(scoped, outcome_flags, cfg)
    pairs = materialize(phone_metrics_at(labelled, stamps, cfg), "pair_metrics")
    scored = with_scores(with_factors(with_client_metrics(pairs, keys, cfg), cfg), cfg)
    ranked = rank_phones(scored, cfg, keys)
    return attach_client_code(ranked, clients).select(
        F.to_date("as_of").alias("as_of_date"), "as_of", *CONTACT_SCORE_COLUMNS
    )


def backfill_snapshots(
    calls: DataFrame,
    outcome_flags: DataFrame,
    clients: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    target: str,
    time_of_day: str = "12:00:00",
    cfg: ScoreConfig = DEFAULT_CONFIG,
    days_per_job: int = 7,
) -> DataFrame:
    """One snapshot per day in [first_day, last_day]; days already written are skipped.

    Missing days are scored in chunks of ``days_per_job`` instants per Spark
    job (each day on the calls up to its own instant) and published together,
    so a stopped backfill resumes with the missing days.
    """
    spark = calls.sparkSession
    done = published_dates(spark, target)
    missing = []
    day = first_day
    while day <= last_day:
        if day not in done:
            missing.append(day)
        day += dt.timedelta(days=1)
    for i in range(0, len(missing), days_per_job):
        chunk = missing[i : i + days_per_job]
        instants = [f"{d.isoformat()} {time_of_day}" for d in chunk]
        publish_dates(score_instants(calls, outcome_flags, clients, instants, cfg), target, "as_of_date", chunk)
    wanted = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    return read_dates(spark, target, "as_of_date", _schema(SNAPSHOT_SCHEMA), wanted)


def merge_export(calls: DataFrame, export: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """The call log with the valid export lines merged in by call_id."""
    return upsert_calls(calls, winning_lines(export_calls(validate_export(export))), cfg.broadcast_max_rows)


def read_call_log(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a merged call-log table."""
    manifest = current_days(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_days(spark, root, manifest, CALLS_SCHEMA)


def merge_into_log(
    spark: SparkSession,
    root: str,
    version: str,
    seed: DataFrame,
    winners: DataFrame,
    cfg: ScoreConfig = DEFAULT_CONFIG,
) -> None:
    """Merge winning export lines into the call-log table at ``root`` as ``version``.

    The table is laid out by call day.  ``seed`` is the whole log for the
    first version; later versions rewrite only the touched days: the days of
    the winning lines and the days of the stored rows they replace.  Finding
    the latter scans just the call_id and called_at columns of the log,
    semi-joined with the export's ids (broadcast after a size check); the
    touched days are then read, merged and written whole, and every other day
    keeps its folder.  An export without valid lines touches no day, and a
    version that is already committed is left as it is.
    """
    if is_committed(spark, root, version):
        return
    winners = materialize(winners.select("call_id", *CALL_VALUE_COLUMNS), "export_winners")
    manifest = current_days(spark, root)
    if manifest is None:
        # Range-partitioned on (day, call_id) so each task writes a run of
        # days and a very busy day is spread over several tasks.
        stored, days = seed, None
    else:
        # The id range is a superset filter that reaches the Parquet scan, so
        # row groups holding only older (or newer) call ids are skipped.
        lo, hi = winners.agg(F.min("call_id"), F.max("call_id")).first()
        stored = read_days(spark, root, manifest, CALLS_SCHEMA).where(F.col("call_id").between(lo, hi))
        ids = broadcast_checked(winners.select("call_id"), cfg.broadcast_max_rows)
        touched = (
            stored.join(ids, "call_id", "left_semi")
            .select(day_key("called_at").alias(DAY))
            .union(winners.select(day_key("called_at").alias(DAY)))
            .distinct()
        )
        # At most one row per day of history.
        days = sorted(r[DAY] for r in touched.collect())
        stored = read_days(spark, root, manifest, CALLS_SCHEMA, days)
    merged = upsert_by_day(stored, winners, DAY, day_key, cfg.broadcast_max_rows, by_day=manifest is not None)
    publish_days(merged, root, version, manifest, days)


def export_version(export: DataFrame) -> str:
    """A version name that depends on the export's lines alone, in any order."""
    row = export.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*export.columns)).alias("h")).first()
    return f"export-{row['n']}-{(row['h'] or 0) % 2**64:016x}"


def publish_merged_log(calls: DataFrame, export: DataFrame, root: str) -> DataFrame:
    """Write the merged call log as a new committed version of the table at ``root``.

    Merging the same export again changes nothing.
    """
    spark = calls.sparkSession
    version = export_version(export.distinct())
    merge_into_log(spark, root, version, calls, winning_lines(export_calls(validate_export(export))))
    return read_call_log(spark, root)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def publish_validation(export: DataFrame, folder: str) -> DataFrame:
    """Validated lines, written under ``folder`` beside the quarantine and the report per file.

    ``finished`` is written last, so a folder left by a stop midway does not
    count and is written again.
    """
    spark = export.sparkSession
    lines, finished = os.path.join(folder, "lines"), os.path.join(folder, "finished")
    if not _exists(spark, finished):
        validate_export(export).write.mode("overwrite").parquet(lines)
        validated = spark.read.parquet(lines)
        quarantine(validated).write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
        file_report(validated).write.mode("overwrite").parquet(os.path.join(folder, "file_report"))
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(finished)
    return spark.read.parquet(lines)


def daily_run(
    calls: DataFrame,
    outcome_flags: DataFrame,
    clients: DataFrame,
    export: DataFrame,
    as_of,
    run_root: str,
    grades=("A", "B"),
    cfg: ScoreConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Validate and merge the export, score, snapshot and publish the queues.

    Every step writes its own output and is skipped when that output already
    exists, so a rerun after a stop resumes at the first unfinished step and a
    rerun after success changes nothing.  ``calls`` seeds the call log table
    the first time; later runs start from its current version.
    """
    spark = calls.sparkSession
    day = _date_of(as_of)
    tag = day.strftime("%Y%m%d")
    paths = {
        "call_log": os.path.join(run_root, "call_log"),
        "snapshots": os.path.join(run_root, "snapshots"),
        "best_phones": os.path.join(run_root, "queues", "best_phones"),
        "priority_queue": os.path.join(run_root, "queues", "priority_queue"),
    }
    # 1. Validate the export and quarantine bad lines.
    validated = publish_validation(export, os.path.join(run_root, "export", tag))
    # 2. Merge valid lines into the call log as this day's version.
    merge_into_log(spark, paths["call_log"], f"v{tag}", calls, winning_lines(export_calls(validated)), cfg)
    log = read_call_log(spark, paths["call_log"])
    # 3. Score and snapshot.
    if day not in published_dates(spark, paths["snapshots"]):
        scores = contact_scores(log, outcome_flags, clients, as_of, cfg)
        snapshot_scores(scores, as_of, paths["snapshots"])
    snapshot = read_snapshot(spark, paths["snapshots"], as_of)
    # 4. Publish the queues from the snapshot, so they agree with it.
    scores = snapshot.drop("as_of_date", "as_of")
    if day not in published_dates(spark, paths["best_phones"]):
        export_queue(queues.best_phones(scores, cfg), as_of, paths["best_phones"])
    if day not in published_dates(spark, paths["priority_queue"]):
        export_queue(queues.priority_queue(scores, grades, cfg), as_of, paths["priority_queue"])
    return snapshot
