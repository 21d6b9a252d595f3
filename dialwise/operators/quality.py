"""Data-quality reports on the raw call log and its configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import rtrim_spaces
from dialwise.operators.joins import broadcast_checked

# Columns that identify an attempt apart from its id; two rows equal on all of
# them were logged twice.
ATTEMPT_COLUMNS = [
    "client_id",
    "phone",
    "called_at",
    "connected",
    "talk_seconds",
    "outcome_id",
    "campaign_id",
    "mailing_id",
]

QUALITY_CHECKS = [
    "null_client",
    "placeholder_client",
    "null_phone",
    "blank_phone",
    "trailing_space",
    "non_digit_phone",
    "null_connected",
    "null_talk_on_connected",
    "negative_talk",
    "talk_over_4h",
    "null_outcome",
    "unconfigured_outcome",
    "before_2000",
    "after_2030",
    "double_logged",
]


def call_log_quality(calls: DataFrame, outcome_flags: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of the call log meeting each known defect, with their share of all rows.

    Row-level checks are conditional counts of a single scan; the repeat check
    is a grouping on the eight attempt columns.  Both are aggregates with a
    map-side step, so no defect class has to fit in one task.
    """
    configured = broadcast_checked(
        outcome_flags.where(F.col("outcome_id").isNotNull()).select("outcome_id").distinct()
        .withColumn("_configured", F.lit(True)),
        cfg.broadcast_max_rows,
    )
    phone = F.col("phone")
    trimmed = rtrim_spaces(phone)
    year = F.year("called_at")
    answered = F.col("connected").eqNullSafe(F.lit(True))
    flagged = calls.join(configured, "outcome_id", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("client_id").isNull()).alias("null_client"),
        F.count_if(F.col("client_id") == 1).alias("placeholder_client"),
        F.count_if(phone.isNull()).alias("null_phone"),
        F.count_if(phone.isNotNull() & (F.regexp_replace(phone, " ", "") == "")).alias("blank_phone"),
        F.count_if(phone.endswith(" ")).alias("trailing_space"),
        F.count_if(phone.isNotNull() & (trimmed != "") & ~trimmed.rlike("^[0-9]+$")).alias("non_digit_phone"),
        F.count_if(F.col("connected").isNull()).alias("null_connected"),
        F.count_if(answered & F.col("talk_seconds").isNull()).alias("null_talk_on_connected"),
        F.count_if(F.col("talk_seconds") < 0).alias("negative_talk"),
        F.count_if(F.col("talk_seconds") > 14400).alias("talk_over_4h"),
        F.count_if(F.col("outcome_id").isNull()).alias("null_outcome"),
        F.count_if(F.col("outcome_id").isNotNull() & F.col("_configured").isNull()).alias("unconfigured_outcome"),
        F.count_if(year < 2000).alias("before_2000"),
        F.count_if(year > 2030).alias("after_2030"),
    )
    repeats = (
        calls.groupBy(*ATTEMPT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("double_logged"),
        )
    )
    row_checks = [c for c in QUALITY_CHECKS if c != "double_logged"]
    long = counts.unpivot("_total", row_checks, "check", "rows").unionByName(
        repeats.unpivot("_total", ["double_logged"], "check", "rows")
    )
    return long.select(
        "check",
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") / F.col("_total"), F.lit(0.0)).alias("share"),
    )


def repeated_call_records(calls: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but call_id (null equal to null)."""
    return (
        calls.groupBy(*ATTEMPT_COLUMNS)
        .agg(
            F.min("call_id").alias("first_call_id"),
            F.array_sort(F.collect_list("call_id")).alias("call_ids"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select("first_call_id", "call_ids", "copies", "client_id", "phone", "called_at")
    )


def flag_coverage(calls: DataFrame, outcome_flags: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per process type seen in the log or the configuration: volume and flags."""
    used = (
        calls.where(F.col("outcome_id").isNotNull())
        .groupBy("outcome_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("connected").eqNullSafe(F.lit(True))).alias("connected_attempts"),
        )
    )
    is_flag = F.col("flag_id") == F.lit(cfg.flag_id)
    configured = (
        outcome_flags.where(F.col("outcome_id").isNotNull())
        .groupBy("outcome_id")
        .agg(
            F.count_if(is_flag).alias("flag_rows"),
            F.array_sort(F.collect_set(F.when(~is_flag, F.col("flag_id")))).alias("other_flags"),
        )
    )
    joined = used.join(configured, "outcome_id", "full_outer")
    return joined.select(
        "outcome_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.col("connected_attempts"), F.lit(0)).cast("bigint").alias("connected_attempts"),
        (F.coalesce(F.col("flag_rows"), F.lit(0)) > 0).alias("is_right_party"),
        F.coalesce(F.col("flag_rows"), F.lit(0)).cast("bigint").alias("flag_rows"),
        F.coalesce(F.col("other_flags"), F.array().cast("array<bigint>")).alias("other_flags"),
    )


def most_dialled_phones(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` numbers with most attempts (ties by phone), via a top-k merge."""
    phone = rtrim_spaces("phone")
    per_phone = (
        calls.withColumn("phone", phone)
        .where(F.col("phone").isNotNull() & (F.col("phone") != ""))
        .groupBy("phone")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("client_id").alias("clients"),
            F.count_if(F.col("connected").eqNullSafe(F.lit(True))).alias("answered"),
        )
    )
    order = [F.col("attempts").desc(), F.col("phone").asc()]
    top = per_phone.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "phone",
        "attempts",
        "clients",
        "answered",
    )


def approx_distinct_counts(calls: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per campaign: exact attempts, HLL sketch estimates of distinct phones and clients.

    The sketches (2^16 buckets, relative standard error about 0.4%) have a
    bounded size however many numbers a campaign dials, and they merge
    map-side, so a hot campaign costs no more shuffle than a small one.
    """
    def estimate(col):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))

    return calls.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        estimate(rtrim_spaces("phone")).alias("approx_phones"),
        estimate(F.col("client_id")).alias("approx_clients"),
    )


def approx_talk_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile talk time of answered calls per campaign."""
    counted = calls.where(
        F.col("connected").eqNullSafe(F.lit(True))
        & F.col("talk_seconds").isNotNull()
        & (F.col("talk_seconds") >= 0)
    )
    q = F.percentile_approx("talk_seconds", [0.5, 0.9], accuracy)
    return (
        counted.groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("connected_calls"), q.alias("_q"))
        .select(
            "campaign_id",
            "connected_calls",
            F.col("_q")[0].cast("int").alias("p50_talk"),
            F.col("_q")[1].cast("int").alias("p90_talk"),
        )
    )


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the final score; rank error at most rows / accuracy."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = scores.agg(
        F.percentile_approx("final_score", qs, accuracy).alias("_q"), F.count(F.lit(1)).alias("pairs")
    )
    return agg.select(
        F.posexplode("_q").alias("_i", "final_score"), "pairs"
    ).select(
        F.round((F.col("_i") + 1) / 10.0, 1).alias("q"), "final_score", "pairs"
    )
