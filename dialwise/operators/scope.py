"""Which calls feed the score, and what each call's outcome was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import ntz, rtrim_spaces
from dialwise.operators.joins import broadcast_checked

CALL_COLUMNS = [
    "call_id",
    "client_id",
    "phone",
    "called_at",
    "connected",
    "talk_seconds",
    "outcome_id",
    "campaign_id",
    "mailing_id",
]


def scope_calls(calls: DataFrame, as_of, since=None, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calls with a known client and ``since <= called_at <= as_of``, phone right-trimmed.

    Both bounds are plain comparisons of the bare column with literals, so they
    reach the Parquet scan as pushed filters (and prune date partitions of a
    curated log).  Calls after ``as_of`` are left out so a score computed for a
    past instant never sees the future.
    """
    start = ntz(cfg.since if since is None else since)
    return scope_between(calls, start, ntz(as_of))


def scope_between(calls: DataFrame, start: Column, end: Column) -> DataFrame:
    """Calls with a known client and ``start <= called_at <= end``, phone right-trimmed."""
    return (
        calls.where(
            F.col("client_id").isNotNull()
            & (F.col("called_at") >= start)
            & (F.col("called_at") <= end)
        )
        .withColumn("phone", rtrim_spaces("phone"))
        .select(CALL_COLUMNS)
    )


def scope_rolling(calls: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Calls of the last ``months`` calendar months before ``as_of``, time of day kept.

    A day missing from the target month becomes that month's last day.
    """
    end = ntz(as_of)
    start = F.timestamp_add("MONTH", F.lit(-months), end)
    return scope_between(calls, start, end)


def right_party_types(outcome_flags: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct process types flagged right-party; repeated flag rows count once."""
    return (
        outcome_flags.where((F.col("flag_id") == F.lit(cfg.flag_id)) & F.col("outcome_id").isNotNull())
        .select("outcome_id")
        .distinct()
    )


def label_calls(calls: DataFrame, outcome_flags: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``outcome`` (unanswered / right_party / third_party) and ``is_right_party``.

    The right-party types are a small configuration set; they are broadcast
    after a size check, so the call log is never shuffled for this join and
    each call keeps exactly one row.
    """
    flagged = broadcast_checked(
        right_party_types(outcome_flags, cfg).withColumn("_flagged", F.lit(True)),
        cfg.broadcast_max_rows,
    )
    connected = F.coalesce(F.col("connected"), F.lit(False))
    flagged_type = F.coalesce(F.col("_flagged"), F.lit(False))
    return (
        calls.join(flagged, "outcome_id", "left")
        .withColumn(
            "outcome",
            F.when(~connected, F.lit("unanswered"))
            .when(flagged_type, F.lit("right_party"))
            .otherwise(F.lit("third_party")),
        )
        .withColumn("is_right_party", connected & flagged_type)
        .drop("_flagged")
    )


def later_calls(calls: DataFrame, as_of, horizon_days: int = 30) -> DataFrame:
    """Calls of known clients with ``as_of < called_at <= as_of + horizon``, phone right-trimmed.

    These are the outcomes a score made at ``as_of`` is judged against.
    """
    start = ntz(as_of)
    end = F.timestamp_add("DAY", F.lit(horizon_days), start)
    return (
        calls.where(
            F.col("client_id").isNotNull() & (F.col("called_at") > start) & (F.col("called_at") <= end)
        )
        .withColumn("phone", rtrim_spaces("phone"))
        .select(CALL_COLUMNS)
    )
