"""Interpretation labels for pairs, clients and grades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import rounded

# Recommended operator action and display colour per grade.
GRADE_ACTIONS = (
    ("A", "dial_first", "green"),
    ("B", "prioritise", "yellow"),
    ("C", "consider_other_channel", "orange"),
    ("D", "only_if_queue_empty", "red"),
    ("E", "consider_exclusion", "black"),
)

# Labels of the recency steps (days idle) and of the fatigue steps, from the
# top step down to the floor.
REST_LABELS = ("long_rest", "moderate_rest", "recent", "very_recent")
PRESSURE_LABELS = ("saturated", "high", "moderate", "none")


def exposure_band(attempts: Column) -> Column:
    """1-5 low, 6-20 moderate, 21-50 high, above 50 heavy."""
    return (
        F.when(attempts > 50, "heavy")
        .when(attempts >= 21, "high")
        .when(attempts >= 6, "moderate")
        .otherwise("low")
    )


def answer_band(rate: Column, cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    r = rounded(rate, cfg.decimals)
    return F.when(r > 0.40, "excellent").when(r >= 0.20, "good").when(r >= 0.05, "weak").otherwise("critical")


def ownership_band(rate: Column, answered: Column, cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    r = rounded(rate, cfg.decimals)
    return (
        F.when(answered == 0, F.lit(None).cast("string"))
        .when(r > 0.80, "personal")
        .when(r >= 0.50, "shared")
        .when(r >= 0.20, "third_party_risk")
        .otherwise("business_or_third_party")
    )


def engagement_band(avg_talk: Column, answered: Column) -> Column:
    return (
        F.when(answered == 0, F.lit(None).cast("string"))
        .when(avg_talk >= 60, "substantial")
        .when(avg_talk >= 30, "short")
        .when(avg_talk >= 10, "brief")
        .otherwise("hang_up")
    )


def low_volume(attempts: Column, limit: int = 5) -> Column:
    """Rates resting on fewer than ``limit`` attempts are unstable."""
    return attempts < limit


def phone_bands(pairs: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    return pairs.select(
        "client_id",
        "phone",
        exposure_band(F.col("phone_attempts")).alias("exposure_band"),
        answer_band(F.col("phone_answer_rate"), cfg).alias("answer_band"),
        ownership_band(F.col("phone_right_party_rate"), F.col("phone_answered"), cfg).alias("ownership_band"),
        engagement_band(F.col("phone_avg_talk_seconds"), F.col("phone_answered")).alias("engagement_band"),
        low_volume(F.col("phone_attempts")).alias("is_low_volume"),
    )


def client_profile(rate: Column, cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    r = rounded(rate, cfg.decimals)
    return F.when(r > 0.35, "receptive").when(r >= 0.15, "selective").when(r >= 0.05, "elusive").otherwise("blocker")


def client_profiles(clients: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    return clients.select(
        "client_id",
        "client_attempts",
        "client_answer_rate",
        client_profile(F.col("client_answer_rate"), cfg).alias("client_profile"),
    )


def _step_labels(value: Column, steps, labels) -> Column:
    expr = None
    for (threshold, _), label in zip(steps, labels):
        cond = value >= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[len(steps)])


def rest_pressure_bands(pairs: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rest and pressure labels on the same steps as the score factors."""
    return pairs.select(
        "client_id",
        "phone",
        _step_labels(F.col("phone_days_idle"), cfg.recency_steps, REST_LABELS).alias("phone_rest"),
        _step_labels(F.col("client_days_idle"), cfg.recency_steps, REST_LABELS).alias("client_rest"),
        _step_labels(F.col("phone_recent_attempts"), cfg.phone_fatigue_steps, PRESSURE_LABELS).alias(
            "phone_pressure"
        ),
        _step_labels(F.col("client_recent_attempts"), cfg.client_fatigue_steps, PRESSURE_LABELS).alias(
            "client_pressure"
        ),
    )


def grade_actions(scored: DataFrame) -> DataFrame:
    action = F.create_map(*[x for g, a, _ in GRADE_ACTIONS for x in (F.lit(g), F.lit(a))])
    colour = F.create_map(*[x for g, _, c in GRADE_ACTIONS for x in (F.lit(g), F.lit(c))])
    return scored.select(
        "client_id",
        "phone",
        "grade",
        action[F.col("grade")].alias("action"),
        colour[F.col("grade")].alias("colour"),
    )


def removal_candidates(pairs: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Critical answer rate on enough attempts for the rate to be trusted."""
    critical = answer_band(F.col("phone_answer_rate"), cfg) == "critical"
    return pairs.where(critical & ~low_volume(F.col("phone_attempts"))).select(
        "client_id", "phone", "phone_attempts", "phone_answered", "phone_answer_rate", "phone_last_call"
    )


def shared_phones(pairs: DataFrame) -> DataFrame:
    """Non-null numbers scored under two or more clients."""
    return (
        pairs.where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.array_sort(F.collect_list("client_id")).alias("client_ids"),
            F.sum("phone_attempts").alias("attempts"),
        )
        .where(F.col("clients") >= 2)
        .select("phone", "clients", "client_ids", "attempts")
    )
