"""Recency and fatigue factors, the two score layers, the final score and grade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, LayerWeights, ScoreConfig
from dialwise.functions.columns import ladder, rounded


def recency(days_idle: Column, cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Longer rest scores higher; the floor applies to very recent contact."""
    return ladder(days_idle, cfg.recency_steps, cfg.recency_floor)


def phone_fatigue(recent_attempts: Column, cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    return ladder(recent_attempts, cfg.phone_fatigue_steps, cfg.fatigue_floor)


def client_fatigue(recent_attempts: Column, cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    return ladder(recent_attempts, cfg.client_fatigue_steps, cfg.fatigue_floor)


def with_factors(pairs: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the four step factors from pair and client metrics."""
    return pairs.withColumns(
        {
            "phone_recency": recency(F.col("phone_days_idle"), cfg),
            "client_recency": recency(F.col("client_days_idle"), cfg),
            "phone_fatigue": phone_fatigue(F.col("phone_recent_attempts"), cfg),
            "client_fatigue": client_fatigue(F.col("client_recent_attempts"), cfg),
        }
    )


def layer(rate: Column, recency_factor: Column, fatigue: Column, weights: LayerWeights) -> Column:
    """w_rate * rate + w_recency * recency + w_rest * (1 - fatigue); zero weights drop out."""
    terms = [(weights.rate, rate), (weights.recency, recency_factor), (weights.rest, F.lit(1.0) - fatigue)]
    expr = None
    for weight, value in terms:
        if weight == 0:
            continue
        term = F.lit(weight) * value
        expr = term if expr is None else expr + term
    return expr if expr is not None else F.lit(0.0)


def grade(final_score: Column, cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Letter grade on the final score rounded to ``cfg.decimals`` places."""
    return ladder(rounded(final_score, cfg.decimals), cfg.grade_steps, cfg.grade_floor)


def with_scores(factored: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add phone_score, client_score, final_score (0-100) and grade.

    The final score blends the unrounded layers; only comparisons round.
    """
    phone = layer(F.col("phone_answer_rate"), F.col("phone_recency"), F.col("phone_fatigue"), cfg.phone_layer)
    client = layer(
        F.col("client_answer_rate"), F.col("client_recency"), F.col("client_fatigue"), cfg.client_layer
    )
    scored = factored.withColumns({"phone_score": phone, "client_score": client})
    final = F.lit(100.0) * (
        F.lit(cfg.phone_weight) * F.col("phone_score") + F.lit(cfg.client_weight) * F.col("client_score")
    )
    return scored.withColumn("final_score", final).withColumn("grade", grade(F.col("final_score"), cfg))


def point_weights(cfg: ScoreConfig = DEFAULT_CONFIG) -> dict[str, float]:
    """Points each factor can contribute to the final score (they sum to 100)."""
    scale = 100.0
    return {
        "pts_phone_rate": round(scale * cfg.phone_weight * cfg.phone_layer.rate, 9),
        "pts_phone_recency": round(scale * cfg.phone_weight * cfg.phone_layer.recency, 9),
        "pts_phone_rest": round(scale * cfg.phone_weight * cfg.phone_layer.rest, 9),
        "pts_client_rate": round(scale * cfg.client_weight * cfg.client_layer.rate, 9),
        "pts_client_recency": round(scale * cfg.client_weight * cfg.client_layer.recency, 9),
        "pts_client_rest": round(scale * cfg.client_weight * cfg.client_layer.rest, 9),
    }


def with_breakdown(scored: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split the final score into six non-negative point contributions."""
    pts = point_weights(cfg)
    return scored.withColumns(
        {
            "pts_phone_rate": F.lit(pts["pts_phone_rate"]) * F.col("phone_answer_rate"),
            "pts_phone_recency": F.lit(pts["pts_phone_recency"]) * F.col("phone_recency"),
            "pts_phone_rest": F.lit(pts["pts_phone_rest"]) * (F.lit(1.0) - F.col("phone_fatigue")),
            "pts_client_rate": F.lit(pts["pts_client_rate"]) * F.col("client_answer_rate"),
            "pts_client_recency": F.lit(pts["pts_client_recency"]) * F.col("client_recency"),
            "pts_client_rest": F.lit(pts["pts_client_rest"]) * (F.lit(1.0) - F.col("client_fatigue")),
        }
    )
