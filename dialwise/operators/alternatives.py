"""Alternatives to the hand-set contact score, and how well each ranks later calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import rounded
from dialwise.operators.kpis import match_pairs
from dialwise.operators.learning import CALIBRATION_FEATURES, fit_weights
from dialwise.operators.ranking import phone_order, positions
from dialwise.operators.rates import prior_rate, smoothed_rate
from dialwise.operators.scoring import point_weights, with_scores
from dialwise.sources.workspace import materialize


def with_smoothed_scores(scored: DataFrame, m: float = 10.0, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """``scored`` with answer rates pulled toward the overall rate, and scores and grade made from those.

    A number answered on its only call then no longer counts as always
    answered.  ``m`` = 0 leaves every rate, score and grade as it is.
    """
    prior = prior_rate(scored)
    smoothed = scored.withColumns(
        {f"{side}_answer_rate": smoothed_rate(f"{side}_answered", f"{side}_attempts", prior, m) for side in ("phone", "client")}
    )
    return with_scores(smoothed, cfg)


def hand_weights(cfg: ScoreConfig = DEFAULT_CONFIG) -> dict[str, float]:
    """Share of each calibration feature in today's final score."""
    return {name: points / 100 for name, points in zip(CALIBRATION_FEATURES, point_weights(cfg).values())}


def calibrated_weights(rows: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> dict[str, float]:
    """Feature weights fitted on ``calibration_rows``; the hand-set ones when all rows have the same label."""
    rows = materialize(rows, "calibration_rows")
    labels = rows.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if labels["low"] == labels["high"]:
        return hand_weights(cfg)
    fitted = {r["feature"]: r["normalised_weight"] for r in fit_weights(rows).collect()}
    return {name: fitted[name] or 0.0 for name in CALIBRATION_FEATURES}


def weighted_score(weights: dict[str, float]) -> Column:
    """100 times the weighted sum of the six features of a scored pair; negative weights can take it below 0."""
    values = {
        name: F.lit(1.0) - F.col(name.replace("_rest", "_fatigue")) if name.endswith("_rest") else F.col(name)
        for name in CALIBRATION_FEATURES
    }
    return F.lit(100.0) * sum((F.lit(weights[name]) * values[name] for name in CALIBRATION_FEATURES), F.lit(0.0))


def calibrated_scores(scored: DataFrame, weights: dict[str, float], cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every pair's score with ``weights``, its rank within the client by that score, and today's score."""
    pairs = scored.withColumn("calibrated_score", weighted_score(weights))
    order = [rounded("calibrated_score", cfg.decimals).desc(), *phone_order(cfg)]
    ranked = positions(pairs, ["client_id"], order, "phone_rank", "client_phones", cfg.hot_group_rows)
    return ranked.select("client_id", "phone", "phone_rank", "calibrated_score", "final_score")


def score_comparison(
    pairs: DataFrame, outcomes: DataFrame, models: Sequence[str], cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """How well each score column in ``models`` ranks later calls; the first model is the yardstick.

    ``auc`` is the chance that an answered later call went to a higher-scored
    pair than an unanswered one, equal scores counting half.  Calls are counted
    per distinct score, and the unanswered ones below each score come from a
    distributed sort, so neither grows with the number of call pairs.
    """
    spark = pairs.sparkSession
    matched = match_pairs(pairs.select("client_id", "phone", *models), outcomes)
    scores = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), rounded(m, cfg.decimals).alias("score")) for m in models]))
    steps = (
        matched.select("later_attempts", "later_hits", scores.alias("s"))
        .groupBy("s.model", "s.score")
        .agg(F.sum("later_hits").alias("hits"), F.sum(F.col("later_attempts") - F.col("later_hits")).alias("misses"))
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = materialize(
        steps.repartitionByRange(n, "model", "score").withColumn("block", F.spark_partition_id()), "score_steps"
    )
    before = (Window.unboundedPreceding, -1)
    blocks = steps.groupBy("model", "block").agg(F.sum("misses").alias("_misses"))
    earlier = F.sum("_misses").over(Window.partitionBy("model").orderBy("block").rowsBetween(*before))
    blocks = blocks.select("model", "block", F.coalesce(earlier, F.lit(0)).alias("offset"))
    inside = F.sum("misses").over(Window.partitionBy("model", "block").orderBy("score").rowsBetween(*before))
    below = F.col("offset") + F.coalesce(F.col("inside"), F.lit(0))
    totals = (
        steps.withColumn("inside", inside)
        .join(F.broadcast(blocks), ["model", "block"])
        .groupBy("model")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("misses").alias("misses"),
            F.sum(F.col("hits") * (below + F.col("misses") / F.lit(2.0))).alias("won"),
        )
    )
    found = {r["model"]: r for r in totals.collect()}
    rows, yardstick = [], None
    for model in models:
        hits, misses, won = (found[model][c] for c in ("hits", "misses", "won")) if model in found else (0, 0, 0.0)
        auc = won / (hits * misses) if hits and misses else None
        yardstick = auc if model == models[0] else yardstick
        rows.append((model, hits + misses, hits, auc, None if auc is None else auc - yardstick))
    return spark.createDataFrame(
        rows, "model string, later_calls bigint, answered_calls bigint, auc double, auc_gain double"
    )
