"""Dial queues built from the score table.

Whole-table positions use a distributed sort (``global_positions``) rather
than a window without a partition, which would run in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import rounded
from dialwise.operators.ranking import global_positions

# Staffing levels and the final-score cutoff each can work through.
CAPACITY_CUTOFFS = (("low", 70), ("medium", 50), ("high", 30), ("mass", 20))

BEST_PHONE_COLUMNS = ["client_id", "client_code", "phone", "phone_score", "client_score", "final_score", "grade"]


def score_order(cfg: ScoreConfig = DEFAULT_CONFIG):
    return [rounded("final_score", cfg.decimals).desc(), F.col("client_id").asc()]


def best_phone_rows(scores: DataFrame) -> DataFrame:
    """Each client's rank-1 row."""
    return scores.where(F.col("phone_rank") == 1)


def best_phones(scores: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per client, its best phone, positioned by final score then client."""
    rows = best_phone_rows(scores).select(BEST_PHONE_COLUMNS)
    return global_positions(rows, score_order(cfg), "queue_position").select("queue_position", *BEST_PHONE_COLUMNS)


def ordered_queue(scores: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every scored pair in dial order: final score, client, phone (null first)."""
    order = score_order(cfg) + [F.col("phone").asc_nulls_first()]
    columns = ["client_id", "client_code", "phone", "phone_rank", "final_score", "grade"]
    return global_positions(scores.select(columns), order, "queue_position").select("queue_position", *columns)


def top_phones(scores: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` best phones of every client (fewer when it has fewer)."""
    return scores.where(F.col("phone_rank") <= n).select(
        "client_id", "phone_rank", "phone", "phone_score", "final_score", "grade"
    )


def priority_queue(
    scores: DataFrame, grades: Iterable[str] = ("A", "B"), cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Best phones graded in ``grades``; rank first, filter second."""
    chosen = best_phone_rows(scores).where(F.col("grade").isin(list(grades)))
    ranked = global_positions(chosen.select(BEST_PHONE_COLUMNS), score_order(cfg), "queue_position")
    return ranked.select("queue_position", *BEST_PHONE_COLUMNS)


def dominant_phones(scores: DataFrame, min_gap: float = 0.30, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clients whose best phone beats the runner-up by strictly more than ``min_gap``.

    Only ranks 1 and 2 are kept, so the per-client aggregate sees at most two
    rows per client, however many phones the client has.
    """
    top2 = scores.where(F.col("phone_rank") <= 2)
    first = F.col("phone_rank") == 1
    second = F.col("phone_rank") == 2
    agg = top2.groupBy("client_id").agg(
        F.max(F.when(first, F.col("phone"))).alias("phone"),
        F.max(F.when(first, F.col("phone_score"))).alias("best_score"),
        F.max(F.when(second, F.col("phone_score"))).alias("second_score"),
    )
    gap = rounded(F.col("best_score") - F.col("second_score"), cfg.decimals)
    return (
        agg.where(F.col("second_score").isNotNull())
        .withColumn("gap", gap)
        .where(F.col("gap") > F.lit(min_gap))
        .select("client_id", "phone", "best_score", "second_score", "gap")
    )


def capacity_queue(
    scores: DataFrame, levels=CAPACITY_CUTOFFS, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Best phones at or above each staffing level's cutoff; levels nest.

    Each best-phone row is expanded to the levels it qualifies for, so no join
    with the level list is needed.
    """
    level_array = F.array(*[F.struct(F.lit(name).alias("capacity"), F.lit(cut).alias("cutoff")) for name, cut in levels])
    score = rounded("final_score", cfg.decimals)
    qualified = F.filter(level_array, lambda lv: score >= lv["cutoff"])
    return (
        best_phone_rows(scores)
        .select("client_id", "phone", "final_score", "grade", F.explode(qualified).alias("level"))
        .select(
            F.col("level.capacity").alias("capacity"),
            "client_id",
            F.col("level.cutoff").cast("int").alias("cutoff"),
            "phone",
            "final_score",
            "grade",
        )
    )


def combined_queue(best: DataFrame, propensity: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Messaging queue ordered by final_score * propensity (nulls last)."""
    rows = best.select("client_id", "phone", "final_score")
    joined = rows.join(propensity.select("client_id", "propensity"), "client_id", "left").withColumn(
        "combined_score", F.col("final_score") * F.col("propensity")
    )
    order = [
        F.col("combined_score").desc_nulls_last(),
        rounded("final_score", cfg.decimals).desc(),
        F.col("client_id").asc(),
    ]
    ranked = global_positions(joined, order, "queue_position")
    return ranked.select("queue_position", "client_id", "phone", "final_score", "propensity", "combined_score")


def grade_filter(scores: DataFrame, grades: Iterable[str] = ("E",)) -> DataFrame:
    """All pairs whose grade is in ``grades``, at any rank."""
    return scores.where(F.col("grade").isin(list(grades))).select(
        "client_id", "phone", "phone_rank", "final_score", "grade"
    )


def global_top_n(best: DataFrame, n: int = 1000, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``n`` clients whose best phone scores highest; ties settle by client_id.

    Positions come from the distributed sort of the whole queue, so any ``n`` works.
    """
    columns = ["client_id", "phone", "final_score", "grade"]
    ranked = global_positions(best.select(columns), score_order(cfg), "queue_position")
    return ranked.where(F.col("queue_position") <= n).select("queue_position", *columns)


def best_hour_queue(
    best: DataFrame, hours: DataFrame, hour: int | None = 10, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Best phones in dial order for ``hour``: clients who answer best at that hour come first.

    ``hours`` holds ``best_hour`` per client; clients without one keep their
    place among the others.  With no ``hour`` the order is that of ``best``.
    """
    columns = ["client_id", "client_code", "phone", "final_score", "grade"]
    fits = F.coalesce(F.col("best_hour") == F.lit(hour).cast("int"), F.lit(False))
    rows = best.select(columns).join(hours.select("client_id", "best_hour"), "client_id", "left")
    rows = rows.withColumn("is_best_hour", fits)
    ranked = global_positions(rows, [F.col("is_best_hour").desc(), *score_order(cfg)], "queue_position")
    return ranked.select("queue_position", *columns, "best_hour", "is_best_hour")
