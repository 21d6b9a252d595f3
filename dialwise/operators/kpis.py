"""Monitoring KPIs: how a score made at ``as_of`` held up on later calls.

Later calls are first aggregated per (client, phone) and only then joined to
the scored pairs, so a heavily dialled number costs one row in the join, not
one row per call.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import ntz, rounded
from dialwise.operators.scope import label_calls
from dialwise.operators.scoring import grade

GRADES = ("A", "B", "C", "D", "E")


def hit_column(labelled: DataFrame, hit: str = "connected"):
    if hit == "connected":
        return F.coalesce(F.col("connected"), F.lit(False))
    if hit == "right_party":
        return F.col("is_right_party")
    raise ValueError(f"unknown hit definition {hit!r}")


def later_outcomes(
    later: DataFrame,
    outcome_flags: DataFrame,
    hit: str = "connected",
    cfg: ScoreConfig = DEFAULT_CONFIG,
    extra_keys=(),
) -> DataFrame:
    """Later attempts and hits per (client, phone[, extra keys])."""
    labelled = label_calls(later, outcome_flags, cfg) if hit == "right_party" else later
    return labelled.groupBy("client_id", "phone", *extra_keys).agg(
        F.count(F.lit(1)).alias("later_attempts"),
        F.count_if(hit_column(labelled, hit)).alias("later_hits"),
    )


def match_pairs(pairs: DataFrame, outcomes: DataFrame, how: str = "inner") -> DataFrame:
    """Join pair rows to later outcomes: same client, phones equal or both null."""
    o = outcomes.withColumnRenamed("client_id", "_o_client").withColumnRenamed("phone", "_o_phone")
    cond = (F.col("client_id") == F.col("_o_client")) & F.col("phone").eqNullSafe(F.col("_o_phone"))
    return pairs.join(o, cond, how).drop("_o_client", "_o_phone")


def hit_rate_by_grade(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    matched = match_pairs(scores.select("client_id", "phone", "grade"), outcomes)
    return (
        matched.groupBy("grade")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum("later_attempts").alias("later_attempts"),
            F.sum("later_hits").alias("later_hits"),
        )
        .withColumn("hit_rate", F.col("later_hits") / F.col("later_attempts"))
        .select("grade", "pairs", "later_attempts", "later_hits", "hit_rate")
    )


def grade_lift(hit_rates: DataFrame) -> DataFrame:
    """One row: hit rates of A and E and their ratio (null when undefined)."""
    agg = hit_rates.agg(
        F.max(F.when(F.col("grade") == "A", F.col("hit_rate"))).alias("hit_rate_a"),
        F.max(F.when(F.col("grade") == "E", F.col("hit_rate"))).alias("hit_rate_e"),
    )
    return agg.withColumn(
        "lift", F.when(F.col("hit_rate_e") != 0, F.col("hit_rate_a") / F.col("hit_rate_e"))
    )


def attempt_reduction(calls: DataFrame, as_of, period_days: int = 30) -> DataFrame:
    """Attempts in the period after ``as_of`` against the equal period before, one scan."""
    now = ntz(as_of)
    start = F.timestamp_add("DAY", F.lit(-period_days), now)
    end = F.timestamp_add("DAY", F.lit(period_days), now)
    t = F.col("called_at")
    agg = calls.where((t > start) & (t <= end)).agg(
        F.count_if(t <= now).alias("attempts_before"),
        F.count_if(t > now).alias("attempts_after"),
    )
    ratio = F.when(F.col("attempts_before") > 0, F.col("attempts_after") / F.col("attempts_before"))
    return agg.withColumn("attempt_ratio", ratio).withColumn("reduction", F.lit(1.0) - F.col("attempt_ratio"))


def best_phone_accuracy(best: DataFrame, later: DataFrame, outcome_flags: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of later right-party contacts of scored clients made on the rank-1 phone."""
    labelled = label_calls(later, outcome_flags, cfg).where(F.col("is_right_party"))
    contacts = labelled.groupBy("client_id", "phone").agg(F.count(F.lit(1)).alias("_n"))
    b = best.select(F.col("client_id").alias("_b_client"), F.col("phone").alias("_best_phone"))
    joined = contacts.join(b, F.col("client_id") == F.col("_b_client"), "inner")
    agg = joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("right_party_contacts"),
        F.coalesce(F.sum(F.when(F.col("phone").eqNullSafe(F.col("_best_phone")), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("on_best_phone"),
    )
    return agg.withColumn(
        "accuracy",
        F.when(F.col("right_party_contacts") > 0, F.col("on_best_phone") / F.col("right_party_contacts")),
    )


def score_calibration(scores: DataFrame, outcomes: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Observed later answer rate per ten-point band of final score (100 goes to 90)."""
    bucket = F.least(F.floor(rounded("final_score", cfg.decimals) / 10) * 10, F.lit(90)).cast("int")
    pairs = scores.select("client_id", "phone", "final_score").withColumn("score_bucket", bucket)
    matched = match_pairs(pairs, outcomes, "left")
    return (
        matched.groupBy("score_bucket")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg("final_score").alias("mean_final_score"),
            F.coalesce(F.sum("later_attempts"), F.lit(0)).cast("bigint").alias("later_attempts"),
            F.coalesce(F.sum("later_hits"), F.lit(0)).cast("bigint").alias("later_hits"),
        )
        .withColumn(
            "hit_rate", F.when(F.col("later_attempts") > 0, F.col("later_hits") / F.col("later_attempts"))
        )
    )


def campaign_grade_mix(scores: DataFrame, outcomes_by_campaign: DataFrame) -> DataFrame:
    """Later attempts and hits per (campaign, grade of the dialled pair)."""
    matched = match_pairs(scores.select("client_id", "phone", "grade"), outcomes_by_campaign)
    return matched.groupBy("campaign_id", "grade").agg(
        F.sum("later_attempts").alias("later_attempts"), F.sum("later_hits").alias("later_hits")
    )


def weight_grid_backtest(
    scored: DataFrame,
    outcomes: DataFrame,
    weights=(0.5, 0.6, 0.7, 0.8, 0.9),
    cfg: ScoreConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """A-over-E lift for other phone-versus-client blend weights.

    Each pair is expanded once per candidate weight (a short literal array),
    so all weights are evaluated in one pass over the pairs.
    """
    pairs = match_pairs(scored.select("client_id", "phone", "phone_score", "client_score"), outcomes, "left")
    w = F.explode(F.array(*[F.lit(float(x)) for x in weights])).alias("phone_weight")
    expanded = pairs.select("*", w)
    final = F.lit(100.0) * (
        F.col("phone_weight") * F.col("phone_score") + (F.lit(1.0) - F.col("phone_weight")) * F.col("client_score")
    )
    graded = expanded.withColumn("_grade", grade(final, cfg))
    is_a = F.col("_grade") == "A"
    is_e = F.col("_grade") == "E"
    agg = graded.groupBy("phone_weight").agg(
        F.count_if(is_a).alias("pairs_a"),
        F.count_if(is_e).alias("pairs_e"),
        F.sum(F.when(is_a, F.col("later_attempts"))).alias("_att_a"),
        F.sum(F.when(is_a, F.col("later_hits"))).alias("_hit_a"),
        F.sum(F.when(is_e, F.col("later_attempts"))).alias("_att_e"),
        F.sum(F.when(is_e, F.col("later_hits"))).alias("_hit_e"),
    )
    rate_a = F.when(F.col("_att_a") > 0, F.col("_hit_a") / F.col("_att_a"))
    rate_e = F.when(F.col("_att_e") > 0, F.col("_hit_e") / F.col("_att_e"))
    return (
        agg.withColumn("hit_rate_a", rate_a)
        .withColumn("hit_rate_e", rate_e)
        .withColumn("lift", F.when(F.col("hit_rate_e") != 0, F.col("hit_rate_a") / F.col("hit_rate_e")))
        .select("phone_weight", "pairs_a", "pairs_e", "hit_rate_a", "hit_rate_e", "lift")
    )


def grades_frame(spark: SparkSession) -> DataFrame:
    """The five grade letters as a dimension table."""
    return spark.createDataFrame([(g,) for g in GRADES], "grade string")


def grade_distribution(scores: DataFrame) -> DataFrame:
    """Pairs and best-phone clients per grade, all five grades present."""
    agg = scores.groupBy("grade").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("phone_rank") == 1).alias("clients")
    )
    full = grades_frame(scores.sparkSession).join(agg, "grade", "left").fillna(0, ["pairs", "clients"])
    everything = Window.partitionBy()
    return full.select(
        "grade",
        F.col("pairs").cast("bigint").alias("pairs"),
        F.coalesce(F.col("pairs") / F.sum("pairs").over(everything), F.lit(0.0)).alias("pair_share"),
        F.col("clients").cast("bigint").alias("clients"),
        F.coalesce(F.col("clients") / F.sum("clients").over(everything), F.lit(0.0)).alias("client_share"),
    )


def grade_shares(scores: DataFrame) -> DataFrame:
    return grade_distribution(scores).select("grade", F.col("pair_share").alias("share"))


def grade_drift(before: DataFrame, after: DataFrame, floor: float = 0.0001) -> DataFrame:
    """Population stability index between the grade mixes of two runs."""
    b = grade_shares(before).withColumnRenamed("share", "share_before")
    a = grade_shares(after).withColumnRenamed("share", "share_after")
    joined = b.join(a, "grade", "inner")
    bb = F.greatest(F.col("share_before"), F.lit(floor))
    aa = F.greatest(F.col("share_after"), F.lit(floor))
    with_terms = joined.withColumn("psi_term", (aa - bb) * F.log(aa / bb))
    return with_terms.withColumn("psi", F.sum("psi_term").over(Window.partitionBy())).select(
        "grade", "share_before", "share_after", "psi_term", "psi"
    )


def grade_transitions(best_before: DataFrame, best_after: DataFrame) -> DataFrame:
    """Clients per (best-phone grade before, after); 'none' when not scored."""
    b = best_before.select("client_id", F.col("grade").alias("grade_before"))
    a = best_after.select("client_id", F.col("grade").alias("grade_after"))
    joined = b.join(a, "client_id", "full_outer").fillna("none", ["grade_before", "grade_after"])
    return joined.groupBy("grade_before", "grade_after").agg(F.count(F.lit(1)).alias("clients"))


def score_drift_alerts(
    best_before: DataFrame, best_after: DataFrame, min_drop: float = 20.0, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Clients whose best phone scores more than ``min_drop`` points less than before.

    The best phone may have changed in between; clients scored only once are left out.
    """
    b = best_before.select(
        "client_id",
        F.col("phone").alias("phone_before"),
        F.col("final_score").alias("score_before"),
        F.col("grade").alias("grade_before"),
    )
    a = best_after.select(
        "client_id",
        "client_code",
        F.col("phone").alias("phone_after"),
        F.col("final_score").alias("score_after"),
        F.col("grade").alias("grade_after"),
    )
    both = b.join(a, "client_id").withColumn("score_drop", F.col("score_before") - F.col("score_after"))
    return both.where(rounded("score_drop", cfg.decimals) > min_drop).select(
        "client_id", "client_code", "phone_before", "phone_after",
        "score_before", "score_after", "score_drop", "grade_before", "grade_after",
    )


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per pair present in either run: its grade in each and the kind of change."""
    b = before.select(
        F.col("client_id").alias("_b_client"), F.col("phone").alias("_b_phone"), F.col("grade").alias("grade_before")
    )
    a = after.select("client_id", "phone", F.col("grade").alias("grade_after"))
    cond = (F.col("_b_client") == F.col("client_id")) & F.col("_b_phone").eqNullSafe(F.col("phone"))
    joined = b.join(a, cond, "full_outer")
    in_before = F.col("_b_client").isNotNull()
    in_after = F.col("client_id").isNotNull()
    change = (
        F.when(~in_before, "new")
        .when(~in_after, "dropped")
        .when(F.col("grade_after") < F.col("grade_before"), "upgraded")
        .when(F.col("grade_after") > F.col("grade_before"), "downgraded")
        .otherwise("same")
    )
    return joined.select(
        F.coalesce(F.col("client_id"), F.col("_b_client")).alias("client_id"),
        F.when(in_after, F.col("phone")).otherwise(F.col("_b_phone")).alias("phone"),
        "grade_before",
        "grade_after",
        change.alias("change"),
    )


def psi(shares_before: dict[str, float], shares_after: dict[str, float], floor: float = 0.0001) -> float:
    """Plain-Python population stability index, for checking small results."""
    total = 0.0
    for g in GRADES:
        b = max(shares_before.get(g, 0.0), floor)
        a = max(shares_after.get(g, 0.0), floor)
        total += (a - b) * math.log(a / b)
    return total
