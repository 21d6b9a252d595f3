"""What past calls prove: answer probabilities behind the scores, and intervals around the KPIs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import ntz, rounded, rtrim_spaces
from dialwise.operators.kpis import match_pairs
from dialwise.operators.scope import label_calls
from dialwise.sources.workspace import materialize


def answer_probabilities(
    scored: DataFrame, past_scored: DataFrame, outcomes: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each pair's chance of an answer, from how calls to pairs with such scores went before.

    The probability never falls as the score rises (isotonic regression).  Calls
    are first counted per distinct score, so the fit sees scores, not calls.
    Without past calls it is null.
    """
    score = rounded("final_score", cfg.decimals)
    seen = match_pairs(past_scored.select("client_id", "phone", score.alias("score")), outcomes)
    steps = materialize(
        seen.groupBy("score")
        .agg(F.sum("later_attempts").cast("double").alias("calls"), F.sum("later_hits").alias("answers"))
        .withColumn("rate", F.col("answers") / F.col("calls")),
        "score_outcomes",
    )
    pairs = scored.select("client_id", "phone", "final_score", score.alias("score"))
    if steps.isEmpty():
        return pairs.drop("score").withColumn("answer_probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="calls", predictionCol="answer_probability").fit(steps)
    return model.transform(pairs).select("client_id", "phone", "final_score", "answer_probability")


RESAMPLES = 2000
# Target of each KPI, and whether it is to be exceeded.
KPI_TARGETS = {
    "hit_rate_a": (0.40, True),
    "hit_rate_e": (0.08, False),
    "lift": (5.0, True),
    "reduction": (0.25, True),
    "best_phone_accuracy": (0.60, True),
}
_COUNTS = ["before", "after", "calls_a", "hits_a", "calls_e", "hits_e", "contacts", "on_best"]


def pair_outcomes(
    calls: DataFrame, outcome_flags: DataFrame, ranked: DataFrame, as_of, days: int = 30, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """What every (client, phone) pair called within ``days`` of ``as_of`` adds to each KPI's counts.

    ``ranked`` holds the scored pairs at ``as_of`` with ``phone_rank`` and ``grade``.
    """
    now = ntz(as_of)
    t = F.col("called_at")
    near = calls.where((t > F.timestamp_add("DAY", F.lit(-days), now)) & (t <= F.timestamp_add("DAY", F.lit(days), now)))
    labelled = label_calls(near.withColumn("phone", rtrim_spaces("phone")), outcome_flags, cfg)
    later = t > now
    pairs = labelled.groupBy("client_id", "phone").agg(
        F.count_if(~later).alias("before"),
        F.count_if(later).alias("after"),
        F.count_if(later & F.coalesce("connected", F.lit(False))).alias("hits"),
        F.count_if(later & F.col("is_right_party")).alias("right_party"),
    )
    scores = ranked.select(F.col("client_id").alias("_client"), F.col("phone").alias("_phone"), "grade", "phone_rank")
    same = (F.col("client_id") == F.col("_client")) & F.col("phone").eqNullSafe(F.col("_phone"))
    known = ranked.where(F.col("phone_rank") == 1).select(F.col("client_id").alias("_scored_client"))
    joined = pairs.join(scores, same, "left").join(known, F.col("client_id") == F.col("_scored_client"), "left")

    def counted(column: str, when: Column) -> Column:
        return F.when(when, F.col(column)).otherwise(0)

    graded = {f"{out}_{g.lower()}": counted(c, F.col("grade") == g) for g in "AE" for out, c in (("calls", "after"), ("hits", "hits"))}
    contacts = {
        "contacts": counted("right_party", F.col("_scored_client").isNotNull()),
        "on_best": counted("right_party", F.col("phone_rank") == 1),
    }
    return joined.withColumns(graded | contacts).select(_COUNTS)


def _kpis(counts: np.ndarray) -> np.ndarray:
    """The KPIs, in the order of ``KPI_TARGETS``, of each row of summed counts; NaN where undefined."""
    before, after, calls_a, hits_a, calls_e, hits_e, contacts, on_best = counts.astype(float).T
    with np.errstate(divide="ignore", invalid="ignore"):
        rate_a, rate_e = hits_a / calls_a, hits_e / calls_e
        found = np.stack([rate_a, rate_e, rate_a / rate_e, 1 - after / before, on_best / contacts], axis=1)
    return np.where(np.isfinite(found), found, np.nan)


def kpi_intervals(outcomes: DataFrame, resamples: int = RESAMPLES, seed: int = 7) -> DataFrame:
    """Each KPI with the range that chance alone leaves it, and whether its target is met for certain.

    In a resample every pair counts a Poisson number of times.  Pairs that add the
    same counts are drawn together: m of them count a Poisson number of mean m.
    So the draws are as many as there are distinct counts, not pairs, and follow
    from the counts and the seed alone.
    """
    alike = outcomes.groupBy(*_COUNTS).agg(F.count(F.lit(1)).alias("pairs"))
    keyed = materialize(alike.withColumn("key", F.xxhash64(*_COUNTS, F.lit(seed))), "pair_profiles")

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((resamples + 1, len(_COUNTS)), np.int64)
        for batch in batches:
            counts = batch[_COUNTS].to_numpy()
            for row, pairs, key in zip(counts, batch["pairs"], batch["key"]):
                times = np.random.default_rng(int(key) % 2**64).poisson(pairs, resamples)
                # The first line is the sample itself.
                sums += np.append(pairs, times)[:, None] * row
        yield pd.DataFrame(sums, columns=_COUNTS).assign(resample=np.arange(resamples + 1))

    schema = ", ".join(f"{c} bigint" for c in [*_COUNTS, "resample"])
    summed = keyed.mapInPandas(drawn, schema).groupBy("resample").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    # One row per resample.
    table = summed.orderBy("resample").toPandas()
    values = _kpis(table[_COUNTS].to_numpy().reshape(-1, len(_COUNTS)))
    if not len(values):
        values = np.full((1, len(KPI_TARGETS)), np.nan)
    rows = []
    for (kpi, (target, above)), column in zip(KPI_TARGETS.items(), values.T):
        value, draws = column[0], column[1:][~np.isnan(column[1:])]
        if np.isnan(value) or not len(draws):
            rows.append((kpi, None if np.isnan(value) else float(value), None, None, "open"))
            continue
        low, high = (float(q) for q in np.quantile(draws, [0.025, 0.975]))
        met = [end > target if above else end < target for end in (low, high)]
        rows.append((kpi, float(value), low, high, "met" if all(met) else "open" if any(met) else "missed"))
    return outcomes.sparkSession.createDataFrame(rows, "kpi string, value double, low double, high double, verdict string")
