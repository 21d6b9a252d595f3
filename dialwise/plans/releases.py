"""Releasing refitted score weights, but only when they rank newer calls better."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialwise.config import DEFAULT_CONFIG, ScoreConfig, as_text
from dialwise.functions.columns import ntz
from dialwise.operators.alternatives import hand_weights, score_comparison, weighted_score
from dialwise.operators.kpis import later_outcomes
from dialwise.operators.learning import CALIBRATION_FEATURES, calibration_rows, fit_weights
from dialwise.operators.scope import later_calls
from dialwise.plans.scoring import score_calls
from dialwise.sources.sinks import publish_dates, read_dates
from dialwise.sources.workspace import materialize

_DOUBLES = ["weight_before", "weight_fitted", "weight_after", "auc_before", "auc_fitted"]
RELEASE_SCHEMA = T.StructType(
    [
        T.StructField("as_of_date", T.DateType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("feature", T.StringType()),
        *[T.StructField(name, T.DoubleType()) for name in _DOUBLES],
        T.StructField("released", T.BooleanType()),
    ]
)
# Unregularised weights beyond this belong to labels that a feature separates.
LARGEST_WEIGHT = 1e3


def unique_weights(rows: DataFrame) -> dict[str, float] | None:
    """Normalised weights fitted on ``calibration_rows``, None where no finite fit is the only best one."""
    rows = materialize(rows, "calibration_rows")
    columns = ["label", *CALIBRATION_FEATURES]
    spread = rows.agg(*[(F.max(c) - F.min(c)).alias(c) for c in columns]).first()
    if not all(spread[c] for c in columns):
        return None
    fitted = {r["feature"]: r for r in fit_weights(rows).collect()}
    if not all(math.isfinite(r["weight"]) and abs(r["weight"]) < LARGEST_WEIGHT for r in fitted.values()):
        return None
    weights = {name: fitted[name]["normalised_weight"] for name in CALIBRATION_FEATURES}
    return None if None in weights.values() else weights


def release_weights(
    calls: DataFrame, outcome_flags: DataFrame, as_of, root: str, period_days: int = 30, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The release decision at ``as_of``, stored as that date's version under ``root``.

    Weights are fitted on the period before last and tested on the last one, so
    no call after ``as_of`` is read.  A date that already has its version is
    returned as stored; earlier versions stay.
    """
    spark: SparkSession = calls.sparkSession
    now = dt.datetime.fromisoformat(as_text(as_of))
    versions = read_dates(spark, root, "as_of_date", RELEASE_SCHEMA)
    stored = versions.where(F.col("as_of") == ntz(as_of))
    if not stored.isEmpty():
        return stored
    # Six rows per version; the newest before ``as_of`` holds the weights in use.
    in_use = versions.where(F.col("as_of") < ntz(as_of)).groupBy("feature").agg(F.max_by("weight_after", "as_of").alias("w")).collect()
    before = {r["feature"]: r["w"] for r in in_use} or hand_weights(cfg)

    def seen(days: int) -> tuple[DataFrame, DataFrame]:
        then = now - dt.timedelta(days=days)
        return score_calls(calls, outcome_flags, then, cfg), later_outcomes(later_calls(calls, then, period_days), outcome_flags)

    fitted = unique_weights(calibration_rows(*seen(2 * period_days)))
    scored, outcomes = seen(period_days)
    trials = {"before": before} | ({"fitted": fitted} if fitted else {})
    pairs = scored.withColumns({name: weighted_score(weights) for name, weights in trials.items()})
    auc = {r["model"]: r["auc"] for r in score_comparison(pairs, outcomes, list(trials), cfg).collect()}
    old, new = auc["before"], auc.get("fitted")
    released = old is not None and new is not None and new > old
    rows = [
        (now.date(), now, name, before[name], fitted and fitted[name], (fitted if released else before)[name], old, new, released)
        for name in CALIBRATION_FEATURES
    ]
    publish_dates(spark.createDataFrame(rows, RELEASE_SCHEMA), root, "as_of_date", [now.date()])
    return read_dates(spark, root, "as_of_date", RELEASE_SCHEMA, [now.date()])
