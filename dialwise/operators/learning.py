"""Models fitted on past scores against later outcomes (Spark MLlib)."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALIBRATION_FEATURES = [
    "phone_answer_rate",
    "phone_recency",
    "phone_rest",
    "client_answer_rate",
    "client_recency",
    "client_rest",
]

# Pair and client metrics a boosted-tree model learns from (call times left out).
HIT_MODEL_FEATURES = [
    "phone_attempts",
    "phone_answered",
    "phone_right_party",
    "phone_answer_rate",
    "phone_right_party_rate",
    "phone_days_idle",
    "phone_recent_attempts",
    "phone_recent_answered",
    "phone_campaigns",
    "phone_mailings",
    "phone_avg_talk_seconds",
    "client_attempts",
    "client_answered",
    "client_right_party",
    "client_answer_rate",
    "client_days_idle",
    "client_recent_attempts",
    "client_recent_answered",
    "client_phones",
]


def calibration_rows(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per scored pair with a later call: the six factors and label (any hit)."""
    from dialwise.operators.kpis import match_pairs

    matched = match_pairs(scored, outcomes, "inner")
    return matched.select(
        "phone_answer_rate",
        "phone_recency",
        (F.lit(1.0) - F.col("phone_fatigue")).alias("phone_rest"),
        "client_answer_rate",
        "client_recency",
        (F.lit(1.0) - F.col("client_fatigue")).alias("client_rest"),
        (F.col("later_hits") > 0).cast("double").alias("label"),
    )


def fit_weights(rows: DataFrame, max_iter: int = 1000, tol: float = 1e-12) -> DataFrame:
    """Unregularised logistic regression with intercept; one row per coefficient.

    ``normalised_weight`` divides each feature weight by the sum of absolute
    feature weights, comparable with the hand-set point weights.  Without rows
    every weight is null.
    """
    if rows.isEmpty():
        nothing = [(name, None, None) for name in ["intercept", *CALIBRATION_FEATURES]]
        return rows.sparkSession.createDataFrame(nothing, "feature string, weight double, normalised_weight double")
    data = VectorAssembler(inputCols=CALIBRATION_FEATURES, outputCol="features").transform(rows)
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
        maxIter=max_iter, tol=tol, fitIntercept=True, family="binomial",
    ).fit(data)
    coefs = [float(c) for c in model.coefficients.toArray()]
    scale = sum(abs(c) for c in coefs)
    out = [("intercept", float(model.intercept), None)]
    out += [(name, c, c / scale if scale else None) for name, c in zip(CALIBRATION_FEATURES, coefs)]
    return rows.sparkSession.createDataFrame(out, "feature string, weight double, normalised_weight double")


def hit_training_rows(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    from dialwise.operators.kpis import match_pairs

    matched = match_pairs(scored, outcomes, "inner")
    return matched.select(*HIT_MODEL_FEATURES, (F.col("later_hits") > 0).cast("double").alias("label"))


def _assemble(df: DataFrame) -> DataFrame:
    cast = df.select("*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in HIT_MODEL_FEATURES])
    return VectorAssembler(
        inputCols=[f"_f_{c}" for c in HIT_MODEL_FEATURES], outputCol="features"
    ).transform(cast)


def fit_hit_model(training: DataFrame, max_iter: int = 20, max_depth: int = 3, seed: int = 7):
    """Gradient-boosted trees; 20 trees of depth 3 ranked later answers best on held-out days."""
    return GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
        stepSize=0.1, subsamplingRate=0.8, seed=seed,
    ).fit(_assemble(training))


def with_hit_probability(model, scored: DataFrame) -> DataFrame:
    """``scored`` with the model's chance of an answered call."""
    predicted = model.transform(_assemble(scored))
    return predicted.select(*scored.columns, vector_to_array("probability")[1].alias("hit_probability"))


def predict_hits(model, scored: DataFrame) -> DataFrame:
    return with_hit_probability(model, scored).select("client_id", "phone", "hit_probability")
