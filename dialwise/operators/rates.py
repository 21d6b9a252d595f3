"""Answer-rate refinements: smoothing, confidence bounds, a fitted prior, decay, hours."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import clock_micros, ntz, rounded


def prior_rate(pairs: DataFrame) -> float:
    """Overall answer rate: total answered over total attempts (a one-row aggregate)."""
    row = pairs.agg(F.sum("phone_answered").alias("a"), F.sum("phone_attempts").alias("n")).first()
    return float(row["a"]) / float(row["n"]) if row["n"] else 0.0


def smoothed_rate(answered: str, attempts: str, prior: float, m: float) -> Column:
    """answered / attempts with ``m`` further attempts at the ``prior`` rate."""
    pseudo = F.lit(float(m))
    return (F.col(answered) + pseudo * F.lit(prior)) / (F.col(attempts) + pseudo)


def smoothed_answer_rates(pairs: DataFrame, m: float = 10.0) -> DataFrame:
    """Pull pair and client rates toward the overall rate with ``m`` pseudo-attempts."""
    prior = prior_rate(pairs)
    return pairs.select(
        "client_id",
        "phone",
        "phone_attempts",
        "phone_answered",
        F.lit(prior).alias("prior_rate"),
        smoothed_rate("phone_answered", "phone_attempts", prior, m).alias("smoothed_phone_rate"),
        smoothed_rate("client_answered", "client_attempts", prior, m).alias("smoothed_client_rate"),
    )


def wilson_bounds(pairs: DataFrame, z: float = 1.96) -> DataFrame:
    """Wilson score interval of each pair's answer rate."""
    n = F.col("phone_attempts").cast("double")
    p = F.col("phone_answered") / n
    z2 = F.lit(z * z)
    centre = p + z2 / (F.lit(2.0) * n)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n))
    denom = F.lit(1.0) + z2 / n
    return pairs.select(
        "client_id",
        "phone",
        "phone_attempts",
        "phone_answered",
        F.greatest(F.lit(0.0), F.least(p, (centre - spread) / denom)).alias("wilson_lower"),
        F.least(F.lit(1.0), F.greatest(p, (centre + spread) / denom)).alias("wilson_upper"),
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    x = np.array(x, dtype=float)
    out = np.zeros_like(x)
    while True:
        small = x < 6.0
        if not small.any():
            break
        out[small] -= 1.0 / x[small]
        x = np.where(small, x + 1.0, x)
    inv = 1.0 / x
    inv2 = inv * inv
    return out + np.log(x) - 0.5 * inv - inv2 * (
        1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132)))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    x = np.array(x, dtype=float)
    out = np.zeros_like(x)
    while True:
        small = x < 6.0
        if not small.any():
            break
        out[small] += 1.0 / (x[small] * x[small])
        x = np.where(small, x + 1.0, x)
    inv = 1.0 / x
    inv2 = inv * inv
    return out + inv + 0.5 * inv2 + inv * inv2 * (
        1.0 / 6 - inv2 * (1.0 / 30 - inv2 * (1.0 / 42 - inv2 / 30))
    )


def _lgamma(x: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(v) for v in np.asarray(x, dtype=float)])


def _histogram(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(values, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct))


def fit_beta_prior(pairs: DataFrame, max_iter: int = 200, tol: float = 1e-12) -> tuple[float, float, int]:
    """Maximum-likelihood beta prior of answer rates (beta-binomial over pairs).

    The log-likelihood splits into sums over answered counts k, unanswered
    counts n - k and attempts n, so Spark reduces the pairs to
    counts of equal (attempts, answered), never more than the distinct ones,
    in one pass.  Newton's method on (log alpha, log beta) runs on them.
    """
    rows = pairs.groupBy("phone_attempts", "phone_answered").agg(F.count(F.lit(1)).alias("pairs")).collect()
    attempts, answered, counts = np.array([tuple(r) for r in rows], dtype=float).reshape(-1, 3).T
    k_v, k_c = _histogram(answered, counts)
    f_v, f_c = _histogram(attempts - answered, counts)
    n_v, n_c = _histogram(attempts, counts)
    total = float(n_c.sum())
    if total == 0:
        return float("nan"), float("nan"), 0

    def loglik(a: float, b: float) -> float:
        return float(
            (k_c * (_lgamma(k_v + a) - math.lgamma(a))).sum()
            + (f_c * (_lgamma(f_v + b) - math.lgamma(b))).sum()
            - (n_c * (_lgamma(n_v + a + b) - math.lgamma(a + b))).sum()
        )

    def grad_hess(a: float, b: float):
        dg_a, dg_b, dg_ab = _digamma(np.array([a]))[0], _digamma(np.array([b]))[0], _digamma(np.array([a + b]))[0]
        tg_a, tg_b, tg_ab = _trigamma(np.array([a]))[0], _trigamma(np.array([b]))[0], _trigamma(np.array([a + b]))[0]
        s_ab = (n_c * (_digamma(n_v + a + b) - dg_ab)).sum()
        ga = (k_c * (_digamma(k_v + a) - dg_a)).sum() - s_ab
        gb = (f_c * (_digamma(f_v + b) - dg_b)).sum() - s_ab
        h_ab = -(n_c * (_trigamma(n_v + a + b) - tg_ab)).sum()
        haa = (k_c * (_trigamma(k_v + a) - tg_a)).sum() + h_ab
        hbb = (f_c * (_trigamma(f_v + b) - tg_b)).sum() + h_ab
        return np.array([ga, gb]), np.array([[haa, h_ab], [h_ab, hbb]])

    # Start from the method of moments on the pair rates.
    mean = float((k_v * k_c).sum() / (n_v * n_c).sum())
    mean = min(max(mean, 1e-3), 1 - 1e-3)
    theta = np.log([mean * 2.0, (1 - mean) * 2.0])
    current = loglik(*np.exp(theta))
    for _ in range(max_iter):
        a, b = np.exp(theta)
        g, h = grad_hess(a, b)
        # Chain rule to log-parameters.
        jac = np.array([a, b])
        g_t = g * jac
        h_t = h * np.outer(jac, jac) + np.diag(g * jac)
        try:
            step = -np.linalg.solve(h_t, g_t)
        except np.linalg.LinAlgError:
            step = g_t
        if not np.all(np.isfinite(step)) or np.dot(step, g_t) <= 0:
            step = g_t / max(1.0, np.abs(g_t).max())
        scale = 1.0
        while scale > 1e-10:
            cand = theta + scale * step
            value = loglik(*np.exp(cand))
            if value >= current:
                break
            scale *= 0.5
        moved = np.abs(cand - theta).max()
        theta, current = cand, value
        if moved < tol:
            break
    a, b = np.exp(theta)
    return float(a), float(b), int(total)


def empirical_bayes_prior(pairs: DataFrame) -> DataFrame:
    a, b, n = fit_beta_prior(pairs)
    return pairs.sparkSession.createDataFrame(
        [(a, b, a / (a + b), n)], "alpha double, beta double, prior_mean double, pairs bigint"
    )


def decayed_answer_rates(scoped: DataFrame, as_of, half_life_days: float = 30.0) -> DataFrame:
    """Exponentially decayed attempts and answers per pair (a call at ``as_of`` weighs 1)."""
    age_days = (clock_micros(ntz(as_of)) - clock_micros(F.col("called_at"))) / F.lit(86_400_000_000.0)
    weight = F.pow(F.lit(0.5), age_days / F.lit(float(half_life_days)))
    connected = F.coalesce(F.col("connected"), F.lit(False))
    return (
        scoped.withColumn("_w", weight)
        .groupBy("client_id", "phone")
        .agg(F.sum("_w").alias("decayed_attempts"), F.sum(F.when(connected, F.col("_w")).otherwise(0.0)).alias("decayed_answered"))
        .withColumn("decayed_answer_rate", F.col("decayed_answered") / F.col("decayed_attempts"))
    )


def best_calling_hour(scoped: DataFrame, min_attempts: int = 5, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per client, the hour of day with the best answer rate among hours with enough attempts.

    The pick is an aggregate (max of an ordered struct), not a window, so a
    client with very many calls is still combined map-side.
    """
    connected = F.coalesce(F.col("connected"), F.lit(False))
    hours = (
        scoped.groupBy("client_id", F.hour("called_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("hour_attempts"), F.count_if(connected).alias("hour_answered"))
        .where(F.col("hour_attempts") >= min_attempts)
        .withColumn("hour_answer_rate", F.col("hour_answered") / F.col("hour_attempts"))
    )
    best = F.max(
        F.struct(
            rounded("hour_answer_rate", cfg.decimals).alias("r"),
            F.col("hour_attempts").alias("n"),
            (-F.col("hour")).alias("neg_hour"),
            F.col("hour_answered").alias("k"),
            F.col("hour_answer_rate").alias("rate"),
        )
    ).alias("_b")
    return hours.groupBy("client_id").agg(best).select(
        "client_id",
        (-F.col("_b.neg_hour")).cast("int").alias("best_hour"),
        F.col("_b.n").alias("hour_attempts"),
        F.col("_b.k").alias("hour_answered"),
        F.col("_b.rate").alias("hour_answer_rate"),
    )


def hourly_answer_rates(labelled: DataFrame) -> DataFrame:
    """Attempts, answers and right-party contacts per (weekday 1=Monday, hour)."""
    connected = F.coalesce(F.col("connected"), F.lit(False))
    return (
        labelled.groupBy(
            (F.weekday("called_at") + 1).cast("int").alias("weekday"), F.hour("called_at").cast("int").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(connected).alias("answered"),
            F.count_if(F.col("outcome") == "right_party").alias("right_party"),
        )
        .withColumn("answer_rate", F.col("answered") / F.col("attempts"))
    )
