"""Ranking phones by a draw from what their record allows (Thompson sampling)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.operators.ranking import positions
from dialwise.operators.rates import fit_beta_prior
from dialwise.sources.workspace import materialize

# Beyond these the likelihood has no maximum and only the search's end was found.
_PRIOR_RANGE = (1e-6, 1e6)


class Draws:
    """Endless uniform draws for many rows at once; each row's depend on its key alone."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.int64).view(np.uint64)
        self.used = np.zeros(len(keys), np.uint64)

    def uniform(self, rows: np.ndarray) -> np.ndarray:
        """The next draw, above 0 and below 1, of the given rows (the SplitMix64 finaliser of key and count)."""
        self.used[rows] += np.uint64(1)
        with np.errstate(over="ignore"):
            x = self.keys[rows] + self.used[rows] * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53 + 2.0**-54


def log_gamma_draws(shape: np.ndarray, draws: Draws) -> np.ndarray:
    """Logarithms of gamma draws, by the rejection method of Marsaglia and Tsang."""
    everyone = np.arange(len(shape))
    # A draw for a shape below 1 comes from the shape above it.
    small = shape < 1
    lifted = np.where(small, shape + 1, shape)
    d = lifted - 1 / 3
    c = 1 / np.sqrt(9 * d)
    found = np.zeros(len(shape))
    open_ = everyone
    while len(open_):
        u, angle, accept = (draws.uniform(open_) for _ in range(3))
        normal = np.sqrt(-2 * np.log(u)) * np.cos(2 * np.pi * angle)
        v = np.maximum(1 + c[open_] * normal, 0) ** 3
        with np.errstate(divide="ignore", invalid="ignore"):
            taken = (v > 0) & (np.log(accept) < normal**2 / 2 + d[open_] * (1 - v + np.log(v)))
        found[open_[taken]] = np.log(d[open_[taken]] * v[taken])
        open_ = open_[~taken]
    return found + np.where(small, np.log(draws.uniform(everyone)) / shape, 0.0)


def beta_draws(alpha: np.ndarray, beta: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One beta draw per row, the same for the same key and parameters."""
    draws = Draws(keys)
    difference = log_gamma_draws(beta, draws) - log_gamma_draws(alpha, draws)
    return 1 / (1 + np.exp(np.clip(difference, -700, 700)))


def exploration_ranking(scored: DataFrame, seed: int = 1, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each client's phones by a draw from their answer rate's distribution, highest first.

    A number with few calls has a wide distribution and so comes first now and
    then; one that was often dialled in vain hardly ever does.
    """
    alpha, beta, _ = fit_beta_prior(scored)
    if not all(_PRIOR_RANGE[0] < x < _PRIOR_RANGE[1] for x in (alpha, beta)):
        alpha = beta = 1.0

    @F.pandas_udf("double")
    def draw(answered: pd.Series, missed: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(beta_draws(alpha + answered.to_numpy(), beta + missed.to_numpy(), key.to_numpy()))

    # A null phone and an empty one hash alike, so the key also says which it is.
    key = F.xxhash64("client_id", "phone", F.col("phone").isNull(), F.lit(seed))
    drawn = draw("phone_answered", F.col("phone_attempts") - F.col("phone_answered"), key)
    pairs = materialize(
        scored.select("client_id", "phone", "phone_attempts", "phone_answered", "client_phones", drawn.alias("drawn_rate")),
        "drawn_rates",
    )
    order = [F.col("drawn_rate").desc(), F.col("phone").asc_nulls_first()]
    ranked = positions(pairs, ["client_id"], order, "phone_rank", "client_phones", cfg.hot_group_rows)
    return ranked.select("client_id", "phone", "phone_attempts", "phone_answered", "drawn_rate", "phone_rank")
