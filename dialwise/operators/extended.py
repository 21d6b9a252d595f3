"""Score variant that also weighs right-party rate and talk time.

The current model computes both metrics but leaves them out of the score.
Here each layer gets extra weighted terms: the right-party rate (share of
answered calls that reached the intended person) and, on the phone layer, a
talk factor stepped on the mean connected talk time (the engagement steps:
60 s, 30 s, 10 s).  Setting the extra weights to zero gives back the current
model exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import ladder, ratio_or_zero
from dialwise.operators.scoring import grade

# Talk-time steps (seconds of mean connected talk) and their factor.
TALK_STEPS = ((60, 1.0), (30, 0.7), (10, 0.4))


@dataclass(frozen=True)
class ExtendedWeights:
    """Weights of the extended layers; each layer's weights sum to 1."""

    phone_rate: float = 0.45
    phone_recency: float = 0.15
    phone_rest: float = 0.15
    phone_right_party: float = 0.15
    phone_talk: float = 0.10
    client_rate: float = 0.50
    client_recency: float = 0.15
    client_rest: float = 0.15
    client_right_party: float = 0.20

    def __post_init__(self) -> None:
        phone = self.phone_rate + self.phone_recency + self.phone_rest + self.phone_right_party + self.phone_talk
        client = self.client_rate + self.client_recency + self.client_rest + self.client_right_party
        if abs(phone - 1) > 1e-12 or abs(client - 1) > 1e-12:
            raise ValueError("extended layer weights must each sum to 1")


def talk_factor(avg_talk, answered):
    """0 when nothing was answered, else the talk-time step."""
    return F.when(answered == 0, F.lit(0.0)).otherwise(ladder(avg_talk, TALK_STEPS, 0.0))


def with_extended_scores(scored: DataFrame, w: ExtendedWeights = ExtendedWeights(), cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add talk_factor, client_right_party_rate and the extended layer, final score and grade."""
    df = scored.withColumns(
        {
            "talk_factor": talk_factor(F.col("phone_avg_talk_seconds"), F.col("phone_answered")),
            "client_right_party_rate": ratio_or_zero(F.col("client_right_party"), F.col("client_answered")),
        }
    )
    phone = (
        F.lit(w.phone_rate) * F.col("phone_answer_rate")
        + F.lit(w.phone_recency) * F.col("phone_recency")
        + F.lit(w.phone_rest) * (F.lit(1.0) - F.col("phone_fatigue"))
        + F.lit(w.phone_right_party) * F.col("phone_right_party_rate")
        + F.lit(w.phone_talk) * F.col("talk_factor")
    )
    client = (
        F.lit(w.client_rate) * F.col("client_answer_rate")
        + F.lit(w.client_recency) * F.col("client_recency")
        + F.lit(w.client_rest) * (F.lit(1.0) - F.col("client_fatigue"))
        + F.lit(w.client_right_party) * F.col("client_right_party_rate")
    )
    df = df.withColumns({"extended_phone_score": phone, "extended_client_score": client})
    final = F.lit(100.0) * (
        F.lit(cfg.phone_weight) * F.col("extended_phone_score") + F.lit(cfg.client_weight) * F.col("extended_client_score")
    )
    return df.withColumn("extended_final_score", final).withColumn(
        "extended_grade", grade(F.col("extended_final_score"), cfg)
    )


EXTENDED_COLUMNS = [
    "client_id",
    "phone",
    "phone_right_party_rate",
    "client_right_party_rate",
    "talk_factor",
    "extended_phone_score",
    "extended_client_score",
    "extended_final_score",
    "extended_grade",
    "final_score",
    "grade",
]
