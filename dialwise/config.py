"""Model constants of the contact score, kept in one frozen configuration.

The score of a (client, phone) pair is

    layer(rate, days, n) = w_rate * rate + w_recency * recency(days)
                           + w_rest * (1 - fatigue(n))
    final_score          = 100 * (w_phone * layer(phone) + w_client * layer(client))

with step ladders for recency and fatigue and a letter grade on the final
score.  Changing the model means building another ``ScoreConfig``; the code
never hard-codes a weight or a threshold.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass

# A ladder is ((threshold, value), ...) tested with ">=" from the top; the
# first match wins and ``default`` applies when none matches.
Ladder = tuple[tuple[float, object], ...]


@dataclass(frozen=True)
class LayerWeights:
    """Weights of one score layer: answer rate, recency and rest (1 - fatigue)."""

    rate: float
    recency: float
    rest: float

    def check(self) -> None:
        total = self.rate + self.recency + self.rest
        if abs(total - 1.0) > 1e-12:
            raise ValueError(f"layer weights must sum to 1, got {total}")


@dataclass(frozen=True)
class ScoreConfig:
    """All parameters of the contact score.

    ``since`` is the inclusive start of the scored history, ``window_days`` the
    length of the trailing window used for fatigue, ``flag_id`` the setting of
    the outcome configuration that marks right-party process types.
    """

    since: str = "2026-01-01 00:00:00"
    window_days: int = 30
    flag_id: int = 2126
    phone_weight: float = 0.7
    client_weight: float = 0.3
    phone_layer: LayerWeights = LayerWeights(0.6, 0.2, 0.2)
    client_layer: LayerWeights = LayerWeights(0.6, 0.2, 0.2)
    # Recency steps on calendar days since the last attempt (both layers).
    recency_steps: Ladder = ((60, 1.0), (30, 0.7), (14, 0.5))
    recency_floor: float = 0.3
    # Fatigue steps on attempts within the trailing window.
    phone_fatigue_steps: Ladder = ((6, 1.0), (4, 0.7), (2, 0.4))
    client_fatigue_steps: Ladder = ((12, 1.0), (8, 0.7), (4, 0.4))
    fatigue_floor: float = 0.0
    # Grade letters on the final score.
    grade_steps: Ladder = ((80, "A"), (60, "B"), (40, "C"), (20, "D"))
    grade_floor: str = "E"
    # Scores, rates and gaps are compared after rounding to this many places,
    # so values equal in exact arithmetic compare equal.
    decimals: int = 9
    # A client with more scored pairs than this is ranked by a distributed
    # sort instead of one window partition.
    hot_group_rows: int = 1_000_000
    # Largest number of rows a side of a join may have to be broadcast.
    broadcast_max_rows: int = 2_000_000

    def __post_init__(self) -> None:
        self.phone_layer.check()
        self.client_layer.check()
        if abs(self.phone_weight + self.client_weight - 1.0) > 1e-12:
            raise ValueError("phone_weight and client_weight must sum to 1")
        if self.window_days <= 0:
            raise ValueError("window_days must be positive")

    def replace(self, **changes) -> "ScoreConfig":
        return dataclasses.replace(self, **changes)


DEFAULT_CONFIG = ScoreConfig()

# Earlier model version: the client layer is 70% answer rate and 30% rest,
# without recency; every other constant is unchanged.
V3_0_CONFIG = ScoreConfig(client_layer=LayerWeights(0.7, 0.0, 0.3))

DEFAULT_AS_OF = "2026-04-21 12:00:00"


def as_text(instant: str | dt.datetime | dt.date) -> str:
    """Normalise an instant given as text, datetime or date to 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    if isinstance(instant, dt.datetime):
        return instant.isoformat(sep=" ")
    if isinstance(instant, dt.date):
        return instant.isoformat() + " 00:00:00"
    return str(instant)
