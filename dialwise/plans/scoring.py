"""The contact-score job: scope, label, measure, score, rank, attach codes.

Physical shape: one scan of the call log with the history bounds pushed into
it; the right-party types are broadcast; one shuffle on (client, phone) for
the pair metrics; the pair metrics are written once as a table in the shared folder; the client
roll-up (partial then final aggregate) and its join back, the skew check, the
ranking window and every report read that table; the client directory joins
on client_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_AS_OF, DEFAULT_CONFIG, ScoreConfig
from dialwise.operators.metrics import (
    CLIENT_METRIC_COLUMNS,
    PHONE_METRIC_COLUMNS,
    phone_metrics,
    with_client_metrics,
)
from dialwise.operators.ranking import rank_phones
from dialwise.operators.scope import label_calls, scope_calls
from dialwise.operators.scoring import with_factors, with_scores
from dialwise.sources.workspace import materialize

SCORE_COLUMNS = ["phone_score", "client_score", "final_score", "grade"]

CONTACT_SCORE_COLUMNS = (
    ["client_id", "client_code", "phone", "phone_rank", "is_best_phone"]
    + PHONE_METRIC_COLUMNS
    + CLIENT_METRIC_COLUMNS
    + SCORE_COLUMNS
)


def score_scoped(
    scoped: DataFrame,
    outcome_flags: DataFrame,
    as_of=DEFAULT_AS_OF,
    cfg: ScoreConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Scored pairs (metrics, factors, layer scores, grade) from already scoped calls.

    The pair metrics are written once to the shared folder: the call log is
    then scanned and aggregated a single time, and the client roll-up, its
    join back, the skew check and the ranking all read the much smaller pair
    table.
    """
    labelled = label_calls(scoped, outcome_flags, cfg)
    pairs = materialize(phone_metrics(labelled, as_of, cfg), "pair_metrics")
    return with_scores(with_factors(with_client_metrics(pairs, cfg=cfg), cfg), cfg)


def score_calls(
    calls: DataFrame,
    outcome_flags: DataFrame,
    as_of=DEFAULT_AS_OF,
    cfg: ScoreConfig = DEFAULT_CONFIG,
    since=None,
) -> DataFrame:
    """Scored, unranked pairs over the calls in ``[since, as_of]``."""
    return score_scoped(scope_calls(calls, as_of, since, cfg), outcome_flags, as_of, cfg)


def attach_client_code(scores: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join to the directory: unknown clients keep a null code."""
    return scores.join(clients.select("client_id", "client_code"), "client_id", "left")


def contact_scores_from_scored(scored: DataFrame, clients: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rank scored pairs, attach the business code and project the 30 columns."""
    ranked = rank_phones(scored, cfg)
    return attach_client_code(ranked, clients).select(CONTACT_SCORE_COLUMNS)


def contact_scores(
    calls: DataFrame,
    outcome_flags: DataFrame,
    clients: DataFrame,
    as_of=DEFAULT_AS_OF,
    cfg: ScoreConfig = DEFAULT_CONFIG,
    since=None,
) -> DataFrame:
    """The score table: one row per scored (client, phone) pair, 30 columns."""
    scored = score_calls(calls, outcome_flags, as_of, cfg, since)
    return contact_scores_from_scored(scored, clients, cfg)


def with_as_of(df: DataFrame, as_of) -> DataFrame:
    """Prefix ``as_of_date`` and ``as_of`` columns, as stored in snapshots."""
    from dialwise.functions.columns import ntz

    return df.select(
        F.to_date(ntz(as_of)).alias("as_of_date"), ntz(as_of).alias("as_of"), *df.columns
    )
