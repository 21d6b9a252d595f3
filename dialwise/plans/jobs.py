"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``call_attempts``, ``outcome_flags``, ``client_directory``,
``propensity_scores``, ``dialer_export`` and ``message_attempts`` as ``<name>.parquet``.  Every job
returns a DataFrame and takes its model parameters as keyword arguments with
the production defaults.  Scoring jobs first write the pair metrics once to
the shared folder, so the call log is scanned a single time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_AS_OF, DEFAULT_CONFIG, V3_0_CONFIG
from dialwise.functions.columns import ntz
from dialwise.operators import (
    alternatives,
    bands,
    call_hours,
    certainty,
    channels,
    experiments,
    exploration,
    graph,
    kpis,
    learning,
    overlap,
    queues,
    rates,
    step_history,
    trends,
)
from dialwise.operators import quality as _quality
from dialwise.operators.export import validation_summary
from dialwise.operators.metrics import PAIR_KEY
from dialwise.operators.metrics import client_metrics as client_rollup
from dialwise.operators.metrics import phone_metrics as pair_rollup
from dialwise.operators.ranking import rank_phones
from dialwise.operators.ranking import shared_ranks as shared_rank_pairs
from dialwise.operators.scope import CALL_COLUMNS, label_calls, later_calls, scope_calls, scope_rolling
from dialwise.operators.scoring import with_breakdown, with_scores
from dialwise.plans import publishing
from dialwise.plans.scoring import contact_scores_from_scored, score_calls, score_scoped
from dialwise.sources.tables import Tables
from dialwise.sources.workspace import new_run_dir

# --------------------------------------------------------------------------
# The scoring chain
# --------------------------------------------------------------------------


def scoped_calls(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Calls that feed the score: known client, ``since <= called_at <= as_of``."""
    return scope_calls(Tables(spark, tables_dir).calls(), as_of, since)


def labelled_calls(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Scoped calls labelled unanswered / right_party / third_party."""
    t = Tables(spark, tables_dir)
    labelled = label_calls(scope_calls(t.calls(), as_of, since, cfg), t.outcome_flags(), cfg)
    return labelled.select(
        "call_id", "client_id", "phone", "called_at", "connected", "outcome_id", "outcome", "is_right_party"
    )


def phone_metrics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Thirteen behaviour metrics per (client, phone)."""
    t = Tables(spark, tables_dir)
    labelled = label_calls(scope_calls(t.calls(), as_of, since, cfg), t.outcome_flags(), cfg)
    return pair_rollup(labelled, as_of, cfg)


def client_metrics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Client roll-up of the pair metrics."""
    return client_rollup(phone_metrics(spark, tables_dir, as_of, since, cfg))


def scored_pairs(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Unranked scored pairs with every metric, factor and score (pair table written once)."""
    t = Tables(spark, tables_dir)
    return score_calls(t.calls(), t.outcome_flags(), as_of, cfg, since)


def score_factors(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Recency and fatigue step factors of each pair and its client."""
    return scored_pairs(spark, tables_dir, as_of, since, cfg).select(
        *PAIR_KEY, "phone_recency", "client_recency", "phone_fatigue", "client_fatigue"
    )


def layer_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Phone and client layer scores, final score and grade."""
    return scored_pairs(spark, tables_dir, as_of, since, cfg).select(
        *PAIR_KEY, "phone_score", "client_score", "final_score", "grade"
    )


def phone_ranking(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Each client's phones in dial order, with the best one flagged."""
    ranked = rank_phones(scored_pairs(spark, tables_dir, as_of, since, cfg), cfg)
    return ranked.select(*PAIR_KEY, "phone_rank", "is_best_phone")


def contact_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """The score table: 30 columns per scored pair, ranked, with business codes."""
    t = Tables(spark, tables_dir)
    scored = score_calls(t.calls(), t.outcome_flags(), as_of, cfg, since)
    return contact_scores_from_scored(scored, t.clients(), cfg)


def shared_ranks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Ranks by phone score alone; equal scores share a position."""
    ranked = shared_rank_pairs(scored_pairs(spark, tables_dir, as_of, since, cfg), cfg)
    return ranked.select(*PAIR_KEY, "phone_score", "shared_rank")


def rolling_history_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, months: int = 6, cfg=DEFAULT_CONFIG) -> DataFrame:
    """The score table over the last ``months`` calendar months instead of a fixed start."""
    t = Tables(spark, tables_dir)
    scored = score_scoped(scope_rolling(t.calls(), as_of, months), t.outcome_flags(), as_of, cfg)
    return contact_scores_from_scored(scored, t.clients(), cfg)


def score_breakdown(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Six point contributions that add up to each final score."""
    return with_breakdown(scored_pairs(spark, tables_dir, as_of, None, cfg), cfg).select(
        *PAIR_KEY,
        "pts_phone_rate",
        "pts_phone_recency",
        "pts_phone_rest",
        "pts_client_rate",
        "pts_client_recency",
        "pts_client_rest",
        "final_score",
    )


def scores_v3_0(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scores of the earlier model version (client layer without recency)."""
    ranked = rank_phones(scored_pairs(spark, tables_dir, as_of, None, V3_0_CONFIG), V3_0_CONFIG)
    return ranked.select(*PAIR_KEY, "phone_rank", "phone_score", "client_score", "final_score", "grade")


# --------------------------------------------------------------------------
# Queues
# --------------------------------------------------------------------------


def best_phones(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, cfg=DEFAULT_CONFIG) -> DataFrame:
    return queues.best_phones(contact_scores(spark, tables_dir, as_of, None, cfg), cfg)


def ordered_queue(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, cfg=DEFAULT_CONFIG) -> DataFrame:
    return queues.ordered_queue(contact_scores(spark, tables_dir, as_of, None, cfg), cfg)


def top_phones(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n: int = 2) -> DataFrame:
    return queues.top_phones(contact_scores(spark, tables_dir, as_of), n)


def priority_queue(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, grades=("A", "B")) -> DataFrame:
    return queues.priority_queue(contact_scores(spark, tables_dir, as_of), grades)


def dominant_phones(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, min_gap: float = 0.30) -> DataFrame:
    return queues.dominant_phones(contact_scores(spark, tables_dir, as_of), min_gap)


def capacity_queue(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return queues.capacity_queue(contact_scores(spark, tables_dir, as_of))


def combined_queue(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    best = queues.best_phone_rows(contact_scores(spark, tables_dir, as_of))
    return queues.combined_queue(best, t.propensity())


def grade_filter(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, grades=("E",)) -> DataFrame:
    return queues.grade_filter(contact_scores(spark, tables_dir, as_of), grades)


def global_top_n(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n: int = 1000) -> DataFrame:
    scores = contact_scores(spark, tables_dir, as_of)
    return queues.global_top_n(queues.best_phone_rows(scores), n)


# --------------------------------------------------------------------------
# Interpretation bands
# --------------------------------------------------------------------------


def phone_bands(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bands.phone_bands(phone_metrics(spark, tables_dir, as_of))


def client_profiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bands.client_profiles(client_metrics(spark, tables_dir, as_of))


def rest_pressure_bands(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bands.rest_pressure_bands(scored_pairs(spark, tables_dir, as_of))


def grade_actions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bands.grade_actions(scored_pairs(spark, tables_dir, as_of))


def removal_candidates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bands.removal_candidates(phone_metrics(spark, tables_dir, as_of))


def shared_phones(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bands.shared_phones(phone_metrics(spark, tables_dir, as_of))


def grade_distribution(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ranked = rank_phones(scored_pairs(spark, tables_dir, as_of))
    return kpis.grade_distribution(ranked)


def directory_misses(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    # One row per client, so a client with very many numbers costs one row in the join.
    clients = client_metrics(spark, tables_dir, as_of).select(
        "client_id", F.col("client_phones").alias("pairs"), "client_attempts"
    )
    return clients.join(Tables(spark, tables_dir).clients().select("client_id"), "client_id", "left_anti")


# --------------------------------------------------------------------------
# Monitoring KPIs
# --------------------------------------------------------------------------


def _later(t: Tables, as_of, horizon_days: int) -> DataFrame:
    return later_calls(t.calls(), as_of, horizon_days)


def hit_rate_by_grade(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30, hit: str = "connected") -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes = kpis.later_outcomes(_later(t, as_of, horizon_days), t.outcome_flags(), hit)
    return kpis.hit_rate_by_grade(scored_pairs(spark, tables_dir, as_of), outcomes)


def grade_lift(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30, hit: str = "connected") -> DataFrame:
    return kpis.grade_lift(hit_rate_by_grade(spark, tables_dir, as_of, horizon_days, hit))


def attempt_reduction(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, period_days: int = 30) -> DataFrame:
    return kpis.attempt_reduction(Tables(spark, tables_dir).calls(), as_of, period_days)


def best_phone_accuracy(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    best = queues.best_phone_rows(rank_phones(scored_pairs(spark, tables_dir, as_of)))
    return kpis.best_phone_accuracy(best, _later(t, as_of, horizon_days), t.outcome_flags())


def score_calibration(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes = kpis.later_outcomes(_later(t, as_of, horizon_days), t.outcome_flags())
    return kpis.score_calibration(scored_pairs(spark, tables_dir, as_of), outcomes)


def campaign_grade_mix(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes = kpis.later_outcomes(
        _later(t, as_of, horizon_days), t.outcome_flags(), extra_keys=("campaign_id",)
    )
    return kpis.campaign_grade_mix(scored_pairs(spark, tables_dir, as_of), outcomes)


def weight_grid_backtest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30, weights=(0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes = kpis.later_outcomes(_later(t, as_of, horizon_days), t.outcome_flags())
    return kpis.weight_grid_backtest(scored_pairs(spark, tables_dir, as_of), outcomes, weights)


def _two_runs(spark: SparkSession, tables_dir: str, t0, t1) -> tuple[DataFrame, DataFrame]:
    """Score tables at ``t0`` and ``t1``, computed together in one keyed job."""
    t = Tables(spark, tables_dir)
    both = publishing.score_instants(t.calls(), t.outcome_flags(), t.clients(), [t0, t1])
    return both.where(F.col("as_of") == ntz(t0)), both.where(F.col("as_of") == ntz(t1))


def grade_transitions(spark: SparkSession, tables_dir: str, t0="2026-03-21 12:00:00", t1=DEFAULT_AS_OF) -> DataFrame:
    before, after = _two_runs(spark, tables_dir, t0, t1)
    return kpis.grade_transitions(queues.best_phone_rows(before), queues.best_phone_rows(after))


def grade_drift(spark: SparkSession, tables_dir: str, t0="2026-03-21 12:00:00", t1=DEFAULT_AS_OF) -> DataFrame:
    before, after = _two_runs(spark, tables_dir, t0, t1)
    return kpis.grade_drift(before, after)


def snapshot_changes(spark: SparkSession, tables_dir: str, t0="2026-03-21 12:00:00", t1=DEFAULT_AS_OF) -> DataFrame:
    before, after = _two_runs(spark, tables_dir, t0, t1)
    return kpis.snapshot_changes(before, after)


def kpi_backtest(
    spark: SparkSession,
    tables_dir: str,
    instants=("2026-02-01 12:00:00", "2026-03-01 12:00:00", "2026-04-01 12:00:00", "2026-05-01 12:00:00"),
    horizon_days: int = 30,
) -> DataFrame:
    """The manual's KPIs replayed at several past instants, all scored in one job."""
    from dialwise.plans.backtest import kpi_backtest as replay

    t = Tables(spark, tables_dir)
    return replay(t.calls(), t.outcome_flags(), t.clients(), instants, horizon_days)


# --------------------------------------------------------------------------
# Data quality and reach
# --------------------------------------------------------------------------



def call_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _quality.call_log_quality(t.calls(), t.outcome_flags())


def repeated_call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.repeated_call_records(Tables(spark, tables_dir).calls())


def flag_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _quality.flag_coverage(t.calls(), t.outcome_flags())


def most_dialled_phones(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return _quality.most_dialled_phones(Tables(spark, tables_dir).calls(), k)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.approx_distinct_counts(Tables(spark, tables_dir).calls())


def approx_talk_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.approx_talk_quantiles(Tables(spark, tables_dir).calls())


def approx_score_quantiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _quality.approx_score_quantiles(scored_pairs(spark, tables_dir, as_of))


# --------------------------------------------------------------------------
# Dialler export, curated log, snapshots and queues
# --------------------------------------------------------------------------


def dialer_export_validation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every line's validity; the quarantine and the report per file are written beside it."""
    folder = target or new_run_dir(spark, "export")
    return validation_summary(publishing.publish_validation(Tables(spark, tables_dir).dialer_export(), folder))


def dialer_export_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merged call log, written as a committed version of a call-log table."""
    t = Tables(spark, tables_dir)
    root = target or new_run_dir(spark, "call_log")
    return publishing.publish_merged_log(t.calls(), t.dialer_export(), root).select(*CALL_COLUMNS)


def call_log_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return publishing.load_call_log(Tables(spark, tables_dir).calls(), target or new_run_dir(spark, "curated_calls"))


def score_snapshot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    scores = contact_scores(spark, tables_dir, as_of)
    return publishing.snapshot_scores(scores, as_of, target or new_run_dir(spark, "snapshots"))


def dialer_queue_export(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    queue = queues.priority_queue(contact_scores(spark, tables_dir, as_of))
    return publishing.export_queue(queue, as_of, target or new_run_dir(spark, "dialer_queue"))


def score_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2026, 4, 1),
    last_day: dt.date = dt.date(2026, 4, 21),
    time_of_day: str = "12:00:00",
    target: str | None = None,
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return publishing.backfill_snapshots(
        t.calls(), t.outcome_flags(), t.clients(), first_day, last_day,
        target or new_run_dir(spark, "backfill"), time_of_day,
    )


def daily_contact_run(spark: SparkSession, tables_dir: str, as_of="2026-07-01 06:00:00", run_root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return publishing.daily_run(
        t.calls(), t.outcome_flags(), t.clients(), t.dialer_export(), as_of,
        run_root or new_run_dir(spark, "daily_run"),
    )


# --------------------------------------------------------------------------
# Rate refinements, calling hours and experiments
# --------------------------------------------------------------------------


def smoothed_answer_rates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, m: float = 10.0) -> DataFrame:
    return rates.smoothed_answer_rates(scored_pairs(spark, tables_dir, as_of), m)


def wilson_bounds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, z: float = 1.96) -> DataFrame:
    return rates.wilson_bounds(phone_metrics(spark, tables_dir, as_of), z)


def empirical_bayes_prior(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rates.empirical_bayes_prior(phone_metrics(spark, tables_dir, as_of))


def decayed_answer_rates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, half_life_days: float = 30.0) -> DataFrame:
    return rates.decayed_answer_rates(scoped_calls(spark, tables_dir, as_of), as_of, half_life_days)


def best_calling_hour(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, min_attempts: int = 5) -> DataFrame:
    return rates.best_calling_hour(scoped_calls(spark, tables_dir, as_of), min_attempts)


def best_hour_queue(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, hour: int | None = 10
) -> DataFrame:
    hours = best_calling_hour(spark, tables_dir, as_of)
    return queues.best_hour_queue(queues.best_phone_rows(contact_scores(spark, tables_dir, as_of)), hours, hour)


def hourly_answer_rates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rates.hourly_answer_rates(label_calls(scope_calls(t.calls(), as_of), t.outcome_flags()))


def ab_test_assignment(spark: SparkSession, tables_dir: str, salt: str = "contact-2026") -> DataFrame:
    t = Tables(spark, tables_dir)
    return experiments.assign_arms(t.clients(), t.calls(), salt)


def ab_test_readout(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, salt: str = "contact-2026", horizon_days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    assignment = experiments.assign_arms(t.clients(), t.calls(), salt)
    later = label_calls(_later(t, as_of, horizon_days), t.outcome_flags())
    return experiments.ab_readout(assignment, later)


# --------------------------------------------------------------------------
# Learned weights and hit probabilities, client groups
# --------------------------------------------------------------------------


def weight_calibration(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes = kpis.later_outcomes(_later(t, as_of, horizon_days), t.outcome_flags())
    return learning.fit_weights(learning.calibration_rows(scored_pairs(spark, tables_dir, as_of), outcomes))


def _past_weights(spark: SparkSession, tables_dir: str, as_of, lookback_days: int) -> dict[str, float]:
    """Weights calibrated on the outcomes of the ``lookback_days`` before ``as_of``."""
    t = Tables(spark, tables_dir)
    train_at = dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=lookback_days)
    outcomes = kpis.later_outcomes(_later(t, train_at, lookback_days), t.outcome_flags())
    return alternatives.calibrated_weights(learning.calibration_rows(scored_pairs(spark, tables_dir, train_at), outcomes))


def calibrated_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30) -> DataFrame:
    """Every pair scored with weights learned from calls up to ``as_of``, beside today's score."""
    weights = _past_weights(spark, tables_dir, as_of, lookback_days)
    return alternatives.calibrated_scores(scored_pairs(spark, tables_dir, as_of), weights)


def smoothed_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, m: float = 10.0) -> DataFrame:
    """Scores, grades and ranks from answer rates stabilised for numbers with few calls."""
    ranked = rank_phones(alternatives.with_smoothed_scores(scored_pairs(spark, tables_dir, as_of), m))
    return ranked.select(
        "client_id",
        "phone",
        "phone_rank",
        F.col("phone_answer_rate").alias("smoothed_phone_rate"),
        F.col("client_answer_rate").alias("smoothed_client_rate"),
        "phone_score",
        "client_score",
        "final_score",
        "grade",
    )


def score_comparison(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30) -> DataFrame:
    """How well today's score and its alternatives rank the calls of the ``horizon_days`` after ``as_of``.

    Every alternative is a function of the same scored pairs, so they are
    computed side by side without a join.
    """
    from dialwise.operators.extended import with_extended_scores

    t = Tables(spark, tables_dir)
    weights = _past_weights(spark, tables_dir, as_of, lookback_days=30)
    model = _hit_model(spark, tables_dir, as_of, lookback_days=30)
    scored = learning.with_hit_probability(model, scored_pairs(spark, tables_dir, as_of))
    pairs = with_extended_scores(scored).withColumns(
        {
            "current": F.col("final_score"),
            "extended": F.col("extended_final_score"),
            "learned": F.col("hit_probability"),
            "calibrated": alternatives.weighted_score(weights),
        }
    )
    pairs = with_scores(pairs, V3_0_CONFIG).withColumn("v3_0", F.col("final_score"))
    pairs = alternatives.with_smoothed_scores(pairs).withColumn("smoothed", F.col("final_score"))
    outcomes = kpis.later_outcomes(_later(t, as_of, horizon_days), t.outcome_flags())
    models = ["current", "v3_0", "smoothed", "calibrated", "extended", "learned"]
    return alternatives.score_comparison(pairs, outcomes, models)


def factor_answer_rates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How often calls made at each recency and fatigue step were answered."""
    return step_history.factor_answer_rates(scoped_calls(spark, tables_dir, as_of))


def score_drift_alerts(
    spark: SparkSession, tables_dir: str, t0="2026-03-21 12:00:00", t1=DEFAULT_AS_OF, min_drop: float = 20.0
) -> DataFrame:
    """Clients whose best-phone score fell by more than ``min_drop`` points from ``t0`` to ``t1``."""
    before, after = _two_runs(spark, tables_dir, t0, t1)
    return kpis.score_drift_alerts(queues.best_phone_rows(before), queues.best_phone_rows(after), min_drop)


def channel_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Contact score of every client by voice, chat and text message."""
    messages = Tables(spark, tables_dir).messages()
    attempts = channels.channel_attempts(scoped_calls(spark, tables_dir, as_of, since), messages, as_of, since)
    return channels.channel_scores(attempts, as_of)


def message_fallback_queue(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clients to message because their best phone is only grade C, in sending order."""
    return channels.message_fallback_queue(
        contact_scores(spark, tables_dir, as_of), channel_scores(spark, tables_dir, as_of)
    )


def _hit_model(spark: SparkSession, tables_dir: str, as_of, lookback_days: int):
    """The hit model of ``learned_hit_probability`` alone."""
    t = Tables(spark, tables_dir)
    train_at = dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=lookback_days)
    outcomes = kpis.later_outcomes(_later(t, train_at, lookback_days), t.outcome_flags())
    return learning.fit_hit_model(learning.hit_training_rows(scored_pairs(spark, tables_dir, train_at), outcomes))


def learned_hit_probability(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30) -> DataFrame:
    """Boosted trees trained on scores ``lookback_days`` before ``as_of``, applied at ``as_of``.

    Without past calls to learn from, the probability is null.

    Both scorings run together in one keyed job; the training labels come
    from calls after the training instant up to ``as_of``, so nothing after
    ``as_of`` is read.
    """
    t = Tables(spark, tables_dir)
    train_at = dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=lookback_days)
    train_scored, scored = _two_runs(spark, tables_dir, train_at, as_of)
    outcomes = kpis.later_outcomes(_later(t, train_at, lookback_days), t.outcome_flags())
    training = learning.hit_training_rows(train_scored, outcomes)
    if training.isEmpty():
        return scored.select("client_id", "phone", F.lit(None).cast("double").alias("hit_probability"))
    return learning.predict_hits(learning.fit_hit_model(training), scored)


def shared_phone_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.shared_phone_groups(Tables(spark, tables_dir).calls())


def incremental_phone_metrics(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, batches: int = 4, state_root: str | None = None
) -> DataFrame:
    """Pair metrics from an incrementally maintained state.

    The call log is applied in ``batches`` batches of increasing call_id (its
    filing order, so batches carry late-filed calls with old call times),
    then the metrics are read at ``as_of``.
    """
    from dialwise.plans import incremental

    t = Tables(spark, tables_dir)
    calls = t.calls()
    root = state_root or new_run_dir(spark, "pair_state")
    # Batch bounds need not be exact (the result does not depend on them), so
    # a bounded sketch is used rather than an exact quantile.
    bounds = calls.approxQuantile("call_id", [i / batches for i in range(1, batches)], 0.001)
    top = calls.agg(F.max("call_id")).first()[0]
    if top is None:
        return incremental.metrics_at(incremental.partial_state(calls), t.outcome_flags(), as_of, calls=calls)
    for upto in sorted({int(b) for b in bounds}) + [int(top)]:
        incremental.apply_batch(calls, root, upto)
    state = incremental.read_state(spark, root, DEFAULT_CONFIG.since, as_of)
    return incremental.metrics_at(state, t.outcome_flags(), as_of, calls=calls)


def extended_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Extended score (right-party rate and talk time weighed in) beside the current one."""
    from dialwise.operators.extended import EXTENDED_COLUMNS, with_extended_scores

    return with_extended_scores(scored_pairs(spark, tables_dir, as_of)).select(EXTENDED_COLUMNS)


# --------------------------------------------------------------------------
# What the history proves: trends, waits, probabilities and intervals
# --------------------------------------------------------------------------


def campaign_answer_drops(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Campaigns whose answer rate fell and stayed low, and the last day before the fall."""
    return trends.campaign_answer_drops(scoped_calls(spark, tables_dir, as_of))


def time_to_next_answer(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How long numbers take to answer again after an answered call."""
    return trends.time_to_next_answer(labelled_calls(spark, tables_dir, as_of), as_of)


def campaign_overlap(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clients that every two campaigns call, and those called by both."""
    return overlap.campaign_overlap(scoped_calls(spark, tables_dir, as_of))


def exploration_ranking(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = 1) -> DataFrame:
    """Each client's phones by a chance draw that gives rarely dialled numbers a turn."""
    return exploration.exploration_ranking(scored_pairs(spark, tables_dir, as_of), seed)


def _days_before(as_of, days: int) -> dt.datetime:
    return dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=days)


def answer_probabilities(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30) -> DataFrame:
    """Every pair's probability of an answer, learned from the last ``lookback_days`` of calls."""
    t = Tables(spark, tables_dir)
    past = _days_before(as_of, lookback_days)
    outcomes = kpis.later_outcomes(_later(t, past, lookback_days), t.outcome_flags())
    return certainty.answer_probabilities(
        scored_pairs(spark, tables_dir, as_of), scored_pairs(spark, tables_dir, past), outcomes
    )


def kpi_intervals(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """The manual's KPIs with the interval that chance leaves them, and whether their targets are met."""
    t = Tables(spark, tables_dir)
    ranked = rank_phones(scored_pairs(spark, tables_dir, as_of))
    return certainty.kpi_intervals(certainty.pair_outcomes(t.calls(), t.outcome_flags(), ranked, as_of, days))


def hourly_call_plan(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, hours=call_hours.HOURS, seats: int | None = None,
    m: float = 10.0, target: str | None = None,
) -> DataFrame:
    """Every client's best phone with the hour to call it, written with one folder per hour."""
    scores = contact_scores(spark, tables_dir, as_of)
    chances = call_hours.hourly_chances(scores, scoped_calls(spark, tables_dir, as_of), hours, m)
    best = queues.best_phone_rows(scores).select("client_id", "client_code", "phone")
    plan = best.join(call_hours.assign_hours(chances, hours, seats), "client_id", "left")
    folder = target or new_run_dir(spark, "hourly_plan")
    plan.write.mode("errorifexists").partitionBy("call_hour").parquet(folder)
    columns = ["client_id", "client_code", "phone", "call_hour", "answer_chance"]
    return spark.read.schema(plan.schema).parquet(folder).select(columns)


def weight_release(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Refitted score weights, released only if they rank the newest calls better."""
    from dialwise.plans.releases import release_weights

    t = Tables(spark, tables_dir)
    release = release_weights(t.calls(), t.outcome_flags(), as_of, target or new_run_dir(spark, "weights"))
    return release.drop("as_of_date", "as_of")
