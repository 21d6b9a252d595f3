"""Trends, waits, probabilities and intervals against SQL, slow versions and their own laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_AS_OF
from dialwise.operators import certainty, exploration, kpis, overlap, trends
from dialwise.operators.scope import later_calls
from dialwise.plans import jobs
from dialwise.sources.tables import Tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trends_match_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(jobs.campaign_answer_drops(spark, tables), duck(tables), trends.CAMPAIGN_ANSWER_DROPS_SQL)
    assert_same(jobs.time_to_next_answer(spark, tables), duck(tables), trends.TIME_TO_NEXT_ANSWER_SQL)


def test_a_planted_drop_is_found(spark):
    # Made-up calls of one campaign: half are answered for ten days, then a tenth.
    n, day = F.col("id"), F.floor(F.col("id") / 100).cast("int")
    calls = spark.range(2000).select(
        F.lit(7).alias("campaign_id"),
        F.date_add(F.lit("2026-03-01").cast("date"), day).cast("timestamp_ntz").alias("called_at"),
        (n % 10 < F.when(day < 10, 5).otherwise(1)).alias("connected"),
    )
    row = trends.campaign_answer_drops(calls).first()
    assert str(row.last_good_day) == "2026-03-10" and row.is_drop
    assert (row.rate_before, row.rate_after) == (0.5, 0.1)


def test_overlap_is_close_to_exact_counts(spark, sf0001):
    called = {}
    for r in jobs.scoped_calls(spark, sf0001).where("campaign_id is not null").select("campaign_id", "client_id").distinct().collect():
        called.setdefault(r.campaign_id, set()).add(r.client_id)
    rows = jobs.campaign_overlap(spark, sf0001).collect()
    assert len(rows) == len(called) * (len(called) - 1) // 2
    for r in rows:
        a, b = called[r.campaign_a], called[r.campaign_b]
        assert (r.clients_a, r.clients_b, r.shared_clients) == (len(a), len(b), len(a & b))
    large = spark.range(600_000).select((F.col("id") % 2).alias("campaign_id"), F.floor(F.col("id") / 3).alias("client_id"))
    row = overlap.campaign_overlap(large).first()
    assert all(abs(x - 200_000) < 4000 for x in (row.clients_a, row.clients_b, row.shared_clients))


@pytest.mark.parametrize("alpha,beta", [(0.3, 0.8), (1.0, 1.0), (2.5, 40.0)])
def test_draws_follow_the_beta_distribution(alpha, beta):
    n = 40_000
    keys = np.arange(n)
    drawn = exploration.beta_draws(np.full(n, alpha), np.full(n, beta), keys)
    expected = np.random.default_rng(2).beta(alpha, beta, 400_000)
    for q in np.linspace(0.05, 0.95, 10):
        assert abs((drawn < np.quantile(expected, q)).mean() - q) < 0.012
    assert (exploration.beta_draws(np.full(5, alpha), np.full(5, beta), keys[:5]) == drawn[:5]).all()


def test_exploration_repeats_for_a_seed(spark, sf0001):
    def run(seed):
        rows = jobs.exploration_ranking(spark, sf0001, seed=seed).collect()
        return {(r.client_id, r.phone): (r.drawn_rate, r.phone_rank) for r in rows}

    first = run(1)
    assert first == run(1) != run(2)
    for client in {c for c, _ in first}:
        mine = sorted((rank, -rate) for (c, _), (rate, rank) in first.items() if c == client)
        assert [m[0] for m in mine] == list(range(1, len(mine) + 1)) and mine == sorted(mine, key=lambda m: (m[1], m[0]))


def pooled(points):
    """Isotonic fit of (score, calls, answers), by merging neighbours that fall."""
    blocks = []
    for score, calls, answers in sorted(points):
        blocks.append([calls, answers, [score]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            calls, answers, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + calls, blocks[-1][1] + answers, blocks[-1][2] + scores]
    return [(s, answers / calls) for calls, answers, scores in blocks for s in scores]


def test_answer_probabilities_match_a_slow_fit(spark, sf0001):
    t = Tables(spark, sf0001)
    past = "2026-03-22 12:00:00"
    outcomes = kpis.later_outcomes(later_calls(t.calls(), past, 30), t.outcome_flags())
    seen = kpis.match_pairs(jobs.scored_pairs(spark, sf0001, past), outcomes)
    points = seen.groupBy(F.round("final_score", 9)).agg(F.sum("later_attempts"), F.sum("later_hits")).collect()
    xs, ys = zip(*pooled(map(tuple, points)))
    rows = jobs.answer_probabilities(spark, sf0001).collect()
    assert len(rows) > 100
    for r in rows:
        assert r.answer_probability == pytest.approx(np.interp(round(r.final_score, 9), xs, ys), abs=1e-9)


def test_no_past_calls_leave_the_probability_open(spark, sf0001):
    scored = jobs.scored_pairs(spark, sf0001).limit(5)
    outcomes = spark.createDataFrame([], "client_id bigint, phone string, later_attempts bigint, later_hits bigint")
    rows = certainty.answer_probabilities(scored, scored, outcomes).collect()
    assert len(rows) == 5 and {r.answer_probability for r in rows} == {None}


def test_intervals_hold_the_kpis_and_match_a_plain_bootstrap(spark, sf0001):
    t = Tables(spark, sf0001)
    ranked = jobs.rank_phones(jobs.scored_pairs(spark, sf0001))
    outcomes = certainty.pair_outcomes(t.calls(), t.outcome_flags(), ranked, DEFAULT_AS_OF).cache()
    rows = {r.kpi: r for r in certainty.kpi_intervals(outcomes).collect()}
    assert rows == {r.kpi: r for r in certainty.kpi_intervals(outcomes.repartition(5)).collect()}
    lift = jobs.grade_lift(spark, sf0001).first()
    assert (rows["hit_rate_a"].value, rows["hit_rate_e"].value, rows["lift"].value) == pytest.approx(tuple(lift))
    assert rows["reduction"].value == pytest.approx(jobs.attempt_reduction(spark, sf0001).first().reduction)
    assert rows["best_phone_accuracy"].value == pytest.approx(jobs.best_phone_accuracy(spark, sf0001).first().accuracy)

    counts = np.array([tuple(r) for r in outcomes.collect()])
    rng = np.random.default_rng(5)
    draws = np.array([certainty._kpis(counts[rng.integers(0, len(counts), len(counts))].sum(axis=0)[None])[0] for _ in range(2000)])
    for i, kpi in enumerate(certainty.KPI_TARGETS):
        low, high = np.nanquantile(draws[:, i], [0.025, 0.975])
        assert abs(rows[kpi].low - low) < (high - low) / 4 and abs(rows[kpi].high - high) < (high - low) / 4
