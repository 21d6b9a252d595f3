"""Fitted models, approximate aggregates, experiments and client groups."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialwise.operators import experiments, graph, kpis, learning, rates
from dialwise.operators.scope import later_calls
from dialwise.plans import jobs
from dialwise.sources.tables import Tables
from tests.compare import duck


def _beta_binomial_ll(a, b, n, k):
    lg = math.lgamma
    return sum(lg(ki + a) - lg(a) + lg(ni - ki + b) - lg(b) - lg(ni + a + b) + lg(a + b) for ni, ki in zip(n, k))


def test_beta_prior_is_the_likelihood_maximum(spark, sf001):
    pairs = jobs.phone_metrics(spark, sf001)
    row = rates.empirical_bayes_prior(pairs).first()
    n, k = zip(*[(r[0], r[1]) for r in pairs.select("phone_attempts", "phone_answered").collect()])
    best = _beta_binomial_ll(row["alpha"], row["beta"], n, k)
    for da, db in [(1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999), (1.001, 1.001), (0.999, 0.999)]:
        assert _beta_binomial_ll(row["alpha"] * da, row["beta"] * db, n, k) <= best + 1e-9
    assert row["prior_mean"] == pytest.approx(row["alpha"] / (row["alpha"] + row["beta"]))
    assert row["pairs"] == len(n)


def _newton_logistic(x, y, iters=100):
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (y - p)
        hess = -(x.T * (p * (1 - p))) @ x
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_weight_calibration_is_the_maximum_likelihood_fit(spark, sf001):
    t = Tables(spark, sf001)
    scored = jobs.scored_pairs(spark, sf001)
    outcomes = kpis.later_outcomes(later_calls(t.calls(), "2026-04-21 12:00:00"), t.outcome_flags())
    rows = learning.calibration_rows(scored, outcomes).collect()
    x = np.array([[r[c] for c in learning.CALIBRATION_FEATURES] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows], dtype=float)
    want = _newton_logistic(x, y)
    got = {r["feature"]: r for r in jobs.weight_calibration(spark, sf001).collect()}
    names = ["intercept"] + learning.CALIBRATION_FEATURES
    for name, w in zip(names, want):
        assert got[name]["weight"] == pytest.approx(w, rel=1e-3, abs=1e-3)
    total = sum(abs(got[n]["weight"]) for n in learning.CALIBRATION_FEATURES)
    assert got["phone_answer_rate"]["normalised_weight"] == pytest.approx(got["phone_answer_rate"]["weight"] / total)
    assert got["intercept"]["normalised_weight"] is None


def _auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l]
    neg = [s for s, l in zip(scores, labels) if not l]
    order = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    # Mann-Whitney with average ranks for ties.
    ranks, i = {}, 0
    values = [s for s, _ in order]
    while i < len(values):
        j = i
        while j + 1 < len(values) and values[j + 1] == values[i]:
            j += 1
        ranks[values[i]] = (i + j) / 2 + 1
        i = j + 1
    rank_sum = sum(ranks[s] for s in pos)
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_boosted_trees_rank_at_least_as_well_as_the_score(spark, sf001):
    t = Tables(spark, sf001)
    as_of = "2026-04-21 12:00:00"
    predicted = jobs.learned_hit_probability(spark, sf001, as_of)
    scored = jobs.scored_pairs(spark, sf001, as_of)
    outcomes = kpis.later_outcomes(later_calls(t.calls(), as_of), t.outcome_flags())
    labelled = kpis.match_pairs(scored.select("client_id", "phone", "final_score"), outcomes)
    cond = (F.col("client_id") == F.col("_c")) & F.col("phone").eqNullSafe(F.col("_p"))
    joined = labelled.join(
        predicted.select(F.col("client_id").alias("_c"), F.col("phone").alias("_p"), "hit_probability"), cond
    ).collect()
    labels = [r["later_hits"] > 0 for r in joined]
    assert 0 < sum(labels) < len(labels)
    auc_model = _auc([r["hit_probability"] for r in joined], labels)
    auc_score = _auc([r["final_score"] for r in joined], labels)
    assert auc_model >= auc_score - 0.02
    assert predicted.count() == scored.count()
    assert predicted.where("hit_probability < 0 or hit_probability > 1").count() == 0


def test_approximate_counts_and_quantiles_are_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = {
        r[0]: r[1:]
        for r in con.execute(
            "SELECT campaign_id, count(*), count(DISTINCT rtrim(phone, ' ')), count(DISTINCT client_id) FROM call_attempts GROUP BY 1"
        ).fetchall()
    }
    for r in jobs.approx_distinct_counts(spark, sf001).collect():
        n, phones, clients = exact[r["campaign_id"]]
        assert r["attempts"] == n
        assert abs(r["approx_phones"] - phones) <= max(0.02 * phones, 2)
        assert abs(r["approx_clients"] - clients) <= max(0.02 * clients, 2)
    talks = {}
    for cid, talk in con.execute(
        "SELECT campaign_id, talk_seconds FROM call_attempts WHERE connected AND talk_seconds >= 0"
    ).fetchall():
        talks.setdefault(cid, []).append(talk)
    for r in jobs.approx_talk_quantiles(spark, sf001).collect():
        values = sorted(talks[r["campaign_id"]])
        n = len(values)
        assert r["connected_calls"] == n and r["p50_talk"] <= r["p90_talk"]
        for q, v in ((0.5, r["p50_talk"]), (0.9, r["p90_talk"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
    scores = sorted(r[0] for r in jobs.layer_scores(spark, sf001).select("final_score").collect())
    n = len(scores)
    quantiles = jobs.approx_score_quantiles(spark, sf001).orderBy("q").collect()
    assert [r["q"] for r in quantiles] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in quantiles:
        positions = [i + 1 for i, x in enumerate(scores) if x == r["final_score"]]
        assert r["pairs"] == n
        assert min(abs(p - r["q"] * n) for p in positions) <= 0.005 * n + 1


def test_arms_depend_only_on_client_and_salt(spark):
    ids = spark.range(1, 200_001).withColumnRenamed("id", "client_id")
    arms = ids.select("client_id", experiments.arm_of(F.col("client_id"), "contact-2026").alias("arm"))
    share = arms.where("arm = 'treatment'").count() / 200_000
    assert 0.49 <= share <= 0.51
    shuffled = ids.repartition(7).select("client_id", experiments.arm_of(F.col("client_id"), "contact-2026").alias("arm"))
    assert arms.exceptAll(shuffled).count() == 0
    other = ids.select("client_id", experiments.arm_of(F.col("client_id"), "other-salt").alias("arm"))
    assert arms.exceptAll(other).count() > 0


def test_ab_readout_counts_every_later_call(spark, sf001):
    assignment = {r[0]: r[1] for r in jobs.ab_test_assignment(spark, sf001).collect()}
    con = duck(sf001)
    later = con.execute(
        """SELECT client_id, connected, outcome_id IN (SELECT outcome_id FROM outcome_flags WHERE flag_id = 2126)
           FROM call_attempts WHERE client_id IS NOT NULL AND called_at > TIMESTAMP '2026-04-21 12:00:00'
           AND called_at <= TIMESTAMP '2026-04-21 12:00:00' + INTERVAL 30 DAY"""
    ).fetchall()
    want = {}
    for cid, connected, flagged in later:
        arm = assignment.get(cid)
        if arm is None:
            continue
        w = want.setdefault(arm, [set(), 0, 0, 0])
        w[0].add(cid)
        w[1] += 1
        w[2] += bool(connected)
        w[3] += bool(connected) and bool(flagged)
    got = {r["arm"]: r for r in jobs.ab_test_readout(spark, sf001).collect()}
    assert set(got) == set(want)
    for arm, (clients, n, hits, rp) in want.items():
        r = got[arm]
        assert (r["clients"], r["later_attempts"], r["later_hits"], r["right_party_contacts"]) == (len(clients), n, hits, rp)


def test_client_groups_match_union_find(spark, odd):
    con = duck(odd)
    links = con.execute(
        """SELECT DISTINCT client_id, rtrim(phone, ' ') FROM call_attempts
           WHERE client_id IS NOT NULL AND client_id <> 1 AND regexp_full_match(rtrim(phone, ' '), '[0-9]{10,11}')
             AND NOT regexp_full_match(rtrim(phone, ' '), '0+')"""
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for cid, phone in links:
        by_phone.setdefault(phone, []).append(cid)
    linked = set()
    for cids in by_phone.values():
        if len(cids) > 1:
            linked.update(cids)
            for c in cids[1:]:
                parent[find(c)] = find(cids[0])
    groups = {}
    for c in linked:
        groups.setdefault(find(c), []).append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r[0]: (r[1], r[2]) for r in jobs.shared_phone_groups(spark, odd).collect()}
    assert got == want


def test_components_follow_long_chains(spark):
    # A made-up chain 1-2-3-...-200 plus a separate triangle.
    edges = [(i + 1, i) for i in range(1, 200)] + [(1001, 1000), (1002, 1001), (1002, 1000)]
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r[0]: r[1] for r in graph.connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 201)}, 1000: 1000, 1001: 1000, 1002: 1000}
