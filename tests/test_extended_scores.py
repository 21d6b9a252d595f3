"""The extended score reduces to the current one and stays in range."""

import pytest
from pyspark.sql import functions as F

from dialwise.operators.extended import ExtendedWeights, with_extended_scores
from dialwise.plans import jobs


def test_zero_extra_weights_give_the_current_score(spark, sf001):
    scored = jobs.scored_pairs(spark, sf001)
    base = ExtendedWeights(
        phone_rate=0.6, phone_recency=0.2, phone_rest=0.2, phone_right_party=0.0, phone_talk=0.0,
        client_rate=0.6, client_recency=0.2, client_rest=0.2, client_right_party=0.0,
    )
    df = with_extended_scores(scored, base)
    assert df.where(F.abs(F.col("extended_final_score") - F.col("final_score")) > 1e-9).count() == 0
    assert df.where(F.col("extended_grade") != F.col("grade")).count() == 0


def test_extended_scores_in_range(spark, sf001):
    df = jobs.extended_scores(spark, sf001)
    assert df.count() == jobs.layer_scores(spark, sf001).count()
    bounds = df.agg(F.min("extended_final_score"), F.max("extended_final_score"), F.min("talk_factor"), F.max("talk_factor")).first()
    assert 0 <= bounds[0] <= bounds[1] <= 100 and 0 <= bounds[2] <= bounds[3] <= 1


def test_weights_must_sum_to_one():
    with pytest.raises(ValueError):
        ExtendedWeights(phone_rate=0.9)
