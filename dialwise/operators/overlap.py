"""Clients that two campaigns share, estimated from one sketch per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialwise.operators.joins import broadcast_checked
from dialwise.sources.workspace import materialize

# 2 ** 16 kept hashes put the standard error at 0.4%; smaller campaigns are counted exactly.
SKETCH_SIZE_LOG2 = 16
# A sketch takes up to half a megabyte; more of them than this are not broadcast.
MAX_BROADCAST_SKETCHES = 200


def campaign_overlap(scoped: DataFrame) -> DataFrame:
    """Clients of every two campaigns, and those called by both.

    The calls are read once into theta sketches, whose intersections estimate
    the shared clients, so the clients themselves are never joined.
    """
    known = scoped.where(F.col("campaign_id").isNotNull())
    sketches = materialize(
        known.groupBy("campaign_id").agg(F.theta_sketch_agg("client_id", SKETCH_SIZE_LOG2).alias("sketch")),
        "campaign_sketches",
    )
    side = broadcast_checked(sketches, MAX_BROADCAST_SKETCHES)
    ids = sketches.select("campaign_id")
    pairs = ids.select(F.col("campaign_id").alias("campaign_a")).join(
        ids.select(F.col("campaign_id").alias("campaign_b")), F.col("campaign_a") < F.col("campaign_b")
    )
    a = side.select(F.col("campaign_id").alias("campaign_a"), F.col("sketch").alias("sketch_a"))
    b = side.select(F.col("campaign_id").alias("campaign_b"), F.col("sketch").alias("sketch_b"))
    return pairs.repartition("campaign_a", "campaign_b").join(a, "campaign_a").join(b, "campaign_b").select(
        "campaign_a",
        "campaign_b",
        F.theta_sketch_estimate("sketch_a").alias("clients_a"),
        F.theta_sketch_estimate("sketch_b").alias("clients_b"),
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("shared_clients"),
    )
