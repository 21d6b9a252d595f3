"""Controlled test of score-driven dialling: arm assignment and read-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARM_BUCKETS = 10_000


def arm_of(client_id: Column, salt: str) -> Column:
    """'treatment' or 'control' from a salted hash of the client id alone.

    The arm depends on nothing but the id and the salt, so reruns, input order
    and partitioning never move a client.
    """
    bucket = F.pmod(F.xxhash64(F.lit(salt), client_id), F.lit(ARM_BUCKETS))
    return F.when(bucket < ARM_BUCKETS // 2, "treatment").otherwise("control")


def assign_arms(clients: DataFrame, calls: DataFrame, salt: str = "contact-2026") -> DataFrame:
    ids = (
        clients.select("client_id")
        .unionByName(calls.select("client_id"))
        .where(F.col("client_id").isNotNull())
        .distinct()
    )
    return ids.select("client_id", arm_of(F.col("client_id"), salt).alias("arm"))


def ab_readout(assignment: DataFrame, labelled_later: DataFrame) -> DataFrame:
    """Later answer and right-party results per arm, every later call of an assigned client."""
    connected = F.coalesce(F.col("connected"), F.lit(False))
    per_client = labelled_later.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(connected).alias("_hits"),
        F.count_if(F.col("is_right_party")).alias("_rp"),
    )
    joined = assignment.join(per_client, "client_id", "inner")
    return (
        joined.groupBy("arm")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.sum("_n").alias("later_attempts"),
            F.sum("_hits").alias("later_hits"),
            F.sum("_rp").alias("right_party_contacts"),
        )
        .withColumn("hit_rate", F.col("later_hits") / F.col("later_attempts"))
        .select("arm", "clients", "later_attempts", "later_hits", "hit_rate", "right_party_contacts")
    )
