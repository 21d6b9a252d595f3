"""Contact scores per channel and the queue of clients to message instead of calling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import midnights_between, ntz, rounded, window_start
from dialwise.operators.queues import best_phone_rows
from dialwise.operators.ranking import global_positions
from dialwise.operators.scoring import client_fatigue, grade, layer, recency

MESSAGE_CHANNELS = ("chat", "text")


def channel_attempts(scoped_calls: DataFrame, messages: DataFrame, as_of, since=None, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """(client_id, channel, attempted_at, answered) for scoped calls and the messages of the same period.

    A message counts as answered when the client had replied by ``as_of``.
    Messages of other channels than chat and text are left out.
    """
    voice = scoped_calls.select(
        "client_id",
        F.lit("voice").alias("channel"),
        F.col("called_at").alias("attempted_at"),
        F.coalesce("connected", F.lit(False)).alias("answered"),
    )
    sent = messages.where(
        F.col("client_id").isNotNull()
        & (F.col("sent_at") >= ntz(cfg.since if since is None else since))
        & (F.col("sent_at") <= ntz(as_of))
    ).select(
        "client_id",
        F.lower(F.trim("channel")).alias("channel"),
        F.col("sent_at").alias("attempted_at"),
        F.coalesce(F.col("replied_at") <= ntz(as_of), F.lit(False)).alias("answered"),
    )
    return voice.unionByName(sent.where(F.col("channel").isin(*MESSAGE_CHANNELS)))


def channel_scores(attempts: DataFrame, as_of, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per client and channel, scored 0 to 100 by the client layer of the contact score.

    All channels are judged alike: answer rate, days since the last attempt,
    and attempts in the trailing window.
    """
    now = ntz(as_of)
    metrics = attempts.groupBy("client_id", "channel").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("answered").alias("answered"),
        F.max("attempted_at").alias("last_attempt"),
        F.count_if(F.col("attempted_at") >= window_start(now, cfg.window_days)).alias("recent_attempts"),
    )
    rated = metrics.withColumns(
        {"answer_rate": F.col("answered") / F.col("attempts"), "days_idle": midnights_between(now, F.col("last_attempt"))}
    )
    score = F.lit(100.0) * layer(
        F.col("answer_rate"), recency(F.col("days_idle"), cfg), client_fatigue(F.col("recent_attempts"), cfg), cfg.client_layer
    )
    return rated.withColumn("final_score", score).select(
        "client_id", "channel", "attempts", "answered", "answer_rate", "days_idle", "recent_attempts", "final_score",
        grade(F.col("final_score"), cfg).alias("grade"),
    )


def message_fallback_queue(
    scores: DataFrame, channels: DataFrame, grades=("C",), cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Clients whose best phone is graded in ``grades``, with the better message channel, in sending order.

    Chat wins a tie.  Clients without messages come last, without a channel.
    """
    by_name = F.when(F.col("channel") == "chat", 1).otherwise(0)
    better = (
        channels.where(F.col("channel").isin(*MESSAGE_CHANNELS))
        .groupBy("client_id")
        .agg(F.max(F.struct(rounded("final_score", cfg.decimals).alias("key"), by_name.alias("first"), "channel", "final_score")).alias("b"))
        .select("client_id", F.col("b.channel").alias("channel"), F.col("b.final_score").alias("channel_score"))
    )
    columns = ["client_id", "client_code", "phone", "channel", "channel_score", "final_score"]
    rows = best_phone_rows(scores).where(F.col("grade").isin(*grades)).join(better, "client_id", "left").select(columns)
    order = [
        rounded("channel_score", cfg.decimals).desc_nulls_last(),
        rounded("final_score", cfg.decimals).desc(),
        F.col("client_id").asc(),
    ]
    return global_positions(rows, order, "queue_position").select("queue_position", *columns)
