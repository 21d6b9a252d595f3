"""Positions within groups and across a whole table, safe under skew.

A window partitioned by client puts all of a client's rows in one task.  That
is right for ordinary clients, but a placeholder client can hold a large share
of all pairs.  Such hot groups, and global orderings (which are one group), are
ranked by a distributed sort instead: range-partition on (group, order keys),
number rows inside each partition, and add the count of the group's rows in
earlier partitions.  The per-partition block table is bounded by the number of
partitions plus the number of hot groups, so it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import rounded
from dialwise.sources.workspace import materialize


def phone_order(cfg: ScoreConfig = DEFAULT_CONFIG) -> list[Column]:
    """Order of a client's phones: best first, fully deterministic.

    Phone score, answer rate (both rounded), fewer recent attempts, longer
    rest, more attempts, then the phone text in binary order, null first.
    The final score is deliberately not a key.
    """
    return [
        rounded("phone_score", cfg.decimals).desc(),
        rounded("phone_answer_rate", cfg.decimals).desc(),
        F.col("phone_recent_attempts").asc(),
        F.col("phone_days_idle").desc(),
        F.col("phone_attempts").desc(),
        F.col("phone").asc_nulls_first(),
    ]


def sorted_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """1-based row numbers within ``group_cols`` (or the whole table) by ``order``.

    Unlike ``row_number()`` over a window, no group has to fit in one task.
    ``order`` together with the group columns must identify a row, so the
    numbering is deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # Fix partition ids and sequence numbers once for both consumers below.
    numbered = materialize(numbered)
    group_alias = {c: f"_block_key{i}" for i, c in enumerate(group_cols)}
    blocks = numbered.groupBy(
        F.col("_part").alias("_block_part"), *[F.col(c).alias(a) for c, a in group_alias.items()]
    ).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = (
        Window.partitionBy(*group_alias.values())
        .orderBy("_block_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    cond = [F.col("_part") == F.col("_block_part")] + [
        F.col(c).eqNullSafe(F.col(a)) for c, a in group_alias.items()
    ]
    return numbered.join(F.broadcast(blocks), cond, "inner").select(
        *df.columns, (F.col("_seq") - F.col("_first") + F.col("_before") + F.lit(1)).alias(out)
    )


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out: str,
    size_col: str | None,
    hot_rows: int,
) -> DataFrame:
    """Row numbers within groups: window for ordinary groups, sort for hot ones.

    ``size_col`` holds the group's row count on every row.  Groups larger
    than ``hot_rows`` are few (at most total rows / hot_rows), so their keys
    are broadcast to split the table.  ``df`` should be materialised, since
    the hot-group check runs a job on it.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    if size_col is None:
        return df.withColumn(out, F.row_number().over(window).cast("int"))
    hot_keys = df.where(F.col(size_col) > F.lit(hot_rows)).select(*group_cols).distinct()
    if hot_keys.isEmpty():
        return df.withColumn(out, F.row_number().over(window).cast("int"))
    hot_keys = F.broadcast(hot_keys)
    ordinary = df.join(hot_keys, list(group_cols), "left_anti").withColumn(
        out, F.row_number().over(window).cast("int")
    )
    hot = sorted_positions(df.join(hot_keys, list(group_cols), "left_semi"), group_cols, order, out)
    return ordinary.unionByName(hot.withColumn(out, F.col(out).cast("int")))


def rank_phones(scored: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG, keys=()) -> DataFrame:
    """Add ``phone_rank`` (1..client_phones) and ``is_best_phone`` (1 on rank 1).

    ``keys`` are extra leading group columns (the scoring instant when
    several instants are ranked at once).
    """
    ranked = positions(
        scored, [*keys, "client_id"], phone_order(cfg), "phone_rank", "client_phones", cfg.hot_group_rows
    )
    return ranked.withColumn("is_best_phone", F.when(F.col("phone_rank") == 1, 1).otherwise(0))


def shared_ranks(scored: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """``shared_rank`` = 1 + pairs of the same client with a strictly higher phone score.

    Pairs are first counted per (client, rounded score), a map-side combined
    aggregate; the running count over a client's distinct scores then gives
    each score's rank, which joins back to the pairs.
    """
    key = rounded("phone_score", cfg.decimals)
    keyed = scored.withColumn("_score_key", key)
    counts = keyed.groupBy("client_id", "_score_key").agg(F.count(F.lit(1)).alias("_n"))
    higher = (
        Window.partitionBy("client_id")
        .orderBy(F.col("_score_key").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.withColumn(
        "shared_rank", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + F.lit(1)).cast("int")
    ).drop("_n")
    return keyed.join(ranks, ["client_id", "_score_key"], "inner").drop("_score_key")


def global_positions(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """1-based positions over the whole table by ``order`` (a distributed sort)."""
    return sorted_positions(df, [], order, out)
