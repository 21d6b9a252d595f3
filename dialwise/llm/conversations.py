"""Turns of conversations: their order, running folds and digests over them.

A conversation may be of any length.  Its turns are therefore numbered and
folded in blocks of bounded size, and only one small total per block meets the
others of its conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialwise.operators.ranking import sorted_positions
from dialwise.sources.workspace import materialize

BLOCK_TURNS = 16_384
# Bytes of a text that decide the order of turns with equal numbers and roles before its digest does.
_OPENING = 64


def turn_keys(turns: DataFrame) -> list[Column]:
    """Columns that order a conversation's turns; equal turn numbers go by role, then text.

    Only the opening of a text is compared as text, the rest by digest, so that
    no whole text has to travel with the keys.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return [
        F.col("turn").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.substring(text, 1, _OPENING).alias("opening"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ]


def number_turns(keyed: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """``keyed`` with ``position`` (from 1 within ``conv_id``) and ``block``.

    ``keyed`` is a written table with the ``turn_keys``.  Conversations longer
    than a block are few, and are numbered by a distributed sort.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("digest")]
    sizes = keyed.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns")).where(F.col("turns") > block_turns)
    long = materialize(sizes.select(F.col("conv_id").alias("_long")), "long_conversations")
    same = F.col("conv_id").eqNullSafe(F.col("_long"))
    window = Window.partitionBy("conv_id").orderBy(*order)
    if long.isEmpty():
        numbered = keyed.withColumn("position", F.row_number().over(window).cast("bigint"))
    else:
        ordinary = keyed.join(long, same, "left_anti").withColumn("position", F.row_number().over(window).cast("bigint"))
        numbered = ordinary.unionByName(
            sorted_positions(keyed.join(long, same, "left_semi"), ["conv_id"], order, "position")
        )
    block = F.floor((F.col("position") - F.lit(1)) / F.lit(block_turns)).cast("bigint")
    return numbered.withColumn("block", block)


def with_running(
    rows: DataFrame, folds: dict[str, tuple[Callable[[Column], Column], Callable[[Column, Column], Column], Column]]
) -> DataFrame:
    """``rows`` with running folds over each conversation's positions, this row included.

    ``folds`` maps a new column to (aggregate, how two partial results combine, value).
    ``rows`` is a written table with ``conv_id``, ``position`` and ``block``.
    """
    inside = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    folded = rows.withColumns({name: fold(value).over(inside) for name, (fold, _, value) in folds.items()})
    if rows.where(F.col("block") > 0).isEmpty():
        return folded
    totals = rows.groupBy("conv_id", "block").agg(*[fold(v).alias(name) for name, (fold, _, v) in folds.items()])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.col("conv_id").alias("_conv"),
        F.col("block").alias("_block"),
        *[fold(F.col(name)).over(earlier).alias(f"_{name}") for name, (fold, _, _) in folds.items()],
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
    combined = [
        F.when(F.col(f"_{n}").isNull(), F.col(n)).otherwise(combine(F.col(f"_{n}"), F.col(n))).alias(n)
        for n, (_, combine, _) in folds.items()
    ]
    return folded.join(before, same).select(*rows.columns, *combined)


def joined_digests(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], piece: str, separator: str, out: str
) -> DataFrame:
    """SHA-256, in lowercase hex, of every key's pieces joined in order.

    The pieces of a key are read as a sorted stream, never held together.
    """
    schema = T.StructType([rows.schema[k] for k in keys] + [T.StructField(out, T.StringType())])
    fields = pa.schema([(k, rows_type) for k, rows_type in zip(keys, _arrow_types(rows, keys))] + [(out, pa.string())])
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            columns = [batch.column(i).to_pylist() for i in range(len(keys))]
            for key, text in zip(zip(*columns), batch.column(len(keys)).to_pylist()):
                if running is None or key != current:
                    if running is not None:
                        done.append((*current, running.hexdigest()))
                    current, running = key, hashlib.sha256(text.encode("utf-8"))
                else:
                    running.update(between)
                    running.update(text.encode("utf-8"))
            if done:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), fields)], schema=fields)
        if running is not None:
            last = (*current, running.hexdigest())
            yield pa.record_batch([pa.array([c], f.type) for c, f in zip(last, fields)], schema=fields)

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.select(*keys, piece).mapInArrow(digest, schema)


def _arrow_types(rows: DataFrame, keys: Sequence[str]) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(rows.schema[k].dataType) for k in keys]
