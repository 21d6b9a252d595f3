"""Shard assignment by a weighted hash tree.

Shards are the leaves of a tree of regions and racks.  A row descends from the
root: at every level each child draws an exponential number from the hash of
the row's key and the child's name, divided by the child's weight (the number
of shards below it), and the smallest draw wins.  A child's draw depends on
nothing but the key, its name and its weight.  When one subtree gains weight,
rows therefore move only into that subtree, and when a shard joins as a region
of its own, rows move only into that shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.operators.ranking import sorted_positions
from dialwise.sources.workspace import materialize

RACKS_PER_REGION = 2
SHARDS_PER_RACK = 2


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; ``shard`` is set on leaves only."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None

    @property
    def weight(self) -> int:
        return 1 if self.shard is not None else sum(c.weight for c in self.children)


def shard_tree(shards: int, added: int = 0) -> Node:
    """Regions of racks of shards for ``shards`` shards, plus ``added`` regions of one shard each."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    leaves = [Node(f"shard{i}", shard=i) for i in range(shards)]
    racks = [
        Node(f"rack{i}", tuple(leaves[i * SHARDS_PER_RACK : (i + 1) * SHARDS_PER_RACK]))
        for i in range(-(-len(leaves) // SHARDS_PER_RACK))
    ]
    regions = [
        Node(f"region{i}", tuple(racks[i * RACKS_PER_REGION : (i + 1) * RACKS_PER_REGION]))
        for i in range(-(-len(racks) // RACKS_PER_REGION))
    ]
    for i in range(shards, shards + added):
        regions.append(Node(f"region-of-shard{i}", (Node(f"rack-of-shard{i}", (Node(f"shard{i}", shard=i),)),)))
    return Node("root", tuple(regions))


def uniform_draw(*cols: Column) -> Column:
    """A number strictly between 0 and 1 from the hash of ``cols``."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def _descend(key: Column, node: Node) -> Column:
    if node.shard is not None:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return _descend(key, node.children[0])
    draws = [-F.log(uniform_draw(key, F.lit(c.name))) / F.lit(float(c.weight)) for c in node.children]
    smallest = F.least(*draws)
    chosen = None
    for draw, child in zip(draws, node.children):
        below = _descend(key, child)
        chosen = F.when(draw == smallest, below) if chosen is None else chosen.when(draw == smallest, below)
    return chosen


def shard_of(key: Column, tree: Node) -> Column:
    """The shard of ``key`` in ``tree`` as an int column."""
    return _descend(key, tree).cast("int")


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", extra: Sequence[str] = ()
) -> DataFrame:
    """(id, size, text_crc32, shard, slot, grown_shard) for every row.

    ``size`` is the text's UTF-8 length plus 1 (a null text counts as empty).
    ``slot`` numbers a shard's rows from 0 without gaps in the order of the id;
    it comes from a distributed sort, so no shard has to fit in one task.
    ``grown_shard`` is the shard after one more is added.  Rows without an id
    share one shard; rows that repeat an id share a shard and get slots of
    their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    placed = materialize(
        docs.select(
            key.alias(id_col),
            (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            shard_of(key, shard_tree(shards)).alias("shard"),
            shard_of(key, shard_tree(shards, added=1)).alias("grown_shard"),
            *extra,
        ),
        "placed",
    )
    order = [F.col(id_col).asc_nulls_first(), F.col("text_crc32").asc(), F.col("size").asc()]
    numbered = sorted_positions(placed, ["shard"], order, "slot")
    return numbered.withColumn("slot", F.col("slot") - F.lit(1))
