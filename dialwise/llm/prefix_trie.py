"""A trie of conversation openings, by collapsing whole sequences.

Conversations that begin with the same turns share a path from the root.
Conversations that are equal as a whole are grouped first into one weighted
sequence; of these, the ones that are a proper opening of another are dropped by
an anti-join, and the rest are the leaves.  Every node then follows from sums over the
weighted sequences that pass through it.

An opening is known by its length and two 64-bit folds of its turns' hashes.  The folds
are running ones, so no conversation and no group of conversations has to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.llm.conversations import BLOCK_TURNS, joined_digests, number_turns, turn_keys, with_running
from dialwise.llm.mixing import word_count
from dialwise.sources.workspace import materialize

NODE = ["depth", "a", "b"]


def _steps(turns: DataFrame, conversations: DataFrame, block_turns: int) -> DataFrame:
    """Every conversation's openings, the empty one included, each with the words of its last turn."""
    keyed = materialize(turns.select("conv_id", *turn_keys(turns), word_count(F.col("text")).alias("words")), "turns")
    numbered = materialize(number_turns(keyed, block_turns), "numbered_turns")
    own = {
        "a": F.xxhash64("position", "role", "digest"),
        "b": F.xxhash64("digest", "role", "position", F.lit("second")),
    }
    openings = with_running(
        numbered,
        {name: (F.bit_xor, Column.bitwiseXOR, value) for name, value in own.items()}
        | {"words_so_far": (F.sum, Column.__add__, F.col("words"))},
    )
    columns = ["conv_id", "depth", "a", "b", "parent_a", "parent_b", "words", "words_so_far"]
    extended = openings.select(
        "*",
        F.col("position").alias("depth"),
        *[F.col(name).bitwiseXOR(value).alias(f"parent_{name}") for name, value in own.items()],
    ).select(columns)
    # The fold of no turns is 0, as for the parent of a first turn.
    empty = {c: F.lit(None if c.startswith("parent") else 0).cast("bigint") for c in columns[1:]}
    return extended.unionByName(conversations.select("conv_id").distinct().withColumns(empty))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` names a node by its smallest member, with ``depth`` turns;
    ``parent_conv_id`` names its parent.  ``n_convs`` conversations begin with
    it, ``n_children`` nodes extend it by a turn, ``n_leaves`` nodes below or at
    it have no children, and ``saved_tokens`` are the words that sharing its
    subtree's turns saves.  ``ends_sha256`` is the digest of the sorted,
    comma-joined ids of the conversations that end there.

    ``conversations`` may add ids without turns, which end at the root.  Turns
    go by number, null first, then role and text; null roles and texts count
    as empty, so repeated rows are turns of their own.  Other columns are
    ignored, and so are rows without an id.  Without conversations there is no node.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    known = known.where(F.col("conv_id").isNotNull())
    steps = materialize(_steps(turns, known, block_turns), "openings")

    # Equal conversations become one sequence, told by its smallest id.
    ends = materialize(
        steps.groupBy("conv_id")
        .agg(F.max(F.struct(*NODE, "words_so_far")).alias("end"))
        .select("conv_id", *[F.col(f"end.{c}").alias(c) for c in NODE], F.col("end.words_so_far").alias("all_words")),
        "conversation_ends",
    )
    sequences = materialize(
        ends.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.first("all_words").alias("all_words")
        ),
        "sequences",
    )
    lengths = sequences.select("conv_id", F.col("depth").alias("length"), "weight", "all_words")
    paths = materialize(steps.join(lengths, "conv_id"), "sequence_paths")
    proper = paths.where(F.col("depth") < F.col("length")).select(*NODE).distinct()
    leaves = materialize(sequences.join(proper, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf")), "leaves")

    # A node's turn is counted once, on the path of the node's smallest member.
    # That member's path owns its nodes from some depth down to its end.
    left = F.col("all_words") - F.col("words_so_far") + F.col("words")
    owners = paths.groupBy(*NODE).agg(F.min(F.struct("conv_id", left.alias("left"))).alias("owner"))
    owned = materialize(
        owners.groupBy(F.col("owner.conv_id").alias("conv_id")).agg(F.min(F.struct("depth", "owner.left")).alias("top")),
        "owned_paths",
    )
    below = F.when(F.col("depth") >= F.col("top.depth"), left).otherwise(F.coalesce(F.col("top.left"), F.lit(0)))
    nodes = materialize(
        paths.join(leaves, "conv_id", "left")
        .join(owned, "conv_id", "left")
        .groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
            (F.sum(F.col("weight") * left) - F.sum(below)).alias("saved_tokens"),
            F.first("parent_a").alias("parent_a"),
            F.first("parent_b").alias("parent_b"),
        ),
        "trie_nodes",
    )

    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = materialize(
        nodes.where(F.col("depth") > 0).select(*parent).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children")),
        "trie_children",
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    members = ends.withColumn("id_text", F.col("conv_id").cast("string"))
    digests = materialize(joined_digests(members, NODE, ["conv_id"], "id_text", ",", "ends_sha256"), "trie_ends")
    return (
        nodes.join(children, NODE, "left")
        .join(digests, NODE, "left")
        .join(parents, ["depth", "parent_a", "parent_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
            F.col("n_leaves").cast("bigint").alias("n_leaves"),
            F.col("saved_tokens").cast("bigint").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
