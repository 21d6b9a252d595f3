"""Clients linked through shared phone numbers: connected components.

Links are built as stars (each client of a number points at the number's
smallest client), never as all pairs of a number's clients.  Components are
then found by alternating large-star and small-star rounds, which converge in
a number of rounds logarithmic in the graph size rather than linear in its
diameter, so long chains of shared numbers stay cheap.  Each round's edges are
written as a table in the shared folder to keep the lineage short.  So are the
smallest neighbours they are joined to: adaptive execution can split a busy
node's edges over tasks only when neither side aggregates on the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialwise.functions.columns import rtrim_spaces
from dialwise.sources.workspace import materialize


def countable_phone_links(calls: DataFrame, placeholder_client: int = 1) -> DataFrame:
    """Distinct (phone, client) pairs that may link clients.

    Only phones of 10 or 11 ASCII digits that are not all zeros count; rows
    without a client and the placeholder client are left out.
    """
    phone = rtrim_spaces("phone")
    return (
        calls.select("client_id", phone.alias("phone"))
        .where(
            F.col("client_id").isNotNull()
            & (F.col("client_id") != F.lit(placeholder_client))
            & F.col("phone").rlike("^[0-9]{10,11}$")
            & ~F.col("phone").rlike("^0+$")
        )
        .distinct()
    )


def star_edges(links: DataFrame) -> DataFrame:
    """Edges (u, v), u > v, from every client of a phone to the phone's smallest client."""
    smallest = materialize(links.groupBy("phone").agg(F.min("client_id").alias("_root")), "phone_roots")
    return (
        links.join(smallest, "phone", "inner")
        .where(F.col("client_id") != F.col("_root"))
        .select(F.col("client_id").alias("u"), F.col("_root").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest_neighbours")
    return (
        both.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = materialize(oriented.groupBy("u").agg(F.min("v").alias("m")), "smallest_neighbours")
    joined = oriented.join(m, "u")
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    kept = joined.select(F.col("u"), F.col("m").alias("v"))
    return moved.unionByName(kept).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every edge joins a child to a root: no node is both, and no child has two roots."""
    roots = edges.select(F.col("v").alias("n"))
    children = edges.select(F.col("u").alias("n"))
    if not roots.intersect(children).isEmpty():
        return False
    return edges.groupBy("u").count().where(F.col("count") > 1).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of an undirected edge list (u, v); component = min node."""
    current = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    for _ in range(max_rounds):
        current = materialize(_small_star(_large_star(current)))
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)


def shared_phone_groups(calls: DataFrame) -> DataFrame:
    """Per linked client: its group (smallest client id of the component) and group size."""
    components = connected_components(star_edges(countable_phone_links(calls)))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("client_id"), F.col("component").alias("group_id"), "group_size"
    )
