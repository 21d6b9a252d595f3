"""Near duplicates by SimHash fingerprints and a binary trie self-join.

A fingerprint bit is 1 when more than half of the text's shingle hashes have
that bit set.  Texts link when their fingerprints differ in at most a few bits.
To find the links, the distinct fingerprints form a binary trie that is joined
with itself: pairs of nodes descend together, one bit at a time, a pair of
children on different sides costs one bit of the error budget, and a pair that
has overspent is dropped with everything below it.

The top of the trie is walked as a table: a fingerprint goes to every pair of
top nodes within the budget, and each such pair is one group that a task walks
down to the leaves.  A pair of different nodes is searched only across the two,
so each link is found once.  A task returns the links' spanning forest, never all
pairs.  The bits at the top are those that split the fingerprints most evenly.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.llm.exact import keep_marked, text_digest
from dialwise.operators.graph import connected_components
from dialwise.sources.workspace import materialize

BITS = 64
SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Fingerprints under one top node, on average; a task holds at most a pair of such nodes.
NODE_FINGERPRINTS = 1 << 20
MIN_TOP_BITS = 4
# Deepest top that a crowded node can ask for.
MAX_TOP_BITS = 24
# Shingle hashes whose bits are counted at a time, and node pairs walked at a time.
HASH_BLOCK = 65_536
PAIR_BLOCK = 1 << 17


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = SEED) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 for a text without words."""
    words = WORD.findall((text or "").encode("utf-8").translate(LOWER))
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, HASH_BLOCK):
        stop = min(count, start + HASH_BLOCK)
        hashes = np.fromiter(
            (digest(b" ".join(words[i : i + shingle_words]), seed) for i in range(start, stop)),
            dtype=">u8",
            count=stop - start,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">u8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed 64-bit column (null text: 0)."""

    @F.pandas_udf("bigint")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(prints.view(np.int64))

    return of_batches(text)


def with_bits_on_top(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """``prints`` with the bits at positions ``bits`` swapped to the top; their distances stay the same."""
    for to, b in zip(range(BITS - 1, -1, -1), sorted(bits, reverse=True)):
        differ = ((prints >> np.uint64(to)) ^ (prints >> np.uint64(b))) & np.uint64(1)
        prints = prints ^ ((differ << np.uint64(to)) | (differ << np.uint64(b))) if to != b else prints
    return prints


def trie_links(prints: np.ndarray, max_bits: int, across: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (a, b), a < b, of sorted distinct ``prints`` that differ in at most ``max_bits`` bits.

    With ``across``, the prints lie under two trie nodes of that depth, and only
    pairs of one print from each are returned.  A trie node is a range of the
    sorted array.  Pairs of ranges are walked depth first in blocks, so the memory
    needed is bounded by the block size times the trie's depth.
    """
    n = len(prints)
    if n < 2:
        return
    start = [0, n, 0, n, 0]
    if across:
        nodes = prints >> np.uint64(BITS - across)
        first = int(np.searchsorted(nodes, nodes[0], side="right"))
        start = [0, first, first, n, int(np.bitwise_count(nodes[0] ^ nodes[-1]))]
        if first == n or start[-1] > max_bits:
            return
    stack = [(BITS - 1 - across, np.array([start], dtype=np.int64))]
    while stack:
        bit, pairs = stack.pop()
        if len(pairs) > PAIR_BLOCK:
            half = len(pairs) // 2
            stack += [(bit, pairs[:half]), (bit, pairs[half:])]
            continue
        a_lo, a_hi, b_lo, b_hi, spent = pairs.T
        single = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        if single.any():
            a, b = a_lo[single], b_lo[single]
            near = (a < b) & (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits)
            if near.any():
                yield a[near], b[near]
            pairs = pairs[~single]
            a_lo, a_hi, b_lo, b_hi, spent = pairs.T
        if bit < 0 or not len(pairs):
            continue
        a_mid, b_mid = _split(prints, a_lo, a_hi, bit), _split(prints, b_lo, b_hi, bit)
        same = a_lo == b_lo
        children = [
            np.stack([a_lo, a_mid, b_lo, b_mid, spent], axis=1),
            np.stack([a_mid, a_hi, b_mid, b_hi, spent], axis=1),
            np.stack([a_lo, a_mid, b_mid, b_hi, spent + 1], axis=1),
            np.stack([a_mid, a_hi, b_lo, b_mid, spent + 1], axis=1)[~same],
        ]
        below = np.concatenate(children)
        alive = (below[:, 4] <= max_bits) & (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])
        below = below[alive]
        alone = (below[:, 0] == below[:, 2]) & (below[:, 1] - below[:, 0] == 1)
        stack.append((bit - 1, below[~alone]))


def _split(prints: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """First index in each node's range whose ``bit`` is 1; the bits above are equal within a node."""
    first = prints[lo]
    unit = np.uint64(1) << np.uint64(bit)
    boundary = (first | unit) & ~(unit - np.uint64(1))
    return np.clip(np.searchsorted(prints, boundary), lo, hi)


def spanning_forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest linked index for each of ``n`` nodes, reached through any chain of ``links``."""
    root = np.arange(n)
    for a, b in links:
        while True:
            ra, rb = root[a], root[b]
            differ = ra != rb
            if not differ.any():
                break
            a, b, ra, rb = a[differ], b[differ], ra[differ], rb[differ]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(jumped := root[root], root):
                root = jumped
    return root


def _top_bits(prints: DataFrame, wanted: int) -> list[int]:
    """The ``wanted`` bit positions that split the fingerprints most evenly."""
    ones = prints.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.shiftrightunsigned("print", b).bitwiseAND(F.lit(1))).alias(f"b{b}") for b in range(BITS)],
    ).first()
    return sorted(range(BITS), key=lambda b: (abs(2 * (ones[f"b{b}"] or 0) - ones["n"]), b))[:wanted]


def _top_of_trie(prints: DataFrame) -> tuple[list[int], Column]:
    """Bit positions at the top of the trie, and each print's node there.

    Bits are added until the largest node is not much larger than the average one may be.
    """
    count = prints.count()
    top = max(MIN_TOP_BITS, math.ceil(math.log2(max(1, count) / NODE_FINGERPRINTS)))
    while True:
        bits = _top_bits(prints, top)
        node = sum(
            (F.shiftleft(F.shiftrightunsigned("print", b).bitwiseAND(F.lit(1)), i) for i, b in enumerate(bits)),
            F.lit(0).cast("bigint"),
        )
        if count <= NODE_FINGERPRINTS or top >= MAX_TOP_BITS:
            return bits, node
        largest = prints.groupBy(node.alias("own")).count().agg(F.max("count")).first()[0]
        if largest <= 4 * NODE_FINGERPRINTS:
            return bits, node
        top += 1


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (u, v), u > v, whose chains connect all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct fingerprints ``print`` with the node id ``node``
    that stands for them.  Its size decides only how deep the top is.
    """
    bits, prefix = _top_of_trie(prints)
    top = len(bits)
    masks = [
        sum(1 << i for i in chosen) for k in range(max_bits + 1) for chosen in itertools.combinations(range(top), k)
    ]
    spread = prints.select("print", "node", prefix.alias("own")).select(
        "print", "node", "own", F.explode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("mask")
    )
    other = F.col("own").bitwiseXOR(F.col("mask"))
    pairs = spread.select(
        "print", "node", F.least("own", other).alias("low"), F.greatest("own", other).alias("high")
    )

    def walk(nodes: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        values = with_bits_on_top(group["print"].to_numpy().view(np.uint64), bits)
        order = np.argsort(values)
        values, ids = values[order], group["node"].to_numpy()[order]
        across = top if nodes[0] != nodes[1] else 0
        root = spanning_forest(len(values), trie_links(values, max_bits, across))
        linked = root != np.arange(len(root))
        a, b = ids[linked], ids[root[linked]]
        return pd.DataFrame({"u": np.maximum(a, b), "v": np.minimum(a, b)})

    return pairs.groupBy("low", "high").applyInPandas(walk, "u bigint, v bigint")


def _marked_rows(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(id, digest, print, component_id, kept) for every row of ``docs``.

    The fingerprints are the graph's nodes, so ids may repeat or be null.  The
    row kept of a group has its smallest id and, among equal ids, the smallest
    digest; one without an id is kept only where no row of the group has one.
    """
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            fingerprint_column(F.col(text_col), shingle_words).alias("print"),
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "digest"))
    distinct = materialize(
        rows.groupBy("print").agg(first.alias("first")).withColumn("node", F.col("print")), "distinct_fingerprints"
    )
    links = materialize(fingerprint_links(distinct, max_bits), "fingerprint_links")
    labelled = distinct
    if not links.isEmpty():
        components = materialize(connected_components(links), "fingerprint_components")
        linked = distinct.join(components, "node")
        firsts = materialize(linked.groupBy("component").agg(F.min("first").alias("group_first")), "group_firsts")
        linked = linked.join(firsts, "component").select("node", "group_first")
        labelled = distinct.join(linked, "node", "left").withColumn("first", F.coalesce("group_first", "first"))
    labelled = materialize(labelled.select("print", "first"), "fingerprint_groups")
    kept = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest"))
    return rows.join(labelled, "print").select(
        "id", "digest", "print", F.col("first.id").alias("component_id"), kept.alias("kept")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable through links, the row's own
    included.  Texts without words have fingerprint zero and link like any
    other, and so do rows without an id; the component is null where no row of
    the group has an id.
    """
    return _marked_rows(docs, id_col, text_col, shingle_words, max_bits).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one row left of every near-duplicate group, that with the smallest id."""
    rows = materialize(_marked_rows(docs, id_col, text_col, shingle_words, max_bits), "near_copies")
    return keep_marked(docs, rows, id_col, text_col)
