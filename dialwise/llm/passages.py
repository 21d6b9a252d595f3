"""Repeated passages, word for word or with a few words changed.

A passage is a paragraph of at least ``PARAGRAPH_WORDS`` words, wherever it
stands in a text, or a whole shorter text.  It repeats earlier text when the
Jaccard similarity of their word shingles is ``SIMILARITY`` or more.

1. Every paragraph gives ``BANDS`` MinHash bands of one row.  Two paragraphs that
   are just similar enough share a band with a chance of 1 - 0.2^3 = 99%.
   Neighbouring paragraphs mostly have the same minimum, which is written once.
2. Colliding paragraphs are verified: all their runs of ``RUN_SHINGLES`` shingles
   are looked up, which tells exactly what they share with earlier text.  Runs
   are joined over the changed words between them as long as the similarity of
   the whole holds, so a passage is reported in full.  Longer insertions, which
   may be repeated elsewhere themselves, are left out of the result.
3. Passages are clustered by connected components over overlapping places, and
   the smallest place of each cluster stays.

No two texts are compared with each other, so common openings with many
continuations cost no more than other text.  Short texts are also compared with
each other, by the runs left when words at their ends are cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialwise.operators.graph import connected_components
from dialwise.sources.workspace import materialize

PARAGRAPH_WORDS = 30
SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 3
RUN_SHINGLES = 8
# Similar passages share this many shingles in a row: a change costs both sides
# four shingles or more, so it needs long equal runs around it.
_LEAST_IN_A_ROW = 16
# Runs looked up before and after a colliding minimum.  Together the minima of the
# bands reach both ends of the paragraph in more than 99% of all cases.
RUNS_BEFORE, RUNS_AFTER = 20, 14
# Keys with more than this share of a sample's rows are spread over tasks.  The
# sample decides speed, never a result.
SAMPLED_SHARE = 0.01
COMMON_SHARE = 0.0005
TEXTS_AT_A_TIME = 500
WORD = re.compile(r"\w+")
_PARAGRAPH_SHINGLES = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
_PLACE = (1 << 32) - 1
# Shared shingles needed for each one that only one side has.
_SHARED_PER_OTHER = SIMILARITY / (1 - SIMILARITY)
# Texts up to this size can be similar to one that is shorter than a passage.
_SHORT_SHINGLES = int((_PARAGRAPH_SHINGLES - 1) / SIMILARITY)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, in log(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _mixed(x: np.ndarray) -> np.ndarray:
    """A hash of every value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's word shingles in order; a shorter text is one shingle."""
    words = [xxhash.xxh64_intdigest(w) for w in WORD.findall((text or "").lower())]
    return _runs(np.array(words, dtype=np.uint64), min(SHINGLE_WORDS, len(words)))


def _runs(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` values in a row."""
    runs = np.zeros(max(0, len(values) - width + 1) if width else 0, dtype=np.uint64)
    for i in range(width if len(runs) else 0):
        runs = _mixed(runs * np.uint64(31) + values[i : i + len(runs)])
    return runs


def band_places(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, places) of the MinHash bands of every paragraph of one text.

    A band's key is the smallest hash of a paragraph's shingles; its place is
    where that shingle stands.  A text without a full paragraph is one.
    """
    keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    width = min(_PARAGRAPH_SHINGLES, len(shingles))
    edge = np.zeros(max(0, width - 1), np.uint64)
    for band in range(BANDS if width else 0):
        hashes = _mixed(shingles ^ _mixed(np.full(1, band + 1, np.uint64)))
        smallest = np.concatenate([edge, _sliding_min(hashes, width), edge])
        places.append(np.flatnonzero(hashes <= ~_sliding_min(~smallest, width)))
        keys.append(hashes[places[-1]])
    return np.concatenate(keys), np.concatenate(places)


def _near(places: np.ndarray, count: int) -> np.ndarray:
    """All of ``count`` runs that stand close to one of ``places``."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, np.clip(places - RUNS_BEFORE, 0, count), 1)
    np.add.at(steps, np.minimum(places + RUNS_AFTER + 1, count), -1)
    return np.flatnonzero(np.cumsum(steps[:-1]) > 0)


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, ``TEXTS_AT_A_TIME`` at a time, to bound a worker's memory."""
    for rows in batches:
        for i in range(0, len(rows), TEXTS_AT_A_TIME):
            yield rows.iloc[i : i + TEXTS_AT_A_TIME]


def _size_mark(n_shingles: int) -> int:
    """What places in a text of this size are raised by.

    Places in a text without a full paragraph carry its size in their upper half.
    """
    return n_shingles << 32 if n_shingles < _PARAGRAPH_SHINGLES else 0


def _keys(texts: DataFrame) -> DataFrame:
    """(key, id, start) of the bands of ``texts`` (id, text), or of all runs near their ``places``."""
    verified = "places" in texts.columns

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _portions(batches):
            keys, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for i, text in enumerate(rows["text"]):
                shingles = word_shingles(text)
                if verified:
                    runs = _runs(shingles, RUN_SHINGLES)
                    places = _near(np.asarray(rows["places"].iloc[i]), len(runs))
                    keys.append(runs[places])
                    starts.append(places + _size_mark(len(shingles)))
                else:
                    found, places = band_places(shingles)
                    keys.append(found)
                    starts.append(places)
            ids = np.repeat(rows["id"].to_numpy(), [len(s) for s in starts[1:]])
            yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "id": ids, "start": np.concatenate(starts)})

    return texts.mapInPandas(cut, "key bigint, id bigint, start bigint")


def _common_keys(texts: DataFrame) -> list[int]:
    """Keys of bands and runs that hold a large share of a sample; at most 2 / ``COMMON_SHARE``."""
    sample = texts.sample(SAMPLED_SHARE, seed=1)
    everywhere = F.sequence(F.lit(0), F.length("text"), F.lit(RUNS_AFTER)).alias("places")
    common: list[int] = []
    for keys in (_keys(sample), _keys(sample.where(F.col("text").isNotNull()).select("id", "text", everywhere))):
        counts = materialize(keys.groupBy("key").count(), "sampled_keys")
        least = F.lit(COMMON_SHARE) * F.lit(counts.agg(F.sum("count")).first()[0] or 0)
        common += [r["key"] for r in counts.where((F.col("count") > least) & (F.col("count") > 100)).collect()]
    return common


_COLLISION = "id bigint, start bigint, first_id bigint, first_start bigint, common bigint"


def _collisions(batches: Iterator[pd.DataFrame], common: list[int] | None = None) -> Iterator[pd.DataFrame]:
    """Places that share a key, each with the key's first, from a stream sorted by (key, id, start).

    Places of a ``common`` key are always returned, with the key, as other tasks hold more of them.
    """
    spread = np.array(common or [], np.int64)
    last = None  # the row before this batch
    first = None  # the first row of its key
    waiting = False  # whether it began its key and was held back
    for rows in batches:
        if not len(rows):
            continue
        values = rows[["key", "id", "start"]].to_numpy(np.int64)
        if last is not None:
            values = np.concatenate([[last], values])
        new_key = np.append(True, values[1:, 0] != values[:-1, 0])
        head = np.maximum.accumulate(np.where(new_key, np.arange(len(values)), 0))
        firsts = values[head]
        if last is not None:
            new_key[0] = waiting
            firsts[head == 0] = first
        # A row alone in its key is left out; the last one waits for the next batch.
        is_common = np.isin(values[:, 0], spread)
        shared = ~(new_key & np.append(new_key[1:], True)) | is_common
        if last is not None and not waiting:
            shared[0] = False
        key = np.where(is_common, values[:, 0], 0)
        out = np.concatenate([values[:, 1:], firsts[:, 1:], key[:, None]], axis=1)[shared]
        last, first, waiting = values[-1], firsts[-1], bool(new_key[-1] and not is_common[-1])
        yield pd.DataFrame(out, columns=["id", "start", "first_id", "first_start", "common"])


def _colliding(keys: DataFrame, common: list[int]) -> DataFrame:
    """Rows of ``_COLLISION`` for places that share a key.

    A key is read as a stream, never held as a group.  A common one is spread over
    tasks, each of which finds the first place of its part.
    """
    part = F.when(F.col("key").isin(common), F.xxhash64("id", "start")) if common else F.lit(None).cast("bigint")
    dealt = keys.repartition("key", part).sortWithinPartitions("key", "id", "start")
    return dealt.mapInPandas(lambda rows: _collisions(rows, common), _COLLISION)


def _with_first_of_all_parts(found: DataFrame) -> DataFrame:
    """``found`` with the first place of each common key, of which there are few, in place of its parts' firsts."""
    firsts = found.where(F.col("common") != 0).groupBy("common").agg(F.min(F.struct("first_id", "first_start")).alias("f"))
    return found.join(F.broadcast(firsts), "common", "left").select(
        "id",
        "start",
        F.coalesce("f.first_id", "first_id").alias("first_id"),
        F.coalesce("f.first_start", "first_start").alias("first_start"),
    )


def joined_runs(start: np.ndarray, first_id: np.ndarray, first_start: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(start, words, first id, first start) of one text's repeated passages.

    The arguments are its repeated places in order, and where each stands first.
    """
    begins = np.append(True, start[1:] > start[:-1] + RUN_SHINGLES)
    head = np.flatnonzero(begins)
    tail = np.append(head[1:], len(start)) - 1
    low, high = start[head], start[tail] + RUN_SHINGLES
    own = low[1:] - high[:-1]
    other = first_start[head[1:]] - first_start[tail[:-1]] - RUN_SHINGLES
    other = np.where((first_id[head[1:]] == first_id[tail[:-1]]) & (other >= 0), other, own)
    # What is shared less what the changes may cost, summed up to each run's begin and end.
    cost = np.append(0, np.cumsum(_SHARED_PER_OTHER * (own + other)))
    total = np.cumsum(high - low)
    after, before = total - cost, total - (high - low) - cost
    inside, joined = np.zeros(len(head), bool), np.zeros(len(head), bool)
    for i in range(len(head)):
        j = i + int(np.flatnonzero(after[i:] >= before[i] - 1e-6)[-1])
        # A shorter passage needs more words around it, as far as both texts have them.
        words = int(high[j] - low[i])
        missing = max(0, _PARAGRAPH_SHINGLES - words)
        sizes = (int(place) >> 32 or _PARAGRAPH_SHINGLES for place in (low[i], first_start[head[i]]))
        others = sum(min(missing, max(0, size - words)) for size in sizes)
        if after[j] - before[i] + 1e-6 >= _SHARED_PER_OTHER * others:
            inside[i : j + 1] = True
            joined[i + 1 : j + 1] = True
    # Words in between that could be the first place of another passage stay.
    joined[1:] &= own < _LEAST_IN_A_ROW
    firsts = np.flatnonzero(inside & ~joined)
    lasts = np.flatnonzero(inside & ~np.append(joined[1:], False))
    low_word, first_word = low & _PLACE, first_start[head] & _PLACE
    return [
        (int(low_word[i]), int(high[j] - low[i]) + SHINGLE_WORDS - 1, int(first_id[head[i]]), int(first_word[i]))
        for i, j in zip(firsts, lasts)
    ]


_PASSAGE = "id bigint, start_word bigint, n_words bigint, keep_id bigint, keep_start_word bigint"


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of ``_PASSAGE`` from rows of ``_COLLISION`` sorted by (id, start)."""
    columns = ["id", "start", "first_id", "first_start"]
    held = np.empty((0, 4), np.int64)

    def joined(values: np.ndarray) -> pd.DataFrame:
        cuts = np.flatnonzero(values[1:, 0] != values[:-1, 0]) + 1
        texts = np.split(values, cuts) if len(values) else []
        out = [(t[0, 0], *found) for t in texts for found in joined_runs(t[:, 1], t[:, 2], t[:, 3])]
        return pd.DataFrame(out, columns=["id", "start_word", "n_words", "keep_id", "keep_start_word"])

    for rows in batches:
        values = np.concatenate([held, rows[columns].to_numpy(np.int64)])
        if len(values):
            # The last text may go on in the next batch.
            whole = np.searchsorted(values[:, 0], values[-1, 0])
            held = values[whole:]
            yield joined(values[:whole])
    yield joined(held)


def _short_copies(texts: DataFrame) -> DataFrame:
    """Rows of ``_PASSAGE`` for short texts similar to one with a smaller id.

    Similar short texts share one run of shingles and differ at their ends, so
    each gives every run that is left when few enough shingles are cut.
    """

    most_words = _SHORT_SHINGLES + SHINGLE_WORDS - 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _portions(batches):
            out = []
            for i, text in zip(rows["id"], rows["text"]):
                words = sum(1 for _ in islice(WORD.finditer(text or ""), most_words + 1))
                if not 0 < words <= most_words:
                    continue
                shingles = word_shingles(text)
                n = len(shingles)
                for less in range(n):
                    spare = int((n - less) / _SHARED_PER_OTHER + 1e-6) - less
                    if spare < 0:
                        break
                    for key in set(_runs(shingles, n - less).view(np.int64).tolist()):
                        out.append((key, n - less, i, words, less, spare))
            yield pd.DataFrame(out, columns=["key", "shared", "id", "words", "less", "spare"])

    schema = "key bigint, shared int, id bigint, words bigint, less int, spare int"
    runs = materialize(texts.mapInPandas(cut, schema), "short_text_runs")
    most = int(_SHORT_SHINGLES / _SHARED_PER_OTHER)
    smallest = [F.min(F.when(F.col("less") <= k, F.col("id"))) for k in range(most + 1)]
    firsts = materialize(runs.groupBy("key", "shared").agg(F.array(*smallest).alias("firsts")), "short_text_firsts")
    keep = F.get("firsts", F.col("spare"))
    return (
        runs.join(firsts, ["key", "shared"])
        .where(keep < F.col("id"))
        .groupBy("id")
        .agg(F.max("words").alias("n_words"), F.min(keep).alias("keep_id"))
        .select("id", F.lit(0).cast("bigint").alias("start_word"), "n_words", "keep_id", F.lit(0).cast("bigint").alias("keep_start_word"))
    )


def _clustered(found: DataFrame) -> DataFrame:
    """``found`` with (group_id, group_start_word), the smallest place linked to each passage."""
    places = found.select("id", "start_word", "n_words").unionByName(
        found.select(F.col("keep_id").alias("id"), F.col("keep_start_word").alias("start_word"), "n_words")
    )
    # One row per place, so a text that many repeat gives no more rows than it has words.
    spans = places.groupBy("id", "start_word").agg(F.max("n_words").alias("n_words"))
    in_order = Window.partitionBy("id").orderBy("start_word")
    end = F.max(F.col("start_word") + F.col("n_words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start_word") > end - SHINGLE_WORDS, F.lit(True))
    blocks = spans.withColumn("begin", F.when(apart, F.col("start_word"))).select(
        "id", "start_word", F.struct("id", F.max("begin").over(in_order).alias("start_word")).alias("block")
    )
    blocks = materialize(blocks, "passage_blocks")
    kept = blocks.select(
        F.col("id").alias("keep_id"), F.col("start_word").alias("keep_start_word"), F.col("block").alias("keep_block")
    )
    linked = found.join(blocks, ["id", "start_word"]).join(kept, ["keep_id", "keep_start_word"])
    linked = materialize(linked, "linked_passages")
    edges = linked.where(F.col("block") != F.col("keep_block")).select(
        F.col("block").alias("u"), F.col("keep_block").alias("v")
    )
    groups = connected_components(edges).withColumnRenamed("node", "block")
    smallest = F.coalesce("component", "block")
    return linked.join(groups, "block", "left").select(
        *found.columns, smallest["id"].alias("group_id"), smallest["start_word"].alias("group_start_word")
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages to remove: (id, start_word, n_words, keep_<id>, keep_start_word, group_<id>, group_start_word).

    Each repeats text that stands earlier, by id and place, in this or another
    row; the keep columns say where its beginning stands first.  Passages linked
    by such repeats form a group, named by its smallest place, which stays.
    Words are counted from 0.  Rows without an id, null texts and texts without
    words have no passages.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    common = _common_keys(texts)
    colliding = materialize(_colliding(_keys(texts), common).select("id", "start"), "colliding_paragraphs")
    places = colliding.groupBy("id").agg(F.collect_list("start").alias("places"))
    is_first = (F.col("id") == F.col("first_id")) & (
        F.col("start") < F.col("first_start") + F.lit(RUN_SHINGLES + SHINGLE_WORDS - 1)
    )
    runs = _colliding(_keys(texts.join(places, "id")), common).where((F.col("common") != 0) | ~is_first)
    repeats = _with_first_of_all_parts(materialize(runs, "repeated_places")).where(~is_first)
    repeats = repeats.repartition("id").sortWithinPartitions("id", "start")
    found = repeats.mapInPandas(_passages, _PASSAGE)
    short = materialize(_short_copies(texts), "short_copies")
    found = materialize(found.join(short.select("id"), "id", "left_anti").unionByName(short), "repeated_passages")
    return _clustered(found).withColumnsRenamed(
        {"id": id_col, "keep_id": f"keep_{id_col}", "group_id": f"group_{id_col}"}
    )
