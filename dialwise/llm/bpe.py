"""Byte-level BPE encoding and decoding.

A text is cut into words by the vocabulary's split pattern.  A word starts as
single bytes, and a fold merges the adjacent pair whose joined bytes have the
lowest rank until no pair is in the vocabulary.

Words are folded by Spark's higher-order functions over arrays of token ids.
The ranks are a literal of the plan.  Spark's own map literals are scanned entry
by entry, so the literal is a table addressed by the two ids (see ``PairRanks``).

The words that a sample of the corpus has most often are folded first and
broadcast to the tasks that cut the texts into words.  All others are folded in
the row of their text, once per text, so neither words nor ids are shuffled.
The sample decides speed, never a result.  Only runs of over
``LONGEST_FOLDED_WORD`` characters are folded by a heap, as array steps take
quadratic time on them.  Decoding concatenates the bytes of each id.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialwise.sources.workspace import materialize, materialize_result

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same pattern for texts without characters outside these ranges, several times as fast.
_PLAIN_TEXT = re.compile(r"[\t-\r -~¡«»¿\u00c0-\u024f]*")
_PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_SPLIT = regex.compile(SPLIT_PATTERN)
# Size of the sample that names common words, and how many of them are folded ahead.
SAMPLE_DOCUMENTS = 16_000
COMMON_WORDS = 400_000
LONGEST_COMMON_WORD = 64
LONGEST_FOLDED_WORD = 500
# Texts whose words a Python worker holds at a time.
TEXTS_AT_A_TIME = 200
_SAMPLE_SEED = 42
_ONE_PER_BYTE = "ISO-8859-1"


def read_ranks(spark: SparkSession, path: str) -> list[tuple[bytes, int]]:
    """(bytes, rank) of every line of a rank file, in rank order."""
    lines = spark.read.text(path, wholetext=True).first()[0].split("\n")
    pairs = (line.split() for line in lines if line)
    return sorted(((base64.b64decode(a), int(b)) for a, b in pairs), key=lambda x: x[1])


class PairRanks:
    """Literal table of the rank that two adjacent tokens have when joined.

    Each left token has a row with a cell for every right token it can be joined
    with.  All rows lie in one array, shifted so that no two cells meet.  A cell
    holds the rank in its low bits and its left token above them, -1 if unused.
    """

    def __init__(self, ranks: Sequence[tuple[bytes, int]]):
        self.bits = len(ranks).bit_length()
        rank_of = dict(ranks)
        rows: dict[int, dict[int, int]] = {}
        for piece, rank in ranks:
            for k in range(1, len(piece)):
                left, right = rank_of.get(piece[:k]), rank_of.get(piece[k:])
                if left is not None and right is not None:
                    rows.setdefault(left, {})[right] = rank
        shifts, cells = [0] * len(ranks), [-1] * len(ranks)
        shift = magnitude = 0
        for left, row in sorted(rows.items(), key=lambda x: -len(x[1])):
            if len(row).bit_length() != magnitude:  # shorter rows fit into the gaps between longer ones
                shift, magnitude = 0, len(row).bit_length()
            while any(cells[shift + right] >= 0 for right in row):
                shift += 1
                if shift + len(ranks) > len(cells):
                    cells += [-1] * len(ranks)
            shifts[left] = shift
            for right, rank in row.items():
                cells[shift + right] = left << self.bits | rank
        table = json.dumps({"shifts": shifts, "cells": cells}, separators=(",", ":"))
        self.column = F.from_json(F.lit(table), "shifts array<int>, cells array<bigint>")

    def rank(self, table: Column, left: Column, right: Column) -> Column:
        """Rank of two joined tokens, null when there is none; ``table`` is ``column``, bound once."""
        cell = F.get(table["cells"], F.get(table["shifts"], left) + right)
        rank = cell.bitwiseAND(F.lit((1 << self.bits) - 1)).cast("int")
        return F.when(F.shiftright(cell, self.bits) == left, rank)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _merge_once(rank, state: Column) -> Column:
    """One step of the fold: merge the leftmost pair of lowest rank.

    ``state.pairs[i]`` is the rank of ids i-1 and i joined, null outside.
    """
    ids, pairs = state["ids"], state["pairs"]

    def merged(lowest: Column, p: Column) -> Column:
        around = F.array(rank(F.get(ids, p - 3), lowest), rank(lowest, F.get(ids, p)))
        return F.struct(
            F.concat(F.slice(ids, 1, p - 2), F.array(lowest), F.slice(ids, p + 1, F.size(ids))).alias("ids"),
            F.concat(F.slice(pairs, 1, p - 2), around, F.slice(pairs, p + 2, F.size(pairs))).alias("pairs"),
        )

    def merged_at(lowest: Column) -> Column:
        place = F.array_position(pairs, lowest).cast("int")
        return F.when(lowest.isNull(), state).otherwise(let(place, lambda p: merged(lowest, p)))

    return let(F.array_min(pairs), merged_at)


def fold_ids(rank, ids: Column) -> Column:
    """Merge the ids of a word's single bytes; ``rank`` gives the rank of two joined tokens."""
    pairs = F.transform(ids, lambda right, i: rank(F.get(ids, i - 1), right))
    return F.aggregate(
        ids,
        F.struct(ids.alias("ids"), F.concat(pairs, F.array(F.lit(None).cast("int"))).alias("pairs")),
        lambda state, _: _merge_once(rank, state),
        lambda state: state["ids"],
    )


def split_words(text: Column) -> Column:
    """The text's words by the split pattern; together they are the whole text."""
    # (?U) makes \\s, \\p{L} and \\p{N} follow Unicode.
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("(?U)" + SPLIT_PATTERN), F.lit(0))


class Vocabulary:
    """A byte-level BPE vocabulary whose ranks run from 0 without gaps."""

    def __init__(self, ranks: Sequence[tuple[bytes, int]]):
        if [rank for _, rank in ranks] != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps")
        self.rank_of = dict(ranks)
        self.pieces = [piece.decode(_ONE_PER_BYTE) for piece, _ in ranks]
        self.pairs = PairRanks(ranks)
        self.byte_ids = F.from_json(F.lit(json.dumps([self.rank_of.get(bytes([b])) for b in range(256)])), "array<int>")

    def fold_all(self, words: Column) -> Column:
        """The ids that merging gives for each of an array of non-empty words."""

        def folded(table: Column, byte_ids: Column, word: Column) -> Column:
            characters = F.split(F.decode(F.encode(word, "UTF-8"), _ONE_PER_BYTE), "")
            single = F.transform(characters, lambda c: F.get(byte_ids, F.ascii(c)))
            return let(single, lambda ids: fold_ids(lambda a, b: self.pairs.rank(table, a, b), ids))

        return let(
            self.pairs.column,
            lambda table: let(self.byte_ids, lambda byte_ids: F.transform(words, lambda w: folded(table, byte_ids, w))),
        )

    def fold(self, word: Column) -> Column:
        """The ids that merging gives for one non-empty word."""
        return F.get(self.fold_all(F.array(word)), 0)

    def decode(self, ids: Column) -> Column:
        """The bytes that ``ids`` stand for."""
        pieces = F.from_json(F.lit(json.dumps(self.pieces)), "array<string>")
        return F.encode(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""), _ONE_PER_BYTE)


def fold_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """A table of (word, ids) for distinct ``words``, spread over all tasks whatever partitions they come in."""
    n = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = words.repartition(n, "word")
    return materialize(spread.select("word", vocabulary.fold(F.col("word")).alias("ids")), "folded_words")


def common_words(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> pa.Table:
    """At most ``COMMON_WORDS`` words that a sample of ``docs`` has most often, with their ids."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    words = docs.sample(share, seed=_SAMPLE_SEED).select(F.explode(split_words(F.col(text_col))).alias("word"))
    counted = words.where(F.length("word") <= LONGEST_COMMON_WORD).groupBy("word").count()
    chosen = materialize(counted.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).select("word"), "common_words")
    return fold_words(chosen, vocabulary).toArrow()


def known_words(common: pa.Table, rank_of: dict[bytes, int]) -> dict[str, bytes]:
    """Ids of the ``common`` words and of all words in the vocabulary, as the bytes of an int32 array."""
    ids = common["ids"].combine_chunks()
    values = np.asarray(ids.flatten(), dtype=np.int32).tobytes()
    ends = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)) * 4
    known, start = {}, 0
    for word, end in zip(common["word"].to_pylist(), ends.tolist()):
        known[word], start = values[start:end], end
    for piece, rank in rank_of.items():
        word = piece.decode("utf-8", "ignore")
        if word.encode("utf-8") == piece:
            known[word] = _as_bytes([rank])
    return known


def _as_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, dtype=np.int32).tobytes()


def words_of(text: str) -> list[str]:
    """``split_words`` outside the plan."""
    return (_PLAIN_SPLIT if _PLAIN_TEXT.fullmatch(text) else _SPLIT).findall(text)


def fold_bytes(ranks: dict[bytes, int], word: bytes) -> list[int]:
    """Ids of one non-empty word, in time n log n."""
    whole = ranks.get(word)
    if whole is not None:
        return [whole]
    n = len(word)
    end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
    before = list(range(-1, n))
    waiting = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, i, stop = heapq.heappop(waiting)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(word[i : end[stop]])) is not None:
                heapq.heappush(waiting, (r, i, end[stop]))
        if i and (r := ranks.get(word[before[i] : stop])) is not None:
            heapq.heappush(waiting, (r, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


def _lists(values: pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """``values`` dealt into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), values)


def cut_texts(texts: Sequence[str | None], known: dict[str, bytes], rank_of: dict[bytes, int]) -> pa.StructArray:
    """(runs, words, following) for every text.

    ``words`` are the distinct words that are not ``known``.  ``runs`` are the ids
    between them, and ``following[i]`` is the index of the word after ``runs[i]``.
    """
    runs: list[bytes] = []
    words: list[str] = []
    following: list[int] = []
    sizes = []
    for text in texts:
        all_words = words_of(text or "")
        found = [*map(known.get, all_words)]
        index: dict[str, int] = {}
        start, before = 0, len(following)
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = all_words[i]
            if len(word) > LONGEST_FOLDED_WORD:
                found[i] = _as_bytes(fold_bytes(rank_of, word.encode("utf-8")))
                continue
            runs.append(b"".join(found[start:i]))
            following.append(index.setdefault(word, len(index)))
            start = i + 1
        runs.append(b"".join(found[start:]))
        words += index
        sizes.append((len(following) - before + 1, len(index), len(following) - before))
    n_runs, n_words, n_following = zip(*sizes) if sizes else ((), (), ())
    ids = pa.array(np.frombuffer(b"".join(runs), dtype=np.int32))
    return pa.StructArray.from_arrays(
        [
            _lists(_lists(ids, [len(run) // 4 for run in runs]), n_runs),
            _lists(pa.array(words, pa.string()), n_words),
            _lists(pa.array(following, pa.int32()), n_following),
        ],
        ["runs", "words", "following"],
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str, text_col: str) -> DataFrame:
    """(id, ids) for every row.  Each row keeps its text's words until they are folded, so nothing is shuffled."""
    known = known_words(common_words(docs, vocabulary, text_col), vocabulary.rank_of)
    shared = docs.sparkSession.sparkContext.broadcast((known, vocabulary.rank_of))

    @F.arrow_udf("runs array<array<int>>, words array<string>, following array<int>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_A_TIME):
                yield cut_texts(batch.slice(i, TEXTS_AT_A_TIME).to_pylist(), *shared.value)

    def joined(folded: Column) -> Column:
        none = F.array().cast("array<int>")
        parts = F.zip_with("cut.runs", "cut.following", lambda run, i: F.concat(run, F.coalesce(F.get(folded, i), none)))
        return F.flatten(parts)

    texts = docs.select(F.col(id_col).alias("id"), cut(F.col(text_col)).alias("cut"))
    return texts.select("id", let(vocabulary.fold_all(F.col("cut.words")), joined).alias("ids"))


def encode_documents(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ids, decoded) for every row: the whole text's token ids and the bytes they decode to.

    A null or empty text has no ids and decodes to no bytes.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(read_ranks(spark, vocabulary_path))
    encoded = materialize_result(spark, lambda: encode_texts(docs, vocabulary, id_col, text_col), "token_ids")
    return encoded.select(F.col("id").alias(id_col), "ids", vocabulary.decode(F.col("ids")).alias("decoded"))
