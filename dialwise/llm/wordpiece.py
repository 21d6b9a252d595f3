"""Token counts by a linear longest-match automaton.

Greedy word-piece splitting takes the longest vocabulary entry at every
position of a word.  The automaton gives the number of pieces in one pass over
the word, without building them: the vocabulary is a trie, and when a node has
no edge for the next byte, its failure link leads to the node that remains
after the longest matches at the front have been popped; the number of pieces
popped on the way is stored with the link.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+|\d|[^\s\w]+|_+")
WORD_END = "</w>"
# Words whose count a Python worker remembers.
REMEMBERED_WORDS = 200_000
_END = 256


class PieceCounter:
    """Counts the greedy longest-match pieces of a word in one pass.

    ``pieces`` are the entries that may stand inside a word, ``last_pieces``
    those that close one; together they must hold every single byte, so that
    every word can be split.
    """

    def __init__(self, pieces: Iterable[bytes], last_pieces: Iterable[bytes]):
        self.edges: list[dict[int, int]] = [{}]
        entry = [False]
        pieces_by_place = [*((p, False) for p in pieces), *((p, True) for p in last_pieces)]
        for piece, last in pieces_by_place:
            node = 0
            for symbol in [*piece, _END] if last else piece:
                found = self.edges[node].get(symbol)
                if found is None:
                    found = self.edges[node][symbol] = len(self.edges)
                    self.edges.append({})
                    entry.append(False)
                node = found
            entry[node] = True
        # A word may also close with an inner piece: its end alone is free.
        end = self.edges[0][_END] = len(self.edges)
        self.edges.append({})
        entry.append(True)
        self.fail = [-1] * len(self.edges)
        self.popped = [0] * len(self.edges)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for symbol, node in self.edges[parent].items():
                waiting.append(node)
                if entry[node]:
                    self.fail[node], self.popped[node] = 0, int(node != end)
                    continue
                link, popped = self.fail[parent], self.popped[parent]
                while link >= 0 and symbol not in self.edges[link]:
                    popped += self.popped[link]
                    link = self.fail[link]
                if link >= 0:
                    self.fail[node], self.popped[node] = self.edges[link][symbol], popped

    def count(self, word: bytes) -> int:
        """Number of pieces of a non-empty ``word``."""
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for symbol in (*word, _END):
            while (found := edges[node].get(symbol)) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    raise ValueError(f"the vocabulary cannot split {word!r}")
            node = found
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                raise ValueError(f"the vocabulary cannot split {word!r}")
        return total


def _byte_of_letter() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary file stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_pieces(spark: SparkSession, path: str) -> tuple[list[bytes], list[bytes]]:
    """(inner pieces, closing pieces) of a byte-level vocabulary file with word ends."""
    vocabulary = json.loads(spark.read.text(path, wholetext=True).first()[0])
    special = {t["content"] for t in vocabulary.get("added_tokens", [])}
    letters = _byte_of_letter()
    inner, closing = [], []
    for token in vocabulary["model"]["vocab"]:
        if token in special:
            continue
        last = token.endswith(WORD_END)
        (closing if last else inner).append(bytes(letters[c] for c in token.removesuffix(WORD_END)))
    return inner, closing


@lru_cache(maxsize=1)
def _counter(pieces: tuple[bytes, ...], last_pieces: tuple[bytes, ...]) -> PieceCounter:
    return PieceCounter(pieces, last_pieces)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) for every row of ``docs``.

    Texts are lower-cased and cut into runs of letters, single digits and runs
    of other marks; white space has no tokens.  A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(map(tuple, load_pieces(docs.sparkSession, vocabulary))))

    @F.pandas_udf("n_words bigint, n_tokens bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(*shared.value)
        known: dict[str, int] = {}
        for texts in batches:
            out = np.zeros((len(texts), 2), dtype=np.int64)
            for i, text in enumerate(texts):
                total = words = 0
                for match in WORD.finditer((text or "").lower()):
                    word = match.group()
                    pieces = known.get(word)
                    if pieces is None:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        pieces = known[word] = counter.count(word.encode("utf-8"))
                    total += pieces
                    words += 1
                out[i] = words, total
            yield pd.DataFrame(out, columns=["n_words", "n_tokens"])

    return docs.select(F.col(id_col), counts(F.col(text_col)).alias("c")).select(id_col, "c.n_words", "c.n_tokens")
