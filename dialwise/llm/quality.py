"""Text quality by a generalised additive model with pairwise interactions.

A text is reduced to a few measures of its characters, words and lines.  Each
measure is cut into bins, and the model is one lookup table per measure plus
one per chosen pair of measures: a text's log-odds are the sum of its entries.
The tables are learned by cyclic boosting: in every round each table in turn
gets a small step of a shallow tree fitted to what the others leave open.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bound on the training sample: this many labelled documents, picked by hash.
TRAINING_DOCUMENTS = 8000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 200
RATE = 0.1
DEPTH = 2
# Least weight of a tree's leaf, and shrinkage of its value.
LEAF_WEIGHT = 2.0
SHRINKAGE = 1.0

MEASURES = [
    "letter_share",
    "digit_share",
    "symbol_share",
    "capital_share",
    "stops_per_word",
    "commas_per_word",
    "word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_line_share",
    "words_per_line",
    "log_words",
    "byte_entropy",
]


def _byte_classes() -> np.ndarray:
    """Columns: letters (all bytes above ASCII too), digits, capitals, stops, commas, white space."""
    b = np.arange(256)
    capital = (b >= 65) & (b <= 90)
    letter = capital | ((b >= 97) & (b <= 122)) | (b >= 128)
    digit = (b >= 48) & (b <= 57)
    stop, comma = np.isin(b, [33, 46, 63]), b == 44
    return np.stack([letter, digit, capital, stop, comma, (b == 32) | ((b >= 9) & (b <= 13))], axis=1).astype(float)


_CLASSES = _byte_classes()


def measure(text: str | None) -> list[float]:
    """The ``MEASURES`` of a whole text; null counts as empty, and an empty text has only zeros."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters, digits, capitals, stops, commas, spaces = counts @ _CLASSES
    shares = counts[counts > 0] / len(data)
    solid = len(data) - spaces
    lines = [line for line in data.splitlines() if line.strip()]
    seen = Counter(words)
    n = len(words)
    return [
        letters / solid,
        digits / solid,
        (solid - letters - digits - stops - commas) / solid,
        capitals / max(1.0, letters),
        stops / n,
        commas / n,
        solid / n,
        sum(c for w, c in seen.items() if len(w) < 4) / n,
        len(seen) / n,
        max(seen.values()) / n,
        1 - len(set(lines)) / len(lines),
        n / len(lines),
        float(np.log(n)),
        float(-(shares * np.log2(shares)).sum()),
    ]


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SHRINKAGE)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What a leaf of these sums explains; nothing when it is too light."""
    return np.where(weight >= LEAF_WEIGHT, gradient**2 / (weight + SHRINKAGE), 0.0)


def fit_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Leaf value at every bin of a shallow tree over one measure, given the bins' sums."""
    total, mass = gradient.sum(), weight.sum()
    g, w = gradient.cumsum()[:-1], weight.cumsum()[:-1]
    gain = np.where((w < LEAF_WEIGHT) | (mass - w < LEAF_WEIGHT), 0.0, _gain(g, w) + _gain(total - g, mass - w))
    if depth == 0 or not len(gain) or gain.max() <= _gain(total, mass) + 1e-9:
        return np.full(len(gradient), _leaf(total, mass))
    at = int(gain.argmax()) + 1
    return np.concatenate([fit_tree(gradient[s], weight[s], depth - 1) for s in (slice(at), slice(at, None))])


def fit_cross(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf value at every cell of the best tree that cuts both measures of a pair once.

    Both cuts are chosen together: either alone may explain nothing.
    """
    quarters = []
    for sums in (gradient, weight):
        corner = sums.cumsum(axis=0).cumsum(axis=1)
        low, row, column = corner[:-1, :-1], corner[:-1, -1:], corner[-1:, :-1]
        quarters.append(np.stack([low, row - low, column - low, corner[-1, -1] - row - column + low]))
    g, w = quarters
    if not g.size:
        return np.zeros_like(gradient)
    i, j = np.unravel_index(_gain(g, w).sum(axis=0).argmax(), g.shape[1:])
    leaves = np.where(w[:, i, j] >= LEAF_WEIGHT, _leaf(g[:, i, j], w[:, i, j]), 0.0).reshape(2, 2)
    rows, columns = np.arange(len(gradient)) > i, np.arange(gradient.shape[1]) > j
    return leaves[rows.astype(int)[:, None], columns.astype(int)]


@dataclass
class Model:
    """Bin edges per measure, lookup tables per measure or pair of measures, and the log-odds they start from.

    ``terms`` names each table's two measures; a table of one measure names it
    twice.  Pairs use coarser bins.
    """

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    terms: list[tuple[int, int]]
    tables: list[np.ndarray]
    start: float

    def cells(self, measures: np.ndarray) -> list[np.ndarray]:
        """Index into every table, flattened, of each row of ``measures``."""
        fine = [np.searchsorted(e, measures[:, j], "right") for j, e in enumerate(self.edges)]
        coarse = [np.searchsorted(e, measures[:, j], "right") for j, e in enumerate(self.pair_edges)]
        return [
            fine[a] if a == b else coarse[a] * (len(self.pair_edges[b]) + 1) + coarse[b] for a, b in self.terms
        ]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of good quality of each row of ``measures``."""
        odds = np.full(len(measures), self.start)
        for table, cell in zip(self.tables, self.cells(measures)):
            odds += table.ravel()[cell]
        return 1 / (1 + np.exp(-odds))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _boost(model: Model, chosen: Sequence[int], cells: list[np.ndarray], labels: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Cycle through the ``chosen`` tables for all rounds; returns the log-odds reached."""
    for _ in range(ROUNDS):
        for t in chosen:
            table, cell = model.tables[t], cells[t]
            p = 1 / (1 + np.exp(-odds))
            gradient = np.bincount(cell, labels - p, table.size).reshape(table.shape)
            weight = np.bincount(cell, p * (1 - p), table.size).reshape(table.shape)
            step = RATE * (fit_tree if table.ndim == 1 else fit_cross)(gradient, weight)
            table += step
            odds = odds + step.ravel()[cell]
    return odds


def fit(measures: np.ndarray, labels: np.ndarray, pairs: int = PAIRS) -> Model:
    """Learn the tables of single measures, then those of the pairs that explain most of the rest."""
    k = measures.shape[1]
    edges = [_edges(measures[:, j], BINS) for j in range(k)]
    pair_edges = [_edges(measures[:, j], PAIR_BINS) for j in range(k)]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Model(edges, pair_edges, [(j, j) for j in range(k)], [np.zeros(len(e) + 1) for e in edges], float(np.log(share / (1 - share))))
    odds = _boost(model, range(k), model.cells(measures), labels, np.full(len(labels), model.start))

    candidates = list(itertools.combinations(range(k), 2))
    trial = Model(edges, pair_edges, candidates, [], 0.0)
    p = 1 / (1 + np.exp(-odds))
    gains = []
    for (a, b), cell in zip(candidates, trial.cells(measures)):
        shape = (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)
        gradient = np.bincount(cell, labels - p, shape[0] * shape[1]).reshape(shape)
        weight = np.bincount(cell, p * (1 - p), shape[0] * shape[1]).reshape(shape)
        gains.append((gradient * fit_cross(gradient, weight)).sum())
    for i in np.argsort(gains)[::-1][:pairs]:
        a, b = candidates[i]
        model.terms.append((a, b))
        model.tables.append(np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)))
    _boost(model, range(k, len(model.terms)), model.cells(measures), labels, odds)
    return model


def training_rows(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", trainable: Column | None = None, most: int = TRAINING_DOCUMENTS
) -> tuple[np.ndarray, np.ndarray]:
    """Measures and labels of at most ``most`` labelled documents.

    A document labelled more than once counts as good only if every label says so.
    """
    usable = F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    if trainable is not None:
        usable &= trainable
    known = labels.where(usable).groupBy("doc_id").agg(F.min(label_col).cast("double").alias("label"))
    # Broadcast: the sample has at most ``most`` rows.
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(measure)

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", measured("text").alias("m"), "label")
    found = rows.toPandas().sort_values(["doc_id", "label"])
    return np.array(found["m"].tolist()).reshape(-1, len(MEASURES)), found["label"].to_numpy()


def fit_on(docs: DataFrame, labels: DataFrame, trainable: Column | None = None) -> Model | None:
    """A model fitted on the labelled rows of ``docs``, None when there are none."""
    measures, known = training_rows(docs, labels, trainable=trainable)
    return fit(measures, known) if len(known) else None


def score_quality(docs: DataFrame, model: Model | None, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good, in place of any column ``out``.

    Null and empty texts are scored alike.  Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(out, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            measures = np.array([measure(t) for t in texts]).reshape(-1, len(MEASURES))
            yield pd.Series(shared.value.score(measures))

    return docs.withColumn(out, scored(F.col(text_col)))
