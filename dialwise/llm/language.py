"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions, labels every
position and averages the positions' probabilities into the document's.  It is
trained in numpy by backpropagation through time on a bounded sample of
labelled texts.  Texts are cut into segments of equal length, so that one matrix
product advances many segments by one byte; every byte of a text is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
HIDDEN = 8
SEGMENT = 64
# Bound on the training sample: this many documents of each language.
DOCUMENTS_PER_LANGUAGE = 150
STEPS = 160
BATCH = 192
RATE = 0.03
SEED = 5
# Segments read at a time.
BLOCK = 1024
_LETTER = regex.compile(r"\p{L}")
_PAD = 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, computed in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass
class Model:
    """Weights of the network and the languages it knows.

    ``inputs`` (2, 257, 3h) hold each direction's gate inputs per byte,
    ``recurrent`` (2, h, 3h) and ``recurrent_bias`` (2, 3h) the recurrent part
    of the update, reset and candidate gates, ``out`` (2h, k) and ``out_bias``
    (k,) the labels.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    recurrent_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.recurrent_bias, self.out, self.out_bias]


def new_model(languages: Sequence[str], rng: np.random.Generator, hidden: int = HIDDEN) -> Model:
    def draw(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    k = len(languages)
    return Model(
        list(languages),
        draw(2, 257, 3 * hidden, scale=0.3),
        draw(2, hidden, 3 * hidden, scale=hidden**-0.5),
        np.zeros((2, 3 * hidden), np.float32),
        draw(2 * hidden, k, scale=0.3),
        np.zeros(k, np.float32),
    )


def _read(model: Model, segments: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
    """States (positions, segments, h) of one direction; ``keep`` collects what training needs."""
    h = model.recurrent.shape[1]
    gate_inputs, candidate_inputs = (np.ascontiguousarray(w) for w in np.split(model.inputs[side], [2 * h], axis=1))
    gate_weights, candidate_weights = (
        np.ascontiguousarray(w) for w in np.split(model.recurrent[side], [2 * h], axis=1)
    )
    gate_inputs = gate_inputs + model.recurrent_bias[side, : 2 * h]
    symbols = np.ascontiguousarray(segments.T, dtype=np.intp)
    state = np.zeros((len(segments), h), np.float32)
    states = np.empty((len(symbols), len(segments), h), np.float32)
    for t in range(len(symbols)) if side == 0 else range(len(symbols) - 1, -1, -1):
        gates = state @ gate_weights
        gates += gate_inputs.take(symbols[t], axis=0)
        gates = _sigmoid(gates)
        update, reset = gates[:, :h], gates[:, h:]
        recurrent = state @ candidate_weights
        recurrent += model.recurrent_bias[side, 2 * h :]
        candidate = reset * recurrent
        candidate += candidate_inputs.take(symbols[t], axis=0)
        np.tanh(candidate, out=candidate)
        if keep is not None:
            keep.append((t, state, update, reset, candidate, recurrent))
        following = state - candidate
        following *= update
        following += candidate
        state = states[t] = following
    return states


def _softmax(logits: np.ndarray) -> np.ndarray:
    # States lie between -1 and 1, so logits stay far from overflow.
    e = np.exp(logits)
    e /= e @ np.ones((e.shape[-1], e.shape[-1]), e.dtype)
    return e


def label_positions(model: Model, segments: np.ndarray) -> np.ndarray:
    """Language probabilities (positions, segments, k) of every byte."""
    h = model.recurrent.shape[1]
    logits = _read(model, segments, 0) @ model.out[:h]
    logits += _read(model, segments, 1) @ model.out[h:]
    logits += model.out_bias
    return _softmax(logits)


def loss_and_gradients(model: Model, segments: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions and its gradients, by backpropagation through time."""
    h = model.recurrent.shape[1]
    kept: list[list] = [[], []]
    states = np.concatenate([_read(model, segments, side, kept[side]) for side in (0, 1)], axis=2)
    probabilities = _softmax(states @ model.out + model.out_bias)
    real = (segments.T != _PAD).astype(np.float32)
    count = max(1.0, float(real.sum()))
    rows = np.arange(len(labels))
    loss = -float((np.log(probabilities[:, rows, labels] + 1e-9) * real).sum()) / count
    d_logits = probabilities.copy()
    d_logits[:, rows, labels] -= 1
    d_logits *= real[:, :, None] / count
    d_inputs, d_recurrent, d_bias, _, _ = (np.zeros_like(w) for w in model.weights())
    d_out = np.tensordot(states, d_logits, axes=([0, 1], [0, 1]))
    d_out_bias = d_logits.sum(axis=(0, 1))
    d_states = d_logits @ model.out.T
    for side in (0, 1):
        carried = np.zeros((len(segments), h), np.float32)
        for t, state, update, reset, candidate, recurrent_candidate in reversed(kept[side]):
            d_state = carried + d_states[t][:, side * h : (side + 1) * h]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_candidate * reset * (1 - reset)
            d_x = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_r = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            np.add.at(d_inputs[side], segments[:, t], d_x)
            d_recurrent[side] += state.T @ d_r
            d_bias[side] += d_r.sum(axis=0)
            carried = d_state * update + d_r @ model.recurrent[side].T
    return loss, [d_inputs, d_recurrent, d_bias, d_out, d_out_bias]


def cut_segments(text: str) -> np.ndarray:
    """The text's bytes as rows of ``SEGMENT`` values, the last one padded."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    rows = np.full(-(-len(data) // SEGMENT) * SEGMENT, _PAD, np.int16)
    rows[: len(data)] = data
    return rows.reshape(-1, SEGMENT)


def fit(texts: Sequence[str], labels: Sequence[str], steps: int = STEPS, seed: int = SEED) -> Model:
    """Train on segments drawn evenly from the languages, with Adam."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    model = new_model(languages, rng)
    of_language = [
        np.concatenate([cut_segments(t) for t, label in zip(texts, labels) if label == language])
        for language in languages
    ]
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(languages), BATCH)
        segments = np.stack([of_language[c][rng.integers(0, len(of_language[c]))] for c in chosen])
        _, gradients = loss_and_gradients(model, segments, chosen)
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(model.weights(), gradients, first, second):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


def predict(model: Model, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and its probability for every whole text."""
    found = np.zeros((len(texts), len(model.languages)))
    known = np.array([bool(t) and _LETTER.search(t) is not None for t in texts], dtype=bool)
    waiting: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def flush() -> None:
        segments, owner = np.concatenate(waiting), np.concatenate(owners)
        for lo in range(0, len(segments), BLOCK):
            block = segments[lo : lo + BLOCK]
            probabilities = label_positions(model, block)
            totals = np.einsum("tsk,ts->sk", probabilities, (block.T != _PAD).astype(np.float32))
            np.add.at(found, owner[lo : lo + BLOCK], totals)
        waiting.clear()
        owners.clear()

    held = 0
    for i in np.flatnonzero(known):
        segments = cut_segments(texts[i])
        waiting.append(segments)
        owners.append(np.full(len(segments), i))
        held += len(segments)
        if held >= BLOCK:
            flush()
            held = 0
    if waiting:
        flush()
    best = found.argmax(axis=1)
    scores = np.where(known, found.max(axis=1) / np.maximum(found.sum(axis=1), 1e-9), 0.0)
    return [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.clip(scores, 0, 1)


def training_sample(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", trainable: Column | None = None
) -> tuple[list[str], list[str]]:
    """Texts and labels of at most ``DOCUMENTS_PER_LANGUAGE`` documents of each language, picked by hash."""
    usable = F.col(label_col).isNotNull() & F.col(text_col).isNotNull()
    if trainable is not None:
        usable &= trainable
    turn = Window.partitionBy(label_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = (
        docs.where(usable)
        .select(id_col, label_col)
        .withColumn("turn", F.row_number().over(turn))
        .where(F.col("turn") <= DOCUMENTS_PER_LANGUAGE)
    )
    ids = [r[0] for r in chosen.select(id_col).collect()]
    rows = docs.where(F.col(id_col).isin(ids) & usable).select(id_col, text_col, label_col).collect()
    rows = sorted((r for r in rows if _LETTER.search(r[1])), key=lambda r: (r[0], r[1]))
    return [r[1] for r in rows], [r[2] for r in rows]


def identify_languages(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there is no model because nothing was labelled.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = predict(shared.value, texts.tolist())
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return docs.withColumn("_found", predicted(F.col(text_col))).select(
        *docs.columns, F.col("_found.lang_pred").alias("lang_pred"), F.col("_found.score").alias("score")
    )


def fit_on(docs: DataFrame, trainable: Column | None = None) -> Model | None:
    """A model fitted on the labelled rows of ``docs``, None when there are none."""
    texts, labels = training_sample(docs, trainable=trainable)
    return fit(texts, labels) if texts else None
