"""The additive quality model: its trees, its accuracy on texts it has not seen, and odd tables."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialwise.llm import quality


def made_up_texts(n, seed):
    """Half sentences, half rows of symbols; both are invented."""
    rng = random.Random(seed)
    words = ["ship", "river", "the", "of", "stone", "letter", "moves", "under", "quiet", "a"]
    texts, labels = [], []
    for i in range(n):
        chosen = [rng.choice(words) for _ in range(rng.randint(8, 60))]
        good = i % 2
        texts.append(" ".join(chosen).capitalize() + "." if good else " | ".join(w + rng.choice(["$", "#", ""]) for w in chosen))
        labels.append(good)
    return texts, labels


def explained(gradient, weight, leaves):
    """What a partition into groups of equal leaf number explains."""
    groups = [leaves == k for k in np.unique(leaves)]
    return sum(gradient[m].sum() ** 2 / (weight[m].sum() + quality.SHRINKAGE) for m in groups)


def test_trees_take_the_best_cuts():
    rng = np.random.default_rng(1)
    gradient, weight = rng.normal(size=(5, 4)), np.full((5, 4), 3.0)
    rows, columns = np.arange(5)[:, None], np.arange(4)
    crosses = [2 * (rows >= i) + (columns >= j) for i in range(1, 5) for j in range(1, 4)]
    best = max(crosses, key=lambda leaves: explained(gradient, weight, leaves))
    found = quality.fit_cross(gradient, weight)
    for k in range(4):
        mask = best == k
        assert np.allclose(found[mask], gradient[mask].sum() / (weight[mask].sum() + quality.SHRINKAGE))
    line, mass = gradient.ravel(), weight.ravel()
    best = max((np.arange(20) >= i for i in range(1, 20)), key=lambda leaves: explained(line, mass, leaves))
    found = quality.fit_tree(line, mass, depth=1)
    assert np.allclose(found[best], line[best].sum() / (mass[best].sum() + quality.SHRINKAGE))


def test_pair_tables_learn_an_interaction():
    points = np.array(list(itertools.product(np.linspace(-1, 1, 20), repeat=2)))
    labels = ((points[:, 0] > 0.25) ^ (points[:, 1] > -0.3)).astype(float)
    alone, paired = quality.fit(points, labels, pairs=0), quality.fit(points, labels, pairs=1)
    assert ((alone.score(points) > 0.5) == labels).mean() < 0.8
    assert ((paired.score(points) > 0.5) == labels).mean() > 0.95


def test_unseen_texts_are_told_apart(docs_of, spark):
    texts, labels = made_up_texts(400, 1)
    docs = docs_of(texts + [None, "", "word " * 300_000])
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, quality int")
    model = quality.fit_on(docs, known, trainable=F.col("doc_id") < 200)
    rows = {r.doc_id: r.score for r in quality.score_quality(docs.withColumn("score", F.lit("old")), model).collect()}
    assert len(rows) == 403 and all(0 <= s <= 1 for s in rows.values())
    assert rows[400] == rows[401]
    right = [(rows[i] >= 0.5) == labels[i] for i in range(200, 400)]
    assert sum(right) >= 190


def test_odd_labels_and_empty_tables(docs_of, spark):
    docs = docs_of(["one two.", "# $ #"])
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 1), (1, 0), (None, 1), (5, None)], "doc_id bigint, quality int")
    measures, known = quality.training_rows(docs, labels)
    assert measures.shape == (2, len(quality.MEASURES)) and known.tolist() == [1, 0]
    assert quality.fit_on(docs, labels.where("false")) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}
    model = quality.fit(measures, known)
    assert quality.score_quality(docs.where("false"), model).count() == 0
    assert quality.measure(None) == pytest.approx([0.0] * len(quality.MEASURES))
