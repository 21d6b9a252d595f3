"""Sharding, mixing, archives, fingerprints and languages on made-up rows."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialwise.llm import language, mixing, sharding, spotsigs, warc


def test_added_shard_takes_rows_only_into_itself(docs_of):
    rows = sharding.assign_shards(docs_of([f"text {i}" for i in range(2000)] + [None, ""]), 8).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        mine = [r for r in rows if r.shard == shard]
        assert 150 < len(mine) < 350
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
    moved = sum(r.grown_shard == 8 for r in rows)
    assert 120 < moved < 330
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id >= 2000} == {(1, zlib.crc32(b""))}


def test_mix_reaches_targets_in_whole_documents(docs_of):
    sizes = {"a": 300, "b": 100, "c": 500, None: 50}
    texts, sources = [], []
    for source, n in sizes.items():
        texts += [" ".join(["word"] * (1 + i % 7)) for i in range(n)]
        sources += [source] * n
    docs = docs_of(texts + [None, "..."], sources + ["a", "c"])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))
    total = sum(r["size"] for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source_size, target in targets.items():
        taken = [r for r in rows if r.source_size == source_size]
        assert target <= 2 * source_size + 1e-6
        assert abs(sum(r.taken for r in taken) - target) <= 7
        copies = {r.copies for r in taken if r["size"]}
        assert max(copies) - min(copies) <= 1 and max(copies) <= 2


def test_good_documents_are_drawn_more_readily(docs_of, spark):
    # Made-up texts: good ones are sentences, bad ones mostly symbols.
    texts = [f"The old house number {i} is near the river." if i % 2 else f"## {i} $$ %% && {i} || == ++" for i in range(600)]
    docs = docs_of([*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 300)] + [(1, None), (None, 1), (7, 7)], "doc_id bigint, quality int")
    quality = mixing.fit_quality(docs, labels)
    weights = {r.doc_id: r.w for r in docs.select("doc_id", quality.alias("w")).collect()}
    assert all((weights[i] > 0.8) == bool(i % 2) for i in range(300, 600)) and weights[600] == weights[601] >= 0.05
    rows = mixing.mix_sources(docs, quality=quality, total_share=0.4).collect()
    taken = [sum(r.taken > 0 for r in rows if r.doc_id % 2 == good and r.doc_id < 600) for good in (0, 1)]
    assert taken[1] > 3 * taken[0] > 0
    assert sorted(map(tuple, rows)) == sorted(
        map(tuple, mixing.mix_sources(docs, quality=mixing.fit_quality(docs, labels), total_share=0.4).collect())
    )
    alone = docs.select(mixing.fit_quality(docs, labels.where("quality = 1")).alias("w")).distinct()
    assert {r.w for r in alone.collect()} == {r.w for r in docs.select(mixing.letter_share(F.col("text")).alias("w")).collect()}


def test_archives_reject_records_inside_payloads(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    # Made-up payloads, some of which hold whole records.
    html = ["<p>a</p>", "<p>a</p>", None, "", f"x{fake}y", fake, "WARC/1.1\r\n", "é\r\n\r\n", f"x{fake}y", "z" * 200_000]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    path = os.path.join(tmp_path, "archives")
    warc.write_archives(pages.repartition(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        rows = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(rows) == list(range(len(html)))
    for i, h in enumerate(html):
        payload = (h or "").encode()
        largest = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == largest else ("revisit", largest))


def test_chains_end_at_records_that_point_back(spark):
    rows = [("a", 0, 10), ("a", 10, 10), ("a", 20, 30), ("b", 0, 5), ("b", 5, 0), ("c", 0, None), ("c", 7, 9)]
    candidates = spark.createDataFrame(rows, "file string, at bigint, next bigint")
    found = sorted(map(tuple, warc.reachable(candidates).collect()))
    assert found == [("a", 0), ("a", 10), ("b", 0), ("b", 5), ("c", 0)]


def test_next_texts_and_edits(docs_of):
    texts = [f"The house number {i} is on the hill of the old town {i}." for i in range(50)] + [None, "", "the"]
    rows = {r.doc_id: r for r in spotsigs.compare_with_edits(docs_of(texts).withColumn("range", F.lit(1))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) <= (rows[i].near_edited == 1)
        own = {rows[i].fingerprint[k : k + 8] for k in range(0, len(rows[i].fingerprint), 8)}
        other = {rows[i].edited_fingerprint[k : k + 8] for k in range(0, len(rows[i].edited_fingerprint), 8)}
        if own and other:
            assert rows[i].near_edited == pytest.approx(len(own & other) / len(own | other))


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    model = language.new_model(["a", "b"], rng, hidden=3)
    for name in ("inputs", "recurrent", "recurrent_bias", "out", "out_bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    segments, labels = rng.integers(0, 257, (5, 7)).astype(np.int16), np.array([0, 1, 1, 0, 1])
    _, gradients = language.loss_and_gradients(model, segments, labels)
    for weight, gradient in zip(model.weights(), gradients):
        flat = weight.reshape(-1)
        for i in np.argsort(-np.abs(gradient.reshape(-1)))[:4]:
            old = flat[i]
            flat[i] = old + 1e-2
            up, _ = language.loss_and_gradients(model, segments, labels)
            flat[i] = old - 1e-2
            down, _ = language.loss_and_gradients(model, segments, labels)
            flat[i] = old
            assert (up - down) / 2e-2 == pytest.approx(gradient.reshape(-1)[i], rel=0.02, abs=1e-5)


def test_held_out_languages(spark, sf001, docs_of):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    model = language.fit_on(docs, trainable=~held_out)
    found = language.identify_languages(docs.where(held_out), model).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    odd = language.identify_languages(docs_of([None, "", "123 !?", "x" * 10_000]), model).collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and odd[3].lang_pred in model.languages
    assert language.fit_on(docs.where("false")) is None
