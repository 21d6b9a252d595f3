"""Exact, near and passage duplicates against brute-force versions on made-up texts."""

import random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from dialwise.llm import exact, passages, simhash

ODD = [None, "", "", "a", "a", "a", "b ", "b", "é" * 3000, "\n", None]


def test_exact_groups_equal_brute_force(docs_of):
    texts = ODD + ["common"] * 200
    rows = {r.doc_id: r for r in exact.exact_groups(docs_of(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))


def test_exact_copies_leave_one_row_each(docs_of):
    docs = docs_of(ODD).withColumn("keep_id", F.lit("a column of the table"))
    left = exact.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [5, 6, 7, 8, 9, 10]


def _keyed(spark, rows):
    """Made-up documents with ids that repeat or are missing."""
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_exact_copies_with_repeated_and_missing_ids(spark):
    rows = [(5, "x"), (9, "x"), (5, "y"), (7, "z"), (7, "z"), (None, "n"), (None, "n"), (None, "m"), (3, "m")]
    left = exact.drop_exact_copies(_keyed(spark, rows)).collect()
    assert sorted((r.text, r.doc_id) for r in left) == [("m", 3), ("n", None), ("x", 9), ("y", 5), ("z", 7)]


def test_near_copies_with_repeated_and_missing_ids(spark):
    a, b, c, d = (" ".join(f"{p}{i}" for i in range(40)) for p in "abcd")
    # Spaces and case do not count, so these are near copies but not equal texts.
    rows = [(5, a), (2, a.upper()), (5, b), (7, c), (7, c), (None, d), (None, d + " "), (None, b + " ")]
    left = simhash.drop_near_copies(_keyed(spark, rows)).collect()
    assert sorted((r.text.strip().lower(), r.doc_id) for r in left) == [(a, 2), (b, 5), (c, 7), (d, None)]


def test_empty_tables(docs_of, spark):
    nothing = docs_of(["x"]).where("false")
    assert exact.exact_groups(nothing).isEmpty()
    assert simhash.near_duplicate_groups(nothing).isEmpty()
    assert passages.repeated_passages(nothing).isEmpty()


def _slow_fingerprint(text):
    words = (text or "").encode().translate(simhash.LOWER).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(docs_of):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    texts = base + [t.replace("w1 ", "W1  ", 1) for t in base[:20]] + [t + " end" for t in base[20:50]] + [None, "", "Ä ä"]
    prints = [_slow_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    label[i] = min(label[i], label[j])
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs_of(texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == label


def test_trie_finds_every_link():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [np.uint64(1) << np.uint64(b) for b in range(64)]
    near = [c ^ flips[rng.integers(64)] ^ flips[rng.integers(64)] for c in centres for _ in range(10)]
    prints = np.unique(np.concatenate([centres, np.array(near, np.uint64), np.array([0, 2**64 - 1], np.uint64)]))
    for most in (0, 1, 2, 3):
        found = {(int(x), int(y)) for a, b in simhash.trie_links(prints, most) for x, y in zip(a, b)}
        apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
        assert found == {(i, j) for i, j in zip(*np.nonzero(apart <= most)) if i < j}


def test_links_across_two_nodes_are_found_once():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 200, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, *(centres ^ np.uint64(1 << int(b)) for b in rng.integers(0, 63, 6))]))
    bits = [1, 7, 40, 62, 63]
    moved = np.sort(simhash.with_bits_on_top(prints, bits))
    apart = np.bitwise_count(moved[:, None] ^ moved[None, :])
    assert sorted(apart.ravel()) == sorted(np.bitwise_count(prints[:, None] ^ prints[None, :]).ravel())
    own = [sorted((int(p) >> b & 1 for b in bits)) for p in prints]
    assert sorted(own) == sorted(sorted(int(p) >> b & 1 for b in range(59, 64)) for p in moved)
    node = moved >> np.uint64(59)
    links = []
    for a in np.unique(node):
        for b in np.unique(node[node >= a]):
            places = np.flatnonzero((node == a) | (node == b))
            for x, y in simhash.trie_links(moved[places], 2, 5 if a != b else 0):
                links += zip(places[x].tolist(), places[y].tolist())
    assert sorted(links) == [(i, j) for i, j in zip(*np.nonzero(apart <= 2)) if i < j]


def test_crowded_nodes_are_split(docs_of, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_FINGERPRINTS", 8)
    monkeypatch.setattr(simhash, "MAX_TOP_BITS", 7)
    test_fingerprints_and_groups_equal_brute_force(docs_of)


def test_passage_in_the_middle_of_lines_is_found(docs_of):
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))

    shared = prose(55)
    texts = [prose(300) for _ in range(12)] + [f"{prose(n)} {shared} {prose(70 + n)}" for n in (0, 13, 200)]
    texts += [None, "", "one two", "one two", "chen " * 400]
    found = passages.repeated_passages(docs_of(texts)).collect()
    assert {r.doc_id for r in found if r.keep_doc_id != r.doc_id} == {13, 14, 18}
    assert {r.keep_doc_id for r in found if r.doc_id in (13, 14)} == {12}


def test_collisions_do_not_depend_on_batches():
    rng = np.random.default_rng(4)
    rows = pd.DataFrame(rng.integers((1, 0, 0), (40, 50, 9), (90, 3)), columns=["key", "id", "start"])
    rows = rows.drop_duplicates().sort_values(list(rows.columns)).reset_index(drop=True)
    keys = rows.groupby("key")
    rows["first_id"], rows["first_start"] = keys["id"].transform("first"), keys["start"].transform("first")
    alone = keys["id"].transform("size") == 1
    for common in ([], [3, int(rows["key"][alone].iloc[0])]):
        rows["common"] = rows["key"].where(rows["key"].isin(common), 0)
        shared = rows[~alone | (rows["common"] != 0)].drop(columns="key")
        for size in (1, 2, 7, 90):
            parts = (rows.iloc[i : i + size] for i in range(0, len(rows), size))
            assert pd.concat(passages._collisions(parts, common)).values.tolist() == shared.values.tolist()


def test_edited_paragraph_is_found_by_similarity(docs_of):
    words = [f"word{i}" for i in range(passages.PARAGRAPH_WORDS)]
    edited = words[:-1] + ["other"]
    unlike = words[:12] + [f"new{i}" for i in range(18)]
    found = passages.repeated_passages(docs_of([" ".join(w) for w in (words, edited, unlike)])).collect()
    assert [(r.doc_id, r.keep_doc_id) for r in found] == [(1, 0)]


def _words(name, n):
    return [f"{name}{i}" for i in range(n)]


def _pasted(passage, i):
    """A passage between made-up words that no other text has."""
    return " ".join(_words(f"before{i}x", 40 + i) + passage + _words(f"after{i}x", 60))


def test_long_passages_with_words_changed_in_the_middle(docs_of):
    texts, places = [], {}
    for n, changed in ((55, [27]), (60, [30]), (100, [33, 66])):
        for shift in range(4):
            passage = _words(f"p{n}s{shift}w", n)
            edited = ["other" if i in changed else w for i, w in enumerate(passage)]
            places[len(texts) + 1] = (len(texts), 40 + len(texts) + 1, n, 40 + len(texts))
            texts += [_pasted(passage, len(texts)), _pasted(edited, len(texts) + 1)]
    found = passages.repeated_passages(docs_of(texts)).collect()
    assert {r.doc_id: (r.keep_doc_id, r.start_word, r.n_words, r.keep_start_word) for r in found} == places
    assert len(found) == len(places)


def test_paragraph_with_its_first_or_last_word_changed(docs_of):
    words = _words("w", 40)
    texts = [words, ["other"] + words[1:], words[:-1] + ["another"]]
    found = passages.repeated_passages(docs_of([" ".join(t) for t in texts])).collect()
    assert sorted((r.doc_id, r.keep_doc_id) for r in found) == [(1, 0), (2, 0)]


def test_common_opening_does_not_hide_similar_texts(docs_of):
    opening = _words("licence", 14)
    texts = [_pasted(opening + _words(f"variant{i % 20}x", 40), i) for i in range(40)]
    found = passages.repeated_passages(docs_of(texts)).collect()
    assert sorted((r.doc_id, r.n_words) for r in found) == [(i, 54) for i in range(20, 40)]


def test_passage_repeated_within_a_text(docs_of):
    block = _words("block", 60)
    text = " ".join(block + _words("between", 50) + block)
    found = passages.repeated_passages(docs_of([text])).collect()
    assert [tuple(r) for r in found] == [(0, 110, 60, 0, 0, 0, 0)]


def test_short_texts_are_compared_as_wholes(docs_of):
    words = _words("w", 20)
    texts = [words, words[1:] + ["more"], words[:10], ["x"] + words[:9], words[:9]]
    found = passages.repeated_passages(docs_of([" ".join(t) for t in texts])).collect()
    assert sorted((r.doc_id, r.keep_doc_id, r.n_words) for r in found) == [(1, 0, 20), (4, 2, 9)]


def test_long_insertion_in_a_repeated_text_stays(docs_of):
    shared, inserted = _words("shared", 600), _words("inserted", 40)
    texts = [shared, shared[:300] + inserted + shared[300:], _words("x", 50) + inserted + _words("y", 50)]
    found = passages.repeated_passages(docs_of([" ".join(t) for t in texts])).collect()
    assert sorted((r.doc_id, r.start_word, r.n_words) for r in found) == [(1, 0, 300), (1, 340, 300), (2, 50, 40)]


def test_short_texts_inside_longer_ones_are_found(docs_of):
    texts = []
    for n in (25, 26, 27, 28, 29, 30):
        short = _words(f"n{n}w", n)
        texts += [short, _words(f"a{n}x", 50) + short + _words(f"b{n}x", 50)]
        other = _words(f"m{n}w", n)
        texts += [_words(f"c{n}x", 50) + other + _words(f"d{n}x", 50), other]
    found = passages.repeated_passages(docs_of([" ".join(t) for t in texts])).collect()
    assert sorted((r.doc_id, r.keep_doc_id) for r in found) == [(i, i - 1) for i in range(1, len(texts), 2)]


def test_recall_against_all_pairs_of_paragraphs(docs_of):
    rng = random.Random(8)

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    texts, similar = [], set()
    for case in range(80):
        passage = _words(f"c{case}w", rng.randint(30, 120))
        edited = list(passage)
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(len(edited))] = f"edit{rng.getrandbits(40)}"
        a, b = shingles(passage), shingles(edited)
        if len(a & b) / len(a | b) >= passages.SIMILARITY:
            similar.add(2 * case + 1)
        texts += [_pasted(passage, 2 * case), _pasted(edited, 2 * case + 1)]
    found = {r.doc_id for r in passages.repeated_passages(docs_of(texts)).collect()}
    assert len(similar) > 40
    assert len(found & similar) >= 0.95 * len(similar)


def test_common_keys_are_spread_without_changing_the_result(docs_of, monkeypatch):
    block = _words("notice", 40)
    docs = docs_of([_pasted(block, i) for i in range(300)])
    plain = sorted(passages.repeated_passages(docs).collect())
    monkeypatch.setattr(passages, "SAMPLED_SHARE", 1.0)
    assert passages._common_keys(docs.selectExpr("doc_id AS id", "text"))
    assert sorted(passages.repeated_passages(docs).collect()) == plain
    assert len(plain) == 299 and {(r.group_doc_id, r.group_start_word) for r in plain} == {(0, 40)}


def test_passages_linked_by_others_form_one_group(docs_of):
    first, second = _words("first", 50), _words("second", 50)
    texts = [_words("a", 40) + first, first + second, second + _words("b", 40), _words("c", 90), _words("c", 90)]
    found = passages.repeated_passages(docs_of([" ".join(t) for t in texts])).collect()
    assert sorted((r.doc_id, r.start_word, r.group_doc_id, r.group_start_word) for r in found) == [
        (1, 0, 0, 40),
        (2, 0, 1, 50),
        (4, 0, 3, 0),
    ]
