"""Token ids against a tokenizer library, token counts against a slow greedy split."""

import base64
import os
import random

import tiktoken
from pyspark.sql import functions as F

from dialwise.llm import bpe, wordpiece

TEXTS = [
    None,
    "",
    " ",
    "Hello world's  tabs\t\tand\n\n lines \n",
    "naïve café ÷ × ¼ ² x² ½",
    "snake_case __init__ 12345 3.14 १२३",
    "日本語 текст 🙂🙂    end\u0085 \x1c \x1f",
    "a" * 3000 + " " * 50,
    "<|endoftext|> is plain text",
    "the same words the same words",
]


def test_ids_equal_the_library_and_decode_to_the_text(docs_of, spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in bpe.encode_documents(docs_of(TEXTS), f"file://{path}").collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == library.encode_ordinary(text or ""), text
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_folds_agree(docs_of, spark, tokenizer_dir):
    ranks = bpe.read_ranks(spark, f"file://{os.path.join(tokenizer_dir, 'byte_bpe_50k.tiktoken')}")
    rng = random.Random(1)
    words = ["".join(rng.choices("aeinrsté ", k=rng.randint(1, 14))) for _ in range(200)]
    folded = docs_of(words).select("text", bpe.Vocabulary(ranks).fold(F.col("text")).alias("ids")).collect()
    assert all(r.ids == bpe.fold_bytes(dict(ranks), r.text.encode()) for r in folded)


def test_every_distinct_word_is_folded_by_spark(docs_of, tokenizer_dir, monkeypatch):
    folded = []

    def kept(df, name, write=bpe.materialize):
        table = write(df, name)
        if name == "folded_words":
            folded.extend(r.word for r in table.collect())
        return table

    monkeypatch.setattr(bpe, "materialize", kept)
    path = f"file://{os.path.join(tokenizer_dir, 'byte_bpe_50k.tiktoken')}"
    assert bpe.encode_documents(docs_of(TEXTS), path).count() == len(TEXTS)
    words = {w for text in TEXTS for w in bpe.words_of(text or "") if len(w) <= bpe.LONGEST_FOLDED_WORD}
    assert sorted(folded) == sorted(words)


def test_uncommon_words_are_folded_in_the_row_of_their_text(docs_of, spark, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(bpe, "COMMON_WORDS", 3)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(spark, f"file://{path}")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={})
    # Made-up words, some of them repeated within a text.
    texts = [*TEXTS, "zqvoxel brimwhark zqvoxel", "brimwhark", "\u017eluqt " * 30 + "end"]
    encoded = bpe.encode_texts(docs_of(texts), bpe.Vocabulary(ranks), "doc_id", "text")
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}


def _greedy(word, inner, closing):
    count = at = 0
    while at < len(word):
        stop = next(
            e for e in range(len(word), at, -1) if word[at:e] in inner or (e == len(word) and word[at:e] in closing)
        )
        count, at = count + 1, stop
    return count


def test_automaton_equals_greedy_split():
    rng = random.Random(2)
    letters = b"abc"
    singles = [bytes([b]) for b in letters]
    for _ in range(40):
        inner = {bytes(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(12)} | set(singles)
        closing = {bytes(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(6)}
        counter = wordpiece.PieceCounter(sorted(inner), sorted(closing))
        for _ in range(100):
            word = bytes(rng.choices(letters, k=rng.randint(1, 15)))
            assert counter.count(word) == _greedy(word, inner, closing)


def test_token_counts_of_odd_texts(docs_of, tokenizer_dir):
    path = f"file://{os.path.join(tokenizer_dir, 'word_bpe_49k.json')}"
    rows = {r.doc_id: r for r in wordpiece.count_tokens(docs_of([None, "", " \n", "The the", "🙂", "x" * 5000]), path).collect()}
    assert [(rows[i].n_words, rows[i].n_tokens) for i in range(4)] == [(0, 0), (0, 0), (0, 0), (2, 2)]
    assert rows[4].n_tokens >= 1 and rows[5].n_tokens > 1
