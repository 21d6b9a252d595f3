"""The corpus pipeline over a small made-up table with odd rows and clashing column names."""

import os

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from dialwise.llm import bpe, mixing, queries
from dialwise.sources.workspace import shared_dir

WORDS = {"en": "the ship moves under quiet stones of river town", "de": "das schiff fährt unter stillen steinen der stadt"}


def made_up_documents(spark):
    rows = []
    for i in range(160):
        lang = "en" if i % 2 else "de"
        words = WORDS[lang].split()
        text = " ".join(words[(i * k + k * k) % len(words)] for k in range(1, 30 + i % 50)) + f" {i}."
        rows.append((i, text, lang, f"src{i % 3}", len(text)))
    rows += [(200, rows[0][1], "de", "src0", 1), (201, None, None, None, None), (202, "12 34 --", None, "src1", 8), (203, "", "en", "src1", 0)]
    rows += [rows[3], (5, "another text that repeats an id of the table under the quiet stones", "en", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    clashing = ["score", "lang_pred", "copies", "_digest", "kept", "keep_id", "id", "range", "first", "wraps", "ids", "row"]
    return docs.withColumns({c: F.lit("mine") for c in clashing})


def write_labels(spark, folder):
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 160, 2)], "doc_id bigint, quality int")
    labels.write.parquet(str(folder / "labels.parquet"))


def test_a_run_keeps_one_table_a_stage(spark, tmp_path):
    write_labels(spark, tmp_path)
    made_up_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "dialwise")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.where("n_tokens > 0").count() > 100
    stages = {name.replace(" ", "_") for name, _ in corpus_pipeline.STAGES[:-1]}
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert left == stages | {"token_ids"}


def test_every_stage_keeps_the_columns_and_its_promise(spark, tmp_path):
    docs = made_up_documents(spark)
    write_labels(spark, tmp_path)
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns and {r[0] for r in docs.select("score").distinct().collect()} == {"mine"}
        kept[name] = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    after_language, after_exact = kept["language identification"], kept["exact duplicates"]
    assert not {201, 202, 203} & {i for i, _ in after_language} and len(after_language) >= 155
    assert len(after_exact) == len({t for _, t in after_exact}) == len({t for _, t in after_language})
    assert {i for i, _ in after_exact} & {0, 200} == {200}
    assert {t for _, t in kept["source mix"]} <= {t for _, t in kept["near duplicates"]}

    last = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    from tiktoken.load import load_tiktoken_bpe

    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    decoded = sorted(encoding.decode(r.ids) for r in last.collect())
    assert decoded == sorted(t for _, t in kept["source mix"])


def test_stages_of_an_empty_table(spark, tmp_path):
    write_labels(spark, tmp_path)
    docs = made_up_documents(spark).where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).isEmpty(), name


def test_documents_are_repeated_by_id_and_text(spark):
    docs = spark.createDataFrame([(1, "a", 7), (1, "b", 8), (None, "c", 9)], "doc_id bigint, text string, copies int")
    mix = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.when(F.col("text") == "a", 0).otherwise(2).alias("copies"))
    rows = sorted((tuple(r) for r in mixing.repeat_documents(docs, mix).collect()), key=str)
    assert rows == [(1, "b", 8), (1, "b", 8), (None, "c", 9), (None, "c", 9)]
