"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target number of words from its weight.  A source whose
target exceeds its size is read in complete epochs first; only the fraction
that remains is selected.  The selection follows Efraimidis and Spirakis: every
document draws an exponential key, -ln(u) divided by its quality weight, the
source's documents are sorted by that key, and documents are taken while the
running total of their words stays within the budget.  The quality weight is the
chance that a text is good, by a logistic model of a few measures that Spark
computes; it is learned from labelled documents (see ``fit_quality``).

The running totals come from a distributed sort on (source, key), so a source
that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialwise.llm.exact import MAX_BROADCAST_IDS
from dialwise.llm.sharding import uniform_draw
from dialwise.operators.joins import broadcast_checked
from dialwise.operators.ranking import sorted_positions
from dialwise.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2.0
SEED = 17
# Least quality weight, so that every document can be drawn.
LEAST_QUALITY = 0.05
# Bound on the labelled documents that the quality weight is learned from, picked by hash.
LABELLED_DOCUMENTS = 8000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _per(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")


def quality_measures(text: Column) -> list[Column]:
    """What the quality weight looks at, each about 0 to 1; all 0 for a null or empty text.

    The shares of letters and white space, of capitals A-Z, of sentence ends and
    of distinct words, the mean length of words, and the text's length.
    """
    length, words = F.length(text), word_count(text)
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    capitals = length - F.length(F.translate(text, ascii_uppercase, ""))
    ends = length - F.length(F.translate(text, ".!?", ""))
    distinct = F.size(F.array_distinct(F.split(text, " ")))
    return [
        _per(letters, length),
        _per(capitals, length),
        F.least(F.lit(1.0), _per(ends, words)),
        F.least(F.lit(1.0), _per(distinct, words)),
        F.least(F.lit(1.0), _per(length, words) / F.lit(20.0)),
        F.log1p(words) / F.lit(10.0),
    ]


def letter_share(text: Column) -> Column:
    """Quality weight for want of labels: the share of letters and white space, at least ``LEAST_QUALITY``."""
    return F.greatest(F.lit(LEAST_QUALITY), quality_measures(text)[0])


def fit_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality") -> Column:
    """Quality weight of ``text_col``: the chance that ``label_col`` is 1, at least ``LEAST_QUALITY``.

    Learned from at most ``LABELLED_DOCUMENTS`` documents, in one order, so that
    reruns agree.  A document labelled more than once is good only if every
    label says so.  ``letter_share`` stands in when the labels do not tell good
    from bad.
    """
    text = F.col(text_col)
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    known = known.groupBy("doc_id").agg(F.min(label_col).cast("double").alias("label"))
    # Broadcast: the sample has at most LABELLED_DOCUMENTS rows.
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS))
    measured = docs.select("doc_id", F.array(*quality_measures(text)).alias("measures")).join(sample, "doc_id")
    rows = materialize(measured.select("doc_id", "measures", "label"), "quality_measures")
    if rows.select("label").distinct().count() < 2:
        return letter_share(text)
    in_order = rows.coalesce(1).sortWithinPartitions("doc_id", "measures", "label")
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.001).fit(
        in_order.select(array_to_vector("measures").alias("features"), "label")
    )
    odds = F.lit(float(model.intercept))
    for weight, measure in zip(model.coefficients, quality_measures(text)):
        odds = odds + F.lit(float(weight)) * measure
    return F.greatest(F.lit(LEAST_QUALITY), F.lit(1.0) / (F.lit(1.0) + F.exp(-odds)))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_epochs: float = MOST_EPOCHS,
) -> DataFrame:
    """(source, source_size, target) from documents with ``source`` and ``size``.

    Sources in code point order, null last, take the ``weights`` in turn.  They
    share ``total_share`` times all words by weight; a target stops at
    ``most_epochs`` times its source's size, and what it leaves is shared again
    among the others until no target is above its stop.
    """
    grouped = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sorted_positions(materialize(grouped, "source_sizes"), [], [F.col("source").asc_nulls_last()], "rank")
    turn = F.pmod(F.col("rank") - F.lit(1), F.lit(len(weights))).cast("int")
    ranked = materialize(
        ranked.select(
            "source",
            "source_size",
            F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
            (F.col("source_size") * F.lit(float(most_epochs))).alias("stop"),
        ),
        "source_weights",
    )
    level = 0.0
    while True:
        stopped = F.col("stop") <= F.col("weight") * F.lit(level)
        row = ranked.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(stopped, F.col("stop")).otherwise(F.lit(0.0))).alias("given"),
            F.sum(F.when(stopped, F.lit(0.0)).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not row["open"]:
            break
        raised = (total_share * row["words"] - row["given"]) / row["open"]
        if raised <= level:
            break
        level = raised
    return ranked.select(
        "source", "source_size", F.least(F.col("stop"), F.col("weight") * F.lit(level)).alias("target")
    )


def _running_totals(keyed: DataFrame) -> DataFrame:
    """Words of the documents before each one in its source's key order, as ``before``."""
    n = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("source").asc_nulls_last(), F.col("key").asc(), F.col("id").asc_nulls_first(), F.col("size").asc()]
    blocks_of = materialize(
        keyed.repartitionByRange(n, *order).withColumn("block", F.spark_partition_id()), "mix_blocks"
    )
    blocks = blocks_of.groupBy("source", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("source").alias("_source"),
        F.col("block").alias("_block"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"),
    )
    inside = (
        Window.partitionBy("source", "block").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = blocks_of.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return summed.join(blocks, same).withColumn("before", F.col("offset") + F.col("within"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    quality: Column | None = None,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_epochs: float = MOST_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """(id, size, source_size, target, copies, taken, text_hash) for every row of ``docs``.

    ``quality`` is the weight of the draws, ``letter_share`` by default.
    ``copies`` is how often the mix reads the document and ``taken`` is
    ``copies * size``.  Documents are taken whole: the one that crosses the
    budget is taken when more than half of it fits, so a source misses its
    target by at most half a document.  Draws depend on the id and the seed
    alone, so reruns agree.  Documents without words are taken in complete
    epochs and never change a total; a source without words has target 0.
    """
    text = F.col(text_col)
    keyed = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            F.col(source_col).alias("source"),
            word_count(text).alias("size"),
            (-F.log(uniform_draw(F.col(id_col), F.lit(seed))) / (letter_share(text) if quality is None else quality)).alias(
                "key"
            ),
        ),
        "mix_keys",
    )
    targets = source_targets(keyed, weights, total_share, most_epochs).withColumnRenamed("source", "_target_source")
    targets = materialize(targets, "mix_targets")
    joined = _running_totals(keyed).join(targets, F.col("source").eqNullSafe(F.col("_target_source")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budget = F.col("target") - epochs * F.col("source_size")
    selected = (F.col("size") > 0) & (F.col("before") + F.col("size") / F.lit(2.0) < budget)
    copies = (epochs + selected.cast("int")).cast("int")
    return joined.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).cast("bigint").alias("taken"),
        "text_hash",
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as often as its ``copies`` in ``mix`` says, none for 0 copies.

    A row is known by its id and text; rows that agree in both are taken equally
    often.  Only rows that are not taken exactly once travel in the join, so the texts
    stay in place while those are few enough to broadcast.
    """
    copies = mix.groupBy(F.col(id_col).alias("_mixed_id"), F.col("text_hash").alias("_mixed_hash")).agg(F.max("copies").alias("_copies"))
    other = materialize(copies.where(F.col("_copies") != 1), "mix_copies")
    # The row travels as one value, so its column names cannot clash with those of the mix.
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"))
    same = F.col("_id").eqNullSafe(F.col("_mixed_id")) & (F.col("_hash") == F.col("_mixed_hash"))
    joined = rows.join(broadcast_checked(other, MAX_BROADCAST_IDS), same, "left")
    times = F.coalesce(F.col("_copies"), F.lit(1))
    return joined.select("_row", F.explode(F.array_repeat(F.lit(0), times))).select("_row.*")
