"""Document fingerprints from SpotSigs: chains of content words after common words.

Common words such as articles and prepositions are spread evenly over prose but
hardly occur in menus, tables and other page furniture.  Wherever one or more of
them precede a content word, the last of them, that content word and the next
one form a signature.  A document's fingerprint is the set of its signatures.
Sets are partitioned by length: two sets can only reach a likeness when the
shorter one has at least that share of the longer one's length, so sets in
partitions further apart are never compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Common words of English, German, French and Spanish.
ANCHORS = (
    "the a an and of to in is was are be by for from it on or that this with as at not "
    "der die das und ein eine ist von zu den dem mit sich des auf für nicht als auch im "
    "le la les de du un une et est dans pour que qui par sur au en pas avec ce "
    "el los las y es se del al con su lo una por no como más o"
).split()
_MARK = "~"
# Fixed number of ranges of the id, so that neighbours share a task.
RANGES_PER_PARTITION = 2


def with_signatures(docs: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """``docs`` with a set of signatures for every text: sorted distinct unsigned 32-bit hashes.

    A text without any signature has one, the hash of its words, so that
    unlike texts without common words stay apart; a text without words has none.
    The steps are columns of their own, because an expression inside a
    higher-order function is computed anew wherever it is repeated.
    """
    anchors = "|".join(sorted(set(ANCHORS), key=lambda a: (-len(a), a)))
    before_content = rf"(?<![^ ])({anchors}) (?!(?:{anchors})(?: |$))"
    words = {
        name: F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
        for name, text in texts.items()
    }
    parts = {name: F.split(F.regexp_replace(name, before_content, f"$1{_MARK}"), " ") for name in texts}
    content = {
        name: F.filter(name, lambda w: F.contains(w, F.lit(_MARK)) | ~w.isin(list(ANCHORS))) for name in texts
    }
    chains = {
        name: F.zip_with(
            name,
            F.slice(name, 2, F.size(name)),
            lambda a, b: F.when(F.contains(a, F.lit(_MARK)), _unsigned(F.hash(a, F.substring_index(b, _MARK, -1)))),
        )
        for name in texts
    }
    whole = {name: _unsigned(F.hash(F.array_join(name, " "))) for name in texts}
    found = {name: F.array_sort(F.array_distinct(F.array_compact(name))) for name in texts}
    steps = docs.withColumns(words).withColumns(parts)
    steps = steps.withColumns({f"_whole_{name}": w for name, w in whole.items()})
    steps = steps.withColumns(content).withColumns(chains).withColumns(found)
    nothing = _unsigned(F.hash(F.lit("")))
    alone = {
        name: F.when(F.size(name) > 0, F.col(name))
        .when(F.col(f"_whole_{name}") == nothing, F.array().cast("array<bigint>"))
        .otherwise(F.array(f"_whole_{name}"))
        for name in texts
    }
    return steps.withColumns(alone).drop(*[f"_whole_{name}" for name in texts])


def _unsigned(h: Column) -> Column:
    return h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))


def fingerprint_text(signatures: Column) -> Column:
    """The set as text: each signature as 8 hexadecimal digits."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def length_partition(signatures: Column, least: float) -> Column:
    """Partition of a set by its length: sets two or more partitions apart cannot reach ``least``."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1)).cast("double")) / F.lit(-math.log(least))).cast("int")


def pruned_jaccard(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two sets; 0 without comparing them when their lengths keep it under ``least``.

    With the default only an empty and a non-empty set are not compared.  Two
    empty sets are alike (1).
    """
    apart = F.abs(length_partition(a, least) - length_partition(b, least)) > 1 if least else F.lit(False)
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(longer == 0, F.lit(1.0))
        .when(apart | (shorter == 0) | (shorter < longer * F.lit(least)), F.lit(0.0))
        .otherwise(shared / (F.size(a) + F.size(b) - shared))
        .cast("double")
    )


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, next_text): each row with the text of the next lower id, the last with the first's.

    The ids are cut into ranges at approximate quantiles, and the first row of
    every range is copied to the range before it, so one shuffle on the range
    brings neighbours together.  Rows without an id come last.
    """
    spark = docs.sparkSession
    docs = docs.select(id_col, text_col)
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(
        F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)], 20 * ranges).alias("cuts")
    ).first()["cuts"]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []), reverse=True)]).cast("array<bigint>")
    key = F.col(id_col)
    range_of = F.when(key.isNull(), F.lit(ranges)).otherwise(F.size(F.filter(bounds, lambda c: c > key)))
    firsts = [
        (r["range"], r["first"])
        for r in docs.groupBy(range_of.alias("range")).agg(F.max(id_col).alias("first")).orderBy("range").collect()
    ]
    if not firsts:
        return docs.select(key, F.col(text_col).alias("text"), F.col(text_col).alias("next_text"))
    copies = [(first, firsts[i - 1][0], i == 0) for i, (_, first) in enumerate(firsts)]
    schema = f"first {docs.schema[id_col].dataType.simpleString()}, range int, wraps boolean"
    copied = (
        docs.join(F.broadcast(spark.createDataFrame(copies, schema)), key.eqNullSafe(F.col("first")))
        .select(key, F.col(text_col).alias("text"), "range", F.lit(True).alias("copy"), "wraps")
    )
    rows = docs.select(
        key, F.col(text_col).alias("text"), range_of.alias("range"), F.lit(False).alias("copy"), F.lit(False).alias("wraps")
    ).unionByName(copied)
    order = Window.partitionBy("range").orderBy("wraps", "copy", key.desc_nulls_last(), F.xxhash64("text"))
    return rows.withColumn("next_text", F.lead("text").over(order)).where(~F.col("copy")).drop("range", "copy", "wraps")


def compare_with_edits(
    docs: DataFrame, length_ratio: float = 0.1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprints of every text, of its edited text and their exact likeness.

    The edited text has the second half of its characters replaced by the
    beginning of the next text (see ``with_next_text``).  A null text counts as
    empty, repeated rows are rows of their own, and other columns are ignored.
    Sets whose ``length_partition`` differs by two or more are less alike than ``length_ratio``.
    """
    pairs = with_next_text(docs, id_col, text_col).select(
        id_col,
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("next_text", F.lit("")).alias("next_text"),
    )
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    texts = {"own": F.col("text"), "edited": F.col("edited_text"), "next": F.col("next_text")}
    sets = with_signatures(
        pairs.select("*", length.cast("bigint").alias("n_chars"), edited.alias("edited_text")), texts
    )
    return sets.select(
        id_col,
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("edited")).alias("edited_fingerprint"),
        pruned_jaccard(F.col("own"), F.col("edited")).alias("near_edited"),
        pruned_jaccard(F.col("own"), F.col("next")).alias("near_next"),
        length_partition(F.col("own"), length_ratio).alias("length_partition"),
    )
