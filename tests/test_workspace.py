"""Intermediate tables are deleted once a step's result is written, and nothing else is."""

import os

import pytest
from pyspark.sql import functions as F

from dialwise.sources.workspace import materialize, materialize_result, shared_dir


def _tables(spark):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "dialwise")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_the_result_stays(spark):
    earlier = materialize(spark.range(5), "earlier")
    before = _tables(spark)

    def inner():
        return materialize(materialize(earlier, "first").withColumn("x", F.col("id") * 2), "second")

    def outer():
        return materialize_result(spark, inner, "inner").where("x > 2")

    result = materialize_result(spark, outer, "outer")
    new = _tables(spark) - before
    assert len(new) == 1 and new.pop().startswith("outer-")
    assert sorted(r.x for r in result.collect()) == [4, 6, 8] and earlier.count() == 5


def test_a_failed_step_leaves_no_tables(spark):
    before = _tables(spark)

    def failing():
        materialize(spark.range(3), "first")
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        materialize_result(spark, failing)
    assert _tables(spark) == before
    materialize(spark.range(1), "later")
    assert len(_tables(spark) - before) == 1
