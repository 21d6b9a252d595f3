"""Typed readers for the input tables.

Each reader takes a path (or any DataFrame source the caller already has) and
returns a DataFrame with exactly the declared columns and types.  Column
pruning and predicate pushdown still reach the Parquet scan, because the
readers only select columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dialwise.sources.schemas import (
    CALLS_SCHEMA,
    CLIENTS_SCHEMA,
    DIALER_EXPORT_SCHEMA,
    MESSAGES_SCHEMA,
    OUTCOME_FLAGS_SCHEMA,
    PROPENSITY_SCHEMA,
)


class SchemaMismatch(ValueError):
    """A stored column is missing or has another type than the declared one."""


def _check(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select([field.name for field in schema.fields])


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read Parquet at ``path`` and check it against the declared schema."""
    return _check(spark.read.parquet(path), schema, name)


def load_calls(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CALLS_SCHEMA, "call_attempts")


def load_outcome_flags(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, OUTCOME_FLAGS_SCHEMA, "outcome_flags")


def load_clients(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CLIENTS_SCHEMA, "client_directory")


def load_propensity(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, PROPENSITY_SCHEMA, "propensity_scores")


def load_dialer_export(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, DIALER_EXPORT_SCHEMA, "dialer_export")


def load_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, MESSAGES_SCHEMA, "message_attempts")


@dataclass(frozen=True)
class Tables:
    """The input tables of one deployment, stored as ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def calls(self) -> DataFrame:
        return load_calls(self.spark, self.path("call_attempts"))

    def outcome_flags(self) -> DataFrame:
        return load_outcome_flags(self.spark, self.path("outcome_flags"))

    def clients(self) -> DataFrame:
        return load_clients(self.spark, self.path("client_directory"))

    def propensity(self) -> DataFrame:
        return load_propensity(self.spark, self.path("propensity_scores"))

    def dialer_export(self) -> DataFrame:
        return load_dialer_export(self.spark, self.path("dialer_export"))

    def messages(self) -> DataFrame:
        return load_messages(self.spark, self.path("message_attempts"))
