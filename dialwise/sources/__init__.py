"""Readers and writers for the call log and its companion tables."""

from dialwise.sources.schemas import (
    CALLS_SCHEMA,
    OUTCOME_FLAGS_SCHEMA,
    CLIENTS_SCHEMA,
    PROPENSITY_SCHEMA,
    DIALER_EXPORT_SCHEMA,
)
from dialwise.sources.tables import (
    Tables,
    load_calls,
    load_outcome_flags,
    load_clients,
    load_propensity,
    load_dialer_export,
    read_declared,
)

__all__ = [
    "CALLS_SCHEMA",
    "OUTCOME_FLAGS_SCHEMA",
    "CLIENTS_SCHEMA",
    "PROPENSITY_SCHEMA",
    "DIALER_EXPORT_SCHEMA",
    "Tables",
    "load_calls",
    "load_outcome_flags",
    "load_clients",
    "load_propensity",
    "load_dialer_export",
    "read_declared",
]
