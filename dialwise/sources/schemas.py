"""Declared schemas of the input tables.

Schemas are fixed: a reader compares the stored types with these and fails on
any mismatch instead of inferring or silently casting.
"""

from pyspark.sql import types as T

CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("called_at", T.TimestampNTZType()),
        T.StructField("connected", T.BooleanType()),
        T.StructField("talk_seconds", T.IntegerType()),
        T.StructField("outcome_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("mailing_id", T.LongType()),
    ]
)

OUTCOME_FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("outcome_id", T.LongType()),
        T.StructField("flag_id", T.LongType()),
    ]
)

CLIENTS_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("client_code", T.StringType()),
    ]
)

PROPENSITY_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("propensity", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

DIALER_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("call_code", T.StringType()),
        T.StructField("client_ref", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("call_time", T.StringType()),
        T.StructField("connected_flag", T.StringType()),
        T.StructField("talk_time", T.StringType()),
        T.StructField("process_type", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("mailing", T.StringType()),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("delivered", T.BooleanType()),
        T.StructField("replied_at", T.TimestampNTZType()),
        T.StructField("campaign_id", T.LongType()),
    ]
)
