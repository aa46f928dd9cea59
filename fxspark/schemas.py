"""Fixed schemas of the stored tables and of landed polls, plus defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# A poll is one attempt to fetch rates: what the HTTP client saw, as landed.
POLLS_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("transport_error", T.StringType()),
        T.StructField("error_detail", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("http_reason", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The request log: a pending row and an outcome row per attempt.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

RATE_TYPE = T.DecimalType(16, 8)

# The rate history: one row per stored rate of a successful request.
RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("rate", RATE_TYPE),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

PURGE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

TRACKED_SCHEMA = T.StructType(
    [
        T.StructField("currency_code", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "polls": POLLS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "purge_requests": PURGE_SCHEMA,
    "tracked_currencies": TRACKED_SCHEMA,
}

# Target currencies of the feed, base USD, in the order the service stores them.
DEFAULT_TARGETS = ("EUR", "GBP", "JPY", "RUB", "CAD", "AUD")

# Rate ids are RATE_ID_STRIDE * poll_id + position, so positions run 1..6.
RATE_ID_STRIDE = 6

REQUEST_TYPE = "currency_rates"

# Moment used for missing times when a run is not given one.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)

# Moment the trailing-period report is taken at when not given one.
DEFAULT_ACTIVITY_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)

# Transport failures the poller is known to report.
KNOWN_TRANSPORT_ERRORS = ("no_api_key", "timeout", "connection", "request", "unexpected")
