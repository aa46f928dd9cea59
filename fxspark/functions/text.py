"""Text helpers for log messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_api_key(detail: Column) -> Column:
    """Hide the API key in exception text.

    The key is the URL path segment right before ``/latest/``
    (``.../v6/<key>/latest/USD``); it is replaced by ``***``.
    """
    return F.regexp_replace(detail, "[^/]*/latest/", "***/latest/")


def text_or_none(value: Column) -> Column:
    """A value as text, or ``'None'`` when NULL, as the service's log lines show it."""
    return F.coalesce(value.cast("string"), F.lit("None"))
