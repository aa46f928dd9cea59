"""fxspark: exchange-rate feed analytics on Apache Spark.

The package turns landed replies of a USD exchange-rate API (``polls``) into a
request log (``requests``) and an exact-decimal rate history (``responses``),
checks the integrity of those tables, and answers the analytics questions asked
of them: latest rates, daily trends, rate changes, volatility, coverage and
feed reliability.  Every operator is a function from DataFrames to a
DataFrame, so Spark plans, partitions and runs the work; batch and Structured
Streaming jobs share the same transforms.

Layout
------
``sources``    readers and writers of the stored tables, landed polls and JDBC
``functions``  column-expression helpers (decimal text, exact ratios, JSON)
``operators``  poll decoding, outcome rules, ids and integrity operators
``plans``      the analytics queries and feed reports
``streaming``  Structured Streaming jobs over landed polls
``jobs``       path-level entry points, one per query: ``job(spark, tables_dir)``
"""

from fxspark.schemas import (
    DEFAULT_AS_OF,
    DEFAULT_TARGETS,
    POLLS_SCHEMA,
    REQUESTS_SCHEMA,
    RESPONSES_SCHEMA,
)
from fxspark.session import build_session, work_root

__all__ = [
    "DEFAULT_AS_OF",
    "DEFAULT_TARGETS",
    "POLLS_SCHEMA",
    "REQUESTS_SCHEMA",
    "RESPONSES_SCHEMA",
    "build_session",
    "work_root",
]
