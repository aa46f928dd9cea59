"""Path-level entry points: one function per query, ``job(spark, tables_dir)``.

``tables_dir`` holds the feed's tables as ``<name>.parquet``: ``polls``,
``requests``, ``responses``, ``purge_requests`` and ``tracked_currencies``.
Each job reads what it needs with the fixed schemas and returns the query's
lazy DataFrame.  Jobs that store tables or stream progress keep them below the
cluster's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import integrity
from fxspark.operators import polls as P
from fxspark.plans import analytics as A
from fxspark.plans import feed, history, ingest, rate_history
from fxspark.session import new_work_dir
from fxspark.sources import jdbc, landing
from fxspark.sources.database import Database, read_back, sync_tables
from fxspark.sources.store import append_rates as store_append_rates
from fxspark.sources.store import append_requests as store_append_requests
from fxspark.sources.store import read_stored, table_counts, write_new_version
from fxspark.streaming import feed as stream
from fxspark.sources.tables import (
    read_polls_table,
    read_purge_requests,
    read_requests,
    read_responses,
    read_tracked,
    table_path,
    target_list,
)


def _log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_requests(spark, tables_dir), read_responses(spark, tables_dir)


def _polls(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[tuple[str, int]]]:
    return read_polls_table(spark, tables_dir), target_list(read_tracked(spark, tables_dir))


# --------------------------------------------------------------------------- analytics


def request_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.request_history(*_log(spark, tables_dir))


def request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.request_summary(*_log(spark, tables_dir))


def daily_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_success_rate(read_requests(spark, tables_dir))


def daily_success_rate_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_success_rate_settled(read_requests(spark, tables_dir))


def hourly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_distribution(read_requests(spark, tables_dir))


def hourly_distribution_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_distribution_settled(read_requests(spark, tables_dir))


def recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recent_activity(read_requests(spark, tables_dir))


def recent_activity_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recent_activity_settled(read_requests(spark, tables_dir))


def currency_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.currency_coverage(*_log(spark, tables_dir))


def recent_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recent_requests(*_log(spark, tables_dir))


def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_rates(*_log(spark, tables_dir))


def daily_rate_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_rate_trends(*_log(spark, tables_dir))


def rate_change_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rate_change_literal(*_log(spark, tables_dir))


def rate_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rate_change(*_log(spark, tables_dir))


def currency_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.currency_stability(*_log(spark, tables_dir))


def recent_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recent_status_counts(read_requests(spark, tables_dir))


def unfinished_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unfinished_requests(read_requests(spark, tables_dir))


def request_rates_brief_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.request_rates_brief_history(*_log(spark, tables_dir))


def request_rates_brief_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.request_rates_brief_summary(*_log(spark, tables_dir))


def service_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.service_statistics(*_log(spark, tables_dir))


# --------------------------------------------------------------------------- polls


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.decode_payload(read_polls_table(spark, tables_dir))


def classify_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.classify_outcome(*_polls(spark, tables_dir))


def extract_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_rates(P.poll_outcomes(*_polls(spark, tables_dir)))


def missing_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missing_currencies(P.poll_outcomes(*_polls(spark, tables_dir)))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.assign_ids(read_polls_table(spark, tables_dir))


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.build_requests(*_polls(spark, tables_dir))


def build_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.build_responses(*_polls(spark, tables_dir))


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.feed_health(*_polls(spark, tables_dir))


def dedupe_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dedupe_polls(read_polls_table(spark, tables_dir))


def validate_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.validate_polls(read_polls_table(spark, tables_dir))


# --------------------------------------------------------------------------- integrity


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.constraint_violations(*_log(spark, tables_dir))


def _purged_store(spark: SparkSession, tables_dir: str) -> str:
    """Purge the listed requests and their rates; both tables are rewritten in one run.

    The stored tables are copied into a store, then both are rewritten without
    the purged rows into a new version, rates and requests together.
    """
    requests, responses = _log(spark, tables_dir)
    purge = read_purge_requests(spark, tables_dir)
    kept_requests, kept_responses = integrity.cascade_delete(requests, responses, purge)
    out = new_work_dir(spark, "purge")
    write_new_version(kept_requests, kept_responses, out, "purge")
    return out


def cascade_delete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, _purged_store(spark, tables_dir), "requests")


def cascade_delete_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, _purged_store(spark, tables_dir), "responses")


# --------------------------------------------------------------------------- feed reports


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.poll_outcomes(*_polls(spark, tables_dir))


def poll_errors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.poll_errors_daily(_outcomes(spark, tables_dir))


def missing_currency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.missing_currency_daily(_outcomes(spark, tables_dir))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_outages(_outcomes(spark, tables_dir))


def polls_latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.polls_latest_rates(_outcomes(spark, tables_dir))


def polls_daily_rate_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.polls_daily_rate_trends(_outcomes(spark, tables_dir))


def polls_daily_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.polls_daily_success_rate(_outcomes(spark, tables_dir))


def polls_currency_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.polls_currency_stability(_outcomes(spark, tables_dir))


# --------------------------------------------------------------------------- storage


def ingest_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all polls in a fresh store as one backfill batch; the request log as stored."""
    polls, targets = _polls(spark, tables_dir)
    store = new_work_dir(spark, "ingest")
    return ingest.ingest_polls(spark, polls, targets, store, "backfill")


def read_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    polls, _quarantine = landing.read_polls(spark, table_path(tables_dir, "polls"), "parquet")
    return polls


def read_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_counts(*_log(spark, tables_dir))


def append_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the request log to an empty store as one batch, twice; the log as stored."""
    store = new_work_dir(spark, "append_requests")
    requests = read_requests(spark, tables_dir)
    for _ in range(2):
        store_append_requests(requests, store, "batch-1")
    return read_stored(spark, store, "requests")


def append_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the rate table to an empty store as one batch, twice; the table as stored."""
    store = new_work_dir(spark, "append_rates")
    responses = read_responses(spark, tables_dir)
    for _ in range(2):
        store_append_rates(responses, store, "batch-1")
    return read_stored(spark, store, "responses")


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def jdbc_tables(spark: SparkSession, tables_dir: str, url: str | None = None, driver: str = DERBY_DRIVER) -> DataFrame:
    """Copy both tables to the database at ``url`` and read them back in id ranges.

    Without a URL this is a Derby database in memory, which only this process
    sees: enough for a local session, while a cluster needs a database that
    its executors can reach.
    """
    url = url or f"jdbc:derby:memory:fx_{uuid.uuid4().hex};create=true"
    requests, responses = _log(spark, tables_dir)
    parts = spark.sparkContext.defaultParallelism
    back_requests, _back_responses = jdbc.copy_tables(spark, requests, responses, url, parts, driver)
    return back_requests


def _imported(spark: SparkSession, tables_dir: str) -> str:
    """A fresh store with the cleaned export of the older service."""
    store = new_work_dir(spark, "history")
    history.import_history(*_log(spark, tables_dir), store)
    return store


def import_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the older service's tables; the rates as stored."""
    return read_stored(spark, _imported(spark, tables_dir), "responses")


def sync_database(spark: SparkSession, tables_dir: str, target: Database | None = None) -> DataFrame:
    """Bring a database to the cleaned history without purged requests; the rates as it holds them.

    Without a target this is a Derby database in memory, which only this process sees; see ``jdbc_tables``.
    """
    target = target or Database(f"jdbc:derby:memory:fx_{uuid.uuid4().hex};create=true", DERBY_DRIVER, text_type="CLOB")
    store = _imported(spark, tables_dir)
    stored = [read_stored(spark, store, table) for table in ("requests", "responses")]
    sync_tables(*integrity.cascade_delete(*stored, read_purge_requests(spark, tables_dir)), target)
    return read_back(spark, target, "responses")


# --------------------------------------------------------------------------- streams


def _stream_ingest_store(spark: SparkSession, tables_dir: str, views: tuple[str, ...]) -> str:
    """Stream the landed polls of ``tables_dir`` into a fresh store until all are processed."""
    _, targets = _polls(spark, tables_dir)
    run = new_work_dir(spark, "stream")
    store, checkpoint = f"{run}/store", f"{run}/checkpoint"
    polls = stream.read_poll_stream(spark, table_path(tables_dir, "polls"))
    query = stream.start_ingest(polls, targets, store, checkpoint, views=views, available_now=True)
    query.awaitTermination()
    return store


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, _stream_ingest_store(spark, tables_dir, ()), "requests")


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _stream_ingest_store(spark, tables_dir, (stream.VIEW_STATUS_COUNTS,))
    return stream.read_view(spark, store, stream.VIEW_STATUS_COUNTS)


def stream_daily_rate_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _stream_ingest_store(spark, tables_dir, (stream.VIEW_DAILY_RATE_TRENDS,))
    return stream.read_view(spark, store, stream.VIEW_DAILY_RATE_TRENDS)


def stream_daily_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _stream_ingest_store(spark, tables_dir, (stream.VIEW_DAILY_SUCCESS_RATE,))
    return stream.read_view(spark, store, stream.VIEW_DAILY_SUCCESS_RATE)


def stream_poll_errors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _stream_ingest_store(spark, tables_dir, (stream.VIEW_POLL_ERRORS_DAILY,))
    return stream.read_view(spark, store, stream.VIEW_POLL_ERRORS_DAILY)


def stream_feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _stream_ingest_store(spark, tables_dir, (stream.VIEW_FEED_OUTAGES,))
    return stream.read_view(spark, store, stream.VIEW_FEED_OUTAGES)


def stream_missing_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _stream_ingest_store(spark, tables_dir, (stream.VIEW_MISSING_CURRENCIES,))
    return stream.read_view(spark, store, stream.VIEW_MISSING_CURRENCIES)


def stream_poll_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _stream_ingest_store(spark, tables_dir, (stream.VIEW_QUARANTINE,))
    return stream.read_view(spark, store, stream.VIEW_QUARANTINE)


def _stream_aggregate(spark: SparkSession, tables_dir: str, start) -> DataFrame:
    _, targets = _polls(spark, tables_dir)
    run = new_work_dir(spark, "stream")
    output, checkpoint = f"{run}/output", f"{run}/checkpoint"
    polls = stream.read_poll_stream(spark, table_path(tables_dir, "polls"))
    start(polls, targets, output, checkpoint, available_now=True).awaitTermination()
    return spark.read.parquet(output)


def stream_latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_aggregate(spark, tables_dir, stream.start_latest_rates).orderBy(
        F.col("currency_code").asc_nulls_last()
    )


def stream_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_aggregate(spark, tables_dir, stream.start_feed_health).where(F.col("poll_id").isNotNull())


def rate_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rate_jumps(*_log(spark, tables_dir))


def feed_latency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_latency_daily(read_polls_table(spark, tables_dir))


def currency_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.currency_staleness(*_log(spark, tables_dir))


def rate_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_history.rate_periods(*_log(spark, tables_dir), _outcomes(spark, tables_dir))


def daily_reference_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = [code for code, _ in target_list(read_tracked(spark, tables_dir))]
    return rate_history.daily_reference_rates(*_log(spark, tables_dir), _outcomes(spark, tables_dir), codes)
