"""Stored payment values, corrected after rates were purged or mended.

The payments lie in ``payments/``, partitioned by the ``day`` they were made and the ``revision`` that wrote them.
``revisions/`` names the current revision of each day.  A correction rewrites only the days that hold outdated values, and all of
them change at once when its single file of revisions appears.  A run that stops before that changes nothing.  Run one
correction at a time; files of earlier revisions are left for the store's owner to delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.plans.rate_history import best_rates, payments_in_usd
from fxspark.sources.store import read_folder

VALUES = "payment_id long, paid_at timestamp_ntz, currency_code string, amount double, rate decimal(16,8), rate_time timestamp_ntz, usd_amount double"
STORED = f"{VALUES}, day string, revision string"
CHANGES = f"{VALUES}, new_rate decimal(16,8), new_rate_time timestamp_ntz, new_usd_amount double"
REVISIONS = "day string, number int, revision string"

VALUE_COLUMNS = [c.split()[0] for c in VALUES.split(", ")]
QUOTE = ["currency_code", "rate_time", "rate"]


def _current(spark: SparkSession, store: str) -> DataFrame:
    """The current revision of each day: one row per calendar day."""
    revisions = read_folder(spark, REVISIONS, f"{store}/revisions")
    return revisions.groupBy("day").agg(F.max("number").alias("number"), F.max_by("revision", "number").alias("revision"))


def _read_days(spark: SparkSession, store: str, current: DataFrame) -> DataFrame:
    return read_folder(spark, STORED, f"{store}/payments").join(F.broadcast(current.select("day", "revision")), ["day", "revision"], "left_semi")


def _write(values: DataFrame, store: str, number: int) -> None:
    """Write the whole days that ``values`` holds and make them current."""
    spark, revision = values.sparkSession, uuid.uuid4().hex
    day = F.coalesce(F.to_date("paid_at").cast("string"), F.lit("undated"))
    rows = values.select(*VALUE_COLUMNS, day.alias("day"), F.lit(revision).alias("revision"))
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day", "revision").parquet(f"{store}/payments")
    days = read_folder(spark, STORED, f"{store}/payments").where(F.col("revision") == revision).select("day").distinct()
    days.select("day", F.lit(number).alias("number"), F.lit(revision).alias("revision")).coalesce(1).write.mode("append").parquet(f"{store}/revisions")


def store_payments(payments: DataFrame, store: str) -> None:
    """Keep the result of ``payments_in_usd`` in a new store."""
    _write(payments, store, 0)


def read_payments(spark: SparkSession, store: str) -> DataFrame:
    """The stored payments with their current values."""
    return _read_days(spark, store, _current(spark, store)).select(*VALUE_COLUMNS)


def outdated_payments(payments: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Payments whose rate no longer counts in the history, with ``new_rate``, ``new_rate_time`` and ``new_usd_amount``.

    The new values are NULL where the history has no earlier rate any more.  Whether a payment is outdated is decided once
    for all payments that used the same rate.
    """
    used = payments.where("rate_time IS NOT NULL").select(*QUOTE).distinct()
    gone = used.join(best_rates(requests, responses), QUOTE, "left_anti")
    outdated = payments.join(gone, QUOTE, "left_semi")
    moments = outdated.select("currency_code", "paid_at").distinct().withColumns({"payment_id": F.lit(None).cast("long"), "amount": F.lit(None).cast("double")})
    valued = payments_in_usd(moments, requests, responses)
    now = valued.select("currency_code", "paid_at", F.col("rate").alias("new_rate"), F.col("rate_time").alias("new_rate_time"))
    usd = F.col("amount") / F.col("new_rate").cast("double")
    return outdated.join(now, ["currency_code", "paid_at"]).select(*VALUE_COLUMNS, "new_rate", "new_rate_time", usd.alias("new_usd_amount"))


def revalue_payments(spark: SparkSession, store: str, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Bring the stored payments to the rates that the history now holds; the changed payments with old and new values.

    Repeating it changes and lists nothing.
    """
    current = _current(spark, store)
    number = (current.agg(F.max("number")).first()[0] or 0) + 1
    changes_dir = f"{store}/changes/{uuid.uuid4().hex}"
    stored = _read_days(spark, store, current)
    outdated_payments(stored, requests, responses).write.parquet(changes_dir)
    changes = spark.read.schema(CHANGES).parquet(changes_dir)
    if changes.isEmpty():
        return changes
    days = changes.select(F.to_date("paid_at").cast("string").alias("day")).distinct()
    kept = stored.join(F.broadcast(days), "day", "left_semi").join(changes.select(*QUOTE).distinct(), QUOTE, "left_anti")
    new = {"rate": "new_rate", "rate_time": "new_rate_time", "usd_amount": "new_usd_amount"}
    corrected = changes.select(*[F.col(new.get(c, c)).alias(c) for c in VALUE_COLUMNS])
    _write(kept.select(*VALUE_COLUMNS).unionByName(corrected), store, number)
    return changes
