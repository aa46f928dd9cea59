"""Read the feed's tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.schemas import RATE_ID_STRIDE, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def read_polls_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "polls")


def read_purge_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purge_requests")


def read_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracked_currencies")


def target_list(tracked: DataFrame) -> list[tuple[str, int]]:
    """The tracked target currencies as ``(code, position)``, in position order.

    Positions lie in 1 to ``RATE_ID_STRIDE`` and are unique, which Spark checks before any row is read; the list
    that becomes literals is thus short by construction.
    """
    listed = tracked.where(F.col("position").isNotNull() & F.col("currency_code").isNotNull())
    listed = listed.select("currency_code", "position").distinct()
    position = F.col("position")
    bad = listed.groupBy("position").count().where(~position.between(1, RATE_ID_STRIDE) | (F.col("count") > 1))
    wrong = bad.select(F.min("position"), F.max("position")).first()
    if wrong[0] is not None:
        raise ValueError(f"target positions must be unique and lie in 1..{RATE_ID_STRIDE}; see {wrong[0]} and {wrong[1]}")
    return [(r["currency_code"], int(r["position"])) for r in listed.orderBy("position").collect()]


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register every table of ``tables_dir`` as a temporary view under its own name, for ad hoc SQL."""
    names = []
    for name in TABLE_SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        names.append(name)
    return names
