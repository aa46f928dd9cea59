"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.session import new_work_dir, work_root

#: For steps that store their results: shuffle files go when a step ends, and Python workers get small batches of long rows.
_FRUGAL = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Whole rows in one column ``row``, beside the given columns; names inside a row cannot clash with them."""
    return df.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()])


def hashed_sample(df: DataFrame, keys: Iterable[str], max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df``, all rows if it has no more, the same ones in every run.

    A row is in or out by the hash of its keys, so no rows are moved to choose them.  Rows with equal keys come in together;
    the keys should therefore include an id.
    """
    total = df.count()
    if total <= max_rows:
        return df
    slot = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(1_000_000))
    return df.filter(slot < int(1_000_000 * max_rows / total))


@contextmanager
def frugal_steps(spark: SparkSession) -> Iterator[None]:
    """Let the steps that run inside take less disk and memory; the session's own settings hold again afterwards."""
    before = {key: spark.conf.get(key) for key in _FRUGAL}
    try:
        for key, value in _FRUGAL.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps survive lost executors."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    return df.checkpoint()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back, so that later steps neither repeat nor lose its work."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
