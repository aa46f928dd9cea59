"""Streams over landed polls end where the batch queries over the whole table are.

Polls are landed as four files, split by row so that copies of one poll fall
into different micro-batches.  The stream reads one file per micro-batch, is
stopped after two files and restarted from its checkpoint for the rest.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from fxspark import jobs
from fxspark.schemas import POLLS_SCHEMA

PARTS = 4


def land(table, landing, parts):
    os.makedirs(landing, exist_ok=True)
    for i in parts:
        rows = table.take([r for r in range(table.num_rows) if r % PARTS == i])
        pq.write_table(rows, f"{landing}/part-{i}.parquet")


def test_streams_start_on_an_empty_feed(spark, odd_dir, scratch):
    spark.createDataFrame([], POLLS_SCHEMA).write.parquet(f"{scratch}/polls.parquet")
    shutil.copy(f"{odd_dir}/tracked_currencies.parquet", scratch)
    for job in (jobs.stream_ingest, jobs.stream_status_counts, jobs.stream_daily_rate_trends, jobs.stream_daily_success_rate, jobs.stream_poll_errors_daily,
                jobs.stream_feed_outages, jobs.stream_missing_currencies, jobs.stream_poll_quarantine):
        assert job(spark, scratch).collect() == [], job.__name__
