"""Feed reports agree with a one-poll-at-a-time Python computation."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from fxspark import jobs
from fxspark.schemas import DEFAULT_AS_OF
from tests import poll_rules as R


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    rows = pq.read_table(f"{tables_dir}/polls.parquet").to_pylist()
    polls = {r["poll_id"]: r for r in rows}
    decided = {}
    for pid, p in polls.items():
        status, msg, _, missing = R.classify(p)
        decided[pid] = (status, msg, p["finished_at"] or DEFAULT_AS_OF, missing)
    return tables_dir, decided


def test_poll_errors_daily(spark, case):
    tables_dir, decided = case
    want = collections.Counter((t.date(), msg) for status, msg, t, _ in decided.values() if status == "error")
    got = {(r["date"], r["error_message"]): r["polls"] for r in jobs.poll_errors_daily(spark, tables_dir).collect()}
    assert got == dict(want)


def test_missing_currency_daily(spark, case):
    tables_dir, decided = case
    want = collections.Counter((t.date(), c, p) for _, _, t, missing in decided.values() for c, p in missing)
    got = {
        (r["date"], r["currency_code"], r["position"]): r["polls_missing"]
        for r in jobs.missing_currency_daily(spark, tables_dir).collect()
    }
    assert got == dict(want)


def test_feed_outages(spark, case):
    tables_dir, decided = case
    ok = sorted({t for status, _, t, _ in decided.values() if status == "success"})
    failed = [t for status, _, t, _ in decided.values() if status != "success"]
    want = []
    for a, b in zip(ok, ok[1:]):
        if b - a > dt.timedelta(minutes=60):
            secs = (b - a) // dt.timedelta(seconds=1)
            want.append((a, b, secs, sum(1 for t in failed if a < t < b)))
    got = [tuple(r) for r in jobs.feed_outages(spark, tables_dir).collect()]
    assert got == want


def test_feed_latency_daily(spark, request):
    tables_dir = request.getfixturevalue("odd_dir")
    rows = pq.read_table(f"{tables_dir}/polls.parquet").to_pylist()
    polls = {r["poll_id"]: r for r in rows}
    per_day = collections.defaultdict(list)
    for p in polls.values():
        s, f = p["started_at"], p["finished_at"]
        if p["http_status"] is not None and s is not None and f is not None and f >= s:
            per_day[s.date()].append((f - s) / dt.timedelta(milliseconds=1))

    def rank_value(values, q):
        ordered = sorted(values)
        k = max(0, -(-int(q * len(ordered) * 1_000_000) // 1_000_000) - 1)
        return ordered[k]

    got = {r["date"]: r for r in jobs.feed_latency_daily(spark, tables_dir).collect()}
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        r = got[day]
        assert r["replies"] == len(values)
        assert r["max_ms"] == pytest.approx(max(values))
        assert r["median_ms"] == pytest.approx(rank_value(values, 0.5))
        assert r["p95_ms"] == pytest.approx(rank_value(values, 0.95))
