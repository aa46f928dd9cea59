"""The poll operators agree with a one-poll-at-a-time Python statement of the rules."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from fxspark import jobs
from fxspark.schemas import DEFAULT_AS_OF
from tests import poll_rules as R

TABLE_SETS = ["sf001", "odd_dir"]


def distinct_polls(tables_dir):
    rows = pq.read_table(f"{tables_dir}/polls.parquet").to_pylist()
    return {r["poll_id"]: r for r in rows}


@pytest.fixture(scope="module", params=TABLE_SETS)
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    polls = distinct_polls(tables_dir)
    return tables_dir, polls, {pid: R.classify(p) for pid, p in polls.items()}


def test_decode_payload(spark, case):
    tables_dir, polls, _ = case
    got = {r["poll_id"]: r for r in jobs.decode_payload(spark, tables_dir).collect()}
    assert set(got) == set(polls)
    for pid, poll in polls.items():
        want = R.decode(poll["body"])
        row = got[pid]
        for col in ("is_json", "is_object", "result", "error_type", "rates_state", "rates"):
            assert row[col] == want[col], (pid, col, row[col], want[col], poll["body"][:300] if poll["body"] else None)


def test_classify_outcome(spark, case):
    tables_dir, polls, expected = case
    got = {r["poll_id"]: (r["status"], r["error_message"]) for r in jobs.classify_outcome(spark, tables_dir).collect()}
    assert len(got) == len(polls)
    for pid, (status, msg, _, _) in expected.items():
        assert got[pid] == (status, msg), (pid, got[pid], (status, msg))


def test_extract_rates_and_responses(spark, case):
    tables_dir, polls, expected = case
    want_rates = {}
    want_responses = {}
    for pid, (status, _, present, _) in expected.items():
        if status != "success":
            continue
        rates = {(c, p): R.exact_rate(v) for c, p, v in present}
        for (c, p), rate in rates.items():
            want_rates[(pid, c)] = (p, rate)
        if all(r is not None for r in rates.values()):
            poll = polls[pid]
            ts = poll["finished_at"] or DEFAULT_AS_OF
            for (c, p), rate in rates.items():
                want_responses[6 * pid + p] = (2 * pid + 2, c, rate, ts)
    got_rates = {(r["poll_id"], r["currency_code"]): (r["position"], r["rate"])
                 for r in jobs.extract_rates(spark, tables_dir).collect()}
    assert got_rates == want_rates
    rows = jobs.build_responses(spark, tables_dir).collect()
    got_responses = {r["id"]: (r["request_id"], r["currency_code"], r["rate"], r["timestamp"]) for r in rows}
    assert len(rows) == len(got_responses)
    assert got_responses == want_responses


def test_build_requests(spark, case):
    tables_dir, polls, expected = case
    rows = jobs.build_requests(spark, tables_dir).collect()
    got = {r["id"]: (r["timestamp"], r["request_type"], r["status"], r["error_message"]) for r in rows}
    assert len(rows) == len(got) == 2 * len(polls)
    for pid, (status, msg, _, _) in expected.items():
        poll = polls[pid]
        assert got[2 * pid + 1] == (poll["started_at"] or DEFAULT_AS_OF, "currency_rates", "pending", None)
        assert got[2 * pid + 2] == (poll["finished_at"] or DEFAULT_AS_OF, "currency_rates", status, msg)


def test_missing_currencies(spark, case):
    tables_dir, _, expected = case
    want = {(pid, c, p) for pid, (_, _, _, missing) in expected.items() for c, p in missing}
    got = {(r["poll_id"], r["currency_code"], r["position"]) for r in jobs.missing_currencies(spark, tables_dir).collect()}
    assert got == want


def test_assign_ids_and_dedupe(spark, case):
    tables_dir, polls, _ = case
    ids = {r["poll_id"]: r for r in jobs.assign_ids(spark, tables_dir).collect()}
    assert set(ids) == set(polls)
    for pid, poll in polls.items():
        r = ids[pid]
        assert (r["pending_id"], r["outcome_id"], r["first_rate_id"]) == (2 * pid + 1, 2 * pid + 2, 6 * pid + 1)
        assert r["pending_time"] == (poll["started_at"] or DEFAULT_AS_OF)
        assert r["outcome_time"] == (poll["finished_at"] or DEFAULT_AS_OF)
    landed = pq.read_table(f"{tables_dir}/polls.parquet").column("poll_id").to_pylist()
    dedup = {r["poll_id"]: r["landings"] for r in jobs.dedupe_polls(spark, tables_dir).collect()}
    assert dedup == {pid: landed.count(pid) for pid in set(landed)}
    assert sum(dedup.values()) == len(landed)


def test_validate_polls(spark, case):
    tables_dir, polls, _ = case
    want = set()
    for pid, p in polls.items():
        s, f, te, hs = p["started_at"], p["finished_at"], p["transport_error"], p["http_status"]
        if s is None:
            want.add((pid, "missing_started_at"))
        if f is None:
            want.add((pid, "missing_finished_at"))
        if s is not None and f is not None and f < s:
            want.add((pid, "finished_before_started"))
        if te is not None and te not in R.KNOWN:
            want.add((pid, "unknown_transport_error"))
        if te is None and hs is None:
            want.add((pid, "no_reply"))
        if te is not None and hs is not None:
            want.add((pid, "conflicting_reply"))
    got = {(r["poll_id"], r["problem"]) for r in jobs.validate_polls(spark, tables_dir).collect()}
    assert got == want


def test_feed_health(spark, case):
    tables_dir, polls, expected = case
    with_time = [p for p in polls.values() if p["finished_at"] is not None]
    pool = with_time or list(polls.values())
    newest = max(pool, key=lambda p: (p["finished_at"] or dt.datetime.min, p["poll_id"]))
    status, msg, _, _ = expected[newest["poll_id"]]
    rows = jobs.feed_health(spark, tables_dir).collect()
    assert [tuple(r) for r in rows] == [(status == "success", newest["poll_id"], newest["finished_at"], status, msg)]
