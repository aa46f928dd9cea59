"""Rate jumps agree with a sort of each currency's successful rates in Python."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from fxspark import jobs


def expected_jumps(tables_dir, threshold=Decimal(5)):
    requests = pq.read_table(f"{tables_dir}/requests.parquet").to_pylist()
    responses = pq.read_table(f"{tables_dir}/responses.parquet").to_pylist()
    ok = {}
    for r in requests:
        if r["status"] == "success":
            ok[r["id"]] = ok.get(r["id"], 0) + 1
    rates = {}
    for s in responses:
        for _ in range(ok.get(s["request_id"], 0)):
            rates.setdefault(s["currency_code"], []).append(s)
    out = []
    low = dt.datetime.min
    for code, rows in rates.items():
        rows.sort(key=lambda s: (s["timestamp"] is not None, s["timestamp"] or low, s["id"],
                                 s["rate"] is not None, s["rate"] or 0))
        for prev, cur in zip(rows, rows[1:]):
            p, c = prev["rate"], cur["rate"]
            if p is None or c is None:
                continue
            if p == 0:
                out.append((code, prev["timestamp"], cur["timestamp"], p, c, None))
                continue
            ratio = (c - p) / p
            if abs(ratio) * 100 > threshold:
                pct = (ratio * 100).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
                out.append((code, prev["timestamp"], cur["timestamp"], p, c, pct))
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_rate_jumps(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = [tuple(r) for r in jobs.rate_jumps(spark, tables_dir).collect()]
    want = expected_jumps(tables_dir)
    def key(r):
        return (str(r[0]), str(r[2]), str(r[1]), str(r[3]), str(r[4]))

    assert sorted(got, key=key) == sorted(want, key=key)
    assert len(want) > 0
