"""Stored payments follow a history from which rates were purged; debts are judged by past rate moves.  All tables are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxspark.plans.rate_history import payments_in_usd
from fxspark.plans.revaluation import read_payments, revalue_payments, store_payments
from fxspark.plans.risk import currency_risk
from fxspark.schemas import REQUESTS_SCHEMA, RESPONSES_SCHEMA
from tests.compare import assert_same_rows

START = dt.datetime(2026, 1, 1)
PAYMENTS = "payment_id long, paid_at timestamp_ntz, currency_code string, amount double"


def _stop(*_):
    raise RuntimeError("stopped")


def test_payments_follow_a_purged_history(spark, scratch, monkeypatch):
    rng = random.Random(3)
    at = lambda hours: START + dt.timedelta(hours=hours)
    requests = spark.createDataFrame([(i, at(i), "currency_rates", "success", None) for i in range(60)], REQUESTS_SCHEMA)
    rates = [(i, i, "JPY" if i % 2 else "EUR", Decimal(1 + i % 7), at(i)) for i in range(60)] + [(100, 4, "EUR", Decimal(3), at(6))]
    responses = spark.createDataFrame(rates, RESPONSES_SCHEMA)
    rows = [(i, rng.choice([None, *map(at, range(70))]), rng.choice(["EUR", "JPY", "CHF", None]), rng.choice([5.0, None])) for i in range(200)]
    payments = spark.createDataFrame(rows, PAYMENTS)
    store = f"{scratch}/payments"
    store_payments(payments_in_usd(payments, requests, responses), store)
    before = {r.payment_id: r for r in read_payments(spark, store).collect()}
    assert revalue_payments(spark, store, requests, responses).count() == 0

    gone = [0, 1, 4, 30, 31, 32]
    left = requests.where(~F.col("id").isin(gone)), responses.where(~F.col("request_id").isin(gone))
    want = {r.payment_id: r for r in payments_in_usd(payments, *left).collect()}
    with monkeypatch.context() as stopped:  # a run that ends before its correction is complete leaves the old values
        stopped.setattr("fxspark.plans.revaluation._write", _stop)
        with pytest.raises(RuntimeError):
            revalue_payments(spark, store, *left)
    assert_same_rows(read_payments(spark, store).collect(), before.values())

    changes = revalue_payments(spark, store, *left).collect()
    moved = [i for i in want if (before[i].rate, before[i].rate_time) != (want[i].rate, want[i].rate_time)]
    assert moved and any(want[i].rate is None for i in moved)
    assert_same_rows(changes, [(*before[i], want[i].rate, want[i].rate_time, want[i].usd_amount) for i in moved])
    assert_same_rows(read_payments(spark, store).collect(), want.values())
    assert revalue_payments(spark, store, *left).count() == 0


@pytest.mark.parametrize("confidence", [0.5, 0.9, 0.99, 1.0])
def test_risk_matches_a_plain_loop(spark, confidence):
    rng = random.Random(8)
    codes, days = ["EUR", "JPY"], [START.date() + dt.timedelta(days=d) for d in range(31)]
    value = {(d, c): rng.uniform(0.5, 2) for d in days for c in codes if c == "EUR" or d >= days[4]}
    rates = [(d, c, "USD", v) for (d, c), v in value.items()] + [(d, "USD", c, 1 / v) for (d, c), v in value.items()]
    debts = [(rng.randint(1, 9), rng.choice(codes), rng.uniform(1, 100)) for _ in range(60)] + [(None, "EUR", 1.0), (50, "EUR", None), (51, "CHF", 1.0), (52, None, 1.0)]
    past = [(a, b) for a, b in zip(days, days[1:]) if (a, "JPY") in value]
    want = []
    for customer in {c for c, code, amount in debts[:60]}:
        own = [(code, amount * value[days[-1], code]) for c, code, amount in debts if c == customer]
        losses = sorted(sum(usd * (1 - value[b, code] / value[a, code]) for code, usd in own) for a, b in past)
        want.append((customer, sum(usd for _, usd in own), losses[math.ceil(round(confidence * len(losses), 9)) - 1], losses[-1]))
    debts = spark.createDataFrame(debts, "customer_id long, currency_code string, amount double")
    rates = spark.createDataFrame(rates, "date date, base_currency string, quote_currency string, rate double")
    assert_same_rows(currency_risk(debts, rates, codes, confidence).collect(), want)
    assert currency_risk(debts, rates.where(F.col("date") == days[-1]), codes).count() == 0
