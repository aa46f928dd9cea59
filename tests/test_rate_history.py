"""Payment values and rate periods against plain loops over small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from fxspark.operators.polls import poll_outcomes
from fxspark.plans.analytics import successful_rates
from fxspark.plans.rate_history import daily_reference_rates, payments_in_usd, rate_periods
from fxspark.schemas import POLLS_SCHEMA, REQUESTS_SCHEMA, RESPONSES_SCHEMA
from tests.compare import assert_same_rows

START = dt.datetime(2026, 1, 1)
PAYMENTS = "payment_id long, paid_at timestamp_ntz, currency_code string, amount double"


def _tables(spark, rates):
    """A request log of one successful and one failed request, and ``(id, request, code, rate, time)`` rows."""
    log = [(1, START, "currency_rates", "success", None), (1, START, "currency_rates", "success", None), (2, START, "currency_rates", "error", "x")]
    return spark.createDataFrame(log, REQUESTS_SCHEMA), spark.createDataFrame([(i, q, c, r and Decimal(r), t) for i, q, c, r, t in rates], RESPONSES_SCHEMA)


def _random_rates(rng, n):
    times = [START + dt.timedelta(seconds=rng.randint(0, 4000)) for _ in range(n)]
    return [(i, rng.choice([1, 1, 1, 2, None]), rng.choice(["EUR", "JPY", "eur"]), rng.choice(["0.5", "0.9", "0.9", "2"]), t) for i, t in enumerate(times)]


def test_payments_take_the_newest_earlier_rate(spark):
    rng = random.Random(4)
    rates = _random_rates(rng, 150)
    day = START + dt.timedelta(days=40)
    rates += [(900, 1, "EUR", "0.7", day), (901, 1, "EUR", "0.8", day), (901, 1, "EUR", "0.6", day), (902, 1, "EUR", "0", day), (903, 1, "EUR", "3", None), (904, 1, None, "3", START), (905, 1, "EUR", None, day)]
    moments = [START - dt.timedelta(seconds=1), START, day, day - dt.timedelta(microseconds=1), day + dt.timedelta(days=400), None]
    moments += [START + dt.timedelta(seconds=rng.randint(0, 4100)) for _ in range(200)]
    payments = [(i, t, rng.choice(["EUR", "JPY", "eur", "CHF", None]), rng.choice([None, 12.5, 0.0])) for i, t in enumerate(moments * 3)]
    want = []
    for i, t, code, amount in payments:
        earlier = [(at, n, Decimal(r)) for n, q, c, r, at in rates if q == 1 and c and c == code and r and Decimal(r) > 0 and at and t and at <= t]
        at, _, rate = max(earlier, default=(None, None, None))
        want.append((i, t, code, amount, rate, at, amount / float(rate) if rate and amount is not None else None))
    found = payments_in_usd(spark.createDataFrame(payments, PAYMENTS).repartition(3), *_tables(spark, rates))
    assert_same_rows(found.collect(), want)


def test_periods_cover_the_history_without_gaps(spark, odd_dir):
    from fxspark.sources.tables import read_polls_table

    rng = random.Random(9)
    rates = _random_rates(rng, 400) + [(900, 1, "EUR", "0.9", START + dt.timedelta(days=d)) for d in (30, 31, 60)]
    requests, responses = _tables(spark, rates)
    outcomes = poll_outcomes(read_polls_table(spark, odd_dir).limit(300), [("EUR", 1), ("JPY", 3)])
    from fxspark.operators.polls import responses_from_outcomes

    seen: dict[str, dict] = {}
    rows = [(r["currency_code"], r["rate_timestamp"], r["rate"]) for r in successful_rates(requests, responses).collect()]
    rows += [(r["currency_code"], r["timestamp"], r["rate"]) for r in responses_from_outcomes(outcomes).collect()]
    for code, at, rate in rows:
        seen.setdefault(code, {})[at] = max(rate, seen.get(code, {}).get(at, rate))
    want = []
    for code, history in seen.items():
        for at in sorted(history):
            if want and want[-1][0] == code and want[-1][1] == history[at]:
                want[-1][4] += 1
                continue
            if want and want[-1][0] == code:
                want[-1][3] = at
            want.append([code, history[at], at, None, 1])
    assert_same_rows(rate_periods(requests, responses, outcomes).collect(), [tuple(r) for r in want])
    nothing = poll_outcomes(spark.createDataFrame([], POLLS_SCHEMA), [("EUR", 1)])
    assert rate_periods(requests.limit(0), responses.limit(0), nothing).count() == 0


def test_every_date_has_a_closing_rate_for_every_pair(spark):
    rng = random.Random(5)
    rates = [(i, q, c, r, t + dt.timedelta(days=rng.choice([0, 1, 4, 9]))) for i, q, c, r, t in _random_rates(rng, 60)]
    rates += [(900, 1, "JPY", "0", START + dt.timedelta(days=12)), (901, 1, "EUR", "99999999.99999999", START + dt.timedelta(days=12))]
    nothing = poll_outcomes(spark.createDataFrame([], POLLS_SCHEMA), [("EUR", 1)])
    usable = [(t, Decimal(r), c) for _, q, c, r, t in rates if q == 1 and c in ("EUR", "JPY") and 0 < Decimal(r) < 99999999]
    day, want = min(usable)[0].date(), []
    while day <= max(usable)[0].date():
        close = {c: max((t, r) for t, r, d in usable if d == c and t.date() <= day) for c in ("EUR", "JPY") if any(d == c and t.date() <= day for t, _, d in usable)}
        known = {c: (float(r), t.date()) for c, (t, r) in close.items()} | {"USD": (1.0, None)}
        for a, (x, seen) in known.items():
            want += [(day, a, b, y / x, min(d for d in (seen, other) if d)) for b, (y, other) in known.items() if a != b]
        day += dt.timedelta(days=1)
    requests, responses = _tables(spark, rates)
    assert_same_rows(daily_reference_rates(requests, responses, nothing, ["EUR", "JPY"]).collect(), want)
    assert daily_reference_rates(requests.limit(0), responses.limit(0), nothing, ["EUR"]).count() == 0
