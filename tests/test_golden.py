"""A five-poll feed with hand-worked results, and single-rule edge cases.

All poll records below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fxspark.operators import polls as P
from fxspark.plans import analytics as A
from fxspark.schemas import DEFAULT_TARGETS, POLLS_SCHEMA, REQUESTS_SCHEMA, RESPONSES_SCHEMA

TARGETS = [(c, i + 1) for i, c in enumerate(DEFAULT_TARGETS)]
T = dt.datetime


def ok_body(rates: dict) -> str:
    inner = ", ".join(f'"{k}": {v}' for k, v in rates.items())
    return '{"result": "success", "conversion_rates": {"USD": 1, ' + inner + ', "CHF": 0.88}}'


def poll(pid, start, end, body=None, status=200, reason="OK", te=None, detail=None):
    return (pid, start, end, te, detail, status if te is None else None, reason if te is None else None, body)


GOLDEN = [
    poll(0, T(2024, 1, 1, 10, 0, 0), T(2024, 1, 1, 10, 0, 1), ok_body({"EUR": "0.90", "JPY": "150", "AUD": "1.50"})),
    poll(1, T(2024, 1, 1, 10, 5, 0), T(2024, 1, 1, 10, 5, 1), None, status=429, reason="Too Many Requests"),
    poll(2, T(2024, 1, 1, 23, 59, 59), T(2024, 1, 2, 0, 0, 1), ok_body({"EUR": "0.92", "GBP": "0.80"})),
    poll(3, T(2024, 1, 2, 10, 0, 0), T(2024, 1, 2, 10, 0, 1), ok_body({"EUR": "0.91", "JPY": "147", "AUD": "1.53"})),
    poll(4, T(2024, 1, 3, 10, 5, 0), T(2024, 1, 3, 10, 5, 1), ok_body({"EUR": "100000000", "GBP": "0.81"})),
]


@pytest.fixture(scope="module")
def tables(spark):
    polls = spark.createDataFrame(GOLDEN + GOLDEN[:2], POLLS_SCHEMA)
    outcomes = P.poll_outcomes(polls, TARGETS)
    requests = spark.createDataFrame(P.requests_from_outcomes(outcomes).collect(), REQUESTS_SCHEMA)
    responses = spark.createDataFrame(P.responses_from_outcomes(outcomes).collect(), RESPONSES_SCHEMA)
    return requests, responses


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ids_and_stored_rows(tables):
    requests, responses = tables
    assert sorted(r["id"] for r in requests.collect()) == list(range(1, 11))
    assert sorted(r["id"] for r in responses.collect()) == [1, 3, 6, 13, 14, 19, 21, 24]
    assert {r["id"]: r["status"] for r in requests.collect()}[10] == "success"


def test_request_history_and_summary(tables):
    history = A.request_history(*tables).collect()
    assert len(history) == 15 and sum(r["rate"] is None for r in history) == 7
    summary = {r["request_id"]: r for r in A.request_summary(*tables).collect()}
    assert summary[2]["currency_count"] == 3
    assert summary[2]["currency_rates"] == "EUR: 0.90000000, JPY: 150.00000000, AUD: 1.50000000"
    assert (summary[10]["currency_count"], summary[10]["currency_rates"]) == (0, None)
    assert [r["request_id"] for r in A.request_summary(*tables).collect()][:2] == [10, 9]


def test_latest_and_trends(tables):
    assert rows(A.latest_rates(*tables)) == [
        ("AUD", Decimal("1.53000000"), T(2024, 1, 2, 10, 0, 1), "success"),
        ("EUR", Decimal("0.91000000"), T(2024, 1, 2, 10, 0, 1), "success"),
        ("GBP", Decimal("0.80000000"), T(2024, 1, 2, 0, 0, 1), "success"),
        ("JPY", Decimal("147.00000000"), T(2024, 1, 2, 10, 0, 1), "success"),
    ]
    trends = A.daily_rate_trends(*tables).collect()
    assert len(trends) == 7
    eur = [r for r in trends if r["currency_code"] == "EUR" and r["date"] == dt.date(2024, 1, 2)][0]
    assert (eur["avg_rate"], eur["min_rate"], eur["max_rate"], eur["sample_count"]) == (
        Decimal("0.915000000000"), Decimal("0.91000000"), Decimal("0.92000000"), 2)


def test_success_rates(tables):
    requests, _ = tables
    assert [tuple(r)[1:] for r in A.daily_success_rate(requests).collect()] == [
        (2, 1, 0, Decimal("50.00")), (3, 2, 0, Decimal("66.67")), (5, 1, 1, Decimal("20.00"))]
    assert [tuple(r)[1:] for r in A.daily_success_rate_settled(requests).collect()] == [
        (1, 1, 0, Decimal("100.00")), (2, 2, 0, Decimal("100.00")), (2, 1, 1, Decimal("50.00"))]
    assert rows(A.hourly_distribution(requests)) == [(0, 1, 1, 0), (10, 8, 3, 1), (23, 1, 0, 0)]
    activity = {r["period"]: tuple(r)[1:] for r in A.recent_activity(requests, T(2024, 1, 3, 10, 0, 0)).collect()}
    assert activity == {"Last 24 hours": (4, 2, 0, Decimal("50.00")), "Last 7 days": (10, 4, 1, Decimal("40.00"))}


def test_rate_changes(tables):
    assert rows(A.rate_change_literal(*tables)) == [
        ("EUR", Decimal("0.91000000"), Decimal("0.91000000"), Decimal("0.0000")),
        ("GBP", Decimal("0.80000000"), Decimal("0.80000000"), Decimal("0.0000")),
        ("JPY", Decimal("147.00000000"), Decimal("147.00000000"), Decimal("0.0000")),
    ]
    assert [(r[0], r[3]) for r in rows(A.rate_change(*tables))] == [
        ("AUD", Decimal("2.0000")), ("JPY", Decimal("-2.0000")), ("EUR", Decimal("-1.0870"))]


def test_stability_coverage_and_counts(tables):
    stability = {r[0]: (r[2], r[3]) for r in rows(A.currency_stability(*tables))}
    assert stability == {
        "EUR": (Decimal("0.910000"), 0.01), "AUD": (Decimal("1.515000"), 0.021213),
        "JPY": (Decimal("148.500000"), 2.12132), "GBP": (Decimal("0.800000"), None)}
    assert [r[0] for r in rows(A.currency_stability(*tables))][-1] == "GBP"
    coverage = {r["request_id"]: (r["currencies_collected"], r["currency_list"]) for r in A.currency_coverage(*tables).collect()}
    assert coverage[2] == (3, ["AUD", "EUR", "JPY"]) and coverage[10] == (0, [None])
    assert rows(A.recent_status_counts(tables[0])) == [(4, 1)]


def test_empty_tables(spark):
    requests = spark.createDataFrame([], REQUESTS_SCHEMA)
    responses = spark.createDataFrame([], RESPONSES_SCHEMA)
    assert sorted(rows(A.recent_activity(requests))) == [("Last 24 hours", 0, 0, 0, None), ("Last 7 days", 0, 0, 0, None)]
    assert A.recent_status_counts(requests).count() == 0
    assert A.service_statistics(requests, responses).count() == 0
    assert A.latest_rates(requests, responses).count() == 0


def test_half_cent_rounding(spark):
    at = T(2026, 1, 1)
    statuses = ["success"] * 5 + ["error"] * 6
    requests = spark.createDataFrame(
        [(i, at, "currency_rates", s, None) for i, s in enumerate(statuses)], REQUESTS_SCHEMA)
    assert {r["success_rate"] for r in A.recent_activity(requests, T(2026, 1, 1, 1)).collect()} == {Decimal("45.45")}


def test_zero_previous_rate_sorts_last(spark):
    at = T(2026, 1, 1)
    requests = spark.createDataFrame([(2, at, "currency_rates", "success", None)], REQUESTS_SCHEMA)
    responses = spark.createDataFrame([
        (1, 2, "EUR", Decimal("0"), at), (2, 2, "EUR", Decimal("1"), at + dt.timedelta(seconds=1)),
        (3, 2, "GBP", Decimal("1"), at), (4, 2, "GBP", Decimal("2"), at + dt.timedelta(seconds=1)),
    ], RESPONSES_SCHEMA)
    assert rows(A.rate_change(requests, responses)) == [
        ("GBP", Decimal("2.00000000"), Decimal("1.00000000"), Decimal("100.0000")),
        ("EUR", Decimal("1.00000000"), Decimal("0E-8"), None)]


EDGE = [
    (ok_body({"EUR": '"0.79"', "GBP": "0.123456785", "JPY": "1e-9"}), "success", None),
    (ok_body({"EUR": "99999999.999999995"}), "success", None),
    ('{"result": "succ', "error", "JSON decode error: invalid JSON body"),
    ("", "error", "JSON decode error: invalid JSON body"),
    ("[1]", "error", "Unexpected error: JSON body is not an object"),
    ("null", "error", "Unexpected error: JSON body is not an object"),
    ('{"result": "error", "error-type": null}', "error", "API Error: None"),
    ('{"result": "error"}', "error", "API Error: Unknown API error"),
    ('{"result": "Success", "conversion_rates": {"EUR": 0.9}}', "error", "API Error: Unknown API error"),
    (ok_body({"EUR": "null"}), "error", "Error processing API response: invalid rate value"),
    (ok_body({"EUR": "true"}), "error", "Error processing API response: invalid rate value"),
    (ok_body({"EUR": '"n/a"'}), "error", "Error processing API response: invalid rate value"),
    ('{"result": "success", "conversion_rates": null}', "error", "Error processing API response: invalid rate value"),
    ('{"result": "success", "conversion_rates": {"EUR": 0.9, "XYZ": "n/a"}}', "success", None),
    ('{"result": "success", "conversion_rates": {"eur": 0.9}}', "error", "No target currencies found in API response"),
    ('{"result": "success"}', "error", "No target currencies found in API response"),
    ('{"result": "success", "conversion_rates": {"\\u0045UR": 0.9}}', "success", None),
    ('{"result": "success", "conversion_rates": {"EUR": 0.9, "EUR": 0.8}}', "error", "JSON decode error: invalid JSON body"),
    ('{"result": "success", "conversion_rates": {"EUR": NaN}}', "error", "JSON decode error: invalid JSON body"),
    ("{'result': 'success'}", "error", "JSON decode error: invalid JSON body"),
    ('{"result": "success", "conversion_rates": {"EUR": 0.9}} trailing', "error", "JSON decode error: invalid JSON body"),
]


def test_outcome_edge_cases(spark):
    at = T(2026, 1, 1)
    polls = [poll(i, at, at, body) for i, (body, _, _) in enumerate(EDGE)]
    polls.append(poll(100, at, at, "", status=204, reason="No Content"))
    polls.append(poll(101, at, at, None, status=502, reason=None))
    # A made-up key inside a made-up URL, to check that it is masked.
    polls.append(poll(102, at, at, te="request",
                      detail="Invalid URL 'https://api.example.invalid/v6/0123456789abcdef/latest/USD': No host"))
    polls.append(poll(103, at, at, te="timeout", detail="read timed out"))
    polls.append(poll(104, at, at, None, status=None, reason=None))
    df = spark.createDataFrame(polls, POLLS_SCHEMA)
    got = {r["poll_id"]: (r["status"], r["error_message"]) for r in P.classify_outcome(df, TARGETS).collect()}
    for i, (_, status, msg) in enumerate(EDGE):
        assert got[i] == (status, msg), (i, EDGE[i][0])
    assert got[100] == ("error", "HTTP 204: No Content")
    assert got[101] == ("error", "HTTP 502: None")
    assert got[102] == ("error", "Request error: Invalid URL 'https://api.example.invalid/v6/***/latest/USD': No host")
    assert got[103] == ("error", "Request timeout")
    assert got[104] == ("error", "Unexpected error: no response")
    outcomes = P.poll_outcomes(df, TARGETS)
    rates = {(r["poll_id"], r["currency_code"]): r["rate"] for r in P.extract_rates(outcomes).collect()}
    assert rates[(0, "EUR")] == Decimal("0.79000000")
    assert rates[(0, "GBP")] == Decimal("0.12345679")
    assert rates[(0, "JPY")] == Decimal("0E-8")
    assert rates[(1, "EUR")] is None
    stored = {r["id"] for r in P.responses_from_outcomes(outcomes).collect()}
    assert 6 * 1 + 1 not in stored and {1, 2, 3} <= stored


def test_decode_payload_rate_maps(spark):
    at = T(2026, 1, 1)
    bodies = [
        '{"result": "success", "conversion_rates": {"\\u0045UR": 0.9100, "GBP": "0.80", "X": null, "T": true}}',
        '{"result": "success", "conversion_rates": {"EUR": 0.9100, "N": {"a": 1}}}',
        '{"conversion_rates": {"EUR": 1}, "meta": {"conversion_rates": {"GBP": 2}}}',
        '{"meta": {"conversion_rates": {"GBP": 2}}}',
        '{"result": 5, "error-type": {"x": [1, 2]}, "conversion_rates": [1]}',
        '{"result": "2", "m": {"GBP": 7.0, "error-type": 8.0}, "error-type": 1.50, "conversion_rates": {"A,:{": [1.0], "\\u0047BP": 8.80e-01, "T": "1.0"}}',
    ]
    df = spark.createDataFrame([poll(i, at, at, b) for i, b in enumerate(bodies)], POLLS_SCHEMA)
    got = {r["poll_id"]: r for r in P.decode_payload(df).collect()}
    assert got[0]["rates"] == {"EUR": "0.9100", "GBP": "0.80", "X": None, "T": "true"}
    assert got[1]["rates"] == {"EUR": "0.9100", "N": '{"a":1}'}
    assert got[2]["rates"] == {"EUR": "1"} and got[2]["result"] is None
    assert (got[3]["rates_state"], got[3]["rates"]) == ("absent", None)
    assert (got[4]["result"], got[4]["error_type"], got[4]["rates_state"]) == ("5", '{"x":[1,2]}', "other")
    assert (got[5]["result"], got[5]["error_type"]) == ("2", "1.50")
    assert {k: got[5]["rates"][k] for k in ("GBP", "T")} == {"GBP": "8.80e-01", "T": "1.0"}


def test_currency_staleness(tables):
    got = rows(A.currency_staleness(*tables, as_of=T(2024, 1, 3, 0, 0, 1)))
    assert got == [
        ("GBP", Decimal("0.80000000"), T(2024, 1, 2, 0, 0, 1), 86400),
        ("AUD", Decimal("1.53000000"), T(2024, 1, 2, 10, 0, 1), 50400),
        ("EUR", Decimal("0.91000000"), T(2024, 1, 2, 10, 0, 1), 50400),
        ("JPY", Decimal("147.00000000"), T(2024, 1, 2, 10, 0, 1), 50400),
    ]


def test_only_whole_json_texts_are_json(spark):
    """Made-up reply bodies: text behind a JSON value makes the body no JSON at all."""
    from fxspark.functions.payload import is_numeric_text, json_value

    bad = ["503 Service Unavailable", "true false", "[1] [2]", '{"a":1}{"a":1}', '{"result":"success"} oops}', "", " ", "1,2", '1],["x"', "NaN", '{"a":1', "{'a':1}", None]
    good = ["{}", " [1, 2]\n", '"x"', "12", "null", "true", '{"a":{"b":[1,"]"]}}']
    frame = spark.createDataFrame([(b,) for b in bad + good], "body string")
    found = frame.select("body", json_value(F.col("body")).isNotNull().alias("ok")).collect()
    assert [r.body for r in found if r.ok] == good
    text = spark.createDataFrame([("0.92",), ("0.92\n",), ("+1e-9",), ("0,92",)], "t string")
    assert [r[0] for r in text.select(is_numeric_text(F.col("t"))).collect()] == [True, False, True, False]


def test_unfinished_requests(spark):
    """Made-up log: 1 got an outcome, 3 and 7 did not, and 3 was logged twice."""
    at = [T(2026, 1, 1, h) for h in range(4)]
    log = [(1, at[0], "pending"), (2, at[1], None), (3, at[2], "pending"), (3, at[1], "pending"), (4, at[3], "pending"), (5, at[3], "Success"), (7, None, "pending")]
    requests = spark.createDataFrame(log, "id long, timestamp timestamp_ntz, status string")
    assert sorted(rows(A.unfinished_requests(requests))) == [(3, at[1]), (7, None)]


def test_outage_of_two_thousand_years(spark):
    """Made-up outcomes: one success in the year 1 and one in 2026, with failures between and outside."""
    from fxspark.plans.feed import feed_outages

    times = [(T(1, 1, 1), "success"), (T(900, 5, 5), "error"), (T(2025, 12, 31), "error"), (T(2026, 1, 1), "success"), (T(2026, 1, 2), "error")]
    outcomes = spark.createDataFrame(times, "outcome_time timestamp_ntz, status string")
    (found,) = rows(feed_outages(outcomes))
    assert found[:2] == (T(1, 1, 1), T(2026, 1, 1)) and found[3] == 2


@pytest.mark.parametrize(
    ("rates", "want"),
    [
        ('{"EUR":"a}b","GBP":0.79}', {"EUR": "a}b", "GBP": "0.79"}),
        ('{"EUR":0.9100,"GBP":"0.7}"}', {"EUR": "0.9100", "GBP": "0.7}"}),
        ('{"EUR":"[\\"x\\"]","GBP" : 8.8e-01 }', {"EUR": '["x"]', "GBP": "8.8e-01"}),
        ("{}", {}),
    ],
)
def test_marks_inside_rate_strings(spark, rates, want):
    found = P.decode_payload(spark.createDataFrame([poll(1, None, None, f'{{"result":"success","conversion_rates":{rates}}}')], POLLS_SCHEMA)).first()
    assert (found["rates_state"], found["rates"]) == ("object", want)


def test_an_escaped_member_name_is_not_taken_for_a_nested_one(spark):
    body = '{"other":{"conversion_rates":{"EUR":1}},"conversion\\u005frates":{"EUR":0.9100}}'
    assert P.decode_payload(spark.createDataFrame([poll(1, None, None, body)], POLLS_SCHEMA)).first()["rates"] == {"EUR": "0.9100"}


def test_numbers_keep_every_digit(spark):
    numbers = ["0.12345678499999999999e0", "0.123456784999999999999999999999999999999999999999", "1e-9", "12345678.123456785E+0", "5E-9", "9e99"]
    bodies = [ok_body({"EUR": n}) for n in numbers] + ['{"result": "error", "error-type": 1.50}', '{"result": "error", "error-type": 1e2}']
    polls = spark.createDataFrame([poll(n, None, None, b) for n, b in enumerate(bodies)], POLLS_SCHEMA)
    found = {r["poll_id"]: r["rate"] for r in P.extract_rates(P.poll_outcomes(polls, TARGETS)).collect()}
    want = ["0.12345678", "0.12345678", "0", "12345678.12345679", "0.00000001", None]
    assert found == {n: w and Decimal(w) for n, w in enumerate(want)}
    messages = {r["poll_id"]: r["error_message"] for r in P.classify_outcome(polls, TARGETS).collect()}
    assert [messages[6], messages[7]] == ["API Error: 1.50", "API Error: 1e2"]
