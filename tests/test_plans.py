"""Physical plans keep the properties the operators rely on at scale."""

from __future__ import annotations

import pytest

from fxspark import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


#: Replies are parsed inside an array; member names with escapes are decoded by parsing them as tiny JSON strings.
REPLY_PARSE = "parseJson(concat(["

QUERIES = [
    "request_summary", "currency_coverage", "recent_requests", "latest_rates", "daily_rate_trends", "rate_change",
    "currency_stability", "daily_success_rate", "recent_activity", "constraint_violations", "classify_outcome",
    "build_responses", "build_requests", "feed_outages", "feed_health", "decode_payload",
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plans(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_rate_change_trims_before_shuffle(spark, sf0001):
    text = plan_text(jobs.rate_change(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_latest_rates_is_an_aggregate(spark, sf0001):
    text = plan_text(jobs.latest_rates(spark, sf0001))
    assert "max_by" in text and "Window" not in text


def test_recent_requests_limits_before_joining(spark, sf0001):
    text = plan_text(jobs.recent_requests(spark, sf0001))
    assert "TakeOrderedAndProject" in text
    assert "LeftSemi" in text and "Broadcast" in text


def test_recent_activity_pushes_time_filter(spark, sf0001):
    text = plan_text(jobs.recent_activity(spark, sf0001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.daily_success_rate(spark, sf0001))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,status:string>" in text


@pytest.mark.parametrize(
    "name",
    [
        "build_responses", "build_requests", "extract_rates", "missing_currencies", "classify_outcome",
        "decode_payload", "feed_health", "poll_errors_daily", "missing_currency_daily", "polls_daily_rate_trends",
        "polls_latest_rates", "polls_daily_success_rate", "polls_currency_stability",
    ],
)
def test_poll_decoding_runs_once_per_row(spark, sf0001, name):
    text = optimized_text(getattr(jobs, name)(spark, sf0001))
    assert text.count(REPLY_PARSE) == 1, name


def test_outages_reuse_the_decoded_polls(spark, sf0001):
    df = jobs.feed_outages(spark, sf0001)
    df.collect()
    text = plan_text(df)
    assert "isFinalPlan=true" in text
    final = text.split("== Initial Plan ==")[0]
    assert final.count(REPLY_PARSE) == 1 and "ReusedExchange" in final


def test_landings_fold_before_the_shuffle(spark, sf0001):
    text = plan_text(jobs.build_requests(spark, sf0001))
    assert "partial_max" in text


@pytest.mark.parametrize("name", ["recent_requests", "recent_status_counts"])
def test_request_log_is_trimmed_before_its_first_shuffle(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    log = text[: text.index("ReadSchema: struct<id:bigint,timestamp:timestamp_ntz,request_type")]
    assert "WindowGroupLimit" in log[log.rindex("Exchange hashpartitioning") :]
