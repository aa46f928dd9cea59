"""Results do not depend on the session time zone or on how the work is partitioned."""

from __future__ import annotations

import pytest

from fxspark import jobs
from tests.compare import assert_same_rows

ZONE_SENSITIVE = ["daily_success_rate", "hourly_distribution", "daily_rate_trends", "recent_activity",
                  "feed_outages", "poll_errors_daily", "build_requests"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_session_time_zone_does_not_matter(spark, odd_dir, name):
    utc = getattr(jobs, name)(spark, odd_dir).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = getattr(jobs, name)(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, utc, ordered=True)


PARTITIONED = ["request_summary", "currency_coverage", "latest_rates", "rate_change", "currency_stability",
               "classify_outcome", "feed_outages", "constraint_violations", "recent_requests"]


@pytest.mark.parametrize("name", PARTITIONED)
def test_partition_count_does_not_matter(spark, odd_dir, name):
    base = getattr(jobs, name)(spark, odd_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        single = getattr(jobs, name)(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert_same_rows(single, base)
