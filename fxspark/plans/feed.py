"""Reports on the feed itself, straight from landed polls.

Most take the per-poll outcomes of ``fxspark.operators.polls.poll_outcomes``
(one row per distinct poll) and answer reliability questions: which failures
dominate, which currencies go missing, and when the feed gave nothing usable.
``feed_latency_daily`` reads landed polls directly; it needs no reply decoded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.times import minute_of, ntz_micros
from fxspark.operators.polls import requests_from_outcomes, responses_from_outcomes
from fxspark.plans import analytics as A
from fxspark.plans.sequence import carry_forward

DEFAULT_GAP = dt.timedelta(minutes=60)


def poll_errors_daily(outcomes: DataFrame) -> DataFrame:
    """Per day of the outcome and error message, how many polls failed."""
    return (
        outcomes.where(F.col("status") == "error")
        .groupBy(F.to_date("outcome_time").alias("date"), "error_message")
        .agg(F.count(F.lit(1)).alias("polls"))
        .orderBy(F.col("date").asc_nulls_last(), F.col("polls").desc())
    )


def missing_currency_daily(outcomes: DataFrame) -> DataFrame:
    """Per day and target currency, how many replies reporting success lacked it."""
    exploded = outcomes.select(F.to_date("outcome_time").alias("date"), F.inline_outer("missing")).where(
        F.col("position").isNotNull()
    )
    return (
        exploded.groupBy("date", "currency_code", "position")
        .agg(F.count(F.lit(1)).alias("polls_missing"))
        .orderBy("date", "position")
    )


def _neighbours(instants: DataFrame) -> DataFrame:
    """Each instant ``t`` with the next later one, ``next_t``; the last one is left out.

    Pairs inside a minute come from a window over that minute, those between the minutes of a day from a window over
    one row per minute, and those between days from one row per day.
    """
    spans = instants.select(F.col("t").alias("first_t"), F.col("t").alias("last_t"))
    found = []
    for micros in (60_000_000, 86_400_000_000, None):
        bucket = F.floor(ntz_micros(F.col("first_t")) / F.lit(micros)) if micros else F.lit(0)
        spans = spans.withColumn("bucket", bucket)
        after = F.lead("first_t").over(Window.partitionBy("bucket").orderBy("first_t"))
        found.append(spans.select(F.col("last_t").alias("t"), after.alias("next_t")).where(F.col("next_t").isNotNull()))
        spans = spans.groupBy("bucket").agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def feed_spans(outcomes: DataFrame) -> DataFrame:
    """What outages depend on: ``first_at, last_at, failed_polls``.

    Successful polls of one minute are one span without failed polls; failed polls are counted per moment.  Spans of different
    polls can be put together in any order.
    """
    at, ok = F.col("outcome_time"), F.col("status") == "success"
    spans = outcomes.where(at.isNotNull()).groupBy(F.when(ok, minute_of(at)).alias("minute"), F.when(~ok, at).alias("moment"))
    return spans.agg(F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count_if(~ok).alias("failed_polls")).drop("minute", "moment")


def outages_of_spans(spans: DataFrame, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """``feed_outages`` from ``feed_spans``.  ``gap`` is at least a minute.

    No step orders all polls in one task: successes are windowed per minute, then one row per minute within its day, then one
    row per day.  Every failed poll looks up the success before it and is counted there.
    """
    if gap < dt.timedelta(minutes=1):
        raise ValueError(f"outages shorter than a minute cannot be told: {gap}")
    ok, failed = F.col("failed_polls") == 0, F.col("failed_polls")
    ends = F.when(ok, F.array("first_at", "last_at")).otherwise(F.array("first_at"))
    moments = spans.select(F.explode(ends).alias("t"), ok.alias("ok"), failed.alias("polls")).groupBy("t").agg(F.bool_or("ok").alias("ok"), F.sum("polls").alias("polls"))
    length = ntz_micros(F.col("next_t")) - ntz_micros(F.col("t"))
    gaps = _neighbours(moments.where("ok").select("t")).withColumn("micros", length).where(F.col("micros") > int(gap.total_seconds() * 1_000_000))
    seen = carry_forward(moments.select("t", "polls", F.when(F.col("ok"), F.col("t")).alias("success")), [], ["t"], "success", minute_of(F.col("t")))
    inside = seen.where("success IS NULL AND last_success IS NOT NULL").groupBy(F.col("last_success").alias("t")).agg(F.sum("polls").alias("polls"))
    return (
        gaps.join(inside, "t", "left")
        .select(
            F.col("t").alias("gap_start"),
            F.col("next_t").alias("gap_end"),
            F.floor(F.col("micros") / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
            F.coalesce(F.col("polls"), F.lit(0)).cast("bigint").alias("failed_polls"),
        )
        .orderBy("gap_start")
    )


def feed_outages(outcomes: DataFrame, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Periods longer than ``gap`` between consecutive successful polls.

    One row per pair of consecutive success instants more than ``gap`` apart,
    with the number of other polls strictly between them.  No row before the
    first or after the last success.
    """
    return outages_of_spans(feed_spans(outcomes), gap)


# --------------------------------------------------------------------------- polls to analytics


def tables_from_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The request log and rate table that ingest would store for these polls."""
    return requests_from_outcomes(outcomes), responses_from_outcomes(outcomes)


def _ok_rates(outcomes: DataFrame) -> DataFrame:
    """Successful rates of the rate table built from polls.

    Every rate built from a poll references the one outcome row of that
    successful poll, so these are exactly the rates that ``latest_rates`` and
    its siblings would keep after joining the built request log.
    """
    return A.rates_of_successful_requests(responses_from_outcomes(outcomes))


def polls_latest_rates(outcomes: DataFrame) -> DataFrame:
    return A.latest_of_rates(_ok_rates(outcomes))


def polls_daily_rate_trends(outcomes: DataFrame) -> DataFrame:
    return A.daily_trends_of_rates(_ok_rates(outcomes))


def polls_daily_success_rate(outcomes: DataFrame) -> DataFrame:
    """Daily share of polls that succeeded: settled request rows built from polls, one per poll."""
    return A.daily_success_rate_settled(requests_from_outcomes(outcomes))


def polls_currency_stability(outcomes: DataFrame) -> DataFrame:
    return A.stability_of_rates(_ok_rates(outcomes))


def feed_latency_daily(polls: DataFrame) -> DataFrame:
    """Per day of the attempt, how fast the rate API answered.

    Over distinct polls that got a reply (an HTTP status and both times, the
    reply not before the request): ``replies``, and the median, 95th
    percentile and largest latency in milliseconds.  Replies are counted per
    latency value first and the counts added up in order, so the percentiles
    are exact and a day costs as many rows as it has different latencies.
    """
    started, finished = F.col("started_at"), F.col("finished_at")
    replies = (
        polls.select("poll_id", "started_at", "finished_at", "http_status")
        .distinct()
        .where(F.col("http_status").isNotNull() & started.isNotNull() & finished.isNotNull() & (finished >= started))
        .withColumn("_ms", (ntz_micros(finished) - ntz_micros(started)) / F.lit(1000.0))
    )
    values = replies.groupBy(F.to_date("started_at").alias("date"), "_ms").agg(F.count(F.lit(1)).alias("_n"))
    day = Window.partitionBy("date")
    ranked = values.withColumn("_rank", F.sum("_n").over(day.orderBy("_ms"))).withColumn("_all", F.sum("_n").over(day))

    def percentile(share: float) -> Column:
        return F.min(F.when(F.col("_rank") >= F.ceil(F.col("_all") * share), F.col("_ms")))

    return (
        ranked.groupBy("date")
        .agg(
            F.sum("_n").alias("replies"),
            percentile(0.5).alias("median_ms"),
            percentile(0.95).alias("p95_ms"),
            F.max("_ms").alias("max_ms"),
        )
        .orderBy("date")
    )
