"""Analytics over the request log and the rate history.

Each function takes the ``requests`` and/or ``responses`` DataFrames and
returns a lazy DataFrame.  Rows are taken as stored: a row exported twice
counts twice, exactly as the service's SQL over its own tables would count it.

Two inputs recur:

* *pairs*: every request row with every rate row that references it; a request
  without rates forms one pair with NULL rate fields (a left outer join);
* *successful rates*: rate rows joined to request rows whose status is exactly
  ``success`` (an inner join, so a request id stored twice doubles its rates).

Spark's NULL order differs from the service's database (NULL last when
ascending, first when descending there), so every sort states it explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.decimals import exact_mean, percent_2dp, rate_text
from fxspark.functions.times import as_datetime, ntz_literal, ntz_micros
from fxspark.plans.sequence import previous_rows
from fxspark.schemas import DEFAULT_ACTIVITY_AS_OF

HISTORY_LIMIT = 100

REQUEST_COLUMNS = ("id", "timestamp", "request_type", "status", "error_message")
RESPONSE_COLUMNS = ("id", "request_id", "currency_code", "rate", "timestamp")


def _rates(responses: DataFrame) -> DataFrame:
    """Rate rows with names that cannot clash with the request log's."""
    return responses.select(
        F.col("id").alias("res_id"),
        F.col("request_id").alias("res_request_id"),
        F.col("currency_code"),
        F.col("rate"),
        F.col("timestamp").alias("rate_timestamp"),
    )


def request_rate_pairs(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each request row with each of its rate rows; NULL rate fields when it has none."""
    rates = _rates(responses)
    return requests.join(rates, requests["id"] == rates["res_request_id"], "left")


def successful_rates(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Rate rows whose request row has status exactly ``success``.

    Columns: res_id, currency_code, rate, rate_timestamp.
    """
    ok = requests.where(F.col("status") == "success").select(F.col("id").alias("ok_id"))
    rates = _rates(responses)
    return rates.join(ok, rates["res_request_id"] == ok["ok_id"], "inner").select(
        "res_id", "currency_code", "rate", "rate_timestamp"
    )


def _rate_piece() -> Column:
    """``'EUR: 0.92000000'``; NULL when the code or the rate is NULL."""
    return F.concat(F.col("currency_code"), F.lit(": "), rate_text(F.col("rate")))


def _rates_text() -> Column:
    """Rate pieces of a group joined by ', ' in rate-id order (equal ids by text); NULL when none."""
    return F.expr("listagg(_piece, ', ') WITHIN GROUP (ORDER BY res_id, _piece)")


# --------------------------------------------------------------------------- listings


def request_history(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Every request with each rate stored for it, newest first."""
    return (
        request_rate_pairs(requests, responses)
        .select(
            F.col("id").alias("request_id"),
            F.col("timestamp").alias("request_time"),
            "request_type",
            "status",
            "currency_code",
            "rate",
            "rate_timestamp",
        )
        .orderBy(F.col("request_time").desc_nulls_first(), F.col("currency_code").asc_nulls_last())
    )


def request_summary(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request, the number of rates and a readable list of them, newest first."""
    return (
        request_rate_pairs(requests, responses)
        .withColumn("_piece", _rate_piece())
        .groupBy("id", "timestamp", "status")
        .agg(F.count("res_id").alias("currency_count"), _rates_text().alias("currency_rates"))
        .select(
            F.col("id").alias("request_id"),
            F.col("timestamp").alias("request_time"),
            "status",
            "currency_count",
            "currency_rates",
        )
        .orderBy(F.col("request_time").desc_nulls_first())
    )


def currency_coverage(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request, how many currencies were collected and their sorted list.

    A request without rates lists ``[NULL]`` with count 0, as an array
    aggregate over the outer join's single NULL pair does.
    """
    code = F.col("currency_code")
    return (
        request_rate_pairs(requests, responses)
        .groupBy("id", "timestamp")
        .agg(
            F.count(code).alias("currencies_collected"),
            F.sort_array(F.collect_list(F.struct(code.isNull().alias("n"), code.alias("c")))).alias("_codes"),
        )
        .select(
            F.col("id").alias("request_id"),
            "timestamp",
            "currencies_collected",
            F.transform("_codes", lambda x: x["c"]).alias("currency_list"),
        )
        .orderBy(F.col("timestamp").desc_nulls_first())
    )


def recent_request_groups(requests: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """The newest ``limit`` distinct request rows, with how often each is stored.

    Each task first keeps only the rows with the ``limit`` newest (time, id) of every day, all copies included, so the
    grouping never shuffles the whole log.
    """
    newest = (F.col("timestamp").desc_nulls_first(), F.col("id").desc())
    rank = F.dense_rank().over(Window.partitionBy(F.to_date("timestamp")).orderBy(*newest))
    return (
        requests.withColumn("_rank", rank)
        .where(F.col("_rank") <= limit)
        .groupBy("id", "timestamp", "request_type", "status", "error_message")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .orderBy(*newest)
        .limit(limit)
    )


def recent_requests(requests: DataFrame, responses: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """The newest ``limit`` requests with type, error, rate count and rate list.

    The limit is applied to the request log first; only rates of those
    requests are then picked out of the rate table.  For a small ``limit`` Spark
    broadcasts the ids, so the rate table is filtered where it is read.
    """
    top = recent_request_groups(requests, limit)
    ids = top.select(F.col("id").alias("top_id")).distinct()
    rates = _rates(responses)
    picked = rates.join(ids, rates["res_request_id"] == ids["top_id"], "left_semi")
    # Each stored copy of a request row pairs with its rates again.
    copies = top.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return (
        copies.join(picked, copies["id"] == picked["res_request_id"], "left")
        .withColumn("_piece", _rate_piece())
        .groupBy("id", "timestamp", "request_type", "status", "error_message")
        .agg(F.count("res_id").alias("currency_count"), _rates_text().alias("currency_rates"))
        .select(
            F.col("id").alias("request_id"),
            F.col("timestamp").alias("request_time"),
            "request_type",
            "status",
            "error_message",
            "currency_count",
            "currency_rates",
        )
        .orderBy(F.col("request_time").desc_nulls_first(), F.col("request_id").desc())
    )


def recent_status_counts(requests: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Successes and errors among the newest ``limit`` requests; no row when there are none."""
    top = recent_request_groups(requests, limit)
    return (
        top.agg(
            F.count_if(F.col("status") == "success").alias("success_count"),
            F.count_if(F.col("status") == "error").alias("error_count"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def unfinished_requests(requests: DataFrame) -> DataFrame:
    """Attempts logged as started that never got an outcome, as after a crash.

    An attempt's outcome is any row under the id after its ``pending`` row whose status is not ``pending``.  One row per
    id, with the earliest time among its pending rows.
    """
    pending = F.col("status").eqNullSafe("pending")
    started = requests.where(pending).groupBy(F.col("id").alias("request_id")).agg(F.min("timestamp").alias("started_at"))
    settled = requests.where(~pending).select(F.try_subtract("id", F.lit(1)).alias("request_id"))
    return started.join(settled, "request_id", "left_anti")


def request_rates_brief_history(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Short listing: request, time, status, currency and rate, newest first."""
    return request_history(requests, responses).select(
        "request_id", "request_time", "status", "currency_code", "rate"
    )


def request_rates_brief_summary(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Short per-request rate count and rate text."""
    s = request_summary(requests, responses)
    return s.select(F.col("request_id").alias("id"), "currency_count", F.col("currency_rates").alias("rates"))


# --------------------------------------------------------------------------- rates


def rates_of_successful_requests(responses: DataFrame) -> DataFrame:
    """Rate rows already known to belong to one ``success`` request each, shaped as successful rates.

    Rates built from landed polls are such rows: each references the single
    outcome row of a successful poll, so joining them to the request log
    would keep every row once and add nothing but a shuffle.
    """
    return _rates(responses).select("res_id", "currency_code", "rate", "rate_timestamp")


def latest_rates(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The newest successful rate of each currency.

    Newest is the greatest rate timestamp, a NULL timestamp counting as
    greatest, ties to the greater rate id.  ``max_by`` is an aggregate, so
    each task folds its rows to one candidate per currency before the shuffle:
    a currency with most of the history costs no more than any other.
    """
    return latest_of_rates(successful_rates(requests, responses))


def latest_of_rates(ok: DataFrame) -> DataFrame:
    """``latest_rates`` over successful rates (see ``successful_rates``)."""
    ts = F.col("rate_timestamp")
    newest = F.struct(ts.isNull(), ts, F.col("res_id"))
    return (
        ok.groupBy("currency_code")
        .agg(F.max_by(F.struct("rate", "rate_timestamp"), newest).alias("p"))
        .select(
            "currency_code",
            F.col("p.rate").alias("rate"),
            F.col("p.rate_timestamp").alias("timestamp"),
            F.lit("success").alias("status"),
        )
        .orderBy(F.col("currency_code").asc_nulls_last())
    )


def currency_staleness(
    requests: DataFrame, responses: DataFrame, as_of: dt.datetime | str = DEFAULT_ACTIVITY_AS_OF
) -> DataFrame:
    """Per currency, its newest successful rate and how long before ``as_of`` it came, stalest first.

    ``stale_seconds`` is whole seconds from the rate's time to ``as_of``
    (negative for rates stamped after it, NULL for a rate without a time).
    A currency the feed stopped returning stands out at the top.
    """
    latest = latest_rates(requests, responses)
    micros = ntz_micros(ntz_literal(as_of)) - ntz_micros(F.col("timestamp"))
    return latest.select(
        "currency_code",
        F.col("rate").alias("last_rate"),
        F.col("timestamp").alias("last_time"),
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("stale_seconds"),
    ).orderBy(F.col("stale_seconds").desc_nulls_first(), F.col("currency_code").asc_nulls_last())


def daily_rate_trends(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per currency and day of the rate, mean, extremes and sample count."""
    return daily_trends_of_rates(successful_rates(requests, responses))


def daily_trends_of_rates(ok: DataFrame) -> DataFrame:
    """``daily_rate_trends`` over successful rates (see ``successful_rates``)."""
    return (
        ok.groupBy("currency_code", F.to_date("rate_timestamp").alias("date"))
        .agg(
            F.sum("rate").alias("_sum"),
            F.count("rate").alias("_n"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.count(F.lit(1)).alias("sample_count"),
        )
        .select(
            "currency_code",
            "date",
            exact_mean(F.col("_sum"), F.col("_n"), 12).cast("decimal(20,12)").alias("avg_rate"),
            "min_rate",
            "max_rate",
            "sample_count",
        )
        .orderBy(F.col("currency_code").asc_nulls_last(), F.col("date").desc_nulls_first())
    )


def _percentage_change(current: Column, previous: Column) -> tuple[Column, Column]:
    """Exact ``(current - previous) / previous``, and it as a percentage to 4 decimals."""
    ratio = F.when(previous != 0, (current - previous) / previous)
    pct = F.round(ratio * F.lit(100), 4).cast("decimal(38,4)")
    return ratio, pct


def _rate_change_rows(frame: DataFrame) -> DataFrame:
    ratio, pct = _percentage_change(F.col("current_rate"), F.col("previous_rate"))
    return (
        frame.withColumn("_ratio", ratio)
        .withColumn("percentage_change", pct)
        .orderBy(F.abs(F.col("_ratio")).desc_nulls_last(), F.col("currency_code").asc_nulls_last())
        .select("currency_code", "current_rate", "previous_rate", "percentage_change")
    )


def rate_change_literal(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The service's "current versus previous" report as its query computes it.

    Its "previous" rates are the latest rates less the alphabetically first
    currency, so each remaining currency is compared with itself.
    """
    latest = latest_rates(requests, responses)
    first_code = latest.agg(F.min("currency_code")).scalar()
    code = F.col("currency_code")
    keep = F.when(first_code.isNull(), F.lit(False)).when(code.isNull(), F.lit(True)).otherwise(code > first_code)
    rest = latest.where(keep).select(
        "currency_code", F.col("rate").alias("current_rate"), F.col("rate").alias("previous_rate")
    )
    return _rate_change_rows(rest)


def rate_change(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per currency, the latest successful rate against the one before it.

    ``row_number() <= 2`` lets Spark keep at most two rows per currency in
    each task before the shuffle (a window group limit), so the window sees
    two rows per currency, not the whole history.
    """
    ok = successful_rates(requests, responses)
    order = Window.partitionBy("currency_code").orderBy(
        F.col("rate_timestamp").desc_nulls_first(), F.col("res_id").desc()
    )
    top2 = ok.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= 2)
    pairs = (
        top2.groupBy("currency_code")
        .agg(
            F.max(F.when(F.col("_rn") == 1, F.col("rate"))).alias("current_rate"),
            F.max(F.when(F.col("_rn") == 2, F.col("rate"))).alias("previous_rate"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") == 2)
    )
    return _rate_change_rows(pairs)


DEFAULT_JUMP_PERCENT = 5


def rate_jumps(
    requests: DataFrame, responses: DataFrame, threshold_percent: float = DEFAULT_JUMP_PERCENT
) -> DataFrame:
    """Consecutive successful rates of a currency that move by more than ``threshold_percent``.

    Rates of a currency are taken in time order (a NULL time first, ties by
    rate id, then rate); each rate is compared with the one before it.  A
    pair is listed when the exact change exceeds the threshold in either
    direction, or when the earlier rate is 0, where no percentage exists.
    Such jumps are how a corrupted value (zero, negative, 99999999.99999999)
    or a feed switching sources shows.  The ordering never puts a whole
    currency in one task (see ``fxspark.plans.sequence``).
    """
    ok = successful_rates(requests, responses)
    seq = previous_rows(
        ok,
        keys=["currency_code"],
        order=["rate_timestamp", "res_id", "rate"],
        values=[],
        buckets=[F.floor(ntz_micros(F.col("rate_timestamp")) / F.lit(60_000_000)), F.when(F.col("rate_timestamp").isNull(), F.floor(F.col("res_id") / F.lit(100_000)))],
    ).where(F.col("prev_res_id").isNotNull())
    ratio, pct = _percentage_change(F.col("rate"), F.col("prev_rate"))
    limit = F.lit(threshold_percent).cast("decimal(20,6)") / F.lit(100)
    jumped = (F.col("prev_rate") == 0) | (F.abs(ratio) > limit)
    return (
        seq.where(jumped)
        .select(
            "currency_code",
            F.col("prev_rate_timestamp").alias("previous_time"),
            F.col("rate_timestamp").alias("current_time"),
            F.col("prev_rate").alias("previous_rate"),
            F.col("rate").alias("current_rate"),
            pct.alias("change_percent"),
        )
        .orderBy(F.col("currency_code").asc_nulls_last(), F.col("current_time").asc_nulls_first())
    )


def currency_stability(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per currency, count, mean, volatility and range, most stable first.

    Volatility is the sample standard deviation of the rate level.
    """
    return stability_of_rates(successful_rates(requests, responses))


def stability_of_rates(ok: DataFrame) -> DataFrame:
    """``currency_stability`` over successful rates (see ``successful_rates``)."""
    return (
        ok.groupBy("currency_code")
        .agg(
            F.count(F.lit(1)).alias("data_points"),
            F.sum("rate").alias("_sum"),
            F.count("rate").alias("_n"),
            F.stddev_samp(F.col("rate").cast("double")).alias("_sd"),
            F.min("rate").alias("_min"),
            F.max("rate").alias("_max"),
        )
        .select(
            "currency_code",
            "data_points",
            exact_mean(F.col("_sum"), F.col("_n"), 6).cast("decimal(15,6)").alias("average_rate"),
            F.round(F.col("_sd"), 6).alias("rate_volatility"),
            F.round(F.col("_min"), 6).cast("decimal(15,6)").alias("min_rate"),
            F.round(F.col("_max"), 6).cast("decimal(15,6)").alias("max_rate"),
        )
        .orderBy(F.col("rate_volatility").asc_nulls_last(), F.col("currency_code").asc_nulls_last())
    )


def service_statistics(requests: DataFrame, responses: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """The per-cycle statistics: latest rate of each currency with recent status counts."""
    counts = recent_status_counts(requests, limit)
    return latest_rates(requests, responses).select(
        "currency_code",
        "rate",
        "timestamp",
        counts.select("success_count").scalar().alias("success_count"),
        counts.select("error_count").scalar().alias("error_count"),
    )


# --------------------------------------------------------------------------- request outcomes


def _settled(requests: DataFrame) -> DataFrame:
    """Request rows other than ``pending`` ones; NULL and odd statuses stay."""
    return requests.where(~F.col("status").eqNullSafe("pending"))


def daily_success_rate(requests: DataFrame) -> DataFrame:
    """Per day: all request rows, successes, failures and the success percentage.

    Every attempt also logs a ``pending`` row, so a flawless day shows about 50%.
    """
    status = F.col("status")
    return (
        requests.groupBy(F.to_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.count_if(status == "success").alias("successful_requests"),
            F.count_if(status == "error").alias("failed_requests"),
        )
        .withColumn("success_rate_percent", percent_2dp(F.col("successful_requests"), F.col("total_requests")))
        .orderBy(F.col("date").desc_nulls_first())
    )


def daily_success_rate_settled(requests: DataFrame) -> DataFrame:
    """``daily_success_rate`` over settled rows only (no ``pending`` rows)."""
    return daily_success_rate(_settled(requests))


def hourly_distribution(requests: DataFrame) -> DataFrame:
    """Request rows, successes and errors per hour of day over all days."""
    status = F.col("status")
    return (
        requests.groupBy(F.hour("timestamp").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_if(status == "success").alias("successful_count"),
            F.count_if(status == "error").alias("error_count"),
        )
        .orderBy(F.col("hour_of_day").asc_nulls_last())
    )


def hourly_distribution_settled(requests: DataFrame) -> DataFrame:
    """``hourly_distribution`` over settled rows only (no ``pending`` rows)."""
    return hourly_distribution(_settled(requests))


PERIODS = (("Last 24 hours", dt.timedelta(hours=24)), ("Last 7 days", dt.timedelta(days=7)))


def recent_activity(requests: DataFrame, as_of: dt.datetime | str = DEFAULT_ACTIVITY_AS_OF) -> DataFrame:
    """Outcome counts and success rate for the trailing 24 hours and 7 days.

    Both periods come from one filtered scan and one global aggregate; rows
    after ``as_of`` count too, as the periods have no upper bound.  Always
    two rows.
    """
    at = as_datetime(as_of)
    ts = F.col("timestamp")
    status = F.col("status")
    widest = max(span for _, span in PERIODS)
    scan = requests.where(ts >= ntz_literal(at - widest))
    aggs = []
    for i, (_, span) in enumerate(PERIODS):
        inside = ts >= ntz_literal(at - span)
        aggs += [
            F.count_if(inside).alias(f"t{i}"),
            F.count_if(inside & (status == "success")).alias(f"s{i}"),
            F.count_if(inside & (status == "error")).alias(f"f{i}"),
        ]
    stacked = ", ".join(f"'{label}', t{i}, s{i}, f{i}" for i, (label, _) in enumerate(PERIODS))
    return (
        scan.agg(*aggs)
        .selectExpr(f"stack({len(PERIODS)}, {stacked}) AS (period, total_requests, successful, failed)")
        .withColumn("success_rate", percent_2dp(F.col("successful"), F.col("total_requests")))
    )


def recent_activity_settled(requests: DataFrame, as_of: dt.datetime | str = DEFAULT_ACTIVITY_AS_OF) -> DataFrame:
    """``recent_activity`` over settled rows only (no ``pending`` rows)."""
    return recent_activity(_settled(requests), as_of)
