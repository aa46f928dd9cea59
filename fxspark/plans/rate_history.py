"""The rate history in use: payments valued at the rate of their moment, and periods of unchanged rate.

A handful of currencies hold the whole history, so nothing here is ordered per currency in one task; see
``fxspark.plans.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.times import minute_of
from fxspark.operators.polls import responses_from_outcomes
from fxspark.plans.analytics import successful_rates
from fxspark.plans.sequence import carry_forward, previous_rows


def best_rates(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The rate that counts at each moment: ``currency_code, rate_time, rate``.

    Successful rates above 0 with a time count; of several at one moment, the one with the greatest id, then the greatest.
    """
    usable = successful_rates(requests, responses).where("rate > 0 AND rate_timestamp IS NOT NULL AND currency_code IS NOT NULL")
    best = usable.groupBy("currency_code", F.col("rate_timestamp").alias("rate_time")).agg(F.max(F.struct("res_id", "rate")).alias("best"))
    return best.select("currency_code", "rate_time", F.col("best.rate").alias("rate"))


def payments_in_usd(payments: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each payment with its value in USD at the newest successful rate that was not later than the payment.

    ``payments`` has ``payment_id, paid_at, currency_code, amount``.  Adds ``rate`` (units per USD), ``rate_time`` and
    ``usd_amount``, NULL where the currency had no rate yet.  See ``best_rates`` for the rates that count.

    Only the distinct moments of each currency are matched with rates, so millions of payments booked at one moment cost
    the match one row.
    """
    best = best_rates(requests, responses)
    quotes = best.select("currency_code", F.col("rate_time").alias("at"), F.lit(False).alias("is_payment"), F.struct("rate", "rate_time").alias("quote"))

    complete = F.col("currency_code").isNotNull() & F.col("paid_at").isNotNull()
    dated = payments.where(complete)
    moments = dated.select("currency_code", F.col("paid_at").alias("at"), F.lit(True).alias("is_payment")).distinct()
    moments = moments.withColumn("quote", F.lit(None).cast(quotes.schema["quote"].dataType))
    known = carry_forward(quotes.unionByName(moments), ["currency_code"], ["at", "is_payment"], "quote", minute_of(F.col("at")))
    known = known.where("is_payment").select("currency_code", F.col("at").alias("paid_at"), F.col("last_quote.rate").alias("rate"), F.col("last_quote.rate_time").alias("rate_time"))

    # Payments without a currency or time stay out of the join, where they would all meet in one task.
    undated = payments.where(~complete).withColumns({"rate": F.lit(None).cast("decimal(16,8)"), "rate_time": F.lit(None).cast("timestamp_ntz")})
    valued = dated.join(known, ["currency_code", "paid_at"], "left").unionByName(undated)
    columns = ["payment_id", "paid_at", "currency_code", "amount", "rate", "rate_time"]
    return valued.select(*columns, (F.col("amount") / F.col("rate").cast("double")).alias("usd_amount"))


def _observations(requests: DataFrame, responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every rate of the stored history and of new polls that has a currency and a moment ``at``."""
    old = successful_rates(requests, responses).select("currency_code", "rate", F.col("rate_timestamp").alias("at"))
    new = responses_from_outcomes(outcomes).select("currency_code", "rate", F.col("timestamp").alias("at"))
    return old.unionByName(new).where("currency_code IS NOT NULL AND rate IS NOT NULL AND at IS NOT NULL")


def rate_periods(requests: DataFrame, responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per stretch of time in which a currency's rate did not change, over the stored history and new polls.

    ``outcomes`` are those of ``fxspark.operators.polls.poll_outcomes``.  A period lasts from its first observation,
    ``valid_from``, to the first observation of the next rate, ``valid_to``, NULL for the last one; a pause in the feed does not end it.
    ``observations`` counts its distinct moments.  Of several rates at one moment the greatest counts.
    """
    seen = _observations(requests, responses, outcomes)
    seen = seen.groupBy("currency_code", "at").agg(F.max("rate").alias("rate"))

    changes = previous_rows(seen, ["currency_code"], ["at"], ["rate"], [minute_of(F.col("at"))])
    started = F.when(~F.col("rate").eqNullSafe(F.col("prev_rate")), F.col("at"))
    runs = carry_forward(changes.select("currency_code", "at", "rate", started.alias("start")), ["currency_code"], ["at"], "start", minute_of(F.col("at")))
    periods = runs.groupBy("currency_code", F.col("last_start").alias("valid_from")).agg(F.max("rate").alias("rate"), F.count("*").alias("observations"))

    following = previous_rows(periods, ["currency_code"], ["valid_from"], [], [minute_of(F.col("valid_from"))])
    ends = following.where(F.col("prev_valid_from").isNotNull()).select("currency_code", F.col("prev_valid_from").alias("valid_from"), F.col("valid_from").alias("valid_to"))
    return periods.join(ends, ["currency_code", "valid_from"], "left").select("currency_code", "rate", "valid_from", "valid_to", "observations")


def daily_reference_rates(requests: DataFrame, responses: DataFrame, outcomes: DataFrame, currencies: list[str]) -> DataFrame:
    """One closing rate per calendar date and ordered pair of different currencies, USD included, without gaps.

    A currency closes at its latest rate of the date, or else of the nearest earlier date that has one; of several at one
    moment the greatest counts.  Rates up to 0 and the greatest that the column can hold don't count.  ``observed_on`` is the
    earlier date of the rates used.  Windows run over one row per currency and date, which the calendar bounds.
    """
    usable = _observations(requests, responses, outcomes).where(F.col("currency_code").isin(currencies) & (F.col("currency_code") != "USD"))
    usable = usable.where("rate > 0 AND rate < 99999999.99999999").withColumn("date", F.to_date("at"))
    closing = usable.groupBy("currency_code", "date").agg(F.max(F.struct("at", "rate")).alias("last"))
    last_day = closing.agg(F.max("date").alias("last_day"))
    following = F.lead("date").over(Window.partitionBy("currency_code").orderBy("date"))
    until = F.coalesce(F.date_sub("following", 1), "last_day")
    days = closing.withColumn("following", following).join(F.broadcast(last_day)).select(
        F.explode(F.sequence("date", until)).alias("date"), "currency_code", F.col("last.rate").cast("double").alias("rate"), F.col("date").alias("seen_on"))
    dollars = days.select("date").distinct().select("date", F.lit("USD").alias("currency_code"), F.lit(1.0).alias("rate"), F.lit(None).cast("date").alias("seen_on"))
    rates = days.unionByName(dollars)
    base = rates.select("date", F.col("currency_code").alias("base_currency"), F.col("rate").alias("base_rate"), F.col("seen_on").alias("base_seen"))
    pairs = base.join(rates.withColumnRenamed("currency_code", "quote_currency"), "date").where("base_currency <> quote_currency")
    return pairs.select("date", "base_currency", "quote_currency", (F.col("rate") / F.col("base_rate")).alias("rate"), F.least("base_seen", "seen_on").alias("observed_on"))
