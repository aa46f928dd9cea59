"""What unpaid debts in foreign currencies could lose in a day."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _scenarios(rates: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """One row: the USD ``value`` of each currency on the last date, and per past day what one unit of each would ``lose`` of it.

    A day counts if all currencies had a value on the day before.  The row grows with the calendar alone.
    """
    own = rates.where(F.col("quote_currency") == "USD")
    values = F.array(*[F.max(F.when(F.col("base_currency") == c, F.col("rate"))) for c in currencies])
    days = own.groupBy("date").agg(values.alias("value")).where(F.forall("value", lambda v: v.isNotNull()))
    before = days.select(F.date_add("date", 1).alias("date"), F.col("value").alias("before"))
    falls = days.join(before, "date").select("date", "value", F.zip_with("before", "value", lambda b, v: 1 - v / b).alias("fall"))
    past = falls.agg(F.max_by("value", "date").alias("value"), F.collect_list("fall").alias("falls")).where(F.size("falls") > 0)
    return past.select("value", F.transform("falls", lambda fall: F.zip_with(fall, "value", lambda f, v: f * v)).alias("lose"))


def currency_risk(debts: DataFrame, rates: DataFrame, currencies: Sequence[str], confidence: float = 0.99) -> DataFrame:
    """Per customer, the USD value of their debts and how much of it one day's rate moves could take.

    ``debts`` has ``customer_id, currency_code, amount``; ``rates`` are the daily rates of
    ``fxspark.plans.rate_history.daily_reference_rates``.  Every past day's moves are applied to today's debts.
    ``value_at_risk`` is the smallest of these losses that at least the share ``confidence`` of them don't exceed,
    ``worst_loss`` the greatest; gains are negative.  Without past moves there are no rows.  Debts without a customer,
    an amount or one of the ``currencies`` don't count.

    Debts are summed per customer and currency before any scenario is applied, so the history costs no shuffle.
    """
    known = debts.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull() & F.col("currency_code").isin(*currencies))
    sums = [F.sum(F.when(F.col("currency_code") == c, F.col("amount")).otherwise(0.0)) for c in currencies]
    owed = known.groupBy("customer_id").agg(F.array(*sums).alias("owed"))
    judged = owed.join(F.broadcast(_scenarios(rates, currencies)))
    losses = F.array_sort(F.transform("lose", lambda day: _dot(F.col("owed"), day)))
    place = F.greatest(F.lit(1), F.ceil(F.lit(Decimal(str(confidence))) * F.size("lose"))).cast("int")
    # The array of one element computes the sorted losses once for both figures.
    risk = F.transform(F.array(losses), lambda sorted_losses: F.struct(F.element_at(sorted_losses, place).alias("likely"), F.element_at(sorted_losses, -1).alias("worst")))[0]
    judged = judged.select("customer_id", _dot(F.col("owed"), F.col("value")).alias("exposure_usd"), risk.alias("risk"))
    return judged.select("customer_id", "exposure_usd", F.col("risk.likely").alias("value_at_risk"), F.col("risk.worst").alias("worst_loss"))
