"""From landed polls to the request log and the rate history.

A poll is one attempt of the feed's job.  These operators decode its reply,
apply the service's ordered failure rules, pick out the target-currency rates
as exact decimals, and derive the ids and times the stored rows take.

Every per-poll step is a narrow projection that runs where the poll was read.
Repeated landings of one attempt are identical rows; they are collapsed *after*
decoding, on the small decoded columns, so the shuffle carries a few hundred
bytes per landing instead of the raw reply, and the partial aggregate before the
shuffle folds a hot, often re-delivered attempt into one row per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.functions.payload import (
    edge_char,
    is_numeric_text,
    json_value,
    member,
    member_text,
    rate_as_written,
    raw_rate_map,
    variant_text,
    written_numbers,
)
from fxspark.functions.text import mask_api_key, text_or_none
from fxspark.functions.times import ntz_literal
from fxspark.schemas import (
    DEFAULT_AS_OF,
    KNOWN_TRANSPORT_ERRORS,
    POLLS_SCHEMA,
    RATE_ID_STRIDE,
    RATE_TYPE,
    REQUEST_TYPE,
)

Targets = Sequence[tuple[str, int]]

POLL_COLUMNS = [f.name for f in POLLS_SCHEMA.fields]

_TARGET_TYPE = "array<struct<currency_code:string,position:int>>"
_RATES_TYPE = "array<struct<position:int,currency_code:string,rate:decimal(16,8)>>"

# Messages the service logs, by failure.
MSG_NO_API_KEY = "API key is not configured"
MSG_TIMEOUT = "Request timeout"
MSG_CONNECTION = "Connection error"
MSG_UNAUTHORIZED = "Invalid API key"
MSG_FORBIDDEN = "API access forbidden"
MSG_RATE_LIMITED = "Rate limit exceeded"
MSG_SERVER_ERROR = "Internal server error"
MSG_NO_RESPONSE = "Unexpected error: no response"
MSG_BAD_JSON = "JSON decode error: invalid JSON body"
MSG_NOT_OBJECT = "Unexpected error: JSON body is not an object"
MSG_UNKNOWN_API_ERROR = "Unknown API error"
MSG_BAD_RATE = "Error processing API response: invalid rate value"
MSG_NO_TARGETS = "No target currencies found in API response"


# --------------------------------------------------------------------------- decoding


def with_reply(polls: DataFrame, replies_only: bool = False) -> DataFrame:
    """Add the decoded reply fields that the outcome rules need.

    Adds ``is_json``, ``is_object``, ``result``, ``error_type``,
    ``rates_state`` ('absent', 'null', 'object', 'other'), ``_error_type_null``
    (a JSON null ``error-type``, as opposed to the string ``"null"``) and
    ``_cr``, the ``conversion_rates`` member as a Variant.  The body is parsed
    once; members are found by key in the Variant, without building maps.
    With ``replies_only``, bodies are parsed only for polls without a
    transport error and with HTTP 200, the only ones whose outcome depends on
    the body; the fields are NULL for the rest.
    """
    body = F.col("body")
    parsed = json_value(body)
    if replies_only:
        replied = F.col("transport_error").isNull() & F.coalesce(F.col("http_status") == 200, F.lit(False))
        parsed = F.when(replied, parsed)
    staged = polls.withColumn("_v", parsed)
    # Members are read from the parsed value once, each defined on it alone;
    # the fields after them read those members.  No projection refers to the
    # parse through a chain of sibling columns, so merging projections never
    # copies the parse itself.
    v = F.col("_v")
    is_object = v.isNotNull() & (edge_char(body, True) == "{")
    staged = staged.select(
        *polls.columns,
        v.isNotNull().alias("is_json"),
        is_object.alias("is_object"),
        F.when(is_object, member(v, "result")).alias("_res"),
        F.when(is_object, member(v, "error-type")).alias("_et"),
        F.when(is_object, member(v, "conversion_rates")).alias("_cr"),
    )
    cr = F.col("_cr")
    state = F.when(
        F.col("is_object"),
        F.when(cr.isNull(), F.lit("absent"))
        .when(F.is_variant_null(cr), F.lit("null"))
        .when(F.try_variant_get(cr, "$", "struct<__object__:int>").isNotNull(), F.lit("object"))
        .otherwise(F.lit("other")),
    )
    return staged.withColumns(
        {
            "result": variant_text(F.col("_res")),
            "error_type": variant_text(F.col("_et")),
            "_error_type_null": F.is_variant_null(F.col("_et")),
            "rates_state": state,
        }
    ).drop("_res", "_et")


def with_payload(polls: DataFrame) -> DataFrame:
    """``with_reply`` plus ``rates``: the rate object as a map of value texts as written."""
    body = F.col("body")
    return with_reply(polls).withColumns(
        {
            "rates": F.when(F.col("rates_state") == "object", raw_rate_map(body, F.col("_cr"))),
            "result": member_text(body, "result", F.col("result")),
            "error_type": member_text(body, "error-type", F.col("error_type")),
        }
    ).drop("_cr")


def decode_payload(polls: DataFrame) -> DataFrame:
    """Each distinct poll's reply parsed into result, error type and rate map.

    Columns: poll_id, is_json, is_object, result, error_type, rates_state, rates.
    """
    distinct = polls.select("poll_id", "body").distinct()
    return with_payload(distinct).select(
        "poll_id", "is_json", "is_object", "result", "error_type", "rates_state", "rates"
    )


# --------------------------------------------------------------------------- outcome rules

_NUMERIC_VARIANT = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _value_is_numeric(value: Column, text: Column) -> Column:
    """A rate value counts as a number: a JSON number, or a string of one."""
    kind = F.schema_of_variant(value)
    return F.coalesce(
        kind.rlike(_NUMERIC_VARIANT) | ((kind == "STRING") & is_numeric_text(text)), F.lit(False)
    )


def _target_lookup(targets: Targets) -> Column:
    """Per target: code, position, whether the rate object has it, its text and numeric-ness.

    ``rounded`` marks numbers that the parser holds as binary fractions: those with an exponent or very many digits.
    """
    if not targets:
        return F.array().cast(
            "array<struct<currency_code:string,position:int,present:boolean,text:string,numeric:boolean,rounded:boolean>>"
        )
    items = []
    for code, pos in targets:
        path = "$['" + code.replace("\\", "\\\\").replace("'", "\\'") + "']"
        value = F.try_variant_get(F.col("_cr"), path, "variant")
        text = F.try_variant_get(value, "$", "string")
        items.append(
            F.struct(
                F.lit(code).alias("currency_code"),
                F.lit(int(pos)).alias("position"),
                value.isNotNull().alias("present"),
                text.alias("text"),
                _value_is_numeric(value, text).alias("numeric"),
                F.coalesce(F.schema_of_variant(value) == "DOUBLE", F.lit(False)).alias("rounded"),
            )
        )
    return F.array(*items)


def with_outcome(polls: DataFrame, targets: Targets) -> DataFrame:
    """Add ``status``, ``error_message``, the present targets and the missing ones.

    The rules apply in the service's order; the first that matches wins:
    transport failures, HTTP status, undecodable or non-object body, an API
    error result, unusable rate values, no target present; otherwise success.

    Adds ``present`` as ``array<struct<currency_code, position, text>>`` of the
    targets that are keys of the rate object, with their value text (empty
    unless the poll succeeded), and ``missing`` as ``array<struct<currency_code,
    position>>`` of targets absent from a reply that reports success.  A value
    is looked up by key in the parsed reply; a number's text there carries
    its exact value (``0.9100`` reads ``0.91``), so no digit is lost before
    rounding to 8 decimals.
    """
    decoded = with_reply(polls, replies_only=True)
    rate_object = F.when(F.col("rates_state") == "object", F.col("_cr"))
    keyed = decoded.withColumn("_cr", rate_object).withColumn("_t", _target_lookup(targets)).drop("_cr")
    # Such numbers are taken as written, from a scan of the body that other replies never need.
    numbers = F.when(F.exists("_t", lambda x: x["rounded"]), written_numbers(F.col("body")))
    keyed = keyed.withColumn("_numbers", numbers)

    def exact(x: Column) -> Column:
        written = F.when(x["rounded"], rate_as_written(F.col("_numbers"), x["currency_code"]))
        return x.withField("text", F.coalesce(written, x["text"]))

    split = keyed.withColumns(
        {
            "_present": F.transform(F.filter("_t", lambda x: x["present"]), exact),
            "_absent": F.filter("_t", lambda x: ~x["present"]),
        }
    ).drop("_t", "_numbers")

    te = F.col("transport_error")
    hs = F.col("http_status")
    detail = text_or_none(mask_api_key(F.col("error_detail")))
    api_error = (
        F.when(F.col("error_type").isNull(), F.lit(MSG_UNKNOWN_API_ERROR))
        .when(F.col("_error_type_null"), F.lit("None"))
        .otherwise(member_text(F.col("body"), "error-type", F.col("error_type")))
    )
    bad_rate = F.col("rates_state").isin("null", "other") | F.exists(
        F.col("_present"), lambda x: ~x["numeric"]
    )
    message = (
        F.when(te == "no_api_key", F.lit(MSG_NO_API_KEY))
        .when(te == "timeout", F.lit(MSG_TIMEOUT))
        .when(te == "connection", F.lit(MSG_CONNECTION))
        .when(te == "unexpected", F.concat(F.lit("Unexpected error: "), detail))
        .when(te.isNotNull(), F.concat(F.lit("Request error: "), detail))
        .when(hs == 401, F.lit(MSG_UNAUTHORIZED))
        .when(hs == 403, F.lit(MSG_FORBIDDEN))
        .when(hs == 429, F.lit(MSG_RATE_LIMITED))
        .when(hs == 500, F.lit(MSG_SERVER_ERROR))
        .when(hs.isNull(), F.lit(MSG_NO_RESPONSE))
        .when(
            hs != 200,
            F.concat(F.lit("HTTP "), hs.cast("string"), F.lit(": "), text_or_none(F.col("http_reason"))),
        )
        .when(~F.col("is_json"), F.lit(MSG_BAD_JSON))
        .when(~F.col("is_object"), F.lit(MSG_NOT_OBJECT))
        .when(~F.coalesce(F.col("result") == "success", F.lit(False)), F.concat(F.lit("API Error: "), api_error))
        .when(bad_rate, F.lit(MSG_BAD_RATE))
        .when(F.size(F.col("_present")) == 0, F.lit(MSG_NO_TARGETS))
    )
    considered = (
        te.isNull()
        & F.coalesce(hs == 200, F.lit(False))
        & F.col("is_object")
        & F.coalesce(F.col("result") == "success", F.lit(False))
        & F.col("rates_state").isin("object", "absent")
    )
    classified = split.withColumns({"error_message": message, "_considered": considered})
    ok = F.col("error_message").isNull()
    no_present = F.array().cast("array<struct<currency_code:string,position:int,text:string>>")
    present = F.transform(
        "_present",
        lambda x: F.struct(
            x["currency_code"].alias("currency_code"), x["position"].alias("position"), x["text"].alias("text")
        ),
    )
    missing = F.transform(
        "_absent",
        lambda x: F.struct(x["currency_code"].alias("currency_code"), x["position"].alias("position")),
    )
    return classified.withColumns(
        {
            "status": F.when(ok, F.lit("success")).otherwise(F.lit("error")),
            "present": F.when(ok, present).otherwise(no_present),
            "missing": F.when(F.col("_considered"), missing).otherwise(F.array().cast(_TARGET_TYPE)),
        }
    ).drop("_present", "_absent", "_considered")


def typed_rates(present: Column) -> Column:
    """Present targets' value texts as ``decimal(16,8)``, rounded half away from zero.

    A value whose rounded magnitude reaches 10^8 does not fit and is NULL.
    """
    return F.transform(
        present,
        lambda x: F.struct(
            x["position"].alias("position"),
            x["currency_code"].alias("currency_code"),
            x["text"].try_cast(RATE_TYPE).alias("rate"),
        ),
    )


def classify_outcome(polls: DataFrame, targets: Targets) -> DataFrame:
    """Each distinct poll's outcome status and the message the service would log."""
    return (
        with_outcome(polls, targets)
        .select("poll_id", "status", "error_message")
        .distinct()
    )


def poll_outcomes(polls: DataFrame, targets: Targets, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct poll with its outcome, rates, missing targets, ids and times.

    Columns: poll_id, started_at, finished_at, status, error_message, rates,
    missing, problems (see ``validate_polls``), landings, pending_id, outcome_id, first_rate_id, pending_time,
    outcome_time.

    Landings are collapsed per ``poll_id`` on the compact decoded columns; the
    aggregate's map side folds repeated landings of a hot poll before the
    shuffle.  The outcome is carried as an aggregate value, not a grouping
    key, so later filters on it stay above the aggregate and never copy the
    decoding expressions into a filter below it.  Copies of a poll decode
    alike, so ``max`` picks that one outcome; unlike ``first`` it is
    deterministic, which lets Spark reuse the shuffle when a query reads the
    outcomes more than once.
    """
    decided = (
        with_outcome(polls, targets)
        .withColumn("problems", poll_problems())
        .groupBy("poll_id")
        .agg(
            F.max(
                F.struct("started_at", "finished_at", "status", "error_message", "present", "missing", "problems")
            ).alias("o"),
            F.count(F.lit(1)).alias("landings"),
        )
        .select("poll_id", "o.*", "landings")
    )
    typed = decided.withColumn("rates", typed_rates(F.col("present"))).drop("present")
    return with_ids(typed, as_of)


def landing_outcomes(polls: DataFrame, targets: Targets, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """``poll_outcomes`` without collapsing repeated landings: one row per landed record.

    For stateful stream aggregations, where collapsing landings would keep a
    state row per poll; copies of a poll give identical rows, so idempotent
    consumers (``max_by``) need no state for them.  Without the per-poll
    aggregate there is no barrier between the decoding projections and their
    consumer, so consumers should read the rate rows (``responses_from_outcomes``),
    whose message and status keep each decoded field shared; reading only the
    ``missing`` list this way lets the optimizer inline the parse many times.
    """
    decided = with_outcome(polls, targets).select(
        "poll_id", "started_at", "finished_at", "status", "error_message", "present", "missing"
    )
    typed = decided.withColumn("rates", typed_rates(F.col("present"))).drop("present")
    return with_ids(typed, as_of)


# --------------------------------------------------------------------------- ids and times


def with_ids(polls: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Add request ids and row times derived from the poll.

    Keys come from ``poll_id`` so a replay of the same poll gets the same ids
    wherever and whenever it runs: the pending row is ``2 * poll_id + 1``, the
    outcome row ``2 * poll_id + 2``, and a rate ``6 * poll_id + position``.
    Missing times take ``as_of``, the run's moment.
    """
    run_at = ntz_literal(as_of)
    pid = F.col("poll_id")
    return polls.withColumns(
        {
            "pending_id": pid * 2 + 1,
            "outcome_id": pid * 2 + 2,
            "first_rate_id": pid * RATE_ID_STRIDE + 1,
            "pending_time": F.coalesce(F.col("started_at"), run_at),
            "outcome_time": F.coalesce(F.col("finished_at"), run_at),
        }
    )


def assign_ids(polls: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Each distinct poll's two request ids, first rate id and row times."""
    distinct = polls.select("poll_id", "started_at", "finished_at").distinct()
    return with_ids(distinct, as_of).select(
        "poll_id", "pending_id", "outcome_id", "first_rate_id", "pending_time", "outcome_time"
    )


# --------------------------------------------------------------------------- stored rows


def extract_rates(outcomes: DataFrame) -> DataFrame:
    """Target-currency rates of each successful poll (from ``poll_outcomes``).

    Columns: poll_id, currency_code, position, rate (NULL when too large).
    """
    kept = F.when(F.col("status") == "success", F.col("rates")).otherwise(F.array().cast(_RATES_TYPE))
    return _generated(outcomes.select("poll_id", F.inline_outer(kept))).select(
        "poll_id", "currency_code", "position", "rate"
    )


def missing_currencies(outcomes: DataFrame) -> DataFrame:
    """Targets absent from each reply that reports success (from ``poll_outcomes``)."""
    return _generated(outcomes.select("poll_id", F.inline_outer("missing"))).select(
        "poll_id", "currency_code", "position"
    )


def _generated(rows: DataFrame) -> DataFrame:
    """Rows an outer ``inline`` produced from a non-empty list.

    A plain ``inline`` makes Spark infer ``size(list) > 0`` and push it below
    every projection to the scan, copying the whole decoding into that filter;
    a filter on the generated ``position`` (never NULL for a real element)
    cannot move below the generator.
    """
    return rows.where(F.col("position").isNotNull())


def requests_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """Request-log rows: a pending row and an outcome row per poll, without a shuffle."""
    pending = F.struct(
        F.col("pending_id").alias("id"),
        F.col("pending_time").alias("timestamp"),
        F.lit(REQUEST_TYPE).alias("request_type"),
        F.lit("pending").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
    )
    outcome = F.struct(
        F.col("outcome_id").alias("id"),
        F.col("outcome_time").alias("timestamp"),
        F.lit(REQUEST_TYPE).alias("request_type"),
        F.col("status").alias("status"),
        F.col("error_message").alias("error_message"),
    )
    return outcomes.select(F.inline(F.array(pending, outcome)))


def responses_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """Rate rows of successful polls, all of a poll's rates or none.

    A poll one of whose rates does not fit ``decimal(16,8)`` stores no rate
    and keeps its ``success`` status, as a rolled-back insert would.  Rows
    come from a generator over each poll's own rates, with no filter that the
    optimizer could push into the decoding below it.
    """
    storable = (F.col("status") == "success") & F.forall("rates", lambda r: r["rate"].isNotNull())
    kept = F.when(storable, F.col("rates")).otherwise(F.array().cast(_RATES_TYPE))
    return _generated(outcomes.select("poll_id", "outcome_id", "outcome_time", F.inline_outer(kept))).select(
        (F.col("poll_id") * RATE_ID_STRIDE + F.col("position")).alias("id"),
        F.col("outcome_id").alias("request_id"),
        "currency_code",
        "rate",
        F.col("outcome_time").alias("timestamp"),
    )


def build_requests(polls: DataFrame, targets: Targets, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Request-log rows for landed polls (two per distinct poll)."""
    return requests_from_outcomes(poll_outcomes(polls, targets, as_of))


def build_responses(polls: DataFrame, targets: Targets, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Rate rows for landed polls (up to one per target per successful poll)."""
    return responses_from_outcomes(poll_outcomes(polls, targets, as_of))


# --------------------------------------------------------------------------- landing hygiene


def dedupe_polls(polls: DataFrame) -> DataFrame:
    """One row per distinct poll with the number of times it landed.

    Copies of a poll are equal in every column, so grouping on all of them is
    grouping on ``poll_id``; the count is a fixed-width buffer, so Spark uses
    a hash aggregate whose map-side half folds a hot poll before the shuffle.
    """
    return polls.groupBy(*POLL_COLUMNS).agg(F.count(F.lit(1)).alias("landings"))


def poll_problems() -> Column:
    """Array of problem names of a landed poll's timing and reply fields."""
    started = F.col("started_at")
    finished = F.col("finished_at")
    te = F.col("transport_error")
    hs = F.col("http_status")
    checks = [
        F.when(started.isNull(), F.lit("missing_started_at")),
        F.when(finished.isNull(), F.lit("missing_finished_at")),
        F.when(finished < started, F.lit("finished_before_started")),
        F.when(te.isNotNull() & ~te.isin(*KNOWN_TRANSPORT_ERRORS), F.lit("unknown_transport_error")),
        F.when(te.isNull() & hs.isNull(), F.lit("no_reply")),
        F.when(te.isNotNull() & hs.isNotNull(), F.lit("conflicting_reply")),
    ]
    return F.filter(F.array(*checks), lambda p: p.isNotNull())


def validate_polls(polls: DataFrame) -> DataFrame:
    """Quarantine list: ``(poll_id, problem)`` for polls whose fields cannot be trusted."""
    return (
        polls.select("poll_id", F.explode(poll_problems()).alias("problem"))
        .distinct()
    )


def quarantined(outcomes: DataFrame) -> DataFrame:
    """``validate_polls`` from the problems that ``poll_outcomes`` carries along."""
    return outcomes.select("poll_id", F.explode("problems").alias("problem"))


def feed_health(polls: DataFrame, targets: Targets) -> DataFrame:
    """Whether the newest landed poll gave usable rates, with its time and error.

    The newest poll has the greatest ``finished_at`` (a missing time counts
    only when all are missing), ties to the greater ``poll_id``.  A global
    ``max_by`` keeps one candidate landing per task before the single final
    merge, and only the chosen landing's reply is decoded.
    """
    newest_key = F.struct(F.col("finished_at").isNotNull(), F.col("finished_at"), F.col("poll_id"))
    newest = polls.agg(F.max_by(F.struct(*POLL_COLUMNS), newest_key).alias("p")).where(
        F.col("p").isNotNull()
    ).select("p.*")
    classified = with_outcome(newest, targets)
    return classified.select(
        (F.col("status") == "success").alias("healthy"),
        "poll_id",
        "finished_at",
        "status",
        "error_message",
    )
