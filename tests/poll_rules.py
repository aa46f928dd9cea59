"""A plain-Python statement of the poll rules, used to check the Spark operators.

It parses each reply with the standard ``json`` module in strict mode (no
repeated keys, no NaN) and applies the outcome rules one poll at a time.
"""

from __future__ import annotations

import decimal
import json
import re

TARGETS = [("EUR", 1), ("GBP", 2), ("JPY", 3), ("RUB", 4), ("CAD", 5), ("AUD", 6)]
NUMERIC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
KNOWN = {"no_api_key", "timeout", "connection", "request", "unexpected"}


class Num(str):
    """A JSON number, kept as written."""


class Invalid(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _constant(_name):
    raise Invalid("constant")


def parse(body):
    if body is None:
        raise Invalid("null body")
    try:
        return json.loads(body, object_pairs_hook=_pairs, parse_float=Num, parse_int=Num, parse_constant=_constant)
    except (ValueError, Invalid) as e:
        raise Invalid(str(e)) from e


def _plain(value):
    if isinstance(value, Num):
        return float(value) if any(c in value for c in ".eE") else int(value)
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def text(value):
    """Text of a JSON value: strings bare, numbers as written, others as JSON."""
    if value is None:
        return "null"
    if isinstance(value, str):
        return str(value)
    return json.dumps(_plain(value), separators=(",", ":"))


def decode(body):
    try:
        data = parse(body)
    except Invalid:
        return dict(is_json=False, is_object=False, result=None, error_type=None, rates_state=None, rates=None,
                    et_null=False, data=None)
    if not isinstance(data, dict):
        return dict(is_json=True, is_object=False, result=None, error_type=None, rates_state=None, rates=None,
                    et_null=False, data=data)
    result = text(data["result"]) if "result" in data else None
    error_type = text(data["error-type"]) if "error-type" in data else None
    if "conversion_rates" not in data:
        state = "absent"
    elif data["conversion_rates"] is None:
        state = "null"
    elif isinstance(data["conversion_rates"], dict):
        state = "object"
    else:
        state = "other"
    rates = None
    if state == "object":
        rates = {k: (None if v is None else text(v)) for k, v in data["conversion_rates"].items()}
    return dict(is_json=True, is_object=True, result=result, error_type=error_type, rates_state=state, rates=rates,
                et_null="error-type" in data and data["error-type"] is None, data=data)


def _numeric(value):
    if isinstance(value, Num):
        return True
    if isinstance(value, str):
        return NUMERIC.fullmatch(value) is not None
    return False


def mask(detail):
    if detail is None:
        return "None"
    return re.sub(r"[^/]*/latest/", "***/latest/", detail)


def classify(poll, targets=TARGETS):
    """(status, error_message, present [(code, pos, value)], missing [(code, pos)])."""
    te, hs = poll["transport_error"], poll["http_status"]
    d = decode(poll["body"])
    present, missing = [], []
    rates_obj = d["data"].get("conversion_rates") if d["rates_state"] == "object" else None
    if d["is_object"] and te is None and hs == 200 and d["result"] == "success" and d["rates_state"] in ("object", "absent"):
        missing = [(c, p) for c, p in targets if rates_obj is None or c not in rates_obj]
    if te == "no_api_key":
        msg = "API key is not configured"
    elif te == "timeout":
        msg = "Request timeout"
    elif te == "connection":
        msg = "Connection error"
    elif te == "unexpected":
        msg = "Unexpected error: " + mask(poll["error_detail"])
    elif te is not None:
        msg = "Request error: " + mask(poll["error_detail"])
    elif hs in (401, 403, 429, 500):
        msg = {401: "Invalid API key", 403: "API access forbidden", 429: "Rate limit exceeded",
               500: "Internal server error"}[hs]
    elif hs is None:
        msg = "Unexpected error: no response"
    elif hs != 200:
        reason = poll["http_reason"]
        msg = f"HTTP {hs}: {'None' if reason is None else reason}"
    elif not d["is_json"]:
        msg = "JSON decode error: invalid JSON body"
    elif not d["is_object"]:
        msg = "Unexpected error: JSON body is not an object"
    elif d["result"] != "success":
        if d["error_type"] is None:
            msg = "API Error: Unknown API error"
        elif d["et_null"]:
            msg = "API Error: None"
        else:
            msg = "API Error: " + d["error_type"]
    else:
        found = [(c, p, rates_obj[c]) for c, p in targets if rates_obj is not None and c in rates_obj]
        if d["rates_state"] in ("null", "other") or any(not _numeric(v) for _, _, v in found):
            msg = "Error processing API response: invalid rate value"
        elif not found:
            msg = "No target currencies found in API response"
        else:
            msg = None
            present = found
    status = "success" if msg is None else "error"
    return status, msg, present, missing


def exact_rate(value):
    """Exact decimal of a rate value at 8 decimals, half away from zero; None when too large."""
    try:
        q = decimal.Decimal(str(value)).quantize(decimal.Decimal("1e-8"), rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None
    return q if abs(q) < decimal.Decimal(100_000_000) else None
