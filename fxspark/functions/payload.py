"""Decoding of landed API reply bodies.

A reply body is JSON text such as::

    {"result": "success", "conversion_rates": {"USD": 1, "EUR": 0.9100}}

Validity and structure come from Spark's Variant parser (``try_parse_json``),
which rejects truncation, single quotes, bare ``NaN`` and repeated keys.  The
rate map keeps each value's text exactly as written (``0.9100`` stays
``0.9100``, ``8.8e-01`` stays ``8.8e-01``), which no JSON reader in Spark
does, so its entries are read with a tokenising regular expression over the
raw object text.  For a body with nested values or escaped member names the
numbers come from a scan of all its tokens, other values from the Variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_WS = " \t\n\r"
_WS = "[ \\t\\n\\r]*"

# The member name as it appears in the body (a regular expression).
_RATES_NAME = '"conversion_rates"'

_STRING = '"[^"\\\\]*(?:\\\\.[^"\\\\]*)*"'

# Raw text of a flat "conversion_rates" object: no nested objects or arrays.  Marks inside strings don't count.
_PLAIN = '[^{}\\[\\]"]*+'
_RATES_OBJECT = '"conversion_rates"' + _WS + ":" + _WS + "(\\{" + _PLAIN + "(?:" + _STRING + _PLAIN + ")*+\\})"

# One member of a flat object: group 1 the key text, group 2 the value text.
_PAIR = '"([^"\\\\]*(?:\\\\.[^"\\\\]*)*)"' + _WS + ":" + _WS + "(" + _STRING + "|[^,}" + "\\s" + "]+)"

# A JSON number, or the text of a signed decimal or exponent number.
NUMERIC_TEXT = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

# Any token of JSON text: a string, a mark, or a number or word.
_TOKEN = _STRING + "|[{}\\[\\]:,]|[^{}\\[\\]:,\"\\s]+"

RATES_STATES = ("absent", "null", "object", "other")


def edge_char(body: Column, first: bool) -> Column:
    """First (or last) character of the body outside JSON whitespace.

    Most bodies neither start nor end with whitespace, so the character at
    the edge is read directly and the body is trimmed only when it is blank.
    """
    ws = F.lit(_JSON_WS)
    pos = 1 if first else -1
    raw = F.substring(body, pos, 1)
    trimmed = F.ltrim(body, ws) if first else F.rtrim(body, ws)
    return F.when(raw.isin(*_JSON_WS), F.substring(trimmed, pos, 1)).otherwise(raw)


def json_value(body: Column) -> Column:
    """The body parsed as a Variant, or NULL when it is not well-formed JSON.

    ``try_parse_json`` ignores text after the first value.  The body is therefore parsed as the first element of an
    array whose second and last element is a hash of the body: text that closes the array early, or adds elements,
    leaves another second element or a third one.
    """
    seal = F.xxhash64(body).cast("string")
    sealed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), seal, F.lit('"]')))

    def first(array: Column) -> Column:
        whole = (F.try_variant_get(array, "$[1]", "string") == seal) & F.try_variant_get(array, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(array, "$[0]", "variant"))

    return F.element_at(F.transform(F.array(sealed), first), 1)


def member(v: Column, name: str) -> Column:
    """A top-level member of a JSON object as a Variant; NULL when absent."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def variant_text(x: Column) -> Column:
    """A JSON value as text: strings without quotes, others as JSON, null as 'null'."""
    return F.when(F.is_variant_null(x), F.lit("null")).otherwise(F.try_variant_get(x, "$", "string"))


def _variant_value_text(x: Column) -> Column:
    """A rate-map value as text; JSON null becomes NULL."""
    return F.when(~F.is_variant_null(x), F.try_variant_get(x, "$", "string"))


def _unescape(quoted_inner: Column) -> Column:
    """Decode JSON string escapes of text taken from between two quotes."""
    decoded = F.try_variant_get(F.try_parse_json(F.concat(F.lit('"'), quoted_inner, F.lit('"'))), "$", "string")
    return F.when(F.instr(quoted_inner, "\\") > 0, decoded).otherwise(quoted_inner)


def written_numbers(body: Column) -> Column:
    """Numbers as written among the members of a JSON object and of its ``conversion_rates``.

    An array of (rate, name, text); ``rate`` marks members of ``conversion_rates``.
    """
    start = F.struct(
        F.lit(0).alias("depth"),
        F.lit(False).alias("inside"),
        F.lit("").alias("before"),
        F.lit("").alias("name"),
        F.array().cast("array<struct<rate:boolean,name:string,text:string>>").alias("found"),
    )

    def step(at: Column, token: Column) -> Column:
        depth, before, name = at["depth"], at["before"], at["name"]
        opens, closes, value = token.isin("{", "["), token.isin("}", "]"), before == ":"
        number = value & token.rlike("^[-0-9]") & ((depth == 1) | (at["inside"] & (depth == 2)))
        entry = F.struct((depth == 2).alias("rate"), name.alias("name"), token.alias("text"))
        return F.struct(
            (depth + F.when(opens, 1).when(closes, -1).otherwise(0)).alias("depth"),
            F.when(opens & (depth == 1), value & (token == "{") & (name == "conversion_rates"))
            .when(closes & (depth == 2), False)
            .otherwise(at["inside"])
            .alias("inside"),
            token.alias("before"),
            F.when(token == ":", _unescape(before.substr(F.lit(2), F.length(before) - 2))).otherwise(name).alias("name"),
            F.when(number, F.concat(at["found"], F.array(entry))).otherwise(at["found"]).alias("found"),
        )

    return F.aggregate(F.regexp_extract_all(body, F.lit(_TOKEN), F.lit(0)), start, step, lambda at: at["found"])


def _written(numbers: Column, rate: bool, name: Column) -> Column:
    """The text of one of ``written_numbers``, or NULL when that member is no number."""
    return F.get(F.filter(numbers, lambda n: (n["rate"] == F.lit(rate)) & (n["name"] == name)), F.lit(0))["text"]


def rate_as_written(numbers: Column, code: Column) -> Column:
    """The text of the rate of ``code`` among ``written_numbers``, or NULL when it is no number."""
    return _written(numbers, True, code)


def member_text(body: Column, name: str, text: Column) -> Column:
    """The top-level member ``name``, whose text is ``text``, with a number as written."""
    return F.when(text.rlike("^[-0-9]"), F.coalesce(_written(written_numbers(body), False, F.lit(name)), text)).otherwise(text)


def raw_rate_map(body: Column, rates_variant: Column) -> Column:
    """The ``conversion_rates`` object as ``map<string,string>`` of values as written.

    ``rates_variant`` is the same member read through the Variant.  Keys are
    decoded (``"\\u0045UR"`` is ``EUR``); string values lose their quotes,
    numbers keep their text, JSON null becomes NULL.

    The raw object is taken when the body names ``"conversion_rates"`` exactly
    once, that member's value is a flat object (no nested objects or arrays),
    and nothing in the body is written as a ``\\u`` escape, which could hide
    another member of that name; inside JSON strings the name cannot match, as
    its quotes are escaped there.  Otherwise the map is built from the Variant, whose number
    text is normalised, and from the numbers as written.
    """
    obj = F.regexp_extract(body, _RATES_OBJECT, 1)
    keys = F.regexp_extract_all(obj, F.lit(_PAIR), 1)
    vals = F.regexp_extract_all(obj, F.lit(_PAIR), 2)
    dkeys = F.transform(keys, _unescape)
    dvals = F.transform(
        vals,
        lambda v: F.when(v.startswith('"'), _unescape(v.substr(F.lit(2), F.length(v) - 2))).when(
            v != "null", v
        ),
    )
    named_once = F.size(F.split(body, _RATES_NAME, -1)) == 2
    raw = (obj != "") & named_once & ~body.contains("\\u")
    variant_map = F.try_variant_get(rates_variant, "$", "map<string,variant>")

    def with_numbers(numbers: Column) -> Column:
        return F.transform_values(variant_map, lambda k, x: F.coalesce(_written(numbers, True, k), _variant_value_text(x)))

    # The scan is the only item of an array, so that it runs once and not for every member.
    from_variant = F.element_at(F.transform(F.array(written_numbers(body)), with_numbers), 1)
    return F.when(raw, F.map_from_arrays(dkeys, dvals)).otherwise(from_variant)


def is_numeric_text(text: Column) -> Column:
    """True when a rate value's text is a number (NULL text is not)."""
    return F.coalesce(text.rlike(NUMERIC_TEXT), F.lit(False))
