"""Decoding record payloads: JSON transactions, change events and ``user,colour`` votes.

Each decoder returns plain columns plus a ``reason`` column that is null for a good
record and otherwise names the fault, so the caller can fail the job or set the record
aside (see ``tidelog.operators.bad_records``). JSON is parsed once per record into a
VARIANT with ``try_parse_json``, which rejects malformed text and repeated fields.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidelog.functions.times import parse_instant_z

INT_MIN = -2147483648
INT_MAX = 2147483647
TWO_32 = 4294967296

# Seconds since 1970 of the years 1 to 9999.
TIMESTAMP_SECONDS = (-62135596800, 253402300799)

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def first_fault(checks: list[tuple[Column, str]]) -> Column:
    """The text of the first check that holds, or null.

    Written as one array of conditions and ``array_position`` rather than a CASE chain:
    every condition is then always evaluated, so Spark's common-subexpression
    elimination parses a payload once per row instead of once per branch.
    """
    flags = F.array(*[F.coalesce(cond, F.lit(False)) for cond, _ in checks])
    texts = F.array(*[F.lit(text) for _, text in checks])
    idx = F.array_position(flags, True)
    return F.when(idx > 0, F.element_at(texts, idx.cast("int")))


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(text: Column) -> Column:
    """Whether a JSON text that parses is an object: its first non-blank character is
    ``{``. Cheaper than the schema of the whole parsed value."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def _is_object_variant(v: Column) -> Column:
    return _vtype(v).startswith("OBJECT")


def _field(v: Column, path: str) -> Column:
    """A JSON field as a VARIANT; SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


# Ends the array in which a payload is parsed, to see that nothing follows the payload.
_END = "#end#"


def _parsed(value: Column) -> Column:
    """``value`` parsed as the first element of an array that ends with a mark. The parser
    ignores text after a complete JSON value, so a payload is parsed between brackets."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))


def _is_one_value(v: Column) -> Column:
    """Whether the parsed text was exactly one JSON value."""
    return (F.try_variant_get(v, "$[1]", "string") == _END) & _field(v, "$[2]").isNull()


def _truncated_double(d: Column) -> Column:
    """A double truncated toward zero, as DECIMAL(38,0); 0 for NaN, null if it is too large."""
    zero = F.lit(0).cast("decimal(38,0)")
    # From 2^53 up doubles have no fraction; below, a cast to BIGINT truncates exactly.
    return (F.when(F.isnan(d), zero)
            .when(F.abs(d) < F.lit(float(1 << 53)), d.cast("bigint").cast("decimal(38,0)"))
            .when(F.abs(d) < F.lit(1e37), d.cast("decimal(38,0)")))


def exact_amount(a: Column) -> Column:
    """The JSON amount as an exact whole number (DECIMAL(38,0)).

    Numbers truncate toward zero, numeric strings parse likewise, ``true`` is 1, any
    other present value (``false``, null, arrays, objects, other text) is 0. Null only
    when the number is too large to represent.
    """
    t = _vtype(a)
    as_text = F.try_variant_get(a, "$", "string")
    trimmed = F.trim(as_text)
    integer_text = trimmed.rlike(r"^[+-]?[0-9]+$")
    from_string = (F.when(integer_text, trimmed.try_cast("decimal(38,0)"))
                   .otherwise(F.coalesce(_truncated_double(F.try_variant_get(a, "$", "double")),
                                         F.when(F.try_variant_get(a, "$", "double").isNull(),
                                                F.lit(0).cast("decimal(38,0)")))))
    from_decimal = F.regexp_extract(as_text, r"^-?[0-9]+", 0).try_cast("decimal(38,0)")
    return (F.when(t == "BOOLEAN", F.when(F.try_variant_get(a, "$", "boolean"), 1).otherwise(0)
                   .cast("decimal(38,0)"))
            .when(t.isin(*_INTEGER_TYPES), F.try_variant_get(a, "$", "decimal(38,0)"))
            .when(t.startswith("DECIMAL"), from_decimal)
            .when(t.isin("DOUBLE", "FLOAT"), _truncated_double(F.try_variant_get(a, "$", "double")))
            .when(t == "STRING", from_string)
            .otherwise(F.lit(0).cast("decimal(38,0)")))


def low_32_bits(x: Column) -> Column:
    """A whole number wrapped to 32-bit two's complement, as INT."""
    m = F.pmod(x, F.lit(TWO_32).cast("decimal(38,0)"))
    return F.when(m >= F.lit(2 ** 31), m - F.lit(TWO_32)).otherwise(m).cast("int")


def transaction_fields(value: Column) -> dict[str, Column]:
    """The parsed parts of a JSON transaction that ``transaction_columns`` reads."""
    v = _parsed(value)
    return {"one_value": _is_one_value(v), "amount": _field(v, "$[0].amount"), "time": _field(v, "$[0].time")}


def transaction_columns(value: Column, wrap_amounts: bool = False,
                        fields: dict[str, Column] | None = None) -> dict[str, Column]:
    """Decode a JSON transaction ``{"name", "amount", "time"}``.

    Returns ``amount`` (INT), ``time`` (TIMESTAMP, truncated to microseconds) and
    ``reason``. ``name`` is never read. A record is bad when its value is null, is not a
    JSON object (malformed text and repeated fields included), lacks ``amount`` or
    ``time``, has a time that is not an ISO-8601 instant ending in Z, or, unless
    ``wrap_amounts``, has an amount outside the 32-bit range. With ``wrap_amounts``
    amounts keep their low 32 bits instead. ``fields`` names columns that already hold the
    ``transaction_fields``: conditional branches then read them instead of parsing again.
    """
    fields = fields or transaction_fields(value)
    a, t = fields["amount"], fields["time"]
    exact = exact_amount(a)
    time = parse_instant_z(F.try_variant_get(t, "$", "string"))
    in_range = exact.between(INT_MIN, INT_MAX)
    checks = [(value.isNull(), "null value"),
              (~F.coalesce(fields["one_value"], F.lit(False)), "invalid JSON"),
              (~_is_object(value), "not a JSON object"),
              (a.isNull(), "missing amount"),
              (t.isNull(), "missing time"),
              (time.isNull(), "time is not an ISO-8601 instant ending in Z")]
    if wrap_amounts:
        # Numbers too large for an exact value are multiples of 2^32.
        amount = low_32_bits(F.coalesce(exact, F.lit(0).cast("decimal(38,0)")))
    else:
        checks.append((exact.isNull() | ~in_range, "amount beyond the 32-bit range"))
        amount = F.when(in_range, exact.cast("int"))
    return {"amount": amount, "time": time, "reason": first_fault(checks)}


@F.pandas_udf(StringType())
def _written_id(values: pd.Series) -> pd.Series:
    """``meta.id`` of JSON texts, a number with a fraction or exponent as it is written."""
    return values.map(lambda text: json.loads(text, parse_float=str)["meta"]["id"], na_action="ignore").astype(object)


def change_event_id_columns(value: Column) -> dict[str, Column]:
    """The document id of a change event: its ``meta.id``.

    A string id is its text; a number or boolean is its JSON text. Returns ``id`` and
    ``reason``; bad when the value is null or empty, not a JSON object (malformed text and
    repeated fields included), ``meta`` is not an object, or the id is missing, null, an
    object or an array.
    """
    v = _parsed(value)
    meta = _field(v, "$[0].meta")
    idv = _field(v, "$[0].meta.id")
    it = _vtype(idv)
    reason = first_fault([
        (value.isNull() | (value == ""), "null or empty value"),
        (~F.coalesce(_is_one_value(v), F.lit(False)), "invalid JSON"),
        (~_is_object(value), "not a JSON object"),
        (meta.isNull() | ~_is_object_variant(meta), "meta is not an object"),
        (idv.isNull(), "missing meta.id"),
        (it == "VOID", "null meta.id"),
        (it.startswith("OBJECT"), "meta.id is an object"),
        (it.startswith("ARRAY"), "meta.id is an array"),
    ])
    # Parsing rewrites such numbers (7.0 as 7), so only their texts are read once more.
    rewritten = reason.isNull() & (it.startswith("DECIMAL") | it.isin("DOUBLE", "FLOAT"))
    written = _written_id(F.when(rewritten, value))
    return {"id": F.coalesce(written, F.try_variant_get(idv, "$", "string")), "reason": reason}


def change_event_activity(value: Column) -> dict[str, Column]:
    """What a change event tells about its wiki: ``wiki``, ``hour`` (start of its UTC hour),
    ``bot``, ``user`` and ``growth`` (characters added). A field that is missing or of another
    type is null; a missing length adds nothing to ``growth``, so a new page grows by its size.
    """
    v = _parsed(value)

    def typed(path: str, kind: str) -> Column:
        return F.when(_vtype(_field(v, path)) == kind, F.try_variant_get(v, path, kind))

    def number(path: str) -> Column:
        found = _vtype(_field(v, path))
        return F.when(found.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | found.startswith("DECIMAL"),
                      F.try_variant_get(v, path, "decimal(38,6)"))

    seconds = F.floor(number("$[0].timestamp") / 3600) * 3600
    size = lambda path: F.coalesce(number(path), F.lit(0)).try_cast("bigint")
    return {"wiki": typed("$[0].wiki", "STRING"),
            "hour": F.when(seconds.between(*TIMESTAMP_SECONDS), F.timestamp_seconds(seconds.cast("bigint"))),
            "bot": typed("$[0].bot", "BOOLEAN"),
            "user": typed("$[0].user", "STRING"),
            "growth": size("$[0].length.new") - size("$[0].length.old")}


def json_object_reason(value: Column) -> Column:
    """Null when ``value`` is a JSON object without repeated fields, else the fault."""
    return first_fault([(value.isNull(), "null value"),
                        (~F.coalesce(_is_one_value(_parsed(value)), F.lit(False)), "invalid JSON"),
                        (~_is_object(value), "not a JSON object")])


# A vote line is well formed when it holds a user field, one or more commas and a
# character of the colour field: ``user,colour[,ignored...]``.
VOTE_LINE = r"^[^,]*,+[^,]"


def vote_columns(value: Column) -> dict[str, Column]:
    """Split ``user,colour``: first field the user, second the colour (maybe empty),
    later fields ignored, no trimming or case folding. Returns ``user``, ``color`` and
    ``reason``."""
    fields = F.split(value, ",", -1)
    reason = first_fault([(value.isNull(), "null value"),
                          (value == "", "empty value"),
                          (~value.contains(","), "no comma"),
                          (~value.rlike(VOTE_LINE), "nothing after the commas")])
    return {"user": F.get(fields, 0), "color": F.get(fields, 1), "reason": reason}
