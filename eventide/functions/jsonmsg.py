"""JSON transaction messages: lenient reading and keyed export.

A message is one JSON object with the fields ``txnId``, ``userId``,
``category``, ``amount`` and ``eventTime``. Reading follows the rules of the
producing jobs' object mapper:

* standard JSON only (double quotes, no ``NaN``); text after the first object
  is ignored; field names match exactly; unknown fields are ignored; a
  repeated field keeps its last value;
* text fields keep strings verbatim, turn numbers and booleans into their JSON
  text, and reject objects and arrays;
* ``amount`` takes a number or a string holding one, default 0.0;
* ``eventTime`` takes an integer, a fraction truncated toward zero, or a string
  holding an integer, default 0;
* NULL, empty text, ``null``, arrays and malformed text are invalid.

The parse is one ``from_json`` whose fields are VARIANT, so each field's JSON
type is known and all work stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_FIELDS = ("txnId", "userId", "category", "amount", "eventTime")
TEXT_FIELDS = (("txnId", "txn_id"), ("userId", "user_id"), ("category", "category"))

_SCHEMA = ("txnId variant, userId variant, category variant, amount variant, "
           "eventTime variant, _corrupt string")
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def _kind(v: Column) -> Column:
    """Coarse JSON type of a variant field: absent/null, text, number, nested."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull() | (t == "VOID"), F.lit("null"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit("nested"))
            .otherwise(F.lit("number")))


def _own_members(raw: Column, field: str) -> Column:
    """The first object's text without strings and nested values, but with the names of ``field``.

    Escapes go first, so that a string ends at its next quote; nested objects and
    arrays then go from the inside out.
    """
    plain = F.regexp_replace(F.ltrim(raw, F.lit(" \t\r\n")), r"(?s)\\.", "")
    plain = F.regexp_replace(plain, f'("{field}"[ \\t\\r\\n]*:)|"[^"]*"', "$1")
    opened = F.regexp_count(plain, F.lit(r"[{\[]"))
    flat = F.aggregate(F.sequence(F.lit(1), opened), plain,
                       lambda text, _: F.regexp_replace(text, r"(?<!^)[{\[][^{}\[\]]*[}\]]", "null"))
    return F.regexp_extract(flat, r"^\{([^{}]*)", 1)


def _number_text(raw: Column, field: str, v: Column) -> Column:
    """A number as the message spells it (``1.50``, ``1e3``), which the parsed value no longer shows.

    Only the first object's own members count, and of a repeated field the last.
    """
    spelled = F.regexp_extract_all(_own_members(raw, field),
                                   F.lit(f'"{field}"[ \\t\\r\\n]*:[ \\t\\r\\n]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.coalesce(F.try_element_at(spelled, F.lit(-1)), v.cast("string"))


def json_fields(value: Column | str) -> Column:
    """The message's five fields as VARIANT values (plus the malformed-text marker)."""
    raw = F.col(value) if isinstance(value, str) else value
    return F.from_json(raw, _SCHEMA, _OPTIONS)


def parse_transaction(value: Column | str) -> Column:
    """Parse a message into ``struct<ok, txn_id, user_id, category, amount, event_time_ms>``.

    ``ok`` is false for invalid messages, whose typed fields are then NULL.
    """
    return typed_transaction(json_fields(value), value)


def typed_transaction(j: Column, value: Column | str) -> Column:
    """The typed struct from ``json_fields`` output and the raw message."""
    raw = F.col(value) if isinstance(value, str) else value
    starts_object = F.ltrim(raw, F.lit(" \t\r\n")).startswith("{")
    parsed_ok = raw.isNotNull() & starts_object & j.isNotNull() & j["_corrupt"].isNull()

    fields = {}
    field_ok = F.lit(True)
    for wire, name in TEXT_FIELDS:
        v = j[wire]
        k = _kind(v)
        fields[name] = (F.when(k == "null", F.lit(None).cast("string"))
                        .when(k == "number", _number_text(raw, wire, v)).otherwise(v.cast("string")))
        field_ok = field_ok & (k != "nested")

    v = j["amount"]
    k = _kind(v)
    amount_text = F.try_variant_get(v, "$", "string")
    amount = (F.when(k == "null", F.lit(0.0))
              .when(k == "number", F.try_variant_get(v, "$", "double"))
              .when(k == "string", amount_text.try_cast("double")))
    field_ok = field_ok & amount.isNotNull()
    fields["amount"] = amount

    v = j["eventTime"]
    k = _kind(v)
    as_text = F.try_variant_get(v, "$", "string")
    event_time = (F.when(k == "null", F.lit(0).cast("long"))
                  .when(k == "number",
                        F.coalesce(F.try_variant_get(v, "$", "long"),
                                   F.try_variant_get(v, "$", "double").try_cast("long")))
                  .when(k == "string", F.trim(as_text).try_cast("long")))
    field_ok = field_ok & event_time.isNotNull()
    fields["event_time_ms"] = event_time

    ok = F.coalesce(parsed_ok & field_ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        *[F.when(ok, fields[n]).alias(n)
          for n in ("txn_id", "user_id", "category", "amount", "event_time_ms")])


def transaction_json(txn_id, user_id, category, amount, event_time) -> Column:
    """One JSON object with the five wire fields, in wire order.

    Null text is written as ``null`` (never omitted); a missing amount is 0.0
    and NaN the string ``"NaN"``, since JSON has no NaN; a missing event time
    is 0.
    """
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    amt = c(amount).cast("double")
    amount_json = (F.when(amt.isNull(), F.lit("0.0"))
                   .when(F.isnan(amt), F.lit('"NaN"'))
                   .when(amt == F.lit(float("inf")), F.lit('"Infinity"'))
                   .when(amt == F.lit(float("-inf")), F.lit('"-Infinity"'))
                   .otherwise(amt.cast("string")))

    def text(x):
        # to_json of a one-element array yields ["escaped"] or [null]; strip the brackets.
        arr = F.to_json(F.array(c(x).cast("string")))
        return arr.substr(F.lit(2), F.length(arr) - 2)

    return F.concat(
        F.lit('{"txnId":'), text(txn_id),
        F.lit(',"userId":'), text(user_id),
        F.lit(',"category":'), text(category),
        F.lit(',"amount":'), amount_json,
        F.lit(',"eventTime":'), F.coalesce(c(event_time).cast("long"), F.lit(0)).cast("string"),
        F.lit("}"))


def mended_message(value: Column | str) -> Column:
    """A message in standard JSON where its producer wrote a known variant of it.

    Names and strings in single quotes (``\\'`` within them being a single quote) get
    double quotes, a bare ``NaN`` as ``amount`` becomes text, and an array that holds just
    one object gives way to that object. Everything else stays as it is.
    """
    raw = F.col(value) if isinstance(value, str) else value
    inside = r"[^{q}\\]*+(?:\\.[^{q}\\]*+)*+"
    strings = "|".join(q + inside.format(q=q) + q for q in "\"'")
    tokens = F.regexp_extract_all(raw, F.lit(f"(?s){strings}|[^\"']+|[\"']"), F.lit(0))

    def requoted(token: Column) -> Column:
        parts = F.regexp_extract_all(token.substr(F.lit(2), F.length(token) - 2), F.lit(r'(?s)\\.|[^\\"]+|"'), F.lit(0))
        plain = F.transform(parts, lambda p: F.when(p == "\\'", F.lit("'")).when(p == '"', F.lit('\\"')).otherwise(p))
        return F.concat(F.lit('"'), F.array_join(plain, ""), F.lit('"'))

    quoted = F.array_join(F.transform(tokens, lambda t: F.when(t.startswith("'") & (F.length(t) > 1), requoted(t))
                                      .otherwise(t)), "")
    space = r"[ \t\r\n]*"
    numbers = F.regexp_replace(quoted, f'("amount"{space}:{space})NaN(?={space}[,}}])', '$1"NaN"')
    items = F.from_json(numbers, "array<variant>", _OPTIONS)
    single = numbers.rlike(rf"^{space}\[") & (F.size(items) == 1) & F.schema_of_variant(items[0]).startswith("OBJECT")
    # Text after the object is ignored, so the closing bracket may stay.
    return F.when(single, F.regexp_replace(numbers, rf"^{space}\[", "")).otherwise(numbers)
