"""Column expressions that read the sensor API's JSON payloads.

Payload text is parsed with ``from_json`` in two shapes: a map of top-level
keys to raw value text (to see which keys are present, including keys whose
value is null) and a struct whose leaves are all text, with the two nested
objects as structs (to read values).  Reading every leaf as text first means a
number sent quoted, a list sent as a bare string, or a bare ``NaN`` token never
nulls the rest of the record; each field is then typed on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sapwood.schemas import PAYLOAD_BODY, PAYLOAD_NESTED

# Standard JSON, but for a bare NaN token where a number is expected.
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# White space that JSON allows around a value.
_JSON_SPACE = " \t\r\n"

_STRING = r'"(?:[^"\\]|\\.)*"'
_INFINITE = r"\b(?:Infinity|INF)\b"

# A decimal number, as JSON writes it or with a sign or point in front.
_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _bare(body: Column) -> Column:
    return F.btrim(body, F.lit(_JSON_SPACE))


def body_keys(body: Column) -> Column:
    """Map of top-level key to raw value text; null when the body is not one JSON object.

    The text is read as the first element of a list that ends with the text's own hash.  Anything
    after the object then makes the list longer, shorter or an error.
    Infinite numbers, which the parser takes along with NaN, are refused outside strings.
    """
    text = _bare(body)
    infinite = text.rlike(_INFINITE) & F.regexp_replace(text, _STRING, "").rlike(_INFINITE)
    mark = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":"'), mark, F.lit('"}]')), "array<map<string,string>>", JSON_OPTIONS)
    whole = _once(listed, lambda found: F.when((F.size(found) == 2) & (F.element_at(found[1], "end") == mark), found[0]))
    return F.when(text.startswith("{") & ~infinite, whole)


# An empty JSON array, with JSON white space inside the brackets.
_EMPTY_ARRAY = r"^\[[ \t\r\n]*\]$"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` reads it.

    The value is bound as the variable of a one-element ``transform``, so the
    optimizer cannot copy it into each place it is read (as it does when it
    pushes a filter through the projection that computed the value).
    """
    return F.transform(F.array(value), use)[0]


def _object_status(keys: Column) -> Column:
    return (F.when(keys.isNull(), "malformed")
            .when(F.size(keys) == 0, "empty")
            .when(F.map_contains_key(keys, "error"), "error")
            .otherwise("ok"))


def payload_status(body: Column) -> Column:
    """'empty', 'malformed', 'error' or 'ok' for one payload body.

    Empty: blank, null, JSON ``null``, ``{}`` or ``[]``.  Malformed: not JSON,
    or JSON that is not an object.  Error: an object with an ``error`` key,
    whatever its value.  Surrounding white space is ignored.  The body is
    parsed at most once.
    """
    text = _bare(body)
    return (F.when(body.isNull() | (text == "") | (text == "null"), "empty")
            .when(text.rlike(_EMPTY_ARRAY), "empty")
            .otherwise(_once(body_keys(body), _object_status)))


def error_reason(body: Column) -> Column:
    """The ``error`` value as text (null for JSON null)."""
    return body_keys(body)["error"]


def is_hit(body: Column) -> Column:
    """True when the body is a JSON object with at least one key and no ``error`` key."""
    return payload_status(body) == "ok"


def parse_body(body: Column) -> Column:
    """Struct of the payload's top-level fields, each as raw text."""
    return F.from_json(_bare(body), PAYLOAD_BODY, JSON_OPTIONS)


def parse_nested_body(body: Column) -> Column:
    """Struct of the payload's fields with ``botanist`` and ``origin_location`` as
    structs; every leaf is raw text, so no value type can fail the parse."""
    return F.from_json(_bare(body), PAYLOAD_NESTED, JSON_OPTIONS)


def json_number(text: Column) -> Column:
    """A finite decimal number from raw value text, quoted or not; other text gives null."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def json_long(text: Column) -> Column:
    """An integer id from raw value text, quoted or not; other text gives null."""
    return F.when(text.rlike(_DECIMAL), F.coalesce(text.try_cast("long"), json_number(text).try_cast("long")))


def string_list(raw: Column) -> Column:
    """A JSON list of strings from the raw value text of one field, or null if it is not a list."""
    return F.from_json(F.concat(F.lit('{"v":'), raw, F.lit("}")), "struct<v: array<string>>",
                       JSON_OPTIONS)["v"]


def first_of_list(raw: Column) -> Column:
    """A listed value gives its first element, an empty list '', anything else is unchanged."""
    listed = string_list(raw)
    return (F.when(listed.isNull(), raw)
            .when(F.size(listed) == 0, F.lit(""))
            .otherwise(F.try_element_at(listed, F.lit(1))))


def scientific_names(keys: Column, raw: Column) -> Column:
    """The listed scientific names: absent gives [], a bare string one element, JSON null null."""
    listed = string_list(raw)
    return (F.when(~F.map_contains_key(keys, "scientific_name"), F.array().cast("array<string>"))
            .when(raw.isNull(), F.lit(None).cast("array<string>"))
            .when(listed.isNotNull(), listed)
            .otherwise(F.array(raw)))


def first_scientific_name(names: Column) -> Column:
    """First listed scientific name; an empty list gives '' and null stays null."""
    return F.when(F.size(names) == 0, F.lit("")).otherwise(F.try_element_at(names, F.lit(1)))


# ISO date, optionally followed by 'T' or ' ' and a time; only a time may have a fraction.
_ISO_NAIVE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2})?)(?:(?<=:[0-9]{2})\.[0-9]+)?$"


def naive_timestamp(text: Column) -> Column:
    """Second-precision timestamp without zone from ISO text; anything else gives null.

    The fraction of a second is cut, never rounded, and no zone is applied.
    """
    whole = F.regexp_extract(text, _ISO_NAIVE, 1)
    return F.when(whole != "", F.regexp_replace(whole, "T", " ").try_cast("timestamp_ntz"))
