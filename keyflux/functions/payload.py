"""Column expressions for the feed's wire format.

A payload is a JSON array of objects with exactly the fields `Id` and `Quantity`,
each a 32-bit integer given as a JSON number or as a string of an optional sign
and ASCII digits with optional surrounding blanks. Text after the first complete
JSON value is ignored. One bad element rejects the whole payload.

Everything here is a built-in Spark expression, so decoding runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN/Infinity, no leading zeros (the last is
# Spark's default). A malformed value yields null instead of failing the job.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

OBJECT = "map<string,string>"
OBJECT_ARRAY = f"array<{OBJECT}>"
ANY_ARRAY = "array<string>"

# An accepted integer text: an optional sign and ASCII digits, with ASCII white space around them.
INTEGER_TEXT = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*\z"

# A payload of nothing but messages whose integers have at most nine digits, so that they fit 32 bits. Most
# payloads are like that, and need no check of each field. The last loop is possessive: it takes no stack.
_BLANK = r"[ \t\r\n]*"
_NUMBER = rf'(?:"[+-]?[0-9]{{1,9}}"|-?(?:0|[1-9][0-9]{{0,8}})){_BLANK}'
_ID, _QUANTITY = (rf'"{name}"{_BLANK}:{_BLANK}{_NUMBER}' for name in ("Id", "Quantity"))
_MESSAGE = rf"\{{{_BLANK}(?:{_ID},{_BLANK}{_QUANTITY}|{_QUANTITY},{_BLANK}{_ID})\}}{_BLANK}"
PLAIN_PAYLOAD = rf"^{_BLANK}\[{_BLANK}{_MESSAGE}(?:,{_BLANK}{_MESSAGE})*+\]{_BLANK}\z"
MESSAGES = "array<struct<id:int,quantity:int>>"

# Rejection reasons, from the outermost problem inwards.
NOT_OBJECT_ARRAY = "not_object_array"
BAD_FIELDS = "bad_fields"
BAD_VALUE = "bad_value"
ACCEPTED = "accepted"

# The one-element payload the feed's producers write: a space after each colon,
# none after the comma, both numbers quoted.
PAYLOAD_FORMAT = '[{"Id": "%d","Quantity": "%d"}]'


def _parsed_array(value: Column, schema: str) -> Column:
    """A JSON array, or null. Text that starts otherwise isn't parsed, since each failure makes an exception."""
    return F.from_json(F.when(value.rlike(r"^[\s\x{FEFF}]*\["), value), schema, JSON_OPTIONS)


def payload_elements(value: Column) -> Column:
    """The payload's elements as string maps, or null unless it is an array of objects."""
    return _parsed_array(value, OBJECT_ARRAY)


def plain_messages(value: Column) -> Column:
    """The messages of a payload that matches `PLAIN_PAYLOAD`."""
    numbers = [F.regexp_extract_all(value, F.lit(rf'"{name}"{_BLANK}:{_BLANK}"?([+-]?[0-9]+)')) for name in ("Id", "Quantity")]
    return F.arrays_zip(*numbers).cast(MESSAGES)


def checked_messages(elements: Column) -> Column:
    """The messages of an accepted payload from its `payload_elements`."""
    return F.transform(elements, lambda e: F.struct(element_id(e).alias("id"), element_quantity(e).alias("quantity")))


def any_array(value: Column) -> Column:
    """The payload's elements as raw text, or null unless its first JSON value is an array."""
    return _parsed_array(value, ANY_ARRAY)


def integer_field(text: Column) -> Column:
    """An accepted integer text as `int`; null when the text is not one or overflows 32 bits."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def _field(element: Column, name: str) -> Column:
    return F.try_element_at(element, F.lit(name))


def _has_exact_fields(element: Column) -> Column:
    names = F.map_keys(element)
    ok = (
        element.isNotNull()
        & (F.size(element) == 2)
        & F.array_contains(names, "Id")
        & F.array_contains(names, "Quantity")
    )
    return F.coalesce(ok, F.lit(False))


def _has_integer_values(element: Column) -> Column:
    ok = integer_field(_field(element, "Id")).isNotNull() & integer_field(_field(element, "Quantity")).isNotNull()
    return F.coalesce(ok, F.lit(False))


def rejection_reason(value: Column, elements: Column) -> Column:
    """Why a payload is rejected, or null when it is accepted.

    `elements` must be `payload_elements(value)`. The array-of-anything parse runs
    only for payloads that failed the object-array parse.
    """
    return (
        F.when(elements.isNull() & any_array(value).isNull(), F.lit(NOT_OBJECT_ARRAY))
        .when(elements.isNull(), F.lit(BAD_FIELDS))
        .when(~F.forall(elements, _has_exact_fields), F.lit(BAD_FIELDS))
        .when(~F.forall(elements, _has_integer_values), F.lit(BAD_VALUE))
    )


def field_names(value: Column) -> Column:
    """For each object in the payload's first JSON value, the names of its fields, sorted.

    The value is an array, of which all elements that are objects count, or an object itself. Names
    that repeat are listed as often. Null if the value is neither.
    """

    def names(fields: Column) -> Column:
        return F.array_sort(F.map_keys(fields))

    # As text, a string that starts with a brace looks like an object. In a copy of the payload such
    # strings start with a control character, which tells the two apart.
    marked = any_array(F.regexp_replace(value, r'"(?=\{|\\u007[bB])', r'"\\u0001'))
    parsed = F.zip_with(
        marked, any_array(value), lambda kind, text: F.when(kind.startswith("{"), names(F.from_json(text, OBJECT, JSON_OPTIONS)))
    )
    found = F.coalesce(F.transform(payload_elements(value), names), parsed, F.array(names(F.from_json(value, OBJECT, JSON_OPTIONS))))
    return F.filter(found, lambda x: x.isNotNull())


def _named(element: Column, name: str) -> Column:
    """The values of an element's fields with this name in any ASCII case."""
    fields = F.filter(F.map_entries(element), lambda field: F.lower(field["key"]) == name.lower())
    return F.transform(fields, lambda field: field["value"])


def lenient_elements(value: Column) -> Column:
    """The payload's elements as arrays of (ids, quantities), with names in any case and other fields left out."""
    return F.transform(
        payload_elements(value),
        lambda e: F.struct(_named(e, "Id").alias("ids"), _named(e, "Quantity").alias("quantities")),
    )


def lenient_reason(value: Column, elements: Column) -> Column:
    """Why a payload is rejected if names match in any case and other fields are ignored, or null."""

    def single(e: Column) -> Column:
        return F.coalesce((F.size(e["ids"]) == 1) & (F.size(e["quantities"]) == 1), F.lit(False))

    def whole(e: Column) -> Column:
        return lenient_value(e, "ids").isNotNull() & lenient_value(e, "quantities").isNotNull()

    return (
        F.when(elements.isNull() & any_array(value).isNull(), F.lit(NOT_OBJECT_ARRAY))
        .when(elements.isNull() | ~F.forall(elements, single), F.lit(BAD_FIELDS))
        .when(~F.forall(elements, whole), F.lit(BAD_VALUE))
    )


def lenient_value(element: Column, name: str) -> Column:
    """The `ids` or `quantities` value of a lenient element as an integer."""
    return integer_field(F.get(element[name], F.lit(0)))


def element_id(element: Column) -> Column:
    return integer_field(_field(element, "Id"))


def element_quantity(element: Column) -> Column:
    return integer_field(_field(element, "Quantity"))


def format_payload(key: Column, value: Column) -> Column:
    """Render one message as the feed's one-element payload string."""
    return F.format_string(PAYLOAD_FORMAT, key.cast("long"), value.cast("long"))
