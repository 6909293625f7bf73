"""Column expressions over JSON receipts parsed to VARIANT.

A payload is parsed once with ``try_parse_json``; every field test below reads
the variant, so absent fields, JSON nulls, strings, booleans and numbers stay
distinguishable (a typed ``from_json`` cannot tell an absent field from a
null one and would coerce "80" into a number).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scalar variant types that count as JSON numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Accepted sale-time text: YYYY-MM-DD, optionally followed by T or one space and
# HH:MM, HH:MM:SS or HH:MM:SS.f with 1 to 6 fraction digits; all fields zero-padded.
# There is no year 0000.
SALE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\z"


def payload_text(value: Column) -> Column:
    """The payload bytes as text, or NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


# A number as the value of a field that names something.
NUMBERED_NAME = r'"(receipt_id|store_id|datetime|sku_id|brand|promotion_id)"(\s*:\s*)(-?[0-9][0-9.eE+-]*)'


# The suffix of a field that holds such a number as text.
AS_SENT = "__as_sent"


def with_names_as_sent(text: Column) -> Column:
    """The payload with every number that names something repeated as text, in a field beside it.

    A parsed number forgets whether it was written 42, 42.0 or 4.2e1.
    """
    return F.regexp_replace(text, NUMBERED_NAME, f'"$1"$2$3,"$1{AS_SENT}":"$3"')


# A number of at most 15 digits, so that decimals and doubles of it compare alike.
_PLAIN_NUMBER = r"[0-9]{1,7}+(?:\.[0-9]{1,8}+)?+\s*+[,}]"
# A field with another value than its usual type: a string for names, a plain number for amounts.
# A null counts as absent everywhere but in a discount. The first branch finds escapes of ASCII
# letters, which could hide a field's name.
_UNUSUAL_FIELD = (
    r'["\\](?:u00[5-7]|(?:receipt_id|store_id|datetime|sku_id|brand|promotion_id)"\s*+:\s*+(?!"|null)'
    rf'|(?:price|quantity)"\s*+:\s*+(?!{_PLAIN_NUMBER}|null)|discount"\s*+:\s*+(?!{_PLAIN_NUMBER}))'
)
_USUAL_RECEIPT = (
    "receipt_id string, store_id string, datetime string, "
    "items array<struct<sku_id:string,brand:string,promotion_id:string,"
    "price:decimal(15,8),quantity:decimal(15,8),discount:decimal(15,8)>>"
)


def has_usual_types(text: Column) -> Column:
    """True when every field of a JSON receipt is known to have its usual type."""
    return ~text.rlike(_UNUSUAL_FIELD)


def usual_receipt(text: Column) -> Column:
    """A receipt of usual types as typed fields, which takes a fraction of the time of reading variants."""
    return F.from_json(text, _USUAL_RECEIPT)


def single_json_value(text: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    ``parse_json`` stops after the first value, so trailing content is checked
    with two streaming scans of wrapped text: ``[text,0]`` must be an array of
    exactly two elements and ``{"k":text}`` a valid object. Any trailing token
    breaks one of the two.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    as_object = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.coalesce((as_array == 2) & as_object.isNotNull(), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The named field of an object variant as a variant; NULL when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def present(v: Column) -> Column:
    """Present and not JSON null."""
    return v.isNotNull() & ~is_json_null(v)


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_numeric_type(type_name: Column) -> Column:
    """True for the ``schema_of_variant`` name of a JSON number."""
    return F.coalesce(type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL"), F.lit(False))


def is_number(v: Column) -> Column:
    return is_numeric_type(variant_type(v))


def is_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def as_text(v: Column) -> Column:
    """A string's content, or the JSON text of a number or boolean; NULL for absent or null."""
    return F.try_variant_get(v, "$", "string")


def name_text(v: Column, name: str) -> Column:
    """The named field of an object variant as text, a number just as it was sent."""
    return F.coalesce(as_text(field(v, name + AS_SENT)), as_text(field(v, name)))


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_cents(v: Column) -> Column:
    """The number rounded to cents half away from zero; NULL when it does not fit decimal(10,2)."""
    return F.try_variant_get(v, "$", "decimal(10,2)")


def as_truncated_int(v: Column) -> Column:
    """The number truncated toward zero (2.7 gives 2)."""
    return F.try_variant_get(v, "$", "int")


def items_array(v: Column) -> Column:
    """The ``items`` field as an array of variants; NULL when absent, null or not an array."""
    return F.try_variant_get(v, "$.items", "array<variant>")


def sale_time(text: Column, text_is_string: Column) -> Column:
    """The sale time when the datetime is a JSON string of an accepted form naming a real time."""
    return F.when(
        text_is_string & text.rlike(SALE_TIME_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def utc_wall_clock(instant: Column) -> Column:
    """What a clock in UTC shows at an instant, whatever the session's time zone."""
    seconds = (F.unix_micros(instant) * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time read as UTC.

    Computed from calendar parts, so it does not depend on the session time zone.
    """
    day_micros = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return day_micros + clock + seconds
