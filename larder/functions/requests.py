"""Validation of raw order-entry request bodies.

Bodies are parsed once into a map of VARIANT values, which keep JSON value
types, so "3" (a string), 3 (a number), 3.5 and true can be told apart
without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.json_text import is_json_object

INTEGER_FIELDS = ("customer_id", "restaurant_id", "menu_item_id", "quantity")
TEXT_FIELD = "description"
REQUEST_FIELDS = INTEGER_FIELDS + (TEXT_FIELD,)

_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
_BLANK = r"^[ \t\r\n]*$"
_WHOLE_DECIMAL = r"^-?[0-9]+(\.0*)?$"
_BIGINT_END = 2.0**63  # the first double above all 64-bit integers


def parse_body(body: Column | str) -> Column:
    """Top-level keys and VARIANT values when the body is one whole JSON object, else NULL."""
    b = F.col(body) if isinstance(body, str) else body
    return F.when(is_json_object(b), F.from_json(b, "map<string,variant>"))


def field(v: Column, name: str) -> Column:
    """The raw VARIANT of a top-level key, its last one if repeated (SQL NULL when absent)."""
    return F.try_element_at(F.filter(F.map_entries(v), lambda e: e["key"] == name), F.lit(-1))["value"]


def variant_type(x: Column) -> Column:
    return F.schema_of_variant(x)


def as_integer(x: Column) -> Column:
    """A JSON integer as BIGINT, else NULL.

    Integers are numbers with no fractional part and strings that are an
    optional sign and digits once surrounding white space is trimmed; the
    value must fit in 64 bits. Booleans, nulls and other strings are not
    integers.
    """
    t = variant_type(x)
    as_text = F.try_variant_get(x, "$", "string")
    as_double = F.try_variant_get(x, "$", "double")
    as_bigint = F.try_variant_get(x, "$", "bigint")
    integral = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    whole_decimal = t.startswith("DECIMAL") & as_text.rlike(_WHOLE_DECIMAL)
    whole_double = (
        t.isin("DOUBLE", "FLOAT")
        & (F.floor(as_double) == as_double)
        & (as_double >= -_BIGINT_END)
        & (as_double < _BIGINT_END)
    )
    return (
        F.when(integral | whole_decimal, as_bigint)
        .when(whole_double, as_double.cast("bigint"))
        .when(t == "STRING", F.regexp_extract(as_text, _INT_TEXT, 1).try_cast("bigint"))
    )


def request_errors(body: Column | str, rules: str = "api") -> Column:
    """Sorted error codes of a request body under the API or the form rules.

    API rules: the body is a JSON object; the four id and quantity keys are
    present and integers; description is present and a JSON string. Form
    rules add ``<field>:zero`` for integers equal to 0 and
    ``description:blank`` for a description that is only white space.
    """
    if rules not in ("api", "form"):
        raise ValueError(f"unknown rules {rules!r}; use 'api' or 'form'")
    v = parse_body(body)
    checks = []
    for name in INTEGER_FIELDS:
        x = field(v, name)
        value = as_integer(x)
        checks.append(F.when(x.isNull(), F.lit(f"{name}:missing")).when(value.isNull(), F.lit(f"{name}:type")))
        if rules == "form":
            checks.append(F.when(value == 0, F.lit(f"{name}:zero")))
    d = field(v, TEXT_FIELD)
    is_text = variant_type(d) == "STRING"
    checks.append(F.when(d.isNull(), F.lit(f"{TEXT_FIELD}:missing")).when(~is_text, F.lit(f"{TEXT_FIELD}:type")))
    if rules == "form":
        text = F.try_variant_get(d, "$", "string")
        checks.append(F.when(is_text & text.rlike(_BLANK), F.lit(f"{TEXT_FIELD}:blank")))
    field_errors = F.array_sort(F.array_compact(F.array(*checks)))
    return F.when(v.isNull(), F.array(F.lit("invalid_json"))).otherwise(field_errors)


def integer_field(body: Column | str, name: str) -> Column:
    """The integer value of key ``name`` of a body, NULL when not an integer."""
    return as_integer(field(parse_body(body), name))


def text_field(body: Column | str, name: str = TEXT_FIELD) -> Column:
    """The string value of key ``name``, NULL when absent or not a string."""
    x = field(parse_body(body), name)
    return F.when(variant_type(x) == "STRING", F.try_variant_get(x, "$", "string"))


def has_key(body: Column | str, name: str) -> Column:
    """True when the body is a JSON object with key ``name`` (case-sensitive)."""
    return field(parse_body(body), name).isNotNull()
