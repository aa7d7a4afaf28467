"""One rule for what counts as JSON, shared by messages and request bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_START = r"^[ \t\n\r]*\{"


def is_json(text: Column) -> Column:
    """True when the whole text is exactly one JSON value; false for NULL.

    Spark's JSON functions stop reading at the end of the first value and
    some accept a value that was cut off. Put between brackets, the text must
    be the only element of an array; put between braces, the only field of an
    object. Text that closes one kind of wrapper early breaks the other kind.
    """
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(element & value, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object; repeated keys are allowed."""
    return F.coalesce(text.rlike(OBJECT_START), F.lit(False)) & is_json(text)
