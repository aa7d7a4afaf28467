"""Carry whole rows through an operator without name clashes.

An operator packs each input row into one struct column next to the few
columns it works on, so input columns may have any names. At the end the
struct is unpacked; a result column replaces an input column of its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, **needed: Column) -> DataFrame:
    """``row`` with all columns of ``df``, and the named expressions beside it."""
    return df.select(F.struct(*[column(c) for c in df.columns]).alias("row"), *[c.alias(n) for n, c in needed.items()])


def unpacked(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The columns of the packed rows, in their order, then new result columns."""
    taken = {n.lower(): (n, c) for n, c in results.items()}
    out = []
    for name in columns:
        _, result = taken.pop(name.lower(), (name, None))
        out.append((F.col("row").getField(name) if result is None else result).alias(name))
    return df.select(*out, *[c.alias(n) for n, c in taken.values()])
