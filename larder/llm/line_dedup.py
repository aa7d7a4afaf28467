"""Drop lines that many documents repeat, such as menus, footers and licences."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import column, packed, unpacked

_SPACES = " \t\n\x0b\f\r"


def fold_ascii(text: Column) -> Column:
    """A-Z to a-z, every other character unchanged.

    ``lower`` does the same on pure ASCII text and is much faster there.
    """
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_keys(text: Column, min_chars: int) -> Column:
    """One 64-bit hash per line of ``text``; NULL for lines too short to judge."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(_SPACES))
        return F.when(F.length(bare) >= min_chars, F.xxhash64(bare))

    return F.transform(F.split(fold_ascii(text), "\n"), key)


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Remove each line found in ``min_docs`` documents or more, but for one holder.

    Lines are compared without white space at their ends and without regard
    to ASCII case; shorter ones than ``min_chars`` code points always stay.
    A repeated line stays, with all its occurrences, in the document with the
    largest id. The kept lines are joined in their order.

    Returns the rows of ``docs`` with the new text, ``n_lines`` (before) and
    ``n_dropped``. A NULL or empty text is one empty line and gives an empty
    text. Each row counts as a document, also where ids repeat; a NULL id
    sorts below all others. A document that loses all lines stays as an empty
    text.

    Documents per line are counted with partial aggregation, so a line in a
    third of all documents reaches its counter as one row per task. Only line
    positions travel afterwards, and the texts once.
    """
    source = packed(docs, id=column(id), text=F.coalesce(column(text), F.lit("")))
    keys = source.select("id", F.xxhash64("text").alias("text_key"), line_keys(F.col("text"), min_chars).alias("keys"))
    repeated = (
        keys.select("id", F.explode(F.array_distinct("keys")).alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("holders"), F.max("id").alias("keeper"))
        .filter(F.col("holders") >= min_docs)
        .select("key", "keeper")
    )
    dropped = (
        keys.select("id", "text_key", F.posexplode("keys").alias("position", "key"))
        .filter(F.col("key").isNotNull())
        .join(repeated, "key")
        .filter(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_key")
        .agg(F.collect_set("position").alias("dropped"))
        .select(F.col("id").alias("dropped_id"), F.col("text_key").alias("dropped_text"), "dropped")
    )
    joined = source.join(
        dropped,
        F.col("id").eqNullSafe(F.col("dropped_id")) & (F.xxhash64("text") == F.col("dropped_text")),
        "left",
    )
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    split = joined.select("row", "text", "dropped", F.size(lines).cast("long").alias("n_lines"), lines.alias("lines"), kept.alias("kept"))
    return unpacked(
        split,
        docs.columns,
        **{text: F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform("kept", lambda p: F.get("lines", p)), "\n"))},
        n_lines=F.col("n_lines"),
        n_dropped=F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
    )
