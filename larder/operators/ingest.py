"""Checks and preparation of rows entering the operational tables.

Covers request validation, column defaults, new id assignment, declared
constraints and foreign keys, all as set operations over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import requests as R
from larder.functions.timestamps import micros_to_timestamp
from larder.operators.ranking import with_position


def validate(requests: DataFrame, rules: str = "api") -> DataFrame:
    """``request_id, valid, errors`` for each request under the API or form rules."""
    errors = R.request_errors("body", rules)
    return requests.select("request_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with typed body fields and API errors.

    Adds customer_id, restaurant_id, menu_item_id, quantity (BIGINT, NULL when
    not an integer), description (NULL when not a string), has_quantity and
    errors. The body is parsed once into a VARIANT.
    """
    # Parse in a projection, then pass the result through a one-row generator
    # so later filters cannot copy the parse into themselves.
    computed = requests.select(
        *requests.columns,
        R.parse_body("body").alias("_v0"),
        R.request_errors("body", "api").alias("_errors0"),
    )
    staged = computed.select(
        *requests.columns,
        F.inline(F.array(F.struct(F.col("_v0").alias("_v"), F.col("_errors0").alias("errors")))),
    )
    fields = {name: R.field(F.col("_v"), name) for name in R.REQUEST_FIELDS}
    return staged.select(
        *requests.columns,
        *[R.as_integer(fields[n]).alias(n) for n in R.INTEGER_FIELDS],
        F.when(R.variant_type(fields["description"]) == "STRING", F.try_variant_get(fields["description"], "$", "string")).alias("description"),
        fields["quantity"].isNotNull().alias("has_quantity"),
        F.col("_v").isNotNull().alias("is_object"),
        "errors",
    )


def apply_defaults(parsed: DataFrame) -> DataFrame:
    """Fill an omitted quantity with 1 and created_at with the request time.

    Only an absent key is defaulted; an explicit null stays NULL. Rows whose
    body is not a JSON object are dropped.
    """
    return parsed.filter(F.col("is_object")).select(
        "request_id",
        F.when(F.col("has_quantity"), F.col("quantity")).otherwise(F.lit(1).cast("bigint")).alias("quantity"),
        F.col("received_at").alias("created_at"),
    )


def id_high_water_mark(orders: DataFrame, id_col: str = "id") -> int:
    """The largest existing id (0 for an empty table), computed by Spark.

    Ids continue from this mark, like a database sequence; carry it forward
    between loads rather than recomputing it after deletes.
    """
    return orders.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).first()[0]


def assign_ids(rows: DataFrame, start: int, order_by: list, id_col: str = "order_id") -> DataFrame:
    """Give rows ids ``start + 1, start + 2, ...`` in the order ``order_by``.

    Ranks come from a range-partitioned sort, not a single-partition window.
    """
    ranked = with_position(rows, order_by, "_rank")
    return ranked.withColumn(id_col, F.lit(start).cast("bigint") + F.col("_rank")).drop("_rank")


def utc_wall_clock(ts: str) -> "F.Column":
    """A TIMESTAMP instant as TIMESTAMP_NTZ of its UTC wall clock."""
    return micros_to_timestamp(F.unix_micros(F.col(ts)), whole_seconds=False)


# Declared constraints of the operational tables, as (table, column, rule, limit).
NOT_NULL_RULES = (
    ("diners", "name"),
    ("eateries", "name"),
    ("dishes", "name"),
    ("dishes", "price"),
    ("food_orders", "quantity"),
)
LENGTH_RULES = (
    ("diners", "name", 100),
    ("diners", "email", 150),
    ("eateries", "name", 150),
    ("eateries", "category", 100),
    ("dishes", "name", 150),
)
# NUMERIC(10,2) allows 8 digits before the decimal point.
PRECISION_RULES = (("dishes", "price", 8),)


def duplicate_ids(table: DataFrame, key: str = "id") -> DataFrame:
    """Each key that more than one row has, once."""
    return table.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key)


def constraint_flags(name: str, table: DataFrame) -> DataFrame:
    """Per row of a table: ``id`` and an array of (column_name, rule) broken."""
    checks = []
    for t, c in NOT_NULL_RULES:
        if t == name:
            checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))))
    for t, c, limit in LENGTH_RULES:
        if t == name:
            checks.append(F.when(F.char_length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"))))
    for t, c, digits in PRECISION_RULES:
        if t == name:
            checks.append(F.when(F.abs(F.col(c)) >= F.lit(10**digits), F.struct(F.lit(c).alias("column_name"), F.lit("precision").alias("rule"))))
    dup = duplicate_ids(table).withColumn("_dup", F.lit(True))
    flagged = table.join(dup, "id", "left")
    checks.append(F.when(F.col("_dup"), F.struct(F.lit("id").alias("column_name"), F.lit("primary_key").alias("rule"))))
    return flagged.select("id", F.array_compact(F.array(*checks)).alias("broken"))


def constraint_violations(tables: dict) -> DataFrame:
    """``table_name, id, column_name, rule`` for every broken constraint."""
    out = None
    for name, table in tables.items():
        rows = constraint_flags(name, table).select(
            F.lit(name).alias("table_name"), "id", F.explode("broken").alias("b")
        ).select("table_name", "id", F.col("b.column_name").alias("column_name"), F.col("b.rule").alias("rule"))
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()


def load_report(tables: dict) -> DataFrame:
    """``table_name, rows, violating`` per table."""
    out = None
    for name, table in tables.items():
        counts = constraint_flags(name, table).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.size("broken") > 0, F.lit(1))).alias("violating"),
        )
        out = counts if out is None else out.unionByName(counts)
    return out


# Declared foreign keys: (child table, child column, parent table).
FOREIGN_KEYS = (
    ("food_orders", "customer_id", "diners"),
    ("food_orders", "restaurant_id", "eateries"),
    ("food_orders", "menu_item_id", "dishes"),
    ("dishes", "restaurant_id", "eateries"),
)


def foreign_key_orphans(tables: dict) -> DataFrame:
    """``table_name, id, column_name, value`` for non-NULL keys without a parent."""
    out = None
    for child, column, parent in FOREIGN_KEYS:
        parents = tables[parent].select(F.col("id").alias("_pid")).distinct()
        orphans = (
            tables[child]
            .filter(F.col(column).isNotNull())
            .join(parents, F.col(column) == F.col("_pid"), "left_anti")
            .select(F.lit(child).alias("table_name"), "id", F.lit(column).alias("column_name"), F.col(column).alias("value"))
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def typed_table(table: DataFrame, schema) -> DataFrame:
    """Cast every column of ``table`` explicitly to its declared type."""
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
