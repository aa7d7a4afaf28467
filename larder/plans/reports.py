"""Business reports over the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators import wordcloud
from larder.sources.storage import run_folder
from larder.sources.tables import MENU_ITEMS, ORDERS, RESTAURANTS, read_table

#: Level names by grouping id: one bit for each column that is summed over.
LEVELS = {0: "restaurant", 1: "category", 3: "day", 7: "total"}


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, items and revenue per restaurant, category and day, with subtotals.

    Revenue uses the list price and leaves out orders without one, which
    ``unpriced`` counts. Orders are summed per restaurant and dish before
    prices are looked up, so a very popular restaurant is a few rows in the
    joins; the subtotals then come from one pass over these sums.
    """
    sold = (
        read_table(spark, tables_dir, ORDERS)
        .groupBy(F.col("created_at").cast("date").alias("day"), "restaurant_id", "menu_item_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity").cast("bigint")).alias("items"))
    )
    categories = read_table(spark, tables_dir, RESTAURANTS).select(F.col("id").alias("eatery"), "category")
    prices = read_table(spark, tables_dir, MENU_ITEMS).select(F.col("id").alias("dish"), "price")
    priced = sold.join(categories, F.col("restaurant_id") == F.col("eatery"), "left").join(prices, F.col("menu_item_id") == F.col("dish"), "left")
    revenue = F.col("items").cast("decimal(20,0)") * F.col("price")
    measures = priced.select(
        "day",
        "category",
        "restaurant_id",
        "orders",
        "items",
        F.coalesce(revenue.cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("revenue"),
        F.when(F.col("price").isNull(), F.col("orders")).otherwise(0).alias("unpriced"),
    )
    columns = [F.col(c) for c in ("day", "category", "restaurant_id")]
    rolled = measures.rollup(*columns).agg(
        F.grouping_id().alias("grouping"), *[F.sum(c).alias(c) for c in ("orders", "items", "revenue", "unpriced")]
    )
    level = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])
    return rolled.select(
        F.element_at(level, F.col("grouping").cast("int")).alias("level"),
        *columns,
        "orders",
        "items",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("unpriced").cast("bigint").alias("unpriced"),
    )


#: What the sales report returns, as DuckDB SQL over the same tables.
SALES_REPORT_SQL = """
WITH sold AS (
  SELECT CAST(o.created_at AS DATE) AS day, e.category, o.restaurant_id, o.quantity, d.price
  FROM food_orders o LEFT JOIN eateries e ON o.restaurant_id = e.id LEFT JOIN dishes d ON o.menu_item_id = d.id
)
SELECT CASE GROUPING(day, category, restaurant_id) WHEN 0 THEN 'restaurant' WHEN 1 THEN 'category' WHEN 3 THEN 'day' ELSE 'total' END AS level,
  day, category, restaurant_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS items,
  CAST(coalesce(sum(CAST(quantity * price AS DECIMAL(38, 2))), 0) AS DECIMAL(38, 2)) AS revenue,
  count(*) FILTER (WHERE price IS NULL) AS unpriced
FROM sold GROUP BY ROLLUP (day, category, restaurant_id)
"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first ordered in a week, how many ordered again in each later week.

    Each customer is reduced to the set of weeks with an order, within every
    task before the shuffle, so a customer with very many orders stays small.
    """
    orders = read_table(spark, tables_dir, ORDERS).filter("customer_id is not null and created_at is not null")
    week = F.date_trunc("week", "created_at").cast("date")
    active = orders.groupBy("customer_id").agg(F.collect_set(week).alias("weeks"))
    cohort = F.array_min("weeks")
    counts = (
        active.select(cohort.alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # From here on there is at most one row for two weeks of the calendar.
    last = F.max("week").over(Window.partitionBy())
    returned = F.map_from_entries(F.collect_list(F.struct("week", "customers")))
    cohorts = counts.withColumn("last", last).groupBy("cohort_week", "last").agg(returned.alias("returned"))
    later = F.sequence(F.lit(0), F.floor(F.datediff("last", "cohort_week") / 7).cast("int"))
    rows = cohorts.select("cohort_week", F.explode(later).alias("weeks_later"), "returned")
    customers = F.coalesce(F.try_element_at("returned", F.date_add("cohort_week", F.col("weeks_later") * 7)), F.lit(0))
    return rows.select(
        "cohort_week", "weeks_later", customers.alias("customers"), (customers / F.element_at("returned", F.col("cohort_week"))).alias("share")
    )


#: What the retention report returns, as DuckDB SQL over the same tables.
CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', created_at) AS DATE) AS week
  FROM food_orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS size FROM cohorts GROUP BY ALL),
weeks AS (
  SELECT cohort_week, size, unnest(range(0, (SELECT max(week) FROM active) - cohort_week + 1, 7)) AS days FROM sizes
)
SELECT w.cohort_week, CAST(days // 7 AS INTEGER) AS weeks_later, count(a.customer_id) AS customers, count(a.customer_id) / size AS share
FROM weeks w LEFT JOIN (SELECT * FROM active JOIN cohorts USING (customer_id)) a
  ON a.cohort_week = w.cohort_week AND a.week = w.cohort_week + CAST(days AS INTEGER)
GROUP BY w.cohort_week, days, size
"""


def word_cloud_by_week(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The word cloud of the seven days up to each day, from stored daily summaries.

    Summaries are stored by day under ``path``; running a day again replaces its
    own. Any period is put together from them, without the descriptions.
    """
    path = path or f"{run_folder(spark, 'word-cloud')}/days"
    summaries = wordcloud.daily_summaries(read_table(spark, tables_dir, ORDERS))
    summaries.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return wordcloud.period_words(spark.read.schema(summaries.schema).parquet(path))
