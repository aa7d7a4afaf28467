"""Dashboard and gold aggregates over live orders.

All counts are partial aggregations (map-side combine), so a restaurant
holding a large share of orders costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import config
from larder.operators import wordcloud
from larder.operators.ranking import share_of_max, top_k


def gold_counts(orders: DataFrame, by: str) -> DataFrame:
    """Orders per value of ``by`` (restaurant name or category), NULL group kept."""
    return orders.groupBy(by).agg(F.count(F.lit(1)).alias("total_orders"))


def top_names(orders: DataFrame, by: str, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` values of ``by`` with most orders: position, name, count.

    NULL is left out; ties go by name in binary order.
    """
    counts = (
        orders.filter(F.col(by).isNotNull())
        .groupBy(F.col(by).alias("name"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k(counts, [F.desc("count"), F.asc("name")], k)
    return ranked.select("position", "name", "count")


def bar_shares(top: DataFrame) -> DataFrame:
    """Bar length of each top-k row as a percentage of the largest count."""
    return share_of_max(top, "count", "pct_of_max", scale=100.0).select("position", "name", "count", "pct_of_max")


def order_total(orders: DataFrame) -> DataFrame:
    """One row: ``total_orders``."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def dashboard_kpis(orders: DataFrame, cap: int | None = config.KPI_CAP) -> DataFrame:
    """Order total and the numbers of restaurant and category buckets.

    The bucket counts are capped at ``cap`` (the dashboard shows the length of
    its top-ten lists); ``cap=None`` gives the true distinct counts.
    """
    restaurants = F.count_distinct("restaurant")
    categories = F.count_distinct("category")
    if cap is not None:
        restaurants = F.least(restaurants, F.lit(cap).cast("bigint"))
        categories = F.least(categories, F.lit(cap).cast("bigint"))
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        restaurants.cast("bigint").alias("restaurants"),
        categories.cast("bigint").alias("categories"),
    )


def approx_name_counts(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct restaurant and category names.

    Sketches merge map-side, so this stays one small aggregation at any scale;
    the estimate is deterministic for a given input.
    """
    return orders.agg(
        F.approx_count_distinct("restaurant", rsd).cast("double").alias("restaurants"),
        F.approx_count_distinct("category", rsd).cast("double").alias("categories"),
    )


def analytics_summary(orders: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """One record: total orders plus the top-k restaurants and categories.

    One scan with grouping sets computes the total and both count tables; the
    two top-k cuts are bounded, and the final record is built from at most
    ``2k + 1`` rows.
    """
    counts = orders.groupingSets([["restaurant"], ["category"], []], "restaurant", "category").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid")
    )
    # gid bits: restaurant is bit 1, category bit 0 (1 = grouped out).
    by_restaurant = counts.filter((F.col("gid") == 1) & F.col("restaurant").isNotNull()).select(
        F.col("restaurant").alias("name"), "count"
    )
    by_category = counts.filter((F.col("gid") == 2) & F.col("category").isNotNull()).select(
        F.col("category").alias("name"), "count"
    )
    total = counts.filter(F.col("gid") == 3).select(F.lit("total").alias("list"), F.lit(0).alias("position"), F.lit(None).cast("string").alias("name"), "count")
    order = [F.desc("count"), F.asc("name")]
    parts = (
        total.unionByName(top_k(by_restaurant, order, k).select(F.lit("restaurant").alias("list"), "position", "name", "count"))
        .unionByName(top_k(by_category, order, k).select(F.lit("category").alias("list"), "position", "name", "count"))
    )

    def listed(name: str):
        entries = F.sort_array(F.collect_list(F.when(F.col("list") == name, F.struct("position", "name", "count"))))
        return F.transform(entries, lambda e: F.struct(e["name"].alias("name"), e["count"].alias("count")))

    return parts.agg(
        F.coalesce(F.max(F.when(F.col("list") == "total", F.col("count"))), F.lit(0)).cast("bigint").alias("total_orders"),
        listed("restaurant").alias("orders_by_restaurant"),
        listed("category").alias("orders_by_category"),
    )


def dashboard_snapshot(orders: DataFrame, k: int = config.TOP_K, words_k: int = config.TOP_WORDS_K, cap: int = config.KPI_CAP) -> DataFrame:
    """Everything one dashboard refresh shows, as one record.

    One pass over the live orders: every order contributes a
    ``(kind, key)`` pair for its restaurant, its category, the total and each
    description word, and a single partial aggregation counts them all. The
    top-k cuts are bounded, and the record is assembled from at most
    ``2k + words_k + 3`` rows without any join.
    """
    def pair(kind: str, key) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"))

    words = wordcloud.remove_stop_words(wordcloud.word_cloud_tokens("description"))
    pairs = F.concat(
        F.array(pair("restaurant", F.col("restaurant")), pair("category", F.col("category")), pair("total", F.lit(None))),
        F.transform(words, lambda w: pair("word", w)),
    )
    counts = (
        orders.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.kind").alias("kind"), F.col("p.key").alias("key"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    by_restaurant = counts.filter((F.col("kind") == "restaurant") & F.col("key").isNotNull()).select(F.col("key").alias("name"), "count")
    by_category = counts.filter((F.col("kind") == "category") & F.col("key").isNotNull()).select(F.col("key").alias("name"), "count")
    order = [F.desc("count"), F.asc("name")]
    empty = F.lit(None).cast("double")

    def tagged(df: DataFrame, tag: str, share: str, scale: float, base: float) -> DataFrame:
        return share_of_max(df, "count", "share", scale=scale, base=base).select(
            F.lit(tag).alias("list"), "position", "name", "count", F.col("share").alias("share")
        )

    kpis = counts.groupBy().agg(
        F.max(F.when(F.col("kind") == "total", F.col("count"))).alias("count"),
        F.count(F.when((F.col("kind") == "restaurant") & F.col("key").isNotNull(), F.lit(1))).alias("n_restaurants"),
        F.count(F.when((F.col("kind") == "category") & F.col("key").isNotNull(), F.lit(1))).alias("n_categories"),
    )
    kpi_rows = kpis.select(F.lit("total").alias("list"), F.lit(0).alias("position"), F.lit(None).cast("string").alias("name"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), empty.alias("share")).unionByName(
        kpis.select(F.lit("restaurants").alias("list"), F.lit(0).alias("position"), F.lit(None).cast("string").alias("name"), F.least(F.col("n_restaurants"), F.lit(cap)).cast("bigint").alias("count"), empty.alias("share"))
    ).unionByName(
        kpis.select(F.lit("categories").alias("list"), F.lit(0).alias("position"), F.lit(None).cast("string").alias("name"), F.least(F.col("n_categories"), F.lit(cap)).cast("bigint").alias("count"), empty.alias("share"))
    )
    word_counts = counts.filter(F.col("kind") == "word").select(F.col("key").alias("word"), "count")
    top_words = wordcloud.top_words(word_counts, words_k).withColumnRenamed("word", "name")
    parts = (
        kpi_rows.unionByName(tagged(top_k(by_restaurant, order, k), "restaurant", "pct_of_max", 100.0, 0.0))
        .unionByName(tagged(top_k(by_category, order, k), "category", "pct_of_max", 100.0, 0.0))
        .unionByName(tagged(top_words, "word", "weight", 30.0, 14.0))
    )

    def listed(tag: str, name: str, share: str):
        entries = F.sort_array(F.collect_list(F.when(F.col("list") == tag, F.struct("position", "name", "count", "share"))))
        return F.transform(entries, lambda e: F.struct(e["name"].alias(name), e["count"].alias("count"), e["share"].alias(share)))

    def scalar(tag: str):
        return F.coalesce(F.max(F.when(F.col("list") == tag, F.col("count"))), F.lit(0)).cast("bigint")

    return parts.agg(
        scalar("total").alias("total_orders"),
        scalar("restaurants").alias("restaurants"),
        scalar("categories").alias("categories"),
        listed("restaurant", "name", "pct_of_max").alias("top_restaurants"),
        listed("category", "name", "pct_of_max").alias("top_categories"),
        listed("word", "word", "weight").alias("top_words"),
    )
