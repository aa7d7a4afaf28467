"""Dashboard jobs: gold counts, top lists, KPIs and the word cloud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import config
from larder.operators import analytics, wordcloud
from larder.plans import inputs
from larder.sources import sinks
from larder.sources.storage import run_folder


def _gold(spark: SparkSession, tables_dir: str, by: str, path: str | None) -> DataFrame:
    path = path or f"{run_folder(spark, 'gold')}/by_{by}"
    sinks.overwrite_table(analytics.gold_counts(inputs.live_named(spark, tables_dir), by), path)
    return spark.read.parquet(path)


def gold_by_restaurant(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Live orders per restaurant name, NULL group kept; the gold table is
    overwritten as a whole at ``path`` and read back."""
    return _gold(spark, tables_dir, "restaurant", path)


def gold_by_category(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Live orders per category, NULL group kept; overwritten as a whole at ``path``."""
    return _gold(spark, tables_dir, "category", path)


def live_order_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of live orders."""
    return analytics.order_total(inputs.live(spark, tables_dir, ()))


def top_restaurants(spark: SparkSession, tables_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The k restaurant names with most live orders."""
    return analytics.top_names(inputs.live_named(spark, tables_dir), "restaurant", k)


def top_categories(spark: SparkSession, tables_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The k categories with most live orders."""
    return analytics.top_names(inputs.live_named(spark, tables_dir), "category", k)


def entry_top_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten restaurants by live orders, straight from raw change messages."""
    return top_restaurants(spark, tables_dir)


def restaurant_bar_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten restaurant bars as a percentage of the largest."""
    return analytics.bar_shares(top_restaurants(spark, tables_dir))


def category_bar_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten category bars as a percentage of the largest."""
    return analytics.bar_shares(top_categories(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str, cap: int | None = config.KPI_CAP) -> DataFrame:
    """Order total with capped restaurant and category bucket counts."""
    return analytics.dashboard_kpis(inputs.live_named(spark, tables_dir), cap)


def analytics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total live orders with both top-ten lists, as one record."""
    return analytics.analytics_summary(inputs.live_named(spark, tables_dir))


def approx_live_restaurant_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct restaurant and category names among live orders."""
    return analytics.approx_name_counts(inputs.live_named(spark, tables_dir))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-cloud tokens of each live order's description."""
    return wordcloud.tokenize(inputs.live(spark, tables_dir, ("description",)))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-cloud tokens without stop words."""
    return wordcloud.without_stop_words(wordcloud.tokenize(inputs.live(spark, tables_dir, ("description",))))


def description_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over live order descriptions."""
    return wordcloud.word_counts(inputs.live(spark, tables_dir, ("description",)))


def top_words(spark: SparkSession, tables_dir: str, k: int = config.TOP_WORDS_K) -> DataFrame:
    """The k most frequent description words."""
    return wordcloud.top_words(description_word_counts(spark, tables_dir), k)


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = config.TOP_WORDS_K) -> DataFrame:
    """Top words for very large inputs.

    The distributed count is already exact and bounded per task (map-side
    combine, then a k-bounded merge), so the estimate equals the true count.
    """
    top = top_words(spark, tables_dir, k)
    return top.select("position", "word", F.col("count").cast("double").alias("count"))


def word_cloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty words with their font weights."""
    return wordcloud.cloud_weights(top_words(spark, tables_dir))


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard refresh as a single record.

    Columns: total_orders, restaurants, categories (capped KPIs),
    top_restaurants and top_categories (name, count, pct_of_max), and
    top_words (word, count, weight).
    """
    return analytics.dashboard_snapshot(inputs.live_named(spark, tables_dir, ("description",)))


def restaurant_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders per restaurant name and creation day, for trend charts.

    Columns: restaurant (NULL group kept), created_date (NULL when the order
    has no creation time), orders. One partial aggregation over live orders.
    """
    named = inputs.live_named(spark, tables_dir, ("created_at",))
    return named.groupBy("restaurant", F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("orders")
    )
