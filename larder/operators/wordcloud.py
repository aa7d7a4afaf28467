"""Word-cloud counts over order descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import config
from larder.functions.text import remove_stop_words, word_cloud_tokens
from larder.operators.ranking import share_of_max, top_k


def tokenize(orders: DataFrame, text: str = "description") -> DataFrame:
    """``order_id, words``: lower-cased ASCII words of each description."""
    return orders.select("order_id", word_cloud_tokens(text).alias("words"))


def without_stop_words(tokens: DataFrame, stop_words=config.STOP_WORDS) -> DataFrame:
    """Drop stop words from ``words``, keeping order and repeats."""
    return tokens.select("order_id", remove_stop_words("words", stop_words).alias("words"))


def word_counts(orders: DataFrame, text: str = "description", stop_words=config.STOP_WORDS) -> DataFrame:
    """``word, count`` over all descriptions, repeats within one text counted.

    Words are exploded and counted with a partial aggregation, so common
    words are combined map-side before the shuffle.
    """
    words = remove_stop_words(word_cloud_tokens(text), stop_words)
    return (
        orders.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(counts: DataFrame, k: int = config.TOP_WORDS_K) -> DataFrame:
    """``position, word, count`` of the ``k`` most frequent words, ties by word."""
    return top_k(counts, [F.desc("count"), F.asc("word")], k).select("position", "word", "count")


def cloud_weights(top: DataFrame) -> DataFrame:
    """Font weight ``14 + count / max(count) * 30`` for each top word."""
    return share_of_max(top, "count", "weight", scale=30.0, base=14.0).select("position", "word", "count", "weight")


def daily_summaries(orders: DataFrame, days: int = 7, k: int = config.TOP_WORDS_K, tolerance: float = 0.009) -> DataFrame:
    """``day, word, count``: what each day adds to the word clouds of periods of up to ``days`` days.

    A day leaves out words that are too rare to matter: those counted at most
    ``tolerance / days`` times as often as its ``k``-th word. The ``k``-th word of a
    period is at least as frequent as that of any of its days, so all that a
    period lacks of one word is at most ``tolerance`` of its ``k``-th count. The size
    of a summary thus follows the spread of the words, not the number of orders.

    A day has a row without a word where orders have none, so every day with an
    order is there. Orders without a creation time are left out.
    """
    words = remove_stop_words(word_cloud_tokens("description"), config.STOP_WORDS)
    dated = orders.filter(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("day"), F.explode_outer(words).alias("word"))
    counts = dated.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    # The rank limit keeps k rows of a day in every task before they are brought together.
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("count")))
    least = (
        counts.filter(F.col("word").isNotNull()).withColumn("rank", rank).filter(F.col("rank") <= k)
        .groupBy("day").agg(F.when(F.count(F.lit(1)) == k, F.min("count") * F.lit(tolerance / days)).alias("least"))
    )
    matters = F.col("word").isNull() | F.coalesce(F.col("count") > F.col("least"), F.lit(True))
    return counts.join(least, "day", "left").filter(matters).select("day", "word", "count")


def period_words(summaries: DataFrame, days: int = 7, k: int = config.TOP_WORDS_K) -> DataFrame:
    """``period_end, position, word, count``: the ``k`` most frequent words of the ``days`` days up to each day."""
    ends = summaries.select(F.col("day").alias("period_end")).distinct()
    later = F.sequence("day", F.date_add("day", days - 1))
    counts = (
        summaries.filter(F.col("word").isNotNull())
        .select(F.explode(later).alias("period_end"), "word", "count")
        .join(ends, "period_end", "left_semi")
        .groupBy("period_end", "word")
        .agg(F.sum("count").cast("double").alias("count"))
    )
    position = F.row_number().over(Window.partitionBy("period_end").orderBy(F.desc("count"), "word"))
    return counts.withColumn("position", position).filter(F.col("position") <= k).select("period_end", "position", "word", "count")
