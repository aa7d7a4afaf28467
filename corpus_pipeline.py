"""From raw documents to packed training sequences, in five stored stages.

Each stage takes all that the one before it kept and is written before the
next one reads it, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.mixing import mix_sources
from larder.llm.near_duplicates import near_duplicates
from larder.llm.packing import pack_documents
from larder.llm.queries import toxicity_model
from larder.llm.toxicity import score_toxicity
from larder.sources.storage import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a model learnt from ``labels``."""
    model = toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).filter("toxicity < 0.5").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that at least three of them share; each line keeps one holder."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates(docs).filter("kept").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned out to the target weights of their sources, shuffled."""
    return mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their text and their place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
