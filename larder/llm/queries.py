"""The corpus operators applied to whole tables: ``query(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.fingerprints import likeness, merkle_tree, rendered
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.mixing import mix_sources
from larder.llm.near_duplicates import near_duplicate_groups
from larder.llm.nearest import nearest_neighbours
from larder.llm.packing import pack_documents
from larder.llm.phrase_index import contamination
from larder.llm.repeated_passages import drop_repeated_passages
from larder.llm.secrets import FORMATS, find_secrets
from larder.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from larder.llm.warc import page_records, read_warc, write_warc
from larder.operators.ranking import with_position
from larder.sources.storage import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def lines_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that three documents or more share, as digests."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each text, of an edited copy, and their likeness.

    The edited copy ends with the beginning of the next document by
    descending id (after the last comes the first) instead of its own second
    half. Ids are ranked without their texts; then every text is sent once
    by its own id and at most half of it once more, to the document whose
    edit needs it. Ids are unique and not NULL.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranked = with_position(docs.select("doc_id", F.length("text").alias("n_chars")), [F.desc("doc_id"), F.col("n_chars")])
    total = ranked.count()
    givers = ranked.select(F.col("doc_id").alias("giver"), F.when(F.col("position") == 1, total).otherwise(F.col("position") - 1).alias("position"))
    takers = ranked.select(F.col("doc_id").alias("taker"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"), "position")
    wanted = givers.join(takers, "position").drop("position")
    given = docs.join(wanted, F.col("doc_id") == F.col("giver")).select(
        "taker",
        F.substring("text", F.lit(1), F.col("half")).alias("ending"),
        merkle_tree(F.col("text")).alias("next_tree"),
    )
    n_chars = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 2).cast("int")), F.col("ending"))
    trees = (
        docs.join(given, F.col("doc_id") == F.col("taker"))
        .select("doc_id", "text", edited.alias("edited"), "next_tree")
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            merkle_tree(F.col("text")).alias("tree"),
            merkle_tree(F.col("edited")).alias("edited_tree"),
            "next_tree",
        )
    )
    return trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        rendered(F.col("tree")).alias("fingerprint"),
        rendered(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, with a digest of the known formats' spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs)
    kinds = [f[0] for f in FORMATS]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    counts = [count(kind) for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of each document, on two-word shingles at 80 percent."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=2, percent=80).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def passages_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of twenty words that occur earlier, as digests."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _held_out(doc_id):
    """A fifth of the documents, never used for learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the toxic documents in ``labels``, held-out documents excepted."""
    labels = labels.filter(~_held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return train_toxicity(docs.filter(~_held_out(F.col("doc_id"))), labels.filter("toxic = 1").select("doc_id"), prior)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that a fifth of the labels can judge."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, _table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(rows, rows.filter("vec_id % 50 = 0"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated or thinned out so that small sources weigh more, in random order."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document, with its text and its place in training sequences of 8,192 characters.

    No sequence holds two documents of one group of near-duplicates. A
    document without an id is grouped under a hash of its text.
    """
    docs = _table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    groups = near_duplicate_groups(docs.select(F.coalesce("doc_id", F.xxhash64(text)).alias("doc_id"), text.alias("text")))
    path = f"{run_folder(spark, 'packing')}/groups"
    groups.select("text_key", "component_id").write.parquet(path)
    # Equal texts without words have no group in common, so the text decides.
    clusters = spark.read.parquet(path).groupBy("text_key").agg(F.min("component_id").alias("cluster"))
    return pack_documents(docs, clusters=clusters)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and list what the archives hold."""
    path = f"{run_folder(spark, 'archives')}/pages"
    write_warc(page_records(_table(spark, tables_dir, "pages")), path)
    records = read_warc(spark, path, ["record_id", "record_type", "payload_digest", "refers_to", "payload_bytes"])

    def page(name: str):
        return F.regexp_extract(name, r"(-?[0-9]+)>$", 1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in phrases of benchmark items, and in which items'."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
