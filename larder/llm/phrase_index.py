"""Find the phrases of benchmark items in a training corpus, through an index of word positions.

The index is a stored table. Each row is the inverted index of a block of whole
documents: its distinct terms in order, and for each the sorted positions
where it stands. Any number of benchmarks can be looked up in it later without
reading the texts again, and no posting is ever shuffled, however common its
term.

A phrase is looked up from its rarest term in the block: the places of that
term, moved back by its offset in the phrase, are intersected with the lists of
the other terms, next rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import column
from larder.llm.words import words_of
from larder.sources.storage import run_folder

#: Positions left free between two documents, so that no phrase reaches across.
GAP = 64
#: Words of items that are sent to the tasks at once, 8 bytes each.
PART_WORDS = 1 << 21
#: Candidate places that are intersected at once.
PLACES = 1 << 21

INDEX_SCHEMA = "block long, ids array<long>, sizes array<int>, terms array<long>, ends array<int>, positions binary"
MATCH_SCHEMA = "block long, document int, item long, exact boolean, first int, last int"


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for words in words_of(batch.column("text"), fold_case=True, digits=True):
            order = np.argsort(words.hash, kind="stable")
            terms = words.hash[order]
            last = np.ones(len(terms), dtype=bool)
            last[:-1] = terms[1:] != terms[:-1]
            positions = (np.arange(len(order)) + words.row * GAP)[order]
            steps = np.diff(positions, prepend=0).astype(np.int32)
            row = {
                "block": [block],
                "ids": [batch.column("id").slice(words.first, words.last - words.first).to_pylist()],
                "sizes": [np.diff(words.bounds)],
                "terms": [terms[last].view(np.int64)],
                "ends": [np.flatnonzero(last) + 1],
                "positions": [pa.compress(steps, "zstd", asbytes=True)],
            }
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types)], names=list(row))
            block += 1


def write_phrase_index(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> None:
    """Store the index of all words of ``docs`` at ``path``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII;
    A-Z counts as a-z. NULL and empty texts have no words. Every row is a
    document of its own, also where ids are NULL or repeat.
    """
    docs.select(column(id).cast("long").alias("id"), column(text).alias("text")).mapInArrow(_index_blocks, INDEX_SCHEMA).write.parquet(path)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), fold_case=True, digits=True):
            terms = pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(words.hash.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item").slice(words.first, len(terms)), terms], names=["item", "terms"])


def _phrases(items: pa.Table, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows of all items: the item of each and its terms, one matrix per length."""
    sequences = [np.asarray(t, dtype=np.int64).view(np.uint64) for t in items.column("terms").to_numpy()]
    numbers = items.column("item").to_numpy()
    for length in sorted({min(len(s), window) for s in sequences} - {0}):
        own = [(n, s) for n, s in zip(numbers, sequences) if len(s) == length or len(s) > length == window]
        views = [np.lib.stride_tricks.sliding_window_view(s, length) for _, s in own]
        yield np.repeat([n for n, _ in own], [len(v) for v in views]), np.concatenate(views)


def _places(terms: np.ndarray, starts: np.ndarray, keys: np.ndarray, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Where phrases stand: phrase, first and last position, and whether word by word.

    ``keys`` holds all postings in order, a term's number above its position.
    """
    at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    here = np.flatnonzero((terms[at] == phrases).all(axis=1))
    at = at[here]
    lengths = starts[at + 1] - starts[at]
    rarest = np.argsort(lengths, axis=1, kind="stable")
    fewest = np.take_along_axis(lengths, rarest[:, :1], axis=1)[:, 0]
    total = np.cumsum(fewest)
    begin = 0
    while begin < len(here):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] - fewest[begin] + PLACES, side="right")))
        counts = fewest[begin:end]
        which = np.repeat(np.arange(begin, end), counts)
        offset = rarest[which, 0]
        posting = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[at[which, offset]]
        low = high = keys[posting] & 0xFFFFFFFF
        start = low - offset
        exact = np.ones(len(which), dtype=bool)
        for k in range(1, phrases.shape[1]):
            offset = rarest[which, k]
            wanted = (at[which, offset] << 32) + start + offset
            after = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[after]
            if slop:
                before = keys[np.maximum(after - 1, 0)]
                found = np.where(np.abs(before - wanted) < np.abs(found - wanted), before, found)
            near = np.flatnonzero(np.abs(found - wanted) <= slop)
            place = found[near] & 0xFFFFFFFF
            exact = exact[near] & (found[near] == wanted[near])
            which, start, low, high = which[near], start[near], np.minimum(low[near], place), np.maximum(high[near], place)
        yield here[which], low, high, exact
        begin = end


def _matches(items, window: int, slop: int):
    """Stretches of words in each document that phrases of one item cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = list(_phrases(items.value, window))
        for batch in batches:
            for row in range(len(batch)):
                block, sizes, terms, ends = (batch.column(c)[row] for c in ("block", "sizes", "terms", "ends"))
                terms = terms.values.to_numpy().view(np.uint64)
                if not len(terms):
                    continue
                starts = np.append(0, ends.values.to_numpy()).astype(np.int64)
                steps = np.frombuffer(pa.decompress(batch.column("positions")[row].as_buffer(), int(starts[-1]) * 4, "zstd"), dtype=np.int32)
                keys = np.cumsum(steps, dtype=np.int64) + (np.repeat(np.arange(len(terms)), np.diff(starts)) << 32)
                sizes = sizes.values.to_numpy().astype(np.int64)
                firsts = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * GAP
                found = [(item[which], exact, low, high) for item, matrix in phrases for which, low, high, exact in _places(terms, starts, keys, matrix, slop)]
                if found:
                    item, exact, low, high = (np.concatenate(c) for c in zip(*found))
                    yield _stretches(block.as_py(), firsts, item, exact, low, high)

    return run


def _stretches(block: int, firsts: np.ndarray, item: np.ndarray, exact: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """Join places of one item that overlap or touch."""
    document = np.searchsorted(firsts, low, side="right") - 1
    order = np.lexsort((low, document, exact, item))
    item, exact, low, high, document = (c[order] for c in (item, exact, low, high, document))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (document[1:] != document[:-1])
    group = np.cumsum(new) << 32
    reach = np.maximum.accumulate(group + high)
    new[1:] |= group[1:] + low[1:] > reach[:-1] + 1
    begin = np.flatnonzero(new)
    last = (reach & 0xFFFFFFFF)[np.append(begin[1:], len(new)) - 1] if len(new) else begin
    own = firsts[document[begin]]
    columns = [np.full(len(begin), block), document[begin].astype(np.int32), item[begin], exact[begin]]
    columns += [(low[begin] - own).astype(np.int32), (last - own).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "document", "item", "exact", "first", "last"])


def find_phrases(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10, slop: int = 0) -> DataFrame:
    """Where documents of a stored ``index`` hold phrases of ``items``.

    A phrase is any ``window`` consecutive words of an item, or the whole item
    if it is shorter. With ``slop``, up to 31, a phrase also counts as near,
    not ``exact``, where each word stands at most that far from its place
    beside the rarest one. One row per stretch of words that phrases of one
    item cover: ``block`` and ``document`` (a document's place in the index),
    ``item_id``, ``exact``, ``first`` and ``last`` word from 0.

    Items without words match nothing. Items are sent to the tasks in parts of
    about ``PART_WORDS`` words, with one pass over the index for each, so their
    number has no limit.
    """
    spark = index.sparkSession
    folder = run_folder(spark, "phrases")
    numbered = items.select(column(item_id).alias("item_id"), column(text).alias("text")).distinct()
    numbered.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text").write.parquet(f"{folder}/items")
    numbered = spark.read.parquet(f"{folder}/items")
    numbered.select("item", "text").mapInArrow(_item_terms, "item long, terms array<long>").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    parts = -(-(terms.agg(F.sum(F.size("terms").cast("long"))).first()[0] or 0) // PART_WORDS)
    for part in range(parts):
        sent = spark.sparkContext.broadcast(terms.filter(F.pmod(F.hash("item", F.lit(1)), F.lit(parts)) == part).toArrow())
        index.select("block", "sizes", "terms", "ends", "positions").mapInArrow(_matches(sent, window, slop), MATCH_SCHEMA).write.parquet(f"{folder}/matches/part={part}")
        sent.destroy()
    found = spark.read.schema(MATCH_SCHEMA).parquet(f"{folder}/matches") if parts else spark.createDataFrame([], MATCH_SCHEMA)
    return found.join(numbered.select("item", "item_id"), "item").drop("item", "part")


def contamination(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", window: int = 10, slop: int = 0) -> DataFrame:
    """How much of each document stands in ``items`` too.

    Per row of ``docs``: ``id`` (a whole number), ``n_words``, ``n_hit`` (words
    inside an exact phrase of any item), ``items`` and, with ``slop``,
    ``near_items`` (ids of the items found word by word, or nearly so; sorted as
    text). See ``find_phrases`` for what a phrase is. Rows with NULL or repeated
    ids are judged each by itself; items with a NULL id count in ``n_hit`` only.
    """
    path = f"{run_folder(docs.sparkSession, 'phrase-index')}/index"
    write_phrase_index(docs, path, id, text)
    index = docs.sparkSession.read.parquet(path)
    found = find_phrases(index, items, item_id, "text", window, slop).groupBy("block", "document")
    listed = F.col("item_id").cast("string")
    hits = found.agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("first", "last")))).alias("stretches"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), listed))).alias("items"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), listed))).alias("near_items"),
    )
    # Stretches of several items overlap; only what lies beyond the last word so far is new.
    none = F.struct(F.lit(0).alias("words"), F.lit(-1).alias("reach"))
    covered = F.aggregate(
        "stretches",
        none,
        lambda s, x: F.struct(
            (s["words"] + F.greatest(F.lit(0), x["last"] - F.greatest(s["reach"], x["first"] - 1))).alias("words"),
            F.greatest(s["reach"], x["last"]).alias("reach"),
        ),
    )["words"]
    no_items = F.array().cast("array<string>")
    documents = index.select("block", F.posexplode(F.arrays_zip("ids", "sizes")).alias("document", "own"))
    return documents.join(hits, ["block", "document"], "left").select(
        F.col("own.ids").alias("id"),
        F.col("own.sizes").cast("long").alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", no_items).alias("items"),
        F.coalesce("near_items", no_items).alias("near_items"),
    )
