"""Remove passages that an earlier document, or an earlier place, already holds.

Two passes find repeated windows of words. The first gathers a count-min
sketch: each window is represented by the smallest hash among the short grams
inside it, and all places of such grams are counted in two rows of cells, one
merged sketch for the whole corpus. Equal windows have equal representatives,
so a window whose estimate is one is unique. The second pass groups the exact
hashes of the other windows only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.rows import column, packed, unpacked
from larder.llm.words import Words, words_of

GRAM_WORDS = 10
#: Cells come in pages of 2**16, the unit in which partial sketches are merged.
PAGE_BITS = 16
MAX_CELL_BITS = 29
SKETCH_ROWS = 2


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def _representatives(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the representative of each, and the grams to count."""
    starts, _ = words.runs(window)
    gram = min(GRAM_WORDS, window)
    if not len(starts):
        none = np.zeros(0, dtype=np.uint64)
        return starts, none, none
    at = np.arange(len(words.row) - gram + 1)
    grams = words.spans(at, at + gram)
    span = window - gram + 1
    least = _sliding(grams, span, np.minimum)
    inside = np.zeros(len(least), dtype=bool)
    inside[starts] = True
    # A gram counts where it is the smallest of any window around it.
    padded = np.zeros(len(grams) + span - 1, dtype=np.uint64)
    padded[span - 1 : span - 1 + len(least)] = np.where(inside, least, 0)
    return starts, least[starts], grams[_sliding(padded, span, np.maximum) == grams]


def _cells(representatives: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((representatives >> np.uint64(32 * row)) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _partial_sketch(window: int, bits: int):
    """One sketch per task, as the occupied cells of each page; a cell hit more than once comes twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[list[np.ndarray]] = [[] for _ in range(SKETCH_ROWS)]
        for batch in batches:
            for words in words_of(batch.column("text")):
                _, _, grams = _representatives(words, window)
                for row in range(SKETCH_ROWS):
                    gathered[row].append(_cells(grams, row, bits).astype(np.uint32))
            if sum(map(len, gathered[0])) > 1 << 22:
                yield from _pages(gathered)
                gathered = [[] for _ in range(SKETCH_ROWS)]
        yield from _pages(gathered)

    return run


def _pages(gathered: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for row, parts in enumerate(gathered):
        cells = np.sort(np.concatenate(parts)) if parts else np.zeros(0, dtype=np.uint32)
        third = np.zeros(len(cells), dtype=bool)
        third[2:] = cells[2:] == cells[:-2]
        cells = cells[~third]
        pages, firsts = np.unique(cells >> PAGE_BITS, return_index=True)
        places = (cells & ((1 << PAGE_BITS) - 1)).astype(np.uint16)
        found = [p.tobytes() for p in np.split(places, firsts[1:])] if len(pages) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(pages.astype(np.int64) * SKETCH_ROWS + row), pa.array(found, pa.binary())], names=["page", "places"]
        )


def _merged_pages(pages: pa.Table) -> pa.Table:
    """Add up the partial sketches of one page; a bit per cell tells whether it counts two or more."""
    places = np.frombuffer(b"".join(pages.column("places").to_pylist()), dtype=np.uint16)
    bits = np.packbits(np.bincount(places, minlength=1 << PAGE_BITS) >= 2).tobytes()
    return pa.table({"page": pages.column("page")[:1], "bits": pa.array([bits], pa.binary())})


def repeated_cells(texts: DataFrame, window: int, bits: int) -> list[np.ndarray]:
    """The merged sketch: per row a bitmap of cells that count two or more."""
    partial = texts.mapInArrow(_partial_sketch(window, bits), "page long, places binary")
    merged = partial.groupBy("page").applyInArrow(_merged_pages, "page long, bits binary")
    sketch = np.zeros((SKETCH_ROWS, 1 << max(0, bits - PAGE_BITS), (1 << PAGE_BITS) // 8), dtype=np.uint8)
    for page in merged.toLocalIterator():
        sketch[page["page"] % SKETCH_ROWS, page["page"] // SKETCH_ROWS] = np.frombuffer(page["bits"], dtype=np.uint8)
    return [row.ravel() for row in sketch]


def _stretches(flags: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of flagged neighbouring windows of one text."""
    follows = np.zeros(len(flags), dtype=bool)
    follows[1:] = flags[1:] & flags[:-1] & (rows[1:] == rows[:-1]) & (starts[1:] == starts[:-1] + 1)
    firsts = np.flatnonzero(flags & ~follows)
    ends = np.ones(len(flags), dtype=bool)
    ends[:-1] = ~follows[1:]
    return firsts, np.flatnonzero(flags & ends)


def _maybe_repeated(window: int, bits: int, sketch):
    """Windows that the sketch can't clear.

    Of equal windows in one block only the earliest is sent on; the others are
    known to be repeated and leave as whole stretches, with -1 for ``check`` and
    their own id for ``hash``. ``span`` holds the first word in its upper half,
    the end in its lower half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = sketch.value
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "text_key"))
            for words in words_of(batch.column("text"), block_bytes=4 << 20):
                starts, least, _ = _representatives(words, window)
                open_ = np.ones(len(starts), dtype=bool)
                for row, bitmap in enumerate(bitmaps):
                    cells = _cells(least, row, bits)
                    open_ &= (bitmap[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
                starts = starts[open_]
                rows = words.row[starts]
                owner = ids[words.first : words.last][rows]
                owner_key = keys[words.first : words.last][rows]
                first, second = words.spans(starts, starts + window), words.spans(starts, starts + window, 1)
                place = starts - words.bounds[rows]
                order = np.lexsort((place, owner, first))
                same = np.zeros(len(order), dtype=bool)
                same[1:] = first[order][1:] == first[order][:-1]
                leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
                later = same & ((owner[order] != owner[order][leader]) | (place[order] != place[order][leader]))
                known = np.zeros(len(order), dtype=bool)
                known[order] = later
                a, b = _stretches(known, rows, starts)
                sent = np.flatnonzero(~known)
                pick = np.concatenate([sent, a])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([first[sent].view(np.int64), owner[a]])),
                        pa.array(np.concatenate([(second[sent] >> np.uint64(33)).astype(np.int32), np.full(len(a), -1, np.int32)])),
                        pa.array(owner[pick], pa.int64()),
                        pa.array(owner_key[pick], pa.int32()),
                        pa.array((place[pick] << 32) + np.concatenate([place[sent], place[b]]) + window, pa.int64()),
                    ],
                    names=["hash", "check", "id", "text_key", "span"],
                )

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words in each text's ``spans``, and join the others by one space."""
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if spans.is_valid:
                spans = spans.values.to_numpy()
                depth = np.bincount(spans >> 32, minlength=len(words) + 1) - np.bincount(spans & 0xFFFFFFFF, minlength=len(words) + 1)
                words = list(compress(words, np.cumsum(depth) == 0))
            texts.append(b" ".join(words))
            n_removed.append(n_words[-1] - len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            names=["row", "text", "n_words", "n_removed"],
        )


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Remove every word inside a ``window`` of words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Words are runs of anything but ASCII white space and are compared as they
    are. All windows are judged on the input. The kept words are joined by one
    space; ``n_words`` and ``n_removed`` are added to the rows.

    NULL and empty texts have no words and give an empty text. Documents with
    a NULL id neither lose words nor count as earlier places. Rows that repeat
    an id and a text are equally early, so neither loses words to the other.

    The sketch has about four cells for each counted gram, up to 2**29 a row
    (64 MB as a bitmap). Beyond that it clears fewer windows, never wrongly.
    """
    spark = docs.sparkSession
    source = packed(docs, id=column(id).cast("long"), text=column(text))
    texts = source.filter("id is not null and text is not null").select("id", F.hash("text").alias("text_key"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_CELL_BITS, max(PAGE_BITS, math.ceil(math.log2(size / 10 + 1))))
    sketch = spark.sparkContext.broadcast(repeated_cells(texts.select("text"), window, bits))
    schema = "hash long, check int, id long, text_key int, span long"
    windows = texts.mapInArrow(_maybe_repeated(window, bits, sketch), schema)
    earlier = F.rank().over(Window.partitionBy("hash", "check").orderBy("id", "span"))
    repeated = (
        windows.withColumn("rank", earlier)
        .filter("check = -1 or rank > 1")
        .groupBy("id", "text_key")
        .agg(F.collect_list("span").alias("spans"))
        .select(F.col("id").alias("other_id"), F.col("text_key").alias("other_key"), "spans")
    )
    same = (F.col("id") == F.col("other_id")) & (F.hash("text") == F.col("other_key"))
    joined = source.join(repeated, same, "left").select("row", "text", "spans")
    schema = T.StructType(joined.schema.fields[:2]).add("n_words", "long").add("n_removed", "long")
    result = joined.mapInArrow(_without, schema)
    return unpacked(result, docs.columns, **{text: F.col("text")}, n_words=F.col("n_words"), n_removed=F.col("n_removed"))
