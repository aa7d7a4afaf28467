"""Groups of near-duplicate documents by MinHash with tensored tables.

A document is the set of its word shingles. Tables of five-part MinHash keys
find likely pairs, but the parts are not drawn anew for each table: two small
collections of partial keys are combined pairwise, so that 8 x 12 = 96 tables
need 8 * 2 + 12 * 3 = 52 hash functions instead of 480. Every candidate is
then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import components
from larder.llm.rows import column, packed, unpacked
from larder.llm.words import Words, mix, words_of
from larder.sources.storage import run_folder

#: (partial keys, MinHash values in each) of the two collections.
TABLES = ((8, 2), (12, 3))

#: Text that a task hashes at once; the arrays beside it take some fifty times as much.
BLOCK_BYTES = 1 << 19

#: A set's parity sketch has this many bits; each shingle flips one.
PARITY_BITS = 1024

_random = np.random.Generator(np.random.PCG64(77))
_MULTIPLIERS = [_random.integers(1, 1 << 63, (count, width), dtype=np.uint64) * np.uint64(2) + np.uint64(1) for count, width in TABLES]


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block of texts, and where each text's begin.

    Texts with fewer words than ``length`` have their whole word sequence as
    only shingle, texts without words have none.
    """
    starts, hashes = words.runs(length)
    rows = words.row[starts]
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        hashes = np.concatenate([hashes, words.spans(words.bounds[short], words.bounds[short + 1])])
        rows = np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, np.searchsorted(rows, np.arange(words.last - words.first + 1))


def _parity_sketches(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One bit per cell: whether an odd number of the set's shingles fall into it.

    Two sketches differ in at most as many bits as their sets in shingles.
    """
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    cells = rows * PARITY_BITS + (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(cells, minlength=(len(bounds) - 1) * PARITY_BITS) & 1
    words = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(bounds), dtype=np.int32) * (PARITY_BITS // 64)), pa.array(words))


def _signatures(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), fold_case=True, block_bytes=BLOCK_BYTES):
                hashes, bounds = shingle_sets(words, length)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                firsts = bounds[full]
                parts = []
                for multipliers in _MULTIPLIERS:
                    keys = np.zeros((len(full), len(multipliers)), dtype=np.uint64)
                    for i, row in enumerate(multipliers):
                        for m in row:
                            least = np.minimum.reduceat(hashes * m, firsts) if len(full) else firsts.astype(np.uint64)
                            keys[:, i] = mix(keys[:, i] + least)
                    parts.append(keys)
                digests = [np.add.reduceat(mix(hashes + np.uint64(s)), firsts) if len(full) else firsts.astype(np.uint64) for s in (1, 2)]
                lists = []
                for keys in parts:
                    ends = np.zeros(len(sizes) + 1, dtype=np.int32)
                    ends[1:] = np.cumsum((sizes > 0) * keys.shape[1])
                    lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))))
                digest_columns = []
                for digest in digests:
                    spread = np.zeros(len(sizes), dtype=np.int64)
                    spread[full] = digest.view(np.int64)
                    digest_columns.append(pa.array(spread, mask=sizes == 0))
                own = [batch.column(c).slice(words.first, words.last - words.first) for c in ("id", "text_key")]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(sizes, pa.int64()), *digest_columns, *lists, _parity_sketches(hashes, bounds)],
                    names=["id", "text_key", "n_shingles", "set1", "set2", "left", "right", "parity"],
                )

    return run


def _confirm(length: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(len(batch), dtype=bool)
            sets = {side: _row_sets(batch.column(side), length) for side in ("text_a", "text_b")}
            for i, (a, b) in enumerate(zip(sets["text_a"], sets["text_b"])):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar[i] = 100 * shared >= percent * (len(a) + len(b) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar)], names=["a", "b", "similar"])

    return run


def _row_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    for words in words_of(texts, fold_case=True, block_bytes=BLOCK_BYTES):
        hashes, bounds = shingle_sets(words, length)
        for i in range(words.last - words.first):
            yield hashes[bounds[i] : bounds[i + 1]]


BITMAP_BITS = 24


def _probably_in(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in the one column of ``ids``.

    A bitmap of hashed ids, 2 MB whatever their number, is broadcast. It lets
    some other rows pass, but never drops one that is wanted.
    """
    place = F.pmod(F.xxhash64(column(ids.columns[0])), F.lit(1 << BITMAP_BITS))
    bitmap = (
        ids.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    own = F.pmod(F.xxhash64(column(key)), F.lit(1 << BITMAP_BITS))
    bit = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    hit = F.pmod(F.floor(byte / F.pow(F.lit(2.0), F.pmod(bit, F.lit(8)))), F.lit(2)) == 1
    return rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(own) == F.col("bucket")).filter(hit).select(*rows.columns)


def _similar_pairs(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = _probably_in(texts, "id", ids)
    both = pairs.join(wanted.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        wanted.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    judged = both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(length, percent), "a long, b long, similar boolean")
    return judged.filter("similar").select("a", "b")


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only where two parity sketches prove that the sets are too different."""
    flips = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return flips * (100 + percent) <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _first_shared(side: str, count: int) -> Column:
    """Index of the first partial key that the sketches of a pair have in common."""
    a, b = F.col(f"sketch_a.{side}"), F.col(f"sketch_b.{side}")
    return F.coalesce(*[F.when(a[i] == b[i], i) for i in range(count)])


def _candidates(buckets: DataFrame, labels: DataFrame | None, sketches: DataFrame, across: bool, percent: int) -> DataFrame:
    """Pairs (a, b) to compare in buckets that still hold more than one group.

    Each node is paired with the centre that it shares most buckets with, or
    ``across`` groups with every other node of its buckets whose sketch does
    not rule it out. Such a pair is taken from the first table that it shares.
    """
    if labels is None:
        labelled = buckets.withColumn("label", F.col("node"))
    else:
        labelled = buckets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    centres = labelled.groupBy("bucket").agg(F.min(F.struct("label", "node")).alias("centre"), F.max("label").alias("high"))
    mixed = labelled.join(centres.filter("centre.label < high").drop("high"), "bucket")
    if across:
        sketched = mixed.join(sketches, "node")
        left = sketched.select("bucket", "i", "j", F.col("node").alias("a"), F.col("label").alias("label_a"), F.col("sketch").alias("sketch_a"))
        right = sketched.select("bucket", F.col("node").alias("b"), F.col("label").alias("label_b"), F.col("sketch").alias("sketch_b"))
        once = (_first_shared("left", TABLES[0][0]) == F.col("i")) & (_first_shared("right", TABLES[1][0]) == F.col("j"))
        apart = F.col("label_a") < F.col("label_b")
        pairs = left.join(right, "bucket").filter(apart & once & _may_be_similar("sketch_a", "sketch_b", percent))
        return pairs.select("a", "b").distinct()
    tries = mixed.filter("label > centre.label").groupBy("node", F.col("centre.node").alias("centre")).agg(F.count(F.lit(1)).alias("shared"))
    best = tries.groupBy("node").agg(F.max(F.struct("shared", (-F.col("centre")).alias("centre"))).alias("best"))
    return best.select(F.col("node").alias("a"), (-F.col("best.centre")).alias("b"))


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of near-duplicates, without its text.

    Two documents are linked where ``100 * |A & B| >= percent * |A | B|`` for
    their sets of ``shingle_words``-word shingles (ASCII case ignored). A
    group is all that links reach. Per row of ``docs``: ``id``, ``text_key``
    (hash of the text), ``n_shingles`` (set size), ``component_id`` (smallest
    id in the group) and ``kept``, true for the document with that id. Ids
    are whole numbers.

    Texts without words, NULL ones too, are linked with nothing. Rows with a
    NULL id have a NULL ``component_id`` and are kept. Rows that repeat an id
    each follow their own text.

    Documents with equal sets are one node from the start. Members of a table
    bucket are first compared with one of them only, twice; where a bucket
    still holds separate groups, all pairs across these are compared, but for
    those that a sketch of the two sets proves too different. So no candidate
    is lost, and no bucket of copies is expanded into its pairs.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = docs.select(column(id).cast("long").alias("id"), column(text).alias("text"))
    keyed = texts.select("id", F.xxhash64("text").alias("text_key"), "text")
    schema = "id long, text_key long, n_shingles long, set1 long, set2 long, left array<long>, right array<long>, parity array<long>"
    keyed.mapInArrow(_signatures(shingle_words), schema).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    nodes = (
        signed.filter("id is not null and n_shingles > 0")
        .groupBy("set1", "set2")
        .agg(F.min("id").alias("node"), F.any_value("left").alias("left"), F.any_value("right").alias("right"), F.struct(F.any_value("n_shingles").alias("size"), F.any_value("parity").alias("parity")).alias("sketch"))
    )
    entries = (
        nodes.select("node", F.posexplode("left").alias("i", "l"), "right")
        .select("node", "i", "l", F.posexplode("right").alias("j", "r"))
        .select(F.xxhash64("i", "l", "j", "r").alias("bucket"), "node", "i", "j")
    )
    shared = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("bucket")
    entries.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    labels = None
    for step, across in enumerate((False, False, True)):
        pairs = _candidates(buckets, labels, nodes.select("node", F.struct("sketch.*", "left", "right").alias("sketch")), across, percent).checkpoint()
        _similar_pairs(pairs, texts, shingle_words, percent).write.parquet(f"{folder}/links/step={step}")
        labels = components(spark.read.parquet(f"{folder}/links")).select("node", F.col("component").alias("label"))

    grouped = signed.join(nodes.select("set1", "set2", "node"), ["set1", "set2"], "left").join(labels, "node", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("label", "node", "id"))
    return grouped.select("id", "text_key", "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with ``n_shingles``, ``component_id`` and ``kept`` of ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, id, text, shingle_words, percent).dropDuplicates(["id", "text_key"])
    source = packed(docs, own_id=column(id).cast("long"), own_key=F.xxhash64(column(text)))
    joined = source.join(groups, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")))
    return unpacked(joined, docs.columns, **{c: F.col(c) for c in ("n_shingles", "component_id", "kept")})
