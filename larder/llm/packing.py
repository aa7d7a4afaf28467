"""Pack documents into training sequences of a fixed size."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.rows import column, packed, unpacked
from larder.sources.storage import run_folder

#: Work of one task: about this many sequences, and no more pieces than this.
SHARD_BINS = 1024
SHARD_PIECES = 8192


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """Bin and place within it for each item, largest items first.

    Bins are kept in order of the room left and carry bitmaps of the sources
    and duplicate clusters inside. The search starts at the tightest bin that
    has room and goes on until one has neither the item's source nor its
    cluster; if none is left, a new bin is opened. None conflicts with nothing.
    """
    bits = []
    for values in (sources, clusters):
        # A value seen once can't meet itself and needs no bit.
        repeated = [v for v, n in Counter(values).items() if n > 1 and v is not None]
        bits.append({v: 1 << i for i, v in enumerate(repeated)})
    room: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    count: list[int] = []
    bins, places = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, own = sizes[item], (bits[0].get(sources[item], 0), bits[1].get(clusters[item], 0))
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held[room[at][1]][0] & own[0] or held[room[at][1]][1] & own[1]):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
            held[chosen] = (held[chosen][0] | own[0], held[chosen][1] | own[1])
        else:
            left, chosen = capacity, len(held)
            held.append(own)
            count.append(0)
        bins[item], places[item] = chosen, count[chosen]
        count[chosen] += 1
        if left > size:
            insort(room, (left - size, chosen))
    return bins, places


def _packed_shard(capacity: int):
    def run(shard: pa.Table) -> pa.Table:
        bins, places = best_fit(*[shard.column(c).to_pylist() for c in ("length", "source", "cluster")], capacity)
        first = shard.column("shard")[0].as_py() << 32
        placed = shard.select(["key", "copy", "start", "length"])
        return placed.append_column("bin_id", pa.array([first + b for b in bins], pa.int64())).append_column("place", pa.array(places, pa.int32()))

    return run


def pack_documents(docs: DataFrame, capacity: int = 8192, text: str = "text", source: str = "source", clusters: DataFrame | None = None) -> DataFrame:
    """Place all text into bins of ``capacity`` code points (about four to a token).

    No bin holds two pieces of one source or of one duplicate cluster. Equal
    texts are a cluster; ``clusters`` (``text_key``, the ``xxhash64`` of a text,
    NULL as empty, and ``cluster``) may join more texts. Texts longer than
    ``capacity`` are cut into full pieces and a rest; nothing is left out. One
    row per piece: the columns of ``docs`` with the piece as text, ``start`` and
    ``length`` in code points, ``bin_id`` and ``place`` in the bin.

    A NULL or empty text is one piece of length 0. A NULL source conflicts with
    nothing. Repeated rows are packed each by itself.

    Bins are filled without the texts, by their lengths alone; then each text
    travels once. Pieces are dealt to tasks by hash, so copies and hot sources
    spread out; each task leaves only its own last bins part empty.
    """
    folder = run_folder(docs.sparkSession, "packed")
    body = F.coalesce(column(text), F.lit(""))
    # Maps can't be hashed; rows that differ in nothing else may trade places.
    hashed = [column(f.name) for f in docs.schema if f.name != text and "map<" not in f.dataType.simpleString() and f.dataType.simpleString() != "variant"]
    rows = packed(docs.withColumn(text, body), key=F.xxhash64(body, *hashed), text_key=F.xxhash64(body), size=F.length(body), source=column(source).cast("string"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    narrow = rows.select("key", "text_key", "size", "source").withColumn("copy", copy)
    own = F.col("text_key")
    if clusters is not None:
        narrow = narrow.join(clusters.select("text_key", "cluster"), "text_key", "left")
        own = F.coalesce("cluster", own)
    n_pieces = F.greatest(F.lit(1), F.ceil(F.col("size") / capacity).cast("int"))
    narrow.select("key", "copy", "size", "source", own.cast("string").alias("cluster"), n_pieces.alias("n_pieces")).write.parquet(f"{folder}/sizes")
    narrow = docs.sparkSession.read.parquet(f"{folder}/sizes")

    total, pieces = narrow.agg(F.sum(F.col("size").cast("long")), F.sum(F.col("n_pieces").cast("long"))).first()
    shards = max(1, -(-(total or 0) // (capacity * SHARD_BINS)), -(-(pieces or 0) // SHARD_PIECES))
    start = F.col("piece") * capacity
    cut = narrow.select("*", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1)).alias("piece")).select(
        F.pmod(F.xxhash64("key", "copy", "piece"), F.lit(shards)).alias("shard"),
        "key",
        "copy",
        "source",
        "cluster",
        start.alias("start"),
        F.least(F.lit(capacity), F.col("size") - start).alias("length"),
    )
    placed = cut.groupBy("shard").applyInArrow(_packed_shard(capacity), "key long, copy int, start int, length int, bin_id long, place int")
    own_pieces = placed.groupBy("key", "copy").agg(F.collect_list(F.struct("start", "length", "bin_id", "place")).alias("pieces"))
    by_copy = own_pieces.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("copy", "pieces"))).alias("copies"))

    moved = (
        rows.select("key", "row")
        .withColumn("copy", copy)
        .join(by_copy, "key")
        .select("row", F.explode(F.get("copies", F.col("copy"))["pieces"]).alias("piece"))
    )
    results = {c: F.col("piece")[c] for c in ("start", "length", "bin_id", "place")}
    return unpacked(moved, docs.columns, **{text: F.substring(F.col("row").getField(text), results["start"] + 1, results["length"])}, **results)
