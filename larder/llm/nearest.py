"""Approximate nearest neighbours by cosine, with one graph index per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.rows import column
from larder.llm.small_world import Graph, build, search

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048


def usable_vectors(rows: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) where the vector has a direction: finite parts, not all zero."""
    found = rows.select(column(id).cast("long").alias("id"), column(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return found.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _direction(vector: Column) -> Column:
    """The vector with its largest part scaled to 1 or more, and below 2.

    Scaling by a power of two changes no digit, so vectors that differ by such a
    factor only, and have exactly the same cosine to all others, become equal.
    """
    power = F.floor(F.log2(F.array_max(F.transform(vector, lambda x: F.abs(x))))).cast("double")
    # Two factors, since one for very small parts would exceed the largest double.
    half = F.floor(power / 2)
    factors = F.array(F.struct(F.pow(F.lit(2.0), -half).alias("a"), F.pow(F.lit(2.0), half - power).alias("b")))
    # As a variable of the outer function, the factors are computed once for the vector.
    return F.get(F.transform(factors, lambda f: F.transform(vector, lambda x: x * f["a"] * f["b"])), 0)


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))).astype(np.float32)


def _indexed(shard: pa.Table) -> pa.Table:
    """The graph of one shard as one row of flat arrays."""
    width = shard.column("width")[0].as_py()
    vectors = _matrix(shard.column("vector"), width)
    order = np.random.Generator(np.random.PCG64(0)).permutation(len(vectors))
    graph = build(_unit(vectors[order]))
    copies = shard.column("copies").take(pa.array(order)).combine_chunks()
    return pa.table(
        {
            "shard": shard.column("shard")[:1],
            "width": shard.column("width")[:1],
            "vectors": [vectors[order].tobytes()],
            "links": pa.array([[level.tobytes() for level in graph.links]], pa.list_(pa.binary())),
            "copies": pa.array([copies.to_pylist()], pa.list_(pa.list_(pa.int64()))),
        }
    )


def cosine(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with ``query``, in double precision."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def _searched(k: int, breadth: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(index) and len(queries):
            width = index.column("width")[0].as_py()
            vectors = np.frombuffer(index.column("vectors")[0].as_py(), dtype=np.float64).reshape(-1, width)
            links = [np.frombuffer(x, dtype=np.int32) for x in index.column("links")[0].as_py()]
            per_node = len(links[0]) // len(vectors)
            graph = Graph(_unit(vectors), [level.reshape(-1, per_node) for level in links])
            copies = index.column("copies")[0].as_py()
            asked = _matrix(queries.column("vector"), width)
            near = search(graph, _unit(asked), breadth)
            for query, vector, nodes in zip(queries.column("id").to_pylist(), asked, near):
                nodes = nodes[nodes >= 0]
                scores = cosine(vectors[nodes], vector)
                # All nodes that tie with the last one kept stay, since the smaller id decides.
                best = np.flatnonzero(scores >= -np.sort(-scores)[: 2 * k + 2][-1]) if len(scores) else []
                found = sorted({(-scores[i], other) for i in best for other in copies[nodes[i]] if other != query})
                out += [(query, other, -score) for score, other in found[:k]]
        names = ("query_id", "vec_id", "score")
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({n: pa.array([row[i] for row in out], kind) for i, (n, kind) in enumerate(zip(names, kinds))})

    return run


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 5, breadth: int = 160
) -> DataFrame:
    """The ``k`` rows with the largest cosine to each of ``queries``, its own id excepted.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    cosine; ties go to the smaller id. The search is approximate: ``breadth``
    is the number of candidates held per shard. Vectors that are NULL, zero,
    or hold NULL or non-finite parts take no part, nor do NULL ids; vectors of
    different lengths never meet.

    Vectors that are equal, or differ by a power of two, are one node with its
    ``k + 1`` smallest ids, all that an answer can need, so copies neither crowd
    the graph nor hide each other.
    Vectors are dealt to shards by hash. Every block of queries visits every
    shard, and each answers with ``k`` rows per query.
    """
    usable, asked = (usable_vectors(df, id, vector).withColumn("vector", _direction(F.col("vector"))) for df in (rows, queries))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (
        usable.withColumn("place", place)
        .filter(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("id")).alias("copies"))
        .withColumn("width", F.size("vector"))
    )
    shards = max(1, -(-usable.count() // SHARD_VECTORS))
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    index = dealt.groupBy("shard", "width").applyInArrow(
        _indexed, "shard int, width int, vectors binary, links array<binary>, copies array<array<long>>"
    )
    asked = asked.dropDuplicates(["id", "vector"]).withColumn("width", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.select("*", every(blocks).alias("block")).groupBy("shard", "width", "block")
    right = asked.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(shards).alias("shard"))
    found = left.cogroup(right.groupBy("shard", "width", "block")).applyInArrow(_searched(k, breadth), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
