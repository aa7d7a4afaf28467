"""Merge conversations that begin alike into one trie, and measure what sharing them saves.

A turn becomes a 16-byte id, a conversation the string of its turns' ids. Each
task gathers its conversations in an adaptive radix tree over these bytes and
returns one row per prefix that ends between two turns. Rows of one prefix from
different tasks are then added up, so a beginning that very many conversations
share reaches its sum as one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import column
from larder.sources.storage import run_folder

TURN_BYTES = 16
#: A task passes on what it has gathered after this many bytes of keys.
TREE_BYTES = 32 << 20
#: Conversation ids whose text one row may hold: those with the same id beyond these bits.
ID_BITS = 16


class _Node:
    """A node of the radix tree: the bytes that lead to it, and its children by their first byte.

    Up to 16 children are found by scanning ``keys``, up to 48 through
    ``places``, a table of one byte for each of the 256 keys; beyond that
    ``nodes`` itself has 256 places.
    """

    __slots__ = ("path", "count", "least", "keys", "places", "nodes")

    def __init__(self, path: bytes, count: int, least: int):
        self.path, self.count, self.least = path, count, least
        self.keys, self.places, self.nodes = bytearray(), None, []

    def _place(self, byte: int) -> int:
        if self.places is not None:
            return self.places[byte] - 1
        return byte if len(self.nodes) == 256 else self.keys.find(byte)

    def child(self, byte: int) -> _Node | None:
        place = self._place(byte)
        return self.nodes[place] if place >= 0 else None

    def attach(self, node: _Node) -> None:
        """Add a child, or put it in the place of the one with the same first byte."""
        byte = node.path[0]
        place = self._place(byte)
        if place >= 0:
            self.nodes[place] = node
            return
        self.keys.append(byte)
        self.nodes.append(node)
        if len(self.keys) == 17:
            self.places = bytearray(256)
            for i, key in enumerate(self.keys):
                self.places[key] = i + 1
        elif len(self.keys) == 49:
            nodes, self.places = [None] * 256, None
            for key, child in zip(self.keys, self.nodes):
                nodes[key] = child
            self.nodes = nodes
        elif self.places is not None:
            self.places[byte] = len(self.keys)


def _shared(path: bytes, key: bytes, at: int) -> int:
    """How many bytes ``path`` has in common with ``key`` from ``at`` on."""
    if key.startswith(path, at):
        return len(path)
    size = min(len(path), len(key) - at)
    differing = int.from_bytes(path[:size], "big") ^ int.from_bytes(key[at : at + size], "big")
    return size - (differing.bit_length() + 7) // 8


def _insert(root: _Node, key: bytes, member: int) -> None:
    node, at = root, 0
    while True:
        node.count += 1
        node.least = min(node.least, member)
        if at == len(key):
            return
        child = node.child(key[at])
        if child is None:
            node.attach(_Node(key[at:], 1, member))
            return
        shared = _shared(child.path, key, at)
        if shared < len(child.path):
            upper = _Node(child.path[:shared], child.count, child.least)
            child.path = child.path[shared:]
            upper.attach(child)
            node.attach(upper)
            child = upper
        node, at = child, at + shared


def _prefixes(root: _Node, chains: dict[int, tuple[int, list[int], bool]]) -> pa.RecordBatch:
    """One row per prefix of whole turns, with sums over all prefixes that go on from it.

    ``chains`` has values for the prefixes that a conversation stands for: the
    depth of the first, the value of each, and whether the last is a leaf.
    """
    names, parents, depths, least, counts, own, total, leaves, above = ([] for _ in range(9))

    def add(name: bytes, node: _Node, depth: int, parent: int) -> int:
        first, values, leaf = chains[node.least]
        at = depth - first
        value = values[at] if 0 <= at < len(values) else 0
        rows = (name, names[parent] if depth else None, depth, node.least, node.count, value, value, int(leaf and at == len(values) - 1), parent)
        for column_, item in zip((names, parents, depths, least, counts, own, total, leaves, above), rows):
            column_.append(item)
        return len(names) - 1

    start = hashlib.md5(usedforsecurity=False)
    waiting = [(root, start, 0, add(start.digest(), root, 0, -1))]
    while waiting:
        upper, digest, length, parent = waiting.pop()
        for node in filter(None, upper.nodes):
            hashed, done, row = digest.copy(), 0, parent
            end = length + len(node.path)
            for stop in range(length - length % TURN_BYTES + TURN_BYTES, end + 1, TURN_BYTES):
                hashed.update(node.path[done : stop - length])
                done = stop - length
                row = add(hashed.digest(), node, stop // TURN_BYTES, row)
            hashed.update(node.path[done:])
            waiting.append((node, hashed, end, row))
    for row in range(len(names) - 1, 0, -1):
        total[above[row]] += total[row]
        leaves[above[row]] += leaves[row]
    columns = [pa.array(names, pa.binary()), pa.array(parents, pa.binary()), pa.array(depths, pa.int32()), *[pa.array(c, pa.int64()) for c in (least, counts, own, total, leaves)]]
    return pa.RecordBatch.from_arrays(columns, names=["node", "parent", "depth", "conv_id", "n_convs", "own", "total", "leaves"])


PREFIX_SCHEMA = "node binary, parent binary, depth int, conv_id long, n_convs long, own long, total long, leaves long"


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    root, chains, size = None, {}, 0
    for batch in batches:
        for member, key, first, values, leaf in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "key", "first", "values", "leaf")]):
            root = root or _Node(b"", 0, member)
            chains[member] = (first, values, leaf)
            _insert(root, key, member)
            size += len(key)
            if size > TREE_BYTES:
                yield _prefixes(root, chains)
                root, chains, size = None, {}, 0
    if root:
        yield _prefixes(root, chains)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the texts of each node, which arrive in order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conv: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    A turn is its role and text (NULL: empty). Turns follow ``order``, NULL
    first, ties in an order that depends on their content only; repeated rows
    are turns of their own. Rows without a conversation id are left out.
    ``conversations`` (one column of distinct ids) may name further
    conversations, which have no turns. Without any conversation there is no row.

    Returned: ``conv_id``, the smallest conversation that begins like this;
    ``depth`` in turns; ``parent_conv_id``; ``n_convs`` that begin like this;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` below and including the
    node, the latter being the bytes of last turns that copies need not store;
    ``ends_sha256`` of the comma-joined ids of the conversations that end here.

    The turn ids of one conversation are held by one row, 16 bytes a turn.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "prefix-trie")
    role_, text_ = (F.coalesce(column(c).cast("string"), F.lit("")) for c in (role, text))
    hashed = turns.select(
        column(conv).cast("long").alias("conv_id"),
        F.struct(column(order).alias("at"), F.md5(F.concat_ws(":", F.length(role_), role_, text_)).alias("id"), F.octet_length(text_).cast("long").alias("bytes")).alias("turn"),
    )
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select(column(conversations.columns[0]).cast("long").alias("conv_id")), allowMissingColumns=True)
    gathered = hashed.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    keys = gathered.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.lit(1).alias("first"), F.col("turns.bytes").alias("values"), F.lit(False).alias("leaf"))
    keys.write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")

    merged = (
        keys.mapInArrow(_gathered, PREFIX_SCHEMA)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("own").alias("bytes"))
    )
    merged.write.parquet(f"{folder}/prefixes")
    merged = spark.read.parquet(f"{folder}/prefixes")
    children = merged.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    merged.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # A conversation that stands for a prefix also stands for all longer ones on its way.
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first"),
        F.transform(F.sort_array(F.collect_list(F.struct("depth", saved.alias("saved")))), lambda x: x["saved"]).alias("values"),
        (F.max_by("n_children", "depth") == 0).alias("leaf"),
    )
    sums = keys.select("conv_id", "key").join(chains, "conv_id").mapInArrow(_gathered, PREFIX_SCHEMA).groupBy("node").agg(F.sum("total").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    # At most 2 ** ID_BITS distinct ids share a row, however many conversations end at one node.
    ends = keys.groupBy(F.unhex(F.md5("key")).alias("node"), F.shiftright("conv_id", ID_BITS).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    digests = ends.repartition("node").sortWithinPartitions("node", "part").mapInArrow(_joined_digests, "node binary, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node")
        .join(digests, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
