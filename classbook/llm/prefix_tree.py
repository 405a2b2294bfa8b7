"""The tree of all openings that conversations share, and what storing each shared opening once would save.

A node is a sequence of first turns. Every task enters its conversations into a z-fast trie: chains of turns without a
branch are one edge, filed under the hash of a prefix whose length is the two-fattest number on the edge, so that the
place of a new conversation is found with a binary search over its length. The edges are then expanded to one row a
node, which also means that an opening of many conversations leaves a task as one row, and the rows of all tasks are
added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classbook.session import checkpoint_root, work_dir

MASK = (1 << 128) - 1
#: An odd number of 128 bits without a pattern: the fraction of the golden ratio.
FACTOR = 0x9E3779B97F4A7C15F39CC0605CEDC835
#: A trie with so many turns is passed on, and the task starts a new one.
TRIE_TURNS = 1 << 20
IDS = 4096


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns`` in order: two hashes of role and text, and the bytes of the text.

    Turns are ordered by ``turn``, NULL first, and those with equal numbers by their hashes. A NULL role or text counts as
    empty. Rows without a conv_id are left out. The turns of one conversation come together in one task, without their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", F.struct(
        "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("size")).alias("t"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("turns"))


def _name_openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the names (hashes) of its openings of 0, 1, ... turns."""
    for batch in batches:
        names = []
        for turns in batch.column(1).to_pylist():
            name, path = 0, [bytes(16)]
            for t in turns:
                name = (name + ((t["a"] & (MASK >> 64)) << 64 | t["b"] & (MASK >> 64))) * FACTOR & MASK
                path.append(name.to_bytes(16, "big"))
            names.append(path)
        sizes = [[0, *[t["size"] for t in turns]] for turns in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
                                         names=["conv_id", "names", "sizes"])


def fattest(above: int, upto: int) -> int:
    """The number over ``above`` and up to ``upto`` that the highest power of two divides."""
    return upto & -(1 << (above ^ upto).bit_length() - 1)


class Edge:
    """The turns after the first ``above`` up to ``end``, without a branch, on the way of one conversation."""

    __slots__ = ("above", "end", "path", "sizes", "parent", "count", "smallest")

    def __init__(self, above: int, end: int, path: list[bytes], sizes: list[int], parent: Edge | None):
        self.above, self.end, self.path, self.sizes, self.parent = above, end, path, sizes, parent
        self.count, self.smallest = 0, None


class Trie:
    """A z-fast trie of conversations, each given by the names of its openings."""

    def __init__(self):
        self.root = Edge(-1, 0, [bytes(16)], [0], None)
        self.edges = [self.root]
        self.handles: dict[bytes, Edge] = {}
        self.next: dict[bytes, Edge] = {}  # by the name of the opening that is one turn into the edge
        self.turns = 0

    def find(self, path: list[bytes]) -> tuple[Edge, bool]:
        """The last edge that leads along ``path``, and whether it does so to its end."""
        at, low, high = self.root, 0, len(path) - 1
        while low < high:
            length = fattest(low, high)
            edge = self.handles.get(path[length])
            if edge is None:
                high = length - 1
            elif edge.end < len(path) and edge.path[edge.end] == path[edge.end]:
                at, low = edge, edge.end
            else:
                return edge, False
        on = self.next.get(path[at.end + 1]) if at.end + 1 < len(path) else None
        return (on, False) if on else (at, True)

    def _file(self, edge: Edge) -> None:
        self.handles[edge.path[fattest(edge.above, edge.end)]] = edge
        self.next[edge.path[edge.above + 1]] = edge

    def _cut(self, edge: Edge, at: int) -> Edge:
        """Divide an edge after ``at`` turns; the upper part is returned."""
        del self.handles[edge.path[fattest(edge.above, edge.end)]]
        upper = Edge(edge.above, at, edge.path, edge.sizes, edge.parent)
        edge.above, edge.parent = at, upper
        self.edges.append(upper)
        self._file(upper)
        self._file(edge)
        return upper

    def add(self, conv_id: int, path: list[bytes], sizes: list[int]) -> None:
        edge, whole = self.find(path)
        if not whole:
            same, most = edge.above + 1, min(edge.end, len(path) - 1)
            while same < most:
                middle = (same + most + 1) // 2
                same, most = (middle, most) if edge.path[middle] == path[middle] else (same, middle - 1)
            edge = self._cut(edge, same)
        if edge.end < len(path) - 1:
            edge = Edge(edge.end, len(path) - 1, path, sizes, edge)
            self.edges.append(edge)
            self._file(edge)
            self.turns += len(path)
        edge.count += 1
        edge.smallest = conv_id if edge.smallest is None else min(edge.smallest, conv_id)

    def nodes(self) -> pa.RecordBatch:
        """One row per node: name, parent, depth, the bytes of its last text, its conversations and the smallest id."""
        rows = []
        for edge in sorted(self.edges, key=lambda e: -e.end):
            up = edge.parent
            if up:
                up.count += edge.count
                up.smallest = edge.smallest if up.smallest is None else min(up.smallest, edge.smallest)
            rows += [(edge.path[d], edge.path[d - 1] if d else None, d, edge.sizes[d], edge.count, edge.smallest)
                     for d in range(edge.above + 1, edge.end + 1)]
        kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["name", "parent", "depth", "size", "n_convs", "conv_id"])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = Trie()
    for batch in batches:
        for conv_id, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            trie.add(conv_id, path, sizes)
            if trie.turns > TRIE_TURNS:
                yield trie.nodes()
                trie = Trie()
    if trie.root.count or len(trie.edges) > 1:
        yield trie.nodes()


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each name's parts of a list, which come one after the other in order."""
    name, state = None, None
    for batch in batches:
        done = []
        for key, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == name:
                state.update(b",")
            else:
                done += [(name, state.hexdigest())] if state else []
                name, state = key, hashlib.sha256()
            state.update(part.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], names=["name", "ends"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], names=["name", "ends"])


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per node of the tree of openings, given the ``turns`` of each conv_id (as from ``conversation_turns``).

    conv_id: the smallest of the node's members, which are the conversations that begin with it; depth: its turns;
    parent_conv_id; n_convs: members; n_children; n_leaves: nodes without children at or below it; saved_tokens: bytes of
    text at or below it that members beyond the first repeat; ends_sha256: hash of the ids, in order and joined by commas,
    of members that end there. The root has no turns; conversations without turns end there. No conversations give no nodes.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    places = {k: work_dir(spark, f"openings_{k}") for k in ("paths", "nodes")}
    turns.select("conv_id", F.coalesce("turns", F.array().cast(turns.schema["turns"].dataType)).alias("turns")).mapInArrow(
        _name_openings, "conv_id long, names array<binary>, sizes array<long>").write.parquet(places["paths"])
    paths = spark.read.parquet(places["paths"])
    grown = paths.mapInArrow(_grow, "name binary, parent binary, depth long, size long, n_convs long, conv_id long")
    grown.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("parent").alias("parent"),
                              F.first("depth").alias("depth"), F.first("size").alias("size")).write.parquet(places["nodes"])
    nodes = spark.read.parquet(places["nodes"])

    # A conversation is the smallest member of one stretch of nodes that reaches to its end. Each stretch is summed from
    # below, and its total then goes to the nodes above it, which the conversation's own openings name.
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    valued = nodes.join(children, "name", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("size"),
        "leaf": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long")})
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    summed = valued.withColumns({"saved": F.sum("saved").over(below), "leaf": F.sum("leaf").over(below)})
    totals = valued.groupBy("conv_id").agg(F.min("depth").cast("int").alias("top"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")).where("top > 0")
    above = (paths.join(totals, "conv_id").select(F.explode(F.slice("names", F.lit(1), F.col("top"))).alias("name"), "saved", "leaf")
             .groupBy("name").agg(F.sum("saved").alias("more_saved"), F.sum("leaf").alias("more_leaves")))

    lists = paths.select(F.element_at("names", -1).alias("name"), "conv_id", F.floor(F.col("conv_id") / IDS).alias("part")).groupBy("name", "part").agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = lists.repartition("name").sortWithinPartitions("name", "part").select("name", "ids").mapInArrow(_hash_lists, "name binary, ends string")
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return summed.join(above, "name", "left").join(ends, "name", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaf") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def prefix_tree_job(spark, tables_dir: str) -> DataFrame:
    """The tree of openings of all conversations."""
    return prefix_tree(conversation_turns(spark.read.parquet(f"{tables_dir}/conversations.parquet")))
