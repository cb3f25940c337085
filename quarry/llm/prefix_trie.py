"""Conversations as a trie of shared beginnings, built with burst tries.

Every conversation becomes a path: one fixed-size key per turn.  All paths start in one suffix container under the
root.  A container with more than ``limit`` distinct paths bursts: its head moves past the turns that all of them
share, and they are dealt to new containers by their next turn.  The other containers are each sorted and swept into
nodes by one task; the nodes above them are summed up from their roots.

Equal conversations are one path with a count, so copies never fill a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import stored
from quarry.session import ship_quarry

KEY = 16  # bytes of a turn's key: the length of its text in code points, and a digest of role and text
LIMIT = 256  # distinct paths in a container
IDS = 10_000  # conversation ids joined into one piece of a digest
NO_ENDS = hashlib.sha256().hexdigest()

# Nodes as swept: a container's root also has the path to it as ``head``; ``ended`` marks paths that end above their container.
SWEPT = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, head binary, ended boolean")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _first_turns(path: str, turns: Column | str) -> Column:
    return F.substring(path, F.lit(1), (F.col(turns) if isinstance(turns, str) else turns) * KEY)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and the keys of its turns in order, joined."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    key = F.concat(F.lpad(F.hex(F.char_length(text)), 8, "0"), F.substring(digest, 1, 2 * KEY - 8))
    said = turns.select("conv_id", F.struct(F.col("turn"), key.alias("key")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (said.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.unhex(F.array_join(F.sort_array(F.collect_list("said"))["key"], "")).alias("path")))


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``first``.

    Sorted ranges of ids are joined to pieces by many tasks; the task that digests a large group reads pieces only.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids = None, []
        piece = lambda: pa.RecordBatch.from_pydict({"first": [group], "low": [ids[0]], "ids": [",".join(map(str, ids))]})
        for batch in batches:
            for first, conv_id in zip(batch["first"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if ids and (first != group or len(ids) == IDS):
                    yield piece()
                    ids = []
                group = first
                ids.append(conv_id)
        if ids:
            yield piece()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest = None, None
        row = lambda: pa.RecordBatch.from_pydict({"first": [group], "ends": [digest.hexdigest()]})
        for batch in batches:
            for first, ids in zip(batch["first"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if first == group:
                    digest.update(b",")
                else:
                    if digest:
                        yield row()
                    group, digest = first, hashlib.sha256()
                digest.update(ids.encode())
        if digest:
            yield row()

    return (members.select("first", "conv_id").repartitionByRange("first", "conv_id").sortWithinPartitions("first", "conv_id")
            .mapInArrow(pieces, "first long, low long, ids string")
            .repartition("first").sortWithinPartitions("first", "low").mapInArrow(digests, "first long, ends string"))


def burst(paths: DataFrame, limit: int) -> DataFrame:
    """Give each distinct path the ``depth`` of its container's head; no container has more than ``limit`` paths.

    A path that ends at a node above other containers gets one turn more than it has.
    """
    done, depth = [], F.lit(0)
    left = paths
    while True:
        left = stored(left.select(*paths.columns, depth.alias("depth")), "containers")
        least = (F.least(F.length("low"), F.length("high")) / KEY).cast("int")
        alike = F.filter(F.sequence(F.lit(1), least), lambda n: _first_turns("low", n) == _first_turns("high", n))
        full = stored(left.groupBy(_first_turns("path", "depth").alias("head"), F.col("depth").alias("at"))
                      .agg(F.count("*").alias("paths"), F.min("path").alias("low"), F.max("path").alias("high")).where(F.col("paths") > limit)
                      .select("head", "at", F.when(least > 0, F.size(alike)).otherwise(0).alias("shared")), "full")
        if full.isEmpty():
            return reduce(DataFrame.union, [*done, left])
        inside = (F.col("head") == _first_turns("path", "depth")) & (F.col("at") == F.col("depth"))
        done.append(left.join(full, inside, "left_anti"))
        left, depth = left.join(full, inside), F.col("shared") + 1


def nodes_of(paths: list[tuple[bytes, int, int, str]], depth: int) -> list[tuple]:
    """Sweep the sorted paths of one container, each with its count, smallest id and digest of ids, into nodes.

    The first node is the container's root, which carries its path as ``head``.
    """
    if len(paths[0][0]) < depth * KEY:  # a path that ends above
        path, count, first, ends = paths[0]
        return [(first, depth, None, count, 0, 0, 0, ends, path, True)]
    nodes, open_, last = [], [], b""  # a node: parent, depth, members, smallest id, children, leaves, saved, ends, text length
    for path, count, first, ends in paths:
        turns, shared = len(path) // KEY, depth
        if open_:
            most = min(turns, len(last) // KEY)
            while shared < most and path[shared * KEY:(shared + 1) * KEY] == last[shared * KEY:(shared + 1) * KEY]:
                shared += 1
            del open_[shared - depth + 1:]
        for at in range(depth + len(open_), turns + 1):
            nodes.append([open_[-1] if open_ else None, at, 0, first, 0, 0, 0, NO_ENDS, int.from_bytes(path[(at - 1) * KEY:(at - 1) * KEY + 4]) if at else 0])
            open_.append(len(nodes) - 1)
        nodes[open_[-1]][2], nodes[open_[-1]][7] = count, ends
        last = path
    for node in reversed(nodes):
        parent, _, members, first, children, leaves, saved, _, length = node
        node[5] = leaves = leaves if children else 1
        node[6] = saved = saved + (members - 1) * length
        if parent is not None:
            above = nodes[parent]
            above[2] += members
            above[3] = min(above[3], first)
            above[4] += 1
            above[5] += leaves
            above[6] += saved
    return [(first, at, None if parent is None else nodes[parent][3], members, children, leaves, saved, ends,
             paths[0][0][: depth * KEY] if parent is None else None, False)
            for parent, at, members, first, children, leaves, saved, ends, _ in nodes]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SWEPT.split(", ")]
    rows, at, container = [], None, []
    batch = lambda: pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))
    for paths in batches:
        for path, count, first, ends, depth in zip(*(c.to_pylist() for c in paths.columns), strict=True):
            if container and (path[: depth * KEY], depth) != at:
                rows += nodes_of(container, at[1])
                container = []
                if len(rows) > 5000:
                    yield batch()
                    rows = []
            at = path[: depth * KEY], depth
            container.append((path, count, first, ends))
    if container:
        rows += nodes_of(container, at[1])
        yield batch()


def _above(roots: DataFrame) -> DataFrame:
    """The nodes above all containers, with ``key`` and ``parent`` (digests of their path and their parent's)."""
    length = F.conv(F.hex(F.substring("head", (F.col("at") - 1) * KEY + 1, F.lit(4))), 16, 10).cast("long")
    steps = stored(roots.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("depth").cast("int") - 1)))
                   .select(F.col("conv_id").alias("root"), "at", "n_convs", "n_leaves", "saved_tokens",
                           F.when(F.col("ended") & (F.col("at") == F.col("depth") - 1), F.col("ends_sha256")).alias("ends"),
                           F.md5(_first_turns("head", "at")).alias("key"), F.when(F.col("at") > 0, F.md5(_first_turns("head", F.col("at") - 1))).alias("parent"),
                           F.when(F.col("at") > 0, length).otherwise(0).alias("length")), "steps")
    nodes = stored(steps.groupBy("key").agg(F.min("root").alias("conv_id"), F.first("at").cast("long").alias("depth"), F.first("parent").alias("parent"),
                                            F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"),
                                            F.coalesce(F.max("ends"), F.lit(NO_ENDS)).alias("ends_sha256"), F.first("length").alias("length"))
                   .withColumn("own", (F.col("n_convs") - 1) * F.col("length")), "above")
    # Each node's own savings go up from one container only: that with its smallest conversation.
    up = Window.partitionBy("root").orderBy(F.desc("at"))
    own = (steps.select("root", "at", "key").join(nodes.select("key", "conv_id", "own"), "key")
           .withColumn("own", F.sum(F.when(F.col("root") == F.col("conv_id"), F.col("own")).otherwise(0)).over(up))
           .groupBy("key").agg(F.sum("own").alias("own")))
    return nodes.drop("own", "length").join(own, "key").withColumn("saved_tokens", F.col("saved") + F.col("own"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = LIMIT) -> DataFrame:
    """The distinct beginnings of conversations, as nodes of a trie.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, without turns.  Turns are
    taken in the order of ``turn``, null first (equal ones by a digest); a null role or text counts as empty, rows
    without a conv_id are left out, other columns are ignored.  Repeated rows are turns of their own.

    A node of depth d stands for a sequence of d turns (role and text), its members are the conversations that begin
    with it.  Returns a row per node: conv_id (its smallest member), depth, parent_conv_id (the parent's conv_id, null
    for the root), n_convs (members), n_children, n_leaves (nodes without children in its subtree, itself included),
    saved_tokens (over its subtree, the code points of a node's last text times members beyond the first) and
    ends_sha256 (SHA-256 of the ascending, comma-joined ids of members that have no further turn).  conv_id and depth
    identify a node.  Without conversations there are no nodes.  A conversation is one row of 16 bytes a turn.
    """
    ship_quarry(turns.sparkSession)
    members = stored(conversation_paths(turns, conversations), "conversations")
    paths = stored(members.groupBy("path").agg(F.count("*").alias("copies"), F.min("conv_id").alias("first")), "paths")
    ends = id_digests(members.join(paths.where("copies > 1").select("path", "first"), "path"))
    paths = paths.join(ends, "first", "left").select("path", "copies", "first", F.coalesce("ends", F.sha2(F.col("first").cast("string"), 256)).alias("ends"))
    swept = stored(burst(paths, limit).repartition(_first_turns("path", "depth"), "depth").sortWithinPartitions("path").mapInArrow(_sweep, SWEPT), "swept")

    roots = swept.where("head is not null and depth > 0")
    above = _above(roots)
    hung = roots.where("not ended").withColumn("parent", F.md5(_first_turns("head", F.col("depth").cast("int") - 1)))
    children = above.select("parent").union(hung.select("parent")).groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "key")
    nodes = above.join(children, "key").select("parent", *[c for c in COLUMNS if c != "parent_conv_id"])
    nodes = nodes.unionByName(hung.select(nodes.columns))
    parents = above.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(COLUMNS).union(swept.where("head is null or depth = 0").select(COLUMNS))
