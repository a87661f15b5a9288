"""The trie of conversations that begin alike.

Each distinct sequence of first turns is a node.  A turn is known by a digest, so
a conversation is a short *path* of digests, and sorting by path puts all
conversations that begin alike next to each other.  The sorted order is cut into
*shards* at splitters, paths taken from a sample.  A node's conversations lie
in more than one shard only if its path begins a splitter's path.  These nodes
are the *skeleton*; every task gets their trie.  Each shard finishes all other
nodes by itself and sends one partial row for every skeleton node that it meets, and
a reduction over these rows completes the skeleton.

The skeleton has at most one node for each splitter and turn of its path, so it
fits the driver.  The sample decides only how evenly the shards are filled.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.llm.words import column
from stakescope.operators.ordering import number_rows
from stakescope.staging import stage

DIGEST = 16
SHARD_BYTES = 16 << 20
# Sampled paths for each splitter.
SAMPLES = 20
NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string()), ("joint", pa.int64()), ("parent_joint", pa.int64()), ("shard", pa.int32()),
])
NODES_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, "
    "joint long, parent_joint long, shard int"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (the digests of all turns) and ``chars`` (the length of each turn's text)."""
    role, text = (lambda t, c=c: F.coalesce(t[c].cast("string"), F.lit("")) for c in ("role", "text"))
    turns = F.coalesce("turns", F.array())
    # The length of the role tells where the text begins.
    digest = F.transform(turns, lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    found = conversations.where("conv_id is not null")
    return found.select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(digest, "")).alias("path"), F.transform(turns, lambda t: F.length(text(t))).alias("chars"),
    )


def find_splitters(paths: DataFrame, shard_bytes: int) -> list[tuple[bytes, int]]:
    """Sorted pairs of path and ``conv_id`` that cut ``paths`` into even shards."""
    rows, size = paths.agg(F.count("*"), F.sum(F.octet_length("path") + DIGEST)).first()
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), (size or 0) // shard_bytes)
    some = paths.select("path", "conv_id").sample(min(1.0, SAMPLES * shards / max(rows, 1)), seed=1)
    numbered = number_rows(some, [F.col("path"), F.col("conv_id")])
    step = max(1, min(SAMPLES, rows // shards))
    return sorted((bytes(r["path"]), r["conv_id"]) for r in numbered.where(F.col("position") % step == 0).select("path", "conv_id").distinct().collect())


def skeleton_of(splitters: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """The trie of all splitter paths: the number of each node by its parent's number and last turn; the root is 0."""
    joints: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        at = 0
        for k in range(0, len(path), DIGEST):
            at = joints.setdefault((at, path[k : k + DIGEST]), len(joints) + 1)
    return joints


def shard_nodes(rows: list[tuple[bytes, int, list[int]]], joints: dict[tuple[int, bytes], int], shard: int) -> pa.Table:
    """All nodes of a shard's sorted ``path, conv_id, chars``; skeleton nodes are partial and have a ``joint``."""
    parent, depth, chars, joint, ends = [-1], [0], [0], [0], [[]]
    way, before = [0], b""
    for path, conv_id, lengths in rows:
        k, most = 0, min(len(path), len(before))
        while k < most and path[k : k + DIGEST] == before[k : k + DIGEST]:
            k += DIGEST
        del way[k // DIGEST + 1 :]
        for at in range(k, len(path), DIGEST):
            above = way[-1]
            way.append(len(parent))
            parent.append(above)
            depth.append(depth[above] + 1)
            chars.append(lengths[at // DIGEST])
            joint.append(joints.get((joint[above], path[at : at + DIGEST]), -1) if joint[above] >= 0 else -1)
            ends.append([])
        ends[way[-1]].append(conv_id)
        before = path
    size = len(parent)
    members, first = [len(e) for e in ends], [min(e, default=None) for e in ends]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for k in range(size - 1, -1, -1):
        if joint[k] < 0:
            leaves[k] += not children[k]
            saved[k] += (members[k] - 1) * chars[k]
            children[parent[k]] += 1
        if k:
            above = parent[k]
            members[above] += members[k]
            leaves[above] += leaves[k]
            saved[above] += saved[k]
            first[above] = first[k] if first[above] is None else min(first[above], first[k])
    told = [",".join(map(str, e)) for e in ends]
    told = [t if j >= 0 else hashlib.sha256(t.encode()).hexdigest() for t, j in zip(told, joint)]
    # The text length stands in a partial row's place for its parent.
    above = [chars[k] if joint[k] >= 0 else first[parent[k]] if joint[parent[k]] < 0 else None for k in range(size)]
    columns = [first, depth, above, members, children, leaves, saved, told, joint, [joint[p] if p >= 0 else -1 for p in parent], [shard] * size]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)


def finish_skeleton(partial: DataFrame) -> list[tuple]:
    """Complete skeleton nodes from the sums over all shards: ``joint`` and then the result's columns but the last."""
    total = partial.groupBy("joint").agg(
        F.min("conv_id"), F.max("depth"), F.max("parent_conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"),
        F.max("parent_joint"),
    )
    nodes = {r[0]: list(r[1:]) for r in total.collect()}
    # Nodes below come first; what they add reaches all nodes above them.
    added = {k: [0, 0, 0] for k in nodes}
    for k in sorted(nodes, key=lambda k: -nodes[k][1]):
        _, _, chars, members, children, _, _, above = nodes[k]
        more = added[k]
        more[1] += children + more[0] == 0
        more[2] += (members - 1) * chars
        if above >= 0:
            added[above] = [x + y for x, y in zip(added[above], (1, *more[1:]))]
    return [
        (k, first, depth, nodes[above][0] if above >= 0 else None, members, *(x + y for x, y in zip(sums, added[k])))
        for k, (first, depth, _, members, *sums, above) in nodes.items()
    ]


def joined_digests(parts: DataFrame) -> DataFrame:
    """The SHA-256 of each ``joint``'s ``ends``, comma-joined in the order of shards, one part at a time."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for joint, ends in zip(column(batch, "joint").to_pylist(), column(batch, "ends").to_pylist()):
                if joint == at:
                    digest.update(b"," + ends.encode())
                else:
                    if digest:
                        done.append((at, digest.hexdigest()))
                    at, digest = joint, hashlib.sha256(ends.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["joint", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([digest.hexdigest()])], ["joint", "ends_sha256"])

    return parts.repartition("joint").sortWithinPartitions("joint", "shard").mapInArrow(work, "joint long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``; other columns and fields are ignored.  A missing role,
    text or array counts as empty; rows without an id are left out, and repeated
    ones are members each.  Returns ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (the parent's), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in the subtree), ``saved_tokens`` (characters that need
    not be processed again if each node's last text is, once) and
    ``ends_sha256`` (over the ids of the conversations that end at the node, rising
    and joined by commas).  No conversations give no nodes.
    """
    spark = conversations.sparkSession
    paths = stage(conversation_paths(conversations), "paths")
    splitters = find_splitters(paths, shard_bytes)
    shared = spark.sparkContext.broadcast((splitters, skeleton_of(splitters)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(column(batch, "path").to_pylist(), column(batch, "conv_id").to_pylist())
            shards = pa.array([bisect_right(shared.value[0], key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], [*batch.schema.names, "shard"])

    def finish(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(column(table, c).to_pylist() for c in ("path", "conv_id", "chars"))))
        return shard_nodes(rows, shared.value[1], column(table, "shard")[0].as_py())

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, chars array<int>, shard int")
    nodes = stage(dealt.groupBy("shard").applyInArrow(finish, NODES_DDL), "nodes")
    partial = nodes.where("joint >= 0")
    joints = spark.createDataFrame(finish_skeleton(partial), "joint long, " + ", ".join(f"{c} long" for c in RESULT[:-1]))
    digests = joined_digests(partial.where("ends <> ''").select("joint", "shard", "ends"))
    top = joints.join(digests, "joint", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    parents = joints.select(F.col("joint").alias("parent_joint"), F.col("conv_id").alias("joint_conv_id"))
    rest = nodes.where("joint < 0").withColumnRenamed("ends", "ends_sha256").join(F.broadcast(parents), "parent_joint", "left")
    rest = rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "joint_conv_id"))
    return rest.select(RESULT).union(top.select(RESULT))
