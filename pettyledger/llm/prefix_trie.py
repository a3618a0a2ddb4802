"""The prefix trie of conversations: which beginnings they share, and what sharing them would save.

A node stands for a sequence of first turns, and a conversation is a member of every node whose turns
it begins with. Each turn is reduced to a digest before anything is shuffled, and a conversation to its
path: the digests of all its prefixes. Sorted paths put the members of a node side by side, so the
sorted table is cut into shards of a bounded size, wherever they may fall. A shard enumerates its
prefix digests and gives each one a slot by a minimal perfect hash that checks whole digests. Counts
are scattered into flat arrays by slot and summed through the array of parent slots, deepest nodes
first. A node that spans several shards is the sum of its parts, so a beginning that most
conversations share costs no task more than others.

Only the lengths of the beginnings that neighbouring partitions share pass through the driver.

Turns are ordered by number, null first, then by role and the text's digest; repeated turns all count. Null roles
and texts are taken as empty. Rows with a null conversation id are left out, and other columns are
ignored. A path takes 20 bytes for each turn, and one conversation's path must fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pettyledger.llm.batches import slices_by_size
from pettyledger.llm.words import mixed
from pettyledger.session import ensure_checkpoint_dir

WORD = r"[^ \t-\r]+"
WIDTH = 16  # bytes of a digest
ROOT = bytes(WIDTH)
PARTS = ("node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string, ends_piece string, piece_no bigint")


def digest_slots(digests: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each row of two 64-bit numbers, and how many slots there are; equal rows share a slot.

    Rows are hashed to cells. One row holds each cell, with all that equal it, and takes the next free
    slot; the others, whose digest merely falls into the same cell, are hashed anew. No slot stays empty.
    """
    slots, used, left = np.empty(len(digests), np.int64), 0, np.arange(len(digests))
    level = 0
    while len(left):
        level += 1
        cells = (mixed(digests[left, 0] + np.uint64(level)) % np.uint64(2 * len(left))).astype(np.int64)
        holder = np.full(2 * len(left), -1)
        holder[cells] = left
        same = (digests[holder[cells]] == digests[left]).all(axis=1)
        numbers = used + np.cumsum(holder >= 0) - 1
        slots[left[same]] = numbers[cells[same]]
        used, left = int(numbers[-1]) + 1, left[~same]
    return slots, used


def shared_turns(one: bytes, other: bytes) -> int:
    """How many first turns two paths share."""
    a, b = (np.frombuffer(p[:min(len(one), len(other))], "V16") for p in (one, other))
    return int(np.cumprod(a == b).sum())


def shard_nodes(conv_ids: np.ndarray, paths: list[bytes], words: list[bytes], before: int, after: int,
                piece_no: int) -> pa.RecordBatch:
    """The parts that a shard of sorted paths contributes to its nodes.

    ``before`` and ``after`` tell how many turns its first path shares with the one before it, and its last
    with the one after it; -1 if there is none.
    """
    lengths = np.array([len(p) // WIDTH for p in paths])
    begins = np.cumsum(lengths) - lengths
    slots, n = digest_slots(np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2))
    depths = np.arange(len(slots)) - np.repeat(begins, lengths) + 1
    previous = np.where(depths > 1, np.roll(slots, 1), n)  # the root has the last slot
    parent, depth, tokens = np.full(n + 1, -1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    parent[slots], depth[slots], tokens[slots] = previous, depths, np.frombuffer(b"".join(words), "<i4")
    last = np.where(lengths > 0, slots[np.maximum(begins + lengths - 1, 0)] if len(slots) else n, n)

    new = np.ones(n + 1, np.int64)  # nodes that no earlier shard has
    new[slots[:max(before, 0)]] = 0
    members = np.bincount(last, minlength=n + 1)
    low = np.full(n + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, last, conv_ids)
    children, leaves, saved = (np.zeros(n + 1, np.int64) for _ in range(3))
    inner = np.zeros(n + 1, bool)
    inner[parent[:n]] = True
    leaves[~inner] = 1
    if after == lengths[-1]:  # a later shard has the last path too, or one that goes on from it
        leaves[last[-1]] = 0
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    for level in reversed(levels):
        saved[level] += (members[level] - new[level]) * tokens[level]
        if depth[level[0]]:
            up = parent[level]
            for total, part in ((members, members), (children, new), (leaves, leaves), (saved, saved)):
                np.add.at(total, up, part[level])
            np.minimum.at(low, up, low[level])

    digests = np.full(n + 1, ROOT, "V16")
    digests[slots] = np.frombuffer(b"".join(paths), "V16")
    ends, pieces = [None] * (n + 1), [None] * (n + 1)
    edges = np.flatnonzero(np.diff(last, prepend=-1, append=-1))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        listed = ",".join(map(str, conv_ids[start:end].tolist()))
        if start == 0 or end == len(last):  # the list may go on in another shard
            pieces[last[start]] = listed
        else:
            ends[last[start]] = hashlib.sha256(listed.encode()).hexdigest()
    nodes = digests.tolist()
    return pa.RecordBatch.from_pydict({
        "node": pa.array(nodes, pa.binary()), "parent": pa.array([nodes[p] if p >= 0 else None for p in parent], pa.binary()),
        "depth": depth, "conv_id": low, "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": pa.array(ends, pa.string()), "ends_piece": pa.array(pieces, pa.string()),
        "piece_no": np.full(n + 1, piece_no)})


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Per conversation (conv_id) the ``path`` of its prefixes' digests and the ``words`` of each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws("\0", F.length(role).cast("string"), role, text)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.when(F.col("is_turn"), F.struct("turn", role.alias("role"), digest.alias("digest"),
                                          F.regexp_count(text, F.lit(WORD)).alias("words"))).alias("turn"))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digests").to_pylist():
                prefix, path = ROOT, []
                for d in digests:
                    prefix = hashlib.blake2b(prefix + d, digest_size=WIDTH).digest()
                    path.append(prefix)
                paths.append(b"".join(path))
            words = [np.array(w, "<i4").tobytes() for w in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "path": pa.array(paths, pa.binary()),
                                              "words": pa.array(words, pa.binary())})

    return listed.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words")).mapInArrow(
        chain, "conv_id bigint, path binary, words binary")


def _shared_at_edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition with rows, the turns that its first and its last path share with their outer neighbours."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for paths in (batch.column("path") for batch in batches if len(batch)):
            first, last = paths[0].as_py() if first is None else first, paths[-1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "first": [first], "last": [last]})

    rows = sorted(ordered.select("path").mapInArrow(ends, "part bigint, first binary, last binary").collect())
    shared = [-1, *[shared_turns(a["last"], b["first"]) for a, b in zip(rows, rows[1:], strict=False)], -1]
    return {row["part"]: (shared[i], shared[i + 1]) for i, row in enumerate(rows)}


def _joined_ends(pieces: DataFrame) -> DataFrame:
    """The digest of each node's whole list, read piece by piece in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for new, piece in zip(batch.column("node").to_pylist(), batch.column("ends_piece").to_pylist(), strict=True):
                if new == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = new, hashlib.sha256()
                state.update(piece.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()),
                                              "joined": pa.array([d[1] for d in done], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "joined": [state.hexdigest()]})

    return pieces.repartition("node").sortWithinPartitions("node", "piece_no").mapInArrow(digest, "node binary, joined string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each node of the trie of conversations (conv_id, turn, role, text, is_turn).

    A row whose ``is_turn`` is false only names a conversation, which may have no turns. ``conv_id`` is a
    node's smallest member and, with its ``depth``, names it; ``parent_conv_id`` does so for its parent.
    ``saved_tokens`` are the words that needn't be read again if every node is read once, summed over
    the node and all below it. ``ends_sha256`` is the digest of the sorted ids of conversations that
    end at the node, joined by commas.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    ordered = conversation_paths(turns).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    edges = _shared_at_edges(ordered)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        waiting, number = None, part << 32
        for rows in (s for batch in batches for s in slices_by_size(batch, "path")):
            columns = [rows.column("conv_id").to_numpy(), rows.column("path").to_pylist(), rows.column("words").to_pylist()]
            shared = edges[part][0]
            if waiting:
                shared = shared_turns(waiting[1][-1], columns[1][0])
                yield shard_nodes(*waiting, shared, number)
            waiting, number = [*columns, shared], number + 1
        if waiting:
            yield shard_nodes(*waiting, edges[part][1], number)

    parts = ordered.mapInArrow(shards, PARTS).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends"))
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = _joined_ends(parts.where("ends_piece is not null").select("node", "piece_no", "ends_piece"))
    return nodes.join(above, "parent", "left").join(joined, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("joined", "ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
