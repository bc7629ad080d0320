"""Prefix trie of conversations: which beginnings they share, and what storing those once would save.

Conversations are sorted by their turns over all machines.  Each task holds one
range of them as a matrix of turn ids, in which every node of the trie is a
block of neighbouring rows.  Only nodes on the edge of a range can go on in
the next one; their parts are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bioflow.llm.scratch import written

#: Cells of a matrix that is sorted at once: few turns of many conversations, or many turns of few.
CELLS = 1 << 18
#: Ids in one piece of the list of conversations that end at a node.
PIECE = 512

ROOT = bytes(16)
NONE_ENDS = hashlib.sha256(b"").digest()
NUMBERS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id and its ``turns`` in order.

    A turn is listed as a digest of its role and text and the text's number of
    characters, so texts do not travel.  A null role or text is empty.  A null
    turn number comes first; turns of one number are ordered by role and the
    text's beginning.  Rows without conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    row = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, 32).alias("beginning"), digest.alias("id"),
                   F.length(text).cast("long").alias("n_chars"))
    listed = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), row.alias("row"))
    return listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: F.struct(r["id"], r["n_chars"])).alias("turns"))


def _ranks(ids: np.ndarray) -> np.ndarray:
    """Numbers from 1 for 16-byte ``ids`` (two big-endian halves), equal for equal ones and in the same order."""
    order = np.lexsort((ids[:, 1], ids[:, 0]))
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[order[1:]] != ids[order[:-1]]).any(axis=1)
    ranks = np.empty(len(ids), dtype=np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _levels(turn: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, list]:
    """The order that sorts the conversations, and for each depth from 1 the live places in it and the nodes' starts.

    ``turn`` holds the ranks of all turns, ``first`` and ``length`` each
    conversation's part of it.  Equal conversations stay in the given order.
    Columns are sorted a few at a time, and only for conversations that reach
    them, so one long conversation does not widen the matrix of all others.
    """
    order, levels, done = np.arange(len(length)), [], 0
    live, group = np.flatnonzero(length > 0), None
    group = np.zeros(len(live), dtype=np.int64)
    while len(live):
        rows = order[live]
        width = int(min(length[rows].max() - done, max(8, CELLS // len(live))))
        at = done + np.arange(width)
        inside = at < length[rows, None]
        matrix = np.where(inside, turn[np.where(inside, first[rows, None] + at, 0)], 0)
        by = np.lexsort((*matrix.T[::-1], group))
        order[live], matrix, inside, group = rows[by], matrix[by], inside[by], group[by]
        changed = np.ones((len(live), width), dtype=bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= group[1:] != group[:-1]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        for k in range(width):
            here = inside[:, k]
            levels.append((live[here], np.flatnonzero(changed[here, k])))
        done += width
        on = length[order[live]] > done
        group, live = np.cumsum(changed[:, -1])[on], live[on]
    return order, levels


def _prefix_keys(ids: np.ndarray) -> list[bytes]:
    """A key for each beginning of a conversation with the turns ``ids``, the empty one first."""
    keys = [ROOT]
    for turn in ids:
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def _range_nodes(table: pa.Table, part: int) -> Iterator[dict]:
    """All nodes of one range of conversations, depth by depth from the deepest, as columns.

    ``key`` names nodes that hold the first or last conversation of the range:
    they may go on outside it, so their figures are parts.  ``under`` is the
    parent's key where the parent is such a node.
    """
    table = table.sort_by("conv_id").combine_chunks()
    conv, turns = table["conv_id"].to_numpy(), table["turns"].chunk(0)
    length = turns.value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(length) - length
    flat = turns.flatten()
    ids = np.frombuffer(b"".join(flat.field("id").to_pylist()), dtype=">u8").reshape(-1, 2).astype(np.uint64)
    chars = flat.field("n_chars").to_numpy()
    order, levels = _levels(_ranks(ids), first, length)
    conv, length, first = conv[order], length[order], first[order]

    n = len(conv)
    edge = {row: _prefix_keys(ids[first[row]:first[row] + length[row]].astype(">u8")) for row in {0, n - 1}}
    path = {"first": edge[0], "last": edge[n - 1],
            "chars": [0, *np.cumsum(chars[first[0]:first[0] + length[0]]).tolist()]}
    leaves, saved, below = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), None
    levels.insert(0, (np.arange(n), np.zeros(1, dtype=np.int64)))
    for depth in range(len(levels) - 1, -1, -1):
        live, starts = levels[depth]
        top = live[starts]
        size = np.diff(np.append(starts, len(live)))
        text = chars[first[top] + depth - 1] if depth else np.zeros(1, dtype=np.int64)
        leaves[top] += np.maximum.reduceat(length[live], starts) == depth
        saved[top] += (size - 1) * text
        low = np.minimum.reduceat(conv[live], starts)
        children = np.zeros(n, dtype=np.int64)
        keys = [None] * len(top)
        for row, names in edge.items():
            if length[row] >= depth:
                keys[np.searchsorted(top, row, "right") - 1] = names[depth]
        if below is not None:
            parent = np.searchsorted(top, below["top"], "right") - 1
            children[below.pop("top")] = 1
            yield below | {"parent_conv_id": low[parent], "under": [keys[p] for p in parent]}
        ended = np.add.reduceat((length[live] == depth).astype(np.int64), starts)
        digests, pieces = [NONE_ENDS] * len(top), [None] * len(top)
        for i in np.flatnonzero(ended):
            names = list(map(str, conv[top[i]:top[i] + ended[i]].tolist()))
            if keys[i] is None:
                digests[i] = hashlib.sha256(",".join(names).encode()).digest()
            else:
                pieces[i] = [",".join(names[k:k + PIECE]) for k in range(0, len(names), PIECE)]
        below = {
            "part": [part] * len(top), "depth": [depth] * len(top), "conv_id": low, "key": keys, "n_convs": size,
            "n_children": np.add.reduceat(children[live], starts), "n_leaves": np.add.reduceat(leaves[live], starts),
            "saved_tokens": np.add.reduceat(saved[live], starts), "ends": digests, "pieces": pieces,
            "path": [None if depth else path] * len(top), "top": top}
    below.pop("top")
    yield below | {"parent_conv_id": [None], "under": [None]}


_NODES = ("part int, depth long, conv_id long, parent_conv_id long, key binary, under binary, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends binary, pieces array<string>, "
          "path struct<first: array<binary>, last: array<binary>, chars: array<long>>")
_PATH = pa.struct([("first", pa.list_(pa.binary())), ("last", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64()))])
_ARROW = pa.schema([("part", pa.int32()), *((c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id")),
                    ("key", pa.binary()), ("under", pa.binary()), *((c, pa.int64()) for c in NUMBERS),
                    ("ends", pa.binary()), ("pieces", pa.list_(pa.string())), ("path", _PATH)])


def _nodes_of_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if held:
        for nodes in _range_nodes(pa.Table.from_batches(held), TaskContext.get().partitionId()):
            yield pa.RecordBatch.from_arrays([pa.array(nodes[f.name], f.type) for f in _ARROW], schema=_ARROW)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's pieces, which follow one another, joined by commas; one batch is held at a time."""
    key, digest, out = None, None, []
    for batch in batches:
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != key:
                out += [] if key is None else [(key, digest.digest())]
                key, digest = name, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
    out += [] if key is None else [(key, digest.digest())]
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.binary()) for i in (0, 1)], ["key", "ends"])


def _overlaps(roots: DataFrame) -> DataFrame:
    """What neighbouring ranges count twice: a row for each node that both have, with what to add to its figures.

    ``roots`` has one row per range, with the keys of its first and last conversation.
    """
    before = F.lag("path.last").over(Window.orderBy("part"))
    both = roots.select("path", before.alias("before")).filter("before is not null").select(
        "path", F.size("before").alias("ended"), F.size(F.array_intersect("path.first", "before")).alias("common"))
    each = both.select("*", F.posexplode(F.slice("path.first", 1, F.col("common"))).alias("depth", "key"))

    def chars(depth: Column) -> Column:
        return F.element_at("path.chars", depth + 1)

    # The last conversation of a range closes a leaf there, which it is not if the next range has that node too.
    return each.select(
        F.col("depth").cast("long"), "key", F.lit(0).cast("long").alias("n_convs"),
        F.when(F.col("depth") < F.col("common") - 1, -1).otherwise(0).cast("long").alias("n_children"),
        F.when(F.col("common") == F.col("ended"), -1).otherwise(0).cast("long").alias("n_leaves"),
        (chars(F.col("common") - 1) - chars(F.greatest(F.col("depth") - 1, F.lit(0)))).alias("saved_tokens"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of ``conversations`` (conv_id, turns as ``turn_lists`` gives them).

    A node of depth d stands for the first d turns that its n_convs members
    share; the root (d = 0) has all conversations.  Returns conv_id (the
    smallest member), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (over
    its subtree, characters of a node's last turn for each member but one) and
    ends_sha256 (of the ids, in order and joined by commas, of members that have
    no more turns).

    Equal conversations are counted each; a conversation without turns belongs
    to the root alone, an empty table has no nodes.  Ids must be unique and
    not null.  The list of one conversation's turns, at 24 bytes a turn, must
    fit into a task; a group of any size that shares turns is split over tasks.
    """
    parts = written(conversations.select("conv_id", "turns").repartitionByRange("turns", "conv_id")
                    .mapInArrow(_nodes_of_ranges, _NODES))
    inner, edges = parts.filter("key is null"), parts.filter("key is not null")
    pieces = edges.filter("pieces is not null").select("key", "part", F.posexplode("pieces").alias("place", "piece"))
    ends = (pieces.repartition("key").sortWithinPartitions("key", "part", "place").select("key", "piece")
            .mapInArrow(_joined_digests, "key binary, ends binary"))
    figures = edges.select("depth", "key", "under", "conv_id", *NUMBERS).unionByName(
        _overlaps(edges.filter("depth = 0")), allowMissingColumns=True)
    whole = written(figures.groupBy("key").agg(
        F.max("depth").alias("depth"), F.max("under").alias("under"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in NUMBERS]).join(ends, "key", "left"))
    smallest = whole.select(F.col("key").alias("under"), F.col("conv_id").alias("smallest"))
    # Inner nodes look their parent up in their own range, so that children of the root do not all meet.
    near = edges.select("part", F.col("key").alias("under")).join(smallest, "under")
    columns = ["conv_id", "depth", "parent_conv_id", *NUMBERS, F.lower(F.hex("ends")).alias("ends_sha256")]
    return (inner.join(near, ["part", "under"], "left")
            .withColumn("parent_conv_id", F.coalesce("smallest", "parent_conv_id")).select(*columns)
            .union(whole.join(smallest, "under", "left").withColumn("parent_conv_id", F.col("smallest"))
                   .withColumn("ends", F.coalesce("ends", F.lit(NONE_ENDS))).select(*columns)))
