"""The prefix trie of conversations: which openings they share, and what encoding each only once would save.

Conversations are sorted by their turns, so those with a common opening stand
together.  Each task cuts its sorted rows into chunks and peels every chunk from
its greatest depth: conversations that end there join the nodes that survived from below,
equal ones merge into a node, the last turn is stripped, and so on up to the root.

A node whose members all stand inside one chunk is finished there.  Others lie on the path of
the first or last conversation of a chunk.  These few are peeled once more over all chunks.
Sorting also breaks up large groups: copies of one conversation are told apart by their
id, so they spread over as many chunks as they fill.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import stored
from starloom.llm.text import as_long, mix

#: A chunk is closed once it holds this many turns.
CHUNK_TURNS = 1 << 20

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
# ``key`` names an unfinished node, ``parent`` the unfinished parent of any node.
_PEELED = f"{_NODE}, key long, parent long, last_length long, ends string"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """Rows (``conv_id``, ``turns``): per conversation its turns in order, each as a hash of role and text and the text's length.

    Null turn numbers come first; turns of equal number are ordered by their
    hash.  Null roles and texts count as empty, and rows without ``conv_id`` are left out.
    """
    text = F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("hash"), F.length(text).alias("length"))
    return (conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["hash"].alias("hash"), t["length"].alias("length")))))


def _prefix_hashes(turn: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For every turn, a hash of its conversation from the first turn up to it."""
    out = np.zeros(len(turn), np.uint64)
    live, before = np.flatnonzero(size > 0), np.zeros(len(start), np.uint64)
    for d in range(int(size.max(initial=0))):
        live = live[size[live] > d]
        at = start[live] + d
        before[live] = out[at] = mix(before[live] * np.uint64(3) + turn[at] + np.uint64(d + 1))
    return out


def _peel(conv: np.ndarray, turn: np.ndarray, length: np.ndarray, size: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The nodes of one chunk, deepest first."""
    start = np.cumsum(size) - size
    prefix = _prefix_hashes(turn, start, size)
    # Where the first and the last conversation pass, other chunks may hold members too.
    edges = [set(prefix[start[i]:start[i] + size[i]].tolist()) | {0} for i in (0, -1)]
    open_keys = np.array(sorted(edges[0] | edges[1]), np.uint64)
    by_size = np.argsort(size, kind="stable")
    cuts = np.searchsorted(size[by_size], np.arange(size.max(initial=0) + 2))
    none = np.zeros(0, np.int64)
    below = {name: none for name in ("row", "least", "n", "leaves", "saved")}
    waiting = None  # nodes one level down, whose parents are found now
    for depth in range(int(size.max(initial=0)), -1, -1):
        ended = by_size[cuts[depth]:cuts[depth + 1]]
        row = np.concatenate([below["row"], ended])
        at = start[row] + depth - 1
        key = prefix[at] if depth else np.zeros(len(row), np.uint64)
        keys, first, node = np.unique(key, return_index=True, return_inverse=True)
        total = lambda name, own: np.bincount(node, np.concatenate([below[name], own]), len(keys)).astype(np.int64)
        gone, one = np.zeros(len(ended), np.int64), np.ones(len(ended), np.int64)
        n = total("n", one)
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, node, np.concatenate([below["least"], conv[ended]]))
        children = np.bincount(node[:len(below["row"])], minlength=len(keys))
        is_open = np.isin(keys, open_keys)
        last = length[at[first]] if depth else np.zeros(1, np.int64)
        leaves, saved = total("leaves", gone), total("saved", gone)
        # What is only known once all members are counted is added to an open node later, over all chunks.
        leaves += (children == 0) & ~is_open
        saved += np.where(is_open, 0, (n - 1) * last)
        ends = [""] * len(keys)
        order = np.lexsort((conv[ended], node[len(below["row"]):]))
        for k, own in groupby(order.tolist(), lambda i: int(node[len(below["row"]) + i])):
            ends[k] = ",".join(str(conv[ended[i]]) for i in own)
        if waiting:
            yield _nodes(waiting, node[:len(below["row"])], least, keys, is_open)
        # An open node counts its open children over all chunks, as several may hold parts of one.
        if waiting:
            children = children - np.bincount(node[:len(below["row"])], waiting["open"], len(keys)).astype(np.int64)
        waiting = {"depth": depth, "least": least, "n": n, "children": children, "leaves": leaves, "saved": saved,
                   "open": is_open, "key": keys, "last": last, "ends": ends}
        # An open node passes its members on here, and its sums later.
        below = {"row": row[first], "least": least, "n": n, "leaves": np.where(is_open, 0, leaves), "saved": np.where(is_open, 0, saved)}
    yield _nodes(waiting, None, None, None, None)


def _nodes(node: dict, parent: np.ndarray | None, least: np.ndarray, keys: np.ndarray, is_open: np.ndarray) -> pa.RecordBatch:
    n, hidden = len(node["n"]), ~node["open"]
    root = parent is None
    sha = [None if o else hashlib.sha256(e.encode()).hexdigest() for o, e in zip(node["open"].tolist(), node["ends"], strict=True)]
    columns = {
        "conv_id": node["least"], "depth": np.full(n, node["depth"]),
        "parent_conv_id": pa.nulls(n, pa.int64()) if root else pa.array(least[parent], mask=is_open[parent]),
        "n_convs": node["n"], "n_children": node["children"], "n_leaves": node["leaves"], "saved_tokens": node["saved"],
        "ends_sha256": pa.array(sha, pa.string()), "key": pa.array(as_long(node["key"]), mask=hidden),
        "parent": pa.nulls(n, pa.int64()) if root else pa.array(as_long(keys)[parent], mask=~is_open[parent]),
        "last_length": node["last"].astype(np.int64),
        "ends": pa.array([e if o else None for o, e in zip(node["open"].tolist(), node["ends"], strict=True)], pa.string()),
    }
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _peel_chunks(batches: Iterator[pa.RecordBatch], chunk_turns: int) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0

    def peeled() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        path, length = (rows[c].combine_chunks() for c in ("path", "lengths"))
        flat = lambda x: x.flatten().to_numpy(zero_copy_only=False)
        return _peel(rows["conv_id"].to_numpy(), flat(path).view(np.uint64), flat(length).astype(np.int64),
                     np.diff(path.offsets.to_numpy()).astype(np.int64))

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += batch.num_rows + len(batch["path"].flatten())
        if turns >= chunk_turns:
            yield from peeled()
            held, turns = [], 0
    if held:
        yield from peeled()


def _peel_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of open nodes, deepest first and by node, into whole nodes; each adds to its parent."""
    gains: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    schemas = []

    def rows() -> Iterator[dict]:
        for batch in batches:
            schemas.append(batch.schema)
            yield from batch.to_pylist()

    out = []
    for key, parts in groupby(rows(), lambda r: r["key"]):
        sha, some, whole = hashlib.sha256(), False, None
        for part in parts:
            if part["ends"]:
                sha.update(("," * some + part["ends"]).encode())
                some = True
            part["ends"] = None
            if whole is None:
                whole = part
                continue
            whole["conv_id"] = min(whole["conv_id"], part["conv_id"])
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                whole[name] += part[name]
        children, leaves, saved = gains.pop(key, (0, 0, 0))
        whole["n_children"] += children
        whole["n_leaves"] += leaves + (whole["n_children"] == 0)
        whole["saved_tokens"] += saved + (whole["n_convs"] - 1) * whole["last_length"]
        whole["ends_sha256"] = sha.hexdigest()
        if whole["parent"] is not None:
            above = gains[whole["parent"]]
            above[0] += 1
            above[1] += whole["n_leaves"]
            above[2] += whole["saved_tokens"]
        out.append(whole)
        if len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out, schema=schemas[0])
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=schemas[0])


def prefix_trie(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (as :func:`turn_lists` returns them).

    The root is the empty opening; a conversation without turns ends there.

    ============== ==================================================================
    conv_id        least id of the conversations that begin so
    depth          turns of the opening
    parent_conv_id ``conv_id`` of the opening without its last turn; null for the root
    n_convs        conversations that begin so
    n_children     distinct next turns
    n_leaves       openings from here on that nothing continues
    saved_tokens   characters saved from here on if each turn is stored once per opening
    ends_sha256    SHA-256 of the ids, ascending and comma-joined, of those that end here
    ============== ==================================================================

    An empty table has no openings and gives no rows.  A conversation's turns, 12 bytes each, must fit a task.
    """
    spark = turns.sparkSession
    listed = stored(turns.select("conv_id", F.col("turns.hash").alias("path"), F.col("turns.length").alias("lengths")), "conversation-paths")
    order = ["path", "conv_id"]
    sorted_ = listed.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    peeled = stored(sorted_.mapInArrow(lambda rows: _peel_chunks(rows, chunk_turns), _PEELED), "trie-nodes")
    parts = peeled.where(F.col("key").isNotNull())
    # At most two paths a chunk: small enough for one task, and to be sent to all.
    first_end = F.substring_index("ends", ",", 1).try_cast("long")
    whole = stored(parts.repartition(1).sortWithinPartitions(F.desc("depth"), "key", first_end).mapInArrow(_peel_open, _PEELED), "open-nodes")
    parents = F.broadcast(whole.select(F.col("key").alias("parent"), F.col("conv_id").alias("_above")))
    return (peeled.where(F.col("key").isNull()).unionByName(whole).join(parents, "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
            .select([column.split()[0] for column in _NODE.split(", ")]))


def with_shared_openings(turns: DataFrame, family: int = 100, most: int = 6) -> DataFrame:
    """``turns`` with each conversation's first turns taken from the first one of its family.

    Conversation c belongs to the family of c - c % ``family``.  It takes the first h turns from there (fewer
    if there are fewer) and keeps its own after its first h, where h is the CRC-32 of the decimal c modulo ``most``.
    This gives the branching that regenerated answers have.
    """
    head = turns.select(F.col("conv_id").alias("_head"), F.slice("turns", 1, most - 1).alias("_opening"))
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    own = F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1)))
    opening = F.slice(F.coalesce("_opening", F.slice("turns", 1, 0)), F.lit(1), h)
    return (turns.withColumn("_head", F.col("conv_id") - F.col("conv_id") % family).join(head, "_head", "left")
            .select("conv_id", F.concat(opening, own).alias("turns")))


def conversation_openings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of all conversations, once those of a family share their openings."""
    turns = turn_lists(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
    return prefix_trie(with_shared_openings(stored(turns, "conversation-turns")))
