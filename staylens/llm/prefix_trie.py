"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Each turn is named by a 128-bit hash of its role and text, so texts stay where
they are and a conversation travels as 16 bytes a turn.  Conversations are
dealt to shards by ranges of these sequences, which keeps every subtree in one
shard or in neighbouring ones, however many conversations share an opening.

In a shard the sequences form padded matrices of turn ids.  ``numpy.lexsort``
orders them, changes between neighbouring rows are OR-ed from column to column
and mark where the nodes of each depth start, and ``reduceat`` sums up each
depth.  All sums are made so that the parts of a node that lies in several
shards add up: a node counts where it starts, and a leaf where it ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.tables import saved

#: Turns in a shard, about, and columns of a matrix.
SHARD_TURNS, COLUMNS = 1 << 20, 16
#: Conversation ids in one row of ``Trie.shared_ends``, at most.
PIECE = 1024
ID_BYTES = 16


class Trie(NamedTuple):
    """The nodes, and the ends of those nodes whose conversations lie in several shards.

    nodes: conv_id (smallest member) and depth, which name the node; parent_conv_id;
    n_convs, n_children, n_leaves, saved_tokens; ends (ids of the conversations that
    end here, ascending; null for nodes of several shards).
    shared_ends: conv_id, depth, ids; a node's rows hold successive runs of ids.
    """

    nodes: DataFrame
    shared_ends: DataFrame


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its turns in order: array of (id, chars).

    Turns are ordered by ``turn``, null first; those of one number by role and
    the start of their text, then by content.  Null role or text counts as
    empty; repeated rows are turns of their own; rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("begin"), name.alias("id"), F.length(text).alias("chars"))
    turns = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda x: F.struct(x.id.alias("id"), x.chars.alias("chars"))).alias("turns"))


def _ranks(path: np.ndarray) -> np.ndarray:
    """Turn ids as numbers from 1 in the order of their bytes."""
    high, low = path.reshape(-1, 2).T
    order = np.lexsort((low, high))
    ranks = np.ones(len(order), np.int32)
    ranks[order[1:]] += np.cumsum((high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]]), dtype=np.int32)
    return ranks


def _sorted_rows(ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv_id: np.ndarray) -> np.ndarray:
    """Rows in the order of their sequences, then ids.  Matrices are made from the last columns to the first, of rows that reach them."""
    order = np.argsort(conv_id, kind="stable")
    for first in range((max(lengths.max(initial=0), 1) - 1) // COLUMNS * COLUMNS, -1, -COLUMNS):
        reach = lengths[order] > first
        rows = order[reach]
        columns = first + np.arange(COLUMNS)
        inside = columns < lengths[rows, None]
        matrix = np.where(inside, ranks[np.where(inside, starts[rows, None] + columns, 0)], 0)
        order = np.concatenate([order[~reach], rows[np.lexsort(matrix.T[::-1])]])
    return order


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard.  ``key`` and ``parent_key`` name nodes that go on in a neighbouring shard."""
    conv_id = shard["conv_id"].to_numpy()
    before, after = (shard[k][0].as_py() for k in ("before", "after"))
    chars = shard["chars"].combine_chunks()
    lengths = np.asarray(chars.value_lengths()).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    chars = np.asarray(chars.flatten()).astype(np.int64)
    path = b"".join(x.as_buffer() for x in shard["path"])
    ranks = _ranks(np.frombuffer(path, ">u8").astype(np.uint64))
    order = _sorted_rows(ranks, starts, lengths, conv_id)
    conv_id, starts, lengths = conv_id[order], starts[order], lengths[order]

    def names(row: int, depth: int) -> list[bytes]:
        """A name for each prefix of a row up to ``depth``, the same in every shard."""
        known, out = hashlib.blake2b(digest_size=ID_BYTES), []
        for d in range(depth + 1):
            if d:
                at = (starts[row] + d - 1) * ID_BYTES
                known.update(path[at : at + ID_BYTES])
            out.append(known.digest())
        return out

    first_names, last_names = names(0, before), names(-1, after)
    levels, rows, changed = [], np.arange(len(order)), np.arange(len(order)) == 0
    for depth in range(lengths.max(initial=0) + 1):
        if depth:
            reach = lengths[rows] >= depth
            changed |= np.append(False, ~reach[:-1])
            rows, changed = rows[reach], changed[reach]
            column = ranks[starts[rows] + depth - 1]
            changed[1:] |= column[1:] != column[:-1]
            changed[0] = True
        at = np.flatnonzero(changed)
        n = np.diff(at, append=len(rows))
        ends = np.add.reduceat(lengths[rows] == depth, at, dtype=np.int64)
        level = {"conv_id": np.minimum.reduceat(conv_id[rows], at), "n_convs": n, "ends": ends, "first": rows[at]}
        starts_here, ends_here = np.ones((2, len(at)), np.int64)
        key = np.full(len(at), None, object)
        if rows[0] == 0 and before >= depth:
            starts_here[0], key[0] = 0, first_names[depth]
        if rows[-1] == len(order) - 1 and after >= depth:
            ends_here[-1], key[-1] = 0, last_names[depth]
        last_text = chars[starts[rows[at]] + depth - 1] if depth else 0
        level |= {"key": key, "begun": starts_here, "n_children": np.zeros(len(at), np.int64), "n_leaves": ends_here, "saved_tokens": (n - starts_here) * last_text}
        if depth:
            level["parent"] = np.searchsorted(levels[-1]["first"], rows[at], side="right") - 1
        levels.append(level)
    for above, level in zip(levels[-2::-1], levels[:0:-1], strict=True):
        parent = level["parent"]
        above["n_leaves"][parent] = 0  # a node with children is no leaf
        for name, values in (("n_children", level["begun"]), ("n_leaves", level["n_leaves"]), ("saved_tokens", level["saved_tokens"])):
            np.add.at(above[name], parent, values)
    levels[0] |= {"parent": np.zeros(1, np.int64)}
    tables = []
    for depth, level in enumerate(levels):
        above, parent = levels[depth - 1], level["parent"]
        offsets = np.append(0, np.cumsum(level["ends"]))
        ids = conv_id[np.repeat(level["first"] - offsets[:-1], level["ends"]) + np.arange(offsets[-1])]
        tables.append(pa.table({
            "shard": pa.array(np.full(len(parent), shard["shard"][0].as_py()), pa.int32()),
            "conv_id": level["conv_id"],
            "depth": np.full(len(parent), depth),
            "parent_conv_id": pa.array(above["conv_id"][parent] if depth else [None], pa.int64()),
            "key": pa.array(level["key"], pa.binary()),
            "parent_key": pa.array(above["key"][parent] if depth else [None], pa.binary()),
            **{k: level[k] for k in ("n_convs", "n_children", "n_leaves", "saved_tokens")},
            "ends": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
        }))
    return pa.concat_tables(tables)


def _common_turns(a: bytes, b: bytes | None) -> int:
    """Turns that two sequences start with alike; -1 where there is no second one."""
    if b is None:
        return -1
    size = min(len(a), len(b)) // ID_BYTES
    differ = np.flatnonzero(np.frombuffer(a, "V16", size) != np.frombuffer(b, "V16", size))
    return int(differ[0]) if len(differ) else size


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for x in batches:
        pairs = {"before": zip(x.low, x.previous, strict=True), "after": zip(x.high, x.next, strict=True)}
        yield pd.DataFrame({"shard": x.shard} | {k: [_common_turns(*pair) for pair in v] for k, v in pairs.items()})


def sequence_trie(sequences: DataFrame, shards: int | None = None) -> Trie:
    """The trie of ``turn_sequences``.  A conversation without turns ends at the root; no conversations make no nodes.

    ``shards`` is set by the number of turns if not given.  The turns of one
    conversation stay in one row, 20 bytes each; nothing else is held together.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda x: F.hex(x.id)), ""))
    flat = saved(sequences.select("conv_id", path.alias("path"), F.col("turns.chars").alias("chars")), "turn-sequences")
    if shards is None:
        turns = flat.agg(F.sum(F.size("chars"))).first()[0] or 0
        shards = max(flat.sparkSession.sparkContext.defaultParallelism, turns // SHARD_TURNS + 1)
    dealt = saved(flat.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "trie-shards")
    # One row per shard: where its first and last sequences part from those of its neighbours.
    along = Window.orderBy("shard")
    edges = dealt.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    edges = edges.select("shard", "low", "high", F.lag("high").over(along).alias("previous"), F.lead("low").over(along).alias("next"))
    edges = edges.mapInPandas(_edges, "shard int, before int, after int")
    schema = "shard int, conv_id long, depth long, parent_conv_id long, key binary, parent_key binary, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
    parts = saved(dealt.join(F.broadcast(edges), "shard").groupBy("shard").applyInArrow(_shard_nodes, schema), "trie-parts")

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = parts.where("key IS NOT NULL").groupBy("key", "depth", "parent_key").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums))
    shared = saved(shared, "trie-shared-nodes")
    # Names go back to the shards first, so that the many children of a shared node are joined shard by shard.
    names = shared.select("key", F.col("conv_id").alias("name"))
    names = parts.where("key IS NOT NULL").select("shard", "key", F.size("ends").alias("n_ends")).join(names, "key")
    above = names.select("shard", F.col("key").alias("parent_key"), "name")
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends"]
    whole = parts.where("key IS NULL")
    below = whole.where("parent_key IS NOT NULL").join(above, ["shard", "parent_key"]).withColumn("parent_conv_id", F.col("name"))
    top = shared.join(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key", "left")
    nodes = whole.where("parent_key IS NULL").select(columns).unionByName(below.select(columns)).unionByName(top.withColumn("ends", F.lit(None).cast("array<long>")).select(columns))

    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size("ends") - 1) / PIECE).cast("int")), lambda i: F.slice("ends", i * PIECE + 1, PIECE))
    ends = parts.where("key IS NOT NULL AND size(ends) > 0").join(names.where("n_ends > 0").select("shard", "key", "name"), ["shard", "key"])
    return Trie(nodes, ends.select(F.col("name").alias("conv_id"), "depth", F.explode(pieces).alias("ids")))


def conversation_trie(conversations: DataFrame) -> Trie:
    """The trie of a table with conv_id, turn, role and text; see ``turn_sequences`` for odd rows."""
    return sequence_trie(turn_sequences(conversations))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; rows come sorted by node and id, so one hash is open at a time."""
    node, known = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "digest": known.hexdigest()}])

    for batch in batches:
        for conv_id, depth, ids in zip(*(batch[k].to_pylist() for k in ("conv_id", "depth", "ids")), strict=True):
            if (conv_id, depth) == node:
                known.update(b",")
            else:
                if node:
                    yield row()
                node, known = (conv_id, depth), hashlib.sha256()
            known.update(ids.encode())
    if node:
        yield row()


def with_ends_digest(trie: Trie) -> DataFrame:
    """Nodes with ends_sha256 for ``ends``: the SHA-256 of their decimal ids, joined by commas.

    A hash can't be made in parts, so the ids of a node that lies in several
    shards pass through one task.  They are streamed there in rows of up to
    1024 ids, sorted on disk where they don't fit, and never held together.
    """
    runs = trie.shared_ends.select("conv_id", "depth", F.col("ids")[0].alias("first"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    runs = runs.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first").drop("first")
    shared = runs.mapInArrow(_digests, "conv_id long, depth long, digest string")
    whole = F.sha2(F.array_join(F.col("ends").cast("array<string>"), ",").cast("binary"), 256)
    nodes = trie.nodes.where("ends IS NOT NULL").withColumn("ends_sha256", whole)
    rest = trie.nodes.where("ends IS NULL").join(shared, ["conv_id", "depth"], "left")
    rest = rest.withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(b""), 256))).drop("digest")
    return nodes.unionByName(rest).drop("ends")
