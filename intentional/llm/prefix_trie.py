"""Trie of conversations: which openings they share, and how much text a shared prefix saves.

A node is a distinct sequence of first turns, named by a 128-bit digest.  Spark
counts the conversations of each node.  Conversations are dealt into shards, so a
node and all nodes above it stand in every shard that holds one of its conversations.
Each shard gives its nodes the slots of a minimal perfect hash and adds values up in
flat arrays, from the deepest nodes to the root.  A node's own value counts only in
the shard of its smallest conversation, so adding the shards gives exact totals, and
an opening that a third of all conversations share is one row in each shard.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentional.llm.slots import Slots

#: Turns in a shard, on average.
SHARD_TURNS = 1 << 18
#: Shards that even a small table is cut into, so that several tasks work on it.
LEAST_SHARDS = 8
NODE = ["node_a", "node_b"]
ABOVE = ["above_a", "above_b"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and depth: the node reached, the node above, words of the last turn, and whether it ends there."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")], F.lit(1).alias("said"))
    if conversations is not None:  # a row that is no turn, before all turns
        rows = rows.unionByName(conversations.select("conv_id", F.lit(0).alias("said")), allowMissingColumns=True)
    hashed = rows.where("conv_id is not null").select(
        "conv_id", "turn", "said", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        *[F.xxhash64(F.lit(i), "role", "text").alias(f"h{i}") for i in (1, 2)])
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.withColumn("depth", F.sum("said").over(so_far))
    # The digest of a sequence: hashes of every turn with its place, combined by exclusive or.
    digests = [F.bit_xor(F.when(F.col("said") == 1, F.xxhash64(F.lit(i), "depth", "h1", "h2")).otherwise(0)).over(so_far).alias(name)
               for i, name in enumerate(NODE)]
    nodes = placed.select("conv_id", "depth", "said", "words", F.row_number().over(order).alias("row"),
                          F.lead("depth").over(order).isNull().alias("ends"), *digests)
    by_row = Window.partitionBy("conv_id").orderBy("row")
    nodes = nodes.select("*", *[F.lag(name, 1, 0).over(by_row).alias(above) for name, above in zip(NODE, ABOVE)])
    here = F.when(F.col("said") == 1, F.struct("conv_id", "depth", *NODE, *ABOVE, "words", "ends"))
    # The last row that is no turn, or the first turn, adds the conversation to the root.
    silent = F.col("ends") & (F.col("said") == 0)
    zeros = [F.lit(0).cast("long").alias(c) for c in ("depth", *NODE, *ABOVE, "words")]
    root = F.when((F.col("depth") == 1) & (F.col("said") == 1) | silent, F.struct("conv_id", *zeros, silent.alias("ends")))
    return nodes.select(F.inline(F.array_compact(F.array(here, root))))


def _keys(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in names], axis=1).view(np.uint64)


def shard_sums(table: pa.Table) -> pa.Table:
    """What the nodes owned by a shard add to themselves and to every node above them."""
    nodes = _keys(table, NODE)
    slots = Slots(nodes)
    at = slots.find(nodes)
    column = {name: table[name].to_numpy(zero_copy_only=False)[np.argsort(at)] for name in table.column_names}
    above = slots.find(_keys(table, ABOVE))[np.argsort(at)]
    depth = column["depth"]
    owned = column["conv_id"] == column["first_here"]
    leaves = (owned & (column["n_ends"] == column["n_convs"])).astype(np.int64)
    saved = np.where(owned, (column["n_convs"] - 1) * column["words"], 0)
    children = np.zeros(len(depth), np.int64)
    below = owned & (depth > 0)
    np.add.at(children, above[below], 1)
    by_depth = np.argsort(depth, kind="stable")
    edges = np.flatnonzero(np.diff(depth[by_depth])) + 1
    for level in reversed(np.split(by_depth, edges)[1:]):
        np.add.at(leaves, above[level], leaves[level])
        np.add.at(saved, above[level], saved[level])
    parent = pa.array(np.where(depth > 0, column["conv_id"][above], 0), mask=depth == 0)
    return pa.table({name: column[name] for name in (*NODE, "conv_id", "depth", "n_convs")}
                    | {"parent_conv_id": parent, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


SUMS = ("node_a long, node_b long, conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, "
        "n_leaves long, saved_tokens long")


def id_list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined conversation ids, from rows sorted by node and id; only one hash is held at a time."""
    node, digest = None, None
    for batch in batches:
        names = _keys(pa.table(batch), NODE).view(np.int64)
        ids = batch["conv_id"].to_numpy()
        edges = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
        done = []
        for begin, end in zip([0, *edges], [*edges, len(ids)]):
            if end == begin:
                continue
            text = ",".join(map(str, ids[begin:end].tolist())).encode()
            if node == tuple(names[begin]):
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = tuple(names[begin]), hashlib.sha256(text)
        yield _digests(done)
    if node is not None:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_pydict({"node_a": pa.array(a, pa.int64()), "node_b": pa.array(b, pa.int64()),
                                       "ends_sha256": pa.array(digest, pa.string())})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root (no turns) down.

    `turns` has columns conv_id (an integer), turn, role and text; others are left out.
    `conversations`, if given, names by conv_id those that count even without turns.

    Returns conv_id, the smallest conversation that starts with the sequence; depth, its
    turns; parent_conv_id, that of the sequence without its last turn (null for the root);
    n_convs, conversations that start with it; n_children, one turn longer sequences;
    n_leaves, sequences below or equal to it that none continues; saved_tokens, words that
    need not be processed again when every shared turn is processed once, here and below;
    and ends_sha256, SHA-256 of the comma-joined ids of conversations that end here.

    Turns are ordered by `turn`, null first; equal ones stand in an order fixed by their
    content, and repeated rows count as turns of their own.  A null role or text counts as
    empty, a row without conv_id is left out, and without conversations there are no rows.
    Texts may be of any length.  All turns of one conversation must fit in a task, at
    about 100 bytes each.
    """
    shards = max(LEAST_SHARDS, math.ceil(turns.count() / SHARD_TURNS))
    paths = conversation_paths(turns, conversations).checkpoint()
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).cast("int").alias("shard")
    parts = paths.groupBy(shard, *NODE).agg(
        F.min("conv_id").alias("first_here"), F.count("*").alias("n"), F.count_if("ends").alias("n_ends"),
        *[F.min(c).alias(c) for c in (*ABOVE, "depth", "words")])
    whole = parts.groupBy(*NODE).agg(F.min("first_here").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("n_ends").alias("n_ends"))
    dealt = parts.drop("n", "n_ends").join(whole, NODE).repartitionById(shards, "shard")
    sums = dealt.groupBy("shard").applyInArrow(shard_sums, SUMS)
    nodes = sums.groupBy(*NODE).agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = paths.where("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    ends = ends.mapInArrow(id_list_digests, "node_a long, node_b long, ends_sha256 string")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
