"""The prefix trie of conversations: which openings they share and what a cache of them would save.

Conversations with the same first turns share a node. An Euler tour enters and leaves every node once;
ranking the tour as a linked list gives each of these arcs the sums of what was entered before it, and
a subtree's sum is the difference between leaving and entering its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sward.llm.list_ranking import list_ranks
from sward.sources.workdir import stored

#: Ids that share all but these low bits are handled as a block, so that a node with any number of
#: children or conversations is spread over tasks.
BLOCK_BITS = 16
PREFIX, PARENT = ["hi", "lo"], ["up_hi", "up_lo"]
MEMBERS = "conv long, depth long, hi long, lo long, up_hi long, up_lo long, size long, ends boolean"


def _prefixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each conversation and prefix. A prefix is known by 128 bits of a SHA-256 over its parent's
    and the digest of its last turn. Rows come in order of conversation; one without digest opens each."""
    held: list = []
    for frame in frames:
        rows = held
        for conv, digest, size in zip(frame["conv"], frame["digest"], frame["size"], strict=True):
            if digest is None:
                depth, up, path = 0, bytes(16), bytes(16)
            else:
                rows[-1][-1] = False
                depth, up, path = depth + 1, path, hashlib.sha256(path + digest).digest()[:16]
            rows.append([conv, depth, path + up, size, True])
        held = [rows.pop()] if rows else []
        yield _framed(rows)
    yield _framed(held)


def _framed(rows: list) -> pd.DataFrame:
    conv, depth, paths, size, ends = zip(*rows, strict=True) if rows else ((), (), (), (), ())
    keys = np.frombuffer(b"".join(paths), np.int64).reshape(-1, 4)
    return pd.DataFrame({"conv": conv, "depth": depth, "size": size, "ends": ends}).assign(
        **{c: keys[:, i] for i, c in enumerate(PREFIX + PARENT)}
    )


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's chunks of ids, which come in order."""
    node, text = None, None
    for frame in frames:
        out = []
        for hi, lo, ids in zip(frame["hi"], frame["lo"], frame["ids"], strict=True):
            if node == (hi, lo):
                text.update(b"," + ids.encode())
                continue
            if node:
                out.append((*node, text.hexdigest()))
            node, text = (hi, lo), hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=["hi", "lo", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, text.hexdigest())], columns=["hi", "lo", "ends_sha256"])


def _members(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").alias("turn"), role.alias("role"), said.alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
    )
    opened = conversations.select(F.col("conv_id").cast("long").alias("conv")).distinct().withColumn("size", F.lit(0).cast("long"))
    both = rows.unionByName(opened, allowMissingColumns=True).where("conv IS NOT NULL")
    placed = both.repartition("conv").sortWithinPartitions("conv", F.col("digest").isNotNull(), "turn", "role", "digest")
    return placed.select("conv", "digest", "size").mapInPandas(_prefixes, MEMBERS)


def _end_digests(members: DataFrame) -> DataFrame:
    block = F.shiftright("conv", BLOCK_BITS).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    chunks = members.where("ends").groupBy(*PREFIX, block).agg(ids.alias("ids"))
    placed = chunks.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "block")
    return placed.mapInPandas(_digests, "hi long, lo long, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour: 2 n enters node n, 2 n + 1 leaves it. Entering counts leaves and savings."""
    below = nodes.where("parent IS NOT NULL")
    block = F.shiftright("node", BLOCK_BITS)
    within = below.select("node", F.lead("node").over(Window.partitionBy("parent", block).orderBy("node")).alias("then"))
    blocks = below.groupBy("parent", block.alias("block")).agg(F.min("node").alias("first"), F.max("node").alias("last"))
    blocks = blocks.withColumn("then", F.lead("first").over(Window.partitionBy("parent").orderBy("block")))
    enter, leave = (lambda c: F.col(c) * 2), (lambda c: F.col(c) * 2 + 1)
    nothing = [F.lit(0).cast("long").alias(c) for c in ("leaves", "saved")]
    entered = nodes.select(
        enter("node").alias("id"), F.coalesce(enter("first_child"), leave("node")).alias("next"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), "saved",
    )
    left = within.where("then IS NOT NULL").select(leave("node").alias("id"), enter("then").alias("next"), *nothing)
    last = blocks.select(leave("last").alias("id"), F.coalesce(enter("then"), leave("parent")).alias("next"), *nothing)
    root = nodes.where("parent IS NULL").select(leave("node").alias("id"), F.lit(None).cast("long").alias("next"), *nothing)
    return entered.unionByName(left).unionByName(last).unionByName(root)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id (whole numbers), turn, role and text; other columns are ignored.
    ``conversations`` lists conv_id of all conversations, for those without a turn. Turns are ordered by
    ``turn``, null first; equal ones by role, then by a digest. A null role or text counts as empty, rows
    without conv_id are left out, and repeated rows are turns of their own. No rows give no nodes.

    Returns conv_id (the least of a node's conversations), depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (childless nodes at or below), saved_tokens (at or below, the UTF-8
    bytes of a node's last text for each conversation but the first) and ends_sha256 (of the ascending,
    comma-joined ids of the conversations that end there).
    """
    members = stored(_members(turns, turns if conversations is None else conversations), "conversation-prefixes")
    found = members.groupBy(*PREFIX).agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("size").alias("size"), *[F.min(c).alias(c) for c in PARENT],
    )
    # Ids follow conversations, so that a conversation's own nodes are neighbours in the tour.
    ordered = found.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    own = stored(ordered.withColumn("node", F.monotonically_increasing_id()), "conversation-nodes")

    parents = own.select(*[F.col(c).alias(u) for c, u in zip(PREFIX, PARENT, strict=True)],
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = stored(own.where("depth > 0").join(parents, PARENT), "conversation-parents")
    placed = placed.unionByName(own.where("depth = 0"), allowMissingColumns=True)
    children = placed.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"), F.min("node").alias("first_child"))
    nodes = placed.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("size"),
    })
    nodes = stored(nodes, "conversation-tree")

    ranks = list_ranks(_tour(nodes), ["leaves", "saved"])
    change = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    subtrees = ranks.groupBy(F.shiftright("id", 1).alias("node")).agg(
        F.sum(F.col("leaves") * change).alias("n_leaves"), F.sum(F.col("saved") * change).alias("saved_tokens")
    )
    ended = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(subtrees, "node").join(_end_digests(members), PREFIX, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ended
    )
