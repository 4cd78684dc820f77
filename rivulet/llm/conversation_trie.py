"""The prefix trie of a table of conversations, from fixed-length blocks of turns.

Conversations are grouped by whole blocks of turns first: a block's digest,
together with those of the blocks before it, names what all its members begin
with.  Where everybody in a group goes on with the same block, its turns are
nodes as they stand.  Only where blocks differ are single turns compared.

A prefix is named by its length and the exclusive or of 128-bit hashes of its
turns, each hashed with its place.  So a name is a running value over blocks,
and copies of a conversation are one row after the first grouping.

Sums over subtrees follow the conversations: every node belongs to the smallest
conversation that passes it, whose own nodes are the end of its path.  Their
total counts for each node above them, which are the turns it shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import staged

BLOCK_TURNS = 4
_NODE = ["depth", "x", "y"]


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """``conv_id, block, x, y, steps, last``: every block with the name of what comes before it.

    ``steps`` are the block's turns, each with its own name and the one before.
    """
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    placed = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id",
        F.row_number().over(ordered).cast("long").alias("depth"),
        F.xxhash64("role", "text").alias("x"),
        F.xxhash64(F.lit(1), "text", "role").alias("y"),
        F.octet_length("text").cast("long").alias("size"),
    )
    placed = placed.select("conv_id", "depth", *(F.xxhash64("depth", c).alias(c) for c in "xy"), "size")
    blocks = placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / block_turns).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "x", "y", "size"))).alias("turns"),
        F.bit_xor("x").alias("bx"),
        F.bit_xor("y").alias("by"),
    )
    path = Window.partitionBy("conv_id").orderBy("block")
    before = path.rowsBetween(Window.unboundedPreceding, -1)

    def name(start: Column, part: str, count: Column) -> Column:
        return F.aggregate(F.slice("turns", 1, count), start, lambda a, t: a.bitwiseXOR(t[part]))

    steps = F.transform(
        "turns",
        lambda t, i: F.struct(
            t["depth"].alias("depth"),
            *(name(F.col(c), c, i + 1).alias(c) for c in "xy"),
            *(name(F.col(c), c, i).alias(f"p{c}") for c in "xy"),
            t["size"].alias("size"),
        ),
    )
    return blocks.select(
        "conv_id",
        "block",
        *(F.coalesce(F.bit_xor(f"b{c}").over(before), F.lit(0).cast("long")).alias(c) for c in "xy"),
        "turns",
        F.lead("block").over(path).isNull().alias("last"),
    ).select("conv_id", "block", "x", "y", steps.alias("steps"), "last")


def _nodes(blocks: DataFrame) -> DataFrame:
    """``depth, x, y, px, py, size, conv_id, n_convs`` of every node but the root."""
    step = ["depth", "x", "y", "px", "py", "size"]
    groups = blocks.groupBy("block", "x", "y", F.element_at("steps", -1).alias("end")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("steps").alias("steps")
    )
    branches = groups.groupBy("block", "x", "y").agg((F.count("*") > 1).alias("diverge"))
    steps = groups.join(branches, ["block", "x", "y"]).select("diverge", "conv_id", "n_convs", F.inline("steps"))
    steps = staged(steps, "conversation-steps")
    refined = steps.where("diverge").groupBy(*step).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return steps.where("not diverge").select(*step, "conv_id", "n_convs").union(refined)


def _ends(members: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids of the conversations that end at each node.

    Ids stream through the hash in order, so a task never holds those of a node.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            rows = zip(*(batch[c].to_pylist() for c in (*_NODE, "conv_id")))
            for *place, conv_id in rows:
                if place != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = place, hashlib.sha256(b"%d" % conv_id)
                else:
                    digest.update(b",%d" % conv_id)
            yield table(done)
        if node:
            yield table([(*node, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)], [*_NODE, "ends_sha256"]
        )

    return (
        members.repartition(*_NODE)
        .sortWithinPartitions(*_NODE, "conv_id")
        .mapInArrow(digests, "depth long, x long, y long, ends_sha256 string")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns follow each other by ``turn``, nulls first, then by role and text, so
    repeated rows are turns of their own.  A null role or text is an empty one.
    Turns without a ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name more ``conv_id`` that have no turns; they end at
    the root.  Without any conversation there are no rows.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (over the subtree:
    bytes of a node's last text, once for every member but the first) and
    ``ends_sha256`` (of the ids, comma-joined, that end at the node).
    """
    turns = turns.where("conv_id is not null")
    blocks = staged(_blocks(turns, block_turns), "conversation-blocks")
    everyone = blocks.where("block = 0").select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id").where("conv_id is not null")).distinct()

    zero = F.lit(0).cast("long")
    end = F.element_at("steps", -1)
    finals = blocks.where("last").select("conv_id", *(end[c].alias(c) for c in _NODE))
    turnless = everyone.join(finals.select("conv_id"), "conv_id", "left_anti").select("conv_id", *(zero.alias(c) for c in _NODE))
    ends = _ends(finals.union(turnless))

    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*(zero.alias(c) for c in _NODE), *(F.lit(None).cast("long").alias(c) for c in ("px", "py")), zero.alias("size"), "conv_id", "n_convs")
    nodes = _nodes(blocks).union(root)

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), _NODE, "left").na.fill(0, ["n_children"])

    # What a node and the nodes below it on its conversation's own path add up to.
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy("conv_id").orderBy("depth")
    nodes = staged(
        nodes.select(
            "*",
            F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(down).alias("leaves"),
            F.sum((F.col("n_convs") - 1) * F.col("size")).over(down).alias("saved"),
            (F.row_number().over(up) == 1).alias("top"),
        ),
        "conversation-nodes",
    )

    # The total of each such path goes to all nodes above its top.
    tops = nodes.where("top and depth > 0").select("conv_id", F.col("depth").alias("from"), "leaves", "saved")
    shared = blocks.join(tops, "conv_id").where(F.col("steps")[0]["depth"] < F.col("from"))
    shared = shared.select("from", "leaves", "saved", F.inline("steps")).where("depth < from").select(*_NODE, "leaves", "saved")
    shared = shared.union(tops.select(*(zero.alias(c) for c in _NODE), "leaves", "saved"))
    below = shared.groupBy(*_NODE).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))

    # Below its top a node's parent belongs to the same conversation.
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("above"))
    branched = nodes.where("top and depth > 0").join(parents, ["depth", "px", "py"]).select(*_NODE, "above")
    return (
        nodes.join(below, _NODE, "left")
        .join(branched, _NODE, "left")
        .join(ends, _NODE, "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            (F.col("leaves") + F.coalesce("more_leaves", zero)).alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", zero)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
