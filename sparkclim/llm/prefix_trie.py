"""A prefix trie over conversations, from vertical bitmaps.

Conversations are cut into shards by id. In a shard, each turn at each position
has a bitset of the conversations that hold it there. A depth-first walk
intersects the bitset of a node with those of the next position, which gives its
children, their members, and the conversations that end there. Nodes of all
shards that stand for the same turns then merge by a digest of these turns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparkclim.llm.stored import spread_join, stored

#: Rows of a shard. A longer conversation goes on in the next shard.
SHARD_ROWS = 16_384
ROOT = b""
IDS = pa.list_(pa.int64())
SHARD_NODES = pa.schema({"key": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "words": pa.int64(), "members": IDS, "ended": IDS})
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Node:
    """A node of a shard: the digest of its turns, its parent's, its depth and the words of its last turn."""

    key: bytes = ROOT
    parent: bytes | None = None
    depth: int = 0
    words: int | None = 0


@dataclass
class Conversation:
    """Turns that a shard holds of one conversation, as ``(digest, words)``, from node ``start`` on."""

    id: int
    start: Node = field(default_factory=Node)
    turns: list[tuple[bytes, int]] = field(default_factory=list)
    goes_on: bool = False

    @property
    def length(self) -> int:
        return self.start.depth + len(self.turns)


def places(bits: int) -> Iterator[int]:
    """Positions of the set bits, in ascending order."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def walk(held: list[Conversation]) -> tuple[list[tuple], Node]:
    """All nodes of a shard, and the node that its last conversation reaches."""
    postings, ends = defaultdict(int), defaultdict(int)
    for i, one in enumerate(held):
        for depth, turn in enumerate(one.turns, one.start.depth):
            postings[depth, turn] |= 1 << i
        ends[one.length] |= 1 << i
    last, reached, nodes = len(held) - 1, held[-1].start, []
    # A first conversation that goes on from the shard before was counted at its start there.
    begun = int(held[0].goes_on)
    todo = [(Node(), (1 << len(held)) - 1 - begun, True)] + [(held[0].start, 1, False)] * begun
    while todo:
        node, members, counted = todo.pop()
        ended = members & ends[node.depth]
        if ended >> last & 1:
            reached, ended = node, ended & ~(1 << last)
        ids = [held[i].id for i in places(members)] if counted else []
        nodes.append((node.key, node.parent, node.depth, node.words, ids, [held[i].id for i in places(ended)]))
        rest = members & ~ends[node.depth]
        while rest:
            first = held[next(places(rest))]
            turn = first.turns[node.depth - first.start.depth]
            child = rest & postings[node.depth, turn]
            rest ^= child
            key = blake2b(node.key + turn[0], digest_size=16).digest()
            todo.append((Node(key, node.key, node.depth + 1, turn[1]), child, True))
    return nodes, reached


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all shards in one task; rows are sorted by ``conv_id, position`` and a null digest holds no turn."""

    def packed(nodes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*nodes), SHARD_NODES)], schema=SHARD_NODES)

    held, rows = [], 0
    for batch in batches:
        for conv_id, digest, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
            if not held or held[-1].id != conv_id:
                held.append(Conversation(conv_id))
            if digest is not None:
                held[-1].turns.append((digest, words))
            rows += 1
            if rows == SHARD_ROWS:
                nodes, reached = walk(held)
                yield packed(nodes)
                held, rows = [Conversation(conv_id, reached, goes_on=True)], 0
    if held:
        nodes, reached = walk(held)
        nodes.append((reached.key, reached.parent, reached.depth, reached.words, [], [held[-1].id]))
        yield packed(nodes)


@dataclass
class PrefixTrie:
    """``nodes`` has a row for each distinct run of first turns; ``ends`` lists the conversations that end at a node.

    ``ends`` may have several rows for a node (``key, ended``), whose ascending id lists follow one another.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, order: list[Column], words: Column | None = None) -> PrefixTrie:
    """Build the trie of ``conv_id, role, text`` rows, a conversation's turns in the given order.

    Nodes have ``key`` and ``parent`` (digests), ``depth``, ``conv_id`` (the smallest
    member), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``: how many words of the subtree needn't be stored or read again
    because conversations share them. ``words`` counts those of a turn.

    A null role or text is an empty one. A row whose role and text are both
    null adds no turn, but names a conversation, so that one without turns can
    be a member of the root; give null turns that count as turns empty texts.
    Turns that the order doesn't tell apart are ordered by role and text. Rows
    without a conversation id are left out, and other columns don't matter.
    """
    held = turns.where("conv_id is not null").select("conv_id", "role", "text", F.struct(*order).alias("position"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    count = F.regexp_count(text, F.lit(WORD)) if words is None else words
    digests = stored(held.select(
        "conv_id", "position", F.when(F.coalesce("role", "text").isNotNull(), digest).alias("digest"), count.cast("long").alias("words")
    ), "turns")
    sorted_turns = digests.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position", "digest")
    local = stored(sorted_turns.select("conv_id", "digest", "words").mapInArrow(shard_nodes, from_arrow_schema(SHARD_NODES)), "trie")
    return PrefixTrie(merged_nodes(local), local.where("size(ended) > 0").select("key", "ended"))


def merged_nodes(local: DataFrame) -> DataFrame:
    """Merge the nodes of all shards and add up their subtrees.

    A node belongs to its smallest member. The nodes that a conversation owns
    are the last ones on its way, so a subtree is made up of what its members
    own, less what the owner of its top has above it. No pass over levels is needed.
    """
    merged = stored(local.groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        F.sum(F.size("members")).alias("n_convs"), F.min(F.array_min("members")).alias("conv_id"),
    ), "nodes")
    total, turns = merged.agg(F.count("*"), F.coalesce(F.sum("n_convs"), F.lit(0))).first()
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("words")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = merged.join(children, "key", "left").withColumn("saved", saved).select(
        *merged.columns, F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "saved", F.coalesce(F.sum("saved").over(above), F.lit(0)).alias("above")
    )
    nodes = stored(nodes, "nodes")
    owned = nodes.groupBy(F.col("conv_id").alias("member")).agg(
        F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"), F.max("depth").alias("longest")
    )
    members = local.select("key", F.explode("members").alias("member"))
    subtrees = spread_join(members, owned, "member", "key", "longest", turns).groupBy("key").agg(
        F.sum("saved").alias("below"), F.sum("leaves").alias("n_leaves")
    )
    tops = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    return spread_join(nodes.join(subtrees, "key"), stored(tops, "parents"), "parent", "key", "siblings", total, "left").select(
        "key", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("below") - F.col("above")).alias("saved_tokens")
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the SHA-256 of a node's ended conversation ids, ascending and joined by commas.

    The lists of a node pass through one running digest, so none is ever held whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": [last], "ends_sha256": [running.hexdigest()]})

        for batch in batches:
            for key, ended in zip(batch.column("key").to_pylist(), batch.column("ended").to_pylist()):
                if key != last:
                    if running:
                        yield closed()
                    last, running, comma = key, sha256(), ""
                running.update((comma + ",".join(map(str, ended))).encode())
                comma = ","
        if running:
            yield closed()

    placed = ends.repartition("key").sortWithinPartitions("key", F.col("ended")[0])
    return placed.select("key", "ended").mapInArrow(digest, "key binary, ends_sha256 string")
