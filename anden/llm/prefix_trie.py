"""The trie of shared conversation openings, built as a burst trie.

Conversations are paths of turn ids. All lie in one container first, under the
root. A container that holds too many is burst: its head moves down to the last
turn that all of them share, and each next turn id begins a container of its
own. What remains is dealt out by container, sorted by path, and swept once:
neighbouring paths show where the trie branches, so a task holds one path and
the open children along it. Heads are then added up from their containers.

Equal conversations are counted together before anything else. Where their ids
must be listed, they come in ordered blocks that are hashed one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anden.llm.batches import map_batches, written

#: A turn id is a checksum of role and text, then the text's length in code points.
TURN_BYTES = 20
#: Conversation ids listed in one value.
IDS_PER_BLOCK = 1 << 16
ROWS_PER_BATCH = 4096
NO_ENDS = sha256().hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SWEPT = f"{NODE}, above binary"


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, its turn ids one after another, ordered by ``turn`` (null first)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    checksum = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    turn_id = F.concat(checksum, F.lpad(F.hex(F.length(text)), 8, "0"))
    paths = turns.select("conv_id", F.struct("turn", turn_id.alias("id")).alias("step")).groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list("step")), lambda s: s["id"]), "")).alias("path"))
    if members is None:
        return paths
    return members.select("conv_id").distinct().join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _turns(path) -> Column:
    return (F.octet_length(path) / TURN_BYTES).cast("long")


def _first(path, turns) -> Column:
    return F.substring(path, F.lit(1), (turns * TURN_BYTES).cast("int"))


def _shared_turns(a: str, b: str) -> Column:
    """How many turns two paths have in common at their start."""
    places = F.sequence(F.lit(1), F.least(_turns(a), _turns(b)).cast("int"))
    same = lambda k: F.substring(a, (k - 1) * TURN_BYTES + 1, F.lit(TURN_BYTES)) == F.substring(b, (k - 1) * TURN_BYTES + 1, F.lit(TURN_BYTES))
    differs = F.get(F.filter(places, lambda k: ~same(k)), F.lit(0))
    return F.when(F.least(_turns(a), _turns(b)) == 0, 0).otherwise(F.coalesce(differs - 1, F.least(_turns(a), _turns(b)))).cast("long")


def burst(blocks: DataFrame, container_rows: int) -> DataFrame:
    """Settles ``container``, and ``above``: the path of the head it hangs under, null under none.

    Each pass bursts every container of more than ``container_rows`` rows that
    holds different paths; the heads found in a pass are far fewer than the rows.
    A conversation that ends at a head is a container of its own.
    """
    while True:
        full = (blocks.groupBy("container").agg(F.count("*").alias("rows"), F.min("path").alias("first"), F.max("path").alias("last"))
                .where((F.col("rows") > container_rows) & (F.col("first") < F.col("last")))
                .select("container", _first("first", _shared_turns("first", "last")).alias("head")))
        full = written(full, "full_containers")
        if full.isEmpty():
            return blocks
        inner = F.col("head").isNotNull()
        blocks = written(blocks.join(full, "container", "left").select(
            "path", "block", "n", "least", "ids", F.when(inner, _first("path", _turns("head") + 1)).otherwise(F.col("container")).alias("container"),
            F.when(inner, F.col("head")).otherwise(F.col("above")).alias("above")), "burst")


class _Node:
    """An open node of the sweep: what is known of its subtree so far."""
    __slots__ = ("least", "n", "leaves", "saved", "ends", "children")

    def __init__(self):
        self.least, self.n, self.leaves, self.saved, self.ends, self.children = None, 0, 0, 0, NO_ENDS, []

    def add(self, least: int, n: int) -> None:
        self.least, self.n = least if self.least is None else min(self.least, least), self.n + n


def _closed(node: _Node, depth: int, path: bytes) -> tuple[list, Iterator[list]]:
    """A finished node's row, which lacks its parent's id, and its children's rows, which now have it."""
    for child in node.children:
        child[2] = node.least
    if depth:
        node.saved += (node.n - 1) * int.from_bytes(path[depth * TURN_BYTES - 4 : depth * TURN_BYTES], "big")
    row = [node.least, depth, None, node.n, len(node.children), node.leaves or 1, node.saved, node.ends, None]
    return row, node.children


def swept(container: Iterator[tuple], above: bytes | None) -> Iterator[list]:
    """The nodes of one container from its (path, n, least, ids) rows, ordered by path and block.

    Without a head above, the root is a node like any other. Otherwise the nodes
    begin one turn below the head; the topmost one carries the head's path, and
    so does a conversation that ends at the head, as a row with no leaf.
    """
    top = 0 if above is None else len(above) // TURN_BYTES + 1
    opened: list[_Node] = []  # the nodes at depths top, top + 1, ... of the path before
    before = b""

    def close(depth: int) -> Iterator[list]:
        while len(opened) > max(0, depth - top):
            node = opened.pop()
            row, children = _closed(node, top + len(opened), before)
            yield from children
            if opened:
                parent = opened[-1]
                parent.add(row[0], row[3])
                parent.leaves, parent.saved = parent.leaves + row[5], parent.saved + row[6]
                parent.children.append(row)
            else:
                row[8] = above
                yield row

    for path, same in groupby(container, key=lambda row: row[0]):
        depth, shared = len(path) // TURN_BYTES, top
        while shared < top + len(opened) and path[: shared * TURN_BYTES] == before[: shared * TURN_BYTES]:
            shared += 1
        yield from close(shared)
        opened += [_Node() for _ in range(depth + 1 - top - len(opened))]
        node, digest, comma = _Node() if depth < top else opened[-1], sha256(), b""
        for _, n, least, ids in same:
            node.add(least, n)
            digest.update(comma + ids.encode())
            comma = b","
        node.ends, before = digest.hexdigest(), path
        if depth < top:
            yield [node.least, depth, None, node.n, 0, 0, 0, node.ends, above]
    yield from close(top)


def sweep(blocks: DataFrame) -> DataFrame:
    """All nodes below heads, container by container."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        nodes: list[list] = []
        for (_, above), container in groupby(rows, key=lambda row: row[:2]):
            for node in swept((row[2:] for row in container), above):
                nodes.append(node)
                if len(nodes) == ROWS_PER_BATCH:
                    yield batch_of(nodes)
                    nodes = []
        if nodes:
            yield batch_of(nodes)

    types = [*[pa.int64()] * 7, pa.string(), pa.binary()]
    batch_of = lambda nodes: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes), types)], names)
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "above"]
    ordered = blocks.repartition("container").sortWithinPartitions("container", "path", "block")
    return map_batches(ordered.select("container", "above", "path", "n", "least", "ids"), run, _SWEPT)


def heads(tops: DataFrame) -> DataFrame:
    """The nodes at and above the heads, each with its ``path``, from the rows that their containers passed up."""
    is_end = F.col("n_leaves") == 0
    own = tops.groupBy("above").agg(
        F.sum("n_convs").alias("n"), F.min("conv_id").alias("least"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"),
        F.sum((~is_end).cast("long")).alias("children"), F.max(F.when(is_end, F.col("ends_sha256"))).alias("ends"))
    at_head = F.col("depth") == _turns("above")
    upwards = own.select("*", F.explode(F.sequence(F.lit(0).cast("long"), _turns("above"))).alias("depth"))
    nodes = written(upwards.groupBy("depth", _first("above", F.col("depth")).alias("path")).agg(
        F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("below"),
        F.sum(F.when(at_head, F.col("children")).otherwise(0)).alias("hung"), F.max(F.when(at_head, F.col("ends"))).alias("ends")), "head_nodes")
    length = F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("long")
    saved = nodes.withColumn("saved", F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * length).otherwise(0))
    inner = saved.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth"))).alias("up"), "path", "saved").groupBy(
        _first("path", F.col("up")).alias("path")).agg(F.sum("saved").alias("inner"))
    above = F.when(F.col("depth") > 0, _first("path", F.col("depth") - 1))
    linked = nodes.where("depth > 0").groupBy(above.alias("path")).agg(F.count("*").alias("linked"))
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.withColumn("parent", above).join(inner, "path").join(linked, "path", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", (F.col("hung") + F.coalesce("linked", F.lit(0))).alias("n_children"), "n_leaves",
                    (F.col("below") + F.col("inner")).alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"), "path"))


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, container_rows: int = 10_000) -> DataFrame:
    """One row per distinct opening of the conversations: its node in the trie.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null role or text
    is empty. Turns are taken by ``turn``, null first; those of equal ``turn``
    keep an order that depends on their content alone, repeated ones included.
    ``members`` lists the conversations where some have no turns. A node
    has the smallest id of the conversations that begin with it (``conv_id``),
    its ``depth`` in turns, its parent's ``conv_id``, the number of
    conversations, children and leaves below it, ``saved_tokens`` (code points
    of turns that need not be repeated, over its subtree), and the SHA-256 of the
    ids that end there. Without conversations there are no nodes. A
    conversation's turns, 20 bytes each, are held together.
    """
    paths = conversation_paths(turns, members).where("conv_id is not null")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = paths.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids")).select(
        "*", F.lit(b"").alias("container"), F.lit(None).cast("binary").alias("above"))
    nodes = written(sweep(burst(written(blocks, "conversation_blocks"), container_rows)), "trie_nodes")
    upper = written(heads(nodes.where("above is not null")), "trie_heads")
    columns = [c for c in upper.columns if c != "path"]
    hung = nodes.where("above is not null and n_leaves > 0").drop("parent_conv_id").join(
        upper.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above")
    return nodes.where("above is null").select(*columns).unionByName(hung.select(*columns)).unionByName(upper.select(*columns))
