"""The tree of all prefixes that conversations share, for training and serving with cached prefixes.

Every distinct sequence of first turns is a node. The turns of a conversation become columns of
turn ids, and one SQL ROLLUP over these columns counts the conversations of all prefixes
together. A second ROLLUP, over the nodes themselves, sums what lies below each node. Long
conversations go on in further blocks of columns, keyed by the node where the block before ended;
a conversation that no other follows any more needs no further block, as its nodes are its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import new_work_folder

#: Turns stored in one row, and the columns of the first ROLLUP.
CHUNK = 8
#: Later blocks double in width up to this many columns.
WIDEST = 32
#: Parents whose id is sent to every task, because many nodes may ask for it.
WIDE_PARENTS = 1_000
#: Conversation ids joined into one text at a time.
ID_RANGE = 1_024


def _fingerprint(*columns) -> Column:
    """128 bits that stand for the values of the columns."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def _node_key(node: Column, turns: Column) -> Column:
    """The key of the node that ``turns`` lead to from ``node``."""
    return F.when(F.size(turns) == 0, node).otherwise(_fingerprint(node, turns))


def _chunks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations as rows of up to ``CHUNK`` turn ids; one without turns has one empty row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    token = F.struct(F.xxhash64("role", text).alias("a"), F.xxhash64(text, "role").alias("b"),
                     F.char_length(text).alias("chars"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "token")
    placed = (turns.where("conv_id is not null")
              .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "text")
              .select("conv_id", "turn", token.alias("token"))
              .select("conv_id", F.struct((F.row_number().over(by_turn) - 1).alias("place"), "token").alias("turn"),
                      F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns")))
    if conversations is not None:
        placed = placed.unionByName(
            conversations.where("conv_id is not null").select(
                "conv_id", F.lit(None).cast(placed.schema["turn"].dataType).alias("turn"), F.lit(0).cast("long").alias("n_turns")))
    chunk = F.coalesce(F.floor(F.col("turn.place") / CHUNK), F.lit(0)).cast("long")
    return (placed.groupBy("conv_id", chunk.alias("chunk"))
            .agg(F.sort_array(F.collect_list("turn"))["token"].alias("turns"), F.max("n_turns").alias("n_turns")))


def _prefixes(rows: DataFrame, width: int, *totals: Column) -> DataFrame:
    """``totals`` over the rows below every prefix of their ``turns``, the empty one included."""
    columns = [f"turn_{place}" for place in range(width)]
    rolled = (rows.select("*", *(F.get("turns", F.lit(place)).alias(name) for place, name in enumerate(columns)))
              .rollup("node", *columns)
              .agg(F.bit_count(F.grouping_id()).alias("rolled_up"), *totals))
    # Conversations shorter than a prefix leave nulls in its columns.
    return (rolled.withColumn("turns", F.array_compact(F.array(*columns)))
            .where(F.size("turns") == width - F.col("rolled_up")).drop("rolled_up", *columns))


def _subtrees(members: DataFrame, start: int, width: int, below: DataFrame | None) -> DataFrame:
    """The nodes of one block with the totals of their subtrees; ``below`` has those of later blocks."""
    depth = start + F.size("turns")
    nodes = _prefixes(members, width, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                      F.max("n_turns").alias("n_turns"))
    chars = F.coalesce(F.get("turns", F.size("turns") - 1)["chars"], F.lit(0)).cast("long")
    nodes = (nodes.where((F.col("n_convs") > 1) | (F.col("n_turns") == depth) | (F.size("turns") == width))
             .withColumns({"n_leaves": (F.col("n_turns") == depth).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * chars}))
    if start:
        nodes = nodes.where(F.size("turns") > 0)
    if below is not None:
        deeper = below.select("key", F.col("n_leaves").alias("more_leaves"), F.col("saved_tokens").alias("more_saved"))
        nodes = (nodes.withColumn("key", _node_key(F.col("node"), F.col("turns"))).join(deeper, "key", "left")
                 .withColumns({"n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
                               "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))}))
    return _prefixes(nodes, width, F.min("conv_id").alias("conv_id"), F.max("n_convs").alias("n_convs"),
                     F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the ids of each key piece by piece; rows of a key follow each other in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip("abd", row)) for row in rows],
                                      pa.schema([("a", pa.int64()), ("b", pa.int64()), ("d", pa.string())]))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each ``key``, ascending and joined by commas.

    Ids are sorted and joined in ranges, each its own group, so that a node where very many
    conversations end is spread out; only the finished texts of a node pass through one task.
    """
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return (ends.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(joined.alias("ids"))
            .repartition("key").sortWithinPartitions("key", "range").select("key.a", "key.b", "ids")
            .mapInArrow(_digests, "a long, b long, d string")
            .select(F.struct("a", "b").alias("key"), F.col("d").alias("ends_sha256")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn`` (its order, null first), ``role`` and ``text``, whose nulls
    count as empty; other columns are not read. Repeated rows are repeated turns, and turns with the
    same number stand in an order that depends only on their role and text. Rows without a
    ``conv_id`` are ignored. ``conversations`` may name further ``conv_id`` that have no turn.

    Returns ``conv_id`` (the smallest of the conversations that start with the sequence), ``depth``
    (turns, 0 for the root), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in the subtree), ``saved_tokens`` (characters that need no second reading if
    every node of the subtree is read once) and ``ends_sha256`` (of the sorted, comma-joined ids of
    the conversations that end here). ``conv_id`` and ``depth`` identify a node. An empty table gives no rows.
    """
    spark, folder = turns.sparkSession, new_work_folder(turns.sparkSession, "prefix-tree")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    chunks = stored(_chunks(turns, conversations), "chunks")
    blocks, chains, ends = [], [], []
    start, width = 0, CHUNK
    members = chunks.where("chunk = 0").withColumn("node", _fingerprint(F.lit("root")))
    while True:
        last = F.col("n_turns") <= start + width
        keyed = members.select("conv_id", "n_turns", _node_key(F.col("node"), F.col("turns")).alias("key"))
        ends.append(keyed.where(last).select("key", "conv_id"))
        blocks.append((members, start, width))
        start += width
        followed = stored(keyed.where(~last), f"followed-{start}")
        alone = followed.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).where("n = 1").drop("n")
        chain = (chunks.where(F.col("chunk") >= start // CHUNK).join(alone, "conv_id")
                 .select("conv_id", "n_turns", "key", F.posexplode("turns"), "chunk")
                 .withColumn("depth", F.col("chunk") * CHUNK + F.col("pos") + 1))
        chains.append((chain, start))
        shared = stored(followed.join(alone, "conv_id", "left_anti"), f"shared-{start}")
        if shared.isEmpty():
            break
        width = min(2 * width, WIDEST)
        block = chunks.where(F.col("chunk").between(start // CHUNK, (start + width) // CHUNK - 1))
        members = (block.join(shared.select("conv_id", F.col("key").alias("node")), "conv_id")
                   .groupBy("conv_id", "node", "n_turns")
                   .agg(F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "turns")))["turns"]).alias("turns")))

    # From the last block to the first, each hands the totals of its subtrees to the one before.
    parts, below = [], None
    for number in reversed(range(len(blocks))):
        members, start, width = blocks[number]
        chain, chain_start = chains[number]
        own_key = lambda depth: F.struct(F.col("conv_id").cast("long").alias("a"), depth.cast("long").alias("b"))
        parts.append(chain.select(
            own_key(F.col("depth")).alias("key"),
            F.when(F.col("depth") == chain_start + 1, F.col("key")).otherwise(own_key(F.col("depth") - 1)).alias("parent"),
            "conv_id", "depth", F.lit(1).cast("long").alias("n_convs"), F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens")))
        ends.append(chain.where("depth = n_turns").select(own_key(F.col("depth")).alias("key"), "conv_id"))
        tails = chain.where(F.col("depth") == chain_start + 1).select(
            "key", F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
        below = (tails if below is None else tails.unionByName(below)).groupBy("key").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        nodes = stored(_subtrees(members, start, width, below), f"nodes-{start}")
        below = nodes.where(F.size("turns") == 0).select(F.col("node").alias("key"), "n_leaves", "saved_tokens")
        size = F.size("turns")
        parent = F.when(size > 0, _node_key(F.col("node"), F.slice("turns", 1, F.greatest(size - 1, F.lit(0)))))
        parts.append((nodes.where(size > 0) if start else nodes).select(
            _node_key(F.col("node"), F.col("turns")).alias("key"), parent.alias("parent"), "conv_id",
            (start + size).cast("long").alias("depth"), "n_convs", "n_leaves", "saved_tokens"))
    tree = stored(reduce(DataFrame.unionByName, parts), "tree")
    return _with_relatives(tree).join(_end_digests(reduce(DataFrame.unionByName, ends)), "key", "left").select(
        F.col("conv_id").cast("long"), "depth", F.col("parent_conv_id").cast("long"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _with_relatives(tree: DataFrame) -> DataFrame:
    """Adds the number of children and the parent's ``conv_id``.

    The parents with the most children, a fixed number, are sent to every task; so the join of the
    others has no key with more than a thousandth of all nodes.
    """
    children = tree.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    widest = children.orderBy(F.desc("n_children"), "parent").limit(WIDE_PARENTS).select(F.col("parent").alias("key"))
    ids = tree.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    wide = ids.join(F.broadcast(widest), F.col("parent") == F.col("key"), "left_semi").withColumnRenamed("parent_conv_id", "wide_id")
    # Nodes that have their answer get a key of their own that matches nothing and spreads them.
    unused = F.struct(F.xxhash64("key").alias("a"), F.lit(-1).cast("long").alias("b"))
    asking = tree.join(F.broadcast(wide), "parent", "left").withColumn(
        "parent", F.when(F.col("wide_id").isNull() & F.col("parent").isNotNull(), F.col("parent")).otherwise(unused))
    return (asking.join(ids, "parent", "left").drop("parent")
            .join(children.withColumnRenamed("parent", "key"), "key", "left")
            .withColumns({"parent_conv_id": F.coalesce("wide_id", "parent_conv_id"),
                          "n_children": F.coalesce("n_children", F.lit(0).cast("long"))}))
