"""The trie of conversation beginnings: which conversations share their first turns, and what sharing saves.

Every beginning of a conversation gets a key: each turn is hashed with its
place, and the hashes so far are combined by XOR, so a key costs one running
value and no turn's text is shuffled. Beginnings with equal keys are one node.

Subtree totals are rolled up in bands of fixed height. A node adds its values
only to its ancestors in the same band. What a band's top node then holds is
completed from the bands below: the top nodes form a tree of their own, lower by
the height of a band, which is rolled up the same way, and each completed top adds
its total to the band above it. So a node is copied at most once for each
level of its band, and the number of rounds is the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.hot_keys import join_counted
from halfstar.workspace import Workspace

BAND = 8
# Conversation ids joined to one string before they are hashed.
IDS_AT_ONCE = 10_000


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth: the ``node`` it reaches, its last text's ``chars``, and whether it ``ends`` there."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("is_turn"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), F.char_length(text).cast("long").alias("chars"))
    tops = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast(own.schema["turn"].dataType).alias("turn"),
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("is_turn", F.asc_nulls_first("turn"), "a", "b")
    placed = own.union(tops).select("*", (F.row_number().over(order) - 1).alias("depth"),
                                    F.lead("is_turn").over(order).isNull().alias("ends"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key = [F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64(c, "depth")).otherwise(F.lit(0).cast("long"))).over(so_far).alias(c)
           for c in ("a", "b")]
    return placed.select("conv_id", "depth", F.struct(*key).alias("node"), "chars", "ends")


def _ancestors(paths: DataFrame, band: int) -> DataFrame:
    """The rows of ``paths`` that stand for their node, with the nodes on the ``band`` levels ``above``, nearest last."""
    nearest = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-band, -1)
    return paths.withColumn("above", F.collect_list("node").over(nearest)).where("is_node").select("node", "depth", "above")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _subtree_sums(workspace: Workspace, paths: DataFrame, tree: DataFrame, values: DataFrame, band: int, level: int = 0) -> DataFrame:
    """Sums of ``values`` over each node's subtree.

    ``paths`` holds every conversation's nodes, ``tree`` their ancestors.
    """
    level_in_band = F.col("depth") % band
    valued = workspace.save(tree.join(values, "node"), f"valued-{level}")
    within = F.when(level_in_band > 0, F.slice("above", -level_in_band, level_in_band)).otherwise(F.array().cast(tree.schema["above"].dataType))
    banded = workspace.save(_summed(valued.select(F.explode(F.concat(F.array("node"), within)).alias("node"), "n_leaves", "saved_tokens")),
                            f"banded-{level}")
    if valued.where(F.col("depth") >= band).isEmpty():
        return banded
    tops = paths.where(level_in_band == 0).withColumn("depth", (F.col("depth") / band).cast("int"))
    completed = _subtree_sums(workspace, tops, _ancestors(tops, band), banded, band, level + 1)
    carried = tree.where((level_in_band == 0) & (F.col("depth") > 0)).join(completed, "node") \
        .select(F.explode("above").alias("node"), "n_leaves", "saved_tokens")
    return workspace.save(_summed(banded.unionByName(carried)), f"subtrees-{level}")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the strings of each node, which come one after another."""
    current, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current[0]]), pa.array([current[1]]), pa.array([digest.hexdigest()])],
                                          names=["a", "b", "ends_sha256"])
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == current:
                digest.update(b"," + ids.encode())
            else:
                if current:
                    yield finished()
                current, digest = (a, b), hashlib.sha256(ids.encode())
    if current:
        yield finished()


def _ends(beginnings: DataFrame) -> DataFrame:
    """Per node the digest of the conversations that end there, in order of their ids.

    A digest has to read its text in order. So that one node may end any number
    of conversations, tasks first join ids to longer strings in parallel, and
    one task then reads only these.
    """
    part = F.expr(f"conv_id div {IDS_AT_ONCE}")
    strings = beginnings.where("ends").groupBy("node", part.alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    dealt = strings.select("node.a", "node.b", "part", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "part")
    return dealt.select("a", "b", "ids").mapInArrow(_digests, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (``depth`` 0) on.

    ``turns`` holds ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns follow ``turn``, nulls first, and equal turn numbers a
    hash of the turn. Null roles and texts are empty; rows without ``conv_id``
    are skipped; a repeated row is a further turn. ``conversations`` lists all ``conv_id``, if some
    have no turns. Without any conversation the result is empty.

    ``conv_id`` is the smallest conversation with this beginning,
    ``parent_conv_id`` that of the beginning one turn shorter (null at the top).
    ``n_convs`` counts conversations, ``n_children`` the beginnings one turn
    longer, ``n_leaves`` those that nothing continues, here or below.
    ``saved_tokens`` says how many characters storing each shared turn only
    once saves, here and below. ``ends_sha256`` is the digest of
    the ids of the conversations that end here, ascending, joined by commas.
    """
    workspace = Workspace(turns.sparkSession)
    save = workspace.save
    beginnings = save(_beginnings(turns, turns if conversations is None else conversations), "beginnings")
    nodes = save(beginnings.groupBy("node", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "nodes")
    stands = nodes.select("conv_id", "depth", F.lit(True).alias("is_node"))
    paths = save(beginnings.select("conv_id", "depth", "node").join(stands, ["conv_id", "depth"], "left")
                 .withColumn("is_node", F.coalesce("is_node", F.lit(False))), "paths")
    tree = save(_ancestors(paths, band), "tree")
    links = save(tree.where("depth > 0").select("node", F.element_at("above", -1).alias("parent")), "links")
    children = save(links.groupBy("parent").agg(F.count("*").alias("n_children")), "children")

    counted = save(nodes.join(children.withColumnRenamed("parent", "node"), "node", "left")
                   .join(_ends(beginnings), "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                   .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "counted")
    values = counted.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    parents = save(counted.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                         "n_children"), "parents")
    linked = join_counted(links, parents, ["parent"], "n_children").select("node", "parent_conv_id")
    return (counted.join(_subtree_sums(workspace, paths, tree, values, band), "node").join(linked, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
