"""The prefix trie of a set of conversations, by collapsing whole sequences.

Conversations that share their first turns share computation and training loss there;
the trie tells how much. A node is a distinct sequence of first turns.

Identical conversations collapse into one weighted sequence before anything else, so
copies cost nothing further. Sequences that go on in another one are not leaves; an
anti-join drops them. Every other number of a node is a sum over the sequences that
start with it, added up where the rows are before they are shuffled. No step walks the
trie level by level, and texts never leave the task that reads them: a turn is known by
128 bits of hash, and a sequence of turns by the combined hashes of turn and position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.llm.common import materialize
from hookline.llm.digests import joined_sha256

KEY = ["k1", "k2"]
WORD = r"[^\x20\x09-\x0D]+"
# Conversation ids that one row of an end list covers at most.
END_BLOCK = 4096


@dataclass
class Trie:
    """``nodes`` has one row per node, ``ends`` the conversations that end at a node.

    Both name a node by (k1, k2). ``ends`` cuts a node's list into blocks of ascending
    ``conv_ids``, ordered by ``block``.
    """

    nodes: DataFrame
    ends: DataFrame


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns, from 0: the prefix and its words."""
    said = turns.select(
        "conv_id", F.lit(1).alias("said"), "turn", _turn_hash(1).alias("t1"), _turn_hash(2).alias("t2"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("words"),
    )
    zero = F.lit(0).cast("long")
    roots = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        zero.alias("t1"), zero.alias("t2"), zero.alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "t1", "t2")
    placed = said.unionByName(roots).select(
        "*", (F.row_number().over(order) - 1).cast("long").alias("depth"), F.lead("said").over(order).isNull().alias("is_end")
    )
    here = [F.when(F.col("depth") == 0, zero).otherwise(F.xxhash64("depth", "t1", "t2", F.lit(n))) for n in (1, 2)]
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select("*", here[0].alias("h1"), here[1].alias("h2")).select(
        "conv_id", "depth", "is_end", "words", "h1", "h2", F.bit_xor("h1").over(so_far).alias("k1"),
        F.bit_xor("h2").over(so_far).alias("k2"), (F.sum("words").over(so_far) - F.col("words")).alias("before"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id long, turn, role, text).

    ``conversations`` adds conversations by ``conv_id`` that may have no turns; they end
    at the root. Turns follow ``turn``, null first; equal numbers are put in a fixed
    order that depends on role and text. Null roles and texts count as empty, repeated
    rows as repeated turns. Without conversations there are no nodes.

    A node has ``conv_id`` (the smallest whose first ``depth`` turns it is),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or
    below it) and ``saved_tokens``: the words that need not be read again, at or below
    it, if each node is read once instead of once per conversation.
    """
    ids = turns.select("conv_id")
    rows = materialize(_prefixes(turns, ids if conversations is None else ids.union(conversations.select("conv_id"))), "prefixes")

    whole = rows.where("is_end")
    sequences = whole.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first(F.col("before") + F.col("words")).alias("total")
    )
    inner = rows.where("NOT is_end").select(*KEY).distinct()
    leaves = sequences.join(inner, KEY, "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    weighted = materialize(
        rows.join(sequences.select("conv_id", "n", "total"), "conv_id").join(leaves, "conv_id", "left"), "weighted-prefixes"
    )

    # A node's own words count once, for the sequence that gives it its conv_id. Such a
    # sequence gives it to all its longer prefixes too: those from ``own`` words on.
    named = weighted.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.first("before").alias("before"))
    owned = named.groupBy("conv_id").agg(F.min("before").alias("own"))
    once = F.coalesce(F.col("total") - F.greatest("before", "own"), F.lit(0))
    once = F.when(F.col("own").isNull(), 0).otherwise(once)
    summed = weighted.join(owned, "conv_id", "left").groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("n") * (F.col("total") - F.col("before")) - once).alias("saved_tokens"),
        F.first(F.col("k1").bitwiseXOR(F.col("h1"))).alias("p1"), F.first(F.col("k2").bitwiseXOR(F.col("h2"))).alias("p2"),
    )
    nodes = materialize(summed, "nodes")

    children = nodes.where("depth > 0").groupBy("p1", "p2").agg(F.count("*").alias("n_children"))
    above = nodes.join(children.toDF(*KEY, "n_children"), KEY, "left")
    # The root is the parent of very many nodes, so its one value is not joined.
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.where("depth > 0").select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent"))
    deep = above.where("depth > 1").join(parents, ["p1", "p2"])
    high = above.where("depth <= 1").withColumn("parent", F.when(F.col("depth") == 1, F.lit(root[0] if root else None)).cast("long"))
    out = high.unionByName(deep).select(
        *KEY, "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
    )
    block = F.floor(F.col("conv_id") / END_BLOCK).alias("block")
    ends = whole.groupBy(*KEY, block).agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))
    return Trie(out, ends)


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie, with the SHA-256 of the comma-joined conversations that end there."""
    trie = prefix_trie(turns, conversations)
    lists = trie.ends.select(*KEY, "block", F.array_join(F.transform("conv_ids", lambda c: c.cast("string")), ",").alias("text"))
    digests = joined_sha256(lists, KEY, "block", ",")
    return trie.nodes.join(digests, KEY, "left").withColumn(
        "ends_sha256", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256))
    ).drop(*KEY, "sha256")
