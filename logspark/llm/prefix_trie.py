"""The tree of conversation beginnings: each node is a sequence of first turns that conversations share.

Turn ids stand in positional columns, a block of them to a row, and one ROLLUP over these columns counts every
prefix at once. The blocks behind the first are keyed by the node at which the block before them ends, so
conversations of any length go through the same single aggregation.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 8


class PrefixTrie(NamedTuple):
    nodes: DataFrame
    #: ``conv_id`` of each conversation with the ``node`` of its last turn.
    ends: DataFrame


def _mark(depth: Column, turn: Column, half: int) -> Column:
    """What a turn at a depth adds to one half of the id of a node: nothing where there is no turn."""
    return F.when(turn.isNull(), F.lit(0).cast("bigint")).otherwise(F.xxhash64(F.lit(half), depth.cast("bigint"), turn))


def _places(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str,
            text_col: str) -> DataFrame:
    """Every turn with its depth and node, and a row of depth 0 for each conversation. Texts stay behind."""
    conv, role, text = F.col(conv_col), *(F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.filter(conv.isNotNull()).select(
        conv.alias("conv_id"), F.col(turn_col).alias("turn"), F.substring(F.unhex(content), 1, 16).alias("id"),
        F.length(text).cast("bigint").alias("chars"))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter(conv.isNotNull()).select(conv_col))
    tops = ids.distinct().withColumn("chars", F.lit(0).cast("bigint"))
    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy(F.col("id").isNotNull(), F.col("turn").asc_nulls_first(), "id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.unionByName(tops, allowMissingColumns=True)
            .withColumn("depth", (F.row_number().over(in_order) - 1).cast("bigint"))
            .withColumns({"n_turns": F.count("id").over(whole), "chars_before": F.sum("chars").over(so_far) - F.col("chars"),
                          **{f"node_{half}": F.bit_xor(_mark(F.col("depth"), F.col("id"), half)).over(so_far)
                             for half in (1, 2)}})
            .drop("turn").checkpoint())


def _prefixes(places: DataFrame, block_turns: int) -> DataFrame:
    """Every distinct prefix with its node, the node above it, and its conversations: how many there are, the
    smallest and the turns of the longest."""
    columns = [f"turn_{i}" for i in range(1, block_turns + 1)]
    before = F.greatest(F.col("depth") - 1, F.lit(0))
    slot = before % block_turns + 1
    above = {f"start_{half}": F.col(f"node_{half}").bitwiseXOR(_mark(F.col("depth"), F.col("id"), half)) for half in (1, 2)}
    blocks = (places.groupBy("conv_id", "n_turns", F.floor(before / block_turns).alias("block"))
              .agg(*[F.max(F.when(slot == 1, start)).alias(name) for name, start in above.items()],
                   *[F.max(F.when(slot == i, F.col("id"))).alias(c) for i, c in enumerate(columns, 1)]))
    counted = places.sparkSession.sql(f"""
        SELECT block, start_1, start_2, {', '.join(columns)},
               {block_turns} - bit_count(grouping_id()) AS kept_turns,
               count(*) AS n_convs, min(conv_id) AS conv_id, max(n_turns) AS longest
        FROM {{blocks}} GROUP BY block, start_1, start_2, ROLLUP ({', '.join(columns)})""", blocks=blocks)
    turns = [F.col(c) for c in columns]
    present = reduce(lambda a, b: a + b, [t.isNotNull().cast("int") for t in turns])
    depth = F.col("block") * block_turns + F.col("kept_turns")
    return (counted.filter((present == F.col("kept_turns")) & ((F.col("kept_turns") > 0) | (F.col("block") == 0)))
            .select(depth.alias("depth"), "conv_id", "n_convs", "longest", F.coalesce(*reversed(turns)).alias("id"),
                    *[reduce(Column.bitwiseXOR, [_mark(F.col("block") * block_turns + i, t, half) for i, t in enumerate(turns, 1)],
                             F.col(f"start_{half}")).alias(f"node_{half}") for half in (1, 2)]))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                      block_turns: int = BLOCK_TURNS) -> PrefixTrie:
    """All distinct beginnings of conversations, from the empty one down to whole conversations.

    Turns are equal if role and text are; null counts as empty in both. Turns are taken in ascending order,
    those without a number first and those with the same number in an order that depends on their content
    alone. ``conversations`` names ids that may have no turns; they belong to the root alone. Rows without a
    conversation id are left out, and so are all other columns. Without any conversation there is no node.

    Columns of ``nodes``: ``node`` and ``parent`` (null for the root), ``depth``, ``conv_id`` (the smallest
    conversation that begins so), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree, the node included) and ``saved_chars``: the characters of the subtree's turns
    that need not be read again when each node is read once instead of once for each conversation.
    """
    places = _places(turns, conversations, conv_col, turn_col, role_col, text_col)
    prefixes = _prefixes(places, block_turns).checkpoint()
    # A conversation is the smallest one at all nodes from some depth on. It brings these nodes into the tree,
    # and its turns above them are repeats of turns that smaller conversations have.
    own = prefixes.groupBy("conv_id").agg(F.min("depth").alias("own_from"),
                                          F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))
    own_from = F.coalesce("own_from", F.col("n_turns") + 1)
    repeated = F.sum(F.when(F.col("depth") < own_from, F.col("chars"))).over(Window.partitionBy("conv_id"))
    below = (places.join(own, "conv_id", "left")
             .withColumn("repeated", F.when(F.col("depth") < own_from, repeated - F.col("chars_before")).otherwise(0))
             .groupBy("depth", "node_1", "node_2")
             .agg(F.count_if((own_from <= F.col("depth") + 1) & (F.col("depth") < F.col("n_turns"))).alias("n_children"),
                  F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum("repeated").alias("saved_chars")))
    nodes = (prefixes.join(below, ["depth", "node_1", "node_2"])
             .withColumns({f"parent_{half}": F.col(f"node_{half}").bitwiseXOR(_mark(F.col("depth"), F.col("id"), half))
                           for half in (1, 2)}))
    # Many nodes can hang on one parent; adaptive execution splits such a key of this join.
    above = prefixes.select((F.col("depth") + 1).alias("depth"), F.col("node_1").alias("parent_1"),
                            F.col("node_2").alias("parent_2"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(above, ["depth", "parent_1", "parent_2"], "left")
    node = _node_name("node")
    return PrefixTrie(
        named.select(node.alias("node"), F.when(F.col("depth") > 0, _node_name("parent", F.col("depth") - 1)).alias("parent"),
                     "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"),
        places.filter(F.col("depth") == F.col("n_turns")).select("conv_id", node.alias("node")))


def _node_name(prefix: str, depth: Column | None = None) -> Column:
    depth = F.col("depth") if depth is None else depth
    return F.concat_ws("-", depth, *[F.lpad(F.lower(F.hex(f"{prefix}_{half}")), 16, "0") for half in (1, 2)])
