"""Conversation operators against plain Python over small conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logspark.llm.digests import digest_in_order
from logspark.llm.prefix_trie import build_prefix_trie
from logspark.llm.repair import Costs, apply_repairs, check_turns, cheapest_edits, plan_repairs

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, place string, id string, depth string"


def conversations(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], TURNS)


# --- tree of beginnings ---------------------------------------------------------------------------

def slow_tree(whole: dict) -> set:
    """Each node as (smallest conversation, depth, parent's, members, children, leaves, saved characters, ends)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = tuple(c for c in members[node] if whole[c] == node)
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                   len(children[node]), leaves[node], saved[node], ends))
    return found


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_tree_of_beginnings_matches_a_plain_one(spark, block_turns):
    rng = random.Random(block_turns)
    whole = {7: (), 8: ()}
    for conv in range(10, 70):  # long common beginnings, copies, and conversations that go on where others end
        source = whole[rng.choice(list(whole))]
        new = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "é😀", "yes", "no"])) for _ in range(rng.choice([0, 1, 2, 9]))]
        whole[conv] = source[:rng.randint(0, len(source))] + tuple(new)
    rows = [(conv, turn or None, role or None, text or None) for conv, turns in whole.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in whole] + [(7,), (None,)], "conv_id bigint")
    trie = build_prefix_trie(conversations(spark, [*rows, (None, 1, "user", "x")]), ids, block_turns=block_turns)
    ends = defaultdict(list)
    for row in trie.ends.collect():
        ends[row.node].append(row.conv_id)
    nodes = trie.nodes.collect()
    assert {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars,
             tuple(sorted(ends[r.node]))) for r in nodes} == slow_tree(whole)
    names = {r.node for r in nodes}
    assert len(names) == len(nodes) and {r.parent for r in nodes} - {None} <= names


def test_tree_without_conversations_has_no_node(spark):
    trie = build_prefix_trie(conversations(spark, []))
    assert trie.nodes.count() == trie.ends.count() == 0


# --- repair ---------------------------------------------------------------------------------------

def slow_repair(turns: str, costs: Costs, most_inserted: int = 4) -> tuple[int, str]:
    """Try every way to edit the turns that is no dearer than deleting them all."""
    found = []

    def edit(at: int, inserted: int, cost: int, edits: str, roles: str) -> None:
        if cost > len(turns) * costs.delete:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if inserted < most_inserted:
            for role in "ua":
                edit(at, inserted + 1, cost + costs.insert, edits + "I", roles + role)
        if at < len(turns):
            extra = costs.cut_off if turns[at].isupper() else 0
            edit(at + 1, inserted, cost + costs.delete, edits + "D", roles)
            if turns[at] != "-":
                edit(at + 1, inserted, cost + extra, edits + "K", roles + turns[at].lower())
                for role in "ua":
                    edit(at + 1, inserted, cost + extra + costs.change_role, edits + "R", roles + role)

    edit(0, 0, 0, "", "")
    return min(found)


@pytest.mark.parametrize("costs", [Costs(), Costs(delete=4, insert=3), Costs(change_role=9, delete=6, insert=4, cut_off=0)])
def test_cheapest_edits_match_a_search_of_all(costs):
    rng = random.Random(costs.delete)
    for length in [0, 1, 2, 3, 4] * 12:
        turns = "".join(rng.choices("suaxSUAX-", k=length))
        assert cheapest_edits(turns, costs) == slow_repair(turns, costs), turns


def test_long_conversations_are_repaired_whole():
    assert cheapest_edits("s" + "ua" * 2000) == (0, "K" * 4001)
    assert cheapest_edits("ua" * 1500 + "u") == (2, "K" * 3000 + "D")


def test_faults_and_repaired_turns(spark):
    made_up = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two? \n"), (2, None, "assistant", None),
        (3, 5, "user", "no mark"), (3, 6, "assistant", "Yes."), (4, 1, None, " \t"), (None, 1, "user", "x.")]
    checked = check_turns(conversations(spark, made_up))
    plans = plan_repairs(checked)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 5, "DKDR"), 3: (0, 0, 0, 1, 0, 4, "DD"),
                     4: (0, 1, 0, 0, 0, 2, "D")}
    turns = [tuple(r) for r in apply_repairs(checked, plans).orderBy("conv_id", "turn").select("conv_id", "role", "text", "edit").collect()]
    assert turns == [(1, "system", "Be brief.", "K"), (1, "user", "Hello?", "K"), (1, "assistant", "Hi!", "K"),
                     (2, "user", "One.", "K"), (2, "assistant", "Two? \n", "R")]


def test_repairs_that_insert_turns(spark):
    checked = check_turns(conversations(spark, [(1, 0, "assistant", "Yes."), (1, 1, "user", "Why?")]))
    plans = plan_repairs(checked, Costs(change_role=9, delete=9, insert=1))
    turns = apply_repairs(checked, plans).orderBy("turn").collect()
    assert [(r.role, r.text, r.edit) for r in turns] == [
        ("user", "", "I"), ("assistant", "Yes.", "K"), ("user", "Why?", "K"), ("assistant", "", "I")]


# --- ordered digests ------------------------------------------------------------------------------

def test_ordered_digests(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "b"]), i, rng.choice([None, "", "x", "é"])) for i in range(500)]
    shuffled = spark.createDataFrame(rng.sample(rows, 500), "k string, i int, v string").repartition(7)
    groups = defaultdict(list)
    for key, _, value in rows:
        groups[key].append(value or "")
    found = {r.k: r.sha256 for r in digest_in_order(shuffled, ["k"], ["i"], "v", "\n").collect()}
    assert found == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in groups.items()}
    assert digest_in_order(shuffled.filter(F.lit(False)), ["k"], ["i"], "v", "\n").count() == 0
