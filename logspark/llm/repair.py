"""Repair of conversations whose turns are blank, repeated, cut off or out of order, at the lowest cost.

A repaired conversation is empty, or has an optional system turn and then user and assistant turns in turn.
Each way to repair one is a path through a graph whose nodes are a place between two turns and the role that
must follow. The weight of a path is one whole number: its cost in the high digits, and below them one digit for
each edit, in order from the first and with zeros at the end. So the smallest number is the cheapest repair, and
among equally cheap ones that whose letters come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
#: Roles by their initial. Only user and assistant turns can be made or get another role.
ROLES = {"u": "user", "a": "assistant"}
#: What may come next: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: Codes of turns: the initial of the role, in upper case if the text is cut off, or one of these two.
MUST_GO, OTHER_ROLE = "-", "x"
DIGIT = 8


class Costs(NamedTuple):
    """Whole numbers, that of ``insert`` above 0. Keeping a turn costs nothing; ``cut_off`` comes on top for each
    such turn that stays."""
    change_role: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


@lru_cache(1 << 16)
def cheapest_edits(turns: str, costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and edits for the codes of a conversation's turns: K(eep), R(ole), D(elete) and I(nsert).

    The graph is walked from its end, so that every number holds the edits from one place on. Time grows with
    the square of the number of turns, by one byte for each.
    """
    # No cheapest repair costs more than deleting all turns, or a user and an assistant turn more.
    digits = DIGIT * (len(turns) * (1 - -costs.delete // costs.insert) + 6)
    top, edits = digits - DIGIT, (1 << digits) - 1

    def before(edit: str, cost: int, rest: int) -> int:
        """The number of a repair with one more edit in front."""
        return ((rest >> digits) + cost << digits) + (ord(edit) << top) + ((rest & edits) >> DIGIT)

    def with_inserted(start: int, system: int, user: int, assistant: int) -> list[int]:
        """Insert up to two turns, as more of them would only lead back to the same role."""
        new_user, new_assistant = before("I", costs.insert, user), before("I", costs.insert, assistant)
        user, assistant = min(user, new_assistant), min(assistant, new_user)
        new_user = min(new_user, before("I", costs.insert, user))
        return [min(start, new_user), min(system, new_user), user, assistant]

    user = before("I", costs.insert, 0)
    found = [0, before("I", costs.insert, user), user, 0]
    for turn in reversed(turns):
        options = [before("D", costs.delete, rest) for rest in found]
        if turn != MUST_GO:
            extra = costs.cut_off if turn.isupper() else 0
            changed = {state: before("R", costs.change_role + extra, found[state]) for state in (USER, ASSISTANT)}
            for state, following in enumerate(FOLLOWS):
                options[state] = min(options[state], changed[following["a" if state == USER else "u"]])
                if turn.lower() in following:
                    options[state] = min(options[state], before("K", extra, found[following[turn.lower()]]))
        found = with_inserted(*options)
    best = found[START]
    return best >> digits, (best & edits).to_bytes(digits // 8, "big").rstrip(b"\0").decode()


def edited_roles(turns: str, edits: str) -> Iterator[tuple[int | None, str, str | None]]:
    """For each edit the place of its turn (from 1; null for a new one), the edit and the new role, if any."""
    place, state = 0, START
    for edit in edits:
        place += edit != "I"
        if edit == "D":
            yield place, edit, None
            continue
        if edit == "K":
            role = turns[place - 1].lower()
        else:
            role = next(r for r in FOLLOWS[state] if r in ROLES)
        state = FOLLOWS[state][role]
        yield None if edit == "I" else place, edit, None if edit == "K" else ROLES[role]


def check_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """Each turn with its place in the conversation (from 1), its first ``fault`` and whether it may follow the
    turn before it.

    Turns are taken in ascending order, those without a number first and those with the same number by role
    and text. Null counts as empty in role and text. Rows without a conversation id are left out. Faults:
    ``blank``; ``duplicate``, if role and text came before; ``truncated``, if the text ends in none of ``.!?``.
    """
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    visible = F.rtrim("text", F.lit(BLANKS))
    role, role_before = F.substring("role", 1, 1), F.substring(F.lag("role").over(in_order), 1, 1)
    return (rows.repartition("conv_id").withColumns({
        "fault": F.when(visible == "", "blank").when(copy > 1, "duplicate")
                  .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated"),
        "place": F.row_number().over(in_order),
        "illegal": ~F.coalesce(F.concat(role_before, role).isin("su", "ua", "au"), F.lit(True)),
        "missing_before": F.greatest(F.col("turn") - F.lag("turn").over(in_order) - 1, F.lit(0))}))


def _code() -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    return F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNull(), role).otherwise(MUST_GO)


def plan_repairs(checked: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation of ``check_turns``: faults of each kind, missing turn numbers (``gaps``), ``cost``
    and letters (``audit``) of the cheapest repair, and its ``edits`` with place and new role.

    Only one letter for each turn is brought together, never its text.
    """
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(pa.struct(
        [("place", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())])))])

    @F.arrow_udf("struct<cost: bigint, audit: string, edits: array<struct<place: int, edit: string, new_role: string>>>")
    def cheapest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            found = []
            for turns in conversations.to_pylist():
                cost, audit = cheapest_edits(turns, costs)
                edits = [dict(zip(("place", "edit", "new_role"), e)) for e in edited_roles(turns, audit)]
                found.append({"cost": cost, "audit": audit, "edits": edits})
            yield pa.array(found, kind)

    codes = F.array_sort(F.collect_list(F.struct("place", _code().alias("code"))))
    return (checked.groupBy("conv_id").agg(
        F.sum("missing_before").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.array_join(F.transform(codes, lambda c: c["code"]), "").alias("codes"))
        .withColumn("gaps", F.coalesce("gaps", F.lit(0)))
        .withColumn("repair", cheapest("codes")).select("*", "repair.*").drop("codes", "repair"))


def apply_repairs(checked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (numbered from 0 where no turn is deleted, ascending in any
    case), ``role``, ``text`` and the ``edit`` that the turn went through. Conversations without turns have no row."""
    edits = plans.select("conv_id", F.posexplode("edits").alias("new_turn", "change")).select("conv_id", "new_turn", "change.*")
    kept = edits.filter(F.col("edit") != "D")
    return (kept.join(checked.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
            .select("conv_id", F.col("new_turn").alias("turn"), F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"), "edit"))
