"""Repair of conversation structure: the cheapest edits that make turns alternate.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Its edits are the cheapest path through four
states.  Costs to the end are kept only at checkpoints, about the square root of
the longest conversation apart; the turns between two checkpoints form a block,
whose costs are worked out again on the way forward.  Blocks of one
conversation are handled by different tasks, so its length is no limit; only
what a block does to the four states passes along the conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townstamp.llm.common import stored

INK = r"[^\x20\x09-\x0D]"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States: nothing yet, after a system, a user, an assistant turn.
SOUND_END = (0, 3)
ADDED = (2, 2, 3, 2)  # the state after a turn added in each state: a user's, but for the answer to one
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1
NEVER = 1 << 60
# One letter per edit: K keep, D delete; U, A give the turn this role; u, a insert a turn before or, at the end, after it.


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):  # a third insert would lead back to a state of before
        costs = [min(cost, INSERT + costs[ADDED[state]]) for state, cost in enumerate(costs)]
    return costs


def _costs_before(turn: str, after: list[int]) -> list[int]:
    """Costs to the end in each state before a turn, given those after it.

    ``turn``: initial of the role, then what is wrong with it: - nothing, x must go, t truncated.
    """
    costs = [DELETE + cost for cost in after]
    if turn[1] != "x":
        extra = CUT_OFF if turn[1] == "t" else 0
        for state, kept in enumerate(KEPT.get(turn[0], (None,) * 4)):
            costs[state] = min(costs[state], extra + REROLE + after[ADDED[state]], NEVER if kept is None else extra + after[kept])
    return _with_inserts(costs)


def _block_costs(turns: list[str], after: list[int]) -> list[list[int]]:
    """Costs before each turn of a block and, last, after it."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(_costs_before(turn, costs[-1]))
    return costs[::-1]


def _walk(turns: list[str], costs: list[list[int]], state: int, last: bool) -> tuple[list[str], int]:
    """The edits of each turn on the cheapest path from ``state``, and the state that it leads to.

    Of equally cheap edits it takes Delete, Insert, Keep, Rerole in this order, the order of their initials.
    """
    edits = []
    for i, turn in enumerate(turns):
        edit, after = "", costs[i + 1]
        while True:
            left, kept = costs[i][state], KEPT.get(turn[0], (None,) * 4)[state]
            if DELETE + after[state] == left:
                edit += "D"
            elif INSERT + costs[i][ADDED[state]] == left:
                state = ADDED[state]
                edit += " sua"[state]
                continue
            elif kept is not None and (CUT_OFF if turn[1] == "t" else 0) + after[kept] == left:
                state = kept
                edit += "K"
            else:
                state = ADDED[state]
                edit += " SUA"[state]
            break
        edits.append(edit)
    while last and state not in SOUND_END:
        state = ADDED[state]
        edits[-1] += " sua"[state]
    return edits, state


END = _with_inserts([0 if state in SOUND_END else NEVER for state in range(4)])


def _effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What a block costs from each state to each other."""
    for batch in batches:
        effects = []
        for turns in batch["turns"]:
            ends = [[0 if s == end else NEVER for s in range(4)] for end in range(4)]
            effects.append([cost for end in ends for cost in _block_costs(turns, end)[0]])
        yield batch.assign(effect=effects)


def _along(step):
    """Runs ``step(row, carried)`` over the sorted rows of each conversation; it returns (result, carried), carried None at first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, carried = object(), None
        for batch in batches:
            results = []
            for row in batch.itertuples():
                if row.conversation != current:
                    current, carried = row.conversation, None
                result, carried = step(row, carried)
                results.append(result)
            yield pd.DataFrame({"conversation": batch["conversation"], "first": batch["first"], "found": results})

    return run


def _checkpoint(row, carried):
    """The costs to the end after a block, whose successor was seen just before."""
    after = carried or END
    return [int(x) for x in after] + [int(carried is None)], [
        min(row.effect[4 * end + state] + after[end] for end in range(4)) for state in range(4)
    ]


def _walks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A block's edits and last state from each of the states in which it may begin."""
    for batch in batches:
        found = []
        for turns, (*after, last) in zip(batch["turns"], batch["found"]):
            costs = _block_costs(turns, after)
            found.append([_walk(turns, costs, state, bool(last)) for state in range(4)])
        yield pd.DataFrame({
            "conversation": batch["conversation"], "first": batch["first"],
            "edits": [[" ".join(edits) for edits, _ in walks] for walks in found], "ends": [[end for _, end in walks] for walks in found],
        })


def _chosen(row, carried):
    state = carried or 0
    return row.edits[state], int(row.ends[state])


def _in_order(blocks: DataFrame, *order: str | Column) -> DataFrame:
    return blocks.repartition("conversation").sortWithinPartitions("conversation", *order)


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text, ...) with ``place``, which numbers all rows by conversation and turn.

    Nulls come first; rows of the same turn stand by role, then text.  A null
    role or text counts as one space.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    placed = filled.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(placed.withColumn("place", F.monotonically_increasing_id()), "turns-in-order")


def with_faults(placed: DataFrame) -> DataFrame:
    """``placed`` (as :func:`in_order` returns) with ``fault``: the first that a turn has of these, else null.

    blank: no character but white space; duplicate: role and text were seen
    earlier in the conversation; truncated: the text does not end in . ! or ?
    """
    said = F.sha2(F.concat_ws("\n", "role", "text"), 256)
    firsts = placed.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place"))
    fault = (
        F.when(~F.col("text").rlike(INK), BLANK)
        .when(F.col("first").isNull(), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    return placed.join(firsts.select("place", F.lit(True).alias("first")), "place", "left").withColumn("fault", fault).drop("first")


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a sound structure.

    ``turns``: (conv_id, turn, role, text, ...).  Keeping a turn costs nothing,
    giving it the role user or assistant 2, deleting it 3, inserting an empty
    turn of these roles 2, and leaving a truncated turn in 1 more.  Blank and
    duplicate turns must go.  Of equally cheap repairs, the one whose edits'
    initials (D, I, K, R) come first is taken.

    Returns the given turns, as :func:`in_order` and :func:`with_faults` make
    them, with ``edits``: a letter for each edit at this turn, K for keep, D for
    delete, U or A for a new role, and u or a for a turn inserted before it or,
    at the end of the conversation, after it.  Rows without a conv_id are one
    conversation.  :func:`repaired` gives the turns after the edits.
    """
    marked = stored(with_faults(in_order(turns)), "faulty-turns")
    # a name that is never null, and the same for all rows without a conv_id
    conversation = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    longest = marked.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    bits = (longest.bit_length() + 1) // 2  # blocks of about the square root of the longest conversation
    wrong = F.when(F.col("fault").isin(BLANK, DUPLICATE), "x").when(F.col("fault") == TRUNCATED, "t").otherwise("-")
    coded = F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), wrong)
    in_block = F.array_sort(F.collect_list(F.struct("place", coded.alias("turn"))))
    blocks = marked.groupBy(conversation.alias("conversation"), F.shiftright("place", bits).alias("block")).agg(in_block.alias("rows"))
    blocks = stored(blocks.select("conversation", F.col("rows")[0]["place"].alias("first"), F.col("rows.turn").alias("turns")), "turn-blocks")

    effects = blocks.mapInPandas(_effects, "conversation string, first long, turns array<string>, effect array<long>").drop("turns")
    ends = _in_order(effects, F.desc("first")).mapInPandas(_along(_checkpoint), "conversation string, first long, found array<long>")
    walks = blocks.join(ends.drop("conversation"), "first").mapInPandas(
        _walks, "conversation string, first long, edits array<string>, ends array<long>"
    )
    chosen = _in_order(walks, "first").mapInPandas(_along(_chosen), "conversation string, first long, found string")
    edits = chosen.select("first", F.posexplode(F.split("found", " ")).alias("nth", "edits"))
    return marked.join(edits.select((F.col("first") + F.col("nth")).alias("place"), "edits"), "place")


def repaired(edited: DataFrame) -> DataFrame:
    """The turns that :func:`repair` leaves: (conv_id, place, nth, role, text), in order of place and nth."""
    each = edited.select("conv_id", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("nth", "edit"))
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return each.where("edit NOT IN ('D', '')").select("conv_id", "place", "nth", role.alias("role"), text.alias("text"))


def costs(edited: DataFrame) -> Column:
    """What the edits at each turn of :func:`repair` cost."""
    added = F.regexp_count("edits", F.lit("[ua]")) * INSERT + F.regexp_count("edits", F.lit("[UA]")) * REROLE
    stays = (F.col("fault") == TRUNCATED) & ~F.col("edits").contains("D")
    return added + F.when(F.col("edits").contains("D"), DELETE).otherwise(0) + F.when(stays, CUT_OFF).otherwise(0)
