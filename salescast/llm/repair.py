"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. The
edits are, with their costs: Keep a turn (0), Rerole it to user or assistant (1), Delete it (2), and Insert an empty
turn (5). Blank turns and repetitions must be deleted; a turn that breaks off may stay at a further cost of 5.

The cheapest edits are a shortest path over turns and places in the pattern. A conversation of n turns is cut into
blocks of about the square root of n. Only at the borders of blocks are the costs of the way to the end kept; within
a block they are worked out anew while its edits are chosen from front to back. Blocks are independent tasks: each is
first summed up as a table of costs from state to state, and each chooses its edits for every state it may start in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.scratch import Scratch
from salescast.llm.turns import SPACES, placed

# States in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
NEXT_ROLE = "uuau"
AFTER = {"s": 1, "u": 2, "a": 3}
# What is missing at the end: the other turn of an open pair, or a whole pair after a lone system turn.
INSERTS_AT_END = (0, 2, 1, 0)
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
NEVER = 1 << 40
FAULTS = ("", "blank", "duplicate", "truncated")
ROLE_NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}


def _edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """`letter, cost, state after it` of the edits that use up a turn, given as its role initial and fault digit."""
    initial, fault = turn[0], FAULTS[int(turn[1])]
    out = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        extra = BROKEN_OFF if fault == "truncated" else 0
        if initial == NEXT_ROLE[state] or (initial == "s" and state == 0):
            out.append(("K", extra, AFTER[initial]))
        out.append(("R", REROLE + extra, AFTER[NEXT_ROLE[state]]))
    return out


def costs_before(turn: str, after: Sequence[int]) -> list[int]:
    """Cheapest cost from each state in front of a turn to the end, given those behind it."""
    cost = [min(price + after[then] for _, price, then in _edits(turn, state)) for state in STATES]
    for _ in range(2):
        cost = [min(cost[state], INSERT + cost[AFTER[NEXT_ROLE[state]]]) for state in STATES]
    return cost


def crossing_costs(turns: Sequence[str]) -> list[int]:
    """Cheapest cost over a block from each state (row) to each state (column), row after row."""
    columns = []
    for end in STATES:
        cost = [0 if state == end else NEVER for state in STATES]
        for turn in reversed(turns):
            cost = costs_before(turn, cost)
        columns.append(cost)
    return [min(columns[end][start], NEVER) for start in STATES for end in STATES]


def checkpoints(blocks: Sequence[Sequence[int]]) -> list[list[int]]:
    """Costs to the end of the conversation in front of each block and, last, behind all of them."""
    kept = [[INSERT * n for n in INSERTS_AT_END]]
    for crossing in reversed(blocks):
        after = kept[-1]
        kept.append([min(crossing[4 * start + end] + after[end] for end in STATES) for start in STATES])
    return kept[::-1]


def walk(turns: Sequence[str], after: Sequence[int], state: int) -> tuple[str, int]:
    """The edits over a block from `state`, and the state behind it: of the cheapest, the first in ASCII order."""
    costs = [list(after)]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    costs.reverse()
    letters = []
    for i, turn in enumerate(turns):
        letter = "I"
        while letter == "I":
            behind = [(edit, price + costs[i + 1][then], then) for edit, price, then in _edits(turn, state)]
            inserted = AFTER[NEXT_ROLE[state]]
            behind.append(("I", INSERT + costs[i][inserted], inserted))
            letter, _, state = min(choice for choice in behind if choice[1] == costs[i][state])
            letters.append(letter)
    return "".join(letters), state


def starts(ends: Sequence[Sequence[int]]) -> list[int]:
    """The state in front of each block, given for each block the state behind it from every state."""
    return list(accumulate(ends[:-1], lambda state, block: block[state], initial=0))


def _rowwise(function: Callable, ddl: str, kind: pa.DataType) -> Callable[..., Column]:
    """A column function that applies `function` to the values of each row, in Arrow batches."""

    def of(*columns: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in zip(*(c.to_pylist() for c in columns))], kind)

    return F.arrow_udf(of, ddl)


def judged(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """`turns` in order, with `place`, `n_turns`, the role's `initial` (s, u, a or -) and the first `fault` (see FAULTS).

    A repetition has the role and text of an earlier turn. Rows without a conv_id are left out; null roles and texts
    are empty; turns of one number are in order of role and text.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    given = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *named)
    rows = scratch.write(placed(given, "role", "text"))
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256)
    # The first of equal turns is joined by its place, so that a turn repeated very often is not gathered anywhere.
    first = rows.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place"))
    text = F.rtrim("text", F.lit(SPACES))
    fault = F.when(text == "", 1).when(F.col("said").isNull(), 2).when(F.right(text, F.lit(1)).isin(*".!?"), 0).otherwise(3)
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*"sua"), initial).otherwise("-")
    joined = rows.join(first, ["conv_id", "place"], "left")
    return joined.select(*rows.columns, initial.alias("initial"), fault.alias("fault"))


def cheapest_edits(turns: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """`conv_id, cost` of each conversation of `judged` turns, and the edits of its blocks: `conv_id, place, edits`.

    `edits` holds the initials of the edits from the block's first turn, at `place`, to its last one.
    """
    size = F.ceil(F.sqrt("n_turns"))
    in_block = F.struct("place", F.concat("initial", "fault").alias("turn"))
    blocks = turns.groupBy("conv_id", F.floor(F.col("place") / size).alias("block")).agg(
        F.array_sort(F.collect_list(in_block)).alias("turns"), F.max(F.col("place") + 1 == F.col("n_turns")).alias("last")
    )
    blocks = scratch.write(blocks.select("conv_id", "block", F.col("turns")[0]["place"].alias("place"), F.col("turns.turn").alias("turns"), "last"))
    costs = pa.list_(pa.int64())
    crossing = _rowwise(crossing_costs, "array<long>", costs)(F.col("turns"))
    crossed = blocks.select("conv_id", F.struct("block", crossing.alias("costs")).alias("block")).groupBy("conv_id")
    crossed = crossed.agg(F.array_sort(F.collect_list("block")).alias("blocks"))
    kept = _rowwise(checkpoints, "array<array<long>>", pa.list_(costs))(F.col("blocks.costs"))
    kept = scratch.write(crossed.select("conv_id", kept.alias("kept")))
    behind = kept.select("conv_id", F.posexplode(F.slice("kept", F.lit(2), F.size("kept") - 1)).alias("block", "after"))

    def ways(turns: Sequence[str], after: Sequence[int], last: bool) -> list[dict]:
        found = [walk(turns, after, state) for state in STATES]
        return [{"edits": edits + "I" * (INSERTS_AT_END[end] * last), "end": end} for edits, end in found]

    way = pa.struct([("edits", pa.string()), ("end", pa.int64())])
    way = _rowwise(ways, "array<struct<edits: string, end: long>>", pa.list_(way))(F.col("turns"), F.col("after"), F.col("last"))
    walked = scratch.write(blocks.join(behind, ["conv_id", "block"]).select("conv_id", "block", "place", way.alias("ways")))
    ends = walked.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", F.col("ways.end").alias("end")))).alias("blocks"))
    state = _rowwise(starts, "array<long>", costs)(F.col("blocks.end"))
    begun = ends.select("conv_id", F.posexplode(state).alias("block", "state"))
    chosen = walked.join(begun, ["conv_id", "block"])
    edits = chosen.select("conv_id", "place", F.col("ways")[F.col("state").cast("int")]["edits"].alias("edits"))
    return kept.select("conv_id", F.col("kept")[0][0].alias("cost")), scratch.write(edits)


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns `conv_id, place, role, text`; each conversation's lie together, in order, in one partition."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, left, state, place = None, "", 0, 0
        for batch in batches:
            out: list[tuple] = []
            for conv_id, _, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    current, left, state, place = conv_id, "", 0, 0
                if edits is not None:
                    left = edits
                    continue
                # Inserts come in front of the turn that the next other letter treats; the last turn takes all the rest.
                used = len(left) - len(left.lstrip("I")) + 1
                used = len(left) if set(left[used:]) <= {"I"} else used
                for letter in left[:used]:
                    if letter == "D":
                        continue
                    initial = role[0] if letter == "K" else NEXT_ROLE[state]
                    kept = role if letter == "K" else ROLE_NAMES[initial]
                    out.append((conv_id, place, kept, "" if letter == "I" else text))
                    state, place = AFTER[initial], place + 1
                left = left[used:]
            columns = zip(*out) if out else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "place", "role", "text"])

    nothing = F.lit(None).cast("string")
    first = edits.select("conv_id", "place", "edits", nothing.alias("role"), nothing.alias("text"))
    rows = first.union(turns.select("conv_id", "place", nothing, "role", "text"))
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", F.desc_nulls_last("edits"))
    return in_order.mapInArrow(per_partition, "conv_id long, place long, role string, text string")


class Repaired(NamedTuple):
    """`report` has a row per conversation, `turns` the repaired ones; `apply_edits` tells how they lie."""

    report: DataFrame
    turns: DataFrame


def repair(conversations: DataFrame) -> Repaired:
    """Repair all `conversations` (conv_id, turn, role, text; other columns are ignored).

    The report holds `conv_id`; `gaps`, the turn numbers missing between the least and the greatest; the counts
    `blank`, `duplicate` and `truncated` of turns by their first fault; `illegal`, the neighbouring turns whose roles do
    not follow each other in the pattern; the `cost` of the cheapest edits; and `audit`, their initials in order, the
    first in ASCII order of those that cost the same. Roles are told apart by their first letter. `judged` says how
    missing values and ties are treated. No conversation, no rows.
    """
    scratch = Scratch(conversations.sparkSession, "repair")
    turns = scratch.write(judged(conversations, scratch))
    cost, edits = cheapest_edits(turns, scratch)
    following = turns.select("conv_id", (F.col("place") - 1).alias("place"), F.col("initial").alias("then"))
    pairs = turns.select("conv_id", "place", "initial", "fault").join(following, ["conv_id", "place"], "left")
    counts = pairs.groupBy("conv_id").agg(
        *(F.count_if(F.col("fault") == i).alias(name) for i, name in enumerate(FAULTS) if name),
        F.count_if(~F.concat("initial", "then").isin(*LEGAL_PAIRS)).alias("illegal"),
    )
    numbers = turns.groupBy("conv_id", "turn").agg(F.count("*")).groupBy("conv_id")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    letters = edits.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "edits"))).alias("blocks"))
    audit = letters.select("conv_id", F.array_join("blocks.edits", "").alias("audit"))
    report = gaps.join(counts, "conv_id").join(cost, "conv_id").join(audit, "conv_id")
    report = report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return Repaired(report, apply_edits(turns, edits))
