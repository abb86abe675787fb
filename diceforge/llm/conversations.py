"""Repair of damaged conversations at the least cost.

A sound conversation may open with a system message and then has users and assistants taking turns, an
assistant last. Blank and repeated messages must go. Each message is kept, given another role or deleted,
and empty messages may be inserted; of the cheapest repairs the one whose edits come first in ASCII order wins.

What a repair still costs depends only on the role written last, so four numbers describe every place in
a conversation. They are worked out from the end, but kept only at checkpoints, about a square root of
the messages apart. The way forward recomputes one block at a time from its checkpoint. Blocks are
rows of a table, so one very long conversation is spread over many tasks too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import inf

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

from diceforge.llm.manifest import encoded
from diceforge.llm.ranking import ranked_in_groups
from diceforge.session import cut_lineage

DELETE, RENAME, INSERT, UNFINISHED = 3, 2, 2, 1  # costs; keeping a message is free, save for an unfinished one

START, SYSTEM, USER, ASSISTANT = range(4)  # the role written last
TURN = (USER, USER, ASSISTANT, USER)  # whose turn it is after each
INITIAL = "-sua"
LEGAL_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "-": {}}

Costs = tuple[float, float, float, float]
END: Costs = (0, inf, inf, 0)


def with_inserts(costs: Costs) -> Costs:
    """The costs if messages may also be inserted first."""
    for _ in range(3):
        costs = tuple(min(cost, INSERT + costs[TURN[state]]) for state, cost in enumerate(costs))
    return costs


def options(message: str, after: Costs, state: int) -> Iterator[tuple[float, str, int]]:
    """Cost, edit and role written last, in ASCII order of the edits.

    A message is its role's initial and its fault: ``x`` must go, ``t`` is unfinished. An edit is the initial of
    Delete, Insert, Keep or Rename (``R``) and that of the role it writes.
    """
    yield DELETE + after[state], "D-", state
    turn = TURN[state]
    if message[1] != "x":
        extra = UNFINISHED if message[1] == "t" else 0
        if state in LEGAL_NEXT[message[0]]:
            kept = LEGAL_NEXT[message[0]][state]
            yield extra + after[kept], "K" + INITIAL[kept], kept
        yield extra + RENAME + after[turn], "R" + INITIAL[turn], turn


@cache
def costs_before(message: str, after: Costs) -> Costs:
    """Remaining costs before a message, given those after it; both less their minimum."""
    costs = with_inserts(tuple(min(cost for cost, _, _ in options(message, after, state)) for state in range(4)))
    least = min(costs)
    return tuple(cost - least for cost in costs) if least < inf else costs


@cache
def edits_at(message: str, after: Costs, state: int) -> tuple[str, int]:
    """The edits at a message, inserts first, and the role written last."""
    plain = [min(cost for cost, _, _ in options(message, after, s)) for s in range(4)]
    best = with_inserts(tuple(plain))
    inserted = ""
    while True:
        tight = {edit[0]: (edit, then) for cost, edit, then in options(message, after, state) if cost == best[state]}
        turn = TURN[state]
        if INSERT + best[turn] == best[state]:
            tight["I"] = "I" + INITIAL[turn], turn
        edit, then = tight[min(tight)]
        if edit[0] != "I":
            return inserted + edit, then
        inserted, state = inserted + edit, turn


def block_costs(messages: list[str], end: Costs) -> list[Costs]:
    """Remaining costs before each message and after the last, each less its minimum."""
    costs = [end]
    for message in reversed(messages):
        costs.append(costs_before(message, costs[-1]))
    return costs[::-1]


def walk(messages: list[str], end: Costs, state: int, last: bool) -> tuple[list[str], int]:
    """Edits at each message of a block from ``state`` on; the last block also closes the conversation."""
    edits = []
    for message, after in zip(messages, block_costs(messages, end)[1:]):
        edit, state = edits_at(message, after, state)
        edits.append(edit)
    if last:
        closing = ""
        while END[state]:
            state = TURN[state]
            closing += "I" + INITIAL[state]
        edits[-1] += closing
    return edits, state


def _messages(block: str) -> list[str]:
    return [block[i : i + 2] for i in range(0, len(block), 2)]


@F.pandas_udf(StringType())
def _block_edits(blocks: pd.Series, ends: pd.Series, states: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([",".join(walk(_messages(b), tuple(e), s, x)[0]) for b, e, s, x in zip(blocks, ends, states, last)])


@F.pandas_udf(ArrayType(DoubleType()))
def _tolls(blocks: pd.Series) -> pd.Series:
    """The cost of crossing a block from each state (rows) to each state (columns)."""

    def crossing(block: str) -> list[float]:
        to_state = []
        for end in range(4):
            costs: Costs = tuple(0.0 if state == end else inf for state in range(4))
            for message in reversed(_messages(block)):
                costs = with_inserts(tuple(min(cost for cost, _, _ in options(message, costs, state)) for state in range(4)))
            to_state.append(costs)
        return [float(to_state[end][state]) for state in range(4) for end in range(4)]

    return blocks.map(crossing)


@F.pandas_udf(ArrayType(IntegerType()))
def _exits(blocks: pd.Series, ends: pd.Series) -> pd.Series:
    """The role written last after a block, for each one before it."""
    return pd.Series([[walk(_messages(b), tuple(e), s, False)[1] for s in range(4)] for b, e in zip(blocks, ends)])


def _checkpoints(blocks: pd.DataFrame) -> pd.DataFrame:
    """Remaining costs after every block of one conversation, from the last block back."""
    blocks = blocks.sort_values("block", ascending=False)
    costs, ends = with_inserts(END), []
    for toll in blocks["toll"]:
        ends.append([float(cost) for cost in costs])
        costs = tuple(min(toll[4 * state + end] + costs[end] for end in range(4)) for state in range(4))
        costs = tuple(cost - min(costs) for cost in costs)
    return pd.DataFrame({"key": blocks["key"], "block": blocks["block"], "ends": ends})


def _entries(blocks: pd.DataFrame) -> pd.DataFrame:
    """The role written last before every block of one conversation."""
    blocks = blocks.sort_values("block")
    states = [START]
    for exits in blocks["exits"]:
        states.append(int(exits[states[-1]]))
    return pd.DataFrame({"key": blocks["key"], "block": blocks["block"], "ends": blocks["ends"], "state": states[:-1]})


def _borders(blocks: DataFrame) -> DataFrame:
    """Checkpoint and entry state of the blocks of conversations that have several."""
    tolls = blocks.select("key", "block", _tolls("messages").alias("toll"))
    ends = tolls.groupBy("key").applyInPandas(_checkpoints, "key string, block long, ends array<double>")
    exits = blocks.join(ends, ["key", "block"]).select("key", "block", "ends", _exits("messages", "ends").alias("exits"))
    return exits.groupBy("key").applyInPandas(_entries, "key string, block long, ends array<double>, state int")


INK = r"[^\x20\x09-\x0D]"


def marked_messages(rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every message with its place in its conversation and its first fault.

    Returns ``key`` (the conversation as text without nulls), ``conv_id``, ``turn``, ``role``, ``text``, ``rank``
    (from 0, by turn with nulls first, then by role and text), ``size`` (messages of the conversation) and ``fault``:
    ``blank``, ``duplicate`` of an earlier message in role and text, ``truncated`` (no closing ``.``, ``!`` or ``?``) or
    null. Null roles and texts count as one space. Other columns of ``rows`` are left out.
    """
    words = lambda name: F.coalesce(F.col(name), F.lit(" "))
    plain = rows.select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), words(role).alias("role"), words(text).alias("text")
    ).withColumn("key", encoded(F.col("conv_id")))
    ranked = ranked_in_groups(plain, "key", ["conv_id", "turn", "role", "text"])
    first = ranked.groupBy("key", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("rank").alias("rank"))
    first = first.select("key", "rank", F.lit(True).alias("new"))
    fault = (
        F.when(~F.col("text").rlike(INK), "blank")
        .when(F.col("new").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return ranked.join(first, ["key", "rank"], "left").withColumn("fault", fault).drop("new")


def repair_conversations(marked: DataFrame, block_messages: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation, given :func:`marked_messages`.

    Returns the edits and the faults between messages:

    * ``key, conv_id, rank, nth, edit, role, text, cost``: a row per edit, in the order ``rank, nth``; ``edit`` is ``keep``,
      ``rerole``, ``delete`` or ``insert``, and ``role`` and ``text`` are those of the repaired message (null if deleted);
    * ``key, illegal``: how many neighbouring messages have roles that may not follow each other.

    Blocks have ``block_messages`` messages, or the square root of the conversation's messages if that is more.
    """
    initial = F.left("role", F.lit(1))
    message = F.concat(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
        F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise("."),
    )
    width = F.greatest(F.lit(block_messages), F.ceil(F.sqrt("size"))).cast("long")
    in_order = F.array_sort(F.collect_list(F.struct("rank", "message")))
    blocks = cut_lineage(
        marked.select("key", "rank", "size", message.alias("message"), width.alias("width"))
        .groupBy("key", "size", "width", F.floor(F.col("rank") / F.col("width")).alias("block"))
        .agg(F.array_join(in_order["message"], "").alias("messages"))
    )
    several = F.col("size") > F.col("width")
    final = F.array(*(F.lit(float(cost)) for cost in with_inserts(END)))
    edits = blocks.join(_borders(blocks.filter(several)), ["key", "block"], "left").select(
        "key", (F.col("block") * F.col("width")).alias("before"),
        _block_edits(
            "messages", F.coalesce("ends", final), F.coalesce("state", F.lit(START)),
            (F.col("block") + 1) * F.col("width") >= F.col("size"),
        ).alias("edits"),
    )
    edits = edits.select("key", "before", F.posexplode(F.split("edits", ","))).select(
        "key", (F.col("before") + F.col("pos")).alias("rank"), F.regexp_extract_all("col", F.lit("(..)")).alias("edits")
    )
    edits = marked.join(edits, ["key", "rank"]).select(
        "key", "conv_id", "rank", F.posexplode("edits").alias("nth", "code"), F.struct("role", "text", "fault").alias("own")
    )
    return _written(edits), _illegal_pairs(blocks)


def _written(edits: DataFrame) -> DataFrame:
    edit, role = F.left("code", F.lit(1)), F.right("code", F.lit(1))
    name = F.when(role == "u", "user").when(role == "a", "assistant")
    unfinished = F.when(F.col("own.fault") == "truncated", UNFINISHED).otherwise(0)
    case = lambda insert, keep, rename, delete: (
        F.when(edit == "I", insert).when(edit == "K", keep).when(edit == "R", rename).otherwise(delete)
    )
    return edits.select(
        "key", "conv_id", "rank", "nth", case("insert", "keep", "rerole", "delete").alias("edit"),
        case(name, F.col("own.role"), name, F.lit(None)).alias("role"),
        case(F.lit(""), F.col("own.text"), F.col("own.text"), F.lit(None)).alias("text"),
        case(F.lit(INSERT), unfinished, unfinished + RENAME, F.lit(DELETE)).alias("cost"),
    )


def _illegal_pairs(blocks: DataFrame) -> DataFrame:
    roles = F.regexp_replace("messages", "(.).", "$1")
    before = F.lag("last").over(Window.partitionBy("key").orderBy("block"))  # of the block before
    joined = blocks.select("key", "block", roles.alias("roles"), F.right(roles, F.lit(1)).alias("last")).select(
        "key", F.concat(F.coalesce(before, F.lit("")), "roles").alias("roles")
    )
    illegal = F.length("roles") - 1 - F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    return joined.groupBy("key").agg(F.sum(illegal).cast("long").alias("illegal"))
